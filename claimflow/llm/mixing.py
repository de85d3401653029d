"""Mixing sources to target weights by pivotal dependent rounding.

A source whose target is r times its size gives every document r copies on average. Each document
takes the whole part of r for certain; the fractional part is settled in pairs: two documents trade
words of their fractional copies, at random and with unchanged expectation, until one of them holds
a whole copy or none. What stays fractional after a block of documents goes on to the next level of
a tree of blocks, so the words a source gives meet its target to within one document, no block
outgrows a task, and a source holding most of the rows is spread over as many tasks as it needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.texts import let, read, settled, word_count, unused

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
BLOCK = 64


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Per source of ``sizes`` (source, size): ``n_docs``, ``source_size`` and its ``target``.

    Sources, ordered by code point with null last, weigh ``weights`` in turn and share the total
    size. A target stops at ``max_copies`` times its source's size and the excess goes to the others
    by weight: with sources ordered by cap per unit of weight, the capped ones are a prefix, found
    from running sums over the (one row per source) table.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = totals.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]),
                                                 F.pmod(position, F.lit(len(weights)))))
    everything = Window.partitionBy()
    before = Window.orderBy("ratio", "weight", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    onwards = Window.orderBy("ratio", "weight", F.col("source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    cap = F.col("source_size") * float(max_copies)
    # Capping a source that is over its cap raises the level of the rest, capping any other lowers it.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    levels = (weighted.withColumn("ratio", cap / F.col("weight")).withColumn("level", level)
              .withColumn("level", F.max("level").over(everything)))
    target = F.least(cap, F.coalesce("level", F.lit(0.0)) * F.col("weight"))
    return levels.select("source", "source_size", "n_docs", target.alias("target"))


def _uniform(*cols: Column) -> Column:
    """A number in [0, 1) that depends on ``cols`` alone."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _unit(key: Column, w: Column, p: Column) -> Column:
    return F.struct(w.alias("w"), key.alias("key"), p.alias("p"))


def _trade(a: Column, b: Column, seed: int) -> Column:
    """The two units after their trade; the first of the result holds a whole copy or none.

    ``up`` is the most words that can move from b to a, ``down`` from a to b. Moving ``up`` with
    probability down / (up + down) leaves both expectations unchanged.
    """
    up = F.least((1 - a["p"]) * a["w"], b["p"] * b["w"])
    down = F.least(a["p"] * a["w"], (1 - b["p"]) * b["w"])

    def settle(m: Column) -> Column:
        rise = _uniform(a["key"], b["key"], F.lit(seed)) * (m["up"] + m["down"]) < m["down"]
        a_ends = F.when(rise, (1 - a["p"]) * a["w"] <= b["p"] * b["w"]).otherwise(a["p"] * a["w"] <= (1 - b["p"]) * b["w"])
        moved = F.when(rise, m["up"]).otherwise(-m["down"])
        one, none = F.lit(1.0), F.lit(0.0)
        clip = lambda p: F.greatest(none, F.least(one, p))
        a_done = _unit(a["key"], a["w"], F.when(rise, one).otherwise(none))
        b_done = _unit(b["key"], b["w"], F.when(rise, none).otherwise(one))
        a_left = _unit(a["key"], a["w"], clip(a["p"] + moved / a["w"]))
        b_left = _unit(b["key"], b["w"], clip(b["p"] - moved / b["w"]))
        return F.when(a_ends, F.array(a_done, b_left)).otherwise(F.array(b_done, a_left))

    return let(F.struct(up.alias("up"), down.alias("down")), settle)


def _block_outcome(units: Column, seed: int) -> Column:
    """Trade through a block, largest documents first, so that smaller ones absorb what they leave:
    every unit but the last array element ends with p = 0 or 1."""
    def step(done: Column, unit: Column) -> Column:
        return let(_trade(F.element_at(done, -1), unit, seed),
                   lambda pair: F.concat(F.slice(done, 1, F.size(done) - 1), pair))

    return F.aggregate(F.slice(units, 2, F.size(units)), F.slice(units, 1, 1), step)


def round_copies(units: DataFrame, block: int = BLOCK, seed: int = 0) -> DataFrame:
    """Settle fractional copies: ``units`` (source, key, w > 0, 0 < p < 1) to (source, key, up 0 or 1).

    The sum of w * p of each source is kept to within one unit. Equal input gives equal output,
    however its rows are partitioned.
    """
    levels, rest, level = [], units, 0
    while True:
        n = F.col("n")
        counts = rest.groupBy(F.col("source").alias("of")).agg(F.count(F.lit(1)).alias("n"))
        blocks = F.ceil(n / block).cast("long")
        dealt = rest.join(counts, F.col("source").eqNullSafe(F.col("of"))).select(
            "source", (n <= block).alias("last"), _unit(F.col("key"), F.col("w"), F.col("p")).alias("u"),
            F.pmod(F.xxhash64("key", F.lit(seed), F.lit(level)), blocks).alias("block"))
        outcome = settled(dealt.groupBy("source", "last", "block").agg(F.sort_array(F.collect_list("u"), asc=False).alias("units"))
                          .select("source", "last", _block_outcome(F.col("units"), seed + level).alias("units")))
        done = outcome.select("source", F.explode(F.when(F.col("last"), F.col("units")).otherwise(
            F.slice("units", 1, F.size("units") - 1))).alias("u"))
        # The one unit that a source still has at the top of the tree takes its copy by chance.
        levels.append(done.select("source", "u.key", (_uniform(F.col("u.key"), F.lit(seed)) < F.col("u.p")).cast("int").alias("up")))
        rest = outcome.filter(~F.col("last")).select("source", F.element_at("units", -1).alias("u")).select("source", "u.*")
        level += 1
        if rest.isEmpty():
            return reduce(DataFrame.union, levels)


def row_key(docs: DataFrame) -> Column:
    """A hash of a document's id, source and text; rows equal in all three share one fate."""
    return F.xxhash64(*[F.col(c) for c in ("doc_id", "source", "text")])


def plan_copies(sizes: DataFrame, weights=WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """How often the mix takes each document: ``sizes`` (source, key, size) to one row per distinct
    key with ``copies``, ``source_size`` and ``target``.

    A document without words has no weight: it takes the whole part of its source's rate.
    """
    targets = source_targets(sizes, weights, max_copies).withColumnRenamed("source", "of")
    rate = F.least(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), F.lit(float(max_copies)))
    units = (sizes.groupBy("source", "key", "size").agg(F.count(F.lit(1)).alias("rows"))
             .join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("rate", rate).withColumn("whole", F.floor(F.col("rate") + 1e-9)))
    units = settled(units)
    fraction = F.col("rate") - F.col("whole")
    open_units = units.filter((fraction > 1e-9) & (F.col("size") > 0)).select(
        "source", "key", (F.col("size") * F.col("rows")).cast("double").alias("w"), fraction.alias("p"))
    ups = round_copies(open_units).select("key", "up")
    return units.join(ups, "key", "left").select(
        "key", (F.col("whole") + F.coalesce("up", F.lit(0))).cast("int").alias("copies"), "source_size", "target")


def mix(docs: DataFrame, weights=WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``docs`` (doc_id, text, source and others) with each row repeated as often as the mix takes it.

    Sources are weighed by number of words. Null sources are one source; an empty table stays empty.
    """
    key, times = unused(docs, "key"), unused(docs, "copies")
    keyed = docs.withColumn(key, row_key(docs))
    sizes = settled(keyed.select("source", F.col(key).alias("key"), word_count(F.col("text")).alias("size")))
    copies = plan_copies(sizes, weights, max_copies).filter("copies > 0").select(F.col("key").alias(key), F.col("copies").alias(times))
    repeated = keyed.join(copies, key)
    return repeated.select(*[keyed[f"`{c}`"] for c in docs.columns], F.explode(F.sequence(F.lit(1), F.col(times))).alias(key)).drop(key)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it."""
    docs = read(spark, tables_dir, "documents")
    sized = settled(docs.select("doc_id", "source", row_key(docs).alias("key"), word_count(F.col("text")).alias("size")))
    return sized.join(plan_copies(sized.select("source", "key", "size")), "key").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
