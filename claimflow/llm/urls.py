"""URL filters: host and path rules first, then a character language-model ratio.

Two character models are learned from the URLs that the rules accept and reject. A URL that no rule
fits is judged by how much likelier the first model finds its characters than the second, per
character, against a threshold calibrated on URLs that the models did not learn from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.texts import LOWER, UPPER, let, read, settled, unused

#: Verdict, host and path. A rule fits its host and all subdomains if the path starts with the rule's.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

LONGEST = 5  # characters of the longest n-gram: one and its context of up to four
PRIOR = 2.0  # weight of the next shorter context's estimate
BROADCAST_ROWS = 1_000_000  # of an n-gram and a number each, so at most some 60 MB


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def ruling(host: Column, path: Column, rules=RULES) -> Column:
    """A struct of the longest fitting rule and its verdict; null fields if none fits."""
    out = F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        out = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def ngrams(text: Column) -> Column:
    """All n-grams of up to ``LONGEST`` characters; a text starts after a mark and ends with one."""
    marked = F.split(F.concat(F.lit("\x02"), text, F.lit("\x03")), "")

    def of_length(characters: Column, n: int) -> Column:
        starts = F.slice(characters, 1, F.greatest(F.size(characters) - (n - 1), F.lit(0)))
        return F.transform(starts, lambda c, i: F.concat(c, *[F.get(characters, i + k) for k in range(1, n)]))

    return let(marked, lambda characters: F.flatten(F.array(*[of_length(characters, n) for n in range(1, LONGEST + 1)])))


def ngram_ratios(labelled: DataFrame, least: int = 2) -> DataFrame:
    """Learn from ``labelled`` (text, accepted): one row per n-gram with ``ratio``, what it adds to a
    text's log-likelihood ratio.

    A character's probability in its context mixes its share there with the estimate of the next
    shorter context. The order varies: only n-grams seen ``least`` times are kept, and a row holds
    the difference to its own suffix, so adding up the rows of a text counts, at each character, the
    longest context known.
    """
    grams = labelled.select("accepted", F.explode(ngrams(F.col("text"))).alias("gram"))
    yes = F.col("accepted").cast("int")
    counts = settled(grams.groupBy("gram").agg(F.sum(yes).alias("yes"), F.sum(1 - yes).alias("no")).filter(
        (F.col("yes") + F.col("no") >= least) | (F.length("gram") == 1)))
    characters = counts.filter(F.length("gram") == 1)
    totals = characters.agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"), F.count(F.lit(1)).alias("kinds"))
    smoothed = lambda n, of, below: (F.col(n) + PRIOR * below) / (F.col(of) + PRIOR)
    # The totals are one row.
    model = characters.join(F.broadcast(totals)).select("gram", *[smoothed(side, f"all_{side}", 1 / F.col("kinds")).alias(f"p_{side}") for side in ("yes", "no")])
    log_ratio = lambda yes, no: F.ln(F.col(yes) / F.col(no))
    levels = [model.select("gram", log_ratio("p_yes", "p_no").alias("ratio"))]
    for n in range(2, LONGEST + 1):
        found = counts.filter(F.length("gram") == n)
        contexts = found.groupBy(F.expr("left(gram, length(gram) - 1)").alias("context")).agg(F.sum("yes").alias("of_yes"), F.sum("no").alias("of_no"))
        shorter = model.select(F.col("gram").alias("suffix"), F.col("p_yes").alias("b_yes"), F.col("p_no").alias("b_no"))
        joined = (found.withColumn("context", F.expr("left(gram, length(gram) - 1)")).withColumn("suffix", F.expr("substring(gram, 2)"))
                  .join(contexts, "context").join(shorter, "suffix"))
        level = settled(joined.select("gram", "b_yes", "b_no", *[smoothed(side, f"of_{side}", F.col(f"b_{side}")).alias(f"p_{side}") for side in ("yes", "no")]))
        levels.append(level.select("gram", (log_ratio("p_yes", "p_no") - log_ratio("b_yes", "b_no")).alias("ratio")))
        model = level
    return settled(reduce(DataFrame.union, levels))


def score(texts: DataFrame, ratios: DataFrame) -> DataFrame:
    """``texts`` (text) with ``score``: the log-likelihood ratio per character, 0 where nothing is known."""
    if ratios.count() <= BROADCAST_ROWS:
        ratios = F.broadcast(ratios)
    # Texts are short and their n-grams many, so the few partitions that would do for the texts are too few here.
    spread = texts.repartition(4 * texts.sparkSession.sparkContext.defaultParallelism, "text")
    grams = spread.select("text", F.explode(ngrams(F.col("text"))).alias("gram"))
    sums = grams.join(ratios, "gram").groupBy("text").agg(F.sum("ratio").alias("sum"))
    return texts.join(sums, "text", "left").select("text", (F.coalesce("sum", F.lit(0.0)) / (F.length("text") + 1)).alias("score"))


def calibrate(scored: DataFrame, tail: float = 0.05) -> float:
    """The threshold midway between the low tail of accepted and the high tail of rejected scores
    (``scored``: accepted, score); 0 unless there are both."""
    low, high = scored.agg(F.percentile_approx(F.when(F.col("accepted"), F.col("score")), tail, 10_000),
                           F.percentile_approx(F.when(~F.col("accepted"), F.col("score")), 1 - tail, 10_000)).first()
    return 0.0 if low is None or high is None else (low + high) / 2


def judge(pages: DataFrame, rules=RULES) -> DataFrame:
    """``pages`` (url and others) with ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    A null url, or one without ``://``, has an empty host and path and is judged by the models like
    any other. Columns of those names in the input are replaced. Rows with equal urls get equal verdicts,
    and a score at the threshold allows.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "score")]
    split = pages.select(*kept, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule, text = unused(split, "ruling"), unused(split, "text")
    ruled = split.withColumn(rule, ruling(F.col("host"), F.col("path"), rules)).withColumn(text, F.concat("host", "path"))
    texts = settled(ruled.groupBy(F.col(text).alias("text")).agg(F.min(f"{rule}.verdict").alias("verdict")))
    labels = texts.filter("verdict is not null").select("text", (F.col("verdict") == "allow").alias("accepted"))
    calibrating = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    scores = settled(score(texts.select("text"), ngram_ratios(labels.filter(~calibrating))))
    threshold = calibrate(labels.filter(calibrating).join(scores, "text"))
    judged = F.when(F.col("score") >= threshold, F.lit("allow")).otherwise(F.lit("block"))
    return ruled.join(scores.withColumnRenamed("text", text), text).select(
        *kept, "host", "path", F.col(f"{rule}.rule").alias("rule"), F.coalesce(f"{rule}.verdict", judged).alias("verdict"), "score")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict."""
    return judge(read(spark, tables_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict", "score")
