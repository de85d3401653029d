"""Near-duplicate lines across documents by a segment-partition edit join.

A line is split into one segment more than the edits allowed, so a line within that many edits holds
at least one of its segments unchanged, nearly at the same place. Lines are indexed by length and
segment, and probe the index with the few substrings that can match; candidates are verified by an
edit distance that follows only the diagonals near the main one, all at once as bits of a number.

Where many lines share a segment but are not alike, as lines made from one pattern do, they are split
again into many more segments, all but one of which must then match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.linking import link
from claimflow.llm.texts import SPACES, let, read, settled

EDITS = 1
LEAST_CHARS = 40  # shorter lines repeat only when equal
FINE_PARTS = 16


def lines_of(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) to (doc_id, line_no, line), without blank lines."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).filter(
        F.length(F.trim("line", F.lit(SPACES))) > 0)


def segment_keys(line: Column, edits: int = EDITS) -> Column:
    """A line's own segments and the substrings with which it probes lines up to ``edits`` shorter.

    Segment i of a line of length l starts at i * l // (edits + 1). A substring that is moved by more
    than the edits before it, or leaves more for the rest than the edits after it, cannot belong to
    an alignment and is left out.
    """
    parts, keys = edits + 1, []
    size = F.length(line)
    for less in range(edits + 1):
        length = size - less
        for i in range(parts):
            start = F.floor(length * i / parts).cast("int")
            end = F.floor(length * (i + 1) / parts).cast("int")
            for moved in range(max(-i, less - (edits - i)), min(i, less + (edits - i)) + 1):
                keys.append(F.xxhash64(length, F.lit(i), F.substring(line, start + (1 + moved), end - start)))
    return F.array_distinct(F.array(*keys))


def surrounding_keys(line: Column, parts: int = FINE_PARTS) -> Column:
    """For lines one edit apart: the text around each of ``parts`` segments, of which lines that close
    have one in common. The text before a segment counts from the line's start, the text after it
    from the line's end, so a longer line finds lines that lack one of its characters."""
    def around(length: Column, i: Column) -> Column:
        start, end = (F.floor(length * (i + k) / parts).cast("int") for k in (0, 1))
        return F.xxhash64(length, i, F.left(line, start), F.right(line, length - end))

    segments = F.sequence(F.lit(0), F.lit(parts - 1))
    return F.concat(*[F.transform(segments, lambda i, less=less: around(F.length(line) - less, i)) for less in (0, 1)])


def differing_parts(a: Column, b: Column) -> Column:
    """``a`` and ``b`` without most of what they begin and end with in common, which costs no edits."""
    sizes = F.array(*[F.lit(1 << k) for k in range(16, 2, -1)])
    pair = lambda x, y: F.struct(x.alias("a"), y.alias("b"))
    front = F.aggregate(sizes, pair(a, b), lambda p, s: F.when(
        F.left(p["a"], s) == F.left(p["b"], s),
        pair(F.substring(p["a"], s + 1, F.length(p["a"])), F.substring(p["b"], s + 1, F.length(p["b"])))).otherwise(p))
    cut = lambda x, s: F.left(x, F.greatest(F.length(x) - s, F.lit(0)))
    return F.aggregate(sizes, front, lambda p, s: F.when(
        F.right(p["a"], s) == F.right(p["b"], s), pair(cut(p["a"], s), cut(p["b"], s))).otherwise(p))


def within_edits(a: Column, b: Column, edits: int = EDITS) -> Column:
    """Whether ``a`` and ``b`` are at most ``edits`` edits apart.

    For each number of edits a bit mask says which diagonals it can have reached; bit ``edits`` is the
    main diagonal. A character of ``b`` keeps the diagonals on which ``a`` has the same character; an
    edit moves on along a diagonal or to a neighbouring one.
    """
    width = 2 * edits + 1
    full = (1 << width) - 1

    def distance(p: Column) -> Column:
        letters, others = F.split(p["a"], ""), F.split(p["b"], "")

        def step(x: Column, y: Column) -> Column:
            def advance(masks: Column, j: Column) -> Column:
                same = F.lit(0)
                for d in range(width):
                    at = j + (d - edits)
                    same = same.bitwiseOR(F.when((at >= 0) & (F.get(x, at) == F.get(y, j)), F.lit(1 << d)).otherwise(F.lit(0)))

                def moved(m: Column) -> Column:
                    old = [masks[e] for e in range(edits + 1)]
                    new = [old[0].bitwiseAND(m)]
                    new += [old[e].bitwiseAND(m).bitwiseOR(old[e - 1]).bitwiseOR(F.shiftright(old[e - 1], 1)) for e in range(1, edits + 1)]
                    return F.array(*new)

                return let(let(same, moved), spread)

            def spread(n: Column) -> Column:
                out = [n[0]]
                for e in range(1, edits + 1):
                    out.append(n[e].bitwiseOR(out[e - 1]).bitwiseOR(F.shiftleft(out[e - 1], 1)).bitwiseAND(F.lit(full)))
                return F.array(*out)

            start = spread(F.array(*[F.lit(1 << edits)] + [F.lit(0)] * edits))
            count = F.length(p["b"])
            ends = F.when(count > 0, F.aggregate(F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0))), start, advance)).otherwise(start)
            last = F.length(p["a"]) - count + edits
            return F.when(F.abs(F.length(p["a"]) - count) > edits, F.lit(False)).otherwise(
                ends[edits].bitwiseAND(F.element_at(F.array(*[F.lit(1 << d) for d in range(width)]), last + 1)) != 0)

        return let(letters, lambda x: let(others, lambda y: step(x, y)))

    return let(differing_parts(a, b), distance)


def line_classes(docs: DataFrame, edits: int = EDITS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Lines that occur more than once in ``docs`` (doc_id, text), exactly or within ``edits`` edits.

    One row per occurrence: ``doc_id``, ``line_no`` (from 0), ``class_id``, and ``first``, true for the
    occurrence with the smallest doc_id and line_no, which a clean-up keeps. Blank lines and null
    texts have no rows; rows that repeat a document repeat its lines.
    """
    occurrences = settled(lines_of(docs).select("doc_id", "line_no", F.xxhash64("line").alias("node"), F.length("line").alias("n")))
    distinct = lines_of(docs).select("line").filter(F.length("line") >= least_chars)

    def postings(lines: DataFrame, keys: Column) -> DataFrame:
        hashed = lines.select(F.xxhash64("line").alias("node"), F.length("line").alias("n"), keys.alias("keys"))
        return hashed.distinct().select(F.explode("keys").alias("key"), "node", "n", F.lit(0).alias("rank"))

    texts = None

    def verify(pairs: DataFrame) -> DataFrame:
        nonlocal texts
        candidates = settled(pairs.filter(F.abs(F.col("n_a") - F.col("n_b")) <= edits).select("a", "b").distinct())
        if texts is None:  # The first pairs hold every line that shares a segment; later ones are among these.
            nodes = candidates.select(F.explode(F.array("a", "b")).alias("node")).distinct()
            texts = settled(distinct.select(F.xxhash64("line").alias("node"), "line").join(nodes, "node", "left_semi").distinct())
        return (candidates.join(texts.select(F.col("node").alias("a"), F.col("line").alias("line_a")), "a")
                .join(texts.select(F.col("node").alias("b"), F.col("line").alias("line_b")), "b")
                .filter(within_edits(F.col("line_a"), F.col("line_b"), edits)).select("a", "b"))

    def verify_apart(apart: DataFrame) -> DataFrame:
        lines = texts.join(apart.select("node").distinct(), "node", "left_semi")
        return link(postings(lines, surrounding_keys(F.col("line"))), verify)[1]

    roots, _ = link(postings(distinct, segment_keys(F.col("line"), edits)), verify, verify_apart if edits == 1 else None)
    classed = occurrences.join(roots, "node", "left").withColumn("class_id", F.coalesce("root", "node"))
    firsts = classed.groupBy("class_id").agg(F.count(F.lit(1)).alias("size"), F.min(F.struct("doc_id", "line_no")).alias("least")).filter("size > 1")
    return classed.join(firsts, "class_id").select(
        "doc_id", "line_no", "class_id", F.struct("doc_id", "line_no").eqNullSafe(F.col("least")).alias("first"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every occurrence of a line that repeats within or across documents."""
    return line_classes(read(spark, tables_dir, "documents").select("doc_id", "text"))
