"""Phrases whose words stand together more often than apart, from counts of all runs of up to four words.

Counting follows the vertical partitioning of suffix trees: two scans find the word prefixes that occur
often enough, prefixes are put into groups that each fit a memory budget, and the third scan sends every
suffix of the corpus that begins with such a prefix, cut to four words, to its group. There, sorted
suffixes are a subtree, and a phrase's count is the total of the leaves below it. Suffixes that occur
again within a batch are sent once with their number.

A language's words are counted apart from those of others. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.bits import BITS, BLOCK_BITS, blocks
from claimflow.llm.texts import read, settled

LEAST = 30            # occurrences of a phrase
DEPTH = 4             # words of a phrase
CONTAINED = 80        # percent of a phrase's occurrences that lie in a longer one, from which it's dropped
TOP = 2000            # phrases reported for a language
PREFIX_BITS = 16      # of a word's hash that name its prefix bucket
GROUP_ROWS = 1 << 20  # suffixes of a subtree group
LIST_TOKENS = 1 << 19  # tokens that a task hashes at a time
UNKNOWN = "und"
SUFFIX = [f"w{i + 1}" for i in range(DEPTH)]

#: Punctuation and line ends divide pieces, a tab is a space, and A-Z are lower-cased.
PIECES = bytes.maketrans(b".,;:!?\x0b\x0c\r\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n" * 9 + b" abcdefghijklmnopqrstuvwxyz")
END = b"\n"


def tokens(text: str | None) -> list[bytes]:
    """The words of a text, with END between its pieces and after the last."""
    plain = (text or "").encode("utf-8", "replace").translate(PIECES).replace(END, b" \n ")
    return [*filter(None, plain.split(b" ")), END]


def keys(found: list[bytes]) -> np.ndarray:
    """An odd 64-bit hash of each word, and 0 for END."""
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, found)), dtype=">u8").astype(np.uint64) | np.uint64(1)
    hashes[hashes == END_KEY] = 0
    return hashes


END_KEY = np.uint64(xxhash.xxh64_intdigest(END) | 1)


def mixed(*parts: np.ndarray) -> np.ndarray:
    """One hash of several, in order."""
    out = np.zeros(1, dtype=np.uint64)
    for part in parts:
        out = (out ^ (out >> np.uint64(32)) ^ part) * np.uint64(0x9E3779B97F4A7C15)
    return out ^ (out >> np.uint64(29))


def pair_keys(first: np.ndarray, second: np.ndarray, lang: str) -> np.ndarray:
    """A hash of each pair of words in a language, led by the prefix bucket of the first one."""
    low = mixed(np.full(1, xxhash.xxh64_intdigest(lang), dtype=np.uint64), first, second) >> np.uint64(PREFIX_BITS)
    return (first >> np.uint64(64 - PREFIX_BITS) << np.uint64(64 - PREFIX_BITS)) | low


def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """The tokens of all texts of each language in a batch of (lang, text), whole texts in lists of about
    ``LIST_TOKENS``."""
    found: dict[str, list[bytes]] = {}
    for lang, text in zip(batch.column(0), batch.column(1), strict=True):
        name = lang.as_py() or UNKNOWN
        found.setdefault(name, []).extend(tokens(text.as_py()))
        if len(found[name]) >= LIST_TOKENS:
            yield name, found.pop(name)
    while found:
        yield found.popitem()


def word_counts(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """(lang, word, key, n) of every word with ``least`` occurrences; the row without a word has the sum of all."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of_lang: dict[str, Counter] = {}
            for lang, found in by_language(batch):
                of_lang.setdefault(lang, Counter()).update(found)
            for lang, counts in of_lang.items():
                del counts[END]
                words, n = list(counts), list(counts.values())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * (len(words) + 1)), pa.array([*(w.decode("utf-8", "replace") for w in words), None], pa.string()),
                     pa.array([*keys(words).view(np.int64).tolist(), 0], pa.int64()), pa.array([*n, sum(n)], pa.int64())],
                    names=["lang", "word", "key", "n"])

    counts = docs.select("lang", "text").mapInArrow(count, "lang string, word string, key long, n long")
    return counts.groupBy("lang", "word", "key").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | F.col("word").isNull())


def seen_often(hashes: DataFrame) -> Broadcast:
    """The column ``key`` as a table of bits, of one size for any number of rows."""
    table = np.zeros((BITS // BLOCK_BITS, BLOCK_BITS // 8), dtype=np.uint8)
    for block, bits in blocks(hashes, "key").collect():
        table[block - 1] = np.frombuffer(bits, dtype=np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(table.reshape(-1))


def passes(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(BITS - 1)
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 != 0


def pair_counts(docs: DataFrame, often: Broadcast, least: int = LEAST) -> DataFrame:
    """(key, n) of every pair of neighbouring words with ``least`` occurrences in a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, found in by_language(batch):
                k = keys(found)
                known = passes(often.value, k >> np.uint64(1)) & (k != 0)
                at = np.flatnonzero(known[:-1] & known[1:])
                pairs, n = np.unique(pair_keys(k[at], k[at + 1], lang), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(n.astype(np.int64))], names=["key", "n"])

    return docs.select("lang", "text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def prefix_groups(pairs: DataFrame, group_rows: int = GROUP_ROWS) -> np.ndarray:
    """Each prefix bucket's first group and number of groups, so that no group has many more suffixes than
    ``group_rows``. Small buckets share a group; a larger one is divided by the words after the prefix."""
    sizes = pairs.groupBy(F.shiftrightunsigned("key", 64 - PREFIX_BITS).alias("prefix")).agg(F.sum("n").alias("n"))
    groups = np.zeros((1 << PREFIX_BITS, 2), dtype=np.int64)
    group, filled = 0, 0
    for prefix, n in sorted(map(tuple, sizes.collect())):  # at most one row per bucket
        if filled + n > group_rows:
            group, filled = group + 1, 0
        parts = -(-n // group_rows)
        groups[prefix] = group, parts
        group, filled = (group + parts - 1, group_rows) if parts > 1 else (group, filled + n)
    return groups


def suffixes(docs: DataFrame, often: Broadcast, groups: Broadcast) -> DataFrame:
    """(part, lang, w1 to w4, n): every suffix that begins with a frequent pair, cut before the first word
    that makes no frequent pair with the one before it (0 stands for no word)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, found in by_language(batch):
                k = np.concatenate([keys(found), np.zeros(DEPTH, dtype=np.uint64)])
                on = np.concatenate([(k[:-1] != 0) & (k[1:] != 0) & passes(often.value, pair_keys(k[:-1], k[1:], lang)), [False]])
                at = np.flatnonzero(on)
                rows, whole = [k[at]], np.ones(len(at), dtype=bool)
                for i in range(1, DEPTH):
                    whole = whole & on[at + i - 1]
                    rows.append(np.where(whole, k[at + i], np.uint64(0)))
                _, first, n = np.unique(mixed(*rows), return_index=True, return_counts=True)
                rows = [r[first] for r in rows]
                start, parts = groups.value[(rows[0] >> np.uint64(64 - PREFIX_BITS)).astype(np.int64)].T
                part = start + (mixed(rows[1], rows[2]) % np.maximum(parts, 1).astype(np.uint64)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(part), pa.array([lang] * len(n), pa.string()), *[pa.array(r.view(np.int64)) for r in rows],
                                                  pa.array(n.astype(np.int64))], names=["part", "lang", *SUFFIX, "n"])

    return docs.select("lang", "text").mapInArrow(cut, f"part long, lang string, {', '.join(f'{w} long' for w in SUFFIX)}, n long")


def subtree(table: pa.Table) -> pa.Table:
    """The phrases of two to four words below one group's prefixes, with the total of their leaves."""
    words = [table.column(w).to_numpy() for w in SUFFIX]
    order = np.lexsort(words[::-1])
    words, n = [w[order] for w in words], table.column("n").to_numpy()[order]
    changes = np.zeros(len(n), dtype=bool)
    changes[:1] = True
    found, totals = [], []
    for depth, word in enumerate(words, 1):
        changes[1:] |= word[1:] != word[:-1]
        starts = np.flatnonzero(changes)
        inner = word[starts] != 0  # others end above this depth
        if depth > 1:
            totals.append(np.add.reduceat(n, starts)[inner])
            found.append([w[starts][inner] if i < depth else np.zeros(inner.sum(), dtype=np.int64) for i, w in enumerate(words)])
    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
    return pa.table({"lang": pa.array([table.column("lang")[0].as_py()] * len(columns[0]), pa.string()), **dict(zip(SUFFIX, columns, strict=True)),
                     "n": np.concatenate(totals)})


def phrase_counts(docs: DataFrame, least: int = LEAST, group_rows: int = GROUP_ROWS) -> tuple[DataFrame, DataFrame]:
    """``word_counts`` of ``docs`` (lang, text), and (lang, phrase, a) of every phrase of two to four words
    with ``least`` occurrences, a phrase being the array of its words' keys."""
    words = settled(word_counts(docs, least))
    frequent = seen_often(words.filter("word IS NOT NULL").select(F.shiftrightunsigned("key", 1).alias("key")))
    pairs = settled(pair_counts(docs, frequent, least))
    groups = docs.sparkSession.sparkContext.broadcast(prefix_groups(pairs, group_rows))
    nodes = suffixes(docs, seen_often(pairs), groups).groupBy("part", "lang").applyInArrow(
        subtree, f"lang string, {', '.join(f'{w} long' for w in SUFFIX)}, n long")
    # A prefix that was divided has its two-word phrases in several groups.
    phrases = nodes.groupBy("lang", *SUFFIX).agg(F.sum("n").alias("a")).filter(F.col("a") >= least)
    return words, settled(phrases.select("lang", F.filter(F.array(*SUFFIX), lambda w: w != 0).alias("phrase"), "a"))


def cut_scores(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrases`` with l, r and score of the cut that scores lowest: how often its first words, its other
    words and the whole occur, as floor(2,000,000 a / (l + r)). Products are exact beyond 64 bits."""
    counts = phrases.select("lang", "phrase", F.col("a").alias("n")).unionByName(
        words.filter("word IS NOT NULL").select("lang", F.array("key").alias("phrase"), "n"))
    cuts = phrases.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.slice("phrase", F.lit(1), F.col("k")).alias("head"), F.slice("phrase", F.col("k") + 1, F.size("phrase")).alias("tail"))
    both = (cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
            .join(counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"]))
    score = F.expr("(CAST(2000000 AS DECIMAL(18,0)) * CAST(a AS DECIMAL(19,0))) div (CAST(l AS DECIMAL(38,0)) + r)")
    best = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return both.groupBy("lang", "phrase", "a").agg(best).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def standing_alone(phrases: DataFrame, contained: int = CONTAINED) -> DataFrame:
    """``phrases`` (lang, phrase, a) without those of which ``contained`` % lie inside one longer phrase."""
    size, one = F.size("phrase"), F.lit(1)
    parts = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(one, size - n + 1), lambda start: F.slice("phrase", start, n))))
    inner = phrases.filter(size > 2).select("lang", F.explode(parts).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    own = phrases.join(inner, ["lang", "phrase"], "left")
    exact = [F.col(c).cast("decimal(20,0)") for c in ("most", "a")]
    return own.filter(F.col("most").isNull() | (exact[0] * 100 < exact[1] * contained)).select("lang", "phrase", "a")


def collocations(docs: DataFrame, least: int = LEAST, contained: int = CONTAINED, top: int = TOP,
                 group_rows: int = GROUP_ROWS) -> DataFrame:
    """The ``top`` phrases of every language in ``docs`` (lang, text): lang, rank, phrase, a, l, r, n, score.

    A missing language is ``und``; null and empty texts have no words. Repeated rows count each time.
    Phrases of equal score go by a, then by their text. Other columns of ``docs`` are not read.
    """
    words, phrases = phrase_counts(docs, least, group_rows)
    scored = settled(cut_scores(phrases, words).join(standing_alone(phrases, contained).select("lang", "phrase"), ["lang", "phrase"], "left_semi"))
    by_score = [F.col("score").desc(), F.col("a").desc()]
    # Every task passes on its first phrases of a language only; those that tie with the last one stay for their text.
    close = scored.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*by_score))).filter(F.col("place") <= top)
    spelled = (close.select("*", F.posexplode("phrase").alias("at", "key")).join(words.select("lang", "key", "word"), ["lang", "key"])
               .groupBy("lang", "phrase", "a", "l", "r", "score").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
               .withColumn("phrase", F.array_join("words.word", " ")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*by_score, "phrase"))
    totals = words.filter("word IS NULL").select("lang", F.col("n").alias("n"))
    return spelled.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= top).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def top_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of all documents that stand out most in each language."""
    return collocations(read(spark, tables_dir, "documents"))
