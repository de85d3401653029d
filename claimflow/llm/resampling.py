"""Importance resampling: draw the documents whose words look most like those of a target corpus.

Runs of one and two words are hashed into buckets. A bucket gains by how much more of the target's
features it holds than of the documents'. A document's weight is the mean gain of its features, and a
random number fixed by its id is added, so that the highest scores are a sample without replacement.

Weights are exact whole numbers, summed by bits: bit k of a document's bucket counts makes one plane of as
many bits as there are buckets, and so does bit j of the gains. The bits that two planes share,
counted and multiplied by 2^(j + k), add up to the sum of counts times gains.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.texts import read, settled
from claimflow.operators.common import global_row_number

BUCKETS = 10_000
PLANE_BYTES = -(-BUCKETS // 64) * 8
PERCENT = 25
LEAST_WORDS = 20
SEED = 7
ROWS = 64  # documents whose bucket counts are held at a time

#: Digits, lower-case letters and all bytes of other alphabets are kept, A-Z lower-cased; the rest divides words.
PLAIN = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
CHECKED_LENGTH = 64  # bytes of a word up to which checksums are joined by table


def _steps() -> np.ndarray:
    """What n further zero bytes make of each byte of a checksum, for n from 0 to CHECKED_LENGTH.

    A checksum is linear: that of two texts one after another is the first one's, moved on by the second
    one's length, with the second one's added by exclusive or.
    """
    single = np.array([crc32(bytes([v])) ^ crc32(b"\0") for v in range(256)], dtype=np.uint32)
    at = np.arange(256, dtype=np.uint32)[None, :] << (np.arange(4, dtype=np.uint32)[:, None] * np.uint32(8))
    steps = [at]
    for _ in range(CHECKED_LENGTH):
        steps.append((steps[-1] >> np.uint32(8)) ^ single[steps[-1] & np.uint32(255)])
    return np.array(steps)


STEPS = _steps()


def _moved(sums: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    parts = [STEPS[lengths, i, (sums >> np.uint32(8 * i)) & np.uint32(255)] for i in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


def feature_buckets(text: str | None) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each word and each pair of neighbours."""
    words = (text or "").encode("utf-8", "replace").translate(PLAIN).split()
    if not words:
        return 0, np.empty(0, dtype=np.int64)
    sums = np.fromiter(map(crc32, words), dtype=np.uint32, count=len(words))
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))[1:]
    spaced = _moved(sums[:-1], 1) ^ np.uint32(crc32(b" "))
    pairs = _moved(spaced, np.minimum(lengths, CHECKED_LENGTH)) ^ sums[1:]
    for i in np.flatnonzero(lengths > CHECKED_LENGTH):
        pairs[i] = crc32(words[i + 1], int(spaced[i]))
    return len(words), (np.concatenate([sums, pairs]) % np.uint32(BUCKETS)).astype(np.int64)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` each bucket holds, summed in every task first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(feature_buckets(text.as_py())[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], names=["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in sums.collect():  # one row per bucket
        counts[bucket] = n
    return counts


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over that in the documents, rounded
    down. One feature more in every bucket keeps empty ones finite."""
    own_sum, target_sum = float(own.sum()) + len(own), float(target.sum()) + len(own)
    return np.array([math.floor(1000 * math.log((t + 1.0) * own_sum / ((s + 1.0) * target_sum)))
                     for s, t in zip(own.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def planes(numbers: np.ndarray, bits: int) -> np.ndarray:
    """Rows of numbers to (bits, rows, words of 64 bits): plane k holds bit k of every number."""
    out = np.zeros((bits, len(numbers), PLANE_BYTES), dtype=np.uint8)
    for k in range(bits):
        packed = np.packbits(((numbers >> k) & 1).astype(np.uint8), axis=1)
        out[k, :, :packed.shape[1]] = packed
    return out.view(np.uint64)


def gain_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The gains as planes with their factors: a negative one for the sign, powers of two for the others."""
    bits = int(np.abs(gains).max()).bit_length()
    factors = [2 ** j for j in range(bits)] + [-2 ** bits]
    return [(f, p[0]) for f, p in zip(factors, planes(gains[None, :], bits + 1), strict=True)]


def gain_sums(counts: np.ndarray, of_gains: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """The sum of counts times gains of every row of bucket counts."""
    total = np.zeros(len(counts), dtype=np.int64)
    for k, plane in enumerate(planes(counts, int(counts.max(initial=0)).bit_length())):
        for factor, gains in of_gains:
            total += (factor << k) * np.bitwise_count(plane & gains).sum(axis=1, dtype=np.int64)
    return total


def luck(doc_id: Column, seed: int = SEED) -> Column:
    """A document's random addition, fixed by its id (a null one counts as empty text)."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((h + 0.5) / 4294967296.0))).cast("long")


def weigh(docs: DataFrame, target: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features``, ``weight`` and ``score``, replacing columns of these names.

    Both tables have a ``text``. A null or empty text and one without words have weight 0.
    """
    of_gains = docs.sparkSession.sparkContext.broadcast(gain_planes(bucket_gains(bucket_counts(docs), bucket_counts(target))))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weights(texts: pd.Series) -> pd.DataFrame:
        parts = []
        for start in range(0, len(texts), ROWS):
            found = [feature_buckets(t) for t in texts.iloc[start:start + ROWS]]
            counts = np.stack([np.bincount(f, minlength=BUCKETS) for _, f in found])
            n = np.array([len(f) for _, f in found], dtype=np.int64)
            parts.append(pd.DataFrame({"n_words": [w for w, _ in found], "n_features": n,
                                       "weight": gain_sums(counts, of_gains.value) // np.maximum(n, 1)}))
        return pd.concat(parts) if parts else pd.DataFrame({c: pd.Series(dtype="int64") for c in ("n_words", "n_features", "weight")})

    new = ("n_words", "n_features", "weight", "score")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in new]
    found = docs.select(*kept, weights("text").alias("score"))
    return found.select(*kept, *[F.col(f"score.{c}").alias(c) for c in new[:3]],
                        (F.col("score.weight") + luck(F.col("doc_id"), seed)).alias("score"))


def ranked(weighed: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """``weighed`` (doc_id, n_words, score, ...) with ``rank`` for the drawn documents and null for others.

    Of the documents with at least ``least_words`` words, ``percent`` % with the highest scores are drawn,
    ties to smaller ids. Repeated rows count and rank one by one.
    """
    rows = settled(weighed)  # numbers only: they are sorted, the texts are not
    fit = F.col("n_words") >= least_words
    drawn = percent * rows.filter(fit).count() // 100
    ordered = rows.withColumns({"_unfit": (~fit).cast("int"), "_down": -F.col("score")})
    placed = global_row_number(ordered, ["_unfit", "_down", "doc_id"], "rank")
    return placed.select(*rows.columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """The drawn documents, with ``n_words``, ``n_features``, ``weight`` and ``score``.

    The last drawn score and id are the bound that all documents are held to, so no text is moved. Rows
    that repeat the last drawn document are drawn with it.
    """
    weighed = weigh(docs, target)
    last = ranked(weighed.select("doc_id", "n_words", "score"), percent, least_words).agg(F.max_by(F.struct("score", "doc_id"), "rank")).first()[0]
    if last is None:
        return weighed.limit(0)
    at_last = (F.col("score") == last["score"]) & (F.col("doc_id").isNull() | (F.col("doc_id") <= F.lit(last["doc_id"])))
    return weighed.filter((F.col("n_words") >= least_words) & ((F.col("score") > last["score"]) | at_last))


def target_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight and score against the benchmark's texts, and its rank if it's drawn."""
    weighed = weigh(read(spark, tables_dir, "documents").select("doc_id", "text"), read(spark, tables_dir, "benchmark"))
    return ranked(weighed.drop("text")).select("doc_id", "n_features", "weight", "score", "rank")
