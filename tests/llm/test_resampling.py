"""Importance resampling against the plain formula, term by term, on small and odd texts."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from claimflow.llm import resampling

# Made-up texts: long words, other alphabets, punctuation, repeats, no words, null.
TEXTS = ["The cat sat on the mat. " * 12, "ÉCOLE été, 'naïve' " * 9 + "x" * 200 + " end " + "語" * 50, "", None, "... !", "one",
         "a b c d e f g h i j k l m n o p q r s t", "a b c d e f g h i j k l m n o p q r s t", "0 1 2 3 4 5 6 7 8 9 " * 40, "word " * 5000]
TARGET = ["the cat and the dog", "", None, "été 1 2 3"]


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def _expected(rows, target, percent=25):
    own, aim = Counter(), Counter()
    for _, text in rows:
        own.update(_features(text)[1])
    for text in target:
        aim.update(_features(text)[1])
    s_all, t_all = sum(own.values()), sum(aim.values())
    out = []
    for doc_id, text in rows:
        n_words, found = _features(text)
        gains = [math.floor(1000 * math.log((aim[b] + 1) * (s_all + 10000) / ((own[b] + 1) * (t_all + 10000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))])
    fit = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    drawn = fit[:percent * len(fit) // 100]
    return [(*r, next((i + 1 for i, d in enumerate(drawn) if d is r), None)) for r in out]


def _tables(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("old"))
    return docs, spark.createDataFrame([(t,) for t in TARGET], "text string")


def test_weights_scores_and_ranks_equal_the_plain_formula(spark):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(43)] + [(99, TEXTS[0] + str(i)) for i in range(1)]
    docs, target = _tables(spark, rows)
    got = resampling.ranked(resampling.weigh(docs, target).drop("text")).collect()
    assert sorted((r.doc_id, r.n_words, r.n_features, r.weight, r.score, r.rank) for r in got) == sorted(_expected(rows, TARGET))
    drawn = {r[0] for r in _expected(rows, TARGET) if r[5]}
    assert drawn and {r.doc_id for r in resampling.resample(docs, target).collect()} == drawn


def test_empty_tables_and_missing_ids(spark):
    docs, target = _tables(spark, [])
    assert resampling.ranked(resampling.weigh(docs, target).drop("text")).count() == resampling.resample(docs, target).count() == 0
    docs, _ = _tables(spark, [(None, TEXTS[0]), (None, TEXTS[0]), (None, TEXTS[6]), (1, TEXTS[6])])
    assert sorted(filter(None, (r.rank for r in resampling.ranked(resampling.weigh(docs, target.limit(0)).drop("text")).collect()))) == [1]


def test_words_of_any_length_have_the_checksum_of_their_text():
    text = " ".join("ab"[i % 2] * i for i in range(1, 200))
    assert resampling.feature_buckets(text)[1].tolist() == _features(text)[1]
