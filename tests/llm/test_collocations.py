"""Phrase counts and scores against counting every run of words one by one."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from claimflow.llm import collocations as c


def _expected(rows, least, contained=80, top=2000):
    """The same phrases by plain counting."""
    words_of, f = Counter(), {}
    for lang, text in rows:
        lang = lang or "und"
        counts = f.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            for n in range(1, 5):
                counts.update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, counts in f.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in phrases.items():
            if any(len(q) > len(p) and 100 * b >= contained * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in phrases.items()):
                continue
            score, _, left, right = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words_of[lang], -score))
    return sorted(out)


def _rows(seed):
    """Made-up texts of few words, so that many runs repeat, with set phrases, punctuation and odd white space."""
    rng = random.Random(seed)
    words = ["a", "b", "C", "été", "d'e", "x\x0by", "\x00", " ", "語"]
    rows = [(rng.choice(["en", "fr", None]), "".join(rng.choice([*words, "New York city", "new  york\tCITY hall"]) + rng.choice([" ", " ", " ", ", ", "\n"])
                                                    for _ in range(rng.randrange(60)))) for _ in range(60)]
    return [*rows, ("en", None), ("en", ""), (None, "?!"), ("de", "einmal"), *rows[:9]]


@pytest.mark.parametrize("seed,least,top,group_rows", [(1, 5, 2000, 1 << 20), (2, 3, 7, 40), (3, 8, 2000, 1)])
def test_phrases_equal_plain_counting(spark, seed, least, top, group_rows):
    rows = _rows(seed)
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS n", "2 AS phrase").repartition(3)
    got = sorted(tuple(r) for r in c.collocations(docs, least, top=top, group_rows=group_rows).collect())
    assert got == _expected(rows, least, top=top) and got


def test_no_documents_and_no_frequent_phrase(spark):
    schema = "lang string, text string"
    assert c.collocations(spark.createDataFrame([], schema)).count() == 0
    assert c.collocations(spark.createDataFrame([("en", "one of each word")], schema)).count() == 0
