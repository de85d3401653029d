"""Patterned spans against their plain patterns, and the classifier on texts that it didn't learn from.

All addresses, numbers, passwords and keys are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import string

import pytest

from claimflow.llm import private

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _kept(kind, match):
    digits = re.sub(r"\D", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def _expected(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text) if _kept(kind, m[0])]


@pytest.mark.parametrize("letters", ["1 2.3@a-b+", "0.1.255.300.", "45 -", "+1(2) 3.-", "aé@.x+9"])
def test_patterned_spans_equal_their_plain_patterns(letters):
    rng = random.Random(letters)
    for _ in range(4000):
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(40)))
        assert [(private.KINDS[s.kind], s.start, s.end) for s in private.patterned(text)] == _expected(text), text


@pytest.mark.parametrize("text", ["1" * 10**6, "a" * 10**6 + "@", "1." * 10**6, "a@" * 10**6, "+1 " * 10**6, "+1" + " " * 10**6, "1 " * 10**6, "a1" * 10**6])
def test_long_texts_take_linear_time(text):
    private.all_spans(text, private.np.ones(private.FEATURES + 1))


def _texts(seed, n):
    """Made-up texts that each hold one private or one harmless token, and its place if it's private."""
    rng, rows = random.Random(seed), []

    def token(letters, size):
        return "".join(rng.choice(letters) for _ in range(size)) + "7a"

    for i in range(n):
        secret, harmless = token(string.hexdigits[:16], 20), token(string.hexdigits[:16], 38)
        number = f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
        before, value, is_private = rng.choice([
            ("my password=", secret, True), ("the api key: ", "AKIA" + token(string.ascii_uppercase + string.digits, 16).upper(), True), ("token = \"", secret, True),
            ("please call tel. ", number, True), ("fixed by commit ", harmless, False), ("printed in ", "2019-10-12", False),
            ("our order ", f"{rng.randrange(10**8, 10**9)}", False), ("see /wiki/", "a-long-name-of-a-page-2", False)])
        start = len(f"Text {i} says ") + len(before)
        rows.append((f"Text {i} says {before}{value} and more.", (start, start + len(value)) if is_private else None))
    return rows


def test_the_classifier_finds_what_it_did_not_learn_from(spark):
    mail = [(f"Write to user{i}@mail.example.com or +1 (212) 555-01{i:02d} now.",) for i in range(80)]
    weights = private.fit(spark.createDataFrame([(t,) for t, _ in _texts(1, 400)] + mail, "text string"))
    held_out = _texts(2, 300)
    found = [[(s.start, s.end) for s in private.all_spans(t, weights)] for t, _ in held_out]
    right = sum(f == ([want] if want else []) for f, (_, want) in zip(found, held_out, strict=True))
    assert right / len(held_out) >= 0.95


def test_query_columns_odd_rows_and_masking(spark, scratch):
    text = "é a.b@c.de, +49 30 1234567; 10.0.0.1 or 4111 1111 1111 1111."
    rows = [(1, text, "x"), (1, text, "x"), (2, None, "x"), (None, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = private.private_spans(spark, scratch).collect()
    want = ",".join(f"{k}:{s}:{e}" for k, s, e in _expected(text))
    full = (1, 1, 1, 1, 1, hashlib.sha256(want.encode()).hexdigest(), want)
    empty = (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
    assert sorted(map(tuple, got), key=str) == sorted([full, full, (2, *empty), (None, *empty)], key=str)
    masked = [r.text for r in private.mask(docs, private.fit(docs)).collect()]
    assert masked == ["é <email>, <phone>; <ip> or <card>."] * 2 + [None, ""]
    assert private.find(docs.limit(0), private.fit(docs.limit(0))).count() == 0


def test_spans_that_only_gather_votes_for_private_stay_private():
    votes = private.np.array([[1, 0, 0, 1], [0, 1, 1, 0], [0, 2, 2, 0], [0, 0, 0, 0]])
    found, right = private.reliabilities(votes, private.np.array([900.0, 300.0, 20.0, 50.0]))
    assert (found > 0.5).tolist() == [True, True, False, False] and (right >= 0.5).all()
