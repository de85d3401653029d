"""Personal data and credentials in texts, found by patterns and by a classifier that labellers have taught.

E-mail addresses, IP addresses, card and phone numbers follow fixed patterns and always count. Other
candidates, long tokens of letters and digits and grouped numbers, need judgement. Simple labellers vote
on every candidate: what it looks like, which words stand before it, how it is embedded, and whether it is
random or has a check digit. No one says which of them is right, so expectation-maximisation estimates
from all votes how reliable each is. The labels that follow train a classifier of a span and its context.

Both are fitted on counts of vote and feature patterns over all texts; their number does not depend on the
number of texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.texts import read

KINDS = ("email", "ip", "card", "phone", "number", "secret")
PATTERNED = KINDS[:4]
SPANS = "array<struct<kind:string,start:long,end:long>>"

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"\(?[0-9][ ().0-9-]{5,}[0-9]")
SECRET = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+")
DIGIT = re.compile("[0-9]")

#: Words that name personal data or credentials, in English, German, French and Spanish.
NAMING = re.compile(r"passw|passe\b|contraseñ|secret|geheim|token|\bkey|schlüssel|\bclave|\bclé|credential|login|"
                    r"phone|\btel|teléf|téléph|\bcall|\bfax|mobil|handy|anruf|appel|llam|iban|account|konto|compte|cuenta|card|karte|carte|tarjeta|\bssn|social")
#: Words before numbers and tokens that name a thing, not a person.
NAMING_THINGS = re.compile(r"version|commit|\bsha|checksum|prüfsumme|isbn|issn|\bdoi|order|bestell|commande|pedido|page|seite|página|"
                           r"\bfig|\bvol|article|artikel|section|\bpart\b|serial|model|build|release|\bbug|issue|ticket|since|\bin$")
#: What access keys and tokens of well-known services begin with.
KEY_PREFIXES = re.compile(r"AKIA|ASIA|gh[opsur]_|github_pat_|sk[-_]|pk_|xox[abprs]-|AIza|ya29|glpat-|eyJ")
DATE = re.compile(r"(?:19|20)[0-9]{2}[-./ ][01]?[0-9][-./ ][0-3]?[0-9]|[0-3]?[0-9][-./ ][01]?[0-9][-./ ](?:19|20)[0-9]{2}")
#: Phone numbers written without a country: an area code in brackets or set apart, then two groups.
NATIONAL_PHONE = re.compile(r"\(0?[0-9]{2,5}\) ?[0-9]{3,4}[ -][0-9]{3,5}|[0-9]{3}-[0-9]{3}-[0-9]{4}")

PRIVATE, HARMLESS = 1, 2  # votes; 0 abstains
PRIOR = 0.3  # share of private spans among candidates on which nobody votes
WINDOW = 24  # characters before a span in which words count


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def luhn(digits: str) -> bool:
    """The check of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, free = text.find("@"), 0
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for chain in DOTTED.finditer(text):
        if chain[0].count(".") >= 3:
            at, parts = chain.start(), chain[0].split(".")
            for i in range(0, len(parts) - 3, 4):
                end = at + sum(map(len, parts[i:i + 4])) + 3
                if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts[i:i + 4]):
                    yield at, end
                at = end + 1


def _numbers(text: str, pattern: re.Pattern, least: int, most: int) -> Iterator[tuple[int, int, str]]:
    for found in pattern.finditer(text):
        digits = "".join(DIGIT.findall(found[0])) if len(found[0]) < 200 else ""
        if least <= len(digits) <= most:
            yield found.start(), found.end(), digits


def patterned(text: str) -> list[Span]:
    """The spans whose pattern alone decides, by kind and then start; in linear time for any text."""
    spans = [Span(0, *s) for s in _emails(text)]
    if DIGIT.search(text):
        spans += [Span(1, *s) for s in _ips(text)]
        spans += [Span(2, start, end) for start, end, digits in _numbers(text, CARD, 16, 19) if luhn(digits)]
        spans += [Span(3, start, end) for start, end, _ in _numbers(text, PHONE, 8, 15)]
    return spans


def uncertain(text: str, taken: list[Span]) -> list[Span]:
    """Grouped numbers and long mixed tokens that overlap neither ``taken`` nor each other."""
    if not DIGIT.search(text):
        return []
    found = [Span(4, start, end) for start, end, _ in _numbers(text, NUMBER, 7, 15)]
    found += [Span(5, m.start(), m.end()) for m in SECRET.finditer(text) if DIGIT.search(m[0]) and re.search("[A-Za-z]", m[0])]
    free, last = [], 0
    busy = sorted((s.start, s.end) for s in taken)
    i = 0
    for span in sorted(found, key=lambda s: (s.start, -s.end)):
        while i < len(busy) and busy[i][1] <= span.start:
            i += 1
        if span.start >= last and not (i < len(busy) and busy[i][0] < span.end):
            free.append(span)
            last = span.end
    return free


def _changes(value: str) -> float:
    """How often a token changes between letters and digits, for its length."""
    digits = [c.isdigit() for c in value[:64]]
    return sum(a != b for a, b in zip(digits, digits[1:])) / len(digits)


def judged(text: str, span: Span) -> tuple[tuple[int, ...], int]:
    """The labellers' votes on a span, and its features as bits."""
    value, before = text[span.start:min(span.end, span.start + 200)], text[max(0, span.start - WINDOW):span.start].lower()
    kind = KINDS[span.kind]
    touching = before.rstrip("\"' ")[-1:]
    named, thing = bool(NAMING.search(before)), bool(NAMING_THINGS.search(before.rstrip()))
    random = kind == "secret" and _changes(value) >= 0.15
    looks = kind in PATTERNED or bool(KEY_PREFIXES.match(value) or NATIONAL_PHONE.fullmatch(value))
    votes = (PRIVATE if looks else HARMLESS if DATE.fullmatch(value) or value.isalpha() else 0,
             PRIVATE if named and not thing else HARMLESS if thing and not named else 0,
             PRIVATE if touching in ("=", ":") and named or before[-1:] == "(" else HARMLESS if before[-1:] in ("/", "#", "-", ".", "_") else 0,
             PRIVATE if random or kind in ("email", "card") else HARMLESS if kind == "secret" else 0)
    features = (*(kind == k for k in KINDS), named, thing, touching in ("=", ":"), before[-1:] in ("/", "#", "-", ".", "_"), random, looks,
                bool(DATE.fullmatch(value)), len(value) >= 20, value.upper() == value)
    return votes, sum(1 << i for i, f in enumerate(features) if f)


FEATURES = 15


def patterns(docs: DataFrame) -> pd.DataFrame:
    """How often each pattern of votes and features occurs among all candidates, one row each."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                text = value.as_py() or ""
                certain = patterned(text)
                counts.update(judged(text, s) for s in [*certain, *uncertain(text, certain)])
        yield pa.RecordBatch.from_arrays([pa.array([list(v) for v, _ in counts], pa.list_(pa.int32())), pa.array([f for _, f in counts], pa.int32()),
                                          pa.array(list(counts.values()), pa.int64())], names=["votes", "features", "n"])

    found = docs.select("text").mapInArrow(count, "votes array<int>, features int, n long")
    return found.groupBy("votes", "features").agg(F.sum("n").alias("n")).orderBy("votes", "features").toPandas()


def reliabilities(votes: np.ndarray, n: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns (rows) and their counts.

    Returns how likely each pattern is private, and how often each labeller's votes are right. Abstaining
    tells nothing. A labeller is right at least half the time, or else its votes would turn into their
    opposite, and a few made-up votes keep one that hardly votes from being believed.
    """
    right = np.full(votes.shape[1], 0.75)
    for _ in range(rounds):
        weight = np.log(right / (1 - right))
        private = 1 / (1 + np.exp(-np.log(PRIOR / (1 - PRIOR)) - ((votes == PRIVATE) * weight - (votes == HARMLESS) * weight).sum(axis=1)))
        agreeing = np.where(votes == PRIVATE, private[:, None], 1 - private[:, None]) * (votes > 0) * n[:, None]
        right = np.clip((agreeing.sum(axis=0) + 3) / (((votes > 0) * n[:, None]).sum(axis=0) + 4), 0.5, 0.99)
    return private, right


def bits(features: np.ndarray) -> np.ndarray:
    """Feature bits as columns of 0 and 1, behind one of ones."""
    return np.column_stack([np.ones(len(features)), (features[:, None] >> np.arange(FEATURES)) & 1])


def fit_classifier(features: np.ndarray, private: np.ndarray, n: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by Newton's method with a slight pull to zero."""
    x, weights = bits(features), np.zeros(FEATURES + 1)
    share = 1000 * n / n.sum()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (private - p)) - 0.1 * weights
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(FEATURES + 1)
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def fit(docs: DataFrame) -> np.ndarray:
    """The classifier's weights from all candidates in ``docs`` (text); without any it finds nothing."""
    found = patterns(docs)
    if found.empty:
        return np.array([-1.0] + [0.0] * FEATURES)
    n = found["n"].to_numpy(dtype=float)
    private, _ = reliabilities(np.stack(found["votes"].to_numpy()), n)
    return fit_classifier(found["features"].to_numpy(dtype=np.int64), private, n)


def all_spans(text: str, weights: np.ndarray) -> list[Span]:
    """The private spans of a text, by kind and then start."""
    certain = patterned(text)
    likely = [s for s in uncertain(text, certain) if (bits(np.array([judged(text, s)[1]])) @ weights)[0] > 0]
    return certain + sorted(likely)


def find(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``spans``, the (kind, start, end) of private data in ``text``, by kind and then start.

    Places are code points, ends exclusive. A column ``spans`` is replaced. Null and empty texts have none,
    and every row is judged by itself, repeated ones too.
    """
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in all_spans(t or "", weights)])

    return docs.withColumn("spans", spans("text"))


def mask(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with every private span of ``text`` replaced by its kind, such as <email>; spans that
    overlap are replaced as one, named by the first."""
    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> str | None:
            out, at = [], 0
            for span in sorted(all_spans(text or "", weights), key=lambda s: (s.start, s.kind)):
                if span.start >= at:
                    out += [text[at:span.start], f"<{KINDS[span.kind]}>"]
                at = max(at, span.end)
            return "".join(out) + text[at:] if out else text

        return texts.map(one)

    return docs.withColumn("text", masked("text"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest of the patterned spans and all private spans of every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    spans = F.col("spans")

    def number_of(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number_of(kind) for kind in PATTERNED]
    return find(docs, fit(docs)).select("doc_id", *counts, F.sha2(listed(F.filter(spans, lambda s: s["kind"].isin(*PATTERNED))), 256).alias("base_sha256"),
                                        listed(spans).alias("spans"))
