"""Language identification by the nearest of several centroids per language.

A text becomes the counts of its letter n-grams (one to three letters, hashed into a fixed number
of dimensions), damped, weighed by how few training texts have the n-gram, and scaled to length 1.
Each language is described by a few centroids, found by clustering its training texts, and a text
gets the language of the centroid with the largest cosine. Texts far from every centroid are rejected;
how far is learned for each language and length from texts kept out of the clustering.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.texts import read, settled, unused

DIMENSIONS = 1 << 13
PIECE = 1 << 20  # characters counted at a time, so that a very long text needs little memory
UNKNOWN = "und"
#: Fractions, raised digits, Roman and circled numbers count as word characters but aren't letters.
NUMBERS = frozenset(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha())
NOT_LETTERS = re.compile(r"[\W\d_]+")
SIZES = (16, 64, 256, 1024)  # characters from which on a text must be nearer to a centroid
LEAST_TEXTS = 20  # texts kept out of the clustering from which a distance can be learned


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (one column each, of length 1), the language of each, the n-gram weights, and the least
    cosine to each centroid (row) of texts below the first of ``SIZES``, the second, and so on."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    least: np.ndarray


def letters_of(text: str) -> str:
    """The letters of ``text`` in lower case, with one space for all that lies between them."""
    letters = NOT_LETTERS.sub(" ", text.lower())
    # A pattern with all these numbers in it would be slow on every letter, and few texts have one.
    if not letters.isascii() and (numbers := NUMBERS.intersection(letters)):
        letters = NOT_LETTERS.sub(" ", letters.translate(dict.fromkeys(map(ord, numbers), " ")))
    return letters.strip()


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Hashed letter n-gram counts of a whole text; None if it has no letter."""
    counts = None
    for start in range(0, len(text or ""), PIECE):
        letters = letters_of(text[start:start + PIECE])
        if not letters:
            continue
        codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "replace"), dtype=np.uint32)
        pairs = codes[:-1] * np.uint32(2654435761) + codes[1:]
        triples = pairs[:-1] * np.uint32(2246822519) + codes[2:]
        grams = np.concatenate([codes[1:-1] * np.uint32(3266489917), pairs * np.uint32(668265263), triples * np.uint32(374761393)])
        found = np.bincount(grams >> np.uint32(32 - DIMENSIONS.bit_length() + 1), minlength=DIMENSIONS)
        counts = found if counts is None else counts + found
    return counts


def _vectors(counts: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    v = np.log1p(np.asarray(counts, dtype=np.float32)) * weights
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means; starts from texts spread over the sample, so it always ends the same."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(k, len(vectors))).astype(int)]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == c].sum(axis=0) if (nearest == c).any() else centroids[c] for c in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids


def _least_cosines(texts: list[str], centroids: np.ndarray, weights: np.ndarray) -> list[float]:
    """Half the cosine that 99 % of excerpts of ``texts`` reach, for each of ``SIZES``; 0 if too few are that long."""
    out = [0.0]
    for size in SIZES:
        counts = [c for c in (ngram_counts(t[len(t) // 3:][:size]) for t in texts if len(t) >= 1.5 * size) if c is not None]
        reached = (_vectors(counts, weights) @ centroids.T).max(axis=1) if len(counts) >= LEAST_TEXTS else [0.0]
        out.append(max(out[-1], float(np.percentile(reached, 1)) / 2))
    return out


def fit(labelled: DataFrame, per_language: int = 400, clusters: int = 4, least_cosine: float = 0.06) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang), reading about ``per_language`` texts of each
    language: those whose ids hash lowest. Rows with a null or letterless text teach nothing, and repeated
    texts teach once. ``least_cosine`` holds for texts of any length. A language with too few texts to learn its distance
    takes the loosest of the others."""
    labelled = labelled.filter("lang is not null and text is not null")
    sizes = labelled.groupBy(F.col("lang").alias("of")).agg(F.count(F.lit(1)).alias("n"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # The sizes hold one number per language; the model, which goes to every task too, holds far more.
    sample = settled(labelled.join(F.broadcast(sizes), F.col("lang") == F.col("of")).filter(place * F.col("n") < per_language)
                     .select("lang", "text").distinct())

    def document_frequency(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n = np.zeros(DIMENSIONS, dtype=np.int64), 0
        for batch in batches:
            for counts in filter(lambda c: c is not None, map(ngram_counts, batch["text"])):
                found, n = found + (counts > 0), n + 1
        yield pd.DataFrame({"dim": np.append(np.arange(DIMENSIONS), -1), "n": np.append(found, n)})

    seen = sample.mapInPandas(document_frequency, "dim int, n long").groupBy("dim").agg(F.sum("n").alias("n")).toPandas()
    seen = seen.set_index("dim")["n"].reindex(range(-1, DIMENSIONS), fill_value=0).to_numpy(dtype=np.float64)
    weights = (np.log((1 + seen[0]) / (1 + seen[1:])) + 0.1).astype(np.float32)

    def centroids(texts: pd.DataFrame) -> pd.DataFrame:
        known = [(t, c) for t, c in ((t, ngram_counts(t)) for t in texts["text"].sort_values()) if c is not None]
        apart = [t for t, _ in known[::5]] if len(known) >= 5 * LEAST_TEXTS else []
        counts = [c for i, (_, c) in enumerate(known) if i % 5 or not apart]
        found = _cluster(_vectors(counts, weights), clusters) if counts else np.empty((0, DIMENSIONS))
        least = _least_cosines(apart, found, weights)
        return pd.DataFrame({"lang": texts["lang"].iloc[0], "centroid": [c.tolist() for c in found], "least": [least] * len(found)})

    rows = sorted(sample.groupBy("lang").applyInPandas(centroids, "lang string, centroid array<float>, least array<double>").collect())
    matrix = np.array([r.centroid for r in rows], dtype=np.float32).reshape(-1, DIMENSIONS).T
    least = np.array([r.least for r in rows]).reshape(-1, len(SIZES) + 1)
    learned = least[least[:, -1] > 0]
    if len(learned):
        least[least[:, -1] == 0] = learned.min(axis=0)
    return LanguageModel([r.lang for r in rows], matrix, weights, np.maximum(least, least_cosine))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine to the nearest centroid, 0 to 1) and ``rejected``.

    A null text or one without a letter is ``und`` with score 0 and rejected, as is every text when
    nothing was learned; otherwise a text is rejected when its nearest centroid (of equally near ones the
    first in order of language) is farther than the model allows for its length. Columns of those
    names in the input are replaced, and equal texts get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.centroids, model.weights, model.least))

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, centroids, weights, least = shared.value
        for texts in batches:
            out = []
            for counts in map(ngram_counts, texts):
                if counts is None or not languages:
                    out.append((UNKNOWN, 0.0, True))
                    continue
                cosines = _vectors([counts], weights)[0] @ centroids
                best, size = int(cosines.argmax()), int(np.searchsorted(SIZES, counts.sum() / 3, side="right"))  # three n-grams a character
                out.append((languages[best], float(min(1.0, max(0.0, cosines[best]))), bool(cosines[best] < least[best, size])))
            yield pd.DataFrame(out, columns=["lang_pred", "score", "rejected"])

    found = unused(docs, "found")
    return docs.withColumn(found, predict(F.col(text))).withColumns(
        {c: F.col(found)[c] for c in ("lang_pred", "score", "rejected")}).drop(found)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_documents(docs: DataFrame) -> LanguageModel:
    """A model learned from the documents that aren't held out."""
    return fit(docs.select("doc_id", "text", "lang").filter(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with a fifth held out from learning."""
    docs = read(spark, tables_dir, "documents")
    return identify(docs.select("doc_id", "text"), fit_on_documents(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
