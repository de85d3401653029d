"""Benchmark decontamination by q-gram lemma filtering.

A passage within k edits of a benchmark item of m characters shares at least m + 1 - q (k + 1) of its
q-grams with it, and their diagonals (place in the text minus place in the item) lie within k of each
other. So shared q-grams are counted in overlapping diagonal bands, bands that reach the bound are
kept, and each is verified by an alignment that stays inside the band. Case and white space are
ignored. A q-gram that repeats in both, as in long rules of one character, shares a great many places;
those of characters that repeat without a break are counted as one stretch of diagonals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.texts import read, settled, unused

Q = 12
EDITS = 0.05  # edits allowed, as a share of an item's characters
LEAST_CHARS = 20  # shorter items are words that clean documents use too
PIECE = 1 << 20  # characters of a text filtered at a time
BLOCK_CHARS = 10_000_000  # characters of benchmark items sent to the tasks at a time
BAND_BITS = 40
BANDS = (1 << BAND_BITS) - 1
STEPS = 1 << 21  # shared q-grams counted at a time
TABLE_BITS = 22
MATCHES = "array<struct<item_id: long, edits: int>>"


def normal(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)


def qgrams(c: np.ndarray) -> np.ndarray:
    """A hash of the Q = 12 characters from each place on, built from hashes of 2, 4 and 8."""
    if len(c) < Q:
        return np.empty(0, dtype=np.uint32)
    two = c[:-1] * np.uint32(2654435761) + c[1:]
    four = two[:-2] * np.uint32(2246822519) + two[2:]
    eight = four[:-4] * np.uint32(3266489917) + four[4:]
    return eight[:-4] * np.uint32(668265263) + four[8:]


def edit_budget(length: int) -> int:
    """Edits allowed for an item: its share, or as many as still leave a shared q-gram."""
    return min(int(EDITS * length), length // Q - 1)


def banded_distance(item: np.ndarray, text: np.ndarray, first: int, width: int, most: int) -> int:
    """Fewest edits between ``item`` and a part of ``text`` on the diagonals ``first`` to
    ``first`` + ``width`` - 1, one row per character of the item. It stops early once all exceed ``most``."""
    padded = np.full(len(item) + width, -1, dtype=np.int64)
    low, high = max(0, first), min(len(text), first + len(padded))
    padded[low - first:max(low, high) - first] = text[low:max(low, high)]
    if padded.tobytes().find(item.astype(np.int64).tobytes()) % 8 == 0:  # an exact copy needs no alignment
        return 0
    steps = np.arange(width)
    row = np.zeros(width, dtype=np.int64)
    for i, character in enumerate(item):
        if i % 8 == 7 and row.min() > most:
            break
        best = row + (padded[i:i + width] != character)
        best[:-1] = np.minimum(best[:-1], row[1:] + 1)
        row = np.minimum.accumulate(best - steps) + steps
    return int(row.min())


class Index:
    """The q-grams of benchmark items, sorted by hash, with a bit table in front."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        self.items = [codes(t) for _, t in items]
        lengths = np.array([len(c) for c in self.items], dtype=np.int64)
        self.longest = int(lengths.max(initial=0))
        self.budgets = np.array([edit_budget(n) for n in lengths], dtype=np.int64)
        self.bounds = lengths + 1 - Q * (self.budgets + 1)
        grams = [qgrams(c) for c in self.items]
        hashes = np.concatenate([*grams, np.empty(0, dtype=np.uint32)])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(items), dtype=np.int32), [len(g) for g in grams])[order]
        self.place = np.concatenate([*(np.arange(len(g), dtype=np.int32) for g in grams), np.empty(0, dtype=np.int32)])[order]
        self.table = np.zeros(1 << TABLE_BITS, dtype=bool)
        self.table[self.hashes >> np.uint32(32 - TABLE_BITS)] = True
        self.least = int(self.bounds.min()) if items else 1

    def search(self, text: str | None) -> list[tuple[int, int]]:
        """(item id, edits) of every item found in a whole text."""
        c, found = codes(normal(text)), {}
        for start in range(0, max(1, len(c)), PIECE):  # pieces overlap by more than a match can span
            for item, edits in self.search_piece(c[start:start + PIECE + 2 * self.longest]):
                found[item] = min(edits, found.get(item, edits))
        return sorted((self.ids[i], e) for i, e in found.items())

    def search_piece(self, c: np.ndarray) -> Iterator[tuple[int, int]]:
        grams = qgrams(c)
        places = np.flatnonzero(self.table[grams >> np.uint32(32 - TABLE_BITS)])
        if len(places) < self.least:
            return
        # Places in a row with the same q-gram make one stretch, from its first place to its last.
        begins = np.flatnonzero(np.append(True, (np.diff(places) != 1) | (np.diff(grams[places].astype(np.int64)) != 0)))
        starts, ends = places[begins], places[np.append(begins[1:], len(places)) - 1]
        first = np.searchsorted(self.hashes, grams[starts], side="left")
        counts = np.searchsorted(self.hashes, grams[starts], side="right") - first
        if int((counts * (ends - starts + 1)).sum()) < self.least:
            return
        for item, low, high in self.bands(starts, ends, first, counts):
            k = int(self.budgets[item])
            edits = banded_distance(self.items[item], c, (low - 1) * (k + 1) - self.longest - k, (high - low + 2) * (k + 1) + 2 * k, k)
            if edits <= k:
                yield item, edits

    def bands(self, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, counts: np.ndarray) -> list[tuple[int, int, int]]:
        """(item, first band, last band) of all bands in a row in which enough of an item's q-grams have
        a place; ``first`` and ``counts`` say where the index holds the q-gram of each stretch.

        Diagonals are cut into halves of ``budget`` + 1, and band b covers halves b - 1 and b. Each q-gram
        of an item adds one to all bands that a stretch of the text reaches, by a step up at the first
        and a step down after the last. That is enough, as the bound is on the item's q-grams. Steps at
        the same band are summed whenever many have gathered.
        """
        steps = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        cuts = np.searchsorted(np.cumsum(counts), np.arange(STEPS, int(counts.sum()) + STEPS, STEPS), side="right")
        for a, b in zip([0, *cuts[:-1]], [*cuts[:-1], len(counts)]):
            n = counts[a:b]
            entry = np.repeat(first[a:b] - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
            item, place = self.item[entry].astype(np.int64), self.place[entry]
            half, row = self.budgets[item] + 1, item << BAND_BITS
            low = (np.repeat(starts[a:b], n) - place + self.longest) // half
            high = (np.repeat(ends[a:b], n) - place + self.longest) // half
            keys = np.concatenate([steps[0], row + low, row + high + 2])
            change = np.concatenate([steps[1], np.ones(len(row), dtype=np.int64), np.full(len(row), -1)])
            keys, at = np.unique(keys, return_inverse=True)
            steps = keys, np.bincount(at, weights=change, minlength=len(keys)).astype(np.int64)
        keys, shared = steps[0], np.cumsum(steps[1])
        item = keys >> BAND_BITS
        good = shared >= self.bounds[item]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], good, [False]]).astype(np.int8)))
        return [(int(item[i]), int(keys[i]) & BANDS, (int(keys[j]) & BANDS) - 1) for i, j in edges.reshape(-1, 2)]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's distinct items in blocks of bounded size."""
    items = benchmark.filter("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        yield [(i, t) for i, t in ((r.item_id, normal(r.text)) for r in rows) if len(t) >= LEAST_CHARS]


def _search(items: Broadcast):
    @F.pandas_udf(MATCHES)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = Index(items.value)
        for texts in batches:
            yield pd.Series([[{"item_id": i, "edits": e} for i, e in index.search(t)] for t in texts], dtype=object)

    return search


def with_matches(docs: DataFrame, benchmark: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the benchmark items in each text, as an array column of ``item_id`` and ``edits``.

    A null or empty text, and a benchmark without items of at least ``LEAST_CHARS`` characters, give
    an empty array. Items with equal texts are reported under their smallest id. A benchmark of more
    than one block is searched block by block, so that tasks hold one block's index at a time.
    """
    found = docs
    for block, items in enumerate(_blocks(benchmark)):
        hits = _search(docs.sparkSession.sparkContext.broadcast(items))(F.col(text))
        found = settled(found).withColumn(name, F.concat(name, hits)) if block else found.withColumn(name, hits)
    return found


def contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold a benchmark item, with ``matches`` in place of any column of that name."""
    return with_matches(docs.drop("matches"), benchmark, text, "matches").filter(F.size("matches") > 0)


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark item."""
    found = unused(docs, "found")
    return with_matches(docs, benchmark, text, found).filter(F.size(found) == 0).drop(found)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items: one row per document and item, with its edits."""
    found = contaminated(read(spark, tables_dir, "documents").select("doc_id", "text"), read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("matches").alias("m")).select("doc_id", "m.item_id", "m.edits")
