"""Jaccard join of documents on word n-grams, filtered by a global token order.

Two sets whose Jaccard similarity reaches the threshold share a token among the first few of each,
whatever order all tokens are put in. The order puts tokens that many documents have last, so
passages that repeat across documents hardly ever bring sets together.

Sets that share such a token form a group. A task compares all sets of a group at once, first by how
many tokens of each class they have, then, where that leaves a partner, by the tokens themselves. It
returns each set's number of links and what joins the sets, never the pairs, whose number grows with
the square of a group's size. Large groups are dealt to many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.bits import marked, perhaps_among
from claimflow.llm.linking import components, in_blocks, whole_blocks
from claimflow.llm.texts import read, release, settled, slices

WORDS = 3
PERCENT = 90
ORDER_BITS = 48  # of a shingle's hash, which put shingles of one rank in an order
PLACES = 1 << 20  # of a count sketch: a hash's leading bits say which count it adds to
SETS = "doc_id long, node long, n long, rare long, spread array<short>, keys array<long>"
CLASSES = 64  # of tokens, by their leading bits; how many of each a set has tells most unlike sets apart
IN_CLASS = 16  # tokens at most on average: with more, chance differences of large unlike sets are too small to tell
FEW = 16  # sets up to which those that have a token are paired one by one
COLUMNS = 4096  # tokens that more sets have, looked at together
MEMBERS = "group long, node long, n long, groups array<long>"


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of a text, A-Z lower-cased."""
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, (text or "").encode("utf-8", "replace").lower().split())), dtype=np.uint64)


def shingle_hashes(h: np.ndarray, words: int) -> np.ndarray:
    """A hash of every run of ``words`` words; a shorter text is one run, and one without words has none."""
    size = min(words, len(h))
    if not size:
        return h
    mixed = np.full(len(h) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + h[i:len(h) - size + 1 + i]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def set_node(found: np.ndarray) -> int:
    """The hash that stands for a set of sorted shingle hashes."""
    return xxhash.xxh64_intdigest(found.tobytes())


WORDLESS = int(np.array(set_node(np.empty(0, dtype=np.uint64)), dtype=np.uint64).view(np.int64))


def place(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def frequencies(docs: DataFrame, words: int = WORDS) -> np.ndarray:
    """How often words (row 0) and shingles (row 1) occur in all of ``docs``, as powers of two, in sketches of
    fixed size. For shingles, it is how far that stands out of an even spread, and 0 for rare ones.

    A task leaves out counts below twice its mean, most of which tell only how many texts it has read.
    What stands out in all texts does so in some task.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, PLACES), dtype=np.int64)
        for batch in slices(batches):
            hashes = [word_hashes(t.as_py()) for t in batch.column(0)]
            for row, found in zip(counts, (hashes, [shingle_hashes(h, words) for h in hashes])):
                np.add.at(row, place(np.concatenate(found)), 1)
        often = np.flatnonzero(counts >= np.maximum(4, 2 * counts.mean(axis=1, keepdims=True)))
        places, n = np.append(often, 2 * PLACES), np.append(counts.ravel()[often], counts[1].sum())  # all shingles come last
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(n)], names=["place", "n"])

    sums = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).filter("n > 0")
    powers = np.zeros(2 * PLACES + 1, dtype=np.float32)
    rows = sums.select("place", F.log2("n").cast("float").alias("power")).toArrow()  # at most 2 * PLACES + 1 rows
    powers[rows["place"].to_numpy()] = rows["power"].to_numpy()
    standing_out = int(np.log2(1 + np.exp2(powers[-1], dtype=np.float64) / PLACES)) + 1
    found = powers[:-1].astype(np.uint8).reshape(2, PLACES)
    found[1] = np.maximum(found[1], standing_out) - np.uint8(standing_out)
    return found


def prefix_keys(found: np.ndarray, ranks: np.ndarray, percent: int) -> np.ndarray:
    """The prefix of a set of shingle hashes: lowest rank first, then by the hashes' last bits."""
    size = len(found) - -(-percent * len(found) // 100) + 1
    last = found & np.uint64((1 << ORDER_BITS) - 1)
    return found[np.argpartition((ranks << np.uint64(ORDER_BITS)) | last, size - 1)[:size]].view(np.int64)


def tokens_of(found: np.ndarray) -> np.ndarray:
    """Shingle hashes cut to 32 bits, which are enough to compare two sets."""
    return (found >> np.uint64(32)).astype(np.uint32)


def spread_of(found: np.ndarray) -> np.ndarray:
    """How many tokens of a set are in each class; a large set has a power of two times as many classes."""
    bits = (max(CLASSES, -(-len(found) // IN_CLASS)) - 1).bit_length()
    return np.minimum(np.bincount((found >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits), 32767).astype(np.int16)


def list_array(parts: list[np.ndarray], kind: type) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*parts, np.empty(0, dtype=kind)])))


def shingle_sets(docs: DataFrame, shared: Broadcast, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` (doc_id, text) to ``SETS``: ``node``, a hash of the set that stands for equal sets, its
    size, how many of its tokens are rare and how many are in each class, and its prefix keys. ``shared`` holds
    the ``frequencies`` of the same documents.

    A shingle ranks by how often it occurs where that stands out, and then by how common its words are, so
    that rare ones come first.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_words, common = shared.value
        for batch in slices(batches):
            nodes, sizes, rare, spread, keys = [], [], [], [], []
            for text in batch.column(1):
                h = word_hashes(text.as_py())
                found, first = np.unique(shingle_hashes(h, words), return_index=True)
                nodes.append(set_node(found))
                sizes.append(len(found))
                rare.append(int((common[place(found)] == 0).sum()))
                spread.append(spread_of(found))
                if len(found):
                    powers = common_words[place(h)].astype(np.uint64)
                    of_words = sum(powers[i:len(h) - min(words, len(h)) + 1 + i] for i in range(min(words, len(h))))
                    ranks = (common[place(found)].astype(np.uint64) << np.uint64(8)) + (of_words[first] >> np.uint64(1))
                    keys.append(prefix_keys(found, ranks, percent))
                else:
                    keys.append(np.empty(0, dtype=np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(np.array(nodes, dtype=np.uint64).view(np.int64)), pa.array(sizes, pa.int64()), pa.array(rare, pa.int64()),
                 list_array(spread, np.int16), list_array(keys, np.int64)],
                names=["doc_id", "node", "n", "rare", "spread", "keys"])

    return docs.select("doc_id", "text").mapInArrow(build, SETS)


def distinct_sets(sets: DataFrame) -> DataFrame:
    """(node, n, rare, keys) of each distinct set with words; only sets that have copies are moved."""
    rows = sets.filter("n > 0").select("node", "n", "rare", "keys")
    copied = rows.groupBy("node").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    dealt = marked(rows, "node", copied, "copied")
    return dealt.filter("not copied").union(dealt.filter("copied").dropDuplicates(["node"])).drop("copied")


def groups_of(sets: DataFrame) -> DataFrame:
    """``SETS`` to (node, n, groups) of the distinct sets that share a prefix key with another, as sets that link do.

    Nodes that share a key share a group, named after the key's node with the fewest rare tokens: among near
    copies, that is the text the others were made from. The many keys that near copies have in common so make
    one group. Keys are whole hashes, as shorter ones would bring more unlike sets together the more sets there
    are, and they are moved once.
    """
    of_key = Window.partitionBy("key")
    postings = distinct_sets(sets).select(F.explode("keys").alias("key"), "node", "n", "rare")
    named = postings.select("node", "n", F.min(F.struct("rare", "node")).over(of_key)["node"].alias("group"), F.count(F.lit(1)).over(of_key).alias("size"))
    return named.filter("size > 1").groupBy("node").agg(F.first("n").alias("n"), F.collect_set("group").alias("groups"))


def spreads(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, spread) of the given distinct nodes; few other sets are moved. A semi join would be done
    before the others are dropped."""
    return perhaps_among(sets.select("node", "spread"), "node", nodes).join(nodes, "node").dropDuplicates(["node"])


def tokens(docs: DataFrame, sets: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """(node, tokens) of the given distinct nodes, made again from one text of each: few sets are ever compared
    by their tokens, and those of all texts would take as much disk as the texts."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [np.unique(shingle_hashes(word_hashes(t.as_py()), words)) for t in batch.column(0)]
            made = np.array([set_node(x) for x in found], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(made), list_array([tokens_of(x).view(np.int32) for x in found], np.int32)], names=["node", "tokens"])

    place_of = F.xxhash64("doc_id").alias("id")
    chosen = perhaps_among(sets.select("node", place_of), "node", nodes).groupBy("node").agg(F.min("id").alias("id"))
    texts = perhaps_among(docs.select("text", place_of), "id", chosen).select("text")
    return texts.mapInArrow(build, "node long, tokens array<int>").join(nodes, "node").dropDuplicates(["node"])


def in_common(values: np.ndarray, lengths: np.ndarray, left: int, right: int) -> np.ndarray:
    """How many values each of the first ``left`` lists has in common with each list from ``right`` on; of two
    lists on both sides, only the earlier one's row counts. ``values`` holds all lists, below 2 ** 32."""
    rows = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
    held = np.unique((values.astype(np.uint64) << np.uint64(32)) | rows)
    value, row = held >> np.uint64(32), (held & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]])) if len(value) else np.empty(0, dtype=np.int64)
    sizes = np.diff(np.append(starts, len(value)))
    counts = np.zeros((left, len(lengths) - right), dtype=np.float32)
    rare = np.repeat((sizes > 1) & (sizes <= FEW), sizes)
    v, r = value[rare], row[rare]
    for step in range(1, FEW):
        same = v[step:] == v[:-step]
        if not same.any():
            break
        a, b = r[:-step][same], r[step:][same]
        across = (a < left) & (b >= right)
        np.add.at(counts, (a[across], b[across] - right), 1)
    common = np.repeat(sizes > FEW, sizes)
    column, r = np.repeat(np.cumsum(sizes > FEW) - 1, sizes)[common], row[common]
    bounds = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + 1 + COLUMNS, COLUMNS))
    for number, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
        has = np.zeros((len(lengths), COLUMNS), dtype=np.float32)
        has[r[start:end], column[start:end] - number * COLUMNS] = 1
        counts += has[:left] @ has[right:].T
    return counts


def lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and the lists' lengths."""
    return column.flatten().to_numpy(), column.value_lengths().to_numpy()


def met_before(members: pa.RecordBatch, left: int, right: int) -> np.ndarray:
    """Which pairs also meet in another group, one with a smaller name, and are compared there."""
    values, lengths = lists(members.column("groups"))
    smaller = values < members.column("group")[0].as_py()
    names = np.unique(values[smaller], return_inverse=True)[1]
    return in_common(names, np.bincount(np.repeat(np.arange(len(lengths)), lengths)[smaller], minlength=len(lengths)), left, right) > 0


def comparable(members: pa.RecordBatch, left: int, right: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Both sizes of each pair added up, and whether the sizes alone allow the similarity; each pair counts once."""
    n = members.column("n").to_numpy()
    x, y = n[:left, None], n[None, right:]
    return x + y, (100 * np.minimum(x, y) >= percent * np.maximum(x, y)) & (np.arange(left)[:, None] < np.arange(right, len(n)))


def far_apart(spread: np.ndarray, lengths: np.ndarray, near: np.ndarray, right: int, sums: np.ndarray, percent: int) -> None:
    """Clear the pairs in ``near`` whose numbers of tokens in each class differ by more than the similarity
    allows. Of two sets, the one with more classes is added up to those of the other."""
    left, starts = len(near), np.cumsum(lengths) - lengths
    for classes in np.unique(lengths):
        of = np.flatnonzero(lengths >= classes)
        counts = np.stack([spread[starts[i]:starts[i] + lengths[i]].reshape(classes, -1).sum(axis=1, dtype=np.int32) for i in of])
        columns = of >= right
        others, of_others = of[columns], counts[columns]
        for i, own in zip(of, counts):
            if i >= left:
                break
            open_ = near[i, others - right] & ((lengths[i] == classes) | (lengths[others] == classes))
            j = others[open_] - right
            if len(j):
                near[i, j] = (100 + percent) * np.abs(of_others[open_] - own).sum(axis=1, dtype=np.int64) <= (100 - percent) * sums[i, j]


def with_partners(members: DataFrame, percent: int) -> DataFrame:
    """The rows of ``members`` (with ``spread``) that may link within their group: sets differ by at least what the
    numbers of their tokens in each class do."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, left, right in whole_blocks(batches):
            sums, near = comparable(block, left, right, percent)
            far_apart(*lists(block.column("spread")), near, right, sums, percent)
            if near.any():
                near &= ~met_before(block, left, right)
            found = np.zeros(block.num_rows, dtype=bool)
            found[:left] |= near.any(axis=1)
            found[right:] |= near.any(axis=0)
            if found.any():
                yield block.select(["group", "node", "n", "groups"]).filter(pa.array(found))

    return members.mapInArrow(choose, MEMBERS)


def joined(linked: np.ndarray, right: int, size: int) -> np.ndarray:
    """For each of ``size`` sets the first one that links reach from it. ``linked`` has the sets from 0 on as rows
    and those from ``right`` on as columns."""
    left, first = len(linked), np.full(size, -1)
    for i in range(size):
        if first[i] < 0:
            new = np.array([i])
            while len(new):
                first[new] = i
                reached = np.zeros(size, dtype=bool)
                reached[right:] |= linked[new[new < left]].any(axis=0)
                reached[:left] |= linked[:, new[new >= right] - right].any(axis=1)
                new = np.flatnonzero(reached & (first < 0))
    return first


def links_within(members: DataFrame, percent: int) -> DataFrame:
    """``members`` (with ``tokens``) to (node, root, n_links) of those that link: how many others, and one of the
    sets that links reach."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, left, right in whole_blocks(batches):
            sums, linked = comparable(block, left, right, percent)
            tokens, lengths = lists(block.column("tokens"))
            linked &= (100 + percent) * in_common(tokens.view(np.uint32), lengths, left, right) >= percent * sums
            if linked.any():
                linked &= ~met_before(block, left, right)
            counts = np.zeros(block.num_rows, dtype=np.int64)
            counts[:left] += linked.sum(axis=1)
            counts[right:] += linked.sum(axis=0)
            found = np.flatnonzero(counts)
            if len(found):
                nodes = block.column("node").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (nodes, nodes[joined(linked, right, len(nodes))], counts)], names=["node", "root", "n_links"])

    return members.mapInArrow(compare, "node long, root long, n_links long")


def all_links(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, root, n_links) of all sets that link, in one or more rows each: numbers of links to add up, and
    enough pairs to join each component. ``sets`` holds the ``shingle_sets`` of ``docs``."""
    grouped = settled(groups_of(sets))
    release(sets.sparkSession)

    def compared(members: DataFrame, found: DataFrame, compare: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
        return settled(compare(in_blocks(members, lambda rows: rows.join(found, "node")), percent))

    near = compared(grouped.select(F.explode("groups").alias("group"), "node", "n", "groups"), spreads(sets, grouped.select("node")), with_partners)
    release(sets.sparkSession)
    near = near.dropDuplicates(["group", "node"])
    return compared(near, tokens(docs, sets, near.select("node").distinct(), words), links_within)


def linked(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` (doc_id, text) to (doc_id, node, n, n_links, root), where ``root`` names the component."""
    shared = docs.sparkSession.sparkContext.broadcast(frequencies(docs, words))
    sets = settled(shingle_sets(docs, shared, words, percent))
    links = all_links(docs, sets, words, percent)
    release(docs.sparkSession)
    roots = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    rows = sets.select("doc_id", "node", "n").join(roots, "node", "left").join(counted, "node", "left")
    return rows.withColumn("root", F.coalesce("root", "node"))


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` (doc_id, text) to (doc_id, node, n_shingles, component_id, n_links), one row per input row.

    ``component_id`` is the smallest doc_id that links reach and ``n_links`` counts the other
    sets of shingles that link with the document's own. Documents without words link with nothing. Null ids are passed over in the smallest.
    """
    rows = linked(docs, words, percent)
    least = rows.filter("n > 0").groupBy("root").agg(F.min("doc_id").alias("first"))
    return rows.join(least, "root", "left").select(
        "doc_id", "node", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shingle count and component of near-duplicate documents."""
    return near_duplicates(read(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id", "n_links")


def one_per_component(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each component, that with the smallest doc_id (null last); documents
    without words all stay. Different texts may share an id, or have none: only rows that repeat both
    id and words count as one document."""
    @F.pandas_udf("long")
    def node_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: set_node(np.unique(shingle_hashes(word_hashes(t), words)))).astype("uint64").astype("int64")

    node_of = node_of.asNondeterministic()  # or a filter on it would be done first, on all texts
    found = linked(docs, words, percent).filter("n > 0").select("doc_id", "node", "root")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "node")
    least = found.groupBy("root").agg(F.min(place).alias("least"))
    rows = settled(found.join(least, "root").select("doc_id", "node", F.xxhash64("doc_id").alias("id"), place.eqNullSafe(F.col("least")).alias("kept")))
    # Most documents have neither a copy nor a repeated id and pass without being moved. All columns travel in one, so none can clash.
    copied = rows.groupBy("id").agg(F.max(F.col("kept").cast("int")).alias("best"), F.count(F.lit(1)).alias("n")).filter("best = 0 or n > 1")
    dealt = marked(docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id").alias("id")), "id", copied, "open")
    unsure = dealt.filter("open").select("doc", F.col("doc.doc_id").alias("doc_id"), node_of("doc.text").alias("node"))
    wordless = unsure.filter(F.col("node") == WORDLESS)
    kept = rows.filter("kept").select(F.col("doc_id").alias("kept_id"), "node").distinct().withColumnRenamed("node", "kept_node")
    repeated = unsure.filter(F.col("node") != WORDLESS).join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("node") == F.col("kept_node")), "left_semi")
    chosen = [dealt.filter("not open"), wordless, repeated.dropDuplicates(["doc_id", "node"])]
    return reduce(DataFrame.union, [part.select("doc") for part in chosen]).select("doc.*")
