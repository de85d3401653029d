"""Similarity links between nodes that share keys or groups, without moving all pairs of a large group.

``in_blocks`` deals groups to tasks that compare all their members. ``link`` finds components from pairs:
nodes that share a key are first paired with the key's centre only, its most typical node. The links
found this way join most near copies, so what is left to compare are pairs from different
components: each node outside a key's largest component against the key's other nodes. No pair that
could join two components is left out, and a key whose nodes are all joined costs nothing more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.texts import settled

BLOCK_NODES = 2048
BLOCK_SIZE = 1 << 21  # of all nodes of a block together
BLOCK = ["group", "x", "y"]


def in_blocks(members: DataFrame, complete: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``members`` (group, node, n, ...) sorted for ``whole_blocks``, with what ``complete`` adds to each row.

    Groups with too many nodes, or too large ones, are cut into parts. Each two parts x and y meet once, as does each
    part with itself, so any two nodes of a group are together in some block.
    """
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_NODES, F.sum("n") / BLOCK_SIZE))
    large = members.groupBy("group").agg(parts.alias("parts")).filter("parts > 1")
    # One row for each group that fills more than a block.
    dealt = members.join(F.broadcast(large), "group", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod("node", "parts")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = dealt.withColumn("x", F.least("part", "other")).withColumn("y", F.greatest("part", "other")).drop("parts", "other")
    return complete(placed).repartition(*BLOCK).sortWithinPartitions(*BLOCK, "part")


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, int]]:
    """Each block of ``in_blocks`` with two or more nodes, and which of them to compare: the first ``left`` with
    those from ``right`` on. These are the same nodes where a part meets itself."""
    def whole(held: list[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, int]]:
        block = held[0] if len(held) == 1 else pa.concat_batches(held)
        size, x, y = block.num_rows, block.column("x")[0].as_py(), block.column("y")[0].as_py()
        left = size if x == y else int((block.column("part").to_numpy() == x).sum())
        right = 0 if x == y else left
        if size > 1 and left and right < size:
            yield block, left, right

    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        names = np.stack([batch.column(c).to_numpy() for c in BLOCK])
        cuts = np.flatnonzero((names[:, 1:] != names[:, :-1]).any(axis=0)) + 1
        for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
            name = tuple(names[:, start])
            if held and name != last:
                yield from whole(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = name
    if held:
        yield from whole(held)


def around_centres(postings: DataFrame) -> DataFrame:
    """``postings`` (key, node, n, rank) to (key, node, n, centre, n_centre) for keys that several nodes
    have. The centre is the node of the lowest rank and has no row of its own."""
    centres = postings.groupBy("key").agg(F.min(F.struct("rank", "node", "n")).alias("c"), F.min("node").alias("least"), F.max("node").alias("most"))
    shared = centres.filter("least < most").select("key", F.col("c.node").alias("centre"), F.col("c.n").alias("n_centre"))
    return postings.join(shared, "key").filter("node != centre").select("key", "node", "n", "centre", "n_centre")


def ordered_pair(x: str, n_x: str, y: str, n_y: str) -> list[Column]:
    """Columns a, b, n_a, n_b of a pair of nodes and their sizes, the larger node first."""
    larger = F.col(x) > F.col(y)
    return [F.greatest(x, y).alias("a"), F.least(x, y).alias("b"),
            F.when(larger, F.col(n_x)).otherwise(F.col(n_y)).alias("n_a"), F.when(larger, F.col(n_y)).otherwise(F.col(n_x)).alias("n_b")]


def still_apart(around: DataFrame, roots: DataFrame) -> DataFrame:
    """The rows of ``around_centres`` whose key's nodes lie in several components, with each node's
    ``root`` and ``main``, the root of the key's largest component."""
    known = around.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    largest = known.groupBy("key", "root").agg(F.count(F.lit(1)).alias("size")).groupBy("key").agg(
        F.max_by("root", F.struct("size", "root")).alias("main"), F.count(F.lit(1)).alias("parts")).filter("parts > 1").drop("parts")
    return known.join(largest, "key")


def open_pairs(apart: DataFrame) -> DataFrame:
    """Pairs (key, a, b, n_a, n_b) of ``still_apart`` that share a key and lie in different components."""
    apart = settled(apart)
    x = apart.filter("root != main").select("key", F.col("node").alias("x"), F.col("n").alias("n_x"), F.col("root").alias("root_x"))
    y = apart.select("key", F.col("node").alias("y"), F.col("n").alias("n_y"), F.col("root").alias("root_y"), "main")
    return x.join(y, "key").filter("root_x != root_y and (root_y = main or x < y)").select("key", *ordered_pair("x", "n_x", "y", "n_y"))


def components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to (node, root) for every linked node but the roots, which are the smallest nodes.

    Each round points the larger neighbours of a node, then the smaller ones, at the smallest node
    among them, until every component is a star. Only links move, never a whole component's nodes.
    """
    edges = settled(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = settled(smaller.union(least.select("a", F.col("m").alias("b"))).select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def link(postings: DataFrame, verify, verify_apart=None) -> tuple[DataFrame, DataFrame]:
    """Components (node, root) of all verified links between nodes sharing a key, and enough links to join them.

    ``verify`` maps candidate pairs (key, a, b, n_a, n_b; a pair may repeat under several keys) to
    the links (a, b) among them. ``verify_apart`` maps the rows of ``still_apart`` to the links between
    their components; without it, all pairs of different components that share a key are verified.
    """
    around = settled(around_centres(postings))
    near = settled(verify(around.select("key", *ordered_pair("node", "n", "centre", "n_centre"))))
    roots = components(near)
    apart = still_apart(around, roots)
    far = settled(verify_apart(apart) if verify_apart else verify(open_pairs(apart)))
    links = near.union(far)
    return (roots if far.isEmpty() else components(links)), links
