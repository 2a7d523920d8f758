"""Connected components of a table of links, computed by Spark from end to end."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaward.llm.tables import kept

# As many links are reduced to a forest at a time.
BLOCK_LINKS = 1 << 18


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` members the smallest one that the pairs (a, b) lead to."""
    least = np.arange(n)
    while True:
        before = least.copy()
        low = np.minimum(before[a], before[b])
        for ends in (before[a], before[b], a, b):
            np.minimum.at(least, ends, low)
        least = least[least]
        if (least == before).all():
            return least


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of a forest for each block of links: one for each node but the smallest."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= BLOCK_LINKS:
            yield _reduced(held)
            held, n = [], 0
    if held:
        yield _reduced(held)


def _reduced(links: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(links)
    nodes, ends = np.unique(np.concatenate([table.column(c).to_numpy() for c in ("a", "b")]), return_inverse=True)
    least = forest(len(nodes), *ends.reshape(2, -1))
    moved = np.flatnonzero(least != np.arange(len(least)))
    columns = [pa.array(nodes[at], table.schema.field("a").type) for at in (moved, least[moved])]
    return pa.record_batch(columns, names=["a", "b"])


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node has links of one kind only: one to a smaller node, or some to larger."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up + down > 1").agg(F.count("*")).first()[0] == 0


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); ``component`` is its smallest node.

    First each block of links becomes a forest of stars, which ends the work if one block holds
    them all.  Else each round points all neighbours of a node to the smallest one among them,
    first the larger neighbours, then the smaller ones, and reduces the blocks again.  That keeps
    components apart and whole and ends in stars around their smallest nodes after a logarithmic
    number of rounds in practice.  A node with very many links is reduced by partial aggregation,
    and its rows of the join can be split.  Links to itself and null ends are ignored.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = kept(links.where("a <> b").select(high, low), "links")
    while True:
        blocks = max(1, -(-edges.count() // BLOCK_LINKS))
        forests = edges.coalesce(blocks).mapInArrow(_forests, edges.schema)
        edges = kept(forests if blocks == 1 else forests.distinct(), "forests")
        if blocks == 1 or _are_stars(edges):
            break
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
        # Stored, so that the join deals out both sides anew and can split a hot node's rows.
        least = kept(least, "smallest-neighbours")
        large = both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        # The link from a node to its own smallest neighbour stays with the smaller side.
        large = large.union(edges.groupBy("a").agg(F.min("b").alias("b"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "node")
        small = large.join(least, F.col("a") == F.col("node"))
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("node", "m"))
        edges = kept(small.where("a <> b").distinct(), "links")
    return edges.toDF("node", "component").union(edges.select("b", "b").distinct())
