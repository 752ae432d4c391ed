"""Groups of linked rows: connected components, and all comparisons within large cells in blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.session import shared_dir


def components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable (``component``) from each ``id`` in the links (a, b).

    Each round hangs all larger neighbours of a node, then all smaller ones, on its least neighbour,
    until every node hangs on the root of its component. Nothing is gathered by node: a row moves for
    each link, so a node with very many links is split like any other skewed join. Ids without a link
    to another don't appear. Each round is written to the shared checkpoint folder.
    """
    shared_dir(edges.sparkSession)
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 40)))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")) \
                .unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()
        state = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(
            F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        edges = small.filter("a != b").distinct().checkpoint()


def in_blocks(rows: DataFrame, cell: str, key: str, block: int) -> DataFrame:
    """Deal each cell so that any two of its rows meet in a group (cell, low, high) of at most about 2 * ``block`` rows.

    A cell of over ``block`` rows is split into chunks by a hash of ``key``; a group holds two chunks, or one
    (low = high). ``chunk`` tells which a row is of.
    """
    sizes = rows.groupBy(cell).count().withColumn("chunks", F.ceil(F.col("count") / block).cast("int")).drop("count")
    return rows.join(sizes, cell).withColumn("chunk", F.pmod(F.xxhash64(key, F.lit(3)), F.col("chunks")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))) \
        .withColumn("low", F.least("chunk", "other")).withColumn("high", F.greatest("chunk", "other")).drop("other", "chunks")


def roots(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """The least number reachable from each of ``n`` rows by links between ``left`` and ``right``."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, left, root[right])
        np.minimum.at(new, right, root[left])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the least row number reachable from each row."""
    return roots(*np.nonzero(linked), len(linked))
