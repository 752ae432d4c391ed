"""Near-duplicate vectors by spherical k-means cells.

Each vector is at home in its nearest centre's cell and visits all lower-numbered cells that a vector linked
with it can be in. Within a cell, blocked products of unit vectors give the cosines of those at home with each other
and with the visitors; one vector of each linked group is kept.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm import links, texts
from scorecraft.session import shared_dir

#: Vectors that the centres are fitted on at most; every vector is compared.
SAMPLE = 20_000
#: Vectors that a cell should hold, and the most centres.
CELL, MOST_CENTRES = 8000, 4096
#: Vectors that one step places, or compares with all others of a group.
BLOCK = 1000
#: Most vectors at home, and most visitors, that meet in one group, and the bytes they may take; 2 * BLOCK always fit.
CHUNK, CHUNK_BYTES = 16_000, 64 << 20
_PACKED = {"first": np.int64, "copies": np.int64, "side": np.uint8, "x": np.float64}
_ONLY, _LOW, _HIGH = range(3)


def unit(column: pa.Array, width: int) -> np.ndarray:
    """Rows as unit vectors in double precision; shorter ones are filled up with zeros."""
    size = np.diff(np.asarray(column.offsets))
    x = np.zeros((len(column), width))
    x[np.arange(width) < size[:, None]] = np.asarray(column.flatten(), dtype=np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def centres(x: np.ndarray, k: int, seed: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means: move each centre to the direction of the sum of its vectors."""
    rng = np.random.default_rng(seed)
    c = x[rng.choice(len(x), size=min(k, len(x)), replace=False)]
    for _ in range(rounds):
        near = (x @ c.T).argmax(axis=1)
        new = np.zeros_like(c)
        np.add.at(new, near, x)
        size = np.linalg.norm(new, axis=1, keepdims=True)
        c = np.where(size > 1e-9, new / np.maximum(size, 1e-9), c)
    return c


def _cells(x: np.ndarray, c: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The home cell of each vector, and (vector, cell) of the visits.

    Of two linked vectors the one with the higher cell visits the other's, so each pair meets in one place.
    The border between their cells runs between them, and a vector at an angle to it is linked with none beyond
    it if that angle is larger than the one of the least cosine.
    """
    near = x @ c.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * (c @ c.T), 1e-12))[home]
    depth = (near[np.arange(len(x)), home][:, None] - near) / apart
    reach = math.sqrt(1 - min(max(least, 0), 1) ** 2) + 1e-6  # more than rounding can add
    return home, *np.nonzero((depth <= reach) & (np.arange(len(c)) < home[:, None]))


def _deal(x: np.ndarray, first: np.ndarray, copies: np.ndarray, places: tuple, homes: np.ndarray, guests: np.ndarray) -> pa.RecordBatch:
    """Send vectors to the groups in which each chunk at home meets itself, later ones and the visitors' chunks."""
    home, visitor, visited = places
    row, cell = np.append(np.arange(len(x)), visitor), np.append(home, visited)
    guest = np.arange(len(row)) >= len(x)
    spread = (texts.mix(first.astype(np.uint64)) >> np.uint64(1)).astype(np.int64)[row]
    chunk = np.where(guest, homes[cell] + spread % np.maximum(guests[cell], 1), spread % np.maximum(homes[cell], 1))
    n = np.where(guest, homes[cell], homes[cell] + guests[cell])
    other = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    row, cell, chunk = (np.repeat(v, n) for v in (row, cell, chunk))
    base = np.cumsum(homes * (homes + guests)) - homes * (homes + guests)
    group = base[cell] + np.minimum(chunk, other) * (homes + guests)[cell] + np.maximum(chunk, other)
    side = np.where(chunk == other, _ONLY, np.where(chunk < other, _LOW, _HIGH)).astype(np.uint8)
    return texts.deal(group, {"first": first[row], "copies": copies[row], "side": side, "x": x[row]}, np.int64)


def _linker(least: float, width: int):
    def linked(table: pa.Table) -> pa.Table:
        """Count each vector's links in a group and hang it on the least vector it is connected to there."""
        ids, copies, side, x = (texts.gather(table, k, kind) for k, kind in _PACKED.items())
        order = np.argsort(ids)
        ids, copies, side, x = ids[order], copies[order], side[order], x.reshape(-1, width)[order]
        alone = side[0] == _ONLY
        low, high = np.flatnonzero(side != _HIGH), np.flatnonzero(side != _LOW)
        counts, root, beyond = np.zeros(len(ids)), np.arange(len(ids)), x[high].T
        for start in range(0, len(low), BLOCK):
            rows = low[start:start + BLOCK]
            near = x[rows] @ beyond >= least
            if alone:
                near[np.arange(len(rows)), rows] = False
            left, right = np.nonzero(near)
            left, right = rows[left], high[right]
            counts += np.bincount(left, copies[right], len(ids))
            if not alone:
                counts += np.bincount(right, copies[left], len(ids))
            if len(left):
                root = links.roots(np.append(np.arange(len(ids)), left), np.append(root, right), len(ids))
        some = counts > 0
        return pa.table({"a": ids[some], "b": ids[root[some]], "n": counts[some].astype(np.int64)})
    return linked


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Link vectors (vec_id, embedding) whose cosine, in double precision, is at least ``least``.

    Returns for each row vec_id, n_links (other vectors linked directly), component_id (the smallest vec_id
    reachable) and kept (whether that is its own). Equal vectors are compared once and counted each. Vectors
    that are null, empty, zero or hold null or non-finite numbers link with nothing, nor do rows without id;
    shorter vectors count as filled up with zeros. Other columns are ignored. Every pair
    is linked that reaches the limit, and no other; where vectors form no clusters, nearly all are compared.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    valid = vectors.filter(usable)
    distinct = valid.groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")).checkpoint()
    n, width = distinct.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    sample = distinct.orderBy(F.xxhash64("first", F.lit(9))).limit(SAMPLE).select("embedding").toArrow().column(0).combine_chunks()
    c = centres(unit(sample, width), min(MOST_CENTRES, max(1, n // CELL)), seed=0) if n else np.zeros((1, width))

    def placed(batches):
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                some = batch.slice(start, BLOCK)
                x = unit(some.column(0), width)
                yield some, x, _cells(x, c, least)

    def tally(batches):
        for _, _, (home, _, visited) in placed(batches):
            yield pa.record_batch({"cell": np.arange(len(c)), "homes": np.bincount(home, minlength=len(c)), "guests": np.bincount(visited, minlength=len(c))})

    sizes = distinct.mapInArrow(tally, "cell long, homes long, guests long").groupBy("cell").agg(F.sum("homes"), F.sum("guests")).collect()
    homes, guests = np.zeros((2, len(c)), dtype=np.int64)
    chunk = min(CHUNK, max(2 * BLOCK, CHUNK_BYTES // (8 * width)))
    for cell, own, visits in sizes:
        homes[cell], guests[cell] = -(-own // chunk), -(-visits // chunk)

    def dealt(batches):
        for some, x, places in placed(batches):
            yield _deal(x, np.asarray(some.column(1)), np.asarray(some.column(2)), places, homes, guests)

    found = distinct.mapInArrow(dealt, "part long, first binary, copies binary, side binary, x binary").groupBy("part").applyInArrow(
        _linker(least, width), "a long, b long, n long").checkpoint()
    roots = links.components(found.select("a", "b"))
    counts = found.groupBy("a").agg(F.sum("n").alias("n"))
    of = distinct.join(roots, F.col("first") == F.col("id"), "left").join(counts, F.col("first") == F.col("a"), "left") \
        .select("embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    linked = valid.join(of, "embedding").select("vec_id", "n_links", "component_id")
    alone = vectors.filter(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
