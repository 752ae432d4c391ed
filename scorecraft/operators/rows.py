"""Row-level operators: first or latest row per key, strict aggregates, exact group ranks.

All of them stay distributed. Picking a row per key uses ``min_by`` / ``max_by`` aggregates,
which Spark combines map-side, so a key that holds a large share of the rows never has to be
sorted inside one task. Ranking inside a few large groups (a split's label bins) goes through
hash sub-buckets with offsets, so the work spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  latest: bool = False) -> DataFrame:
    """Keep one whole row per key: the one with the smallest ``order`` (or the largest when
    ``latest``). Keys compare NULL equal to NULL, so a NULL key forms one group."""
    others = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*_cols(order))
    pick = F.max_by if latest else F.min_by
    picked = pick(F.struct(*[F.col(c) for c in others]), order_struct).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(
        *df.columns)


def strict_mean(col: str) -> Column:
    """Mean that is NULL as soon as one input value is NULL (and for an empty group)."""
    return F.when(F.count(F.col(col)) == F.count(F.lit(1)), F.avg(F.col(col)))


def skip_null_mean(col: str) -> Column:
    """Mean over the non-NULL values; NULL when there are none."""
    return F.avg(F.col(col))


def strict_median(col: str) -> Column:
    """Exact median (mean of the two middle values for even counts), NULL if any value is NULL."""
    return F.when(F.count(F.col(col)) == F.count(F.lit(1)), F.median(F.col(col)))


def row_hash(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """64-bit hash of whole rows (NULL-aware, deterministic across runs and partitionings)."""
    return F.xxhash64(*[F.col(c) for c in (cols or df.columns)])


def rank_within_groups(df: DataFrame, groups: Sequence[str], order_key: str, tie_key: str | None = None,
                       bucket_bits: int = 10, rank_col: str = "rank") -> DataFrame:
    """Number rows 1..n inside each group, ordered by the long column ``order_key``.

    A plain window over a handful of big groups would run in as many tasks as there are groups.
    Instead each group is cut into ``2**bucket_bits`` sub-buckets by the top bits of the key
    (the order is the key's unsigned value), rows are numbered inside each (group, sub-bucket),
    and the counts of the earlier sub-buckets are added as an offset. The offset table has at most
    groups x 2**bucket_bits rows.
    """
    shift = 64 - bucket_bits
    bucketed = df.withColumn("_bucket", F.shiftrightunsigned(F.col(order_key), shift))
    counts = bucketed.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # Keys in one sub-bucket share their top bits, so signed and unsigned order agree there.
    ties = [F.col(tie_key)] if tie_key else []
    within = Window.partitionBy(*groups, "_bucket").orderBy(F.col(order_key), *ties)
    joined = bucketed.join(offsets, [*groups, "_bucket"], "inner")
    return joined.withColumn(rank_col, (F.row_number().over(within) + F.col("_offset")).cast("int")).drop(
        "_bucket", "_offset")


def global_rank(df: DataFrame, order: Sequence[Column], buckets: Sequence[Column],
                rank_col: str = "rank") -> DataFrame:
    """Number all rows 1..n in ``order`` without gathering them into one partition.

    ``buckets`` must be non-decreasing along ``order`` (for example the negated count, then the
    first two characters of a name): rows are counted per bucket, bucket offsets come from that
    small count table, and rows are numbered inside their bucket only.
    """
    names = [f"_b{i}" for i in range(len(buckets))]
    bucketed = df.select("*", *[b.alias(n) for b, n in zip(buckets, names)])
    counts = bucketed.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*names, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*names).orderBy(*order)
    cond = [bucketed[n].eqNullSafe(offsets[n]) for n in names]
    joined = bucketed.join(offsets, cond, "inner").select(bucketed["*"], offsets["_offset"])
    return joined.withColumn(rank_col, (F.row_number().over(within) + F.col("_offset")).cast("int")).drop(
        *names, "_offset")
