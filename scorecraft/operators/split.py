"""Reproducible stratified splits and cross-validation folds.

Rows are binned by the label's quantiles; inside each bin they are ordered by a seeded hash of
their identity, so the same seed gives the same split on any partitioning and any cluster. Exact
per-bin counts (``ceil(p * n)`` training rows, fold sizes differing by at most one) come from a
distributed rank (see ``rank_within_groups``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecraft.operators.rows import rank_within_groups

QUARTILES = [0.0, 0.25, 0.5, 0.75, 1.0]


def quantile_breaks(df: DataFrame, col: str, probs: Sequence[float] = QUARTILES) -> list[float]:
    """Distinct exact quantiles (linear interpolation) of a column, ascending.

    Spark's exact ``percentile`` merges partial value counts, so its buffer grows with the number
    of distinct values, not with rows.
    """
    row = df.agg(F.percentile(F.col(col), list(probs)).alias("q")).first()
    values = row["q"] if row and row["q"] is not None else []
    return sorted(set(float(v) for v in values))


def bin_column(col: Column, breaks: Sequence[float]) -> Column:
    """Bin number from 1 for right-closed intervals between the breaks; the lowest includes its
    minimum. With a single distinct break every value is in bin 1."""
    if len(breaks) <= 1:
        return F.when(col.isNotNull(), F.lit(1))
    expr = None
    for i, upper in enumerate(breaks[1:], start=1):
        cond = col <= F.lit(upper)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def seeded_key(seed: int, cols: Sequence[str]) -> Column:
    """A 64-bit ordering key from the seed and the given identity columns."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def stratified_split(df: DataFrame, label: str, identity: Sequence[str], p: float = 0.7, seed: int = 7,
                     tie_col: str | None = None, probs: Sequence[float] = QUARTILES) -> DataFrame:
    """Add ``bin`` and ``is_train``: each bin with n rows puts exactly ceil(p * n) into training.

    ``identity`` columns feed the seeded order; ``tie_col`` (e.g. a whole-row hash) orders rows
    that share an identity.
    """
    breaks = quantile_breaks(df, label, probs)
    binned = df.withColumn("bin", bin_column(F.col(label), breaks).cast("int"))
    binned = binned.withColumn("_key", seeded_key(seed, identity))
    sizes = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("_bin_n"))
    ranked = rank_within_groups(binned, ["bin"], "_key", tie_col, rank_col="_rank")
    ranked = ranked.join(sizes, "bin", "inner")
    quota = F.ceil(F.lit(p) * F.col("_bin_n"))
    out = ranked.withColumn("is_train", F.col("_rank") <= quota)
    return out.select(*df.columns, "bin", "is_train")


def assign_folds(df: DataFrame, label: str, identity: Sequence[str], k: int = 10, seed: int = 2,
                 tie_col: str | None = None, probs: Sequence[float] = QUARTILES) -> DataFrame:
    """Add ``bin`` and ``fold`` (1..k): inside each label bin the fold sizes differ by at most one."""
    breaks = quantile_breaks(df, label, probs)
    binned = df.withColumn("bin", bin_column(F.col(label), breaks).cast("int"))
    binned = binned.withColumn("_key", seeded_key(seed, identity))
    ranked = rank_within_groups(binned, ["bin"], "_key", tie_col, rank_col="_rank")
    out = ranked.withColumn("fold", (F.pmod(F.col("_rank") - 1, F.lit(k)) + 1).cast("int"))
    return out.select(*df.columns, "bin", "fold")


def grouped_split(df: DataFrame, group: str, label: str, p: float = 0.7, seed: int = 7,
                  probs: Sequence[float] = QUARTILES) -> DataFrame:
    """Split whole groups (e.g. parties): groups are binned by their own label and each bin with m
    groups puts exactly ceil(p * m) of them into training. Adds ``is_train`` to every row."""
    groups = df.groupBy(group).agg(F.first(label, ignorenulls=True).alias(label))
    chosen = stratified_split(groups, label, [group], p=p, seed=seed, probs=probs)
    return df.join(chosen.select(group, "is_train"), group, "inner")
