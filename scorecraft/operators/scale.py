"""Centring and scaling with statistics of the training rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class ScalerStats:
    """Mean and sample standard deviation per column, from one aggregate over training rows."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    sds: tuple[float, ...]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([T.StructField("column_name", T.StringType()),
                               T.StructField("mean", T.DoubleType()),
                               T.StructField("sd", T.DoubleType())])
        return spark.createDataFrame(list(zip(self.columns, self.means, self.sds)), schema)


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> ScalerStats:
    """Training means and sample SDs of ``columns`` (one partial-and-final aggregate)."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    means = tuple(float(row[f"m_{c}"]) if row[f"m_{c}"] is not None else 0.0 for c in columns)
    sds = tuple(float(row[f"s_{c}"]) if row[f"s_{c}"] is not None else 0.0 for c in columns)
    return ScalerStats(tuple(columns), means, sds)


def apply_scaler(df: DataFrame, stats: ScalerStats) -> DataFrame:
    """Replace each column by ``(x - mean) / sd``; a column with SD 0 is only centred. Columns the
    frame lacks (the label, when unlabelled rows are scored) are left out."""
    present = set(df.columns)
    exprs = {}
    for c, m, s in zip(stats.columns, stats.means, stats.sds):
        if c not in present:
            continue
        centred = F.col(c) - F.lit(m)
        exprs[c] = centred / F.lit(s) if s and s > 0 else centred
    return df.withColumns(exprs)
