"""Cross-validation helpers shared by the tuned models.

Fold fits are independent Spark jobs; they are submitted from a small thread pool so the cluster
runs several at once (Spark schedules concurrent jobs of one application side by side).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rmse(df: DataFrame, label: str = "populism", prediction: str = "prediction") -> float:
    """Root mean squared error over all rows (one aggregate)."""
    row = df.agg(F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2))).alias("e")).first()
    return float(row["e"]) if row and row["e"] is not None else float("nan")


def run_parallel(tasks: Iterable[Callable[[], Any]], parallelism: int = 4) -> list[Any]:
    """Run callables that each submit Spark jobs, several at a time; results keep task order."""
    tasks = list(tasks)
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def mean_sd(values: list[float]) -> tuple[float, float]:
    n = len(values)
    if n == 0:
        return float("inf"), 0.0
    m = sum(values) / n
    sd = math.sqrt(sum((v - m) ** 2 for v in values) / (n - 1)) if n > 1 else 0.0
    return m, sd


def fold_frames(train: DataFrame, fold: int, fold_col: str = "fold") -> tuple[DataFrame, DataFrame]:
    """(fit rows, held-out rows) for one fold."""
    return train.where(F.col(fold_col) != fold), train.where(F.col(fold_col) == fold)


def nonempty_folds(train: DataFrame, k: int, fold_col: str = "fold") -> list[int]:
    """Folds 1..k that hold at least one row and leave at least one row to fit on (one aggregate);
    on very small data some folds are empty and are skipped."""
    sizes = {int(r[fold_col]): int(r["n"]) for r in train.groupBy(fold_col).agg(F.count(F.lit(1)).alias("n"))
             .collect() if r[fold_col] is not None}
    total = sum(sizes.values())
    return [f for f in range(1, k + 1) if 0 < sizes.get(f, 0) < total]
