"""Saved models and tables, keyed by what they were fitted on.

A fitted model is written below the store folder under its name and a fingerprint of its
training data and parameters. Any later job that asks for the same model on the same data
loads it instead of fitting again, and a change to the data or the parameters gives a new
fingerprint, so a stale model is never reused.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.session import store_dir


def data_fingerprint(df: DataFrame) -> str:
    """Order-independent fingerprint of a DataFrame's rows (count and sum of row hashes)."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")).alias("h")).first()
    return f"{row['n']}-{row['h']}"


def fingerprint(*parts: Any) -> str:
    text = json.dumps(parts, sort_keys=True, default=str)
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class Store:
    """Folder of saved models and tables for one session."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or store_dir(spark)).rstrip("/")

    def path(self, kind: str, name: str, key: str) -> str:
        return f"{self.root}/{kind}/{name}-{key}"

    def exists(self, path: str) -> bool:
        return _exists(self.spark, path + "/_SUCCESS") or _exists(self.spark, path + "/metadata")

    def model(self, name: str, key: str, fit: Callable[[], Any], loader: Callable[[str], Any]) -> Any:
        """Load the model saved under (name, key), or fit, save and return it."""
        path = self.path("models", name, key)
        if self.exists(path):
            return loader(path)
        model = fit()
        model.write().overwrite().save(path)
        return model

    def table(self, name: str, key: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table saved under (name, key), or build, write and read it back."""
        path = self.path("tables", name, key)
        if not self.exists(path):
            build().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def json(self, name: str, key: str, build: Callable[[], Any]) -> Any:
        """Small JSON document (tuning results, chosen parameters) saved under (name, key)."""
        path = self.path("meta", name, key)
        if self.exists(path):
            text = self.spark.read.text(path).first()[0]
            return json.loads(text)
        value = build()
        self.spark.createDataFrame([(json.dumps(value),)], "value string").coalesce(1).write.mode(
            "overwrite").text(path)
        return value
