"""Typed loading of the tables that are published as CSV files: party surveys, the external index and the codebook.

Files have a header; empty fields and NA are missing, and fields may hold line breaks. All other text stays
as it is, outer white space included. Rows that don't fit the declared types are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecraft.models.store import Store, fingerprint
from scorecraft.sources import tables

PUBLISHED = ("party_surveys", "party_index", "category_codes")
MISSING = "NA"
FORMAT = {"header": True, "escape": '"', "nullValue": MISSING, "lineSep": "\n",
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
BAD_ROW = "_bad_row"


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """The rows of CSV files that fit ``schema``, and those that don't, with their raw text in the last column."""
    with_bad = T.StructType([*schema.fields, T.StructField(BAD_ROW, T.StringType())])
    rows = spark.read.schema(with_bad).options(**FORMAT, multiLine=True, mode="PERMISSIVE", columnNameOfCorruptRecord=BAD_ROW).csv(path)
    text = [F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields]
    return tables.normalise_missing(rows.where(F.col(BAD_ROW).isNull()).select(*text)), rows.where(F.col(BAD_ROW).isNotNull())


def load_tables(spark: SparkSession, folder: str, out: str) -> dict[str, DataFrame]:
    """Load each published table from ``folder``/name.csv into ``out``/name, and its bad rows into ``out``/name-bad."""
    loaded = {}
    for name in PUBLISHED:
        rows, bad = read_delimited(spark, f"{folder}/{name}.csv", tables.SCHEMAS[name])
        if name == "category_codes":
            rows = rows.where(F.coalesce(F.col("code") != "000", F.lit(True)))
        rows.write.mode("overwrite").parquet(f"{out}/{name}")
        bad.write.mode("overwrite").parquet(f"{out}/{name}-bad")
        loaded[name] = spark.read.parquet(f"{out}/{name}")
    return loaded


def column_profile(df: DataFrame, name: str) -> DataFrame:
    """Rows, missing and different values of each column, and the sum of its numbers or of its texts' lengths.

    Values are counted before columns are summed up, so that no task holds all the values of a column.
    """
    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value"), (
        F.length(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)).cast("double").alias("number")) for f in df.schema.fields])
    values = df.select(F.explode(cells).alias("c")).select("c.*").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("number").alias("number"))
    missing = F.col("value").isNull()
    return values.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("n_null"),
        F.sum(F.when(missing, 0).otherwise(1)).cast("long").alias("n_distinct"), F.sum("number").alias("total")) \
        .select(F.lit(name).alias("table_name"), "column_name", "n_rows", "n_null", "n_distinct", "total")


def load_published_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three tables from their CSV files in ``folder`` and profile every column."""
    loaded = load_tables(spark, folder, Store(spark).path("tables", "published", fingerprint(folder)))
    first, *rest = [column_profile(df, name) for name, df in loaded.items()]
    for part in rest:
        first = first.unionByName(part)
    return first
