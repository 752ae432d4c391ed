"""Readers for the six input tables.

Every reader takes the folder that holds ``<table>.parquet`` and returns a lazy DataFrame, so
filters and column choices made later reach the Parquet scan. Double columns are read with NaN
turned into NULL: the library treats a missing measurement one way, whatever the file wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 56 main category columns, in table order: codes 101-110, 201-204, 301-305, 401-416,
# 501-507, 601-608 and 701-706, each prefixed with "per".
MAIN_CODE_RANGES = [(101, 110), (201, 204), (301, 305), (401, 416), (501, 507), (601, 608), (701, 706)]
MAIN_CODES = [str(c) for lo, hi in MAIN_CODE_RANGES for c in range(lo, hi + 1)]
FEATURES = ["per" + c for c in MAIN_CODES]

# Sub-category columns of the manifesto table (not model features).
SUB_CATEGORY_COLUMNS = ["per103_1", "per103_2", "per2011", "per2012", "per2021", "per2022", "per3051", "per4162"]

MANIFESTO_SCHEMA = T.StructType(
    [
        T.StructField("party", T.LongType()),
        T.StructField("edate", T.DateType()),
        T.StructField("date", T.IntegerType()),
        T.StructField("countryname", T.StringType()),
        T.StructField("partyname", T.StringType()),
        T.StructField("partyabbrev", T.StringType()),
        T.StructField("id_perm", T.StringType()),
        T.StructField("pervote", T.DoubleType()),
        T.StructField("peruncod", T.DoubleType()),
        T.StructField("total", T.IntegerType()),
        T.StructField("progtype", T.IntegerType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in FEATURES]
    + [T.StructField(c, T.DoubleType()) for c in SUB_CATEGORY_COLUMNS]
    + [
        T.StructField("version", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

SENTENCE_SCHEMA = T.StructType(
    [
        T.StructField("qs_id", T.LongType()),
        T.StructField("manifesto_id", T.StringType()),
        T.StructField("party", T.LongType()),
        T.StructField("edate", T.DateType()),
        T.StructField("pos", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("cmp_code", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("coded_at", T.TimestampType()),
        T.StructField("corpus_version", T.StringType()),
    ]
)

RATING_DIMENSIONS = ["populism", "manichean", "peoplecentrism", "generalwill", "indivisble", "antielitism"]

EXPERT_SCHEMA = T.StructType(
    [
        T.StructField("entry", T.LongType()),
        T.StructField("cmp_id", T.LongType()),
        T.StructField("party", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in RATING_DIMENSIONS]
    + [
        T.StructField("populism_sd", T.DoubleType()),
        T.StructField("party_id", T.DoubleType()),
        T.StructField("personalised", T.DoubleType()),
        T.StructField("nr_experts", T.DoubleType()),
        T.StructField("mean_expert_response", T.DoubleType()),
    ]
)

SURVEY_SCHEMA = T.StructType(
    [
        T.StructField("cmp_id", T.LongType()),
        T.StructField("party_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("antielite_salience", T.DoubleType()),
        T.StructField("people_vs_elite", T.DoubleType()),
        T.StructField("lrgen", T.DoubleType()),
        T.StructField("eu_position", T.DoubleType()),
        T.StructField("expert_count", T.IntegerType()),
    ]
)

PARTY_INDEX_SCHEMA = T.StructType(
    [
        T.StructField("v2paenname", T.StringType()),
        T.StructField("v2pashname", T.StringType()),
        T.StructField("v2paid", T.LongType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("v2xpa_popul", T.DoubleType()),
    ]
)

CODEBOOK_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("variable_name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description_md", T.StringType()),
        T.StructField("domain", T.IntegerType()),
    ]
)

SCHEMAS = {
    "manifestos": MANIFESTO_SCHEMA,
    "quasi_sentences": SENTENCE_SCHEMA,
    "expert_ratings": EXPERT_SCHEMA,
    "party_surveys": SURVEY_SCHEMA,
    "party_index": PARTY_INDEX_SCHEMA,
    "category_codes": CODEBOOK_SCHEMA,
}


def nan_to_null(col: str) -> Column:
    """A double column with NaN replaced by NULL."""
    return F.when(F.isnan(F.col(col)), F.lit(None).cast("double")).otherwise(F.col(col)).alias(col)


def normalise_missing(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double column, keeping column order."""
    cols = [
        nan_to_null(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema; NaN becomes NULL."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return normalise_missing(reader.parquet(table_path(folder, name)))


def files_state(spark: SparkSession, folder: str, name: str) -> int | None:
    """A number that changes when the files of a table are replaced, from their paths, sizes and times."""
    files = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name)).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0]


def manifestos(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "manifestos")


def quasi_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quasi_sentences")


def expert_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "expert_ratings")


def party_surveys(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "party_surveys")


def party_index(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "party_index")


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "category_codes")
