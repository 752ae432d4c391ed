"""From raw documents to token ids: filter, deduplicate, mix and tokenize.

Each stage takes (spark, docs, folder of the tables) and works on all that the one before kept. All but the
last return the columns of the documents. ``run`` applies them in order, writing each result as Parquet
below the shared checkpoint folder, so that a lost executor never sets back more than one stage.

A null text counts as empty. The deduplicating stages tell rows apart by id and text together, so different
texts that share an id, or have none, are documents of their own. An empty table stays empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm import bpe, mixing, near_dedup, quality_classifier, suffix_dedup
from scorecraft.session import shared_dir


def unused(docs: DataFrame) -> str:
    """A column name that the documents don't have."""
    return "_" + max(docs.columns, key=len)


def with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a key of each different pair of id and text; also returns its name."""
    return docs.withColumn(unused(docs), F.xxhash64("doc_id", "text")), unused(docs)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that score as good, by a model learned from the labelled ones among them."""
    model = quality_classifier.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    score = unused(docs)
    scored = quality_classifier.score(docs, model, name=score)
    return scored.filter(F.col(score) >= quality_classifier.KEEP).drop(score) if model.fitted else docs


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    keyed, key = with_key(docs)
    kept = near_dedup.near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text")).filter("kept").select(F.col("doc_id").alias(key))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take strings of 100 bytes that stand earlier in the corpus out of the texts; drop texts of which nothing is left."""
    keyed, key = with_key(docs)
    left = suffix_dedup.remove_repeats(keyed.select(F.col(key).alias("doc_id"), "text"), whole_characters=True) \
        .filter("n_removed = 0 or n_removed < n_bytes").select(F.col("doc_id").alias(key), F.col("kept").cast("string").alias("text")).dropDuplicates([key])
    rest = keyed.drop("text").join(left, key)
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rest.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target shares."""
    return mixing.copies(docs).filter("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to exactly its text."""
    found = bpe.round_trip(docs.select("doc_id", "lang", "source", "text"), bpe.ranks_of(), with_bytes=False)
    return found.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), "exact")


STAGES = [
    ("quality classifier", keep_good),
    ("near deduplication", drop_near_copies),
    ("repeated strings", cut_repeats),
    ("source mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs, place = spark.read.parquet(f"{folder}/documents.parquet"), f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
