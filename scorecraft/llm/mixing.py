"""Mix sources to target weights by systematic sampling.

Each document of a source is expected in the mix equally often. Running along the source, the
expected copies add up; a document is taken once for each whole number that the sum, shifted by one
random offset, crosses. The run goes by size, so the words taken come near the target as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecraft.llm import texts

#: No source, and so no document, is repeated more often than this.
MOST = 3
#: Sizes within a quarter of a power of two form a class; each class of a source is spread over so many cells.
CELLS = 256


def source_targets(sources: DataFrame, weights: Sequence[float], most: int = MOST) -> DataFrame:
    """Add ``target``, each source's share of all sizes: by weight, but at most ``most`` times its own size.

    ``sources`` has one row per source (source, source_size). Sources in code-point order, null last, take
    the ``weights`` in turn. What a full source can't take is shared among the rest by weight: sources
    fill up in the order of size by weight, so running sums tell which are full.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    full = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("place"))
    everything = Window.partitionBy()
    ranked = sources.withColumn("place", F.row_number().over(order) - 1) \
        .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("place") % len(weights) + 1).cast("int")))
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = left / F.sum("weight").over(full.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rated = ranked.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= most * F.col("source_size"))
    shared = F.min(F.when(~F.col("full"), F.struct(F.col("source_size") / F.col("weight"), "place", "level"))).over(everything)["level"]
    return rated.withColumn("target", F.when(F.col("full"), F.col("source_size") * float(most)).otherwise(shared * F.col("weight"))) \
        .select("source", "source_size", "target")


def copies(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = MOST, seed: int = 17) -> DataFrame:
    """Add size (words), source_size, target and ``copies``, how often the mix takes each document.

    A null text has size 0; null sources form one source, the last. Rows that repeat count each. A
    source without words is taken as it is found: its documents get one copy each. Only ids, sources
    and sizes are shuffled here, and the ranks are exact however large a source is: rows are numbered
    within small cells, whose counts add up. Every run gives the same result. Other columns are kept,
    unless their names are those of the added ones.
    """
    added = ["size", "source_size", "target", "copies"]
    docs = docs.drop(*added).withColumn("size", F.coalesce(F.regexp_count("text", F.lit(texts.WORD)), F.lit(0)).cast("long")) \
        .withColumn("_class", F.floor(4 * F.log2(F.col("size") + 1)).cast("int")) \
        .withColumn("_cell", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(CELLS)).cast("int"))
    counts = docs.groupBy("source", "_class", "_cell").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"))
    targets = source_targets(counts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    run = Window.partitionBy("source").orderBy("_class", "_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = counts.withColumn("_before", F.coalesce(F.sum("n").over(run), F.lit(0))).drop("n", "words")
    same = F.col("c.source").eqNullSafe(F.col("t.source"))
    cells = cells.alias("c").join(targets.alias("t"), same).select("c.*", "t.source_size", "t.target") \
        .withColumnsRenamed({"source": "_source", "_class": "_c", "_cell": "_n"})
    key = F.coalesce(F.col("source"), F.lit("")), F.col("source").isNull()
    rows = docs.join(cells, docs["source"].eqNullSafe(cells["_source"]) & (docs["_class"] == cells["_c"]) & (docs["_cell"] == cells["_n"]))
    rank = F.col("_before") + F.row_number().over(Window.partitionBy(*key, "_class", "_cell").orderBy("size", "doc_id"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    offset = F.pmod(F.xxhash64(*key, F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    taken = F.floor(F.col("_rank") * F.col("_rate") + F.col("_offset")) - F.floor((F.col("_rank") - 1) * F.col("_rate") + F.col("_offset"))
    return rows.withColumn("_rank", rank).withColumn("_rate", rate).withColumn("_offset", offset) \
        .withColumn("copies", F.least(taken, F.lit(most)).cast("int")) \
        .drop("_class", "_cell", "_source", "_c", "_n", "_before", "_rank", "_rate", "_offset")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of all sources takes from every document, towards its source's target."""
    sized = texts.documents(spark, folder).select("doc_id", "source", "text")
    return copies(sized).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
