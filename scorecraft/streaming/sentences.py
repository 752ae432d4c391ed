"""Coded sentences as a stream: ingest with quarantine, running code counts, monthly throughput.

Sentences arrive as Parquet files, or folders of part files, in a folder. Every job reads them with a declared schema and
keeps its state (the sentence ids seen, the running counts) in a checkpoint, so a restarted job
continues where it stopped without losing or repeating rows. Late sentences are never dropped:
no watermark bounds the state, which is why the state lives in RocksDB, on disk.

Outputs are written by ``foreachBatch`` into a folder per micro-batch id, replaced whole when a
batch is replayed after a failure, which makes the sinks exactly-once. Aggregates are written
as a changelog (the groups updated by each batch); reading a result takes the newest row of
every group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from scorecraft.functions.expressions import main_code_of, trimmed_code, utc_date, utc_midnight
from scorecraft.models.store import Store, fingerprint
from scorecraft.plans.sentences import main_or_sub_main
from scorecraft.sources import tables

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SOURCE = "quasi_sentences*.parquet"

INGEST_COLUMNS = ["qs_id", "party", "edate", "pos", "code", "main_code", "lang", "coded_at", "text"]


def sentence_stream(spark: SparkSession, folder: str, source: str = SOURCE,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The sentence files of ``folder``, and the part files of sentence folders in it, as a stream with a declared
    schema; ``source`` is the pattern of their names."""
    reader = spark.readStream.schema(tables.SENTENCE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{source}")


def _use_disk_state(spark: SparkSession) -> None:
    if not spark.conf.get(STATE_STORE_CONF, None) or "HDFSBacked" in spark.conf.get(STATE_STORE_CONF, ""):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB)


def _root(spark: SparkSession, name: str, folder: str, root: str | None) -> str:
    return root or Store(spark).path("streams", name, fingerprint(folder))


def _run(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop (rerun later to continue)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    """What the batches wrote. Even an empty input file makes a batch, so a missing table means that no input
    was found, which is an error and not an empty result."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"no sentence files were read for {path}") from err
        raise


# ---------------------------------------------------------------- ingest with quarantine
def valid_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Category codes a sentence may carry: main categories 101-706 listed in the codebook and
    their listed one-digit sub-codes (``H`` and ``0`` are always valid)."""
    cb = tables.category_codes(spark, folder).select(F.trim("code").alias("code"))
    main = F.substring("code", 1, 3).cast("int")
    ok = (F.col("code").rlike(r"^[0-9]{3}(\.[0-9])?$") & main.between(101, 706))
    return cb.where(ok).select("code").distinct().withColumn("_listed", F.lit(True))


def _with_validity(stream: DataFrame, codes: DataFrame) -> DataFrame:
    coded = stream.withColumn("code", trimmed_code())
    # The codebook has a fixed, small size (one row per category code), so it is broadcast.
    joined = coded.join(F.broadcast(codes), "code", "left")
    valid = F.col("code").isin("H", "0") | F.col("_listed").isNotNull()
    return joined.withColumn("_valid", F.coalesce(valid, F.lit(False))).drop("_listed")


def ingest(spark: SparkSession, folder: str, root: str | None = None,
           codebook_folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Stream sentences into a deduplicated sentence table and a quarantine of unusable codes.

    ``folder`` holds the arriving sentence files; the category codebook is read from
    ``codebook_folder`` (default: the same folder). Returns (sentences, quarantine) read back
    from their tables.
    """
    _use_disk_state(spark)
    base = _root(spark, "ingest", folder, root)
    tagged = _with_validity(sentence_stream(spark, folder).dropDuplicates(["qs_id"]), valid_codes(spark, codebook_folder or folder))
    tagged = tagged.withColumn("main_code", main_code_of(F.col("code")))
    quarantine_cols = ["qs_id", "party", "edate", "pos", F.col("cmp_code").alias("raw_code"), "lang", "coded_at",
                       "text"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _write_batch(batch.where(F.col("_valid")).select(*INGEST_COLUMNS), f"{base}/sentences", batch_id)
        _write_batch(batch.where(~F.col("_valid")).select(*quarantine_cols), f"{base}/quarantine", batch_id)
        batch.unpersist()

    _run(tagged.writeStream.foreachBatch(sink), f"{base}/_checkpoint")
    sentences = _read_table(spark, f"{base}/sentences").select(*INGEST_COLUMNS)
    quarantine = _read_table(spark, f"{base}/quarantine").drop("batch")
    return sentences, quarantine


def ingest_quasi_sentences_stream(spark: SparkSession, folder: str) -> DataFrame:
    return ingest(spark, folder)[0]


# ---------------------------------------------------------------- running aggregates
def run_changelog(spark: SparkSession, aggregated: DataFrame, keys: Sequence[str], path: str) -> DataFrame:
    """Run a streaming aggregation in update mode, appending each batch's updated groups to a
    changelog; return the newest row of every group."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{path}/log", batch_id)

    _run(aggregated.writeStream.outputMode("update").foreachBatch(sink), f"{path}/_checkpoint")
    log = _read_table(spark, f"{path}/log")
    values = [c for c in aggregated.columns if c not in keys]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def sentence_code_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running sentence counts per (party, election, main category) and the latest coding time."""
    _use_disk_state(spark)
    base = _root(spark, "code_counts", folder, root)
    stream = sentence_stream(spark, folder).dropDuplicates(["qs_id"])
    coded = stream.select("party", "edate", "coded_at", main_or_sub_main(trimmed_code()).alias("main_code"))
    agg = coded.where(F.col("main_code").isNotNull()).groupBy("party", "edate", "main_code").agg(
        F.count(F.lit(1)).alias("n_sentences"), F.max("coded_at").alias("last_coded_at"))
    return run_changelog(spark, agg, ["party", "edate", "main_code"], base)


def coding_throughput(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Sentences, programmes and languages per calendar month of coding time (UTC).

    Each distinct count is its own running aggregation over a deduplicated stream (streaming
    aggregations cannot count distinct values directly): sentence ids, (month, programme) and
    (month, language) pairs are each deduplicated in state, then counted per month.
    """
    _use_disk_state(spark)
    base = _root(spark, "throughput", folder, root)
    src = sentence_stream(spark, folder).withColumn("window_start", utc_midnight(F.trunc(utc_date(F.col("coded_at")), "month")))
    counts = [
        ("sentences", src.dropDuplicates(["qs_id"]), "n_sentences"),
        ("programmes", src.dropDuplicates(["window_start", "party", "edate"]), "n_programmes"),
        ("languages", src.dropDuplicates(["window_start", "lang"]), "n_languages"),
    ]
    result = None
    for name, deduped, col in counts:
        agg = deduped.groupBy("window_start").agg(F.count(F.lit(1)).alias(col))
        table = run_changelog(spark, agg, ["window_start"], f"{base}/{name}")
        result = table if result is None else result.join(table, "window_start", "full_outer")
    window_end = utc_midnight(F.add_months(utc_date(F.col("window_start")), 1))
    return result.select("window_start", window_end.alias("window_end"), "n_sentences", "n_programmes",
                         "n_languages")


def sentence_code_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    return sentence_code_counts(spark, folder)


def coding_throughput_windows(spark: SparkSession, folder: str) -> DataFrame:
    return coding_throughput(spark, folder)


# ---------------------------------------------------------------- SQL statements of the final results
_DEDUP = "(SELECT * FROM quasi_sentences QUALIFY row_number() OVER (PARTITION BY qs_id ORDER BY qs_id) = 1)"
_TRIM = r"regexp_replace(cmp_code, '^\s+|\s+$', '', 'g')"
_MAIN_LIST = ", ".join(f"'{c}'" for c in tables.MAIN_CODES)

INGEST_QUASI_SENTENCES_STREAM_SQL = f"""
WITH s AS (SELECT *, {_TRIM} AS code FROM {_DEDUP} q),
v AS (SELECT DISTINCT trim(code) AS code FROM category_codes
      WHERE regexp_full_match(trim(code), '[0-9]{{3}}(\\.[0-9])?')
        AND CAST(substr(trim(code), 1, 3) AS INTEGER) BETWEEN 101 AND 706)
SELECT qs_id, party, edate, pos, s.code,
       CASE WHEN regexp_full_match(s.code, '[0-9]{{3}}(\\.[0-9])?') THEN substr(s.code, 1, 3) ELSE s.code END
         AS main_code,
       lang, coded_at, text
FROM s WHERE s.code IN ('H', '0') OR s.code IN (SELECT code FROM v)
"""

SENTENCE_CODE_COUNTS_STREAM_SQL = f"""
WITH s AS (SELECT party, edate, coded_at, {_TRIM} AS code FROM {_DEDUP} q),
m AS (SELECT party, edate, coded_at,
             CASE WHEN code IN ({_MAIN_LIST}) THEN code
                  WHEN regexp_full_match(code, '[0-9]{{3}}\\.[0-9]') AND substr(code, 1, 3) IN ({_MAIN_LIST})
                  THEN substr(code, 1, 3) END AS main_code FROM s)
SELECT party, edate, main_code, count(*) AS n_sentences, max(coded_at) AS last_coded_at
FROM m WHERE main_code IS NOT NULL GROUP BY party, edate, main_code
"""

CODING_THROUGHPUT_WINDOWS_SQL = """
WITH s AS (SELECT *, date_trunc('month', coded_at) AS ws FROM quasi_sentences)
SELECT ws AS window_start, ws + INTERVAL 1 MONTH AS window_end, count(DISTINCT qs_id) AS n_sentences,
       count(DISTINCT (party, edate)) AS n_programmes, count(DISTINCT lang) AS n_languages
FROM s GROUP BY ws
"""
