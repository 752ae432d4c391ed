"""One trusted row per party and election, with conflicting rows set aside.

Of a key's rows only those of its newest release count. Equal rows are repeats; of differing ones the
row whose category shares come nearest to 100 percent is kept, and the others go to a quarantine table
where someone can look at them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecraft.models.store import Store, fingerprint
from scorecraft.operators.rows import row_hash
from scorecraft.sources import tables

CURATE_PROGRAMMES_SQL = f"""
WITH different AS (SELECT *, count(*) AS copies FROM manifestos GROUP BY ALL),
sized AS (SELECT party, edate, version, copies, max(version) OVER (PARTITION BY party, edate) AS newest,
                 round(abs(100 - ({' + '.join(f'coalesce({c}, 0)' for c in [*tables.FEATURES, 'peruncod'])})), 6) AS gap
          FROM different)
SELECT party, edate, newest AS version, min(gap) FILTER (version = newest) AS gap,
       CAST(coalesce(sum(copies - 1) FILTER (version = newest), 0) AS BIGINT) AS n_repeats,
       count(*) FILTER (version = newest) - 1 AS n_quarantined,
       CAST(coalesce(sum(copies) FILTER (version < newest), 0) AS BIGINT) AS n_older
FROM sized GROUP BY party, edate, newest
"""


def judge_rows(manifestos: DataFrame) -> DataFrame:
    """Different rows with ``_copies``, ``_gap`` to 100 percent, and ``_state``: kept, quarantined or older.

    Rows with equal gaps are told apart by a hash, so the order of the rows changes nothing.
    """
    key = Window.partitionBy("party", "edate")
    shares = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in [*tables.FEATURES, "peruncod"]), F.lit(0.0))
    different = manifestos.groupBy(*manifestos.columns).agg(F.count(F.lit(1)).alias("_copies"))
    ranked = different.withColumn("_gap", F.round(F.abs(100 - shares), 6)).withColumn("_hash", row_hash(manifestos)) \
        .withColumn("_place", F.row_number().over(key.orderBy(F.desc("version"), "_gap", "_hash"))) \
        .withColumn("_newest", F.first("version").over(key.orderBy(F.desc("version"), "_gap", "_hash")))
    state = F.when(F.col("_place") == 1, "kept").when(F.col("version") == F.col("_newest"), "quarantined").otherwise("older")
    return ranked.withColumn("_state", state).drop("_hash", "_place", "_newest")


def curation_report(judged: DataFrame) -> DataFrame:
    """What became of the rows of each party and election."""
    kept, older = F.col("_state") == "kept", F.col("_state") == "older"
    return judged.groupBy("party", "edate").agg(
        F.max(F.when(kept, F.col("version"))).alias("version"), F.max(F.when(kept, F.col("_gap"))).alias("gap"),
        F.sum(F.when(older, 0).otherwise(F.col("_copies") - 1)).alias("n_repeats"),
        F.count_if(F.col("_state") == "quarantined").alias("n_quarantined"),
        F.sum(F.when(older, F.col("_copies")).otherwise(0)).alias("n_older"))


def curate_programmes(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the tables ``programmes`` and ``quarantine`` below ``root`` and report on every key."""
    manifestos = tables.manifestos(spark, folder)
    target = root or Store(spark).path("tables", "curated", fingerprint(folder))
    judged = judge_rows(manifestos).checkpoint()
    for state, name in (("kept", "programmes"), ("quarantined", "quarantine")):
        judged.where(F.col("_state") == state).select(manifestos.columns).write.mode("overwrite").parquet(f"{target}/{name}")
    return curation_report(judged)
