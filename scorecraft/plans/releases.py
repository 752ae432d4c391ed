"""Jobs over data releases of the manifesto table: snapshots, revisions, conflicts, lateness,
country trends and share quantiles.

Each job with an exact answer has its SQL statement beside it (``*_SQL``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.functions.expressions import utc_date
from scorecraft.models.store import Store, fingerprint
from scorecraft.sources import tables

FEATURES = tables.FEATURES
ALL_COLUMNS = [f.name for f in tables.MANIFESTO_SCHEMA.fields]


def _wide_to_long(wide: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Turn one aggregated column set per feature into rows (keys, variable_name, measures...)."""
    structs = [
        F.struct(F.lit(c).alias("variable_name"), *[F.col(f"{c}__{m}").alias(m) for m in measures])
        for c in FEATURES
    ]
    return wide.select(*keys, F.explode(F.array(*structs)).alias("_s")).select(*keys, "_s.*")


# ---------------------------------------------------------------- manifesto_key_conflicts
MANIFESTO_KEY_CONFLICTS_SQL = f"""
WITH d AS (SELECT party, edate, version, count(*) AS c FROM manifestos GROUP BY ALL_COLS)
SELECT party, edate, version, sum(c) AS n_rows, count(*) AS n_distinct, count(*) > 1 AS conflict
FROM d GROUP BY party, edate, version HAVING sum(c) > 1
""".replace("ALL_COLS", ", ".join(ALL_COLUMNS))


def manifesto_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """(party, election, release) keys with several rows: how many, how many distinct, conflict."""
    m = tables.manifestos(spark, folder)
    distinct_rows = m.groupBy(*m.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_key = distinct_rows.groupBy("party", "edate", "version").agg(
        F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return per_key.where(F.col("n_rows") > 1).withColumn("conflict", F.col("n_distinct") > 1)


# ---------------------------------------------------------------- read_release_snapshot
READ_RELEASE_SNAPSHOT_SQL = """
SELECT version, count(*) AS n_rows, count(DISTINCT party) AS n_parties,
       count(DISTINCT (party, edate)) AS n_elections, max(edate) AS last_edate,
       min(published_at) AS published_from, max(published_at) AS published_to
FROM manifestos GROUP BY version
"""


def release_summary(snapshot: DataFrame) -> DataFrame:
    """Rows, parties, elections, newest election and publication span per release."""
    return snapshot.groupBy("version").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("party").alias("n_parties"),
        F.countDistinct("party", "edate").alias("n_elections"), F.max("edate").alias("last_edate"),
        F.min("published_at").alias("published_from"), F.max("published_at").alias("published_to"))


def read_release_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Releases held in the manifesto table and their sizes."""
    return release_summary(tables.manifestos(spark, folder))


def read_snapshot(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Read a versioned snapshot written by ``write_snapshot`` (one release, or all)."""
    df = spark.read.schema(tables.MANIFESTO_SCHEMA).option("basePath", root).parquet(root)
    return df.where(F.col("version") == release) if release else df


# ---------------------------------------------------------------- write_release_snapshot
WRITE_RELEASE_SNAPSHOT_SQL = """
SELECT party, edate, min(partyname) AS partyname, version, count(*) AS row_count
FROM manifestos WHERE version = '2024a' GROUP BY party, edate, version
"""


def write_snapshot(manifestos: DataFrame, root: str, release: str) -> int:
    """Write one release into its ``version=`` partition below ``root``, replacing only that
    partition; returns the number of rows written. A release without rows leaves an empty partition."""
    rows = manifestos.where(F.col("version") == release)
    rows.drop("version").write.mode("overwrite").parquet(f"{root}/version={release}")
    return rows.count()


def write_release_snapshot(spark: SparkSession, folder: str, release: str = "2024a",
                           root: str | None = None) -> DataFrame:
    """Write one release to the versioned snapshot and summarise the partition read back."""
    m = tables.manifestos(spark, folder)
    target = root or Store(spark).path("snapshots", "manifestos", fingerprint(folder))
    expected = write_snapshot(m, target, release)
    stored = read_snapshot(spark, target, release)
    got = stored.count()
    if got != expected:
        raise RuntimeError(f"snapshot {release}: wrote {expected} rows, read back {got}")
    return stored.groupBy("party", "edate", "version").agg(
        F.min("partyname").alias("partyname"), F.count(F.lit(1)).alias("row_count")).select(
        "party", "edate", "partyname", "version", "row_count")


# ---------------------------------------------------------------- release_revision_diff
def _one_row_per_key(m: DataFrame, release: str) -> DataFrame:
    """Rows of a release whose key holds, apart from exact repeats of the whole row, no other row."""
    rows = m.where(F.col("version") == release).distinct()
    only = rows.groupBy("party", "edate").agg(F.count(F.lit(1)).alias("_k"), F.first(F.struct(*FEATURES)).alias("_f"))
    return only.where(F.col("_k") == 1).select("party", "edate", "_f.*")


def _one_row_per_key_sql(release: str) -> str:
    return f"""(SELECT * FROM (SELECT DISTINCT * FROM manifestos
               WHERE version = '{release}') d
       QUALIFY count(*) OVER (PARTITION BY party, edate) = 1)"""


RELEASE_REVISION_DIFF_SQL = f"""
WITH o AS {_one_row_per_key_sql('2023a')},
n AS {_one_row_per_key_sql('2024a')},
j AS (SELECT o.party, o.edate, {', '.join(f'o.{c} AS o_{c}, n.{c} AS n_{c}' for c in FEATURES)}
      FROM o JOIN n ON o.party = n.party AND o.edate = n.edate),
l AS (""" + "\nUNION ALL\n".join(
    f"SELECT party, edate, '{c}' AS variable_name, o_{c} AS old_value, n_{c} AS new_value FROM j" for c in FEATURES
) + """)
SELECT * FROM l WHERE old_value IS DISTINCT FROM new_value
"""


def release_revision_diff(spark: SparkSession, folder: str, old: str = "2023a", new: str = "2024a") -> DataFrame:
    """Category shares that changed between two releases, for elections in both."""
    m = tables.manifestos(spark, folder)
    o = _one_row_per_key(m, old)
    n = _one_row_per_key(m, new)
    j = o.alias("o").join(n.alias("n"), ["party", "edate"], "inner")
    pairs = F.array(*[F.struct(F.lit(c).alias("variable_name"), F.col(f"o.{c}").alias("old_value"),
                               F.col(f"n.{c}").alias("new_value")) for c in FEATURES])
    long = j.select("party", "edate", F.explode(pairs).alias("_p")).select("party", "edate", "_p.*")
    return long.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


# ---------------------------------------------------------------- late_published_rows
LATE_PUBLISHED_ROWS_SQL = """
WITH r AS (SELECT version, min(CAST(published_at AS DATE)) AS rdate FROM manifestos GROUP BY version),
d AS (SELECT m.version, m.countryname, date_diff('day', r.rdate, CAST(m.published_at AS DATE)) AS delay
      FROM manifestos m JOIN r ON m.version = r.version)
SELECT version, countryname, count(*) AS n_rows, count(*) FILTER (WHERE delay > 7) AS n_late,
       CAST(coalesce(max(delay) FILTER (WHERE delay > 7), 0) AS INTEGER) AS max_delay_days
FROM d GROUP BY version, countryname
"""


def late_published_rows(spark: SparkSession, folder: str, grace_days: int = 7) -> DataFrame:
    """Rows published more than ``grace_days`` after their release's first publication day."""
    m = tables.manifestos(spark, folder).select("version", "countryname",
                                                utc_date(F.col("published_at")).alias("_pday"))
    # One row per release: a table whose size is the number of releases.
    releases = m.groupBy("version").agg(F.min("_pday").alias("_rday"))
    d = m.join(F.broadcast(releases), "version").withColumn("_delay", F.datediff("_pday", "_rday"))
    late = F.col("_delay") > grace_days
    return d.groupBy("version", "countryname").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(late, 1)).alias("n_late"),
        F.coalesce(F.max(F.when(late, F.col("_delay"))), F.lit(0)).cast("int").alias("max_delay_days"))


# ---------------------------------------------------------------- country_category_trend
COUNTRY_CATEGORY_TREND_SQL = """
WITH d AS (SELECT DISTINCT * FROM manifestos WHERE version = '2024a'),
l AS (""" + "\nUNION ALL\n".join(
    f"SELECT countryname, CAST(year(edate) AS INTEGER) AS year, '{c}' AS variable_name, {c} AS share, pervote FROM d"
    for c in FEATURES) + """)
SELECT countryname, year, variable_name, avg(share) AS mean_share, count(*) AS n_programmes,
       CASE WHEN sum(pervote) FILTER (WHERE share IS NOT NULL AND pervote IS NOT NULL) <> 0
            THEN sum(share * pervote) / sum(pervote) FILTER (WHERE share IS NOT NULL AND pervote IS NOT NULL)
       END AS vote_weighted_share
FROM l GROUP BY countryname, year, variable_name
"""


def country_category_trend(spark: SparkSession, folder: str, release: str = "2024a") -> DataFrame:
    """Mean and vote-weighted mean of every category per country and election year.

    Aggregates per (country, year) first, with three sums per category, and only then turns the
    56 categories into rows, so the shuffle carries one row per group, not 56.
    """
    m = tables.manifestos(spark, folder).where(F.col("version") == release).distinct()
    m = m.withColumn("year", F.year("edate"))
    aggs = []
    for c in FEATURES:
        both = F.col(c).isNotNull() & F.col("pervote").isNotNull()
        aggs += [F.avg(c).alias(f"{c}__mean_share"),
                 F.sum(F.when(both, F.col(c) * F.col("pervote"))).alias(f"{c}__wsum"),
                 F.sum(F.when(both, F.col("pervote"))).alias(f"{c}__w")]
    wide = m.groupBy("countryname", "year").agg(F.count(F.lit(1)).alias("n_programmes"), *aggs)
    long = _wide_to_long(wide, ["countryname", "year", "n_programmes"], ["mean_share", "wsum", "w"])
    return long.select("countryname", "year", "variable_name", "mean_share", "n_programmes",
                       F.when(F.col("w") != 0, F.col("wsum") / F.col("w")).alias("vote_weighted_share"))


# ---------------------------------------------------------------- approx_share_quantiles
QUANTILES = [0.25, 0.5, 0.75]


def approx_share_quantiles(spark: SparkSession, folder: str, release: str = "2024a",
                           accuracy: int = 10000) -> DataFrame:
    """Quartiles of every category share over all programmes of a release, from mergeable
    quantile sketches (rank error about 1 / ``accuracy`` of n)."""
    m = tables.manifestos(spark, folder).where(F.col("version") == release)
    wide = m.agg(*[F.percentile_approx(c, QUANTILES, accuracy).alias(c) for c in FEATURES])
    rows = F.array(*[F.struct(F.lit(c).alias("variable_name"), F.col(c).alias("values")) for c in FEATURES])
    long = wide.select(F.explode(rows).alias("_r")).select("_r.variable_name", "_r.values")
    return long.select("variable_name", F.posexplode("values").alias("_i", "value")).select(
        "variable_name", F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("_i") + 1).alias("q"),
        "value")
