"""Results follow the input files and do not depend on the session's time zone."""

from __future__ import annotations

import tempfile

from compare import assert_same
from conftest import data_dir, duck
from pyspark.sql import functions as F
from scorecraft.functions.stats import correlation_table
from scorecraft.plans import cohort, modelling, releases
from scorecraft.sources import tables
from scorecraft.streaming import sentences as streams


def test_days_and_months_are_those_of_utc(spark):
    folder = data_dir("sf0.001")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        late = releases.late_published_rows(spark, folder).collect()
        months = [r.s for r in streams.coding_throughput(spark, folder, tempfile.mkdtemp(prefix="months-"))
                  .select(F.unix_seconds("window_start").alias("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(late) == sorted(releases.late_published_rows(spark, folder).collect())
    con = duck(folder)
    wanted = con.execute("SELECT DISTINCT epoch(date_trunc('month', coded_at))::BIGINT FROM quasi_sentences").fetchall()
    assert sorted(months) == sorted(w for w, in wanted)


def test_replaced_input_files_are_read_anew(spark):
    work = tempfile.mkdtemp(prefix="inputs-")
    for name in ("sf0.001", "sf0.01"):
        for table in ("manifestos", "expert_ratings"):
            spark.read.parquet(f"{data_dir(name)}/{table}.parquet").write.mode("overwrite").parquet(f"{work}/{table}.parquet")
        found = modelling.stratified_split(spark, work).select("party", "edate", "populism").collect()
        wanted = cohort.build_cohort(tables.manifestos(spark, work), tables.expert_ratings(spark, work))
        assert sorted(found) == sorted(wanted.select("party", "edate", "populism").collect())


def test_snapshots_of_two_folders_stay_apart(spark):
    small, large = data_dir("sf0.001"), data_dir("sf0.01")
    first = releases.write_release_snapshot(spark, small)
    releases.write_release_snapshot(spark, large)
    assert_same(first, duck(small), releases.WRITE_RELEASE_SNAPSHOT_SQL)


def test_interval_of_a_perfect_correlation_is_a_point(spark):
    rows = spark.createDataFrame([(float(i), -2.0 * i) for i in range(5)], "x double, y double")
    found = correlation_table(rows, "y", "x", with_interval=True).first()
    assert (found.r, found.ci_low, found.ci_high) == (-1.0, -1.0, -1.0)
