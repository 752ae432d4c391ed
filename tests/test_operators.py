"""Small exact cases for the row operators, expressions and statistics, on rows built here."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from scorecraft.functions import stats
from scorecraft.functions.expressions import feature_columns, ideology_code, ideology_label, rescale, sign_label
from scorecraft.operators.rows import first_per_key, global_rank, strict_mean, strict_median
from scorecraft.operators.scale import apply_scaler, fit_scaler
from scorecraft.operators.split import assign_folds, quantile_breaks, stratified_split
from scorecraft.plans.cohort import in_window


def test_feature_columns_pick_three_digit_categories(spark):
    names = ["edate", "date", "countryname", "party", "partyname", "partyabbrev", "per101", "per1011", "per103_1",
             "populism", "populism_sd", "id_perm", "pervote", "peruncod", "per2011"]
    df = spark.createDataFrame([tuple(range(len(names)))], names)
    assert feature_columns(df) == ["per101"]


def test_date_window_is_inclusive_and_drops_null(spark):
    days = [dt.date(2009, 12, 31), dt.date(2010, 1, 1), dt.date(2023, 12, 31), dt.date(2024, 1, 1), None]
    df = spark.createDataFrame([(d,) for d in days], "edate date")
    got = sorted(r.edate for r in in_window(df, dt.date(2010, 1, 1), dt.date(2023, 12, 31)).collect())
    assert got == [dt.date(2010, 1, 1), dt.date(2023, 12, 31)]


def test_latest_row_per_key(spark):
    df = spark.createDataFrame([(1, dt.date(2012, 5, 1), "OLD"), (1, dt.date(2019, 5, 1), "NEW")],
                               "party long, edate date, abbrev string")
    assert first_per_key(df, ["party"], ["edate"], latest=True).first().abbrev == "NEW"


def test_first_row_per_key_keeps_null_key_as_group(spark):
    df = spark.createDataFrame([(3, None, "c"), (1, None, "a"), (2, 5, "b"), (4, 5, "d")],
                               "entry long, cmp_id long, party string")
    got = {(r.cmp_id, r.party) for r in first_per_key(df, ["cmp_id"], ["entry"]).collect()}
    assert got == {(None, "a"), (5, "b")}


def test_strict_and_skipping_means_and_median(spark):
    rows = [("a", 1.0), ("a", 3.0), ("a", None), ("b", None), ("c", 1.0), ("c", 2.0), ("c", 3.0), ("c", 10.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    out = {r.g: r for r in df.groupBy("g").agg(strict_mean("x").alias("sm"), F.avg("x").alias("m"),
                                               strict_median("x").alias("md")).collect()}
    assert (out["a"].sm, out["b"].sm, out["c"].sm) == (None, None, 4.0)
    assert (out["a"].m, out["b"].m, out["c"].m) == (2.0, None, 4.0)
    assert (out["a"].md, out["b"].md, out["c"].md) == (None, None, 2.5)


def test_ideology_buckets_leave_missing_unclassified(spark):
    df = spark.createDataFrame([(4.0,), (4.01,), (5.99,), (6.0,), (None,), (float("nan"),)], "x double")
    got = [r.l for r in df.select(ideology_label(ideology_code(F.col("x"))).alias("l")).collect()]
    assert got == ["Left", "Center", "Center", "Right", None, None]


def test_rescale_and_constant_column(spark):
    df = spark.createDataFrame([("a", -1.0), ("a", 0.0), ("b", 3.0)], "k string, p double")
    got = [r.s for r in df.select(rescale(F.col("p"), -1.0, 3.0).alias("s")).collect()]
    assert got == [0.0, 2.5, 10.0]
    const = spark.createDataFrame([(2.0,), (2.0,)], "p double")
    assert [r.s for r in const.select(rescale(F.col("p"), 2.0, 2.0).alias("s")).collect()] == [None, None]


def test_scaler_uses_training_statistics(spark):
    train = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    test = spark.createDataFrame([(5.0,)], "x double")
    st = fit_scaler(train, ["x"])
    assert [r.x for r in apply_scaler(train, st).collect()] == [-1.0, 0.0, 1.0]
    assert apply_scaler(test, st).first().x == 3.0


def test_rounding_half_even_then_sign(spark):
    df = spark.createDataFrame([(0.004,), (0.006,), (0.0,), (-0.2,), (0.125,), (None,)], "x double")
    out = df.select(F.bround("x", 2).alias("r")).select("r", sign_label(F.col("r")).alias("s")).collect()
    assert [r.s for r in out] == ["-", "+", "-", "-", "+", None]
    assert out[4].r == 0.12


def test_quartile_breaks_and_exact_split_counts(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 21)], "party long, y double")
    assert quantile_breaks(df, "y") == [1.0, 5.75, 10.5, 15.25, 20.0]
    split = stratified_split(df, "y", ["party"], p=0.7, seed=7)
    assert split.where("is_train").count() == 16
    per_bin = {r.bin: (r.n, r.t) for r in split.groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("is_train").cast("int")).alias("t")).collect()}
    assert all(t == math.ceil(0.7 * n) for n, t in per_bin.values())


def test_split_and_folds_do_not_depend_on_partitioning(spark):
    rows = [(i, float(i % 37), i * 7 % 11) for i in range(500)]
    df = spark.createDataFrame(rows, "party long, y double, x long")
    one = {r.party: r.is_train for r in stratified_split(df.coalesce(1), "y", ["party"]).collect()}
    many = {r.party: r.is_train for r in stratified_split(df.repartition(7), "y", ["party"]).collect()}
    assert one == many
    folds = assign_folds(df.repartition(5), "y", ["party"], k=10, seed=2)
    sizes = folds.groupBy("bin", "fold").count().groupBy("bin").agg(F.max("count").alias("hi"),
                                                                       F.min("count").alias("lo")).collect()
    assert all(r.hi - r.lo <= 1 for r in sizes)



def test_global_rank_matches_sorting(spark):
    rows = [(f"n{i % 13}{i}", i % 5) for i in range(300)] + [("", 9), ("zz", 9)]
    df = spark.createDataFrame(rows, "name string, n long")
    ranked = global_rank(df, [F.desc("n"), F.asc("name")], [F.negative(F.col("n")), F.substring("name", 1, 2)])
    got = [r.name for r in ranked.orderBy("rank").collect()]
    want = [name for name, _ in sorted(rows, key=lambda r: (-r[1], r[0]))]
    assert got == want


def test_correlation_test_matches_textbook_values(spark):
    rows = [(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 4.0), (5.0, 5.0), (6.0, None)]
    df = spark.createDataFrame(rows, "x double, y double")
    r = stats.correlation_table(df, "y", "x", with_interval=True).first()
    assert r.n == 5
    assert math.isclose(r.r, 0.774597, abs_tol=1e-6)
    assert math.isclose(r.t, 2.121320, abs_tol=1e-6)
    assert math.isclose(r.p_value, 0.124027, abs_tol=1e-6)
    assert math.isclose(r.ci_low, -0.340082, abs_tol=1e-6)
    assert math.isclose(r.ci_high, 0.984236, abs_tol=1e-6)
    assert math.isclose(r.slope, 0.6, abs_tol=1e-12) and math.isclose(r.intercept, 2.2, abs_tol=1e-12)


def test_trend_band(spark):
    rows = [(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 4.0), (5.0, 5.0), (6.0, None)]
    df = spark.createDataFrame(rows, "x double, y double")
    band = {r.x: r for r in stats.trend_band(df, "y", "x", points=5).collect()}
    assert math.isclose(band[1.0].lower, 0.595137, abs_tol=1e-6)
    assert math.isclose(band[1.0].upper, 5.004863, abs_tol=1e-6)
    assert math.isclose(band[3.0].lower, 2.727021, abs_tol=1e-6)
    assert math.isclose(band[3.0].upper, 5.272979, abs_tol=1e-6)


def test_constant_side_gives_null_statistics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "x double, y double")
    r = stats.correlation_table(df, "y", "x").first()
    assert r.n == 3 and r.r is None and r.p_value is None and r.slope is None


def test_t_distribution_against_known_quantiles():
    assert math.isclose(stats.t_quantile(0.975, np.array([3.0]))[0], 3.182446, abs_tol=1e-5)
    assert math.isclose(stats.t_two_sided_p(np.array([2.0]), np.array([10.0]))[0], 0.0733880, abs_tol=1e-6)
