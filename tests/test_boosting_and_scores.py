"""Boosted trees against a plain Python grower, whole-party folds, and the saved model on other inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from scorecraft.models import boosting
from scorecraft.plans import modelling, rescoring, validation, validation_figures
from scorecraft.plans.prepare import prepare


@pytest.fixture(scope="module")
def waves(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(-2, 2, (600, 3))
    y = np.sin(2 * x[:, 0]) + 0.5 * (x[:, 1] > 0.3) + rng.normal(0, 0.05, 600)
    return spark.createDataFrame([(i, i % 5 + 1, *map(float, row), float(t)) for i, (row, t) in enumerate(zip(x, y))],
                                 "row_id long, fold int, a double, b double, c double, y double")


def test_trees_do_not_depend_on_partitions(waves):
    models = [(3, 0), (2, 1)]
    one, _ = boosting.grow(waves.repartition(1), ["a", "b", "c"], "y", models, 12)
    many, _ = boosting.grow(waves.repartition(7), ["a", "b", "c"], "y", models, 12)
    assert [m.to_json() for m in one] == [m.to_json() for m in many]


def test_first_tree_is_shrunk_and_splits_the_best_leaf(waves):
    """Grow the first tree again over the same sample, trying every cut of every leaf."""
    (model,), _ = boosting.grow(waves, ["a", "b", "c"], "y", [(3, 0)], 1)
    rows = waves.select("a", "b", "c", "y", F.xxhash64("row_id", F.lit(boosting.SEED)).alias("k")).collect()
    codes = boosting.to_bins(np.array([r[:3] for r in rows]), model.cuts)
    y, keys = np.array([r.y for r in rows]), np.array([r.k for r in rows]).view(np.uint64)
    assert math.isclose(model.trees[0].values[0], y.mean(), abs_tol=1e-6)
    some = boosting._sampled(keys, 1)
    assert 200 < some.sum() < 400
    leaf, left, error = np.zeros(len(y), dtype=int), y - y.mean(), lambda v: ((v - v.mean()) ** 2).sum() if len(v) else 0
    for new, split in enumerate(model.trees[1].splits, 1):
        best = max((error(left[some & (leaf == p)]) - error(left[inside & ~above]) - error(left[inside & above]), -p, -f, -c)
                   for p in range(new) for f in range(3) for c in range(len(model.cuts[f]))
                   for inside, above in [(some & (leaf == p), codes[:, f] > c)]
                   if min((inside & above).sum(), (inside & ~above).sum()) >= boosting.MIN_ROWS_PER_LEAF)
        assert math.isclose(best[0], model.trees[1].gains[new - 1], rel_tol=1e-5)
        leaf[(leaf == split[0]) & (codes[:, split[1]] > split[2])] = new
    for number, value in enumerate(model.trees[1].values):
        assert math.isclose(value, boosting.SHRINKAGE * left[some & (leaf == number)].mean(), abs_tol=1e-6)


def test_cuts_come_without_their_rows(spark):
    """Cuts are quantiles of the first rows in hash order, and the Spark driver receives nothing but them, however many tasks there are."""
    rows = spark.range(60_000).select(F.col("id").alias("row_id"), *[F.rand(k).alias(f"f{k}") for k in range(10)]).repartition(6).checkpoint()
    names = [f"f{k}" for k in range(10)]
    conf = spark.sparkContext._jsc.sc().conf()
    before = conf.get("spark.driver.maxResultSize", "1g")
    conf.set("spark.driver.maxResultSize", "500k")
    try:
        cuts = boosting.feature_cuts(rows, names)
    finally:
        conf.set("spark.driver.maxResultSize", before)
    first = np.array(rows.orderBy(F.xxhash64("row_id", F.lit(boosting.SEED))).limit(boosting.CUT_ROWS).select(*names).collect())
    assert cuts == [np.quantile(first[:, k], np.linspace(0, 1, boosting.BINS + 1)[1:-1], method="lower").tolist() for k in range(10)]


def test_a_pass_returns_splits_not_histograms(waves):
    """What the Spark driver receives for a split does not grow with features, bins or tasks."""
    found = []
    for parts in (1, 6):
        growth = boosting._Growth(waves.repartition(parts), ["a", "b", "c"], "y", [(3, 0), (3, 2)])
        growth.start()
        found.append(growth.best_splits({0: (boosting.Tree([], [0.0]), [0]), 1: (boosting.Tree([(0, 0, 9)], []), [0, 1])}, 1))
    assert found[0] == found[1] and sorted(found[0]) == [(0, 0), (1, 0), (1, 1)]
    assert all(len(split) == 7 for split in found[0].values())


def test_boosting_learns_and_reports_held_out_errors(waves):
    (whole, part), errors = boosting.grow(waves, ["a", "b", "c"], "y", [(3, 0), (3, 2)], 60, (20, 60))
    fitted = boosting.predict(waves, whole, ["a", "b", "c"]).agg(F.sqrt(F.avg(F.pow(F.col("y") - F.col("prediction"), 2)))).first()[0]
    assert fitted < 0.2 and errors[60][1] < errors[20][1] and math.isnan(errors[60][0])
    held = boosting.predict(waves.where("fold = 2"), part, ["a", "b", "c"]).agg(F.sqrt(F.avg(F.pow(F.col("y") - F.col("prediction"), 2)))).first()[0]
    assert math.isclose(held, errors[60][1], rel_tol=1e-9)
    assert math.isclose(whole.influence().sum(), 100) and whole.influence().argmax() == 0


def test_sentence_shares_and_scores(spark):
    counts = spark.createDataFrame([(1, "2020-01-01", "101", 1), (1, "2020-01-01", "0", 3), (2, "2020-01-01", "101", 5), (2, "2020-01-01", "0", 15)],
                                   "party long, edate string, code string, n_sentences long")
    shares = {r.party: r for r in rescoring.shares_in_columns(counts).collect()}
    assert shares[1].per101 == shares[2].per101 == 25.0 and shares[1].per102 == 0 and shares[2].n_coded == 20
    folder = data_dir("sf0.01")
    scored = {r.party: r for r in rescoring.apply_saved_model(spark, folder, rescoring.shares_in_columns(counts)).collect()}
    assert scored[1].score == scored[2].score
    found = rescoring.score_coded_sentences(spark, folder)
    assert found.count() == found.select("party", "edate").distinct().count() > 0


def test_rank_agreement_with_ties(spark):
    rows = [("x", 1.0, 10.0), ("x", 2.0, 20.0), ("x", 2.0, 15.0), ("x", 4.0, 40.0), ("y", 1.0, 2.0), ("y", 2.0, 1.0), ("z", 1.0, 1.0), ("z", 1.0, 2.0), ("z", 1.0, 3.0)]
    found = {r.g: r for r in rescoring.rank_agreement(spark.createDataFrame(rows, "g string, a double, b double"), "g", "a", "b").collect()}
    # ranks 1, 2.5, 2.5, 4 against 1, 3, 2, 4: covariance 4.5, variances 4.5 and 5
    assert math.isclose(found["x"].rho, 4.5 / math.sqrt(4.5 * 5)) and found["x"].max_abs_change == 36
    assert found["y"].rho is None and found["z"].rho is None and found["y"].n == 2


def test_release_revision_leaves_equal_programmes_alone(spark):
    for row in rescoring.party_score_stability(spark, data_dir("sf0.01")).collect():
        assert row.rho is None or -1 <= row.rho <= 1
        assert 0 <= row.mean_abs_change <= row.max_abs_change


def test_validation_points_agree_with_the_reported_correlations(spark):
    folder = data_dir("sf0.01")
    points = validation_figures.score_points(spark, folder).cache()
    sizes = {(r.ideology, r.measure): r["count"] for r in points.groupBy("ideology", "measure").count().collect()}
    for measure, job in [("antielite_salience", validation.against_surveys), ("populism", validation.against_label),
                         ("eu_scepticism", validation.eu_scepticism), ("party_index", validation.against_party_index)]:
        row = job(spark, folder).first()
        assert sizes.get(("all", measure), 0) == row.n
        r = points.where((F.col("ideology") == "all") & (F.col("measure") == measure)).agg(F.corr("value", "score")).first()[0]
        assert row.r is None or math.isclose(r, row.r, abs_tol=1e-9)
    for row in validation.by_ideology(spark, folder).collect():
        assert sizes.get((row.ideology, "antielite_salience"), 0) == row.n
    for row in validation.dimension_grid(spark, folder).collect():
        assert sizes.get((row.ideology, row.dimension), 0) == row.n
    assert points.count() == points.select("ideology", "measure", "entity").distinct().count()
    bands = validation_figures.score_bands(spark, folder)
    assert {r["count"] for r in bands.groupBy("ideology", "measure").count().collect()} == {80}
    assert not bands.where("not (lower <= fit and fit <= upper)").count()


def test_pruned_tree_predicts_leaf_means(spark):
    folder = data_dir("sf0.01")
    found = modelling.pruned_tree_predictions(spark, folder)
    assert found.count() == prepare(spark, folder).test.count()
    leaves = found.groupBy("leaf").agg(F.min("prediction").alias("a"), F.max("prediction").alias("b")).collect()
    assert 1 <= len(leaves) <= 8 and all(r.a == r.b for r in leaves)
    rules = {r.node_id: r.mean for r in modelling.pruned_tree_rules(spark, folder).where("is_leaf").collect()}
    assert all(math.isclose(rules[r.leaf], r.a, abs_tol=1e-9) for r in leaves)
