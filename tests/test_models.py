"""Model checks: closed forms, objectives on built data, pruning, and the laws of the score."""

from __future__ import annotations

import math
import tempfile

import numpy as np
from pyspark.sql import functions as F

from conftest import data_dir
from scorecraft.plans import modelling, scoring
from scorecraft.plans.prepare import prepare
from scorecraft.sources import tables


def _grid_frame(spark, fn):
    xs = np.linspace(-2, 2, 81)
    return spark.createDataFrame([(float(x), float(fn(x))) for x in xs], "x double, populism double")


def _all_subtrees(node):
    if node.is_leaf:
        return [[node]]
    out = [[node]]
    for left in _all_subtrees(node.left):
        for right in _all_subtrees(node.right):
            out.append(left + right)
    return out


def test_scores_follow_their_laws(spark):
    folder = data_dir("sf0.01")
    preds = scoring.rescaled_predictions(scoring.test_predictions(spark, folder))
    bounds = preds.agg(F.min("populism_me"), F.max("populism_me")).first()
    assert bounds[0] == 0.0 and math.isclose(bounds[1], 10.0)
    scores = scoring.score_parties(spark, folder)
    assert scores.where((F.col("populism_me") < 0) | (F.col("populism_me") > 10)).count() == 0
    infl = modelling.boosting_influence(spark, folder)
    assert math.isclose(infl.agg(F.sum("rel_inf")).first()[0], 100.0, abs_tol=1e-6)
    top = modelling.signed_feature_importance(spark, folder).orderBy("rank").collect()
    assert len(top) == 20 and all(a.rel_inf >= b.rel_inf for a, b in zip(top, top[1:]))


def test_exported_report_reads_back_the_scores(spark):
    folder = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="scorecraft-export-") + "/report"
    back = {tuple(r) for r in modelling.export_party_scores(spark, folder, out=out).collect()}
    names = scoring.newest_names(prepare(spark, folder).table)
    want = (scoring.score_parties(spark, folder).join(names, "party", "left")
            .select("party", "partyname", "partyabbrev", F.round("populism_me", 3).alias("populism_me")))
    assert back == {tuple(r) for r in want.collect()}
    assert len(back) == scoring.score_parties(spark, folder).count()
    header = spark.read.text(out).where(F.col("value").startswith("party,")).count()
    assert header >= 1


def test_scoring_a_release_reproduces_the_test_predictions(spark):
    folder = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="scorecraft-scores-") + "/scores"
    scored = modelling.score_release(spark, folder, "2023a", out=out)
    rows = tables.manifestos(spark, folder).where(F.col("version") == "2023a").distinct()
    single = rows.groupBy("party", "edate").count().where("count = 1").select("party", "edate")
    preds = scoring.rescaled_predictions(scoring.test_predictions(spark, folder))
    pairs = (preds.join(single, ["party", "edate"], "left_semi")
             .join(scored.withColumnsRenamed({"prediction": "p_all", "score": "s_all"}), ["party", "edate"])
             .select("prediction", "p_all", "populism_me", "s_all").collect())
    assert len(pairs) > 0
    for r in pairs:
        assert math.isclose(r.prediction, r.p_all, abs_tol=1e-9)
        assert math.isclose(r.populism_me, r.s_all, abs_tol=1e-9)
