"""The comparison of all models: one row each in a fixed order, and no model waits for another."""

from __future__ import annotations

from threading import Barrier

import pytest

from scorecraft.plans import modelling

FITS = ["boosting_model", "ridge_path_model", "svr_linear_model", "svr_polynomial_model", "svr_radial_model", "random_forest_model",
        "regression_tree_model"]


def test_models_are_fitted_side_by_side(spark, monkeypatch):
    together = Barrier(len(FITS), timeout=60)

    def fit(error):
        def predictions(session, folder):
            together.wait()
            return session.createDataFrame([(1.0, 1.0 + error), (2.0, 2.0 - error)], "populism double, prediction double")
        return predictions

    monkeypatch.setattr(modelling, "prepare", lambda session, folder: None)
    for k, name in enumerate(FITS, 1):
        monkeypatch.setattr(modelling, name, fit(k / 8))
    found = modelling.model_leaderboard(spark, "").collect()
    assert [(r.position, r.model) for r in found] == list(enumerate(modelling.LEADERBOARD, 1))
    assert [r.rmse for r in found] == pytest.approx([k / 8 for k in range(1, 8)])
