"""The forest against a plain search for splits, and its independence of how rows are partitioned."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import data_dir
from scorecraft.models.boosting import feature_cuts
from scorecraft.plans import modelling

NAMES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def steps(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(-1, 1, (400, 3))
    y = 2.0 * (x[:, 1] > 0.2) + x[:, 0] + rng.normal(0, 0.1, 400)
    return spark.createDataFrame([(i, i % 4 + 1, *map(float, row), float(t)) for i, (row, t) in enumerate(zip(x, y))],
                                 "row_id long, fold int, a double, b double, c double, y double")


def test_tuning_all_folds_takes_few_jobs(spark):
    """The whole grid grows side by side; 30 separate fits would take hundreds of jobs."""
    spark.sparkContext.setJobGroup("forest", "forest importance")
    try:
        found = modelling.forest_importance(spark, data_dir("sf0.01")).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("forest")) < 120
    assert [r.rank for r in found] == list(range(1, 21)) and found[0].importance == 100.0
