"""Approximate jobs against exact counts, and the laws of the party-grouped split and the folds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck
from scorecraft.operators.split import grouped_split
from scorecraft.plans import cohort_reports, modelling, releases
from scorecraft.plans.cohort import LABEL
from scorecraft.sources.tables import FEATURES

FOLDERS = ["sf0.01", "odd"]

EXACT_DISTINCT_SQL = """
WITH country AS (SELECT party, min(countryname) AS countryname FROM manifestos GROUP BY party)
SELECT c.countryname, count(DISTINCT q.qs_id) AS s, count(DISTINCT (q.party, q.edate)) AS p
FROM quasi_sentences q LEFT JOIN country c USING (party)
GROUP BY c.countryname
"""


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_share_quartiles_are_within_one_percent_rank(spark, folder_name):
    folder = data_dir(folder_name)
    con = duck(folder)
    got = releases.approx_share_quantiles(spark, folder).collect()
    assert len(got) == 3 * len(FEATURES)
    for r in got:
        n, below, at_or_below = con.execute(
            f"SELECT count({r.variable_name}), count(*) FILTER ({r.variable_name} < ?), "
            f"count(*) FILTER ({r.variable_name} <= ?) FROM manifestos WHERE version = '2024a' "
            f"AND NOT isnan({r.variable_name})", [r.value, r.value]).fetchone()
        target = r.q * n
        # The value's ranks among the non-null shares run from below + 1 to at_or_below.
        assert below + 1 - 0.01 * n <= target <= at_or_below + 0.01 * n, (r, n, below, at_or_below)


def test_party_grouped_split_keeps_parties_whole_and_repeats(spark):
    folder = data_dir("sf0.01")
    first = modelling.party_grouped_split(spark, folder)
    sides = first.groupBy("party").agg(F.countDistinct("is_train").alias("k"))
    assert sides.where("k > 1").count() == 0
    again = {(r.party, r.edate, r.is_train) for r in modelling.party_grouped_split(spark, folder).collect()}
    assert {(r.party, r.edate, r.is_train) for r in first.collect()} == again
    share = first.where("is_train").select("party").distinct().count() / first.select("party").distinct().count()
    assert 0.6 <= share <= 0.8


def test_party_grouped_split_does_not_depend_on_partitioning(spark):
    cohort = cohort_reports.cohort(spark, data_dir("sf0.01"))
    one = {r.party: r.is_train for r in grouped_split(cohort.coalesce(1), "party", LABEL).collect()}
    many = {r.party: r.is_train for r in grouped_split(cohort.repartition(9), "party", LABEL).collect()}
    assert one == many


def test_fold_sizes_differ_by_at_most_one_within_each_bin(spark):
    folds = modelling.cv_fold_assignment(spark, data_dir("sf0.01"))
    sizes = (folds.groupBy("bin", "fold").count().groupBy("bin")
             .agg(F.max("count").alias("hi"), F.min("count").alias("lo"))
             .collect())
    for r in sizes:
        assert r.hi - r.lo <= 1
