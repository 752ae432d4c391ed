"""Summaries of programme scores, on small rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from scorecraft.plans import score_trends


def test_progtypes_have_an_interval_unless_single(spark):
    rows = [(1, 4.0), (1, 6.0), (2, 11.0)]
    found = {r.progtype: r for r in score_trends.by_progtype(spark.createDataFrame(rows, "progtype int, score double")).collect()}
    assert (found[1].n_programmes, found[1].mean_score) == (2, 5.0)
    assert found[1].sd_score == pytest.approx(2 ** 0.5)
    assert found[1].ci_high - found[1].mean_score == pytest.approx(1.959964)
    assert (found[2].mean_score, found[2].sd_score, found[2].ci_low, found[2].ci_high) == (11.0, None, None, None)


def test_country_years_weigh_by_votes_and_change_since_the_last_one(spark):
    rows = [("A", dt.date(2010, 5, 1), 2.0, 30.0), ("A", dt.date(2010, 5, 1), 6.0, 10.0), ("A", dt.date(2010, 9, 1), 7.0, None),
            ("A", dt.date(2015, 5, 1), 5.0, 20.0), ("A", dt.date(2019, 5, 1), 5.0, 0.0), ("B", dt.date(2015, 5, 1), 1.0, 1.0)]
    found = score_trends.by_country_year(spark.createDataFrame(rows, "countryname string, edate date, score double, pervote double"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("A", 2010, 3, 5.0, 3.0, None), ("A", 2015, 1, 5.0, 5.0, 2.0), ("A", 2019, 1, 5.0, None, None), ("B", 2015, 1, 1.0, 1.0, None)]


def test_vote_shifts_skip_programmes_without_votes(spark):
    rows = [("A", 1, dt.date(2010, 1, 1), 1.0, 10.0), ("A", 1, dt.date(2012, 1, 1), 9.0, None), ("A", 1, dt.date(2014, 1, 1), 2.0, 12.0),
            ("A", 1, dt.date(2018, 1, 1), 5.0, 18.0), ("A", 2, dt.date(2010, 1, 1), 4.0, 20.0), ("A", 2, dt.date(2014, 1, 1), 3.0, 18.0),
            ("B", 3, dt.date(2010, 1, 1), 4.0, 20.0), ("B", 3, dt.date(2014, 1, 1), 3.0, 18.0), ("C", 4, dt.date(2010, 1, 1), 4.0, 20.0)]
    found = {r.countryname: r for r in score_trends.by_vote_shift(
        spark.createDataFrame(rows, "countryname string, party long, edate date, score double, pervote double")).collect()}
    # votes change by twice the change in score: 1 and 2, 3 and 6, -1 and -2
    assert found["A"].n_shifts == 3 and found["A"].r == pytest.approx(1) and found["A"].slope == pytest.approx(2)
    assert tuple(found["B"])[1:] == (1, None, None, None, None) and "C" not in found
