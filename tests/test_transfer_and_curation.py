"""Errors on left-out countries and the curated programme table, mostly on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from scorecraft.plans import curation
from scorecraft.sources import tables


def test_curation_keeps_the_most_complete_row_of_the_newest_release(spark, tmp_path):
    def row(version, share, name="P"):
        return {"party": 1, "edate": dt.date(2020, 1, 1), "version": version, "per101": share, "peruncod": 10.0, "partyname": name}

    made = [row("2023a", 90.0), row("2024a", 80.0), row("2024a", 80.0), row("2024a", 70.0), row("2024a", None)]
    judged = curation.judge_rows(spark.createDataFrame(made, tables.MANIFESTO_SCHEMA))
    assert tuple(curation.curation_report(judged).first()) == (1, dt.date(2020, 1, 1), "2024a", 10.0, 1, 2, 1)
    folder = data_dir("sf0.01")
    report = curation.curate_programmes(spark, folder, str(tmp_path))
    programmes, quarantine = spark.read.parquet(f"{tmp_path}/programmes"), spark.read.parquet(f"{tmp_path}/quarantine")
    assert programmes.count() == programmes.select("party", "edate").distinct().count() == report.count()
    assert quarantine.count() == report.agg(F.sum("n_quarantined")).first()[0]
    assert report.agg(F.sum(F.expr("1 + n_repeats + n_quarantined + n_older"))).first()[0] == tables.manifestos(spark, folder).count()
