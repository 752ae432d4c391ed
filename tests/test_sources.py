"""CSV tables with odd fields, snapshots of emptied releases, and tails of Student's t."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import types as T

from conftest import data_dir
from scorecraft.functions import stats
from scorecraft.functions.expressions import drop_checked, select_by_pattern
from scorecraft.plans import releases
from scorecraft.sources import delimited, tables

SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType()), T.StructField("x", T.DoubleType())])


def test_text_survives_the_round_trip(spark, tmp_path):
    rows = [(" outer ", 1, 0.5), ('say "hi", you', 2, None), ("two\nlines\r\nand more", 3, 1e-300), ("007", None, -1.0), ("Ünï", 4, math.nan),
            ("tail\\", 5, 2.0), ("\ttab", 6, 3.0), (" outer ", 1, 0.5)]
    lost = [("", 7, 1.0), ("NA", 8, 1.0), (None, None, None)]
    tables.normalise_missing(spark.createDataFrame(rows + lost, SCHEMA)).write.options(**delimited.FORMAT).csv(f"{tmp_path}/t")
    found, bad = delimited.read_delimited(spark, f"{tmp_path}/t", SCHEMA)
    want = [(a, b, None if c is None or math.isnan(c) else c) for a, b, c in rows] + [(None, b, c) for _, b, c in lost]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))
    assert not bad.collect()


def test_rows_of_wrong_type_are_set_aside(spark, tmp_path):
    (tmp_path / "t.csv").write_text("name,n,x\nfine,1,2.5\nbroken,many,2.5\n")
    found, bad = delimited.read_delimited(spark, f"{tmp_path}/t.csv", SCHEMA)
    assert [tuple(r) for r in found.collect()] == [("fine", 1, 2.5)]
    assert [r[-1] for r in bad.collect()] == ["broken,many,2.5"]


def test_an_emptied_release_empties_its_partition(spark, tmp_path):
    m, root = tables.manifestos(spark, data_dir("sf0.001")), f"{tmp_path}/snapshot"
    releases.write_snapshot(m, root, "2023a")
    releases.write_snapshot(m, root, "2024a")
    assert releases.write_snapshot(m.where("version <> '2024a'"), root, "2024a") == 0
    assert not releases.read_snapshot(spark, root, "2024a").count()
    assert releases.read_snapshot(spark, root, "2023a").count() == m.where("version = '2023a'").count()


def test_tails_of_students_t():
    """One and two degrees of freedom have closed forms; very many come near the normal distribution."""
    t = np.array([0.0, 0.01, 0.5, 2.0, 30.0, 1e6])
    one, two = stats.t_two_sided_p(t, np.full(6, 1.0)), stats.t_two_sided_p(t, np.full(6, 2.0))
    assert np.allclose(one, 2 / np.pi * np.arctan2(1, t), rtol=1e-11)
    assert np.allclose(two[:5], 1 - t[:5] / np.sqrt(2 + t[:5] ** 2), rtol=1e-9)
    many = stats.t_two_sided_p(np.array([0.3, 1.959964, 12.0]), np.full(3, 1e7))
    assert np.allclose(many, [math.erfc(x / math.sqrt(2)) for x in (0.3, 1.959964, 12.0)], rtol=1e-3)
    assert np.allclose(stats.t_quantile(0.975, np.array([1.0, 10.0, 30.0])), [12.706204736, 2.228138852, 2.042272456], atol=1e-8)
    assert np.isnan(stats.t_two_sided_p(np.array([1.0, np.nan]), np.array([0.0, 5.0]))).all()


def test_columns_are_dropped_by_name_or_pattern(spark):
    rows = spark.createDataFrame([(1, 2, 3)], "per101 int, per1011 int, party int")
    assert drop_checked(rows, ["party"]).columns == ["per101", "per1011"]
    with pytest.raises(Exception, match="typo"):
        drop_checked(rows, ["typo"])
    assert select_by_pattern(rows, "per.{4,}", keep=False).columns == ["per101", "party"]
    assert select_by_pattern(rows, "per").columns == ["per101", "per1011"]
