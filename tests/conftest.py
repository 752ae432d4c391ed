"""Shared Spark session and data folders for the tests.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1 (and the odd-rows copy).
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from scorecraft.session import build_session

TABLES = ["manifestos", "quasi_sentences", "expert_ratings", "party_surveys", "party_index", "category_codes"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="scorecraft-tests-")
    session = build_session("local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": scratch + "/checkpoints",
                                   "spark.ui.showConsoleProgress": "false"})
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the input tables of ``folder`` registered as views under their own names."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con
