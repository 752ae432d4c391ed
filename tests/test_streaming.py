"""Streaming jobs: results equal the batch definition and a restart neither loses nor repeats."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from compare import assert_same
from conftest import data_dir, duck
from scorecraft.streaming import sentences as st


def _copy_in_two_files(spark, folder: str, target: str) -> None:
    """Split the sentence table into two files so the stream sees them in two steps."""
    qs = spark.read.parquet(os.path.join(folder, "quasi_sentences.parquet"))
    first, second = qs.randomSplit([0.5, 0.5], seed=3)
    first.coalesce(1).write.parquet(os.path.join(target, "part1"))
    second.coalesce(1).write.parquet(os.path.join(target, "part2"))


def test_restart_continues_without_loss_or_repeats(spark):
    folder = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="stream-test-")
    parts = os.path.join(work, "parts")
    _copy_in_two_files(spark, folder, parts)
    source = os.path.join(work, "source")
    os.makedirs(source)
    files = sorted(f for f in os.listdir(os.path.join(parts, "part1")) if f.endswith(".parquet"))
    shutil.copy(os.path.join(parts, "part1", files[0]), os.path.join(source, "quasi_sentences-1.parquet"))
    root = os.path.join(work, "out")
    first, _ = st.ingest(spark, source, root, codebook_folder=folder)
    n_first = first.count()
    files = sorted(f for f in os.listdir(os.path.join(parts, "part2")) if f.endswith(".parquet"))
    shutil.copy(os.path.join(parts, "part2", files[0]), os.path.join(source, "quasi_sentences-2.parquet"))
    second, quarantine = st.ingest(spark, source, root, codebook_folder=folder)
    assert second.count() >= n_first
    assert second.groupBy("qs_id").count().where("count > 1").count() == 0
    con = duck(folder)
    assert_same(second, con, st.INGEST_QUASI_SENTENCES_STREAM_SQL)
    bad = con.execute("SELECT count(DISTINCT qs_id) FROM quasi_sentences").fetchone()[0] - second.count()
    assert quarantine.count() == bad


def test_table_as_a_folder_of_part_files_gives_the_same_rows(spark):
    folder, work = data_dir("sf0.001"), tempfile.mkdtemp(prefix="stream-test-")
    spark.read.parquet(f"{folder}/quasi_sentences.parquet").repartition(3).write.parquet(f"{work}/quasi_sentences.parquet")
    con = duck(folder)
    assert_same(st.ingest(spark, work, f"{work}/ingest", codebook_folder=folder)[0], con, st.INGEST_QUASI_SENTENCES_STREAM_SQL)
    assert_same(st.sentence_code_counts(spark, work, f"{work}/counts"), con, st.SENTENCE_CODE_COUNTS_STREAM_SQL)


def test_missing_input_is_an_error(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    with pytest.raises(FileNotFoundError, match="no sentence files"):
        st.sentence_code_counts(spark, work, f"{work}/counts")
