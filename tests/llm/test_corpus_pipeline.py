"""Each stage of the corpus pipeline, and the whole of it, on small rows made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scorecraft.llm import passage_dedup, suffix_dedup, texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _score string, copies string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeéo", k=rng.randint(2, 8))) for _ in range(500)]
    plain = [" ".join(rng.choices(words, k=rng.randint(60, 150))) for _ in range(80)]
    rows = [(i, t, "en", f"s{i % 3}") for i, t in enumerate(plain)]
    rows += [(100 + i, plain[i] + " more", "en", "s0") for i in range(10)]  # near copies
    rows += [(55, "other words " + plain[20][::-1], "en", "s1"), (None, plain[30][::-1], None, None), (None, plain[30][::-1], None, None),
             (None, plain[31][::-1], None, None), (200, None, "en", "s1"), (201, "", "en", "s1")]
    return spark.createDataFrame([(*r, len(r[1] or ""), "x", "y") for r in rows], SCHEMA).cache()


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    place = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{place}/documents.parquet")
    spark.range(60).select(F.col("id").alias("doc_id"), (F.col("id") % 10 > 0).cast("int").alias("quality")).write.parquet(f"{place}/labels.parquet")
    return place


def _texts(df):
    return sorted(r.text or "" for r in df.collect())


def test_near_copies_leave_one_document_each(spark, docs, folder):
    left = corpus_pipeline.drop_near_copies(spark, docs, folder)
    assert left.columns == docs.columns
    found = _texts(left)
    assert len(found) == docs.count() - 11  # ten near copies, and one of the two equal rows without id
    assert sum(r.doc_id == 55 for r in left.collect()) == 2  # different texts that share an id stay


def test_repeated_strings_are_cut_once(spark, docs, folder):
    left = corpus_pipeline.cut_repeats(spark, docs, folder)
    assert left.columns == docs.columns
    found = _texts(left)
    whole = {r.text for r in docs.collect() if r.text}
    # one of each pair of near copies stays whole, and what is left of the other is short
    assert len(whole.intersection(found)) == len(whole) - 10
    assert all(r.n_chars == len(r.text or "") for r in left.collect())


def test_mixing_repeats_whole_documents(spark, docs, folder):
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == docs.columns and set(_texts(mixed)) <= set(_texts(docs))


def test_tokens_decode_to_the_texts(spark, docs, folder):
    found = corpus_pipeline.tokenize(spark, docs, folder).collect()
    assert len(found) == docs.count() and all(r.exact and len(r.ids) == r.n_tokens for r in found)


def test_good_documents_stay(spark, docs, folder):
    left = corpus_pipeline.keep_good(spark, docs, folder)
    assert left.columns == docs.columns and left.count() > 0.7 * docs.count()


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda s: s[0])
def test_an_empty_table_stays_empty(spark, docs, folder, stage):
    assert not stage[1](spark, docs.limit(0), folder).count()


def test_all_stages_in_a_row(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert found.count() > 50 and not found.filter("not exact").count()


@pytest.mark.parametrize("remove", [suffix_dedup.remove_repeats, passage_dedup.remove_passages])
def test_results_do_not_depend_on_settings_or_groups(spark, docs, remove, monkeypatch):
    rows = lambda: sorted(map(repr, remove(docs.filter("doc_id != 55")).collect()))
    usual, before = rows(), spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(texts, "GROUP_BYTES", 4000)
    spark.conf.set("spark.sql.shuffle.partitions", "31")
    try:
        assert rows() == usual
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
