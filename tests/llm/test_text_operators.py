"""Operators on whole texts against plain Python versions, on small rows made up for the tests.

The rows hold nulls, empty texts, texts in several scripts, exact and near copies, a repeated row and an
extra column whose name an operator also uses.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from scorecraft.llm import (bpe, embedding_dedup, language_id, language_model, mixing, near_dedup, passage_dedup, quality_classifier,
                            quality_rules, suffix_dedup)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string, score string"


def _texts() -> list[str | None]:
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdeéßñ日", k=rng.randint(1, 7))) for _ in range(300)]
    plain = [" ".join(rng.choices(words, k=rng.randint(60, 160))) for _ in range(40)]
    near = [" ".join(w if rng.random() > 0.01 else "new" for w in plain[i % 5].split(" ")) for i in range(30)]
    mixed = [plain[i][:300] + "\n" + plain[i + 1][200:500].upper() + "\t" + plain[7][50:350] for i in range(20)]
    return plain + near + mixed + [None, "", " \n ", "one", "two words", "a" * 500, "ab " * 200, plain[0], plain[0], "12 34 !", "x  y\x0bz"]


@pytest.fixture(scope="module")
def rows():
    return [(i * 3, t, "en" if i % 4 else None, None if i % 7 == 0 else f"s{i % 3}", "clash", "clash") for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def odd(spark, rows):
    """The rows with one repeated and one without id."""
    return spark.createDataFrame([*rows, rows[2], (None, rows[3][1], None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _covered(sequence, size):
    """Which items of each sequence a window covers that starts earlier."""
    seen = set()
    for items in sequence:
        gone = [False] * len(items)
        for i in range(len(items) - size + 1):
            window = items[i:i + size]
            if window in seen:
                gone[i:i + size] = [True] * size
            seen.add(window)
        yield gone


def test_repeated_strings_match_a_plain_scan(docs, rows):
    found = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs).collect()}
    data = [(r[1] or "").encode() for r in rows]
    for (key, *_), text, gone in zip(rows, data, _covered(data, 100)):
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        assert (found[key].n_bytes, found[key].n_removed, found[key].n_spans) == (len(text), sum(gone), spans)
        assert bytes(found[key].kept) == bytes(b for b, g in zip(text, gone) if not g)


def test_whole_characters_leave_valid_text(docs):
    for r in suffix_dedup.remove_repeats(docs, whole_characters=True).collect():
        bytes(r.kept).decode()


def test_repeated_passages_match_a_plain_scan(docs, rows):
    found = {r.doc_id: r for r in passage_dedup.remove_passages(docs).collect()}
    words = [tuple(WORDS.findall(r[1] or "")) for r in rows]
    for (key, *_), own, gone in zip(rows, words, _covered(words, 20)):
        assert (found[key].n_words, found[key].n_removed) == (len(own), sum(gone))
        assert found[key].kept == " ".join(w for w, g in zip(own, gone) if not g)


def _groups(keys, linked):
    root = {k: k for k in keys}
    for _ in keys:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for key, text, *_ in rows:
        words = WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[key] = {tuple(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    roots = _groups(sets, linked)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs, 3, 85).collect()}
    assert found == {k: (len(s), roots[k], roots[k] == k) for k, s in sets.items()}
    assert len(set(roots.values())) < len(roots) - 10


def test_tokens_match_the_tokenizer_and_decode_exactly(docs, rows):
    ranks = bpe.ranks_of()
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: r for r in bpe.digests(docs, ranks).collect()}
    for key, text, *_ in rows:
        ids = library.encode_ordinary(text or "")
        assert found[key][1:] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                                  hashlib.sha256((text or "").encode()).hexdigest())


def test_language_model_base_is_exact_and_pairs_help(docs, rows):
    training = docs.filter("doc_id % 2 = 0")
    found = {r.doc_id: r for r in language_model.score(docs, training).collect()}
    tokens = {r[0]: [*WORDS.findall((r[1] or "").translate({c: c + 32 for c in range(65, 91)})), None] for r in rows}
    counts = Counter(t for k, own in tokens.items() if k % 2 == 0 for t in own)
    total = sum(counts.values())
    for key, own in tokens.items():
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        r = found[key]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(base)
    assert sum(r.score for r in found.values()) > sum(r.base_score for r in found.values())


def test_word_pairs_found_once_are_known(spark):
    docs = spark.createDataFrame([(1, "one pair of each kind"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score(docs, docs).collect()}
    own = [1.5 / (7 + 0.5 * 7)] * 5 + [2.5 / (7 + 0.5 * 7)]  # five words and two ends
    assert found[1].score == pytest.approx(math.log10(own[0]) + sum(math.log10(0.9 * p + 0.1) for p in own[1:]))


def test_pair_filter_holds_any_number_of_pairs():
    value = np.random.default_rng(1).integers(0, 1 << 40, 600_000, dtype=np.uint64)
    n = np.arange(300_000) % 50 + 1
    held = language_model.fill(value[:300_000], n)
    level = language_model.probe(held, value)
    assert (level[:300_000] >= language_model.levels(n)).all()
    assert (level[:300_000] == language_model.levels(n)).mean() > 0.99 and (level[300_000:] == 0).mean() > 0.99


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (i % 50), f"s{i % 4}" if i % 5 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.copies(docs).select("doc_id", "source", "size", "source_size", "target", "copies")
    first = {r.doc_id: r for r in taken.collect()}
    assert first == {r.doc_id: r for r in mixing.copies(docs.repartition(7)).select(taken.columns).collect()}
    sources = {r.source: r for r in first.values()}
    assert sum(r.target for r in sources.values()) == pytest.approx(sum(r.size for r in first.values()))
    for name, source in sources.items():
        got = sum(r.size * r.copies for r in first.values() if r.source == name)
        assert abs(got - source.target) <= max(100, 0.02 * source.target)
    assert max(r.copies for r in first.values()) <= 3


def test_full_sources_pass_their_excess_on(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, None: 20}
    weights = dict(zip(sizes, (5, 2, 1, 5)))
    target, open_sources = {}, set(sizes)
    left = sum(sizes.values())
    while over := {s for s in open_sources if left * weights[s] / sum(weights[x] for x in open_sources) > 3 * sizes[s]}:
        target |= {s: 3 * sizes[s] for s in over}
        left, open_sources = left - sum(3 * sizes[s] for s in over), open_sources - over
    target |= {s: left * weights[s] / sum(weights[x] for x in open_sources) for s in open_sources}
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5, 2, 1))
    assert {r.source: r.target for r in found.collect()} == pytest.approx(target)


def test_quality_counts_match_plain_python(docs, rows):
    found = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    for key, text, *_ in rows:
        words, lines = WORDS.findall(text or ""), [x for x in (text or "").split("\n") if WORDS.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        r = found[key]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words)) and not (r.kept and r.base_failed)


def test_rare_and_unnamed_languages_pass_the_rules(spark):
    def text(letters, seed):  # words made up for the test
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(80))

    latin, greek = "abcdefghiklmnoprstu", "αβγδεζηθικλμνοπρστυ"
    rows = [(i, text(latin, i), "en") for i in range(150)] + [(150, text(greek, 150), "el")]
    schema = "doc_id long, text string, lang string"
    assert all(r.kept for r in quality_rules.judge(spark.createDataFrame(rows, schema)).collect())
    unnamed = quality_rules.judge(spark.createDataFrame([(i, t, None) for i, t, _ in rows], schema)).collect()
    assert len(unnamed) == len(rows) and all(r.kept and r.class_distance is None for r in unnamed)


def test_text_of_one_common_word_is_dropped(spark):
    def text(seed, common, weights):  # words made up for the test
        rng = random.Random(seed)
        return " ".join(w for c in rng.choices(common, weights, k=60) for w in (c, "".join(rng.choices("bcdfgklmnprs", k=6))))

    english = quality_rules.COMMON_WORDS["en"].split()
    rows = [(i, text(i, english, range(20, 10, -1)), "en") for i in range(60)] + [(60, text(60, ["the"], [1]), "en")]
    found = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert [r.doc_id for r in found if not r.kept] == [60]


def test_languages_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, folder).filter("held_out").join(truth, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97


def test_quality_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    truth = spark.read.parquet(f"{folder}/labels.parquet")
    found = quality_classifier.scored_documents(spark, folder).filter("held_out").join(truth, "doc_id").collect()
    assert np.mean([r.predicted for r in found if r.quality == 1]) > 0.98
    assert np.mean([r.predicted for r in found if r.quality == 0]) < 0.25


def test_near_vectors_match_all_cosines(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    rows = [*base, *(base[i % 9] + rng.normal(size=16) * 0.15 for i in range(80)), base[0], base[0] * 2]
    rows = [r.tolist() for r in rows] + [None, [], [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [None] + [1.0] * 15]
    found = {r.vec_id: r for r in embedding_dedup.near_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()}
    x = np.array(rows[:142])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    roots = _groups(range(len(rows)), [(int(a), int(b)) for a, b in zip(*np.nonzero(near))])
    assert {k: (r.n_links, r.component_id) for k, r in found.items()} == {
        k: (int(near[k].sum()) if k < 142 else 0, roots[k]) for k in range(len(rows))}


def test_near_vectors_are_found_across_cells(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL", 100)
    monkeypatch.setattr(embedding_dedup, "CHUNK", 70)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(800, 64)) * np.where(np.arange(64) < 4, 1, 0.01)  # nearly all differences lie in four dimensions
    rows = [*x.tolist(), [*x[0].tolist(), *[0.001] * 192]]
    found = embedding_dedup.near_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()
    x = np.array([r + [0.0] * (256 - len(r)) for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate((near.sum(axis=1) - 1).tolist()))
    roots = _groups(range(len(rows)), [(int(a), int(b)) for a, b in zip(*np.nonzero(near)) if a != b])
    assert {r.vec_id: r.component_id for r in found} == {k: roots[k] for k in range(len(rows))}


RUNS = {
    "strings": suffix_dedup.remove_repeats, "passages": passage_dedup.remove_passages, "near": near_dedup.near_duplicates,
    "tokens": lambda d: bpe.decode(bpe.encode(d, bpe.ranks_of()), bpe.ranks_of()), "model": lambda d: language_model.score(d, d),
    "mix": mixing.copies, "rules": quality_rules.judge, "language": lambda d: language_id.identify(d, language_id.learn(d)),
    "quality": lambda d: quality_classifier.score(d, quality_classifier.learn(d, d.select("doc_id", F.lit(1).alias("quality")))),
}


@pytest.mark.parametrize("name", RUNS)
def test_odd_rows_all_get_a_result_and_an_empty_table_none(name, odd, empty):
    assert len(RUNS[name](odd).collect()) == odd.count()
    assert RUNS[name](empty).collect() == []
