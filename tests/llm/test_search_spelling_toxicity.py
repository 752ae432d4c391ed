"""Ranked search, spelling variants and toxicity against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorecraft.llm import ranked_search, spelling, toxicity

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}
DOCS = "doc_id long, text string, score string, rank string"


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _ranking(docs, items, k):
    """Score every document for every item."""
    counted = [(key, Counter(_terms(text))) for key, text in docs if _terms(text)]
    total, df = sum(sum(c.values()) for _, c in counted), Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        scores = []
        for key, counts in counted:
            m = 75 + 25 * sum(counts.values()) * len(counted) // total
            score = sum(math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * df[t] + 1))) * (10 ** 9 * counts[t] // (1000 * counts[t] + 12 * m))
                        for t in _terms(text) if t in counts)
            scores += [(-score, key)] if score else []
        found += [(item, place, key, -score) for place, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeéßñ日", k=rng.randint(1, 6))) for _ in range(250)]
    weights = [1 / (i + 1) for i in range(len(words))]
    plain = [rng.choice([" ", "-", ". "]).join(rng.choices(words, weights, k=rng.randint(1, 80))) for _ in range(400)]
    return [*enumerate(plain + [plain[3]] * 60 + [None, "", "...", "ABC abc", "word " * 30_000])]


@pytest.fixture
def small_shards(monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", 50)
    monkeypatch.setattr(ranked_search, "FIRST_VISITS", 5)


def test_search_ranks_like_a_full_scan(spark, corpus, small_shards):
    items = [(i, corpus[i * 7][1]) for i in range(20)] + [(50, corpus[3][1]), (51, None), (52, ""), (53, "nowhere found"), (54, "ABC!")]
    docs = spark.createDataFrame([(*row, "x", "y") for row in corpus], DOCS).repartition(3)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")  # one item comes twice
    found = [tuple(r) for r in ranked_search.best_documents(docs, asked).collect()]
    assert sorted(found) == sorted(_ranking(corpus, items, 20))


def test_search_in_several_passes(spark, corpus, monkeypatch):
    monkeypatch.setattr(ranked_search, "PASS_BYTES", 300)
    items = [(i, corpus[i][1]) for i in range(6)]
    docs, asked = spark.createDataFrame(corpus, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(tuple(r) for r in ranked_search.best_documents(docs, asked, 3).collect()) == sorted(_ranking(corpus, items, 3))


def test_search_without_rows_and_with_odd_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a")], "item_id long, text string")
    assert [r.doc_id for r in ranked_search.best_documents(docs, items).orderBy("rank").collect()] == [None, 1, 1]
    assert not ranked_search.best_documents(docs.limit(0), items).count()
    assert not ranked_search.best_documents(docs, items.limit(0)).count()


def _variants(counts, ratio=2):
    """Look for near words by trying all edits."""
    near, gaps = defaultdict(set), defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            if (shorter := word[:i] + word[i + 1:]) in counts:
                near[word].add(shorter)
                near[shorter].add(word)
            gaps[word[:i], word[i + 1:]].add(word)
    for group in gaps.values():
        for word in group:
            near[word] |= group - {word}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= ratio * counts[word]:
            form[word] = best
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        yield word, form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word))


def test_variants_match_all_edits(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL_WORDS", 40)  # many cells, with visits between them
    monkeypatch.setattr(spelling, "LEAF_WORDS", 8)
    rng = random.Random(9)
    counts = Counter({"".join(rng.choices("abcé", k=rng.randint(5, 7))): rng.choice([3, 4, 6, 9, 20, 50, 200]) for _ in range(900)})
    counts |= Counter({"x" * 3000: 9, "x" * 3001: 3, "日本語日本": 6, "日本語日": 9, "日本語日本語": 3, "aaaaaa": 30, "rare!": 2})
    rows = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n int") \
        .select("word", F.explode(F.sequence(F.lit(1), "n")).alias("extra"))
    kept = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    found = [tuple(r) for r in spelling.variants(rows).collect()]
    assert sorted(found) == sorted(_variants(kept))
    assert not spelling.variants(rows.limit(0)).count()


def test_text_words_take_letters_only(spark):
    docs = spark.createDataFrame([(1, "Été NAÏVE x1y\nΩ"), (None, "A"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(r.word for r in spelling.text_words(docs).collect()) == sorted(["Été", "naÏve", "x", "y", "a"])


@pytest.fixture(scope="module")
def insults(spark):
    """Made-up clean and toxic texts: three invented insults, one of them inflected; only some rows have labels."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    rows = []
    for i in range(1500):
        text, toxic = rng.choices(words, k=rng.randint(20, 120)), i % 8 == 0
        if toxic:
            for at in rng.sample(range(len(text)), 4):
                text[at] = rng.choice(["Zworg!", "qumple,", "vistro" + rng.choice(words)])
        rows.append((i, " ".join(text), "clash", int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, score string, toxic int").cache()


def test_toxicity_of_unseen_documents(insults):
    seen = insults.filter("doc_id % 3 > 0")
    model = toxicity.learn(seen.drop("toxic"), seen.filter("doc_id % 3 = 1").select("doc_id", "toxic"))
    judged = toxicity.score(insults.filter("doc_id % 3 = 0"), model).collect()
    right = [(r.score >= toxicity.TOXIC) == bool(r.toxic) for r in judged]
    assert np.mean(right) > 0.97 and all(0 <= r.score <= 1 for r in judged)
    assert np.mean([r for r, row in zip(right, judged) if row.toxic]) > 0.9


def test_toxicity_with_odd_rows(spark, insults):
    model = toxicity.learn(insults.drop("toxic"), insults.select("doc_id", "toxic"))
    odd = spark.createDataFrame([(1, None, "x"), (None, "", "x"), (1, "Zworg zworg qumple", "x"), (1, "Zworg zworg qumple", "x"),
                                 (2, "abc " * 200_000, "x")], "doc_id long, text string, score string")
    scores = [r.score for r in toxicity.score(odd, model).collect()]
    assert len(scores) == 5 and scores[0] < 0.5 and scores[1] < 0.5 and scores[2] == scores[3] > 0.5 and scores[4] < 0.5
    assert not toxicity.score(odd.limit(0), model).count()
    nothing = toxicity.learn(insults.drop("toxic"), insults.filter("toxic = 0").select("doc_id", "toxic"))
    assert all(r.score < 0.01 for r in toxicity.score(odd, nothing).collect())
    assert toxicity.learn(odd.limit(0), insults.select("doc_id", "toxic").limit(0)).weights[-1] < 0


def test_toxic_risk_never_falls_below_zero():
    """The fitted weights keep the clean part of the risk at zero or above, up to a step."""
    cells = np.arange(4)
    weights = toxicity.fit(cells, np.array([5, 0, 0, 5]), np.array([90, 5, 3, 2]), prior=0.4)
    total = toxicity._active(cells) @ weights
    loss = np.logaddexp(0, total)
    assert (np.array([90, 5, 3, 2]) / 100 - 0.4 * np.array([5, 0, 0, 5]) / 10) @ loss > -0.05
