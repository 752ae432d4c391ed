"""Quality classifier learned from trusted good documents and unlabelled ones.

Positive-unlabelled learning: the risk on bad documents is the risk on unlabelled documents less the
part that good ones cause, and is never let fall below zero. That takes the share of good documents
among all, which is estimated from the labelled ones. The model is additive: each measure of a text
is cut into bins at quantiles, and each bin has a weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm import texts

#: Trusted and unlabelled documents learned from at most, chosen by a hash of the id; whole texts.
TRUSTED_DOCS, UNLABELLED_DOCS = 4000, 8000
BINS = 12
KEEP = 0.7
_upper, _digit, _mark, _sign = (np.isin(np.arange(256), list(x)) for x in (
    range(65, 91), range(48, 58), b".,;:!?'\"()-", b"#*$%&|<>@^~_=+/\\{}[]`"))


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[offsets])


def _repeats(prints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many values of each text stand earlier in it."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((prints, text))
    return np.bincount(text[order][~texts.runs(text[order], prints[order])], minlength=len(offsets) - 1)


def measures(column: pa.Array) -> np.ndarray:
    """One row of shares for each whole text; a null or empty text has zeros."""
    found = [np.zeros((0, 9))]
    for _, _, data, offsets in texts.blocks(column):
        size = np.maximum(np.diff(offsets), 1)
        prints, starts, ends, at = texts.words(data, offsets)
        words = np.maximum(np.diff(at), 1)
        lines = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
        lines = lines[lines < len(data)]
        line_prints = texts.Fingerprints(texts.byte_values(data)).of(lines, np.append(lines[1:], len(data))) if len(lines) else prints[:0]
        line_at = np.searchsorted(lines, offsets)
        windows = texts.Fingerprints(prints).grams(3)
        window_at = np.minimum(at, len(windows))
        found.append(np.column_stack([
            *(_per_text(kind[data], offsets) / size for kind in (_upper, _digit, _mark, _sign)),
            _per_text(np.isin(data, [10]), offsets) / words, np.diff(offsets) / words, np.minimum(np.log2(words), 12),
            _repeats(line_prints, line_at) / np.maximum(np.diff(line_at), 1), _repeats(windows, window_at) / words]))
    return np.concatenate(found)


@dataclass
class Model:
    """``cuts`` (measure by bin border) and ``weights`` (measure by bin) of the additive score, with its ``bias``."""

    cuts: np.ndarray
    weights: np.ndarray
    bias: float
    fitted: bool = True

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.bias)
        for k, cuts in enumerate(self.cuts):
            total += self.weights[k][np.searchsorted(cuts, rows[:, k], side="right")]
        return 1 / (1 + np.exp(-total))


def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05, decay: float = 1e-3) -> Model:
    """Minimise the non-negative risk of the logistic loss by gradient steps with momentum and scaling (Adam)."""
    rows = np.concatenate([trusted, unlabelled])
    cuts = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    # the tails hold the junk: cut them more finely
    cuts = np.sort(np.column_stack([cuts, np.quantile(rows, [0.02, 0.05, 0.95, 0.98], axis=0).T]), axis=1)
    bins, width = cuts.shape[1] + 1, cuts.shape[0]
    place = np.column_stack([np.searchsorted(c, rows[:, k], side="right") + k * bins for k, c in enumerate(cuts)])
    good = np.arange(len(rows)) < len(trusted)
    w, b = np.zeros(width * bins), 0.0
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-(w[place].sum(axis=1) + b)))
        loss = -np.log(np.maximum(1 - p, 1e-12))  # of calling a document bad
        bad_risk = loss[~good].mean() - prior * loss[good].mean()
        slope = np.where(good, prior * (p - 1) / good.sum(), 0.0)
        bad_slope = np.where(good, -prior * p / good.sum(), p / (~good).sum())
        slope = slope + bad_slope if bad_risk >= 0 else -bad_slope
        change = np.append(np.bincount(place.ravel(), np.repeat(slope, width), len(w)) + decay * w / len(w), slope.sum())
        mean, square = 0.9 * mean + 0.1 * change, 0.999 * square + 0.001 * change ** 2
        move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return Model(cuts, w.reshape(width, bins), b)


def learn(docs: DataFrame, labels: DataFrame, trusted_docs: int = TRUSTED_DOCS, unlabelled_docs: int = UNLABELLED_DOCS, seed: int = 5) -> Model:
    """Fit on documents with label 1 in ``labels`` (doc_id, quality) and on documents taken without their label.

    Without a trusted document the model scores every text 0.5.
    """
    pick = F.xxhash64("doc_id", F.lit(seed))
    known = labels.filter(F.col("quality").isNotNull()).select("doc_id", "quality")
    prior = known.agg(F.avg("quality")).first()[0]
    good = known.filter("quality = 1").select("doc_id").orderBy(pick).limit(trusted_docs).withColumn("good", F.lit(True))
    rest = docs.select("doc_id").orderBy(pick).limit(unlabelled_docs).withColumn("good", F.lit(False))
    chosen = F.broadcast(good.unionByName(rest))  # at most the two numbers of rows

    def measured(batches):
        for batch in batches:
            rows = measures(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(rows), pa.list_(pa.float64()))], names=["good", "row"])

    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("good", "text").mapInArrow(measured, "good boolean, row array<double>").collect()
    split = {g: np.array([r.row for r in rows if r.good == g]) for g in (True, False)}
    if not len(split[True]):
        return Model(np.zeros((9, 1)), np.zeros((9, 2)), 0.0, fitted=False)
    return fit(split[True], split[False], min(prior, 0.99))


def score(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """Add the score (0 to 1, higher is better) of each whole text; null and empty texts are scored too.

    All other columns and rows stay; a column called ``name`` is replaced.
    """
    docs = docs.drop(name)
    place, held = docs.columns.index("text"), vars(model)

    def scored(batches):
        own = Model(**held)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own.score(measures(batch.column(place))))], names=[*batch.schema.names, name])

    return docs.mapInArrow(scored, docs.withColumn(name, F.lit(0.0)).schema)


def scored_documents(spark: SparkSession, folder: str, parts: int = 4, held_out: int = 2) -> DataFrame:
    """Quality score of every document, from a model that never saw the labels of one fold of them."""
    docs = texts.documents(spark, folder).select("doc_id", "text")
    out = texts.fold(F.col("doc_id"), parts) == held_out
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~out)
    return score(docs, learn(docs.filter(~out), labels)).select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= KEEP).cast("int").alias("predicted"))
