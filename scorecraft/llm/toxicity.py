"""Toxicity classifier learned from confirmed toxic documents and unlabelled text.

Positive-unlabelled learning in two steps, both corrected by the class prior, the share of toxic documents.
First, each word and word beginning of the toxic documents gets its evidence: how likely a document that
holds it is toxic, from its frequency among the toxic documents and among all. Then a logistic model learns
how much evidence makes a document toxic. It minimises the non-negative risk: the risk on clean documents is
that on all documents less the part of the toxic ones, and is never let fall below zero. Every document
counts in both steps; only counts reach the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm import texts

#: Confirmed toxic documents learned from at most, chosen by a hash of the id.
TOXIC_DOCS = 5000
#: Words and beginnings that the model knows at most; the most frequent ones in toxic documents stay.
FEATURES = 50_000
#: Beginnings of words in bytes, so that inflected forms share evidence.
BEGINNINGS = (4, 5, 6, 8)
#: A word needs so many toxic documents, and this share of them, to count as evidence.
LEAST_DOCS, LEAST_SHARE = 4, 0.005
TOXIC = 0.5
_GRADES = np.array([0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9])
_SIZES = np.array([30, 100, 300, 1000, 3000])
_SHAPE = (len(_GRADES) + 1, 5, len(_SIZES) + 1)


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of fingerprints for each word (itself and its beginnings, 0 where it is too short), and where each text's words begin."""
    words, starts, ends, at = texts.words(data, offsets, lower=True, between=texts.PUNCTUATION)
    prints = texts.Fingerprints(texts.byte_values(texts.lowered(data)))
    found = np.zeros((len(words), len(BEGINNINGS) + 1), dtype=np.uint64)
    found[:, 0] = words
    for column, size in enumerate(BEGINNINGS, 1):
        long = np.flatnonzero(ends - starts >= size)
        found[long, column] = texts.mix(prints.of(starts[long], starts[long] + size) + np.uint64(1))  # differs from the word of these bytes
    return found, at


def _places(features: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The place of each feature in the sorted ``known`` ones, or -1."""
    place = np.minimum(np.searchsorted(known, features), len(known) - 1)
    return np.where(known[place] == features, place, -1)


def _document_counts(docs: DataFrame, known: np.ndarray | None = None) -> DataFrame:
    """In how many documents each feature stands (only the ``known`` ones, if given)."""

    def counted(batches):
        for batch in batches:
            for _, _, data, offsets in texts.blocks(batch.column(0)):
                features, at = _features(data, offsets)
                doc = np.repeat(np.arange(len(offsets) - 1), np.diff(at))[:, None] + np.zeros(features.shape[1], dtype=np.int64)
                if known is None:
                    doc, features = doc[features != 0], features[features != 0]
                    order = np.lexsort((features, doc))
                    features = features[order][texts.runs(doc[order], features[order])]
                else:
                    place = _places(features, known)
                    features = known[np.unique((doc * len(known) + place)[place >= 0]) % len(known)]
                values, n = np.unique(features, return_counts=True)
                yield pa.record_batch({"feature": values.view(np.int64), "n": n})

    return docs.select("text").mapInArrow(counted, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """Known features with their evidence, and the weight of each measure's grades."""

    known: np.ndarray
    evidence: np.ndarray
    weights: np.ndarray

    def cells(self, column: pa.Array) -> np.ndarray:
        """The cell of each whole text: grade of its strongest word, number of strong words, length."""
        found = [np.zeros(0, dtype=np.int64)]
        for _, _, data, offsets in texts.blocks(column):
            features, at = _features(data, offsets)
            place = _places(features, self.known)
            word = np.where(place >= 0, self.evidence[place], 0.0).max(axis=1, initial=0.0)
            doc = np.repeat(np.arange(len(offsets) - 1), np.diff(at))
            top = np.zeros(len(offsets) - 1)
            np.maximum.at(top, doc[word > 0], word[word > 0])
            strong = np.bincount(doc[word >= TOXIC], minlength=len(top))
            found.append(np.ravel_multi_index((np.searchsorted(_GRADES, top, side="right"), np.minimum(strong, _SHAPE[1] - 1),
                                               np.searchsorted(_SIZES, np.diff(at), side="right")), _SHAPE))
        return np.concatenate(found)

    def score(self, cells: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_active(cells) @ self.weights))


def _active(cells: np.ndarray) -> np.ndarray:
    """The grades of each cell as 0 and 1, with a constant."""
    rows, parts = np.arange(len(cells)), np.unravel_index(cells, _SHAPE)
    found = np.zeros((len(cells), sum(_SHAPE) + 1))
    found[:, -1] = 1
    for start, part in zip(np.append(0, np.cumsum(_SHAPE)), parts):
        found[rows, start + part] = 1
    return found


def fit(cells: np.ndarray, toxic: np.ndarray, everything: np.ndarray, prior: float,
        steps: int = 2000, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Minimise the non-negative risk of the logistic loss over counts per cell, by gradient steps scaled by their size (Adam)."""
    rows, toxic, everything = _active(cells), toxic / toxic.sum(), everything / everything.sum()
    w, mean, square = np.zeros(rows.shape[1]), 0.0, 0.0
    for step in range(1, steps + 1):
        total = rows @ w
        p, loss = 1 / (1 + np.exp(-total)), np.logaddexp(0, total)  # the loss of calling a document clean is that of its total
        clean_share = everything - prior * toxic
        if clean_share @ loss >= 0:
            slope = prior * toxic * (p - 1) + clean_share * p
        else:
            slope = -clean_share * p
        change = rows.T @ slope + decay * w
        mean, square = 0.9 * mean + 0.1 * change, 0.999 * square + 0.001 * change ** 2
        w = w - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return w


def learn(docs: DataFrame, labels: DataFrame, toxic_docs: int = TOXIC_DOCS, seed: int = 13) -> Model:
    """Learn from documents with label 1 in ``labels`` (doc_id, toxic) and from all of ``docs`` without their labels.

    The class prior is the share of toxic ones among the labelled. Without a toxic document the model
    scores every text near 0.
    """
    known = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = min(float(known.agg(F.avg("toxic")).first()[0] or 0), 0.99)
    chosen = F.broadcast(known.filter("toxic = 1").select("doc_id").orderBy(F.xxhash64("doc_id", F.lit(seed))).limit(toxic_docs))
    toxic = docs.join(chosen, "doc_id", "left_semi").select("text")
    n_toxic, n_docs = toxic.count(), docs.count()
    nothing = Model(np.zeros(1, dtype=np.uint64), np.zeros(1), np.append(np.zeros(sum(_SHAPE)), -10.0))
    if not n_toxic:
        return nothing
    common = _document_counts(toxic).filter(F.col("n") >= max(LEAST_DOCS, LEAST_SHARE * n_toxic)) \
        .orderBy(F.desc("n"), "feature").limit(FEATURES).collect()
    if not common:
        return nothing
    features = np.array([r.feature for r in common], dtype=np.int64).view(np.uint64)
    order = np.argsort(features)
    features, in_toxic = features[order], np.array([r.n for r in common], dtype=float)[order]
    in_all = np.ones(len(features))
    for row in _document_counts(docs, features).collect():  # at most one row for each feature
        in_all[np.searchsorted(features, np.int64(row.feature).view(np.uint64))] = row.n
    # a cautious estimate: one standard error below
    evidence = np.minimum(prior * (in_toxic - np.sqrt(in_toxic)) / n_toxic / (in_all / n_docs), 1.0)
    telling = evidence >= _GRADES[0]
    if not telling.any():
        return nothing
    model = Model(features[telling], evidence[telling], nothing.weights)

    def counted(batches):
        for batch in batches:
            yield pa.record_batch({"cell": model.cells(batch.column(1)), "toxic": batch.column(0)})

    cells = docs.join(chosen.withColumn("toxic", F.lit(1)), "doc_id", "left").select(F.coalesce("toxic", F.lit(0)).alias("toxic"), "text") \
        .mapInArrow(counted, "cell long, toxic int").groupBy("cell").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).collect()
    cell, toxic_n, n = np.array(sorted(tuple(r) for r in cells), dtype=np.int64).T
    return Model(model.known, model.evidence, fit(cell, toxic_n, n, prior))


def score(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """Add the score (0 to 1, higher is more toxic) of each whole text; null and empty texts are scored too.

    All other columns and rows stay, repeated ones too; a column called ``name`` is replaced. An empty table stays empty.
    """
    docs = docs.drop(name)
    place = docs.columns.index("text")

    def scored(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(model.cells(batch.column(place))))], names=[*batch.schema.names, name])

    return docs.mapInArrow(scored, docs.withColumn(name, F.lit(0.0)).schema)


def document_toxicity(spark: SparkSession, folder: str, parts: int = 5, held_out: int = 0) -> DataFrame:
    """Toxicity of every document, from a model that never saw the labels of one fold of them."""
    docs = texts.documents(spark, folder).select("doc_id", "text")
    out = texts.fold(F.col("doc_id"), parts) == held_out
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~out)
    return score(docs, learn(docs.filter(~out), labels)).select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
