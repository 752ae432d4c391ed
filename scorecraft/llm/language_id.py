"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts. A byte's probability comes from the longest known context,
or after an escape from the next shorter one, down to all bytes alike. The counts are frozen after
training, so every (context, byte, language) has one code length, and a text's length in each
language is a sum of table entries. The shortest code names the language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm import texts

#: Expected number of documents of each language that are learned from, whole.
LEARN_DOCS = 300
UNKNOWN = "und"
_letters = np.zeros(256, dtype=bool)
_letters[65:91] = _letters[97:123] = True


@dataclass
class Model:
    """``symbol`` maps bytes to symbols (0: never seen); ``row`` three symbols to their longest known
    context; ``bits`` holds the code length by context, next symbol and language."""

    languages: list[str]
    symbol: np.ndarray
    row: np.ndarray
    bits: np.ndarray


def _contexts(symbols: np.ndarray, offsets: np.ndarray, order: int, size: int) -> np.ndarray:
    """The ``order`` symbols before each one as a number; 0 stands before a text."""
    code = np.zeros(len(symbols), dtype=np.int64)
    for back in range(order, 0, -1):
        before = np.zeros(len(symbols), dtype=np.int64)
        before[back:] = symbols[:-back]
        for i in range(back):
            at = offsets[:-1] + i
            before[at[at < offsets[1:]]] = 0
        code = code * size + before
    return code


def train(samples: dict[str, list[str]]) -> Model:
    """Count contexts of up to three bytes in the texts of each language."""
    languages = sorted(samples)
    held = [texts.buffer_of(pa.array(samples[x], type=pa.string())) for x in languages]
    seen = np.unique(np.concatenate([d for d, _ in held] or [np.zeros(0, dtype=np.uint8)]))
    symbol = np.zeros(256, dtype=np.int64)
    symbol[seen] = np.arange(1, len(seen) + 1)
    size, n = len(seen) + 1, len(languages)
    row, table = np.zeros(1, dtype=np.int64), np.full((1, size, n), 1 / 256)  # order -1: all bytes alike
    for order in range(4):
        codes = [_contexts(symbol[d], o, order, size) for d, o in held]
        known = np.unique(np.concatenate(codes)) if codes else np.zeros(0, dtype=np.int64)
        counts = np.zeros((len(known), size, n))
        for k, (code, (d, _)) in enumerate(zip(codes, held)):
            np.add.at(counts, (np.searchsorted(known, code), symbol[d], k), 1)
        shorter = row[known % max(1, size ** (order - 1))] if order else np.zeros(len(known), dtype=np.int64)
        total, kinds = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        new = np.where(counts > 0, counts / np.maximum(total + kinds, 1), escape * table[shorter])
        row = np.tile(row, size) if order > 1 else np.zeros(size ** order, dtype=np.int64)
        row[known] = len(table) + np.arange(len(known))
        table = np.concatenate([table, new])
    return Model(languages, symbol, row.astype(np.int32), -np.log2(table).astype(np.float32))


def predict(column: pa.Array, model: Model) -> tuple[list[str], np.ndarray]:
    """Language and certainty (0 to 1) of each text; ``und`` and 0 for those without a letter."""
    names, scores = [], []
    for first, end, data, offsets in texts.blocks(column):
        size = len(model.bits[0])
        symbols = model.symbol[data]
        bits = model.bits[model.row[_contexts(symbols, offsets, 3, size)], symbols] if len(data) else np.zeros((0, len(model.languages)))
        sums = np.concatenate([np.zeros((1, bits.shape[1])), np.cumsum(bits, axis=0, dtype=np.float64)])
        length = sums[offsets[1:]] - sums[offsets[:-1]]
        letters = np.append(0, np.cumsum(_letters[data]))
        has = letters[offsets[1:]] > letters[offsets[:-1]]
        for i in np.flatnonzero(~has):
            has[i] = any(map(str.isalpha, column[first + int(i)].as_py() or ""))
        has &= bool(model.languages)
        best = length.argmin(axis=1) if model.languages else np.zeros(end - first, dtype=int)
        share = 1 / np.exp2(np.minimum(length.min(axis=1, keepdims=True) - length, 0)).sum(axis=1) if model.languages else np.zeros(end - first)
        names += [model.languages[b] if h else UNKNOWN for b, h in zip(best, has)]
        scores.append(np.where(has, share, 0.0))
    return names, np.concatenate(scores) if scores else np.zeros(0)


def learn(docs: DataFrame, learn_docs: int = LEARN_DOCS, seed: int = 11) -> Model:
    """Train on about ``learn_docs`` whole documents of each non-null language, chosen by a hash of the id."""
    docs = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    counts = docs.groupBy("lang").count()
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    samples: dict[str, list[str]] = {}
    for r in docs.join(counts, "lang").filter(chance < learn_docs / F.col("count")).select("lang", "text").collect():
        samples.setdefault(r.lang, []).append(r.text)
    return train(samples)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred and score of each row from its text alone; null texts and texts without letters are ``und``."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))  # bounded by the sample, not by the data

    def identified(batches):
        model = Model(**shared.value)
        for batch in batches:
            names, scores = predict(batch.column(1), model)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(identified, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str, parts: int = 3, held_out: int = 1) -> DataFrame:
    """Predicted language of every document, from a model that never saw one fold of them."""
    docs = texts.documents(spark, folder)
    out = texts.fold(F.col("doc_id"), parts) == held_out
    return identify(docs, learn(docs.filter(~out))).select("doc_id", out.alias("held_out"), "lang_pred", "score")
