"""Language-model scores from word counts and a log-frequency Bloom filter of word pairs.

All training text is counted: packed counts of each task are added up by a hash of the word or pair.
The filter holds every pair with the logarithm of its count, as that many entries; probing for
one entry after another until one is missing gives the count back. It is kept in parts, each as large as
its own pairs need: each group of documents asks the parts for the pairs it has, as it asks for the exact
counts of its words.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm import repeats, texts
from scorecraft.session import shared_dir

#: Bits of an entry: a pair that no text has is taken for one found once in 1 of 2**PROBES cases.
PROBES = 8
#: Bytes that name a pair within its part.
PAIR_BYTES = 5
#: Weight of the pair's share against the word's own.
PAIR_WEIGHT = 0.1
_END = np.uint64(0x5A17E2D4C3B19F07)
_COUNTS = "part int, print binary, n binary, held binary, tokens long, kinds long"


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the lower-case words of each text, then its end, and where each text begins."""
    prints, _, _, at = texts.words(data, offsets, lower=True)
    return np.insert(prints, at[1:], _END), at + np.arange(len(at))


def pairs(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Fingerprints of each word, or end, with the word before it in its text."""
    inner = np.ones(max(len(values) - 1, 0), dtype=bool)
    inner[at[1:-1] - 1] = False
    return texts.mix(values[:-1] * np.uint64(3) + texts.mix(values[1:]))[inner]


def levels(n: np.ndarray) -> np.ndarray:
    """Steps of half a power of two that a count reaches; 1 gives 1 and 2 gives 2."""
    return np.maximum(np.floor(2 * np.log2(n) + 1e-9), 1).astype(np.int64)


def counts_of(level: np.ndarray) -> np.ndarray:
    """The least count of each level; 0 for level 0."""
    return np.where(level > 1, 2.0 ** (level / 2), level)


def _deal(value: np.ndarray, parts: int, kind: int, **columns: np.ndarray) -> pa.RecordBatch | None:
    """Send fingerprints of words (kind 0) or pairs (kind 1) to parts, which keep their order."""
    part = ((value >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32) + kind * parts
    return texts.deal(part, {"print": value.view(np.uint8).reshape(-1, 8)[:, :PAIR_BYTES] if kind else value, **columns})


def _pairs_in(cell: bytes) -> np.ndarray:
    """The fingerprints of pairs that ``_deal`` packed, as far as they are kept."""
    value = np.zeros((len(cell) // PAIR_BYTES, 8), dtype=np.uint8)
    value[:, :PAIR_BYTES] = np.frombuffer(cell, dtype=np.uint8).reshape(-1, PAIR_BYTES)
    return value.view(np.uint64)[:, 0]


def count(docs: DataFrame, parts: int) -> DataFrame:
    """Packed counts of all words (parts below ``parts``) and the filter of all pairs (the parts above)."""
    def counted(batches):
        for batch in batches:
            words, both = [], []
            for _, _, data, offsets in texts.blocks(batch.column(0)):
                values, at = tokens(data, offsets)
                words.append(values)
                both.append(pairs(values, at))
            for kind, found in enumerate((words, both)):
                if found and len(found := np.concatenate(found)):
                    value, n = np.unique(found, return_counts=True)
                    if kind:  # pairs may lie in any order; equal counts side by side take next to no room once compressed
                        order = np.argsort(n, kind="stable")
                        value, n = value[order], n[order]
                    yield _deal(value, parts, kind, n=n.astype(np.uint32))

    def added(table: pa.Table) -> pa.Table:
        part, n = table.column("part")[0].as_py(), texts.gather(table, "n", np.uint32)
        value = texts.gather(table, "print", np.uint64) if part < parts else _pairs_in(b"".join(table.column("print").to_pylist()))
        order = np.argsort(value)
        value, n = value[order], n[order]
        del order
        heads = np.flatnonzero(texts.runs(value))
        value, n = value[heads], np.add.reduceat(n, heads, dtype=np.int64)
        packed = [value.tobytes(), n.tobytes(), None] if part < parts else [None, None, fill(value, n)]
        return pa.table({"part": pa.array([part], pa.int32()), **{k: pa.array([x], pa.binary()) for k, x in zip(("print", "n", "held"), packed)},
                         "tokens": [int(n.sum())], "kinds": [len(n)]})

    return docs.select("text").mapInArrow(counted, "part int, print binary, n binary").groupBy("part").applyInArrow(added, _COUNTS)


def _places(value: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """The first place of an entry (pair, level) and the step to the next ones, before they are cut to the filter's size."""
    hashed = texts.mix(value + np.uint64(level * 0x9E6C63D0676A9A99 % (1 << 64)))
    return hashed & np.uint64(0xFFFFFFFF), (hashed >> np.uint64(32)) | np.uint64(1)


def fill(value: np.ndarray, n: np.ndarray) -> bytes:
    """The filter of pairs found ``n`` times each, with room for all their entries."""
    top = levels(n)
    held = np.zeros(max(8, math.ceil(int(top.sum()) * PROBES / math.log(2) / 8)) * 8, dtype=bool)
    for level in range(1, int(top.max(initial=0)) + 1):
        value, top = value[top >= level], top[top >= level]
        place, step = _places(value, level)
        for _ in range(PROBES):
            held[(place % np.uint64(len(held))).astype(np.int64)] = True
            place += step
    return np.packbits(held, bitorder="little").tobytes()


def probe(held: bytes, value: np.ndarray) -> np.ndarray:
    """The level of each pair's count; 0 for pairs that aren't in the filter."""
    data = np.frombuffer(held, dtype=np.uint8)
    found, left, level = np.zeros(len(value), dtype=np.uint8), np.arange(len(value)), 1
    while len(left):
        place, step = _places(value[left], level)
        for _ in range(PROBES):
            at = place % np.uint64(8 * len(data))
            there = (data[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
            if not there.all():
                left, place, step = left[there], place[there], step[there]
            place += step
        found[left] = level
        level += 1
    return found


def score(docs: DataFrame, training: DataFrame, pair_weight: float = PAIR_WEIGHT) -> DataFrame:
    """Score each whole text under a model of all texts of ``training``.

    Returns doc_id, n_tokens (words and one end), n_known (those in the training texts), train_tokens,
    base_score (from the words alone, each count raised by a half) and score (with the word before, where
    the pair is known), both log10 probabilities. Null texts are empty: only their end is scored. Repeated
    rows are scored alike; with no training text every token is new. Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    groups = texts.groups(docs)
    parts = max(1, groups // 2)
    counts = count(training, parts).checkpoint()  # read for the totals and the answers
    total = counts.filter(F.col("part") < parts).agg(F.sum("tokens"), F.sum("kinds")).first()
    n_all, n_kinds = (x or 0 for x in total)
    docs = repeats.grouped(docs, groups)

    def read(column):
        """The tokens of each block of texts, and all their words and pairs."""
        found = [(first, end, *tokens(data, offsets)) for first, end, data, offsets in texts.blocks(column)]
        return found, np.unique(np.concatenate([np.unique(values) for _, _, values, _ in found])), \
            np.concatenate([pairs(values, at) for _, _, values, at in found])

    def ask(table: pa.Table) -> pa.Table:
        _, words, both = read(table.column("text"))
        asked = pa.Table.from_batches([b for b in (_deal(words, parts, 0), _deal(np.unique(both), parts, 1)) if b])
        return asked.append_column("from", pa.array([table.column("part")[0].as_py()] * len(asked), pa.int32()))

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        value, n = (texts.gather(known.filter(known.column("n").is_valid()), k, kind) for k, kind in (("print", np.uint64), ("n", np.int64)))
        held, out = known.column("held").drop_null().to_pylist(), []
        for part, cell in zip(asked.column("part").to_pylist(), asked.column("print").to_pylist()):
            if part >= parts:
                own = _pairs_in(cell)
                out.append((probe(held[0], own) if held else np.zeros(len(own), dtype=np.uint8)).tobytes())
                continue
            own = np.frombuffer(cell, dtype=np.uint64)
            at = np.minimum(np.searchsorted(value, own), max(len(value) - 1, 0))
            out.append((np.where(value[at] == own, n[at], 0) if len(value) else np.zeros(len(own), dtype=np.int64)).tobytes())
        return pa.table({"part": asked.column("from"), "word_part": asked.column("part"), "n": pa.array(out, pa.binary())})

    def scored(rows: pa.Table, answers: pa.Table) -> pa.Table:
        found, words, both = read(rows.column("text"))
        answers = answers.sort_by("word_part")
        of_pairs = np.asarray(answers.column("word_part")) >= parts
        n = texts.gather(answers.filter(pa.array(~of_pairs)), "n", np.int64)
        order = np.argsort(both)
        level = np.zeros(len(both), dtype=np.uint8)
        level[order] = texts.gather(answers.filter(pa.array(of_pairs)), "n", np.uint8)[np.cumsum(texts.runs(both[order])) - 1]
        column, out, whole, done = rows.column("doc_id").combine_chunks(), [], n_all + 0.5 * (n_kinds + 1), 0
        for first, end, values, at in found:
            c = n[np.searchsorted(words, values)]
            own = (c + 0.5) / whole
            p = own.copy()
            follows = np.ones(len(values), dtype=bool)
            follows[at[:-1]] = False
            together = np.zeros(len(values))
            together[follows] = counts_of(level[done:done + follows.sum()])
            done += follows.sum()
            before = np.append(0, c[:-1])
            before[at[:-1]] = 0
            seen = before > 0
            p[seen] = (1 - pair_weight) * own[seen] + pair_weight * np.minimum(together[seen] / before[seen], 1)
            add = lambda x: np.add.reduceat(x, at[:-1])
            out.append(pa.record_batch({"doc_id": column[first:end], "n_tokens": np.diff(at), "n_known": add((c > 0).astype(np.int64)),
                                        "train_tokens": np.full(end - first, n_all), "base_score": add(np.log10(own)), "score": add(np.log10(p))}))
        return pa.Table.from_batches(out)

    asked = docs.groupBy("part").applyInArrow(ask, "part int, print binary, from int")
    answers = asked.groupBy("part").cogroup(counts.select("part", "print", "n", "held").groupBy("part")).applyInArrow(
        answer, "part int, word_part int, n binary")
    return docs.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        scored, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str, parts: int = 5, held_out: int = 1) -> DataFrame:
    """Language-model score of every document, learned from all but one fold of them."""
    docs = texts.documents(spark, folder).select("doc_id", "text")
    out = texts.fold(F.col("doc_id"), parts) == held_out
    return score(docs, docs.filter(~out)).select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
