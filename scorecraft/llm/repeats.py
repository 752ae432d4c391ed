"""Which windows of n symbols (bytes or words) also start earlier in the corpus, exactly.

A suffix for each window start would be far too many rows. Instead each window points to the least
of its k-symbol grams, so neighbouring windows share one sampled suffix, and equal windows always
point to the same place in their text. A sampled suffix is settled at once in most cases: its gram
is the only one of its kind (no window of it repeats), or all its windows together occur earlier
(each of them repeats). Only suffixes at the edge of a repeat stay open; their windows are sampled
again by a longer gram, and at last each window by itself. Rows travel packed (see ``texts.deal``),
and each task sends one of equal rows, so a passage in a third of all documents gives a part a few
rows for each task.

Order is by (document id, start). Rows that repeat a document id count as the same document: a
window is never earlier than itself. A null id counts as smaller than any other.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.llm import texts

KINDS = {"core": np.uint64, "whole": np.uint64, "doc": np.int64, "start": np.uint32, "count": np.uint16}
SPANS = {k: KINDS[k] for k in ("doc", "start", "count")} | {"state": np.uint8}
SENT, SETTLED = (", ".join(["part int", *(f"{k} binary" for k in kinds)]) for kinds in (KINDS, SPANS))
#: So many different surroundings of one gram in a task show that it stays open; more needn't travel.
CROWD = 16
#: States of a sampled suffix: its gram occurs once; all its windows start earlier too; its windows differ in this.
ALONE, REPEATED, OPEN = range(3)


@dataclass(frozen=True)
class Windows:
    """``size`` symbols make a window, sampled by each length of ``grams`` in turn; the last is ``size``.
    ``symbols`` turns (bytes, offsets) into a 64-bit value for each symbol and the offsets of the texts' symbols."""

    size: int
    grams: tuple[int, ...]
    symbols: Callable


def sample(values: np.ndarray, offsets: np.ndarray, size: int, gram: int, wanted: np.ndarray | None = None) -> dict[str, np.ndarray] | None:
    """The sampled suffixes of a block's (wanted) windows: text number, first window, count, gram position, fingerprints."""
    if len(values) < size:
        return None
    low = np.uint64((1 << len(values).bit_length()) - 1)
    prints = texts.Fingerprints(values)
    least = (prints.grams(gram) & ~low) | np.arange(len(values) - gram + 1, dtype=np.uint64)
    width, span = size - gram + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[:span - width], least[width - span:])
    at = (least & low).astype(np.int64)
    edge = np.zeros(len(values) + 2, dtype=np.int32)
    long = np.diff(offsets) >= size
    np.add.at(edge, offsets[:-1][long], 1)
    np.add.at(edge, offsets[1:][long] - size + 1, -1)
    fits = np.cumsum(edge[:len(at)]) > 0  # windows that end within their text
    if wanted is not None:
        fits &= wanted[:len(at)]
    new = fits.copy()
    new[1:] &= (at[1:] != at[:-1]) | ~fits[:-1]
    first = np.flatnonzero(new)
    if not len(first):
        return None
    last = np.flatnonzero(fits & np.append(~fits[1:] | new[1:], True))
    at = at[first]
    return {"text": np.searchsorted(offsets, first, side="right") - 1, "first": first, "count": last - first + 1, "at": at,
            "core": prints.of(at, at + gram), "whole": prints.of(first, last + size)}


def compare(core: np.ndarray, whole: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Sort suffixes key by key, the next key only within ties, compare neighbours and return each row's state."""
    state = np.full(len(core), ALONE, dtype=np.uint8)
    order = np.argsort(core, kind="stable")
    new = texts.runs(core[order])
    tied = order[~(new & np.append(new[1:], True))] if len(core) else order
    if not len(tied):
        return state
    tied = tied[np.lexsort((start[tied], doc[tied], whole[tied], core[tied]))]
    cores, wholes = texts.runs(core[tied]), texts.runs(core[tied], whole[tied])
    head = np.flatnonzero(wholes)[np.cumsum(wholes) - 1]
    later = (doc[tied] != doc[tied][head]) | (start[tied] != start[tied][head])
    group = np.cumsum(cores) - 1
    mixed = np.bincount(group, weights=wholes)[group] > 1
    state[tied] = np.where(later, REPEATED, np.where(mixed, OPEN, ALONE))
    return state


def _send(rows: list[dict[str, np.ndarray]]):
    """Settle what this task can tell alone; yield the rest for the parts, packed."""
    if not rows:
        return
    rows = {k: np.concatenate([r[k] for r in rows]).astype(KINDS.get(k, np.int64)) for k in rows[0]}
    state = compare(rows["core"], rows["whole"], rows["doc"], rows["start"])
    left = np.flatnonzero(state == OPEN)
    order = left[np.argsort(rows["core"][left], kind="stable")]
    heads = np.flatnonzero(texts.runs(rows["core"][order]))
    rank = np.arange(len(order)) - np.repeat(heads, np.diff(np.append(heads, len(order))))
    state[order[rank < CROWD]] = ALONE  # the part that gets the row can tell more
    for kind in (REPEATED, OPEN):
        if (some := state == kind).any():
            batch = texts.deal(np.full(some.sum(), rows["part"][0]), {k: rows[k][some] for k in ("doc", "start", "count")})
            yield pa.RecordBatch.from_arrays(
                [batch["part"], pa.nulls(len(batch), pa.binary()), pa.array([bytes([kind])] * len(batch), pa.binary()),
                 batch["doc"], batch["start"], batch["count"]], names=["part", *KINDS])
    if (keep := state == ALONE).any():
        yield texts.deal(rows["part"][keep], {k: rows[k][keep] for k in KINDS})


def _table(batches, kinds) -> pa.Table:
    return pa.Table.from_batches([b for b in batches if b is not None],
                                 schema=pa.schema([("part", pa.int32()), *((k, pa.binary()) for k in kinds)]))


def _settler(groups: int):
    def settle(table: pa.Table) -> pa.Table:
        """Compare the rows of a part; return those that repeat or stay open, by group of documents."""
        done, table = table.filter(table.column("core").is_null()), table.filter(table.column("core").is_valid())
        rows = {k: texts.gather(table, k, kind) for k, kind in KINDS.items()}
        state = compare(rows["core"], rows["whole"], rows["doc"], rows["start"])
        out = {k: [rows[k][state != ALONE]] for k in ("doc", "start", "count")} | {"state": [state[state != ALONE]]}
        for kind, *packed in zip(*(done.column(k).to_pylist() for k in ("whole", "doc", "start", "count"))):
            for k, cell in zip(("doc", "start", "count"), packed):
                out[k].append(np.frombuffer(cell, dtype=KINDS[k]))
            out["state"].append(np.full(len(out["doc"][-1]), kind[0], dtype=np.uint8))
        out = {k: np.concatenate(v) for k, v in out.items()}
        return _table([texts.deal(out["doc"] % groups, out)], SPANS)
    return settle


def grouped(docs: DataFrame, groups: int) -> DataFrame:
    """Ids and texts with their group, in which results meet the texts again."""
    doc = F.col("doc_id").cast("long")
    return docs.select(doc.alias("doc_id"), "text",
                       F.pmod(F.coalesce(doc, F.lit(texts.NULL_ID)), F.lit(groups)).cast("int").alias("part"))


def marked(marks: pa.Table, kind: int, ids: np.ndarray, offsets: np.ndarray, more: int = 0) -> np.ndarray:
    """Which symbols of a block of texts the windows in a state start at, or cover with ``more`` symbols after the start."""
    doc, start, count, state = (texts.gather(marks, k, of) for k, of in SPANS.items())
    here = state == kind
    doc, start, count = doc[here], start[here].astype(np.int64), count[here].astype(np.int64)
    order = np.argsort(doc, kind="stable")
    low, high = np.searchsorted(doc[order], ids), np.searchsorted(doc[order], ids, side="right")
    n = high - low
    mine = order[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
    start = start[mine] + np.repeat(offsets[:-1], n)
    edge = np.zeros(offsets[-1] + 1, dtype=np.int32)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + count[mine] + more, -1)
    return np.cumsum(edge[:-1]) > 0


def repeated_windows(docs: DataFrame, windows: Windows, part_of: Callable, groups: int) -> DataFrame:
    """Packed runs of window starts with their states, by group of documents; those REPEATED also start earlier.

    ``docs`` comes from ``grouped``. ``part_of(values, suffixes)`` deals the first, largest sample to parts.
    """
    size, symbols = windows.size, windows.symbols
    spread = max(1, groups // 4)  # what stays open is a small share

    def rows_of(ids, column, gram, deal, marks=None):
        for first, end, data, offsets in texts.blocks(column):
            values, at = symbols(data, offsets)
            s = sample(values, at, size, gram, None if marks is None else marked(marks, OPEN, ids[first:end], at))
            if s:
                yield {"part": deal(values, s), "core": s["core"], "whole": s["whole"], "doc": ids[first + s["text"]],
                       "start": s["first"] - at[s["text"]], "count": s["count"]}

    def sampled(batches):
        for batch in batches:
            yield from _send(list(rows_of(texts.ids(batch.column(0)), batch.column(1), windows.grams[0], part_of)))

    def again(gram: int):
        def sampled_again(rows: pa.Table, marks: pa.Table) -> pa.Table:
            if not any(OPEN in cell for cell in marks.column("state").to_pylist()):
                return _table([], KINDS)
            found = rows_of(texts.ids(rows.column("doc_id").combine_chunks()), rows.column("text"), gram,
                            lambda _, s: s["core"] % np.uint64(spread), marks)
            return _table(_send(list(found)), KINDS)
        return sampled_again

    marks = docs.select("doc_id", "text").mapInArrow(sampled, SENT).groupBy("part").applyInArrow(_settler(groups), SETTLED)
    found = marks
    for gram in windows.grams[1:]:
        sent = docs.groupBy("part").cogroup(marks.groupBy("part")).applyInArrow(again(gram), SENT)
        marks = sent.groupBy("part").applyInArrow(_settler(groups), SETTLED)
        found = found.unionByName(marks)
    return found
