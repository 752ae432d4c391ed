"""Removal of byte strings that repeat anywhere in the corpus, by sampled suffixes.

Splitters sampled from the corpus range-partition the sampled suffixes, one for each run of windows, by
their leading bytes. Each part sorts 64-bit fingerprints of them, not their text, and compares neighbours:
equal strings meet, though not in the order of a suffix array. A splitter never falls between equal
leading bytes, so no comparison crosses the border of two parts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm import repeats, texts

#: Documents from which the splitters are sampled; they only balance the parts.
SPLITTER_DOCS = 500
LEAD = 8


def _symbols(data, offsets):
    return texts.byte_values(data), offsets


def _splitters(docs: DataFrame, length: int, gram: int, parts: int) -> np.ndarray:
    """Quantiles of the leading bytes' order keys over the suffixes of sampled documents."""
    rows = docs.count()
    some = docs.select("text").sample(min(1.0, SPLITTER_DOCS / max(1, rows)), seed=7).limit(2 * SPLITTER_DOCS)

    def leads(batches):
        for batch in batches:
            for _, _, data, offsets in texts.blocks(batch.column(0)):
                values = texts.byte_values(data)
                if s := repeats.sample(values, offsets, length, gram):
                    yield pa.RecordBatch.from_pydict({"key": pa.array(np.sort(_lead(values, s))[::8])})

    keys = np.sort(np.array([r.key for r in some.mapInArrow(leads, "key long").collect()], dtype=np.int64))
    return np.unique(keys[np.linspace(0, len(keys) - 1, parts + 1).astype(int)[1:-1]]) if len(keys) else keys


_order = np.argsort(texts.byte_values(np.arange(256, dtype=np.uint8)))
_values = texts.byte_values(np.arange(256, dtype=np.uint8))[_order]


def _lead(values: np.ndarray, s: dict[str, np.ndarray]) -> np.ndarray:
    """The first bytes of each suffix as one number that sorts like them."""
    key = np.zeros(len(s["at"]), dtype=np.int64)
    for i in range(LEAD - 1):
        key = key * 256 + _order[np.searchsorted(_values, values[s["at"] + i])]
    return key


def remove_repeats(docs: DataFrame, length: int = 100, grams: tuple[int, ...] = (32, 72), whole_characters: bool = False) -> DataFrame:
    """Remove every byte that a ``length``-byte string covers which also starts earlier in the corpus.

    Returns for each row of ``docs`` its doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    ``kept`` (the bytes left, binary). A null text is empty; a text shorter than ``length`` loses
    nothing; rows that repeat a doc_id count as one document and get the same result; an empty table
    gives an empty result. Other columns of ``docs`` are ignored. With ``whole_characters`` the rest of a
    character that would be cut goes too, so that what is left is valid text.
    """
    windows = repeats.Windows(length, (*grams, length), _symbols)
    groups = texts.groups(docs)
    docs = repeats.grouped(docs, groups)
    splitters = _splitters(docs, length, grams[0], max(1, groups // 2))
    found = repeats.repeated_windows(
        docs, windows, lambda values, s: np.searchsorted(splitters, _lead(values, s), side="right"), groups)

    def cut(rows: pa.Table, marks: pa.Table) -> pa.Table:
        column = rows.column("doc_id").combine_chunks()
        ids, out = texts.ids(column), []
        for first, end, data, offsets in texts.blocks(rows.column("text")):
            gone = repeats.marked(marks, repeats.REPEATED, ids[first:end], offsets, length - 1)
            if whole_characters and gone.any():
                first_byte = (data & 0xC0) != 0x80
                first_byte[0] = True
                gone = np.logical_or.reduceat(gone, np.flatnonzero(first_byte))[np.cumsum(first_byte) - 1]
            heads = gone.copy()
            heads[1:] &= ~gone[:-1]
            inner = offsets[:-1][offsets[:-1] < len(data)]
            heads[inner] = gone[inner]
            sums = [np.append(0, np.cumsum(x))[offsets] for x in (gone, heads)]
            left = data[~gone]
            at = offsets - sums[0]
            out.append(pa.record_batch({
                "doc_id": column[first:end], "n_bytes": np.diff(offsets), "n_removed": np.diff(sums[0]), "n_spans": np.diff(sums[1]),
                "kept": pa.Array.from_buffers(pa.binary(), end - first, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(left)])}))
        return pa.Table.from_batches(out)

    return docs.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with what is left of it, as a digest, once strings of 100 bytes seen earlier are gone."""
    return remove_repeats(texts.documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
