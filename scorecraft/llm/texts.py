"""Shared helpers for operators that read whole texts in Arrow batches.

Texts arrive as one byte buffer with offsets, so NumPy works on many documents at once. Substrings
are compared by 64-bit polynomial fingerprints, which prefix sums give in constant time each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text that one NumPy step holds at most (a single longer text is taken whole).
BLOCK_BYTES = 1 << 20
#: Bytes of text that one Python task holds, about.
GROUP_BYTES = 16 << 20
#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = "\x20\x09\x0a\x0b\x0c\x0d"
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Sorts before any other id, and stands for a null one inside the operators.
NULL_ID = -(1 << 63)

_is_space = np.zeros(256, dtype=bool)
_is_space[[32, 9, 10, 11, 12, 13]] = True
#: Byte values of ASCII characters other than letters and digits, for words without punctuation.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold(column, parts: int):
    """The fold of an id: the CRC-32 of its decimal text, modulo ``parts``."""
    return F.crc32(column.cast("string")) % parts


def groups(docs: DataFrame) -> int:
    """Into how many groups the documents go, so that each holds about GROUP_BYTES of text, whatever the session's settings."""
    return max(1, math.ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / GROUP_BYTES))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (one to one)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_byte_values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def ids(column: pa.Array) -> np.ndarray:
    """Ids as 64-bit integers; a null id becomes NULL_ID."""
    column = column.cast(pa.int64())
    return np.asarray(column.fill_null(NULL_ID) if column.null_count else column)


def id_array(values: np.ndarray) -> pa.Array:
    return pa.array(values, type=pa.int64(), mask=values == NULL_ID)


def buffer_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text starts; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_string(column.type):
        column = column.cast(pa.binary())
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, dtype=np.int64)
    held = column.buffers()[2]
    return (np.frombuffer(held, dtype=np.uint8) if held else np.zeros(0, dtype=np.uint8)), offsets


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first text, end text, bytes, offsets from 0) for runs of whole texts of about ``size`` bytes."""
    data, offsets = buffer_of(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _lower[data]


class Fingerprints:
    """Fingerprints of any substring of a sequence of 64-bit values, independent of where it stands."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        power = np.full(n + 1, _BASE, dtype=np.uint64)
        power[0] = 1
        np.multiply.accumulate(power, out=power)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * power[:n], out=self.sums[1:])
        power = np.full(n + 1, _INVERSE, dtype=np.uint64)
        power[0] = 1
        self.back = np.multiply.accumulate(power)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])

    def grams(self, size: int) -> np.ndarray:
        """Of every run of ``size`` values."""
        if len(self.sums) <= size:
            return np.zeros(0, dtype=np.uint64)
        return mix((self.sums[size:] - self.sums[:-size]) * self.back[:len(self.sums) - size])


def byte_values(data: np.ndarray) -> np.ndarray:
    return _byte_values[data]


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False,
          between: np.ndarray = _is_space) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of all words, their byte starts and ends, and where each text's words begin.

    ``between`` tells for each of the 256 byte values whether it separates words.
    """
    inside = ~between[data]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    before[heads] = False  # a word never runs on into the next text
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    after[heads[heads > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    prints = Fingerprints(_byte_values[_lower[data] if lower else data]).of(starts, ends)
    return prints, starts, ends, np.searchsorted(starts, offsets)


def runs(*keys: np.ndarray) -> np.ndarray:
    """Whether each row of sorted keys differs from the row before."""
    new = np.ones(len(keys[0]), dtype=bool)
    if len(new):
        new[1:] = False
        for key in keys:
            new[1:] |= key[1:] != key[:-1]
    return new


def deal(part: np.ndarray, columns: dict[str, np.ndarray], kind=np.int32) -> pa.RecordBatch | None:
    """One row per part that holds all its values, each column packed into one binary cell."""
    if not len(part):
        return None
    order = np.argsort(part, kind="stable")
    part = part[order]
    cuts = np.flatnonzero(runs(part))
    ends = np.append(cuts[1:], len(part))
    held = {"part": pa.array(part[cuts].astype(kind))}
    for name, values in columns.items():
        values = values[order]
        held[name] = pa.array([values[a:b].tobytes() for a, b in zip(cuts, ends)], type=pa.binary())
    return pa.RecordBatch.from_pydict(held)


def gather(table: pa.Table, name: str, kind) -> np.ndarray:
    """The values that ``deal`` packed, over all rows."""
    return np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind)
