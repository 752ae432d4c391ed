"""Near-duplicate documents by HyperMinHash.

A document's set of word shingles is hashed into 128 registers that keep the least hash each, as its
count of leading zeros and the bits that follow. Registers in bands bring similar documents into one
cell; there an estimate from equal registers, less the chance collisions of short registers, leaves
the pairs whose full sets are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm import links, texts
from scorecraft.session import shared_dir

REGISTERS = 128
MANTISSA = 10
#: 21 bands of 6 registers miss a pair at similarity 0.85 once in 20,000 times, and at 0.8 once in 600.
BANDS, ROWS = 21, 6
#: Chance that two registers agree though their least hashes differ: the same zeros (about 1/3) and mantissa.
COLLISION = 1 / 3 / 2 ** MANTISSA
#: Standard errors by which an estimate may fall short of the threshold before a pair is given up.
SLACK = 6
#: Documents in a block of a cell.
BLOCK = 400
_ROUNDS = 8


def shingles(column: pa.Array, size: int):
    """Yield (first text, end text, text numbers, fingerprints) of the distinct lower-case shingles, sorted by text."""
    for first, end, data, offsets in texts.blocks(column):
        prints, _, _, at = texts.words(data, offsets, lower=True)
        held = texts.Fingerprints(prints)
        count = np.diff(at)
        n = np.where(count >= size, count - size + 1, np.minimum(count, 1))
        text = np.repeat(np.arange(end - first), n)
        start = at[text] + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        found = held.of(start, np.minimum(start + size, at[text + 1]))
        order = np.lexsort((found, text))
        text, found = text[order], found[order]
        new = texts.runs(text, found)
        yield first, end, text[new], found[new]


def registers(text: np.ndarray, found: np.ndarray, n: int) -> np.ndarray:
    """Compressed registers of ``n`` sets, given as sorted text numbers and fingerprints.

    Small sets leave registers empty; those are filled in later rounds with other hashes, and at last one by
    one from the whole set. Two sets still agree in a register as often as their similarity says.
    """
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    least = np.full((n, REGISTERS), empty, dtype=np.uint64)
    for turn in range(_ROUNDS + REGISTERS):
        if not len(text):
            break
        hashed = texts.mix(found + np.uint64(turn * 0x5851F42D4C957F2D % (1 << 64)))
        if turn < _ROUNDS:
            new = np.full(n * REGISTERS, empty, dtype=np.uint64)
            np.minimum.at(new, text * REGISTERS + (hashed & np.uint64(REGISTERS - 1)).astype(np.int64), hashed >> np.uint64(7))
            least = np.where(least == empty, new.reshape(n, REGISTERS), least)
            left = (least == empty).any(axis=1)[text]
            text, found = text[left], found[left]
        else:
            heads = np.flatnonzero(texts.runs(text))
            one, new = text[heads], np.minimum.reduceat(hashed >> np.uint64(7), heads)
            column = least[one, turn - _ROUNDS]
            least[one, turn - _ROUNDS] = np.where(column == empty, new, column)
    part, power = np.frexp(least.astype(np.float64))
    return ((57 - np.minimum(power, 57)) << MANTISSA | ((part * 2 - 1) * 2 ** MANTISSA).astype(np.int64).clip(0, 2 ** MANTISSA - 1)).astype(np.uint16)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, a fingerprint of the whole set and one of each band."""
    def signed(batches):
        for batch in batches:
            for first, end, text, found in shingles(batch.column(1), size):
                n = end - first
                count = np.bincount(text, minlength=n)
                whole = np.zeros(n, dtype=np.uint64)
                np.add.at(whole, text, texts.mix(found))
                held = registers(text, found, n)[:, :BANDS * ROWS].reshape(n, BANDS, ROWS).astype(np.uint64)
                band = np.zeros((n, BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for k in range(ROWS):
                    band = texts.mix(band * np.uint64(3) + held[:, :, k] + np.uint64(1))
                yield pa.record_batch({"doc_id": batch.column(0)[first:end], "n_shingles": count, "whole": whole.view(np.int64),
                                       "bands": pa.FixedSizeListArray.from_arrays(pa.array(band.ravel().view(np.int64)), BANDS).cast(pa.list_(pa.int64()))})
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        signed, "doc_id long, n_shingles long, whole long, bands array<long>")


def _linker(size: int, percent: int):
    threshold = percent / 100

    def linked(table: pa.Table) -> pa.Table:
        """Compare the documents of a group; return each with the least it is connected to there."""
        ids = texts.ids(table.column("doc_id").combine_chunks())
        order = np.argsort(ids)
        table, ids, n = table.take(order), ids[order], len(ids)
        chunk = np.asarray(table.column("chunk"))
        text, found = (np.concatenate(x) for x in zip(*((first + t, f) for first, _, t, f in shingles(table.column("text"), size))))
        held, count = registers(text, found, n), np.bincount(text, minlength=n)
        least = threshold - SLACK * np.sqrt(threshold * (1 - threshold) / REGISTERS)
        near = np.zeros((n, n), dtype=bool)
        for i in range(n):
            near[i] = ((held == held[i]).mean(axis=1) - COLLISION) / (1 - COLLISION) >= least
        if table.column("low")[0].as_py() != table.column("high")[0].as_py():
            near &= chunk[:, None] != chunk[None, :]
        np.fill_diagonal(near, False)
        kept = near.any(axis=1)[text]
        text, found = text[kept], found[kept]
        order = np.argsort(found, kind="stable")
        new = texts.runs(found[order])
        word = np.cumsum(new) - 1
        shared = np.bincount(word)[word] > 1 if len(word) else new
        text, word = text[order][shared], np.unique(word[shared], return_inverse=True)[1]
        both = np.zeros((n, n), dtype=np.float32)
        for low in range(0, int(word.max()) + 1 if len(word) else 0, 4096):  # counts of common shingles, exact below 2**24
            some = slice(*np.searchsorted(word, [low, low + 4096]))
            has = np.zeros((n, 4096), dtype=np.float32)
            has[text[some], word[some] - low] = 1
            both += has @ has.T
        union = count[:, None] + count[None, :] - both
        roots = links.local_roots(near & (100 * both >= percent * union))
        hung = roots != np.arange(n)
        return pa.table({"a": ids[hung], "b": ids[roots[hung]]})
    return linked


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``size``-word shingles have at least ``percent`` % in common (intersection by union).

    Words are lower-cased (A-Z) runs without white space; a text of fewer words is one shingle, and a text
    without words, or null, is linked with nothing. Returns for each row of ``docs`` its doc_id, n_shingles,
    component_id (the smallest doc_id reachable by links) and kept (whether that is its own). Equal sets are
    compared once. Rows that repeat a doc_id get one result each; a row without id is not linked and kept.
    Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    signed = signatures(docs, size).checkpoint()  # small rows, read several times below
    known = signed.filter("n_shingles > 0 and doc_id is not null")
    sets = known.groupBy("whole", "n_shingles").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"))
    bands = sets.select("first", F.explode("bands").alias("band"))
    heads = bands.groupBy("band").agg(F.min("first").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    cells = links.components(bands.join(heads, "band").select(F.col("first").alias("a"), "b"))
    members = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(cells.withColumnRenamed("id", "doc_id"), "doc_id") \
        .dropDuplicates(["doc_id"])
    found = links.in_blocks(members, "component", "doc_id", BLOCK).groupBy("component", "low", "high") \
        .applyInArrow(_linker(size, percent), "a long, b long")
    roots = links.components(found)
    of_sets = sets.select("whole", "n_shingles", "first").join(roots, F.col("first") == F.col("id"), "left") \
        .select("whole", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    joined = known.drop("bands").join(of_sets, ["whole", "n_shingles"])
    alone = signed.filter("n_shingles = 0 or doc_id is null").withColumn("component_id", F.col("doc_id"))
    return joined.unionByName(alone.drop("bands")).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, with one kept of each."""
    return near_duplicates(texts.documents(spark, folder), size=3, percent=85)
