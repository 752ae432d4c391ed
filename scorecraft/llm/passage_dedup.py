"""Removal of word passages that repeat anywhere in the corpus, by prefix-partitioned suffixes.

Suffixes are split by their first word; a prefix with too many suffixes for one part is split by its
next word, and so on. No tree is built: each part groups its sampled suffixes by fingerprints of a gram and
of whole windows, and windows that agree are the repeats (see ``repeats``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecraft.llm import repeats, texts

#: Documents from which the frequent prefixes are counted; they only balance the parts.
PREFIX_DOCS = 500


def _symbols(data, offsets):
    prints, _, _, at = texts.words(data, offsets)
    return prints, at


def _frequent_prefixes(docs: DataFrame, length: int, gram: int, parts: int) -> np.ndarray:
    """Fingerprints of the prefixes, of 1 to ``gram`` - 1 words, that would overfill a part."""
    rows = docs.count()
    some = docs.select("text").sample(min(1.0, PREFIX_DOCS / max(1, rows)), seed=7).limit(2 * PREFIX_DOCS)

    def prefixes(batches):
        for batch in batches:
            for _, _, data, offsets in texts.blocks(batch.column(0)):
                values, at = _symbols(data, offsets)
                if s := repeats.sample(values, at, length, gram):
                    prints = texts.Fingerprints(values)
                    for n in range(1, gram):
                        yield pa.RecordBatch.from_pydict({"key": prints.of(s["at"], s["at"] + n).astype(np.int64), "n": np.full(len(s["at"]), n)})

    counts = some.mapInArrow(prefixes, "key long, n long").groupBy("key", "n").count()
    shares = counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy("n")))
    return np.sort(np.array([r.key for r in shares.filter(F.col("share") > 1 / (4 * parts)).collect()], dtype=np.int64)).astype(np.uint64)


def remove_passages(docs: DataFrame, length: int = 20, grams: tuple[int, ...] = (6, 14)) -> DataFrame:
    """Remove every word that a ``length``-word window covers whose words also start earlier in the corpus.

    Words are runs without white space, compared unchanged. Returns for each row of ``docs`` its
    doc_id, n_words, n_removed and ``kept`` (the words left, joined by one space). A null text has no
    words; a text shorter than a window loses nothing; rows that repeat a doc_id count as one document
    and get the same result; an empty table gives an empty result. Other columns are ignored.
    """
    groups = texts.groups(docs)
    parts = max(1, groups // 2)
    docs = repeats.grouped(docs, groups)
    frequent = _frequent_prefixes(docs, length, grams[0], parts)

    def part_of(values: np.ndarray, s: dict[str, np.ndarray]) -> np.ndarray:
        prints = texts.Fingerprints(values)
        key = prints.of(s["at"], s["at"] + 1)
        for n in range(2, grams[0] + 1):
            wide = np.flatnonzero(np.isin(key, frequent))
            key[wide] = prints.of(s["at"][wide], s["at"][wide] + n)
        return key % np.uint64(parts)

    found = repeats.repeated_windows(docs, repeats.Windows(length, (*grams, length), _symbols), part_of, groups)

    def cut(rows: pa.Table, marks: pa.Table) -> pa.Table:
        column = rows.column("doc_id").combine_chunks()
        ids, out = texts.ids(column), []
        for first, end, data, offsets in texts.blocks(rows.column("text")):
            _, starts, ends, at = texts.words(data, offsets)
            gone = repeats.marked(marks, repeats.REPEATED, ids[first:end], at, length - 1)
            kept = np.flatnonzero(~gone)
            text = np.searchsorted(at, kept, side="right") - 1
            joined = np.append(text[1:] == text[:-1], False)[:len(kept)]  # a space follows
            data = data.copy()
            data[ends[kept[joined]]] = 32
            edge = np.zeros(len(data) + 2, dtype=np.int32)
            np.add.at(edge, starts[kept], 1)
            np.add.at(edge, ends[kept] + joined, -1)
            inside = np.cumsum(edge[:len(data)]) > 0
            cuts = np.append(0, np.cumsum(inside))[offsets]
            out.append(pa.record_batch({
                "doc_id": column[first:end], "n_words": np.diff(at), "n_removed": np.diff(np.append(0, np.cumsum(gone))[at]),
                "kept": pa.Array.from_buffers(pa.string(), end - first, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data[inside])])}))
        return pa.Table.from_batches(out)

    return docs.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with what is left of it, as a digest, once passages of 20 words seen earlier are gone."""
    return remove_passages(texts.documents(spark, folder)).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
