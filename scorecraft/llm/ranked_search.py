"""Ranked lexical search: the best documents of a whole corpus for each of a set of query texts.

Documents are indexed in shards, each written once to the shared checkpoint folder. Within a shard every
posting list has a sparse table that gives the strongest posting of any range in constant time. The search
keeps document intervals in a queue, best first: the sum of each term's strongest posting bounds the score
of every document in an interval. It scores the document of the strongest posting, splits the interval
there, and ends when no bound can beat the documents found. Nothing is skipped that could rank.
"""

from __future__ import annotations

import math
from collections import Counter
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecraft.llm import texts
from scorecraft.session import shared_dir

#: A shard is closed once it holds so many documents or postings (the last document is taken whole).
SHARD_DOCS, SHARD_POSTINGS = 1 << 14, 1 << 20
#: Bytes of query text that one pass over the documents answers; more queries take more passes.
PASS_BYTES = 8 << 20
#: Documents that each query scores in every shard to learn which scores can still rank.
FIRST_VISITS = 40


def _terms(data: np.ndarray, offsets: np.ndarray):
    prints, _, _, at = texts.words(data, offsets, lower=True, between=texts.PUNCTUATION)
    return prints, at


def _index(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Shards of the postings of ``vocabulary`` (sorted fingerprints), with the counts that weights need."""
    size = len(vocabulary)

    def close(held: list[tuple]) -> pa.RecordBatch:
        ids, lengths, doc, term, tf, seen = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), dtype=np.int64)
        place[order] = np.arange(len(ids))
        doc = place[doc]
        by_term = np.lexsort((doc, term))
        return pa.record_batch({
            "n_docs": pa.array([int(np.count_nonzero(seen))]), "n_terms": pa.array([int(seen.sum())]),
            "df": pa.array([np.bincount(term, minlength=size)], pa.list_(pa.int64())),
            **{name: pa.array([values.tobytes()], pa.binary()) for name, values in (
                ("ids", ids[order]), ("lengths", lengths[order]), ("doc", doc[by_term].astype(np.int32)),
                ("term", term[by_term].astype(np.int32)), ("tf", tf[by_term]))}})

    def shards(batches):
        held, n_docs, n_postings = [], 0, 0
        for batch in batches:
            ids = texts.ids(batch.column(0))
            for first, end, data, offsets in texts.blocks(batch.column(1)):
                prints, at = _terms(data, offsets)
                seen = np.diff(at)
                place = np.minimum(np.searchsorted(vocabulary, prints), size - 1)
                hit = vocabulary[place] == prints
                keys, tf = np.unique(np.repeat(np.arange(len(seen)), seen)[hit] * size + place[hit], return_counts=True)
                found, doc = np.unique(keys // size, return_inverse=True)  # only documents with a posting are numbered
                held.append((ids[first:end][found], seen[found], doc + n_docs, keys % size, tf, seen))
                n_docs, n_postings = n_docs + len(found), n_postings + len(keys)
                if n_docs >= SHARD_DOCS or n_postings >= SHARD_POSTINGS:
                    yield close(held)
                    held, n_docs, n_postings = [], 0, 0
        if held:
            yield close(held)

    return docs.select("doc_id", "text").mapInArrow(
        shards, "n_docs long, n_terms long, df array<long>, ids binary, lengths binary, doc binary, term binary, tf binary")


class Shard:
    """Posting lists of one shard, laid end to end, with the sparse table over their impacts."""

    def __init__(self, n_docs: int, doc: np.ndarray, term: np.ndarray, impact: np.ndarray):
        self.width = n_docs + 1
        self.keys = term.astype(np.int64) * self.width + doc
        self.impact = impact
        longest = int(np.bincount(term).max()) if len(term) else 1
        self.peaks = np.empty((longest.bit_length(), len(term)), dtype=np.int32)
        self.peaks[0] = np.arange(len(term))
        for level in range(1, len(self.peaks)):
            last, step = self.peaks[level - 1], 1 << level - 1
            left, right = last[:-step], last[step:]
            self.peaks[level, :-step] = np.where(impact[left] >= impact[right], left, right)
            self.peaks[level, -step:] = last[-step:]

    def strongest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The position of the strongest posting of each range (none of them empty)."""
        level = np.frexp(high - low)[1] - 1
        left, right = self.peaks[level, low], self.peaks[level, high - (1 << level)]
        return np.where(self.impact[left] >= self.impact[right], left, right)

    def best(self, queries: list[tuple[np.ndarray, np.ndarray, int]], k: int, visits: int | None = None) -> list[list[tuple[int, int]]]:
        """For each query (terms, their weights, least score) the ``k`` highest (score, document), first documents first if equal.

        With ``visits``, each query ends after so many documents: good ones, but not surely the best. All queries advance together, each by its own best interval, so that one NumPy call serves them all.
        """
        queues, found = [[] for _ in queries], [[] for _ in queries]

        def add(asked: list[int], starts: list[int], low: np.ndarray, high: np.ndarray, rows: np.ndarray, cuts: np.ndarray) -> None:
            """Queue an interval for each of ``asked``, unless it can't hold a document that ranks."""
            parts, split = np.zeros(len(low), dtype=np.int64), np.zeros(len(low), dtype=np.int64)
            some = np.flatnonzero(low < high)
            peak = self.strongest(low[some], high[some])
            parts[some], split[some] = weights[rows[some]] * self.impact[peak], self.keys[peak] % self.width
            bounds, ranges = np.add.reduceat(parts, cuts[:-1]).tolist(), np.stack([low, high])
            for i, (query, start, bound) in enumerate(zip(asked, starts, bounds)):
                if bound >= queries[query][2] and (len(found[query]) < k or (bound, -start) > found[query][0]):
                    a, b = cuts[i], cuts[i + 1]
                    heappush(queues[query], (-bound, start, int(split[a + parts[a:b].argmax()]), ranges[:, a:b].copy()))

        active = [i for i, (terms, _, _) in enumerate(queries) if len(terms)]
        if not active:
            return found
        sizes = np.array([len(terms) for terms, _, _ in queries])
        offsets = np.append(0, np.cumsum(sizes))
        terms, weights = (np.concatenate([query[i] for query in queries]) for i in (0, 1))
        add(active, [0] * len(active), np.searchsorted(self.keys, terms * self.width), np.searchsorted(self.keys, (terms + 1) * self.width),
            np.arange(len(terms)), np.append(0, np.cumsum(sizes[active])))
        while active := [i for i in active if queues[i] and (len(found[i]) < k or (-queues[i][0][0], -queues[i][0][1]) > found[i][0])]:
            if visits == 0:
                break
            visits = visits and visits - 1
            taken = [heappop(queues[i]) for i in active]
            cuts = np.append(0, np.cumsum(sizes[active]))
            rows = np.arange(cuts[-1]) + np.repeat(offsets[active] - cuts[:-1], sizes[active])
            low, high = np.concatenate([ranges for *_, ranges in taken], axis=1)
            docs = [doc for _, _, doc, _ in taken]
            some = np.flatnonzero(low < high)
            target = terms[rows[some]] * self.width + np.repeat(docs, sizes[active])[some]
            middle, here = low.copy(), np.zeros(len(low), dtype=bool)
            middle[some] = np.searchsorted(self.keys, target)
            here[some] = self.keys[np.minimum(middle[some], len(self.keys) - 1)] == target
            scores = np.add.reduceat(np.where(here, weights[rows] * self.impact[np.minimum(middle, len(self.keys) - 1)], 0), cuts[:-1])
            for i, score, doc in zip(active, scores.tolist(), docs):
                if score >= queries[i][2]:
                    heappush(found[i], (score, -doc))
                if len(found[i]) > k:
                    heappop(found[i])
            add(active, [start for _, start, _, _ in taken], low, middle, rows, cuts)
            add(active, [doc + 1 for doc in docs], middle + here, high, rows, cuts)
        return [[(score, -doc) for score, doc in sorted(rows, reverse=True)] for rows in found]


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search(docs: DataFrame, queries: list[tuple], k: int) -> DataFrame:
    """The best ``k`` documents of each shard for each (id, text)."""
    counted = []
    for _, text in queries:
        data, offsets = texts.buffer_of(pa.array([text], pa.string()))
        counted.append(Counter(_terms(data, offsets - offsets[0])[0].tolist()))
    vocabulary = np.array(sorted({term for counts in counted for term in counts} or {0}), dtype=np.uint64)
    shards = _index(docs, vocabulary).checkpoint()
    n_docs, n_terms = shards.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    df = np.zeros(len(vocabulary), dtype=np.int64)
    for row in shards.select(F.posexplode("df").alias("term", "n")).groupBy("term").agg(F.sum("n").alias("n")).collect():
        df[row.term] = row.n
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], dtype=np.int64)
    asked = []
    for (key, _), counts in zip(queries, counted):
        terms = np.searchsorted(vocabulary, np.array(list(counts), dtype=np.uint64))
        asked.append((key, terms, weight[terms] * np.array(list(counts.values()), dtype=np.int64)))

    def search(batches, floors: dict, visits: int | None):
        queries = [(terms, weights, floors.get(key, 1)) for key, terms, weights in asked]
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths, tf = (np.frombuffer(row[name], dtype=np.int64) for name in ("ids", "lengths", "tf"))
                doc, term = (np.frombuffer(row[name], dtype=np.int32) for name in ("doc", "term"))
                spread = 75 + 25 * lengths * n_docs // max(1, n_terms)
                shard = Shard(len(ids), doc, term, 10 ** 9 * tf // (1000 * tf + 12 * spread[doc]))
                found = [(key, ids[at], score) for (key, *_), rows in zip(asked, shard.best(queries, k, visits)) for score, at in rows]
                if found:
                    of, at, scores = zip(*found)
                    yield pa.record_batch({"item_id": pa.array(of, pa.int64()), "doc_id": texts.id_array(np.array(at)),
                                           "score": pa.array(scores, pa.int64())})

    def ask(floors: dict, visits: int | None) -> DataFrame:
        return shards.select("ids", "lengths", "doc", "term", "tf").mapInArrow(
            lambda batches: search(batches, floors, visits), "item_id long, doc_id long, score long")

    # a short look at every shard gives a score that the best documents of the corpus reach at least
    floors = {row.item_id: row.score for row in _ranked(ask({}, FIRST_VISITS), k).filter(F.col("rank") == k).collect()}
    return ask(floors, None)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents (doc_id, text) that match each item (item_id, text) best: item_id, rank, doc_id, score.

    A term's weight falls with the number of documents that hold it, and its share of the score rises with
    its occurrences, less so in long documents. Only documents with a score above 0 are returned; equal
    scores rank by doc_id, a missing one first. Items with a null or empty text, or without a matching
    document, have no rows; neither has an empty table. Rows that repeat a doc_id are documents of their
    own; equal items count once, and texts that share an item_id form one item. Other columns are ignored.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    items = items.filter("text is not null").select("item_id", "text").distinct() \
        .groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_list("text")), "\n").alias("text"))
    passes = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / PASS_BYTES)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for number in range(passes):
        asked = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        found = found.unionByName(_search(docs, [tuple(row) for row in asked], k))
    return _ranked(found, k)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that resemble each benchmark item most, to find benchmark texts in a corpus."""
    return best_documents(texts.documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
