"""Spelling variants: words one edit apart, found by k-d trees over letter counts.

Two words are near if one inserted, deleted or replaced character turns one into the other. A replaced
letter moves one letter count up by one and another down; a deleted one moves a single count down. So a
word's near words lie within that reach of it in the space of letter counts. For each word length a k-d tree
cuts that space into cells; a word visits the cells of its own and the next shorter length that its reach
touches. Within a cell a finer tree of the same kind leaves few pairs, whose letters are compared in order.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.session import shared_dir

#: About so many words at most, chosen by their hash, decide how the space is cut into cells; the cells hold all words.
SAMPLE_WORDS = 50_000
#: Words of its own that a cell holds, about, and a leaf of its inner tree.
CELL_WORDS, LEAF_WORDS = 20_000, 128
#: Letter counts are kept by the character's code modulo this number.
KINDS = 32
_FREE, _BLOCKED = -1, -2


class Tree:
    """A k-d tree over letter counts. A leaf has a number from 0; inner nodes cut one count at a threshold."""

    def __init__(self, counts: np.ndarray, leaf_size: float):
        self.nodes: list[tuple[int, int, int, int]] = []  # letter, threshold, node at or below it, node above; leaves are -1 - number
        self.leaves: list[np.ndarray] = []
        self.root = self._grow(counts, np.arange(len(counts)), leaf_size)

    def _grow(self, counts: np.ndarray, rows: np.ndarray, leaf_size: float) -> int:
        own = counts[rows]
        if len(rows) > leaf_size and len(rows) > 1 and (spread := own.var(axis=0)).max() > 0:
            letter = int(spread.argmax())
            cut = min(int(np.median(own[:, letter])), int(own[:, letter].max()) - 1)
            below = own[:, letter] <= cut
            place = len(self.nodes)
            self.nodes.append((letter, cut, 0, 0))
            self.nodes[place] = (letter, cut, self._grow(counts, rows[below], leaf_size), self._grow(counts, rows[~below], leaf_size))
            return place
        self.leaves.append(rows)
        return -len(self.leaves)

    def reach(self, counts: np.ndarray, more: bool, fewer: bool) -> tuple[np.ndarray, np.ndarray]:
        """All (row, leaf) such that the leaf's box holds the row's counts, or could with one letter ``more``, one ``fewer``, or both."""
        table = np.array(self.nodes or [(0, 0, 0, 0)])
        row = np.arange(len(counts))
        node = np.full(len(row), self.root)
        up, down = np.full(len(row), _FREE if more else _BLOCKED), np.full(len(row), _FREE if fewer else _BLOCKED)  # letter moved to enter the box
        rows, leaves = [row[:0]], [row[:0]]
        while len(row):
            done = node < 0
            rows.append(row[done])
            leaves.append(-1 - node[done])
            row, node, up, down = (x[~done] for x in (row, node, up, down))
            letter, cut, below, above = table[node].T
            count = counts[row, letter].astype(np.int64) + (up == letter) - (down == letter)
            low, low_moved = count <= cut, (count == cut + 1) & (down == _FREE)
            high, high_moved = count > cut, (count == cut) & (up == _FREE)
            ways = [(low, below, up, down), (low_moved, below, up, letter), (high, above, up, down), (high_moved, above, letter, down)]
            row, node, up, down = (np.concatenate(x) for x in zip(*((row[w], n[w], u[w], d[w]) for w, n, u, d in ways)))
        return np.concatenate(rows), np.concatenate(leaves)


class Words:
    """Words of one length with their characters and letter counts."""

    def __init__(self, words: list[str], size: int):
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).reshape(len(words), size)
        cells = np.arange(len(words))[:, None] * KINDS + self.letters % KINDS
        self.counts = np.minimum(np.bincount(cells.ravel(), minlength=len(words) * KINDS), 255).astype(np.uint8).reshape(len(words), KINDS)

    def marks(self) -> np.ndarray:
        """Each count as a run of up to four bits, so that differing bits give the distance of two words (or less)."""
        runs = (np.uint64(1) << np.minimum(self.counts, 4).astype(np.uint64)) - np.uint64(1)
        shifts = np.arange(KINDS, dtype=np.uint64) % np.uint64(16) * np.uint64(4)
        return np.bitwise_or.reduce((runs << shifts).reshape(-1, KINDS // 16, 16), axis=2)


def _one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a != b).sum(axis=1) == 1


def _one_deleted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    head = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= short.shape[1]


def _pairs(own: Words, tree: Tree, other: Words, longer: bool, itself: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Near pairs (row of ``own``, row of ``other``); with ``itself`` both are the same and each pair comes once."""
    found = [(np.zeros(0, dtype=np.int64),) * 2]
    row, leaf = tree.reach(other.counts, not longer, True)
    order = np.argsort(leaf, kind="stable")
    row, cuts = row[order], np.searchsorted(leaf[order], np.arange(len(tree.leaves) + 1))
    own_marks, marks, limit = own.marks(), other.marks(), 1 if longer else 2
    for number, members in enumerate(tree.leaves):
        for start in range(cuts[number], cuts[number + 1], 8192):
            asked = row[start:min(start + 8192, cuts[number + 1])]
            apart = sum(np.bitwise_count(marks[asked, i][:, None] ^ own_marks[members, i]) for i in range(marks.shape[1]))
            b, a = np.nonzero(apart <= limit)
            a, b = members[a], asked[b]
            if itself:
                a, b = a[a < b], b[a < b]
            near = (_one_deleted if longer else _one_replaced)(own.letters[a], other.letters[b])
            found.append((a[near], b[near]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _compare(table: pa.Table) -> pa.Table:
    """Near words within a cell and between it and its visitors, summed up for each word."""
    words, n = np.array(table.column("word").to_pylist(), dtype=object), np.asarray(table.column("n"))
    size, length = table.column("size")[0].as_py(), np.array([len(w) for w in words])
    visits = np.asarray(table.column("visits").combine_chunks())
    own, same, longer = np.flatnonzero(~visits), np.flatnonzero(visits & (length == size)), np.flatnonzero(length > size)
    a, b = [own[:0]], [own[:0]]
    if len(own):
        held = Words(list(words[own]), size)
        tree = Tree(held.counts, LEAF_WORDS)
        for rows, long in ((own, False), (same, False), (longer, True)):
            if len(rows):
                itself = rows is own
                left, right = _pairs(held, tree, held if itself else Words(list(words[rows]), size + long), long, itself)
                a.append(own[left])
                b.append(rows[right])
    a, b = np.concatenate(a + b), np.concatenate(b + a)
    rank = np.empty(len(words), dtype=np.int64)
    rank[np.argsort(words, kind="stable")] = np.arange(len(words))
    order = np.lexsort((rank[b], -n[b], a))
    word, first, near = np.unique(a[order], return_index=True, return_counts=True)
    best = b[order][first]
    alone = np.setdiff1d(own, word)
    return pa.table({
        "word": pa.array(np.concatenate([words[word], words[alone]]), pa.string()), "n": np.concatenate([n[word], n[alone]]),
        "n_near": np.concatenate([near, np.zeros(len(alone), dtype=np.int64)]),
        "near": pa.array([*words[best], *[None] * len(alone)], pa.string()),
        "near_n": pa.array([*n[best].tolist(), *[None] * len(alone)], pa.int64())})


def _trees(words: DataFrame) -> dict[int, Tree]:
    """A tree for each length in a sample of the words, cut in proportion to all words."""
    total = words.count()
    picked = words.select("word").filter(F.pmod(F.xxhash64("word"), F.lit(math.ceil(max(total, 1) / SAMPLE_WORDS))) == 0).collect()
    by_size: dict[int, list[str]] = {}
    for (word,) in picked:
        by_size.setdefault(len(word), []).append(word)
    return {size: Tree(Words(held, size).counts, CELL_WORDS * len(picked) / total) for size, held in by_size.items()}


def near_words(words: DataFrame) -> DataFrame:
    """For each ``word`` with its count ``n``: how many other words are near (``n_near``), the most frequent of them
    (``near``, the first in code-point order if equal) and its count (``near_n``)."""
    trees, whole = _trees(words), Tree(np.zeros((0, KINDS), dtype=np.uint8), 1)

    def deal(batches):
        for batch in batches:
            held, length = batch.column(0).to_pylist(), None
            length = np.array([len(w) for w in held])
            for size in np.unique(length).tolist():
                rows = np.flatnonzero(length == size)
                counts = Words([held[i] for i in rows], size).counts
                own = trees.get(size, whole).reach(counts, False, False)
                home = np.empty(len(rows), dtype=np.int64)
                home[own[0]] = own[1]
                row, cell = trees.get(size, whole).reach(counts, True, True)
                row, cell = row[cell > home[row]], cell[cell > home[row]]  # of two words, one visits the other
                short = trees.get(size - 1, whole).reach(counts, False, True)
                parts = [(own[0], own[1], size, False), (row, cell, size, True), (*short, size - 1, True)]
                place, cell = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
                lengths = [len(p[0]) for p in parts]
                yield pa.record_batch({
                    "size": np.repeat([p[2] for p in parts], lengths).astype(np.int32), "cell": cell,
                    "visits": np.repeat([p[3] for p in parts], lengths),
                    "word": batch.column(0).take(pa.array(rows[place])), "n": batch.column(1).take(pa.array(rows[place]))})

    found = words.select("word", "n").mapInArrow(deal, "size int, cell long, visits boolean, word string, n long").distinct() \
        .groupBy("size", "cell").applyInArrow(_compare, "word string, n long, n_near long, near string, near_n long")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))))
    return found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best")) \
        .select("word", "n", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n"))


def text_words(docs: DataFrame, letters: str = "A-Za-zÀ-ÿ") -> DataFrame:
    """Every run of ``letters`` in the whole texts, with A-Z in lower case, beside its doc_id; a null text has none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", F.explode(F.regexp_extract_all(F.translate("text", upper, upper.lower()), F.lit(f"[{letters}]+"), F.lit(0))).alias("word"))


def variants(words: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Group the spellings of a corpus, given one row for each occurrence of a ``word``.

    Words of at least ``least_length`` characters and ``least_count`` occurrences count. A word's ``form``
    is its most frequent near word, if that is at least ``ratio`` times as frequent; ``root`` is where the
    forms end, the word itself if it has none. Returns word, form, root, n, n_near and form_n. Null words
    are ignored, an empty table gives an empty result, and words of any length and script are compared.
    """
    shared_dir(words.sparkSession)
    counts = words.filter(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")) \
        .filter(F.col("n") >= least_count).checkpoint()
    has_form = F.col("near_n") >= ratio * F.col("n")
    found = near_words(counts).select("word", F.when(has_form, F.col("near")).alias("form"), "n", "n_near",
                                      F.when(has_form, F.col("near_n")).alias("form_n")).checkpoint()
    links = found.filter("form is not null").select("word", F.col("form").alias("root"))
    # counts at least double from word to form, which bounds the way to the root; each round doubles the steps taken
    most = counts.agg(F.max("n")).first()[0] or least_count
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most / least_count, ratio)) + 1))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return found.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
