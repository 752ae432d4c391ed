"""Gradient-boosted regression trees, tuned by cross-validation: the model behind the score.

Settings: squared loss, shrinkage 0.1, at least 10 sampled rows per leaf, half of the rows sampled for
each tree, seed 2; trees in {50, 100, 150} and splits per tree in {1, 2, 3}, chosen by ten-fold CV RMSE.

The model starts from the mean label; every tree fits what is left and enters shrunk. A tree splits its
best leaf first, at one of 31 cuts per feature. All models of the grid, and the final ones on all rows,
grow side by side: one pass over the rows adds up the histograms of every model's next split. They are
searched on executors, and the Spark driver receives the best splits only. Which rows a tree samples
follows from a hash of the row, and sums are taken over whole numbers, so the result is the same however
the rows are partitioned. As the first trees of a longer run are those of a shorter one, 150 trees give the
errors of all three lengths.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecraft.models.store import Store, fingerprint
from scorecraft.models.tuning import mean_sd, nonempty_folds
from scorecraft.plans.prepare import N_FOLDS, Prepared

TREES = (50, 100, 150)
SPLITS = (1, 2, 3)
SHRINKAGE = 0.1
MIN_ROWS_PER_LEAF = 10
SEED = 2
BINS = 32
#: Rows, first in hash order, whose quantiles are the cuts.
CUT_ROWS = 20_000
#: Residuals are added up in whole multiples of this, exactly up to hundreds of millions of rows.
UNIT = 2.0 ** -24
#: After so many trees the rows' predictions are written down, so that a pass only adds the trees since.
SAVE_EVERY = 10
#: Tasks whose sums the Spark driver adds up itself; more are added up on executors first.
DIRECT_TASKS = 32
NO_FOLD = 0


@dataclass
class Tree:
    """Each split (leaf, feature, bin) sends the rows of its leaf above the bin to a new leaf."""

    splits: list[tuple[int, int, int]]
    values: list[float]
    gains: list[float] = field(default_factory=list)

    def leaves(self, codes: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(codes), dtype=np.int8)
        for new, (parent, feature, cut) in enumerate(self.splits, 1):
            leaf[(leaf == parent) & (codes[:, feature] > cut)] = new
        return leaf

    def add_to(self, total: np.ndarray, codes: np.ndarray) -> None:
        total += np.array(self.values)[self.leaves(codes)]


@dataclass
class Boosted:
    """The mean label as a first tree without a split, then the shrunk trees."""

    cuts: list[list[float]]
    trees: list[Tree]

    def first(self, trees: int) -> Boosted:
        return Boosted(self.cuts, self.trees[:trees + 1])

    def predict(self, rows: np.ndarray) -> np.ndarray:
        codes, total = to_bins(rows, self.cuts), np.zeros(len(rows))
        for tree in self.trees:
            tree.add_to(total, codes)
        return total

    def influence(self) -> np.ndarray:
        """Each feature's share of the squared-error reduction of all splits, times 100."""
        total = np.zeros(len(self.cuts))
        for tree in self.trees:
            for (_, feature, _), gain in zip(tree.splits, tree.gains):
                total[feature] += gain
        return 100 * total / (total.sum() or 1.0)

    def to_json(self) -> dict:
        return {"cuts": self.cuts, "trees": [[t.splits, t.values, t.gains] for t in self.trees]}

    @classmethod
    def from_json(cls, saved: dict) -> Boosted:
        return cls(saved["cuts"], [Tree([tuple(s) for s in splits], values, gains) for splits, values, gains in saved["trees"]])


def to_bins(rows: np.ndarray, cuts: Sequence[Sequence[float]]) -> np.ndarray:
    """The bin of each value: how many cuts lie below it."""
    return np.column_stack([np.searchsorted(c, rows[:, k], side="left") for k, c in enumerate(cuts)]).astype(np.uint8)


def feature_cuts(train: DataFrame, features: list[str]) -> list[list[float]]:
    """Values between the bins of each feature: quantiles of its training rows, taken on an executor.

    Rows are first counted by the leading bits of their hash, so that hardly more than ``CUT_ROWS`` are gathered and sorted.
    """
    hashed, lead = train.select(F.xxhash64("row_id", F.lit(SEED)).alias("_h"), *features), F.shiftright("_h", 52)
    counts = sorted(map(tuple, hashed.groupBy(lead.alias("lead")).count().collect()))
    enough = [own for (own, _), rows in zip(counts, accumulate(n for _, n in counts)) if rows >= CUT_ROWS]
    some = (hashed.where(lead <= enough[0]) if enough else hashed).orderBy("_h", *features).limit(CUT_ROWS)

    def quantiles(rows: pd.DataFrame) -> pd.DataFrame:
        at = np.linspace(0, 1, BINS + 1)[1:-1]
        return pd.DataFrame({"feature": range(len(features)), "cuts": [
            np.unique(np.quantile(rows[f].to_numpy(dtype=float), at, method="lower")) for f in features]})

    found = dict(map(tuple, some.groupBy().applyInPandas(quantiles, "feature int, cuts array<double>").collect()))
    return [found.get(k, []) for k in range(len(features))]


def _sampled(keys: np.ndarray, tree: int) -> np.ndarray:
    """Half of the rows, other ones for each tree."""
    mixed = (keys ^ np.uint64(0x9E3779B97F4A7C15 * (tree + 1) % (1 << 64))) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(63) == 0


def _read(row: dict, trees: list[list[Tree]]) -> tuple[np.ndarray, ...]:
    """A block's bins, labels, keys and folds, and each model's predictions with ``trees`` added to the written ones."""
    label, keys = np.frombuffer(row["label"]), np.frombuffer(row["key"], dtype=np.uint64)
    codes = np.frombuffer(row["codes"], dtype=np.uint8).reshape(len(label), -1)
    total = np.frombuffer(row["total"]).reshape(-1, len(label)).copy()
    for own, grown in zip(total, trees):
        for tree in grown:
            tree.add_to(own, codes)
    return codes, label, keys, np.frombuffer(row["fold"], dtype=np.int64), total


class _Growth:
    """Models that grow side by side over packed blocks of rows; each leaves out the rows of one fold (or none)."""

    def __init__(self, train: DataFrame, features: list[str], label: str, models: list[tuple[int, int]]):
        self.models, self.width = models, len(features)
        self.cuts = feature_cuts(train, features)
        cuts, n_models = self.cuts, len(models)

        def pack(batches):
            for batch in batches:
                rows = np.column_stack([np.asarray(batch.column(k), dtype=float) for k in range(len(features))])
                yield pa.record_batch({name: pa.array([values.tobytes()], pa.binary()) for name, values in (
                    ("codes", to_bins(rows, cuts)), ("label", np.asarray(batch.column("_label"), dtype=float)),
                    ("key", np.asarray(batch.column("_key"))), ("fold", np.asarray(batch.column("_fold"))),
                    ("total", np.zeros((n_models, len(rows)))))})

        packed = train.select(*features, F.col(label).alias("_label"), F.xxhash64("row_id", F.lit(SEED)).alias("_key"),
                              F.coalesce("fold", F.lit(NO_FOLD)).cast("long").alias("_fold"))
        self.schema = "codes binary, label binary, key binary, fold binary, total binary"
        self.blocks = packed.mapInArrow(pack, self.schema).checkpoint()
        self.tasks = self.blocks.select(F.spark_partition_id()).distinct().count()
        self.trees: list[list[Tree]] = [[] for _ in models]
        self.saved = 0

    def _recent(self) -> list[list[Tree]]:
        return [[Tree(t.splits, t.values) for t in trees[self.saved:]] for trees in self.trees]

    def _sum(self, measure, size: int) -> np.ndarray:
        """Add up the vector that ``measure`` makes of each block."""
        recent = self._recent()

        def summed(batches):
            total = np.zeros(size)
            for batch in batches:
                for row in batch.to_pylist():
                    total += measure(*_read(row, recent))
            yield pa.record_batch({"v": pa.array([total.tobytes()], pa.binary())})

        sums = self.blocks.mapInArrow(summed, "v binary")
        if self.tasks > DIRECT_TASKS:
            sums = sums.withColumn("g", F.spark_partition_id() % DIRECT_TASKS).groupBy("g").applyInArrow(
                lambda t: pa.table({"v": pa.array([sum(np.frombuffer(v) for v in t.column("v").to_pylist()).tobytes()], pa.binary())}), "v binary")
        return sum((np.frombuffer(r.v) for r in sums.collect()), np.zeros(size))

    def best_splits(self, wanted: dict[int, tuple[Tree, list[int]]], number: int) -> dict[tuple[int, int], list[float]]:
        """The best split (see ``_best_split``) of the wanted leaves of each model's growing tree, by model and leaf.

        Histograms, the rows and the sum of residuals in every bin of every feature, are added up and searched on executors.
        """
        recent, models, width = self._recent(), self.models, self.width

        def add_rows(batches):
            total: dict[tuple[int, int], np.ndarray] = {}
            for batch in batches:
                for row in batch.to_pylist():
                    codes, label, keys, fold, have = _read(row, recent)
                    places, some = codes + np.arange(width) * BINS, _sampled(keys, number)
                    for model, (grown, leaves) in wanted.items():
                        held, leaf_of = models[model][1], grown.leaves(codes)
                        used = some & ((fold != held) | (held == NO_FOLD))
                        for leaf in leaves:
                            rows = np.flatnonzero(used & (leaf_of == leaf))
                            left, place = np.rint((label[rows] - have[model, rows]) / UNIT), places[rows].ravel()
                            total[model, leaf] = total.get((model, leaf), 0.0) + np.array([
                                np.bincount(place, minlength=width * BINS), np.bincount(place, np.repeat(left, width), width * BINS)])
            return total

        def searched(total):
            return pa.table({"model": pa.array([m for m, _ in total], pa.int32()), "leaf": pa.array([leaf for _, leaf in total], pa.int32()),
                             "split": pa.array([_best_split(own.reshape(2, width, BINS)) for own in total.values()], pa.list_(pa.float64()))})

        def one_task(batches):
            yield from searched(add_rows(batches)).to_batches()

        def task_sums(batches):
            for (model, leaf), own in add_rows(batches).items():
                yield pa.record_batch({"model": pa.array([model], pa.int32()), "leaf": pa.array([leaf], pa.int32()), "sums": pa.array([own.tobytes()], pa.binary())})

        def all_tasks(key, table):
            return searched({tuple(k.as_py() for k in key): sum(np.frombuffer(v.as_py()) for v in table.column("sums"))})

        schema = "model int, leaf int, split array<double>"
        found = self.blocks.mapInArrow(one_task, schema) if self.tasks == 1 else self.blocks.mapInArrow(
            task_sums, "model int, leaf int, sums binary").groupBy("model", "leaf").applyInArrow(all_tasks, schema)
        return {(r.model, r.leaf): r.split for r in found.collect()}

    def add_tree(self, number: int) -> None:
        """Grow the next tree of every model, one split after the other."""
        trees = [Tree([], [0.0]) for _ in self.models]
        best: list[dict] = [{} for _ in self.models]  # each leaf's best split
        sums: list[dict] = [{0: (0.0, 0.0)} for _ in self.models]  # each leaf's rows and sum of residuals
        ask = {m: (tree, [0]) for m, tree in enumerate(trees)}
        while ask:
            for (m, leaf), (n, total, *split) in self.best_splits(ask, number).items():
                best[m][leaf], sums[m][leaf] = split, (n, total)
            ask = {}
            for m, tree in enumerate(trees):
                if best[m] and len(tree.splits) < self.models[m][0]:
                    leaf = max(sorted(best[m]), key=lambda i: best[m][i][0])
                    gain, feature, cut, n, total = best[m][leaf]
                    if gain > 0:
                        tree.splits.append((leaf, int(feature), int(cut)))
                        tree.gains.append(gain * UNIT ** 2)
                        new = len(tree.splits)
                        sums[m][leaf], sums[m][new] = (sums[m][leaf][0] - n, sums[m][leaf][1] - total), (n, total)
                        if new < self.models[m][0]:
                            ask[m] = (tree, [leaf, new])
        for m, tree in enumerate(trees):
            tree.values = [float(SHRINKAGE * s * UNIT / n) if n else 0.0 for _, (n, s) in sorted(sums[m].items())]
            self.trees[m].append(tree)

    def start(self) -> None:
        """Begin every model with the mean label of its rows."""
        held = [fold for _, fold in self.models]

        def measure(codes, label, keys, fold, total):
            units = np.rint(label / UNIT)
            return np.array([[used.sum(), units[used].sum()] for k in held for used in [(fold != k) | (k == NO_FOLD)]]).ravel()

        for own, (n, total) in zip(self.trees, self._sum(measure, 2 * len(held)).reshape(-1, 2)):
            own.append(Tree([], [total * UNIT / n if n else 0.0]))

    def save(self) -> None:
        """Write down the rows' predictions so far."""
        recent = self._recent()

        def added(batches):
            for batch in batches:
                for row in batch.to_pylist():
                    yield pa.RecordBatch.from_pylist([row | {"total": _read(row, recent)[-1].tobytes()}], schema=batch.schema)

        self.blocks = self.blocks.mapInArrow(added, self.schema).checkpoint()
        self.saved = len(self.trees[0])

    def held_out_errors(self) -> list[float]:
        """RMSE of each model over the rows of the fold that it leaves out."""
        held = [fold for _, fold in self.models]

        def measure(codes, label, keys, fold, total):
            out = [fold == k for k in held]
            return np.array([[rows.sum(), ((label - own)[rows] ** 2).sum()] for rows, own in zip(out, total)]).ravel()

        return [math.sqrt(s / n) if n else math.nan for n, s in self._sum(measure, 2 * len(held)).reshape(-1, 2)]


def _best_split(own: np.ndarray) -> list[float]:
    """Rows and sum of a leaf's histogram, then the split that lowers its squared error most: gain, feature, bin, rows and sum above it.

    The gain is 0 if no split is allowed.
    """
    n, s = np.cumsum(own, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = s ** 2 / n + (s[:, -1:] - s) ** 2 / (n[:, -1:] - n) - s[:, -1:] ** 2 / n[:, -1:]
    gain[(n < MIN_ROWS_PER_LEAF) | (n[:, -1:] - n < MIN_ROWS_PER_LEAF)] = 0
    at = feature, cut = np.unravel_index(int(gain.argmax()), gain.shape)
    return [float(v) for v in (n[0, -1], s[0, -1], gain[at], feature, cut, n[feature, -1] - n[at], s[feature, -1] - s[at])]


def grow(train: DataFrame, features: list[str], label: str, models: list[tuple[int, int]], trees: int,
         report: Sequence[int] = ()) -> tuple[list[Boosted], dict[int, list[float]]]:
    """Grow a model for each (splits per tree, fold left out or 0) of ``models``.

    ``train`` needs row_id (long) and fold. Also returns each model's held-out RMSE after each number of
    trees in ``report``.
    """
    growth, errors = _Growth(train, features, label, models), {}
    growth.start()
    for number in range(1, trees + 1):
        growth.add_tree(number)
        if number % SAVE_EVERY == 0:
            growth.save()
        if number in report:
            errors[number] = growth.held_out_errors()
    return [Boosted(growth.cuts, own) for own in growth.trees], errors


def predict(df: DataFrame, models: Boosted | dict[int, Boosted], features: list[str], out: str = "prediction", by: str | None = None) -> DataFrame:
    """Append predictions; with ``by``, each row is predicted by the model that ``models`` has for its value there."""

    @F.pandas_udf("double")
    def score(which: pd.Series, *columns: pd.Series) -> pd.Series:
        rows, total = np.column_stack([c.to_numpy(dtype=float) for c in columns]), np.full(len(which), np.nan)
        for key, model in (models if by else {0: models}).items():
            mine = (which == key).to_numpy()
            if mine.any():
                total[mine] = model.predict(rows[mine])
        return pd.Series(total)

    return df.withColumn(out, score(F.col(by).cast("int") if by else F.lit(0), *[F.col(c) for c in features]))


def _params() -> dict:
    return {"trees": TREES, "splits": SPLITS, "shrinkage": SHRINKAGE, "leaf": MIN_ROWS_PER_LEAF, "bins": BINS,
            "seed": SEED, "folds": N_FOLDS, "grower": "best leaf first"}


def tune(prepared: Prepared, store: Store) -> dict:
    """Cross-validated RMSE for every (trees, splits), the chosen point and its model on all training rows."""

    def build():
        folds = nonempty_folds(prepared.train, N_FOLDS)
        models = [(s, k) for s in SPLITS for k in [NO_FOLD, *folds]]
        grown, errors = grow(prepared.train, prepared.features, prepared.label, models, max(TREES), TREES)
        curve = []
        for s in SPLITS:
            for t in TREES:
                m, sd = mean_sd([e for (own, k), e in zip(models, errors[t]) if own == s and k != NO_FOLD])
                curve.append({"trees": t, "depth": s, "cv_rmse": m, "cv_rmse_sd": sd})
        best = min(curve, key=lambda c: (c["cv_rmse"], c["trees"], c["depth"]))
        final = grown[models.index((best["depth"], NO_FOLD))].first(best["trees"])
        return {"curve": curve, "best": {"trees": best["trees"], "depth": best["depth"]}, "model": final.to_json()}

    return store.json("boosting", fingerprint(prepared.key, _params()), build)


def fit(prepared: Prepared, store: Store) -> Boosted:
    """The tuned model on all training rows (saved, and reused when already saved)."""
    return Boosted.from_json(tune(prepared, store)["model"])


def tuning_curve(spark: SparkSession, prepared: Prepared, store: Store) -> DataFrame:
    """One row per grid point: trees, depth (splits per tree), cv_rmse (mean over folds), its SD, chosen flag."""
    tuning = tune(prepared, store)
    best = tuning["best"]
    rows = [(c["trees"], c["depth"], c["cv_rmse"], c["cv_rmse_sd"],
             c["trees"] == best["trees"] and c["depth"] == best["depth"]) for c in tuning["curve"]]
    schema = T.StructType([T.StructField("trees", T.IntegerType()), T.StructField("depth", T.IntegerType()),
                           T.StructField("cv_rmse", T.DoubleType()), T.StructField("cv_rmse_sd", T.DoubleType()),
                           T.StructField("chosen", T.BooleanType())])
    return spark.createDataFrame(rows, schema)
