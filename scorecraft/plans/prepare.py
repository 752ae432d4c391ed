"""Cohort -> split -> standardisation -> folds: the modelling table every model shares.

The table is written once per session and data (``DataFrame.checkpoint`` into the shared
checkpoint folder), so model fits read a short lineage that survives lost executors, and every
job that needs it in the same session reuses it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.models.store import Store, data_fingerprint
from scorecraft.operators.scale import ScalerStats, apply_scaler, fit_scaler
from scorecraft.operators.split import assign_folds, stratified_split
from scorecraft.plans.cohort import DEFAULT_SPEC, IDENTIFIERS, LABEL, CohortSpec, build_cohort, cohort_with_identity
from scorecraft.session import shared_dir
from scorecraft.sources import tables

SPLIT_SEED = 7
FOLD_SEED = 2
TRAIN_SHARE = 0.7
N_FOLDS = 10
# Rows per partition of the modelling table. Tree learners emit one statistics array per node per
# partition on every pass, so many tiny partitions cost memory and shuffle for nothing; the count
# depends on the cohort alone, so that a model is the same on any cluster.
ROWS_PER_PARTITION = 50_000


@dataclass
class Prepared:
    """Standardised cohort with split membership and folds."""

    table: DataFrame  # identifiers, standardised features and label, raw_label, row_id, bin, is_train, fold, features
    stats: ScalerStats
    key: str
    features: list[str] = field(default_factory=lambda: list(tables.FEATURES))
    label: str = LABEL

    @property
    def train(self) -> DataFrame:
        return self.table.where(F.col("is_train"))

    @property
    def test(self) -> DataFrame:
        return self.table.where(~F.col("is_train"))


_CACHE: dict[tuple, Prepared] = {}


def split_cohort(cohort: DataFrame, seed: int = SPLIT_SEED, p: float = TRAIN_SHARE) -> DataFrame:
    """Cohort rows with ``bin`` and ``is_train`` (exactly ceil(p n) training rows per label bin)."""
    with_id = cohort_with_identity(cohort)
    return stratified_split(with_id, LABEL, ["party", "edate"], p=p, seed=seed, tie_col="row_id")


def standardise(split: DataFrame, features: list[str]) -> tuple[DataFrame, ScalerStats]:
    """Scale features and label with training-row means and sample SDs."""
    stats = fit_scaler(split.where(F.col("is_train")), [*features, LABEL])
    return apply_scaler(split, stats), stats


def with_folds(scaled: DataFrame, k: int = N_FOLDS, seed: int = FOLD_SEED) -> DataFrame:
    """Attach ``fold`` 1..k to training rows (NULL on test rows), balanced within label bins of the
    training rows."""
    train = scaled.where(F.col("is_train")).drop("bin")
    folds = assign_folds(train, LABEL, ["party", "edate"], k=k, seed=seed, tie_col="row_id")
    return scaled.join(folds.select("row_id", "fold"), "row_id", "left")


def partitions_for(rows: int, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    """Partitions for an iterated-over table: one per ``rows_per_partition`` rows, at least one."""
    return max(1, math.ceil(rows / rows_per_partition))


def prepare(spark: SparkSession, folder: str, spec: CohortSpec = DEFAULT_SPEC) -> Prepared:
    """Build the standardised modelling table, or reuse it within the session while its input files stay the same."""
    files = [tables.files_state(spark, folder, name) for name in ("manifestos", "expert_ratings")]
    cache_key = (id(spark), spark.sparkContext.applicationId, folder, *files, spec)
    if cache_key in _CACHE:
        return _CACHE[cache_key]
    shared_dir(spark)
    feats = list(tables.FEATURES)
    cohort = build_cohort(tables.manifestos(spark, folder), tables.expert_ratings(spark, folder), spec, feats)
    split = split_cohort(cohort).checkpoint(eager=True)
    scaled, stats = standardise(split.withColumn("raw_label", F.col(LABEL)), feats)
    scaled = with_folds(scaled)
    assembler = VectorAssembler(inputCols=feats, outputCol="features", handleInvalid="error")
    table = assembler.transform(scaled).select(*IDENTIFIERS, *feats, LABEL, "raw_label", "row_id", "bin", "is_train",
                                               "fold", "features")
    # Partitions in proportion to the rows (the split is already materialised, so counting is cheap).
    parts = partitions_for(split.count())
    table = table.repartition(parts, "row_id").checkpoint(eager=True)
    key = data_fingerprint(table.drop("features"))
    prepared = Prepared(table=table, stats=stats, key=key, features=feats)
    _CACHE[cache_key] = prepared
    return prepared


def save_stats(store: Store, prepared: Prepared) -> DataFrame:
    """Training means and SDs, written beside the models that depend on them."""
    return store.table("scaler_stats", prepared.key, lambda: prepared.stats.to_frame(store.spark))
