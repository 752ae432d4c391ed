"""The saved score model applied to other inputs: coded sentences, and two data releases side by side.

Nothing is fitted anew: the boosted trees, the training statistics and the bounds of the 0-10 scale are
those of the party scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecraft.functions.expressions import rescale
from scorecraft.models import boosting
from scorecraft.models.store import Store
from scorecraft.operators.scale import apply_scaler
from scorecraft.plans import scoring
from scorecraft.plans.prepare import prepare
from scorecraft.plans.sentences import programme_code_counts, sentences
from scorecraft.sources import tables


def apply_saved_model(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    """Add ``prediction`` and the 0-10 ``score`` to rows with all features in their own units."""
    prepared = prepare(spark, folder)
    low, high = scoring.prediction_bounds(scoring.test_predictions(spark, folder))
    others = [c for c in rows.columns if c not in prepared.features]
    scaled = apply_scaler(rows, prepared.stats)
    predicted = boosting.predict(scaled, boosting.fit(prepared, Store(spark)), prepared.features)
    return predicted.select(*others, "prediction", rescale(F.col("prediction"), low, high).alias("score"))


def shares_in_columns(counts: DataFrame) -> DataFrame:
    """One row per programme with ``n_coded`` and a share in percent for each feature, from sentences per code."""
    n = F.sum("n_sentences")
    own = [F.coalesce(F.sum(F.when(F.col("code") == name.removeprefix("per"), F.col("n_sentences"))), F.lit(0)) for name in tables.FEATURES]
    return counts.groupBy("party", "edate").agg(n.alias("n_coded"), *[(100.0 * k / n).alias(name) for k, name in zip(own, tables.FEATURES)])


def score_coded_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Score every programme with coded sentences, whether or not its shares are released yet."""
    shares = shares_in_columns(programme_code_counts(sentences(spark, folder)))
    return apply_saved_model(spark, folder, shares).select("party", "edate", "n_coded", "prediction", "score")


def _mean_rank(value: str, by: str):
    """The rank of a value within its group; equal values share their mean rank."""
    return F.rank().over(Window.partitionBy(by).orderBy(value)) + (F.count(F.lit(1)).over(Window.partitionBy(by, value)) - 1) / 2


def rank_agreement(scores: DataFrame, group: str, a: str, b: str) -> DataFrame:
    """Per group: rows, Spearman's rank correlation of two columns, and the mean and largest difference between them.

    The correlation is null for fewer than three rows or where a column is constant.
    """
    ranked = scores.withColumn("_a", _mean_rank(a, group)).withColumn("_b", _mean_rank(b, group))
    spread = F.sqrt(F.regr_sxx("_a", "_b") * F.regr_syy("_a", "_b"))
    rho = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.regr_sxy("_a", "_b"), spread)))
    change = F.abs(F.col(a) - F.col(b))
    return ranked.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.when((F.count(F.lit(1)) >= 3) & (spread > 0), rho).alias("rho"),
                                     F.avg(change).alias("mean_abs_change"), F.max(change).alias("max_abs_change"))


def party_score_stability(spark: SparkSession, folder: str, old: str = "2023a", new: str = "2024a") -> DataFrame:
    """How much a data revision moves the party scores of each country, over programmes held once in both releases."""
    features = tables.FEATURES
    rows = tables.manifestos(spark, folder).where(F.col("version").isin(old, new)).distinct()
    once = rows.groupBy("party", "edate", "version").agg(F.count(F.lit(1)).alias("_n"), F.first("countryname").alias("countryname"),
                                                         *[F.first(c).alias(c) for c in features]).where("_n = 1").drop("_n").dropna(subset=features)
    both = once.groupBy("party", "edate").agg(F.count(F.lit(1)).alias("_n"), F.max(F.when(F.col("version") == new, F.col("countryname"))).alias("countryname")) \
        .where("_n = 2").drop("_n")
    scored = apply_saved_model(spark, folder, once.drop("countryname")).join(both, ["party", "edate"])
    mean = lambda release: F.round(F.avg(F.when(F.col("version") == release, F.col("score"))), 9)
    parties = scored.groupBy("countryname", "party").agg(mean(old).alias("old"), mean(new).alias("new"))
    return rank_agreement(parties, "countryname", "old", "new").withColumnRenamed("n", "n_parties")
