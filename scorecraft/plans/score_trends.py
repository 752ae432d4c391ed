"""Programme scores compared between kinds of source document and followed over a country's elections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecraft.functions.stats import correlation_table
from scorecraft.plans.modelling import score_release
from scorecraft.sources import tables

#: Two-sided 95% quantile of the normal distribution.
Z = 1.959964


def _scored(spark: SparkSession, folder: str, release: str, *facts) -> DataFrame:
    """Scores of a release's programmes beside facts aggregated from their complete rows."""
    rows = tables.manifestos(spark, folder).where(F.col("version") == release).dropna(how="any", subset=tables.FEATURES)
    return score_release(spark, folder, release).join(rows.groupBy("party", "edate").agg(*facts), ["party", "edate"])


def by_progtype(scored: DataFrame) -> DataFrame:
    """Mean score of each progtype with its 95% interval; a single programme has no interval."""
    found = scored.groupBy("progtype").agg(F.count(F.lit(1)).alias("n_programmes"), F.avg("score").alias("mean_score"),
                                           F.stddev_samp("score").alias("sd_score"))
    half = F.lit(Z) * F.col("sd_score") / F.sqrt("n_programmes")
    return found.withColumn("ci_low", F.col("mean_score") - half).withColumn("ci_high", F.col("mean_score") + half)


def by_country_year(scored: DataFrame) -> DataFrame:
    """Plain and vote-weighted mean score per country and election year, and the change since its last one."""
    votes = F.when(F.col("score").isNotNull(), F.col("pervote"))
    found = scored.groupBy("countryname", F.year("edate").alias("year")).agg(
        F.count("score").alias("n_programmes"), F.avg("score").alias("mean_score"),
        F.try_divide(F.sum(F.col("score") * votes), F.sum(votes)).alias("weighted_score")).where("n_programmes > 0")
    before = F.lag("weighted_score").over(Window.partitionBy("countryname").orderBy("year"))
    return found.withColumn("change", F.col("weighted_score") - before)


def by_vote_shift(scored: DataFrame) -> DataFrame:
    """Per country, how a party's change in votes goes with its change in score since its last programme with votes.

    Without any scores, as when the model predicts the same for all, every change in score counts as 0.
    """
    order = Window.partitionBy("party").orderBy("edate")
    shifts = scored.where("pervote is not null").select(
        "countryname", F.lag("edate").over(order).alias("before"),
        F.coalesce(F.round(F.col("score") - F.lag("score").over(order), 9), F.lit(0.0)).alias("score_shift"),
        F.round(F.col("pervote") - F.lag("pervote").over(order), 9).alias("vote_shift")).where("before is not null")
    return correlation_table(shifts, "vote_shift", "score_shift", ["countryname"]).select(
        "countryname", F.col("n").alias("n_shifts"), "r", "p_value", "slope", "intercept")


def score_by_progtype(spark: SparkSession, folder: str, release: str = "2024a") -> DataFrame:
    """Whether estimated programmes score differently from full texts."""
    return by_progtype(_scored(spark, folder, release, F.min("progtype").alias("progtype")))


def country_populism_trend(spark: SparkSession, folder: str, release: str = "2024a") -> DataFrame:
    """How populist each country's programmes are from one election year to the next."""
    return by_country_year(_scored(spark, folder, release, F.min("countryname").alias("countryname"), F.max("pervote").alias("pervote")))


def score_vote_shifts(spark: SparkSession, folder: str, release: str = "2024a") -> DataFrame:
    """Whether parties gain votes when their programmes become more populist."""
    return by_vote_shift(_scored(spark, folder, release, F.min("countryname").alias("countryname"), F.max("pervote").alias("pervote")))
