"""Points and trend bands behind every validation figure of the party score.

A panel is an ideology group ("all", Left, Center or Right) with an external measure. Its points are those
whose correlation the validation jobs report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.functions.expressions import reverse_scale
from scorecraft.functions.stats import trend_band
from scorecraft.plans import scoring, validation
from scorecraft.plans.cohort import first_ratings
from scorecraft.plans.prepare import prepare
from scorecraft.sources import tables


def newest_labels(cohort: DataFrame, key: str) -> DataFrame:
    """The abbreviation of each entity's newest election, the smallest if there are several."""
    order = F.struct((-F.unix_date("edate")).alias("age"), "partyabbrev")
    return cohort.groupBy(F.col(key).cast("string").alias("entity")).agg(F.min_by("partyabbrev", order).alias("label"))


def score_points(spark: SparkSession, folder: str) -> DataFrame:
    """One labelled point for each panel and party with both a score and an external value."""
    rescaled = scoring.rescaled_predictions(scoring.test_predictions(spark, folder))
    scores = scoring.party_scores(rescaled).where("populism_me is not null")
    surveys, expert = tables.party_surveys(spark, folder), tables.expert_ratings(spark, folder)
    surveyed = scores.join(validation.survey_means(surveys).withColumnRenamed("cmp_id", "party"), "party") \
        .withColumn("eu_scepticism", reverse_scale(F.col("eu_position"), *validation.EU_SCALE))
    groups = validation.ideology_groups(surveys).select(F.col("cmp_id").alias("party"), "ideology")
    names = scoring.party_scores(rescaled, "partyname")
    medians = validation.party_index_median(tables.party_index(spark, folder)).withColumnRenamed("v2paenname", "partyname")

    def points(joined: DataFrame, ideology: Column, measures: list[str], key: str = "party") -> DataFrame:
        return joined.select(ideology.alias("ideology"), F.col(key).cast("string").alias("entity"), F.col("populism_me").alias("score"), *measures) \
            .unpivot(["ideology", "entity", "score"], measures, "measure", "value").where("value is not null and score is not null")

    everyone, own = F.lit("all"), F.col("ideology")
    labels = first_ratings(expert).select(F.col("cmp_id").alias("party"), "populism")
    ratings = validation.party_labels_all(expert).withColumnRenamed("cmp_id", "party")
    found = points(surveyed, everyone, ["antielite_salience", "eu_scepticism"]) \
        .unionByName(points(scores.join(labels, "party"), everyone, ["populism"])) \
        .unionByName(points(surveyed.join(groups, "party"), own, ["antielite_salience"])) \
        .unionByName(points(scores.join(groups, "party").join(ratings, "party"), own, tables.RATING_DIMENSIONS))
    indexed = points(names.join(medians.withColumnRenamed("median_popul", "party_index"), "partyname"), everyone, ["party_index"], "partyname")
    cohort = prepare(spark, folder).table
    columns = ["ideology", "measure", "entity", "label", "value", "score"]
    return found.join(newest_labels(cohort, "party"), "entity", "left").select(*columns) \
        .unionByName(indexed.join(newest_labels(cohort, "partyname"), "entity", "left").select(*columns))


def score_bands(spark: SparkSession, folder: str, points: int = 80) -> DataFrame:
    """Least-squares line of the score on each panel's external measure, with its 95% confidence band."""
    return trend_band(score_points(spark, folder), "score", "value", points=points, groups=["ideology", "measure"])
