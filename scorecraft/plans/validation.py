"""Validation of the score (and of the label) against independent ratings.

Each check joins per-party values, keeps complete pairs and computes a Pearson correlation test
and a least-squares line, overall or per panel (ideology group, rating dimension, country).
Survey measures are first averaged per party over the chosen survey years, so every join is
one row per party on each side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.functions.expressions import IDEOLOGY_LEVELS, ideology_code, ideology_label, reverse_scale
from scorecraft.functions.stats import correlation_table, pair_moments, trend_band
from scorecraft.models.store import Store, data_fingerprint, fingerprint
from scorecraft.operators.rows import skip_null_mean, strict_median
from scorecraft.plans import scoring
from scorecraft.plans.cohort import first_ratings
from scorecraft.plans.prepare import prepare
from scorecraft.sources import tables

SURVEY_YEARS = (2010, 2014, 2019)
SURVEY_MEASURES = ["antielite_salience", "people_vs_elite", "lrgen", "eu_position"]
EU_SCALE = (1.0, 7.0)

STATS_COLUMNS = ["n", "r", "p_value", "slope", "intercept"]


def survey_means(surveys: DataFrame, years: Sequence[int] = SURVEY_YEARS) -> DataFrame:
    """Per non-NULL cmp_id: mean of each survey measure over the given years (NULLs skipped;
    repeated rows each count) and the number of rows."""
    rows = surveys.where(F.col("year").isin(list(years)) & F.col("cmp_id").isNotNull())
    return rows.groupBy("cmp_id").agg(*[skip_null_mean(m).alias(m) for m in SURVEY_MEASURES],
                                      F.count(F.lit(1)).alias("n_rows"))


def ideology_groups(surveys: DataFrame, years: Sequence[int] = SURVEY_YEARS) -> DataFrame:
    """Per party: mean left-right position and its group (-1 Left, 0 Center, 1 Right); parties
    without a mean are left out."""
    means = survey_means(surveys, years).where(F.col("lrgen").isNotNull())
    code = ideology_code(F.col("lrgen"))
    return means.select("cmp_id", F.col("lrgen").alias("lrgen_mean"), code.cast("int").alias("code"),
                        ideology_label(code).alias("ideology"))


def party_index_median(index: DataFrame) -> DataFrame:
    """Per English party name (exact text): strict median of the populism index, row count."""
    return index.groupBy("v2paenname").agg(strict_median("v2xpa_popul").alias("median_popul"),
                                           F.count(F.lit(1)).alias("n_years"))


def party_labels_all(expert: DataFrame) -> DataFrame:
    """First rating row per non-NULL cmp_id, all six dimensions."""
    return first_ratings(expert).select("cmp_id", *tables.RATING_DIMENSIONS)


def _scores(spark: SparkSession, folder: str, key: str = "party") -> DataFrame:
    rescaled = scoring.rescaled_predictions(scoring.test_predictions(spark, folder))
    return scoring.party_scores(rescaled, key)


def _surveyed_scores(spark: SparkSession, folder: str) -> DataFrame:
    scores = _scores(spark, folder)
    means = survey_means(tables.party_surveys(spark, folder)).withColumnRenamed("cmp_id", "party")
    return scores.join(means, "party", "left")


def against_surveys(spark: SparkSession, folder: str) -> DataFrame:
    """Score against mean anti-elite salience; also writes the labelled points table."""
    joined = _surveyed_scores(spark, folder)
    write_points(spark, folder, joined)
    return correlation_table(joined, "antielite_salience", "populism_me").select(*STATS_COLUMNS)


def write_points(spark: SparkSession, folder: str, joined: DataFrame) -> DataFrame:
    """Labelled points (party, newest abbreviation, score, survey value), saved to the store."""
    prepared = prepare(spark, folder)
    names = scoring.newest_names(prepared.table)
    points = joined.join(names, "party", "left").select(
        "party", "partyabbrev", F.col("populism_me").alias("score"),
        F.col("antielite_salience").alias("survey_value"))
    store = Store(spark)
    return store.table("survey_points", fingerprint(prepared.key, data_fingerprint(tables.party_surveys(spark, folder))), lambda: points)


def _display_order() -> Column:
    return F.array_position(F.array(*[F.lit(label) for _, label in IDEOLOGY_LEVELS]), F.col("ideology"))


def by_ideology(spark: SparkSession, folder: str) -> DataFrame:
    """Score against anti-elite salience within Left, Center and Right."""
    joined = _surveyed_scores(spark, folder)
    groups = ideology_groups(tables.party_surveys(spark, folder)).withColumnRenamed("cmp_id", "party")
    grouped = joined.join(groups.select("party", "ideology"), "party", "inner")
    return correlation_table(grouped, "antielite_salience", "populism_me", ["ideology"]).select(
        "ideology", *STATS_COLUMNS).orderBy(_display_order())


def dimension_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Score against each of six expert rating dimensions within each ideology group."""
    scores = _scores(spark, folder)
    groups = ideology_groups(tables.party_surveys(spark, folder)).withColumnRenamed("cmp_id", "party")
    ratings = party_labels_all(tables.expert_ratings(spark, folder)).withColumnRenamed("cmp_id", "party")
    joined = scores.join(groups.select("party", "ideology"), "party", "inner").join(ratings, "party", "left")
    long = joined.unpivot(["party", "ideology", "populism_me"], tables.RATING_DIMENSIONS, "dimension", "value")
    return correlation_table(long, "value", "populism_me", ["ideology", "dimension"]).select(
        "ideology", "dimension", *STATS_COLUMNS)


def eu_scepticism(spark: SparkSession, folder: str) -> DataFrame:
    """Score against EU scepticism, 8 minus the mean EU position."""
    joined = _surveyed_scores(spark, folder).withColumn(
        "scepticism", reverse_scale(F.col("eu_position"), *EU_SCALE))
    return correlation_table(joined, "scepticism", "populism_me").select(*STATS_COLUMNS)


def against_party_index(spark: SparkSession, folder: str) -> DataFrame:
    """Score per party name against the strict median external index matched by exact name."""
    scores = _scores(spark, folder, key="partyname")
    medians = party_index_median(tables.party_index(spark, folder)).where(F.col("median_popul").isNotNull())
    joined = scores.join(medians, scores["partyname"] == medians["v2paenname"], "inner")
    return correlation_table(joined, "median_popul", "populism_me").select(*STATS_COLUMNS)


def against_label(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation test of the party score against the party's own expert label."""
    scores = _scores(spark, folder)
    labels = first_ratings(tables.expert_ratings(spark, folder)).select(
        F.col("cmp_id").alias("party"), F.col("populism").alias("label"))
    joined = scores.join(labels, "party", "left")
    return correlation_table(joined, "label", "populism_me", min_n=4, with_interval=True).select(
        "n", "r", "t", "p_value", "ci_low", "ci_high")


def label_survey_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Per party: expert label (first rating) and mean survey anti-elite salience."""
    labels = first_ratings(tables.expert_ratings(spark, folder)).select("cmp_id", F.col("populism").alias("label"))
    means = survey_means(tables.party_surveys(spark, folder)).select("cmp_id", "antielite_salience")
    return labels.join(means, "cmp_id", "inner")


def label_survey_correlation(spark: SparkSession, folder: str) -> DataFrame:
    pairs = label_survey_pairs(spark, folder)
    return correlation_table(pairs, "antielite_salience", "label", with_interval=True).select(
        "n", "r", "t", "p_value", "ci_low", "ci_high")


def label_survey_by_group(spark: SparkSession, folder: str) -> DataFrame:
    pairs = label_survey_pairs(spark, folder)
    groups = ideology_groups(tables.party_surveys(spark, folder)).select("cmp_id", "ideology")
    grouped = pairs.join(groups, "cmp_id", "inner")
    return correlation_table(grouped, "antielite_salience", "label", ["ideology"]).where(F.col("n") >= 1).select(
        "ideology", "n", "r", "p_value", "slope", "intercept")


def label_survey_band(spark: SparkSession, folder: str, points: int = 80) -> DataFrame:
    return trend_band(label_survey_pairs(spark, folder), "antielite_salience", "label", points=points)


def country_trend_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per survey country: least-squares line of salience on the label, and Pearson r."""
    surveys = tables.party_surveys(spark, folder)
    country = (surveys.where(F.col("year").isin(list(SURVEY_YEARS)) & F.col("cmp_id").isNotNull())
               .groupBy("cmp_id").agg(F.min("country").alias("country")))
    pairs = label_survey_pairs(spark, folder).join(country, "cmp_id", "inner")
    agg = pairs.groupBy("country").agg(*pair_moments("antielite_salience", "label"))
    n = F.col("n")
    line_ok = (n >= 2) & (F.col("_sxx") > 0)
    r_ok = (n >= 3) & (F.col("_sxx") > 0) & (F.col("_syy") > 0)
    slope = F.col("_sxy") / F.col("_sxx")
    return agg.where(n >= 1).select(
        "country", "n",
        F.when(line_ok, slope).alias("slope"),
        F.when(line_ok, F.col("_mean_y") - slope * F.col("_mean_x")).alias("intercept"),
        F.when(r_ok, F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy"))).alias("r"),
    )


# ---------------------------------------------------------------- per-party reference tables
SURVEY_YEAR_MEANS_SQL = """
SELECT cmp_id, avg(antielite_salience) AS antielite_salience, avg(people_vs_elite) AS people_vs_elite,
       avg(lrgen) AS lrgen, avg(eu_position) AS eu_position, count(*) AS n_rows
FROM party_surveys WHERE year IN (2010, 2014, 2019) AND cmp_id IS NOT NULL GROUP BY cmp_id
"""


def survey_year_means(spark: SparkSession, folder: str) -> DataFrame:
    """Each party's survey measures averaged over the survey years 2010, 2014 and 2019."""
    return survey_means(tables.party_surveys(spark, folder))


IDEOLOGY_GROUPS_SQL = """
WITH m AS (SELECT cmp_id, avg(lrgen) AS lrgen_mean FROM party_surveys
           WHERE year IN (2010, 2014, 2019) AND cmp_id IS NOT NULL GROUP BY cmp_id)
SELECT cmp_id, lrgen_mean,
       CAST(CASE WHEN lrgen_mean <= 4 THEN -1 WHEN lrgen_mean >= 6 THEN 1 ELSE 0 END AS INTEGER) AS code,
       CASE WHEN lrgen_mean <= 4 THEN 'Left' WHEN lrgen_mean >= 6 THEN 'Right' ELSE 'Center' END AS ideology
FROM m WHERE lrgen_mean IS NOT NULL
"""


def ideology_table(spark: SparkSession, folder: str) -> DataFrame:
    """Left / Center / Right per party from its mean left-right survey position."""
    return ideology_groups(tables.party_surveys(spark, folder))


PARTY_INDEX_MEDIAN_SQL = """
SELECT v2paenname, CASE WHEN count(v2xpa_popul) = count(*) THEN median(v2xpa_popul) END AS median_popul,
       count(*) AS n_years
FROM party_index GROUP BY v2paenname
"""


def party_index_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Strict median of the external populism index per English party name."""
    return party_index_median(tables.party_index(spark, folder))


NAME_MATCHED_INDEX_SQL = """
WITH n AS (SELECT DISTINCT partyname FROM manifestos WHERE version = '2024a'),
med AS (SELECT v2paenname, CASE WHEN count(v2xpa_popul) = count(*) THEN median(v2xpa_popul) END AS median_popul
        FROM party_index GROUP BY v2paenname)
SELECT n.partyname, med.v2paenname IS NOT NULL AS matched, med.median_popul
FROM n LEFT JOIN med ON n.partyname = med.v2paenname
"""


def name_matched_index(spark: SparkSession, folder: str, release: str = "2024a") -> DataFrame:
    """Party names of a release with the external index matched by exact name."""
    names = tables.manifestos(spark, folder).where(F.col("version") == release).select("partyname").distinct()
    medians = party_index_median(tables.party_index(spark, folder)).select(
        F.col("v2paenname").alias("partyname"), "median_popul", F.lit(True).alias("_m"))
    joined = names.join(medians, "partyname", "left")
    return joined.select("partyname", F.coalesce(F.col("_m"), F.lit(False)).alias("matched"), "median_popul")


COUNTRY_TREND_LINES_SQL = """
WITH lab AS (SELECT cmp_id, populism AS label FROM (
               SELECT *, row_number() OVER (PARTITION BY cmp_id ORDER BY entry) AS rn
               FROM expert_ratings WHERE cmp_id IS NOT NULL) t WHERE rn = 1),
sv AS (SELECT cmp_id, avg(antielite_salience) AS s, min(country) AS country FROM party_surveys
       WHERE year IN (2010, 2014, 2019) AND cmp_id IS NOT NULL GROUP BY cmp_id),
p AS (SELECT sv.country, lab.label, sv.s FROM lab JOIN sv ON lab.cmp_id = sv.cmp_id),
g AS (SELECT country, regr_count(s, label) AS n, regr_sxx(s, label) AS sxx, regr_syy(s, label) AS syy,
             regr_sxy(s, label) AS sxy, regr_avgx(s, label) AS mx, regr_avgy(s, label) AS my FROM p GROUP BY country)
SELECT country, n,
       CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN n >= 2 AND sxx > 0 THEN my - sxy / sxx * mx END AS intercept,
       CASE WHEN n >= 3 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r
FROM g WHERE n >= 1
"""
