"""From boosted-tree predictions to a 0-10 score per party.

Test-row predictions are rescaled linearly so that the lowest test prediction is 0 and the
highest 10, then averaged per party (or per abbreviation, or per party name). The bounds are two
numbers from one aggregate; the rescaling is a projection, so nothing is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecraft.functions.expressions import rescale
from scorecraft.models import boosting
from scorecraft.models.store import Store, fingerprint
from scorecraft.operators.rows import strict_mean
from scorecraft.plans.prepare import prepare

PREDICTION_COLUMNS = ["row_id", "party", "edate", "partyname", "partyabbrev", "countryname", "populism",
                      "prediction"]


def test_predictions(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Boosted-tree predictions of the test rows, saved with row identity."""
    store = store or Store(spark)
    prepared = prepare(spark, folder)
    model = boosting.fit(prepared, store)
    return store.table("boosting_test_predictions", fingerprint(prepared.key, model.to_json()),
                       lambda: boosting.predict(prepared.test, model, prepared.features).select(*PREDICTION_COLUMNS))


def prediction_bounds(preds: DataFrame, col: str = "prediction") -> tuple[float | None, float | None]:
    row = preds.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return row["lo"], row["hi"]


def rescaled_predictions(preds: DataFrame, bounds: tuple[float | None, float | None] | None = None) -> DataFrame:
    """Add ``populism_me``: 10 * (p - min) / (max - min) over all test predictions."""
    lo, hi = bounds or prediction_bounds(preds)
    if lo is None or hi is None:
        return preds.withColumn("populism_me", F.lit(None).cast("double"))
    return preds.withColumn("populism_me", rescale(F.col("prediction"), float(lo), float(hi)))


def party_scores(rescaled: DataFrame, key: str = "party") -> DataFrame:
    """Strict mean of the rescaled predictions per key."""
    return rescaled.groupBy(key).agg(strict_mean("populism_me").alias("populism_me"))


def score_parties(spark: SparkSession, folder: str) -> DataFrame:
    """One row per party with test programmes: ``populism_me``, its mean 0-10 score."""
    return party_scores(rescaled_predictions(test_predictions(spark, folder)))


def top_parties(spark: SparkSession, folder: str, k: int = 20,
                abbrev_overrides: dict[str, str] | None = None) -> DataFrame:
    """The k abbreviations with the highest mean 0-10 score (ties by abbreviation).

    Parties sharing an abbreviation are merged, across countries too. ``abbrev_overrides`` maps a
    party name to the abbreviation to show for it.
    """
    scored = rescaled_predictions(test_predictions(spark, folder))
    if abbrev_overrides:
        expr = F.col("partyabbrev")
        for name, abbrev in abbrev_overrides.items():
            expr = F.when(F.col("partyname") == name, F.lit(abbrev)).otherwise(expr)
        scored = scored.withColumn("partyabbrev", expr)
    means = scored.groupBy("partyabbrev").agg(strict_mean("populism_me").alias("populism_score"))
    top = means.orderBy(F.desc_nulls_last("populism_score"), F.asc("partyabbrev")).limit(k)
    # The window runs over the k rows left after the limit.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc_nulls_last("populism_score"), F.asc("partyabbrev"))).cast("int"))
    return ranked.select("rank", "partyabbrev", "populism_score")


def newest_names(cohort: DataFrame) -> DataFrame:
    """Per party: partyname and partyabbrev of its newest cohort election (ties: smaller
    abbreviation, then smaller name)."""
    newest_first = F.struct(F.negative(F.datediff(F.col("edate"), F.lit("1970-01-01"))), F.col("partyabbrev"),
                            F.col("partyname"))
    picked = F.min_by(F.struct("partyname", "partyabbrev"), newest_first)
    return cohort.groupBy("party").agg(picked.alias("_n")).select(
        "party", F.col("_n.partyname").alias("partyname"), F.col("_n.partyabbrev").alias("partyabbrev"))
