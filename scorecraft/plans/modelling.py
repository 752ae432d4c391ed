"""Jobs that split, standardise, fit, compare and explain the regression models.

All of them read the shared modelling table (``prepare``) and the models saved in the store, so
a model is tuned and fitted once per data and reused by every job that needs it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecraft.functions.expressions import sign_label
from scorecraft.models import boosting, forest, ridge, svr, tree
from scorecraft.models.store import Store, fingerprint
from scorecraft.models.tuning import run_parallel
from scorecraft.operators.scale import apply_scaler
from scorecraft.operators.split import assign_folds, grouped_split
from scorecraft.plans import scoring
from scorecraft.plans.cohort import LABEL, build_cohort
from scorecraft.plans.prepare import prepare, save_stats
from scorecraft.sources import tables

PREDICTION_OUT = ["party", "edate", "populism", "prediction"]
LEADERBOARD = ["gradient_boosting", "ridge", "svr_linear", "svr_polynomial", "svr_radial", "random_forest",
               "regression_tree"]


# ---------------------------------------------------------------- split and standardise
def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort rows with their label bin and training membership (written to the store)."""
    prepared = prepare(spark, folder)
    store = Store(spark)
    out = prepared.table.select("party", "edate", "row_id", F.col("raw_label").alias("populism"), "bin", "is_train")
    written = store.table("split_membership", prepared.key, lambda: out)
    return written.select("party", "edate", "populism", "bin", "is_train")


def standardize_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Features and label scaled with training means and SDs; the statistics are saved too."""
    prepared = prepare(spark, folder)
    save_stats(Store(spark), prepared)
    return prepared.table.select("party", "edate", "is_train", *prepared.features, LABEL)


def cv_fold_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows with their label bin (over training rows) and fold 1..10."""
    prepared = prepare(spark, folder)
    train = prepared.train.drop("bin", "fold", "features")
    folds = assign_folds(train, LABEL, ["party", "edate"], k=10, seed=2, tie_col="row_id")
    return folds.select("party", "edate", "bin", "fold")


def party_grouped_split(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort rows with training membership decided per party (about 70/30 of parties)."""
    cohort = build_cohort(tables.manifestos(spark, folder), tables.expert_ratings(spark, folder))
    return grouped_split(cohort, "party", LABEL, p=0.7, seed=7).select("party", "edate", "is_train")


# ---------------------------------------------------------------- boosting
def boosting_model(spark: SparkSession, folder: str) -> DataFrame:
    preds = scoring.test_predictions(spark, folder)
    return preds.select(*PREDICTION_OUT)


def boosting_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Relative influence of every feature: its share of all squared-error reduction, x 100."""
    prepared = prepare(spark, folder)
    model = boosting.fit(prepared, Store(spark))
    return spark.createDataFrame(list(zip(prepared.features, model.influence().tolist())), "variable_name string, rel_inf double")


def boosting_tuning_curve(spark: SparkSession, folder: str) -> DataFrame:
    return boosting.tuning_curve(spark, prepare(spark, folder), Store(spark))


# ---------------------------------------------------------------- forest
def random_forest_model(spark: SparkSession, folder: str) -> DataFrame:
    prepared = prepare(spark, folder)
    model = forest.fit(prepared, Store(spark))
    return forest.predict(prepared.test, model, prepared.features).select(*PREDICTION_OUT)


def forest_importance(spark: SparkSession, folder: str) -> DataFrame:
    prepared = prepare(spark, folder)
    return forest.importance(spark, prepared, forest.fit(prepared, Store(spark)))


# ---------------------------------------------------------------- ridge
def ridge_cv_curve(spark: SparkSession, folder: str) -> DataFrame:
    return ridge.cv_curve(spark, prepare(spark, folder), Store(spark))


def ridge_path_model(spark: SparkSession, folder: str) -> DataFrame:
    prepared = prepare(spark, folder)
    path = ridge.cv_path(prepared, Store(spark))
    return ridge.predict(prepared.test, prepared.features, path["intercept"], path["coef"]).select(*PREDICTION_OUT)


def ridge_top_coefficients(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    coefs = ridge.coefficients(spark, prepare(spark, folder), Store(spark))
    # 56 rows: the window runs over the feature list.
    w = Window.orderBy(F.desc("coef"), F.asc("variable_name"))
    return coefs.select(F.row_number().over(w).cast("int").alias("rank"), "variable_name", "coef").where(
        F.col("rank") <= k)


def ridge_fixed_lambda(spark: SparkSession, folder: str, lam: float = 0.1) -> DataFrame:
    """Ridge on the whole cohort standardised with its own statistics, no intercept."""
    cohort = build_cohort(tables.manifestos(spark, folder), tables.expert_ratings(spark, folder))
    coef = ridge.fixed_penalty(cohort, tables.FEATURES, LABEL, lam)
    return spark.createDataFrame(list(zip(tables.FEATURES, coef)), "variable_name string, coef double")


# ---------------------------------------------------------------- support-vector regression
def _svr_predictions(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    prepared = prepare(spark, folder)
    model = svr.fit_tuned(prepared, Store(spark), kind)
    return svr.predict(prepared.test, model, prepared.features).select(*PREDICTION_OUT)


def svr_linear_model(spark: SparkSession, folder: str) -> DataFrame:
    return _svr_predictions(spark, folder, "linear")


def svr_polynomial_model(spark: SparkSession, folder: str) -> DataFrame:
    return _svr_predictions(spark, folder, "poly")


def svr_radial_model(spark: SparkSession, folder: str) -> DataFrame:
    return _svr_predictions(spark, folder, "radial")


# ---------------------------------------------------------------- single tree
def regression_tree_model(spark: SparkSession, folder: str) -> DataFrame:
    prepared = prepare(spark, folder)
    fitted = tree.fit(prepared, Store(spark))
    return prepared.test.withColumn("prediction", tree.score_expr(fitted, prepared.features)).select(
        *PREDICTION_OUT)


def tree_size_cv(spark: SparkSession, folder: str) -> DataFrame:
    return tree.size_cv_frame(spark, prepare(spark, folder), Store(spark))


def pruned_tree_rules(spark: SparkSession, folder: str) -> DataFrame:
    prepared = prepare(spark, folder)
    pruned = tree.prune_to_size(tree.fit(prepared, Store(spark)), tree.PRUNED_LEAVES)
    return tree.rules(spark, prepared, pruned)


def pruned_tree_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows with their leaf of the tree pruned to five leaves, and the mean label of its training rows."""
    prepared = prepare(spark, folder)
    pruned = tree.prune_to_size(tree.fit(prepared, Store(spark)), tree.PRUNED_LEAVES)
    return prepared.test.select("party", "edate", "populism", tree.score_expr(pruned, prepared.features, "id").alias("leaf"),
                                tree.score_expr(pruned, prepared.features).alias("prediction"))


# ---------------------------------------------------------------- comparison
def _model_predictions(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Test predictions of the seven models, fitted side by side: many of their jobs are too small to fill a cluster."""
    prepare(spark, folder)  # once, before all of them ask for it
    models = {
        "gradient_boosting": boosting_model,
        "ridge": ridge_path_model,
        "svr_linear": svr_linear_model,
        "svr_polynomial": svr_polynomial_model,
        "svr_radial": svr_radial_model,
        "random_forest": random_forest_model,
        "regression_tree": regression_tree_model,
    }
    return dict(zip(models, run_parallel([partial(fit, spark, folder) for fit in models.values()], len(models))))


def _rmse_table(preds: dict[str, DataFrame]) -> DataFrame:
    parts = [df.select(F.lit(name).alias("model"), "populism", "prediction") for name, df in preds.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("populism") - F.col("prediction"), 2))).alias("rmse"))


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE of the seven models, in a fixed order."""
    table = _rmse_table(_model_predictions(spark, folder))
    order = spark.createDataFrame([(i + 1, m) for i, m in enumerate(LEADERBOARD)], "position int, model string")
    return order.join(table, "model", "left").select("position", "model", "rmse").orderBy("position")


def predict_test_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test rows with every saved model; RMSE and row count per model."""
    return _rmse_table(_model_predictions(spark, folder)).select("model", "n_test", "rmse")


def signed_feature_importance(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Top-k boosting influences with the category title and the sign of the ridge coefficient."""
    infl = boosting_influence(spark, folder)
    coefs = ridge.coefficients(spark, prepare(spark, folder), Store(spark))
    titles = (tables.category_codes(spark, folder).where((F.col("code") != "000") & F.col("variable_name").isNotNull())
              .groupBy("variable_name").agg(F.min("title").alias("title")))
    joined = infl.join(titles, "variable_name", "left").join(coefs, "variable_name", "left")
    rounded = F.bround(F.col("coef"), 2)
    # 56 rows: the window runs over the feature list.
    w = Window.orderBy(F.desc("rel_inf"), F.asc("variable_name"))
    ranked = joined.select(F.row_number().over(w).cast("int").alias("rank"), "variable_name", "title", "rel_inf",
                           rounded.alias("coef"), sign_label(rounded).alias("sign"))
    return ranked.where(F.col("rank") <= k)


# ---------------------------------------------------------------- scoring every programme
def score_release(spark: SparkSession, folder: str, release: str = "2024a", out: str | None = None) -> DataFrame:
    """Score every programme of a release with the saved boosted model, rescaled with the test
    predictions' bounds; written per release (a rerun replaces that release's partition)."""
    prepared = prepare(spark, folder)
    store = Store(spark)
    model = boosting.fit(prepared, store)
    lo, hi = scoring.prediction_bounds(scoring.test_predictions(spark, folder, store))
    rows = tables.manifestos(spark, folder).where(F.col("version") == release)
    rows = rows.dropna(how="any", subset=prepared.features)
    # One row per programme; which of a key's differing rows is used is immaterial for the score.
    rows = rows.groupBy("party", "edate").agg(F.min_by(F.struct(*prepared.features),
                                                       F.xxhash64(*prepared.features)).alias("_f"))
    rows = rows.select("party", "edate", *[F.col(f"_f.{c}").alias(c) for c in prepared.features])
    scaled = apply_scaler(rows, prepared.stats)
    scored = boosting.predict(scaled, model, prepared.features).select(
        "party", "edate", "prediction",
        (F.lit(10.0) * F.try_divide(F.col("prediction") - F.lit(lo), F.lit(hi - lo))).alias("score"),
        F.lit(release).alias("version"))
    target = out or store.path("tables", "programme_scores", fingerprint(prepared.key, "scores"))
    (scored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version")
     .parquet(target))
    return spark.read.parquet(target).where(F.col("version") == release).select("party", "edate", "prediction",
                                                                                "score")


def score_all_programmes(spark: SparkSession, folder: str) -> DataFrame:
    return score_release(spark, folder, "2024a")


# ---------------------------------------------------------------- report export
EXPORT_SCHEMA = T.StructType([T.StructField("party", T.LongType()), T.StructField("partyname", T.StringType()),
                              T.StructField("partyabbrev", T.StringType()),
                              T.StructField("populism_me", T.DoubleType())])


# Names keep their outer white space.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_party_scores(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write party scores with name and newest abbreviation as CSV with a header; return the
    rows read back from the file."""
    prepared = prepare(spark, folder)
    scores = scoring.score_parties(spark, folder)
    names = scoring.newest_names(prepared.table)
    report = scores.join(names, "party", "left").select("party", "partyname", "partyabbrev",
                                                        F.round("populism_me", 3).alias("populism_me"))
    target = out or Store(spark).path("reports", "party_scores", fingerprint(prepared.key, "csv"))
    report.write.mode("overwrite").options(**CSV_OPTIONS).csv(target)
    return spark.read.schema(EXPORT_SCHEMA).options(**CSV_OPTIONS).option("multiLine", True).csv(target)

