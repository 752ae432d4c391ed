"""Descriptive jobs over the cohort and its inputs: counts, rosters, moments, correlations.

Each job has a SQL statement of the same result beside it (``*_SQL``), written for the input
tables registered as views under their own names; the tests compare the two.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecraft.functions.expressions import feature_columns, rescale
from scorecraft.functions.stats import pair_moments
from scorecraft.models.store import Store, data_fingerprint, fingerprint
from scorecraft.operators.rows import global_rank
from scorecraft.plans.cohort import IDENTIFIERS, LABEL, build_cohort, candidates, first_ratings, labelled
from scorecraft.sources import tables

FEATURES = tables.FEATURES
_KEPT = IDENTIFIERS + FEATURES + [LABEL]
log = logging.getLogger(__name__)

# ---------------------------------------------------------------- SQL building blocks
LABELS_SQL = """
labels AS (
  SELECT cmp_id, populism FROM (
    SELECT cmp_id, populism, row_number() OVER (PARTITION BY cmp_id ORDER BY entry) AS rn
    FROM expert_ratings WHERE cmp_id IS NOT NULL) t
  WHERE rn = 1 AND populism IS NOT NULL)"""

_ID_FEATURES = ", ".join(["m." + c for c in IDENTIFIERS + FEATURES])
_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in IDENTIFIERS + FEATURES + [LABEL])
COHORT_SQL = f"""
{LABELS_SQL},
labelled AS (
  SELECT {_ID_FEATURES}, l.populism
  FROM manifestos m JOIN labels l ON m.party = l.cmp_id
  WHERE m.version = '2023a' AND m.edate BETWEEN DATE '2010-01-01' AND DATE '2023-12-31'),
cohort AS (SELECT * FROM labelled WHERE {_NOT_NULL})"""


def _load(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.manifestos(spark, folder), tables.expert_ratings(spark, folder)


def cohort(spark: SparkSession, folder: str) -> DataFrame:
    m, e = _load(spark, folder)
    return build_cohort(m, e)


# ---------------------------------------------------------------- cohort_profile
COHORT_PROFILE_SQL = f"""
WITH {COHORT_SQL.strip()},
cand AS (
  SELECT DISTINCT party, edate FROM manifestos
  WHERE version = '2023a' AND edate BETWEEN DATE '2010-01-01' AND DATE '2023-12-31'
    AND party IN (SELECT cmp_id FROM expert_ratings WHERE cmp_id IS NOT NULL))
SELECT (SELECT count(*) FROM cand) AS n_candidates,
       (SELECT min(edate) FROM cand) AS first_edate,
       (SELECT max(edate) FROM cand) AS last_edate,
       (SELECT count(*) FROM cohort) AS n_rows,
       (SELECT count(DISTINCT party) FROM cohort) AS n_parties,
       (SELECT count(DISTINCT countryname) FROM cohort) AS n_countries
"""


def cohort_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate programmes and date range before the label filter; cohort size after it."""
    m, e = _load(spark, folder)
    labels = first_ratings(e).where(F.col(LABEL).isNotNull()).select(F.col("cmp_id").alias("party"), LABEL)
    cand = candidates(m, e).select(*IDENTIFIERS, *FEATURES).join(labels, "party", "left")
    complete = F.lit(True)
    for c in _KEPT:
        complete = complete & F.col(c).isNotNull()
    # One aggregate over the candidates; cohort figures count only the complete, labelled rows.
    return cand.withColumn("_ok", complete).agg(
        F.countDistinct("party", "edate").alias("n_candidates"), F.min("edate").alias("first_edate"),
        F.max("edate").alias("last_edate"), F.count(F.when(F.col("_ok"), 1)).alias("n_rows"),
        F.countDistinct(F.when(F.col("_ok"), F.col("party"))).alias("n_parties"),
        F.countDistinct(F.when(F.col("_ok"), F.col("countryname"))).alias("n_countries"))


# ---------------------------------------------------------------- party_election_roster
PARTY_ELECTION_ROSTER_SQL = f"""
WITH {COHORT_SQL.strip()}
SELECT partyname, countryname, partyabbrev,
       string_agg(strftime(edate, '%Y-%m-%d'), ', ' ORDER BY edate DESC) AS dates,
       count(DISTINCT edate) AS n_elections
FROM cohort GROUP BY partyname, countryname, partyabbrev
"""


def party_election_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Election dates per (party name, country, abbreviation), newest first."""
    coh = cohort(spark, folder)
    return coh.groupBy("partyname", "countryname", "partyabbrev").agg(
        F.array_join(F.sort_array(F.collect_list(F.date_format("edate", "yyyy-MM-dd")), asc=False), ", ")
        .alias("dates"),
        F.countDistinct("edate").alias("n_elections"))


# ---------------------------------------------------------------- party_name_counts
PARTY_NAME_COUNTS_SQL = f"""
WITH {COHORT_SQL.strip()}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, partyname) AS INTEGER) AS rank, partyname,
       count(*) AS n
FROM cohort GROUP BY partyname
"""


def party_name_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort programmes per party name, most frequent first (ties by name)."""
    counts = cohort(spark, folder).groupBy("partyname").agg(F.count(F.lit(1)).alias("n"))
    ranked = global_rank(counts, [F.desc("n"), F.asc("partyname")],
                         [F.negative(F.col("n")), F.substring("partyname", 1, 2)])
    return ranked.select("rank", "partyname", "n")


# ---------------------------------------------------------------- complete_rows_only


def _null_or_nan(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in FEATURES + [LABEL] else f"({c} IS NULL)"


COMPLETE_ROWS_ONLY_SQL = f"""
WITH {LABELS_SQL.strip()},
labelled AS (
  SELECT {_ID_FEATURES}, l.populism
  FROM manifestos m JOIN labels l ON m.party = l.cmp_id
  WHERE m.version = '2023a' AND m.edate BETWEEN DATE '2010-01-01' AND DATE '2023-12-31')
""" + "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_null_or_nan(c)}) AS n_null FROM labelled" for c in _KEPT]
    + ["SELECT '_complete' AS column_name, count(*) FILTER (WHERE "
       + " OR ".join(_null_or_nan(c) for c in _KEPT) + ") AS n_null FROM labelled"])


def complete_rows_only(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each kept column's gaps would remove, and rows with any gap (``_complete``)."""
    m, e = _load(spark, folder)
    cand = labelled(m, e, FEATURES)
    aggs = [F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in _KEPT]
    aggs.append(F.count(F.when(F.greatest(*[F.col(c).isNull() for c in _KEPT]), 1)).alias("_complete"))
    wide = cand.agg(*aggs)
    return wide.unpivot([], [*_KEPT, "_complete"], "column_name", "n_null")


# ---------------------------------------------------------------- feature_moments
FEATURE_MOMENTS_SQL = f"WITH {COHORT_SQL.strip()}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS sd, "
    f"min({c}) AS min, max({c}) AS max FROM cohort" for c in FEATURES + [LABEL])


def feature_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample SD, minimum and maximum of every feature and the label (one aggregate)."""
    cols = FEATURES + [LABEL]
    coh = cohort(spark, folder)
    aggs = []
    for c in cols:
        aggs.append(F.struct(F.lit(c).alias("column_name"), F.count(c).alias("n"), F.avg(c).alias("mean"),
                             F.stddev_samp(c).alias("sd"), F.min(c).alias("min"), F.max(c).alias("max"))
                    .alias(c))
    wide = coh.agg(*aggs)
    return wide.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("s")).select("s.*")


# ---------------------------------------------------------------- feature_label_correlations
FEATURE_LABEL_CORRELATIONS_SQL = f"""
WITH {COHORT_SQL.strip()},
mom AS (
""" + "\nUNION ALL\n".join(
    f"  SELECT '{c}' AS variable_name, regr_sxx(populism, {c}) AS sxx, regr_syy(populism, {c}) AS syy, "
    f"regr_sxy(populism, {c}) AS sxy FROM cohort" for c in FEATURES) + """),
r AS (
  SELECT variable_name,
         CASE WHEN sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r FROM mom),
r2 AS (SELECT variable_name, r, r * r AS r_squared FROM r),
tot AS (SELECT sum(r_squared) AS s FROM r2)
SELECT CAST(row_number() OVER (ORDER BY 100 * r_squared / s DESC NULLS LAST, variable_name) AS INTEGER) AS rank,
       variable_name, r, r_squared, 100 * r_squared / s AS influence
FROM r2, tot
"""


def feature_label_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of each feature with the label; influence = 100 r^2 / sum r^2; ranked."""
    coh = cohort(spark, folder)
    aggs = []
    for c in FEATURES:
        mom = pair_moments(LABEL, c)
        aggs.append(F.struct(F.lit(c).alias("variable_name"), mom[3].alias("sxx"), mom[4].alias("syy"),
                             mom[5].alias("sxy")).alias(c))
    long = coh.agg(*aggs).select(F.explode(F.array(*[F.col(c) for c in FEATURES])).alias("s")).select("s.*")
    r = F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    long = long.select("variable_name", r.alias("r")).withColumn("r_squared", F.col("r") * F.col("r"))
    total = long.agg(F.sum("r_squared").alias("s"))
    # 56 rows: the total is one row, the window runs over the 56 features.
    withinf = long.join(total, how="left").withColumn("influence", F.lit(100.0) * F.try_divide(
        F.col("r_squared"), F.col("s")))
    w = Window.orderBy(F.desc_nulls_last("influence"), F.asc("variable_name"))
    return withinf.select(F.row_number().over(w).cast("int").alias("rank"), "variable_name", "r", "r_squared",
                          "influence")


# ---------------------------------------------------------------- feature_vectors
FEATURE_VECTORS_SQL = f"""
WITH {COHORT_SQL.strip()}
SELECT party, edate, [{", ".join(FEATURES)}] AS features, populism FROM cohort
"""


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each cohort row's 56 features, in table order, packed into one array."""
    coh = cohort(spark, folder)
    return coh.select("party", "edate", F.array(*[F.col(c) for c in FEATURES]).alias("features"), LABEL)


# ---------------------------------------------------------------- select_feature_columns
def select_feature_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The model's feature columns chosen by name from the manifesto table's schema."""
    m = spark.read.parquet(tables.table_path(folder, "manifestos"))
    kept = feature_columns(m)
    schema = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("column_name", T.StringType())])
    return spark.createDataFrame([(i + 1, c) for i, c in enumerate(kept)], schema)


# ---------------------------------------------------------------- party_election_keys
PARTY_ELECTION_KEYS_SQL = """
WITH k AS (
  SELECT DISTINCT party, edate FROM manifestos
  WHERE version = '2023a' AND edate BETWEEN DATE '2010-01-01' AND DATE '2023-12-31'
    AND party IN (SELECT cmp_id FROM expert_ratings WHERE cmp_id IS NOT NULL))
SELECT party, edate, CAST(row_number() OVER (PARTITION BY party ORDER BY edate DESC) AS INTEGER) AS election_rank
FROM k
"""


def party_election_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (party, election) keys of rated parties, numbered from the newest election."""
    m, e = _load(spark, folder)
    keys = candidates(m, e).select("party", "edate").distinct()
    w = Window.partitionBy("party").orderBy(F.desc("edate"))
    return keys.select("party", "edate", F.row_number().over(w).cast("int").alias("election_rank"))


# ---------------------------------------------------------------- elections_in_window
ELECTIONS_IN_WINDOW_SQL = """
SELECT version, countryname, count(*) AS n_rows, count(DISTINCT party) AS n_parties,
       min(edate) AS first_edate, max(edate) AS last_edate
FROM manifestos WHERE edate BETWEEN DATE '2010-01-01' AND DATE '2023-12-31'
GROUP BY version, countryname
"""


def elections_in_window(spark: SparkSession, folder: str, lo: str = "2010-01-01",
                        hi: str = "2023-12-31") -> DataFrame:
    """Manifesto rows with an election in [lo, hi], summarised per release and country."""
    m = tables.manifestos(spark, folder).where(F.col("edate").between(F.to_date(F.lit(lo)), F.to_date(F.lit(hi))))
    return m.groupBy("version", "countryname").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("party").alias("n_parties"),
        F.min("edate").alias("first_edate"), F.max("edate").alias("last_edate"))


# ---------------------------------------------------------------- latest_party_abbrev
LATEST_PARTY_ABBREV_SQL = """
WITH m AS (SELECT * FROM manifestos WHERE version = '2024a'),
named AS (
  SELECT party, edate, partyabbrev, partyname,
         row_number() OVER (PARTITION BY party ORDER BY edate DESC, partyabbrev, partyname) AS rn
  FROM m WHERE partyabbrev IS NOT NULL),
newest AS (SELECT party, max(edate) AS newest FROM m GROUP BY party)
SELECT n.party, coalesce(a.edate, n.newest) AS latest_edate, a.partyabbrev, a.partyname
FROM newest n LEFT JOIN (SELECT * FROM named WHERE rn = 1) a ON n.party = a.party
"""


def latest_abbreviations(m: DataFrame) -> DataFrame:
    """Per party: abbreviation and name of its newest election with an abbreviation."""
    newest_first = F.struct(F.negative(F.datediff(F.col("edate"), F.lit("1970-01-01"))), F.col("partyabbrev"),
                            F.col("partyname"))
    named = m.where(F.col("partyabbrev").isNotNull()).groupBy("party").agg(
        F.min_by(F.struct("edate", "partyabbrev", "partyname"), newest_first).alias("_a"))
    newest = m.groupBy("party").agg(F.max("edate").alias("_newest"))
    joined = newest.join(named, "party", "left")
    return joined.select("party", F.coalesce(F.col("_a.edate"), F.col("_newest")).alias("latest_edate"),
                         F.col("_a.partyabbrev").alias("partyabbrev"), F.col("_a.partyname").alias("partyname"))


def latest_party_abbrev(spark: SparkSession, folder: str, release: str = "2024a") -> DataFrame:
    m = tables.manifestos(spark, folder).where(F.col("version") == release)
    return latest_abbreviations(m)


# ---------------------------------------------------------------- first_label_per_party
FIRST_LABEL_PER_PARTY_SQL = """
SELECT entry, cmp_id, party, populism FROM (
  SELECT *, row_number() OVER (PARTITION BY cmp_id ORDER BY entry) AS rn FROM expert_ratings) t
WHERE rn = 1
"""


def first_label_per_party(spark: SparkSession, folder: str) -> DataFrame:
    """First rating row per party id (NULL id included as one group)."""
    e = tables.expert_ratings(spark, folder)
    return first_ratings(e, keep_null_id=True).select("entry", "cmp_id", "party", "populism")


# ---------------------------------------------------------------- ratings_long
RATINGS_LONG_SQL = """
WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cmp_id ORDER BY entry) AS rn
    FROM expert_ratings WHERE cmp_id IS NOT NULL) t WHERE rn = 1)
""" + "\nUNION ALL\n".join(
    f"SELECT cmp_id, '{d}' AS dimension, {d} AS value FROM f" for d in tables.RATING_DIMENSIONS)


def ratings_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per party and rating dimension; missing ratings stay as NULL rows."""
    first = first_ratings(tables.expert_ratings(spark, folder)).select("cmp_id", *tables.RATING_DIMENSIONS)
    return first.unpivot(["cmp_id"], tables.RATING_DIMENSIONS, "dimension", "value")


# ---------------------------------------------------------------- rescale_to_ten
RESCALE_TO_TEN_SQL = """
WITH b AS (SELECT min(populism) AS lo, max(populism) AS hi FROM expert_ratings)
SELECT entry, populism,
       CASE WHEN hi > lo THEN 10 * (populism - lo) / (hi - lo) END AS scaled
FROM expert_ratings, b
"""


def rescale_to_ten(spark: SparkSession, folder: str, column: str = "populism") -> DataFrame:
    """``10 * (x - min) / (max - min)`` over the whole table; NULL for an empty range."""
    e = tables.expert_ratings(spark, folder)
    row = e.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None or hi is None or hi == lo:
        scaled = F.lit(None).cast("double")
    else:
        scaled = rescale(F.col(column), float(lo), float(hi))
    return e.select("entry", F.col(column).alias("populism"), scaled.alias("scaled"))


# ---------------------------------------------------------------- ingest_expert_ratings
INGEST_EXPERT_RATINGS_SQL = """
SELECT cmp_id, entry, party, country, populism, manichean, peoplecentrism, generalwill, indivisble,
       antielitism, populism_sd
FROM (SELECT *, row_number() OVER (PARTITION BY cmp_id ORDER BY entry) AS rn
      FROM expert_ratings WHERE cmp_id IS NOT NULL) t
WHERE rn = 1
"""

LABEL_TABLE_COLUMNS = ["cmp_id", "entry", "party", "country", *tables.RATING_DIMENSIONS, "populism_sd"]


def label_table(expert: DataFrame) -> DataFrame:
    """First rating per non-NULL party id, without the bookkeeping columns."""
    return first_ratings(expert).select(*LABEL_TABLE_COLUMNS)


def ingest_expert_ratings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the label table and report how many repeat entries were discarded.

    The table goes to ``out`` (default: the store's ``labels`` folder); the number of discarded
    entries is written beside it as ``_discarded`` and logged.
    """
    e = tables.expert_ratings(spark, folder)
    labels = label_table(e)
    store = Store(spark)
    target = out or store.path("tables", "labels", fingerprint(data_fingerprint(e)))
    labels.write.mode("overwrite").parquet(target)
    written = spark.read.parquet(target)
    discarded = e.where(F.col("cmp_id").isNotNull()).count() - written.count()
    spark.createDataFrame([(int(discarded),)], "discarded_entries bigint").coalesce(1).write.mode(
        "overwrite").json(target + "_discarded")
    log.info("label table written to %s: %d repeat entries discarded", target, discarded)
    return written


# ---------------------------------------------------------------- unmatched_expert_ids
UNMATCHED_EXPERT_IDS_SQL = """
WITH ids AS (SELECT cmp_id, count(*) AS n_entries, arg_min(party, entry) AS party, arg_min(country, entry) AS country
             FROM expert_ratings WHERE cmp_id IS NOT NULL GROUP BY cmp_id)
SELECT * FROM ids WHERE cmp_id NOT IN (SELECT party FROM manifestos WHERE party IS NOT NULL)
"""


def unmatched_expert_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Rated party ids with no manifesto row in any release."""
    e = tables.expert_ratings(spark, folder).where(F.col("cmp_id").isNotNull())
    ids = e.groupBy("cmp_id").agg(F.count(F.lit(1)).alias("n_entries"),
                                  F.min_by(F.struct("party", "country"), F.col("entry")).alias("_f"))
    parties = tables.manifestos(spark, folder).select(F.col("party").alias("cmp_id"))
    return ids.join(parties, "cmp_id", "left_anti").select("cmp_id", "n_entries", F.col("_f.party").alias("party"),
                                                            F.col("_f.country").alias("country"))


# ---------------------------------------------------------------- survey_coverage
SURVEY_COVERAGE_SQL = """
WITH s AS (SELECT DISTINCT * FROM party_surveys),
p AS (SELECT DISTINCT party FROM manifestos)
SELECT year, count(DISTINCT cmp_id) AS n_parties,
       count(*) FILTER (WHERE cmp_id IS NULL) AS n_null_id,
       count(DISTINCT cmp_id) FILTER (WHERE cmp_id IN (SELECT party FROM p)) AS n_in_manifestos,
       count(antielite_salience) AS n_antielite, count(lrgen) AS n_lrgen, count(eu_position) AS n_eu
FROM s GROUP BY year
"""


def survey_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per survey year: parties surveyed, rows without id, ids known to the manifesto data, and
    how many values each measure has (exact repeated rows once)."""
    s = tables.party_surveys(spark, folder).distinct()
    known = tables.manifestos(spark, folder).select(F.col("party").alias("cmp_id")).distinct().withColumn(
        "_known", F.lit(True))
    s = s.join(known, "cmp_id", "left")
    return s.groupBy("year").agg(
        F.countDistinct("cmp_id").alias("n_parties"),
        F.count(F.when(F.col("cmp_id").isNull(), 1)).alias("n_null_id"),
        F.countDistinct(F.when(F.col("_known"), F.col("cmp_id"))).alias("n_in_manifestos"),
        F.count("antielite_salience").alias("n_antielite"), F.count("lrgen").alias("n_lrgen"),
        F.count("eu_position").alias("n_eu"))



# ---------------------------------------------------------------- expert_rating_disagreement
EXPERT_RATING_DISAGREEMENT_SQL = "WITH l AS (" + "\nUNION ALL\n".join(
    f"SELECT cmp_id, entry, '{d}' AS dimension, CASE WHEN NOT isnan({d}) THEN {d} END AS value FROM expert_ratings"
    for d in tables.RATING_DIMENSIONS) + """)
SELECT cmp_id, dimension, count(*) AS n_entries, count(value) AS n_ratings, first(value ORDER BY entry) AS first_value,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, max(value) - min(value) AS spread,
       round(first(value ORDER BY entry) - avg(value), 6) AS shift
FROM l WHERE cmp_id IS NOT NULL GROUP BY cmp_id, dimension HAVING count(*) > 1
"""


def expert_rating_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """How far the first rating of a party lies from the mean of its repeated ones, per dimension."""
    e = tables.expert_ratings(spark, folder).where(F.col("cmp_id").isNotNull())
    ratings = e.select("cmp_id", "entry", *tables.RATING_DIMENSIONS).unpivot(
        ["cmp_id", "entry"], tables.RATING_DIMENSIONS, "dimension", "value")
    found = ratings.groupBy("cmp_id", "dimension").agg(
        F.count(F.lit(1)).alias("n_entries"), F.count("value").alias("n_ratings"),
        F.min_by("value", "entry").alias("first_value"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.avg("value").alias("mean_value")).where("n_entries > 1")
    return found.withColumn("spread", F.col("max_value") - F.col("min_value")).withColumn(
        "shift", F.round(F.col("first_value") - F.col("mean_value"), 6))
