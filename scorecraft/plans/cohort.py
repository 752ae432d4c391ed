"""The labelled cohort: which programmes the model learns from.

A programme enters the cohort when it belongs to the chosen release, its election falls in the
date window and its party carries an expert populism label. The label of a party is its first
expert rating entry (smallest ``entry``), so later, disagreeing entries are ignored. Programmes
missing an identifier, a feature or the label are dropped; repeated manifesto rows stay, as
they do in the source data.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorecraft.operators.rows import first_per_key, row_hash
from scorecraft.sources import tables

IDENTIFIERS = ["party", "partyabbrev", "countryname", "partyname", "edate"]
LABEL = "populism"


@dataclass(frozen=True)
class CohortSpec:
    """Release and election window of the cohort."""

    release: str = "2023a"
    start: dt.date = dt.date(2010, 1, 1)
    end: dt.date = dt.date(2023, 12, 31)


DEFAULT_SPEC = CohortSpec()


def first_ratings(expert: DataFrame, keep_null_id: bool = False) -> DataFrame:
    """First expert rating row per party id (smallest ``entry``), whole."""
    if not keep_null_id:
        expert = expert.where(F.col("cmp_id").isNotNull())
    return first_per_key(expert, ["cmp_id"], ["entry"])


def party_labels(expert: DataFrame) -> DataFrame:
    """``(cmp_id, populism)`` for parties whose first rating carries a label."""
    return first_ratings(expert).where(F.col(LABEL).isNotNull()).select("cmp_id", LABEL)


def in_window(df: DataFrame, start: dt.date, end: dt.date, col: str = "edate") -> DataFrame:
    """Rows whose date lies in [start, end], both ends included."""
    return df.where(F.col(col).between(F.lit(start), F.lit(end)))


def candidates(manifestos: DataFrame, expert: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Manifesto rows of the release and window whose party has any expert rating row."""
    rows = in_window(manifestos.where(F.col("version") == spec.release), spec.start, spec.end)
    rated = expert.where(F.col("cmp_id").isNotNull()).select(F.col("cmp_id").alias("party"))
    return rows.join(rated, "party", "left_semi")


def labelled(manifestos: DataFrame, expert: DataFrame, features: list[str],
             spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Candidates with their label attached and the label present (before the completeness filter)."""
    rows = in_window(manifestos.where(F.col("version") == spec.release), spec.start, spec.end)
    labels = party_labels(expert).withColumnRenamed("cmp_id", "party")
    return rows.join(labels, "party", "inner").select(*IDENTIFIERS, *features, LABEL)


def build_cohort(manifestos: DataFrame, expert: DataFrame, spec: CohortSpec = DEFAULT_SPEC,
                 features: list[str] | None = None) -> DataFrame:
    """The complete labelled cohort: identifiers, features in table order, label."""
    feats = features or tables.FEATURES
    return labelled(manifestos, expert, feats, spec).dropna(how="any")


def cohort_with_identity(cohort: DataFrame) -> DataFrame:
    """Add ``row_id``, a unique row key: a hash of the whole row and of its copy number among
    identical rows (identical rows are interchangeable, so which copy is which does not matter)."""
    hashed = cohort.withColumn("_row_hash", row_hash(cohort))
    copies = Window.partitionBy("_row_hash").orderBy("_row_hash")
    numbered = hashed.withColumn("_copy", F.row_number().over(copies))
    return numbered.withColumn("row_id", F.xxhash64("_row_hash", "_copy")).drop("_row_hash", "_copy")
