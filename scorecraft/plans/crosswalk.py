"""Links between the external populism index's party ids and manifesto party ids, by country and name."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.models.store import Store
from scorecraft.sources import tables


def cleaned_name(name: Column) -> Column:
    """Lower case, single spaces, without outer spaces and without a closing remark in brackets."""
    plain = F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))
    return F.trim(F.regexp_replace(plain, r"\([^(]*\)$", ""))


_SQL_NAME = r"trim(regexp_replace(trim(regexp_replace(lower({}), '\s+', ' ', 'g')), '\([^(]*\)$', ''))"

LINK_PARTY_INDEX_SQL = f"""
WITH i AS (SELECT DISTINCT v2paid, country_name AS country, {_SQL_NAME.format('v2paenname')} AS name FROM party_index),
m AS (SELECT DISTINCT party, countryname AS country, {_SQL_NAME.format('partyname')} AS name FROM manifestos),
c AS (SELECT v2paid, count(DISTINCT party) AS n, min(party) AS party
      FROM i LEFT JOIN m ON i.country = m.country AND i.name = m.name AND i.name <> '' GROUP BY v2paid)
SELECT v2paid, CASE WHEN n = 1 THEN party END AS party, n AS n_candidates,
       CASE n WHEN 0 THEN 'unmatched' WHEN 1 THEN 'linked' ELSE 'ambiguous' END AS status
FROM c
"""


def link_party_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """For each index party the one manifesto party of its country and name, if there is just one.

    The crosswalk is written as a table, to ``out`` or a new folder of the store, and read back.
    """
    index = tables.party_index(spark, folder).select(
        "v2paid", F.col("country_name").alias("country"), cleaned_name(F.col("v2paenname")).alias("name")).distinct()
    parties = tables.manifestos(spark, folder).select(
        "party", F.col("countryname").alias("country"), cleaned_name(F.col("partyname")).alias("name")).where("name <> ''").distinct()
    # Distinct pairs first: a party has few names, so counting them moves few rows.
    pairs = index.join(parties, ["country", "name"], "left").select("v2paid", "party").distinct()
    found = pairs.groupBy("v2paid").agg(F.count("party").alias("n_candidates"), F.min("party").alias("_party"))
    one = F.col("n_candidates") == 1
    status = F.when(one, "linked").when(F.col("n_candidates") == 0, "unmatched").otherwise("ambiguous")
    target = out or Store(spark).path("tables", "party_links", uuid.uuid4().hex)
    found.select("v2paid", F.when(one, F.col("_party")).alias("party"), "n_candidates", status.alias("status")).write.parquet(target)
    return spark.read.parquet(target)
