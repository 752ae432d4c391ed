"""Quality rules: repetition and length limits, then how far a text's make-up is from its language's.

A document's histograms of character classes and of common words are compared with those of each
language by Jensen-Shannon distance, and the nearest language counts. Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm import texts
from scorecraft.session import shared_dir

#: Frequent words of the languages to compare with.
COMMON_WORDS = {
    "en": "the of and to in that is it for on",
    "de": "der die und den das von zu mit ist auf",
    "fr": "de la le et les des un une que est",
    "es": "de la que el en y los del se por",
}
SYMBOLS = "#*$%&|<>"
COMMON = sorted({word for words in COMMON_WORDS.values() for word in words.split()})
#: Characters by class; all others form one more.
CLASSES = ["abcdefghijklmnopqrstuvwxyz", texts.SPACES, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:!?'\"()-", SYMBOLS]


def measure(docs: DataFrame) -> DataFrame:
    """Counts of each text: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, classes, commons."""
    text, words = F.col("text"), F.col("words")
    lines = F.filter(F.split("text", "\n"), lambda x: F.translate(x, texts.SPACES, "") != "")
    split = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")) \
        .withColumn("lines", lines).withColumn("n", F.size("words")) \
        .withColumn("prints", F.transform(words, lambda x: F.xxhash64(x))) \
        .withColumn("low", F.pow(F.lit(2.0), F.ceil(F.log2(F.col("n") + 1))).cast("long") - 1)
    # each window's fingerprint with its place in the low bits: equal windows are neighbours once sorted
    place = F.when(F.col("n") >= 3, F.sequence(F.lit(0), F.col("n") - 3)).otherwise(F.array().cast("array<int>"))
    window = lambda i: F.xxhash64(F.get("prints", i), F.get("prints", i + 1), F.get("prints", i + 2))
    keyed = split.withColumn("keys", F.sort_array(F.transform(
        place, lambda i: window(i).bitwiseAND(F.bitwise_not("low")).bitwiseOR(i.cast("long")))))
    same = lambda x, j: F.coalesce(x.bitwiseXOR(F.get("keys", j)).bitwiseAND(F.bitwise_not("low")) == 0, F.lit(False))
    repeated = keyed.withColumn("repeats", F.sort_array(F.transform(
        F.filter("keys", lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x.bitwiseAND(F.col("low")))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last"))
    covered = F.aggregate("repeats", start, lambda a, p: F.struct(
        (a["n"] + F.least(F.lit(3).cast("long"), p - a["last"])).alias("n"), p.alias("last")))["n"]
    common = F.concat(F.lit(" "), F.array_join(F.filter(words, lambda x: x.isin(COMMON)), "  "), F.lit(" "))
    for i, characters in enumerate(CLASSES):  # each class is taken out of what the ones before it left
        repeated = repeated.withColumn(f"rest{i + 1}", F.translate(F.col(f"rest{i}") if i else text, characters, ""))
    size = [F.length(text), *(F.length(f"rest{i + 1}") for i in range(len(CLASSES)))]
    classes = [*(x - y for x, y in zip(size, size[1:])), size[-1]]
    counts = repeated.select(
        "doc_id", "lang", F.col("n").cast("long").alias("n_words"),
        (size[0] - classes[1]).cast("long").alias("word_chars"),
        classes[5].cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"), F.array(*classes).alias("classes"), common.alias("common"))
    return counts.withColumn("commons", F.array(*(
        ((F.length("common") - F.length(F.replace("common", F.lit(f" {w} "), F.lit("")))) / (len(w) + 2)).cast("long") for w in COMMON))).drop("common")


def _shares(counts):
    """Counts as shares of their sum; null where all are 0."""
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x)
    return F.when(total > 0, F.transform(counts, lambda x: x / total))


def _distance(shares, reference):
    """Jensen-Shannon distance (0 to 1) of a histogram's shares from reference shares."""
    part = lambda x, middle: F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)
    terms = F.zip_with(shares, reference, lambda p, q: part(p, (p + q) / 2) + part(q, (p + q) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def judge(docs: DataFrame, least_words: int = 50, most_repeated: int = 50, class_limit: float = 0.25,
          common_fence: float = 3.0, common_words: int = 30) -> DataFrame:
    """Judge each document: the counts of ``measure``, base_failed, distances and ``kept``.

    The base rule fails a text of fewer than ``least_words`` words, or with over ``most_repeated`` percent
    of them in three-word windows found twice. Others are kept if a language's character classes are
    within ``class_limit`` and, where the text has ``common_words`` words of the common lists, its common
    words are no further from the nearest language's than its own texts': ``common_fence`` times the middle
    half's width beyond their upper quartile. References are the sums over all documents of each language, however few;
    where there is none the distance is null and the text isn't judged by it. A null text has no words and
    fails; repeated rows are judged alike; an empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    found = measure(docs).checkpoint()  # a small row for each text, read twice below
    added = lambda column, n: F.array(*(F.sum(F.get(column, F.lit(i))) for i in range(n)))
    n_commons = F.aggregate("commons", F.lit(0).cast("long"), lambda a, x: a + x)
    found = found.withColumn("n_commons", n_commons).withColumn("common_shares", _shares(F.col("commons")))
    sums = found.filter(F.col("lang").isNotNull()).groupBy("lang") \
        .agg(_shares(added("classes", len(CLASSES) + 1)).alias("by_classes"), _shares(added("commons", len(COMMON))).alias("by_commons"))
    quartiles = found.filter(F.col("n_commons") >= common_words).join(F.broadcast(sums), "lang") \
        .groupBy("lang").agg(F.percentile_approx(_distance(F.col("common_shares"), F.col("by_commons")), [0.25, 0.75]).alias("q"))
    limit = F.get("q", F.lit(1)) + common_fence * (F.get("q", F.lit(1)) - F.get("q", F.lit(0)))
    references = sums.join(quartiles, "lang", "left").agg(
        F.collect_list("by_classes").alias("by_classes"),
        F.collect_list(F.when(F.col("q").isNotNull(), F.struct(F.col("by_commons").alias("shares"), limit.alias("limit")))).alias("by_commons"))
    nearest = F.array_min(F.transform("by_classes", lambda reference: _distance(F.col("class_shares"), reference)))
    common = F.array_min(F.transform("by_commons", lambda x: F.struct(
        _distance(F.col("common_shares"), x["shares"]).alias("distance"), x["limit"].alias("limit"))))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    within = lambda distance, limit: F.coalesce(F.col(distance) <= limit, F.lit(True))
    return found.crossJoin(F.broadcast(references)) \
        .withColumn("class_shares", _shares(F.col("classes"))) \
        .withColumn("base_failed", failed).withColumn("class_distance", nearest) \
        .withColumn("common", common).withColumn("common_distance", F.col("common.distance")) \
        .withColumn("kept", ~failed & within("class_distance", class_limit)
                    & ((F.col("n_commons") < common_words) | within("common_distance", F.col("common.limit")))) \
        .drop("classes", "commons", "class_shares", "common_shares", "by_classes", "by_commons", "common", "lang")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality counts of every document and whether it passes the rules."""
    return judge(texts.documents(spark, folder))
