"""The category vocabulary: first use, catalog, fallback and autocomplete search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybook.operators.ordering import dense_position
from tallybook.schema import DEFAULT_CATEGORIES, UNCATEGORIZED

SEARCH_LIMIT = 25
# Longest n-gram kept in the search index; longer terms are matched by all
# of their n-grams of this length and then checked exactly.
GRAM = 3


def _observed(ledger: DataFrame) -> DataFrame:
    return ledger.select(F.coalesce(F.col("category"), F.lit(UNCATEGORIZED)).alias("category"))


def _defaults(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(c,) for c in DEFAULT_CATEGORIES], "category string")


def distinct_categories(ledger: DataFrame) -> DataFrame:
    """Distinct categories of all users, in the order they were first used."""
    firsts = (
        ledger.select(
            F.coalesce(F.col("category"), F.lit(UNCATEGORIZED)).alias("category"), "entry_id"
        )
        .groupBy("category")
        .agg(F.min("entry_id").alias("first_entry_id"))
    )
    return dense_position(firsts, "first_entry_id", out="seen_rank").select(
        "category", "first_entry_id", "seen_rank"
    )


def category_catalog(ledger: DataFrame) -> DataFrame:
    """Observed categories plus the eight defaults, distinct, ranked by code point."""
    spark = ledger.sparkSession
    cats = _observed(ledger).unionByName(_defaults(spark)).distinct()
    # Spark cuts the sorted texts into ranges of similar size; keeping the result
    # makes both the counts and the numbering see the same ranges.
    ranges = cats.repartitionByRange("category").withColumn("_b", F.spark_partition_id()).checkpoint(eager=True)
    ranked = dense_position(ranges, "category", bucket_by=["_b"], out="rank")
    return ranked.select("category", "rank")


def category_fallback(ledger: DataFrame) -> DataFrame:
    """The observed categories, or the eight defaults when the ledger is empty."""
    spark = ledger.sparkSession
    observed = _observed(ledger).distinct()
    empty = ledger.select((F.count(F.lit(1)) == 0)).scalar()
    return observed.unionByName(_defaults(spark).where(empty))


def _grams(text: Column, n: int) -> Column:
    """All distinct substrings of length ``n`` of ``text``."""
    length = F.length(text)
    starts = F.sequence(F.lit(1), F.greatest(length - n + 1, F.lit(1)))
    grams = F.transform(starts, lambda i: F.substring(text, i, n))
    return F.array_distinct(F.filter(grams, lambda g: F.length(g) == n))


def category_search(ledger: DataFrame, terms: DataFrame, limit: int = SEARCH_LIMIT) -> DataFrame:
    """For each distinct term, the first ``limit`` catalog entries containing it.

    Matching ignores case (Unicode lower-casing) and nothing is trimmed; the
    empty term matches everything. Instead of testing every term against
    every category, both sides are cut into lower-case n-grams and joined on
    them: a term of up to ``GRAM`` characters is itself an n-gram, whose first
    ``limit`` categories are all it needs, a longer term must share all its ``GRAM``-grams with a category, and every
    candidate is then checked exactly. The first ``limit`` per term are kept
    with a top-k that is cut down before the shuffle.
    """
    catalog = category_catalog(ledger).withColumn("lc", F.lower("category"))
    index = catalog.select(
        "category",
        "rank",
        "lc",
        F.explode(
            F.flatten(F.array(*[_grams(F.col("lc"), n) for n in range(1, GRAM + 1)]))
        ).alias("gram"),
    )
    wanted = terms.select("term").distinct().withColumn("lt", F.lower("term"))
    short = wanted.where((F.length("lt") >= 1) & (F.length("lt") <= GRAM))
    long = wanted.where(F.length("lt") > GRAM)

    by_gram = F.row_number().over(Window.partitionBy("gram").orderBy("rank"))
    first_by_gram = index.drop("lc").withColumn("pos", by_gram).where(F.col("pos") <= limit)
    short_hits = short.join(first_by_gram, F.col("lt") == F.col("gram")).select("term", "category", "rank")
    long_grams = long.select("term", "lt", F.explode(_grams(F.col("lt"), GRAM)).alias("gram"))
    need = long.select("term", F.size(_grams(F.col("lt"), GRAM)).alias("need"))
    long_hits = (
        long_grams.join(index, "gram")
        .groupBy("term", "lt", "category", "rank", "lc")
        .agg(F.count(F.lit(1)).alias("have"))
        .join(need, "term")
        .where((F.col("have") == F.col("need")) & F.col("lc").contains(F.col("lt")))
        .select("term", "category", "rank")
    )
    first_entries = catalog.where(F.col("rank") <= limit).select(
        F.lit("").alias("lt"), "category", "rank"
    )
    empty_hits = (
        wanted.where(F.length("lt") == 0).join(first_entries, "lt").select("term", "category", "rank")
    )
    hits = short_hits.unionByName(long_hits).unionByName(empty_hits)
    order = Window.partitionBy("term").orderBy("rank")
    return (
        hits.withColumn("pos", F.row_number().over(order).cast("bigint"))
        .where(F.col("pos") <= limit)
        .select("term", F.col("pos").alias("rank"), "category")
    )
