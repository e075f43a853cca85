"""Joins of a large table with few matching rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallybook.operators.joins import likely_in, without
from tallybook.operators.undo import top_ranges


def test_few_rows_are_left_for_a_join(spark):
    rows = spark.range(100_000).withColumn("entry_id", F.when(F.col("id") > 0, F.col("id") * 7))
    wanted = spark.range(0, 700_000, 7000).select(F.col("id").alias("entry_id"))
    likely = {r.entry_id for r in likely_in(rows, wanted, ["entry_id"]).collect()}
    assert likely >= set(range(7000, 700_000, 7000)) and len(likely) < 200
    left = without(rows, wanted, ["entry_id"])
    assert sorted(r.id for r in left.collect()) == [i for i in range(100_000) if i == 0 or i % 1000]


def test_undos_sort_only_the_highest_ids(spark):
    owned = spark.range(1000).select(F.lit("u").alias("user_id"), F.col("id").alias("entry_id"), F.floor(F.col("id") / 100).alias("b"))
    clicks = spark.createDataFrame([("u", 101)], "user_id string, undos bigint")
    assert sorted(map(tuple, top_ranges(owned, clicks).collect())) == [("u", 8, 101, 100), ("u", 9, 101, 0)]
