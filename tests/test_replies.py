"""Replies for one user, and the helpers that spread hot keys and find row numbers."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from tallybook.operators.joins import look_up
from tallybook.operators.ordering import rows_at
from tallybook.operators.spellings import canonical_categories, with_canonical_categories
from tallybook.plans.replies import summary_replies
from tests.conftest import bag
from tests.small_ledger import AS_OF, small_ledger


def test_summary_for_one_user_and_period(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    small_ledger(spark).write.parquet(f"{folder}/ledger_entries.parquet")
    rows = summary_replies(spark, folder, AS_OF, user="u2", period="This MONTH").collect()
    assert [(r.user_id, r.period) for r in rows] == [("u2", "month")]
    assert rows[0].reply.endswith("**⚖️ Net Balance: $0.00** ⚖️")


def test_look_up_with_one_hot_key(spark):
    rows = spark.range(5000).withColumn("k", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")))
    table = spark.range(-1, 4000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    want = rows.join(table, "k", "left").select("k", "id", "v")
    assert bag(look_up(rows, table, ["k"]).select("k", "id", "v").collect()) == bag(want.collect())


def test_rows_at_positions(spark):
    keys = [k * k - 50 for k in range(300)]
    rows = spark.createDataFrame([(k, f"r{k}") for k in keys], "key long, name string").repartition(4)
    wanted = [-1, 0, 1, 2, 17, 150, 299, 300, 301]
    found = rows_at(rows, "key", spark.createDataFrame([(p,) for p in wanted], "position long"), keys_per_bucket=64)
    assert {r.position: r.key for r in found.collect()} == {p: keys[p - 1] for p in wanted if 1 <= p <= 300}


def test_merging_spellings_twice_changes_nothing(spark):
    texts = ["Food", "food", " Food", "food ", "FOOD", "Food", None, "uncategorized", " ", "", "Café", "Cafe", "b", "B"]
    ledger = small_ledger(spark).limit(1).crossJoin(spark.createDataFrame([(t,) for t in texts], "new string")).withColumn("category", F.col("new")).drop("new")
    once = with_canonical_categories(ledger, canonical_categories(ledger)).checkpoint()
    assert bag(once.select("category").collect()) == bag([("Food",)] * 6 + [("Uncategorized",)] * 2 + [("",)] * 2 + [("Café",), ("Cafe",), ("B",), ("B",)])
    assert bag(with_canonical_categories(once, canonical_categories(once)).collect()) == bag(once.collect())
