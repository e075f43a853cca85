"""Ingest jobs that stop and run again: nothing twice, no id reused."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from tallybook.plans.common import read_high_water, read_snapshot, write_snapshot
from tallybook.plans.corrections import apply_messages
from tallybook.schema import CHAT_MESSAGES_SCHEMA, ENTRY_REQUESTS_SCHEMA, LEDGER_SCHEMA

NOW = dt.datetime(2025, 1, 1)


def _ledger(spark, ids):
    return spark.createDataFrame([(i, "a", Decimal(1), "x", "A", "Expense", NOW) for i in ids], LEDGER_SCHEMA)


def test_messages_apply_once_and_ids_are_never_reused(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Chat lines are made up for the test.
    lines = [(1, "a", "!expense 5 tea"), (2, "a", "!category 3 Drinks"), (3, "b", "hello")]
    messages = spark.createDataFrame([(s, u, t, NOW) for s, u, t in lines], CHAT_MESSAGES_SCHEMA)
    # Entry 9 was undone before: its id stays taken.
    write_snapshot(_ledger(spark, [1, 3]), f"{root}/0", high_water=9)
    spark.createDataFrame([], "seq bigint").write.parquet(f"{root}/0/applied_messages")
    apply_messages(spark, messages, f"{root}/1", previous=f"{root}/0")
    later = messages.union(spark.createDataFrame([(4, "b", "!income 2 tip", NOW)], CHAT_MESSAGES_SCHEMA))
    apply_messages(spark, later, f"{root}/2", previous=f"{root}/1")
    assert sorted((r.entry_id, r.category) for r in read_snapshot(spark, f"{root}/1").collect()) == [
        (1, "A"), (3, "Drinks"), (10, "Uncategorized"),
    ]
    assert sorted(r.entry_id for r in read_snapshot(spark, f"{root}/2").collect()) == [1, 3, 10, 11]
    assert read_high_water(spark, f"{root}/2") == 11
