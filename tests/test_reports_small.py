"""Report results on the hand-made ledger, checked against hand-worked values."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tallybook.operators import categories, corrections, history, timeline, users
from tallybook.plans import ledger as L
from tallybook.plans import reports as R
from tests.conftest import bag
from tests.small_ledger import AS_OF, small_ledger


def _d(x):
    return Decimal(x)


def test_week_timeline_ends_below_week_balance(spark):
    rows = (
        timeline.balance_over_time(small_ledger(spark), AS_OF)
        .where("period = 'week' AND user_id = 'u1'")
        .orderBy("day")
        .collect()
    )
    assert [(str(r.day), r.net, r.cumulative) for r in rows] == [
        ("2025-04-14", _d("-15.99"), _d("-15.99")),
        ("2025-04-15", _d("0.00"), _d("-15.99")),
        ("2025-04-16", _d("-24.01"), _d("-40.00")),
    ]


def test_history_order_and_undated_last(spark):
    rows = history.history(small_ledger(spark), limit=10).where("user_id = 'u1'").orderBy("rank").collect()
    assert [r.entry_id for r in rows] == [10, 9, 7, 4, 3, 2, 1, 11]
    rows = history.history(small_ledger(spark), limit=-6).where("user_id = 'u1'").orderBy("rank").collect()
    assert [r.entry_id for r in rows] == [10, 9]
    rows = history.history(small_ledger(spark), limit=5).where("user_id = 'u2'").orderBy("rank").collect()
    assert [r.entry_id for r in rows] == [6, 5]


def test_undo_removes_largest_id(spark):
    ledger = small_ledger(spark)
    undos = spark.createDataFrame(
        [(1, "u1"), (2, "u2"), (3, "u3"), (4, "u4"), (5, "nobody")], "seq bigint, user_id string"
    )
    got = {r.user_id: r.entry_id for r in corrections.undo_last(ledger, undos).collect()}
    assert got == {"u1": 11, "u2": 6, "u3": 13, "u4": 12}


def test_positions_and_rejected_edits(spark):
    ledger = small_ledger(spark).where("entry_id != 6")
    pos = {r.entry_id: r.position for r in users.entry_position(ledger).collect()}
    assert pos[7] == 6 and pos[13] == 12
    edits = spark.createDataFrame(
        [(1, "u1", 0, "x"), (2, "u1", 1, "y"), (3, "u1", 13, "z"), (4, "u1", 14, "w"), (5, "u1", 6, "v")],
        "seq bigint, user_id string, entry_id bigint, category string",
    )
    got = {r.entry_id: r.reason for r in corrections.rejected_edits(ledger, edits).collect()}
    assert got == {0: "out_of_range", 14: "out_of_range", 6: "not_found"}


def test_catalog_and_search(spark):
    ledger = small_ledger(spark)
    cat = [r.category for r in categories.category_catalog(ledger).orderBy("rank").collect()]
    assert cat == [
        "Clothes", "Entertainment", "Food", "Gifts", "Other", "Salary", "Shopping",
        "Transportation", "Uncategorized", "Utilities", "food",
    ]
    terms = spark.createDataFrame([(1, "u", "OO"), (2, "u", ""), (3, "u", "tion"), (4, "u", "zz")],
                                  "request_id bigint, user_id string, term string")
    got = categories.category_search(ledger, terms)
    by_term = {}
    for r in got.orderBy("term", "rank").collect():
        by_term.setdefault(r.term, []).append(r.category)
    assert by_term["OO"] == ["Food", "food"]
    assert by_term[""] == cat
    assert by_term["tion"] == ["Transportation"]
    assert "zz" not in by_term


def test_category_fallback_on_empty_ledger(spark):
    empty = small_ledger(spark).where(F.lit(False))
    got = sorted(r.category for r in categories.category_fallback(empty).collect())
    assert got == sorted(["Food", "Transportation", "Utilities", "Entertainment", "Shopping", "Salary", "Gifts", "Other"])
    observed = sorted(r.category for r in categories.category_fallback(small_ledger(spark)).collect())
    assert "Shopping" not in observed


def test_reports_for_one_user_and_period_are_part_of_the_whole(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    small_ledger(spark).write.parquet(f"{folder}/ledger_entries.parquet")
    jobs = (R.balance, R.total, R.summary, R.category_share, R.income_vs_expense, L.daily_gap_fill, L.balance_over_time)
    for job in jobs:
        want = job(spark, folder, AS_OF).where("user_id = 'u1' AND period = 'week'").collect()
        assert want and bag(job(spark, folder, AS_OF, user="u1", period="This Week").collect()) == bag(want), job.__name__


def test_idle_days_follow_from_active_ones_without_a_join(spark):
    rows = [("u", dt.date(2025, 1, day), Decimal(income), Decimal(expense)) for day, income, expense in ((1, 5, 0), (4, 0, 2))]
    daily = spark.createDataFrame(rows, "user_id string, day date, income_all decimal(28,4), expense_all decimal(28,4)")
    got = timeline._all_days(daily).orderBy("day").collect()
    assert [(r.day.day, r.income, r.expense, r.cumulative) for r in got] == [(1, 5, 0, 5), (2, 0, 0, 5), (3, 0, 0, 5), (4, 0, 2, 3)]
