"""Physical plans: filters reach the scan, top-k is cut before the shuffle,
reports stay inside the JVM, and the ledger is scanned with only the needed columns."""

from __future__ import annotations
from tallybook.plans import ledger as L
from tallybook.plans import reports as R


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_is_pushed_to_scan(spark, sf_small):
    p = plan(L.filter_month(spark, sf_small))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in p


def test_history_limits_before_shuffle(spark, sf_small):
    p = plan(L.history(spark, sf_small))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_reports_have_no_python_and_prune_columns(spark, sf_small):
    for job in (R.balance, R.summary, R.category_share, R.total, R.expense_report):
        p = plan(job(spark, sf_small))
        assert "Python" not in p, job.__name__
        assert "description" not in p.split("ReadSchema:")[1].split("\n")[0], job.__name__


def test_user_filter_is_pushed_to_scan(spark, sf_small):
    p = plan(L.filter_user(spark, sf_small))
    assert "EqualTo(user_id,saltmarsh_otter)" in p


def test_reports_for_one_user_read_only_that_user(spark, sf_small):
    for job in (R.balance, R.total, R.summary, R.category_share, R.income_vs_expense, L.balance_over_time, L.history):
        assert "EqualTo(user_id,saltmarsh_otter)" in plan(job(spark, sf_small, user="saltmarsh_otter")), job.__name__


def test_layered_reports_scan_the_ledger_once(spark, sf_small):
    for job in (R.summary, R.expense_report):
        assert plan(job(spark, sf_small)).count("FileScan") == 1, job.__name__
