"""Row selections of the reports: user, period and type."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.calendar import PERIOD_LABELS, Period
from tallybook.functions.money import type_or_expense


def filter_user(ledger: DataFrame, user: str) -> DataFrame:
    """One user's entries; names match exactly (case, spaces and tags count)."""
    return ledger.where(F.col("user_id") == F.lit(user))


def filter_month(ledger: DataFrame, as_of) -> DataFrame:
    """Entries of the calendar month of ``as_of``; undated entries drop out.

    On a stored snapshot partitioned by ``month`` the same bound on the
    partition column prunes every other month.
    """
    p = Period.at(as_of)
    out = ledger.where(p.in_month(F.col("ts")))
    if "month" in ledger.columns:
        out = out.where(F.col("month") == F.lit(p.month_start))
    return out


def filter_week(ledger: DataFrame, as_of, strict: bool = False) -> DataFrame:
    """Entries of the week of ``as_of``.

    By default: the same ISO week number in any year. ``strict=True`` keeps
    only the Monday-to-Sunday range, which a ``day``-partitioned or sorted
    store can prune.
    """
    p = Period.at(as_of)
    if strict:
        out = ledger.where(p.in_strict_week(F.col("ts")))
        if "day" in ledger.columns:
            last = p.week_start + dt.timedelta(days=6)
            out = out.where(F.col("day").between(F.lit(p.week_start), F.lit(last)))
        return out
    return ledger.where(p.in_week(F.col("ts")))


def label_periods(ledger: DataFrame, as_of) -> DataFrame:
    """One row per (entry, period the entry belongs to).

    Every entry is in 'all time'; dated entries may also be in 'this month'
    and 'this week'. Built with one generator, so there is no shuffle.
    """
    p = Period.at(as_of)
    ts = F.col("ts")
    labels = F.array_compact(
        F.array(
            F.lit(PERIOD_LABELS["all"]),
            F.when(p.in_month(ts), F.lit(PERIOD_LABELS["month"])),
            F.when(p.in_week(ts), F.lit(PERIOD_LABELS["week"])),
        )
    )
    return ledger.withColumn("period", F.explode(labels))


def filter_type(ledger: DataFrame, txn_type: str = "Expense") -> DataFrame:
    """Exact type match after a missing type reads as Expense; 'All' keeps all."""
    if txn_type == "All":
        return ledger
    return ledger.where(type_or_expense("txn_type") == F.lit(txn_type))
