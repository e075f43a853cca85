"""Daily series: per-day totals, calendar spines, gap filling, running balances.

Entries are first reduced to one row per (user, day) with a partial
aggregate, so every window here runs over days, not entries: a user's series
is bounded by the calendar however many entries they make.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.calendar import PERIODS, Period
from tallybook.functions.money import (
    amount_or_zero,
    balance_status,
    report_money,
    type_or_expense,
    zero,
)
from tallybook.schema import EXPENSE, INCOME

def _typed_rows(ledger: DataFrame) -> DataFrame:
    return ledger.select(
        "user_id",
        amount_or_zero("amount").alias("amount"),
        type_or_expense("txn_type").alias("txn_type"),
        "ts",
        F.to_date("ts").alias("day"),
    )


def _income(cond: Column | None = None) -> Column:
    c = F.col("txn_type") == INCOME
    if cond is not None:
        c = c & cond
    return F.sum(F.when(c, F.col("amount")).otherwise(zero()))


def _expense(cond: Column | None = None) -> Column:
    c = F.col("txn_type") == EXPENSE
    if cond is not None:
        c = c & cond
    return F.sum(F.when(c, F.col("amount")).otherwise(zero()))


def daily_sums(ledger: DataFrame) -> DataFrame:
    """One row per (user, type, day) with the exact sum, in the form of a ledger.

    All functions here return the same for it as for the ledger itself.
    """
    day = F.to_date("ts").cast("timestamp_ntz").alias("ts")
    return ledger.groupBy("user_id", type_or_expense("txn_type").alias("txn_type"), day).agg(
        F.sum(amount_or_zero("amount")).alias("amount")
    )


def daily_totals(ledger: DataFrame) -> DataFrame:
    """Income and expenses per (user, day); undated and unknown-type rows drop out."""
    rows = _typed_rows(ledger).where(
        F.col("ts").isNotNull() & F.col("txn_type").isin(INCOME, EXPENSE)
    )
    return rows.groupBy("user_id", "day").agg(
        report_money(_income()).alias("income"), report_money(_expense()).alias("expense")
    )


def date_bounds(ledger: DataFrame) -> DataFrame:
    """Each user's first and last dated day, over entries of every type."""
    return (
        ledger.where(F.col("ts").isNotNull())
        .groupBy("user_id")
        .agg(F.min(F.to_date("ts")).alias("first_day"), F.max(F.to_date("ts")).alias("last_day"))
    )


def _participants(ledger: DataFrame, as_of) -> DataFrame:
    """Per user: dated bounds and whether they have rows this month / this week."""
    p = Period.at(as_of)
    ts = F.col("ts")
    return ledger.groupBy("user_id").agg(
        F.min(F.to_date(ts)).alias("first_day"),
        F.max(F.to_date(ts)).alias("last_day"),
        F.max(p.member("month", ts)).alias("in_month"),
        F.max(p.member("week", ts)).alias("in_week"),
    )


def calendar_spine(ledger: DataFrame, as_of) -> DataFrame:
    """The gap-free days of each user's timeline, per period.

    'month' runs over the whole month of ``as_of``; 'week' from its Monday to
    the ``as_of`` day; 'all' from the user's first to last dated day (no days
    when all of a user's entries are undated). A user takes part in a period
    when they have an entry of any type in it.
    """
    p = Period.at(as_of)
    m0, m1 = p.timeline_days("month")
    w0, w1 = p.timeline_days("week")
    parts = F.array(
        F.struct(
            F.lit("all").alias("period"),
            F.sequence(F.col("first_day"), F.col("last_day")).alias("days"),
        ),
        F.struct(
            F.lit("month").alias("period"),
            F.when(F.col("in_month"), F.sequence(F.lit(m0), F.lit(m1))).alias("days"),
        ),
        F.struct(
            F.lit("week").alias("period"),
            F.when(F.col("in_week"), F.sequence(F.lit(w0), F.lit(w1))).alias("days"),
        ),
    )
    return (
        _participants(ledger, as_of)
        .select("user_id", F.inline(parts))
        .select("period", "user_id", F.explode("days").alias("day"))
    )


def _daily_by_period(ledger: DataFrame, as_of) -> DataFrame:
    """Per (user, day): income and expense of each period's rows."""
    p = Period.at(as_of)
    aggs = []
    for period in PERIODS:
        member = p.member(period, F.col("ts"))
        aggs.append(_income(member).alias(f"income_{period}"))
        aggs.append(_expense(member).alias(f"expense_{period}"))
    return (
        _typed_rows(ledger)
        .where(F.col("ts").isNotNull())
        .groupBy("user_id", "day")
        .agg(*aggs)
    )


def _all_days(daily: DataFrame) -> DataFrame:
    """Each user's days from the first to the last active one.

    Active days are followed by the idle days up to the next, which keep their
    running net, so neither a join nor a sum goes over the whole calendar.
    """
    days = Window.partitionBy("user_id").orderBy("day")
    running = F.sum(F.col("income_all") - F.col("expense_all")).over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last_idle = F.date_sub(F.lead("day").over(days), 1)
    active = daily.select("user_id", "day", "income_all", "expense_all", running.alias("cumulative"), last_idle.alias("last_idle"))
    until = F.coalesce("last_idle", "day")
    filled = active.select("*", F.posexplode(F.sequence("day", until)).alias("idle", "on"))
    income, expense = (F.when(F.col("idle") == 0, F.col(f"{kind}_all")).otherwise(zero()).alias(kind) for kind in ("income", "expense"))
    return filled.select(F.lit("all").alias("period"), "user_id", F.col("on").alias("day"), income, expense, "cumulative")


def _gap_filled(ledger: DataFrame, as_of) -> DataFrame:
    """Exact income, expense and running net on every day of the spine, zero on empty days."""
    daily = _daily_by_period(ledger, as_of)
    recent = calendar_spine(ledger, as_of).where(F.col("period") != "all").join(daily, ["user_id", "day"], "left")

    def pick(kind: str) -> Column:
        c = F.when(F.col("period") == "month", F.col(f"{kind}_month")).otherwise(F.col(f"{kind}_week"))
        return F.coalesce(c, zero()).alias(kind)

    recent = recent.select("period", "user_id", "day", pick("income"), pick("expense"))
    w = Window.partitionBy("period", "user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.sum(F.col("income") - F.col("expense")).over(w)
    return _all_days(daily).unionByName(recent.withColumn("cumulative", running))


def daily_gap_fill(ledger: DataFrame, as_of) -> DataFrame:
    """Income and expenses on every day of each user's timeline, zero when idle.

    Period rows dated off the timeline's days (week 16 of other years, days of
    other months) are dropped, as the timeline chart drops them.
    """
    g = _gap_filled(ledger, as_of)
    return g.select(
        "period",
        "user_id",
        "day",
        report_money(F.col("income")).alias("income"),
        report_money(F.col("expense")).alias("expense"),
    )


def balance_over_time(ledger: DataFrame, as_of) -> DataFrame:
    """Gap-free daily income, expenses, net and running balance per user and period.

    The running balance starts at zero on the first day, with no opening
    balance, so a week's last value can differ from that week's balance.
    """
    g = _gap_filled(ledger, as_of)
    return g.select(
        "period",
        "user_id",
        "day",
        report_money(F.col("income")).alias("income"),
        report_money(F.col("expense")).alias("expense"),
        report_money(F.col("income") - F.col("expense")).alias("net"),
        report_money(F.col("cumulative")).alias("cumulative"),
    )


def running_balance(ledger: DataFrame) -> DataFrame:
    """Daily net and the all-time running balance on each user's active days."""
    rows = _typed_rows(ledger).where(
        F.col("ts").isNotNull() & F.col("txn_type").isin(INCOME, EXPENSE)
    )
    daily = rows.groupBy("user_id", "day").agg((_income() - _expense()).alias("net"))
    w = Window.partitionBy("user_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "user_id",
        "day",
        report_money(F.col("net")).alias("net"),
        report_money(F.sum("net").over(w)).alias("cumulative"),
    )


def monthly_balances(ledger: DataFrame) -> DataFrame:
    """Income, expenses, net and status per user and calendar month with entries."""
    rows = _typed_rows(ledger).where(F.col("ts").isNotNull())
    sums = rows.groupBy("user_id", F.trunc("day", "month").alias("month")).agg(
        _income().alias("income"), _expense().alias("expense")
    )
    net = F.col("income") - F.col("expense")
    return sums.select(
        "user_id",
        "month",
        report_money(F.col("income")).alias("income"),
        report_money(F.col("expense")).alias("expense"),
        report_money(net).alias("net"),
        balance_status(net).alias("status"),
    )
