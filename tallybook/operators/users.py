"""Per-user overviews and ledger-wide counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.calendar import PERIODS, Period
from tallybook.functions.money import (
    amount_or_zero,
    balance_status,
    report_money,
    type_or_expense,
    zero,
)
from tallybook.operators.ordering import dense_position
from tallybook.schema import EXPENSE, INCOME

TYPE_OPTIONS = ("Expense", "Income", "All")


def entry_count(ledger: DataFrame) -> DataFrame:
    """One row: number of entries (the largest valid position), highest id, users."""
    return ledger.agg(
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        F.max("entry_id").cast("bigint").alias("max_entry_id"),
        F.count_distinct("user_id").cast("bigint").alias("users"),
    )


def last_entry(ledger: DataFrame) -> DataFrame:
    """Each user's most recently appended entry (the one an undo removes)."""
    return ledger.groupBy("user_id").agg(
        F.max("entry_id").alias("entry_id"), F.count(F.lit(1)).cast("bigint").alias("entries")
    )


def entry_position(ledger: DataFrame) -> DataFrame:
    """Dense 1-based position of every entry by entry id, as users see it."""
    return dense_position(ledger.select("entry_id"), "entry_id")


def user_dashboard(ledger: DataFrame, as_of) -> DataFrame:
    """One row per user: entries, last entry, dated range and three period nets."""
    p = Period.at(as_of)
    amount = amount_or_zero("amount")
    txn = type_or_expense("txn_type")
    signed = F.when(txn == INCOME, amount).when(txn == EXPENSE, -amount).otherwise(zero())
    nets = [
        F.sum(F.when(p.member(period, F.col("ts")), signed).otherwise(zero())).alias(f"net_{period}")
        for period in PERIODS
    ]
    per_user = ledger.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        F.max("entry_id").alias("last_entry_id"),
        F.min(F.to_date("ts")).alias("first_day"),
        F.max(F.to_date("ts")).alias("last_day"),
        *nets,
    )
    return per_user.select(
        "user_id",
        "entries",
        "last_entry_id",
        "first_day",
        "last_day",
        *[report_money(F.col(f"net_{period}")).alias(f"net_{period}") for period in PERIODS],
        balance_status(F.col("net_all")).alias("status_all"),
    )


def report_coverage(ledger: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Why a report for each talking user, period and type would be empty.

    Users are those who sent messages. The reason is the first that applies:
    the ledger is empty, the user has no entries, none in the period, none of
    the type, else 'ok'. 'All' matches every type.
    """
    p = Period.at(as_of)
    txn = type_or_expense("txn_type")
    counts = []
    for period in PERIODS:
        member = p.member(period, F.col("ts"))
        counts.append(F.count_if(member).alias(f"n_{period}"))
        for option in ("Expense", "Income"):
            counts.append(F.count_if(member & (txn == option)).alias(f"n_{period}_{option}"))
    per_user = ledger.groupBy("user_id").agg(*counts)
    users = messages.select("user_id").distinct()
    ledger_empty = ledger.select(F.count(F.lit(1)) == 0).scalar()

    joined = users.join(per_user, "user_id", "left")
    parts = []
    for period in PERIODS:
        for option in TYPE_OPTIONS:
            n_period = F.coalesce(F.col(f"n_{period}"), F.lit(0))
            n_opt = n_period if option == "All" else F.coalesce(F.col(f"n_{period}_{option}"), F.lit(0))
            parts.append(
                F.struct(
                    F.lit(period).alias("period"),
                    F.lit(option).alias("txn_option"),
                    n_opt.cast("bigint").alias("entries"),
                    n_period.cast("bigint").alias("period_entries"),
                )
            )
    long = joined.select("user_id", F.col("n_all").alias("user_entries"), F.inline(F.array(*parts)))
    reason = (
        F.when(ledger_empty, F.lit("no_entries"))
        .when(F.coalesce(F.col("user_entries"), F.lit(0)) == 0, F.lit("no_user_entries"))
        .when(F.col("period_entries") == 0, F.lit("no_period_entries"))
        .when(F.col("entries") == 0, F.lit("no_type_entries"))
        .otherwise(F.lit("ok"))
    )
    return long.select("user_id", "period", "txn_option", "entries", reason.alias("reason"))
