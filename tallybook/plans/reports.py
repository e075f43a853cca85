"""Report jobs over the stored ledger.

They answer for all users, or for the ``user`` named. Reports by period may be
cut down to one ``period``: all, month or week.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.functions.calendar import Period
from tallybook.functions.money import amount_or_zero, report_money, type_or_expense
from tallybook.operators import reports as R
from tallybook.operators import history, timeline, users
from tallybook.plans.common import DEFAULT_AS_OF, entries_of, in_period
from tallybook.schema import EXPENSE, INCOME
from tallybook.session import fresh_folder
from tallybook.sources.tables import ledger, read_table


def _cube(spark: SparkSession, folder: str, as_of, user: str | None) -> DataFrame:
    return R.category_cube(entries_of(spark, folder, user), as_of)


def balance(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, user: str | None = None, period: str | None = None
) -> DataFrame:
    """Every user's income, expenses, net and status per period."""
    return in_period(R.balance(_cube(spark, folder, as_of, user)), period)


def budget_status(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, user: str | None = None) -> DataFrame:
    """All-time balance with the two-way budget verdict."""
    return R.budget_status(_cube(spark, folder, as_of, user))


def total(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, user: str | None = None, period: str | None = None
) -> DataFrame:
    """Totals per period, type choice and user."""
    return in_period(R.total(_cube(spark, folder, as_of, user)), period)


def strict_week_totals(ledger_df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Totals for the Monday-to-Sunday week of ``as_of`` only, per type choice."""
    p = Period.at(as_of)
    rows = ledger_df.select("user_id", amount_or_zero().alias("amount"), type_or_expense().alias("txn_type"), "ts")
    rows = rows.where(p.in_strict_week(F.col("ts")))
    options = F.array_compact(
        F.array(F.lit("All"), F.when(F.col("txn_type").isin(EXPENSE, INCOME), F.col("txn_type")))
    )
    return (
        rows.select("user_id", "amount", F.explode(options).alias("txn_option"))
        .groupBy("txn_option", "user_id")
        .agg(report_money(F.sum("amount")).alias("total"))
    )


def total_strict_week(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Totals for the current Monday-to-Sunday week of the stored ledger."""
    return strict_week_totals(ledger(spark, folder), as_of)


def category_totals(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, user: str | None = None) -> DataFrame:
    """All-time sum and count per user, type and category."""
    return R.category_totals(_cube(spark, folder, as_of, user))


def category_ranking(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, user: str | None = None) -> DataFrame:
    """Categories ranked by all-time amount within user and type."""
    return R.category_ranking(_cube(spark, folder, as_of, user))


def summary(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, user: str | None = None, period: str | None = None
) -> DataFrame:
    """Category lines, type subtotals and net per user and period."""
    return in_period(R.summary(_cube(spark, folder, as_of, user)), period)


def category_share(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, user: str | None = None, period: str | None = None
) -> DataFrame:
    """Category percentages behind the pie charts."""
    return in_period(R.category_share(_cube(spark, folder, as_of, user)), period)


def income_vs_expense(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, user: str | None = None, period: str | None = None
) -> DataFrame:
    """Income, expense and balance measures behind the bar chart."""
    return in_period(R.income_vs_expense(_cube(spark, folder, as_of, user)), period)


def expense_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, user: str | None = None) -> DataFrame:
    """All-time spending report per user."""
    return R.expense_report(_cube(spark, folder, as_of, user))


def monthly_balances(spark: SparkSession, folder: str, user: str | None = None) -> DataFrame:
    """Balance per user and active calendar month."""
    return timeline.monthly_balances(entries_of(spark, folder, user))


def user_dashboard(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, user: str | None = None) -> DataFrame:
    """One overview row per user."""
    return users.user_dashboard(entries_of(spark, folder, user), as_of)


def report_coverage(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Why reports for talking users would be empty."""
    return users.report_coverage(ledger(spark, folder), read_table(spark, folder, "chat_messages"), as_of)


REPORTS_AT_ONCE = 4

CUBE_REPORTS = {
    "balance": R.balance,
    "budget_status": R.budget_status,
    "total": R.total,
    "category_totals": R.category_totals,
    "category_ranking": R.category_ranking,
    "summary": R.summary,
    "category_share": R.category_share,
    "income_vs_expense": R.income_vs_expense,
    "expense_report": R.expense_report,
}


def refresh_reports(spark: SparkSession, ledger_df: DataFrame, out: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recompute every per-user report from one ledger snapshot and write them.

    The ledger is reduced to two stored tables, the category cube and the sums
    of every day, from which all reports follow but the dashboard and the
    histories. Reports are written a few at a time, so that the last tasks of
    one leave no executor idle. Both tables are kept by user meanwhile, so that no
    report shuffles them again. Returns (report, rows, path) for what was written.
    """

    def write(name: str, df: DataFrame) -> None:
        df.write.mode("errorifexists").parquet(f"{out}/{name}")

    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        sums = {"category_cube": R.category_cube(ledger_df, as_of), "daily_sums": timeline.daily_sums(ledger_df)}
        list(pool.map(write, sums.keys(), sums.values()))
        kept = [spark.read.parquet(f"{out}/{name}").repartition("user_id").persist(StorageLevel.DISK_ONLY) for name in sums]
        list(pool.map(DataFrame.count, kept))
        cube, days = kept
        found = {name: build(cube) for name, build in CUBE_REPORTS.items()} | {
            "balance_over_time": timeline.balance_over_time(days, as_of),
            "running_balance": timeline.running_balance(days),
            "monthly_balances": timeline.monthly_balances(days),
            "user_dashboard": users.user_dashboard(ledger_df, as_of),
            "daily_totals": timeline.daily_totals(days),
            "history": history.history(ledger_df, 5, "All"),
            "history_income": history.history(ledger_df, 10, "Income").drop("txn_type"),
            "total_strict_week": strict_week_totals(days, as_of),
        }
        try:
            list(pool.map(write, found.keys(), found.values()))
        finally:
            for table in kept:
                table.unpersist()
    parts = [
        spark.read.schema(df.schema).parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows", F.lit(f"{out}/{name}").alias("path")
        )
        for name, df in found.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def report_refresh(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write every report table for the ledger in ``folder`` and list them."""
    return refresh_reports(spark, ledger(spark, folder), fresh_folder(spark, "reports"), as_of)
