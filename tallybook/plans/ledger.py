"""Jobs that select, describe and reshape ledger entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators import categories, filters, history as H, timeline, users
from tallybook.operators.clean import fill_defaults as _fill_defaults
from tallybook.plans.common import DEFAULT_AS_OF, entries_of, in_period
from tallybook.sources.tables import ledger, read_table

# The user the single-user selection job looks at when none is named.
DEFAULT_USER = "saltmarsh_otter"


def filter_user(spark: SparkSession, folder: str, user: str = DEFAULT_USER) -> DataFrame:
    """One user's entries by exact name."""
    return filters.filter_user(ledger(spark, folder), user)


def filter_month(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Entries of the month of ``as_of``."""
    return filters.filter_month(ledger(spark, folder), as_of).select("entry_id", "user_id", "ts")


def filter_week(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Entries in the ISO week number of ``as_of``, any year."""
    return filters.filter_week(ledger(spark, folder), as_of).select("entry_id", "user_id", "ts")


def filter_period(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every entry labelled with each report period it belongs to."""
    return filters.label_periods(ledger(spark, folder), as_of).select("entry_id", "period", "user_id")


def filter_type(spark: SparkSession, folder: str, txn_type: str = "Expense") -> DataFrame:
    """Entries of one exact type, a missing type counting as Expense."""
    return filters.filter_type(ledger(spark, folder), txn_type).select("entry_id", "user_id", "txn_type")


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows with the missing-value defaults applied."""
    return _fill_defaults(ledger(spark, folder)).select("entry_id", "amount", "category", "txn_type")


def entry_count(spark: SparkSession, folder: str) -> DataFrame:
    return users.entry_count(ledger(spark, folder))


def last_entry(spark: SparkSession, folder: str) -> DataFrame:
    return users.last_entry(ledger(spark, folder))


def entry_position(spark: SparkSession, folder: str) -> DataFrame:
    return users.entry_position(ledger(spark, folder))


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.date_bounds(ledger(spark, folder))


def calendar_columns(spark: SparkSession, folder: str) -> DataFrame:
    return H.calendar_columns(ledger(spark, folder))


def money_columns(spark: SparkSession, folder: str) -> DataFrame:
    return H.money_columns(ledger(spark, folder))


def statement_lines(spark: SparkSession, folder: str) -> DataFrame:
    return H.statement_lines(ledger(spark, folder))


def history(
    spark: SparkSession, folder: str, limit: int = 5, txn_type: str = "All", user: str | None = None
) -> DataFrame:
    """The newest entries of each user, or of the one named."""
    return H.history(entries_of(spark, folder, user), limit, txn_type)


def history_income(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """Each user's newest income entries."""
    return H.history(ledger(spark, folder), limit, "Income").drop("txn_type")


def distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    return categories.distinct_categories(ledger(spark, folder))


def category_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return categories.category_catalog(ledger(spark, folder))


def category_fallback(spark: SparkSession, folder: str) -> DataFrame:
    return categories.category_fallback(ledger(spark, folder))


def category_search(spark: SparkSession, folder: str) -> DataFrame:
    return categories.category_search(ledger(spark, folder), read_table(spark, folder, "search_terms"))


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.daily_totals(ledger(spark, folder))


def calendar_spine(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return timeline.calendar_spine(ledger(spark, folder), as_of)


def daily_gap_fill(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, user: str | None = None, period: str | None = None
) -> DataFrame:
    return in_period(timeline.daily_gap_fill(entries_of(spark, folder, user), as_of), period)


def running_balance(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.running_balance(ledger(spark, folder))


def balance_over_time(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, user: str | None = None, period: str | None = None
) -> DataFrame:
    return in_period(timeline.balance_over_time(entries_of(spark, folder, user), as_of), period)
