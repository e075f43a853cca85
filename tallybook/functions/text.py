"""Printed forms of entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybook.functions.money import plain_amount
from tallybook.schema import EXPENSE

# Direction marks printed in front of a statement line: money out, money in.
EXPENSE_MARK = "\N{MONEY WITH WINGS}"
INCOME_MARK = "\N{MONEY BAG}"


def day_or_unknown(ts: Column) -> Column:
    """The entry's day as yyyy-MM-dd, or 'Unknown date' when undated."""
    return F.coalesce(F.date_format(F.to_date(ts), "yyyy-MM-dd"), F.lit("Unknown date"))


def statement_line(
    amount: Column,
    description: Column,
    category: Column,
    txn_type: Column,
    ts: Column,
    currency: str = "$",
) -> Column:
    """One history line: mark, amount, description, category, day and type.

    Anything but an exact 'Expense' is marked as money coming in.
    """
    mark = F.when(txn_type == EXPENSE, F.lit(EXPENSE_MARK)).otherwise(F.lit(INCOME_MARK))
    return F.concat(
        mark,
        F.lit(" " + currency),
        plain_amount(amount, 2),
        F.lit(" - "),
        description,
        F.lit(" ("),
        category,
        F.lit(") - "),
        day_or_unknown(ts),
        F.lit(" ["),
        txn_type,
        F.lit("]"),
    )


def report_title(key: Column) -> Column:
    """A report key such as ``balance_over_time`` as a title."""
    return F.initcap(F.translate(key, "_", " "))


def type_noun(txn_type: Column) -> Column:
    """'expenses', 'income' or 'transactions' for a type choice."""
    return (
        F.when(txn_type == "Expense", F.lit("expenses"))
        .when(txn_type == "Income", F.lit("income"))
        .otherwise(F.lit("transactions"))
    )
