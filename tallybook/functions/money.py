"""Exact money arithmetic and its printed forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybook.schema import EXPENSE, INCOME, MONEY

REPORT_MONEY = "decimal(38,2)"


def zero() -> Column:
    """An exact zero amount."""
    return F.lit(0).cast(MONEY)


def amount_or_zero(c: Column | str = "amount") -> Column:
    """A missing amount counts as zero."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0).cast(MONEY))


def type_or_expense(c: Column | str = "txn_type") -> Column:
    """A missing transaction type counts as an expense."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(EXPENSE))


def report_money(c: Column) -> Column:
    """Round an exact sum half-up to cents for reporting."""
    return F.round(c, 2).cast(REPORT_MONEY)


def income_part(amount: Column, txn_type: Column) -> Column:
    """The amount when the type is exactly Income, else zero."""
    return F.when(txn_type == INCOME, amount).otherwise(F.lit(0).cast(MONEY))


def expense_part(amount: Column, txn_type: Column) -> Column:
    """The amount when the type is exactly Expense, else zero."""
    return F.when(txn_type == EXPENSE, amount).otherwise(F.lit(0).cast(MONEY))


def balance_status(net: Column) -> Column:
    """Three-way verdict used by the balance reports."""
    return (
        F.when(net > 0, F.lit("surplus"))
        .when(net < 0, F.lit("deficit"))
        .otherwise(F.lit("balanced"))
    )


def budget_verdict(net: Column) -> Column:
    """Two-way verdict of the budget check: a zero net counts as overspending."""
    return F.when(net > 0, F.lit("surplus")).otherwise(F.lit("deficit"))


def share_pct(part: str, total: str) -> Column:
    """``100 * part / total`` rounded half-up to one place, computed exactly.

    Integer division on decimals keeps the whole computation exact, so no
    intermediate rounding can move a value across a half. Takes column names.
    Only meaningful for ``part >= 0`` and ``total > 0``; callers null the share
    out elsewhere.
    """
    tenths = F.expr(f"(`{part}` * 2000 + `{total}`) div (`{total}` * 2)")
    return (tenths.cast("decimal(6,0)") / F.lit(10).cast("decimal(6,0)")).cast("decimal(4,1)")


def plain_amount(c: Column, places: int) -> Column:
    """Rounded half away from zero and printed with ``places`` decimals.

    No thousands separator, '.' as the point, and a '-' only when the rounded
    value is below zero.
    """
    return F.round(c, places).cast(f"decimal(38,{places})").cast("string")


def amount_as_text(c: Column) -> Column:
    """The exact amount in plain notation, trailing zeros dropped but one kept.

    1500.0000 prints 1500.0, 15.9900 prints 15.99, 0.0040 prints 0.004.
    """
    s = c.cast("string")
    trimmed = F.regexp_replace(s, r"0+\z", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
