"""Defaults for typed ledger rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.money import amount_or_zero, type_or_expense
from tallybook.schema import UNCATEGORIZED


def fill_defaults(ledger: DataFrame) -> DataFrame:
    """Missing amount reads as 0, category as Uncategorized, type as Expense.

    Empty and white-space strings are values, not gaps: they stay untouched.
    Other columns pass through.
    """
    return (
        ledger.withColumn("amount", amount_or_zero("amount"))
        .withColumn("category", F.coalesce(F.col("category"), F.lit(UNCATEGORIZED)))
        .withColumn("txn_type", type_or_expense("txn_type"))
    )
