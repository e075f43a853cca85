"""Recent history and the per-entry printed columns of the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.calendar import calendar_fields
from tallybook.functions.money import amount_or_zero, plain_amount, type_or_expense
from tallybook.functions.text import statement_line
from tallybook.operators.clean import fill_defaults
from tallybook.schema import EXPENSE, INCOME


def history(ledger: DataFrame, limit: int = 5, txn_type: str = "All") -> DataFrame:
    """Each user's newest entries, optionally of one exact type.

    Newest first by time, undated entries last, ties by higher entry id.
    A negative ``limit`` keeps all but the oldest ``-limit`` entries, and 0
    keeps nothing. A positive limit is planned as a per-user top-k that is
    cut down before the shuffle, so a heavy user sends only ``limit`` rows
    per task.
    """
    rows = fill_defaults(ledger)
    if txn_type != "All":
        rows = rows.where(F.col("txn_type") == F.lit(txn_type))
    order = Window.partitionBy("user_id").orderBy(
        F.desc_nulls_last("ts"), F.desc("entry_id")
    )
    ranked = rows.withColumn("rank", F.row_number().over(order).cast("bigint"))
    if limit >= 0:
        kept = ranked.where(F.col("rank") <= limit)
    else:
        sizes = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
        kept = ranked.join(sizes, "user_id").where(F.col("rank") <= F.col("_n") + limit).drop("_n")
    return kept.select(
        "user_id", "rank", "entry_id", "amount", "description", "category", "txn_type", "ts"
    )


def money_columns(ledger: DataFrame) -> DataFrame:
    """Signed amount, magnitude and the two printed money texts per entry."""
    amount = amount_or_zero("amount")
    txn = type_or_expense("txn_type")
    signed = F.when(txn == INCOME, amount).when(txn == EXPENSE, -amount)
    return ledger.select(
        "entry_id",
        signed.cast("decimal(18,4)").alias("signed_amount"),
        F.abs(amount).cast("decimal(18,4)").alias("magnitude"),
        plain_amount(amount, 2).alias("text2"),
        plain_amount(amount, 0).alias("text0"),
    )


def statement_lines(ledger: DataFrame, currency: str = "$") -> DataFrame:
    """One printable history line per entry."""
    line = statement_line(
        amount_or_zero("amount"),
        F.coalesce(F.col("description"), F.lit("")),
        F.coalesce(F.col("category"), F.lit("Uncategorized")),
        type_or_expense("txn_type"),
        F.col("ts"),
        currency,
    )
    return ledger.select("entry_id", "user_id", line.alias("line"))


def calendar_columns(ledger: DataFrame) -> DataFrame:
    """Calendar fields and date texts derived from each entry's timestamp."""
    fields = calendar_fields(F.col("ts"))
    return ledger.select("entry_id", *[c.alias(n) for n, c in fields.items()])
