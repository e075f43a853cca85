"""Shared job settings and snapshot storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.functions.calendar import normalize_period
from tallybook.operators.filters import filter_user
from tallybook.schema import LEDGER_COLUMNS
from tallybook.session import fresh_folder
from tallybook.sources.tables import ledger

# The report instant used when a job is run without an explicit ``as_of``.
DEFAULT_AS_OF = "2025-04-16 12:00:00"


def entries_of(spark: SparkSession, folder: str, user: str | None) -> DataFrame:
    """The stored ledger, or only the entries of the user named."""
    entries = ledger(spark, folder)
    return entries if user is None else filter_user(entries, user)


def in_period(report: DataFrame, period: str | None) -> DataFrame:
    """A whole report, or only its rows for a period, which may be given as in the chat."""
    return report if period is None else report.filter(F.col("period") == normalize_period(period))


def with_calendar_keys(ledger: DataFrame) -> DataFrame:
    """Add the stored ``day`` and partition ``month`` columns (both dates)."""
    day = F.to_date("ts")
    return ledger.withColumn("day", day).withColumn("month", F.trunc(day, "month"))


def write_snapshot(ledger: DataFrame, path: str, high_water=None) -> None:
    """Store a ledger snapshot: entries partitioned by month, then its metadata.

    ``meta`` holds the highest entry id ever issued, which an undo must not
    lower, and is written last: a snapshot without it is incomplete and is
    never read.
    """
    entries = with_calendar_keys(ledger.select(*LEDGER_COLUMNS))
    entries.write.mode("errorifexists").partitionBy("month").parquet(f"{path}/entries")
    spark = ledger.sparkSession
    written = spark.read.parquet(f"{path}/entries")
    top = written.agg(F.max("entry_id").alias("m"), F.count(F.lit(1)).alias("entries"))
    if high_water is not None:
        top = top.select(F.greatest(F.col("m"), F.lit(high_water).cast("bigint")).alias("high_water"), "entries")
    else:
        top = top.select(F.col("m").alias("high_water"), "entries")
    top.coalesce(1).write.mode("errorifexists").parquet(f"{path}/meta")


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The entries of a complete snapshot, in ledger column order."""
    spark.read.parquet(f"{path}/meta")
    return spark.read.parquet(f"{path}/entries").select(*LEDGER_COLUMNS)


def read_high_water(spark: SparkSession, path: str) -> int:
    row = spark.read.parquet(f"{path}/meta").first()
    return int(row["high_water"] or 0)


def new_snapshot_path(spark: SparkSession, label: str) -> str:
    return fresh_folder(spark, label)
