"""Ingest spreadsheet export files as they land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.schema import LEDGER_COLUMNS, SHEET_CELLS
from tallybook.sources import sheets
from tallybook.sources.tables import read_if_present
from tallybook.streaming.common import run_until_caught_up

CELLS_SCHEMA = ", ".join(f"`{c}` string" for c in SHEET_CELLS)


def landing_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New CSV export files in ``landing`` (searched recursively) as raw cells and file."""
    reader = (
        spark.readStream.schema(CELLS_SCHEMA)
        .options(**sheets.READ_OPTIONS)
        .option("header", "false")
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.csv(landing)
    # The folder and the name together identify a file in the landing area.
    name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+)$", 1)
    return raw.select("*", name.alias("export_file"))


def _numbered_lines(batch: DataFrame) -> DataFrame:
    """Give each file's lines their 1-based number within the file.

    A file is read whole by one task, in order, so its rows carry
    consecutive increasing ids; a line's number is its id minus the file's
    smallest id, plus one.
    """
    with_id = batch.withColumn("_mono", F.monotonically_increasing_id())
    starts = with_id.groupBy("export_file").agg(F.min("_mono").alias("_start"))
    return with_id.join(starts, "export_file").select(
        "export_file", (F.col("_mono") - F.col("_start") + 1).alias("line_no"), *SHEET_CELLS
    )


def _progress(spark: SparkSession, store: str, batch_id: int) -> tuple[int, bool]:
    """The highest id committed so far, and whether a batch is committed."""
    commits = read_if_present(spark, f"{store}/commits")
    if commits is None:
        return 0, False
    top, done = commits.agg(F.max("high_water"), F.max(F.col("batch_id") == batch_id)).first()
    return top or 0, bool(done)


def start_sheet_ingest(
    spark: SparkSession, files: DataFrame, store: str, checkpoint: str, available_now: bool = True
):
    """Type each micro-batch of export files and append it to the ledger store.

    Entry ids continue from the highest id committed so far, in
    (file name, line) order within a micro-batch. A batch's entries are
    written whole to their own folder and then committed; a batch that is
    run again after a stop is skipped once committed, or rewritten if not.
    """

    def ingest(batch: DataFrame, batch_id: int) -> None:
        top, done = _progress(spark, store, batch_id)
        if done:
            return
        typed = sheets.sheet_ingest(_numbered_lines(batch), first_id=top + 1)
        path = f"{store}/ledger/batch_id={batch_id}"
        typed.write.mode("overwrite").partitionBy("month").parquet(path)
        new_top = spark.read.parquet(path).agg(F.max("entry_id")).first()[0] or top
        spark.createDataFrame([(batch_id, int(new_top))], "batch_id bigint, high_water bigint").write.mode(
            "append"
        ).parquet(f"{store}/commits")

    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_sheet_store(spark: SparkSession, store: str) -> DataFrame:
    """The committed entries of a sheet ledger store."""
    commits = spark.read.parquet(f"{store}/commits").select("batch_id").distinct()
    entries = spark.read.parquet(f"{store}/ledger")
    return entries.join(commits, "batch_id", "left_semi").select(*LEDGER_COLUMNS, "day", "month")


def ingest_landing_folder(spark: SparkSession, landing: str, work: str) -> DataFrame:
    """Ingest every export file in ``landing`` once; returns the ledger store."""
    store = f"{work}/store"
    run_until_caught_up(start_sheet_ingest(spark, landing_stream(spark, landing), store, f"{work}/checkpoint"))
    return read_sheet_store(spark, store)
