"""Streaming jobs over chat messages and the ledger change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators.messages import changes_from_messages
from tallybook.schema import CHANGE_COLUMNS, CHAT_MESSAGES_SCHEMA, LEDGER_CHANGES_SCHEMA
from tallybook.session import fresh_folder
from tallybook.sources.tables import ledger
from tallybook.sources.versions import LedgerVersions
from tallybook.streaming.common import run_until_caught_up, table_stream


def start_message_changes(messages: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Turn the message stream into change rows, appended exactly once."""
    writer = (
        changes_from_messages(messages)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(out)


def stream_message_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows extracted from the chat message stream."""
    work = fresh_folder(spark, "stream-messages")
    stream = table_stream(spark, folder, "chat_messages", CHAT_MESSAGES_SCHEMA)
    run_until_caught_up(start_message_changes(stream, f"{work}/changes", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/changes")


def start_apply_changes(changes: DataFrame, store: LedgerVersions, checkpoint: str, available_now: bool = True):
    """Commit each micro-batch of the change log as a new version of the ledger.

    The store must have a first version. A batch that is delivered again after
    a failure is recognised by its number, and changes take effect in ``seq``
    order whatever the batch boundaries.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.commit(batch.select(*CHANGE_COLUMNS), number=batch_id + 1)

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _streamed(spark: SparkSession, folder: str, max_files_per_trigger: int | None) -> LedgerVersions:
    work = fresh_folder(spark, "stream-changes")
    store = LedgerVersions(spark, f"{work}/ledger")
    stream = table_stream(spark, folder, "ledger_changes", LEDGER_CHANGES_SCHEMA, max_files_per_trigger)
    store.create(ledger(spark, folder))
    run_until_caught_up(start_apply_changes(stream, store, f"{work}/checkpoint"))
    return store


def stream_apply_changes(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ledger after the whole change log has streamed in."""
    return _streamed(spark, folder, max_files_per_trigger).entries()


def stream_report_sums(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Entries and amounts per user, day, type and category, kept current by the change stream."""
    return _streamed(spark, folder, max_files_per_trigger).sums()
