"""Correction jobs: edits, undos, change-log replay and chat commands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.operators import corrections as C
from tallybook.operators import messages as M
from tallybook.operators.replay import audit_changes, rejected_appends
from tallybook.operators.replay import replay_changes as _replay
from tallybook.operators.spellings import canonical_categories, suggest_categories, with_canonical_categories
from tallybook.plans.common import new_snapshot_path, read_high_water, read_snapshot, write_snapshot
from tallybook.session import fresh_folder
from tallybook.sources.tables import ledger, read_table
from tallybook.sources.versions import LedgerVersions


def set_category(spark: SparkSession, folder: str) -> DataFrame:
    """Entries with the latest category edit applied."""
    out = C.set_category(ledger(spark, folder), read_table(spark, folder, "category_edits"))
    return out.select("entry_id", "user_id", "category", "edited")


def rejected_edits(spark: SparkSession, folder: str) -> DataFrame:
    return C.rejected_edits(ledger(spark, folder), read_table(spark, folder, "category_edits"))


def undo_last(spark: SparkSession, folder: str) -> DataFrame:
    return C.undo_last(ledger(spark, folder), read_table(spark, folder, "undo_requests"))


def last_issued(ledger_df: DataFrame) -> int:
    return ledger_df.agg(F.max("entry_id")).first()[0] or 0


def correction_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Apply edits and undo clicks, write the corrected snapshot and its rejects.

    The snapshot keeps the highest id ever issued, which undos do not lower.
    """
    base = ledger(spark, folder)
    edits = read_table(spark, folder, "category_edits")
    undos = read_table(spark, folder, "undo_requests")
    path = new_snapshot_path(spark, "corrected")
    write_snapshot(C.apply_corrections(base, edits, undos), path, last_issued(base))
    C.rejected_edits(base, edits).write.mode("errorifexists").parquet(f"{path}/rejected_edits")
    return read_snapshot(spark, path)


def replay_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the change log onto the stored ledger; write the result and the appends without an id."""
    base = ledger(spark, folder)
    changes = read_table(spark, folder, "ledger_changes")
    issued = base.select("entry_id").unionByName(
        changes.where(F.col("op") == "append").select("entry_id")
    ).agg(F.max("entry_id")).first()[0]
    path = new_snapshot_path(spark, "replayed")
    write_snapshot(_replay(base, changes), path, issued)
    rejected_appends(changes).write.mode("errorifexists").parquet(f"{path}/rejected_appends")
    return read_snapshot(spark, path)


def position_edits(ledger_df: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply category edits that name row numbers; write the edited ledger and the edits without a valid number.

    Returns the edited entries. Rejects carry the highest valid number.
    """
    spark = ledger_df.sparkSession
    path = new_snapshot_path(spark, "position-edits")
    C.edits_by_position(ledger_df, edits).write.mode("errorifexists").parquet(f"{path}/edited")
    edited = spark.read.parquet(f"{path}/edited")
    applied = C.set_category(ledger_df, edited.select("entry_id", "category", F.lit(0).alias("seq")))
    write_snapshot(applied, path, last_issued(ledger_df))
    highest = ledger_df.count()
    invalid = edits.where(~F.col("position").between(1, highest)).select("*", F.lit(1).alias("from"), F.lit(highest).alias("to"))
    invalid.write.mode("errorifexists").parquet(f"{path}/rejected_edits")
    return edited


def category_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Merge category spellings, write the ledger with the merged ones, and list what became of each text."""
    base = ledger(spark, folder)
    path = new_snapshot_path(spark, "categories")
    canonical_categories(base).write.mode("errorifexists").parquet(f"{path}/spellings")
    spellings = spark.read.parquet(f"{path}/spellings")
    write_snapshot(with_canonical_categories(base, spellings), path, last_issued(base))
    return spellings


def category_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """A category for every uncategorized entry that others like it give a clue to."""
    return suggest_categories(ledger(spark, folder))


def command_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Chat commands that had no effect, with the reason."""
    return M.command_failures(read_table(spark, folder, "chat_messages"))


def snapshot_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Commit the change log as a new version of the ledger, and say what happened to each month."""
    store = LedgerVersions(spark, fresh_folder(spark, "versions"))
    store.create(ledger(spark, folder))
    return store.commit(read_table(spark, folder, "ledger_changes"))


def change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What every change of the log did, to explain missing, removed or recategorized entries."""
    return audit_changes(ledger(spark, folder), read_table(spark, folder, "ledger_changes"))


def changes_from_messages(spark: SparkSession, folder: str) -> DataFrame:
    return M.changes_from_messages(read_table(spark, folder, "chat_messages"))


def apply_messages(spark: SparkSession, messages: DataFrame, path: str, previous: str | None = None, start: DataFrame | None = None) -> None:
    """Apply chat commands to the ``previous`` snapshot, or to a ``start`` ledger, and write a new one.

    A snapshot lists the messages applied so far, so none is applied twice, and
    new entries continue from the highest id it ever issued.
    """
    base = read_snapshot(spark, previous) if previous else start
    issued = read_high_water(spark, previous) if previous else last_issued(base)
    done = spark.read.parquet(f"{previous}/applied_messages") if previous else None
    fresh = messages.join(done, "seq", "left_anti") if previous else messages
    applied = fresh.select("seq").unionByName(done) if previous else fresh.select("seq")
    applied.write.mode("errorifexists").parquet(f"{path}/applied_messages")
    write_snapshot(M.message_ingest(base, fresh, F.lit(issued)), path, issued)


def message_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Apply chat prefix commands to the stored ledger and write the result."""
    path = new_snapshot_path(spark, "messages")
    apply_messages(spark, read_table(spark, folder, "chat_messages"), path, start=ledger(spark, folder))
    return read_snapshot(spark, path)
