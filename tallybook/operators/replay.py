"""Replaying an ordered change log of appends, category edits and undos.

Undos are matched with the entries that they remove first (see ``undo``). Each
entry is then present from its append to its removal, or to the end, and only
the category edits sent in between reach it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.operators.joins import likely_in
from tallybook.operators.ordering import KEYS_PER_BUCKET, key_bucket
from tallybook.operators.undo import PART, match_undos
from tallybook.schema import CHANGE_COLUMNS, LEDGER_COLUMNS


def first_appends(changes: DataFrame, ledger: DataFrame, retired: DataFrame | None = None) -> DataFrame:
    """Appends that take effect: the first per entry id, for ids never present.

    ``retired`` holds ids that were present in earlier snapshots and have
    since been removed; they stay unusable.
    """
    appends = changes.where((F.col("op") == "append") & F.col("entry_id").isNotNull())
    first = appends.groupBy("entry_id").agg(
        F.min_by(F.struct(*[c for c in CHANGE_COLUMNS if c != "entry_id"]), "seq").alias("r")
    ).select("entry_id", "r.*")
    taken = ledger.select("entry_id")
    if retired is not None:
        taken = taken.unionByName(retired.select("entry_id"))
    return first.join(likely_in(taken, appends, ["entry_id"]), "entry_id", "left_anti")


def with_appends(ledger: DataFrame, appends: DataFrame) -> DataFrame:
    """All entries that are ever present, with the ``seq`` of their append as ``added_seq`` (null if stored before)."""
    stored = ledger.select(*LEDGER_COLUMNS, F.lit(None).cast("bigint").alias("added_seq"))
    return stored.unionByName(appends.select(*LEDGER_COLUMNS, F.col("seq").alias("added_seq")))


def _edits(changes: DataFrame) -> DataFrame:
    return changes.where((F.col("op") == "set_category") & F.col("entry_id").isNotNull())


def apply_edits(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Entries with the newest category edit sent after their append, in ledger columns."""
    edits = _edits(changes).select("seq", "entry_id", F.col("category").alias("new_category"))
    reach = (
        edits.join(entries.select("entry_id", "added_seq"), "entry_id")
        .where(F.col("added_seq").isNull() | (F.col("seq") > F.col("added_seq")))
        .groupBy("entry_id")
        .agg(F.max_by("new_category", "seq").alias("new_category"), F.count(F.lit(1)).alias("hits"))
    )
    category = F.when(F.col("hits").isNotNull(), F.col("new_category")).otherwise(F.col("category")).alias("category")
    return entries.join(reach, "entry_id", "left").select(*[category if c == "category" else c for c in LEDGER_COLUMNS])


def rejected_appends(changes: DataFrame) -> DataFrame:
    """Appends without an entry id, complete: nothing could address such an entry."""
    return changes.where((F.col("op") == "append") & F.col("entry_id").isNull())


def replay_changes(
    ledger: DataFrame,
    changes: DataFrame,
    retired: DataFrame | None = None,
    part: int = PART,
    keys_per_bucket: int = KEYS_PER_BUCKET,
) -> DataFrame:
    """The ledger left after applying ``changes`` in ``seq`` order.

    'append' adds the logged entry as is, unless its id is or ever was
    present or is missing (see ``rejected_appends``); 'set_category' changes an
    entry present at that moment; 'undo' removes the user's present entry with
    the largest id, if any. Other ops change nothing.
    """
    base = ledger.select(*LEDGER_COLUMNS)
    appends = first_appends(changes, base, retired).checkpoint()
    removed = match_undos(base, appends, changes.where(F.col("op") == "undo"), part, keys_per_bucket)
    present = with_appends(base, appends).join(removed.select("entry_id"), "entry_id", "left_anti")
    return apply_edits(present, changes)


def _before(events: DataFrame, keys_per_bucket: int) -> DataFrame:
    """Add ``old``: the state that an entry's previous event left, taken in ranges of ``seq`` first.

    An entry that is edited over and over is thereby spread over many tasks.
    """
    events = events.withColumn("b", key_bucket("seq", keys_per_bucket))
    inside = Window.partitionBy("entry_id", "b").orderBy("seq")
    blocks = events.groupBy("entry_id", "b").agg(F.max_by("state", "seq").alias("state"))
    earlier = F.lag("state").over(Window.partitionBy("entry_id").orderBy("b")).alias("before")
    joined = events.join(blocks.select("entry_id", "b", earlier), ["entry_id", "b"])
    return joined.withColumn("old", F.coalesce(F.lag("state").over(inside), "before")).drop("b", "before")


def audit_changes(ledger: DataFrame, changes: DataFrame, part: int = PART, keys_per_bucket: int = KEYS_PER_BUCKET) -> DataFrame:
    """What each change did to the ledger: seq, user_id, op, outcome, entry_id, old_category.

    Appends are 'added', or fail with 'no_id' or 'duplicate_id'; category edits
    are 'edited' or meet 'no_entry'; undos are 'removed', or 'nothing_to_undo'.
    Other ops are 'ignored'. ``entry_id`` is the entry that was changed, and
    ``old_category`` what it had just before it was edited or removed.
    """
    appends = first_appends(changes, ledger).checkpoint()
    undos = changes.where(F.col("op") == "undo")
    removed = match_undos(ledger, appends, undos, part, keys_per_bucket).checkpoint()

    life = with_appends(ledger, appends).select("entry_id", "category", "added_seq")
    edits = _edits(changes).select("seq", "entry_id", "category")
    touched = edits.select("entry_id").unionByName(removed.select("entry_id")).distinct()
    life = likely_in(life, touched, ["entry_id"]).join(touched, "entry_id", "left_semi")
    life = life.join(removed.withColumnRenamed("seq", "removed_seq"), "entry_id", "left").checkpoint()
    present = (F.coalesce(F.col("seq") > F.col("added_seq"), F.lit(True))) & F.coalesce(F.col("seq") < F.col("removed_seq"), F.lit(True))
    reached = edits.join(life.drop("category"), "entry_id").where(present)

    # A category may be null, so states are wrapped.
    state = F.struct("category").alias("state")
    start = life.select("entry_id", F.coalesce("added_seq", F.lit(-(1 << 62))).alias("seq"), state)
    end = removed.select("entry_id", "seq", F.struct(F.lit(None).cast("string").alias("category")).alias("state"))
    events = start.unionByName(reached.select("entry_id", "seq", state)).unionByName(end)
    done = _before(events, keys_per_bucket).select("seq", F.col("entry_id").alias("hit"), F.col("old.category").alias("old_category"))
    added = appends.select("seq", F.col("entry_id").alias("hit"), F.lit(None).cast("string").alias("old_category"))
    edited_or_removed = done.join(changes.where(F.col("op") != "append").select("seq"), "seq", "left_semi")

    unusable = F.when(F.col("entry_id").isNull(), "no_id").otherwise("duplicate_id")
    outcome = F.lit("ignored")
    for op, worked, failed in (
        ("append", "added", unusable),
        ("set_category", "edited", F.lit("no_entry")),
        ("undo", "removed", F.lit("nothing_to_undo")),
    ):
        outcome = F.when(F.col("op") == op, F.when(F.col("hit").isNull(), failed).otherwise(F.lit(worked))).otherwise(outcome)
    joined = changes.select("seq", "user_id", "op", "entry_id").join(added.unionByName(edited_or_removed), "seq", "left")
    return joined.select("seq", "user_id", "op", outcome.alias("outcome"), F.col("hit").alias("entry_id"), "old_category")


def net_changes(
    ledger: DataFrame,
    changes: DataFrame,
    retired: DataFrame | None = None,
    part: int = PART,
    keys_per_bucket: int = KEYS_PER_BUCKET,
) -> DataFrame:
    """How the ledger differs after a change log: one row per entry, in ledger columns, with effect and old_category.

    Entries are 'added', 'removed' or 'recategorized'; those that came and went
    are 'passed'. The result is as small as the log, whatever the ledger's size.
    """
    appends = first_appends(changes, ledger, retired).checkpoint()
    gone = match_undos(ledger, appends, changes.where(F.col("op") == "undo"), part, keys_per_bucket).select("entry_id").checkpoint()
    named = _edits(changes).select("entry_id").unionByName(gone).distinct()
    stored = likely_in(ledger.select(*LEDGER_COLUMNS), named, ["entry_id"]).join(named, "entry_id", "left_semi").checkpoint()
    stayed = stored.join(gone, "entry_id", "left_anti")
    edited = apply_edits(with_appends(stayed, appends.limit(0)), changes)
    edited = edited.join(stayed.select("entry_id", F.col("category").alias("old_category")), "entry_id")
    new = apply_edits(with_appends(stored.limit(0), appends), changes)
    parts = {
        "added": new.join(gone, "entry_id", "left_anti"),
        "passed": new.join(gone, "entry_id", "left_semi"),
        "removed": stored.join(gone, "entry_id", "left_semi"),
        "recategorized": edited.where(~F.col("category").eqNullSafe(F.col("old_category"))),
    }
    none = stored.limit(0).select("*", F.lit("").alias("effect"), F.lit(None).cast("string").alias("old_category"))
    for effect, rows in parts.items():
        none = none.unionByName(rows.withColumn("effect", F.lit(effect)), allowMissingColumns=True)
    return none
