"""Bulk corrections: category edits, rejected edits and undo clicks.

Edits address entries by their stable ``entry_id``; the ledger never
rewrites a row in place, every correction returns a new ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.operators.ordering import KEYS_PER_BUCKET, dense_position, rows_at
from tallybook.schema import LEDGER_COLUMNS


def latest_edits(edits: DataFrame) -> DataFrame:
    """The newest edit (largest ``seq``) per entry, and how many edits named it."""
    return edits.groupBy("entry_id").agg(
        F.max_by("category", "seq").alias("new_category"),
        F.count(F.lit(1)).alias("edits"),
    )


def set_category(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """Every entry with its category after the latest edit naming it.

    Whoever sent the edit, the value is taken exactly. Entries without edits
    keep their category, null included; edits of unknown ids change nothing.
    Both join sides are unique per ``entry_id``, so the join has no hot key.
    """
    latest = latest_edits(edits)
    joined = ledger.join(latest, "entry_id", "left")
    edited = F.col("edits").isNotNull()
    return joined.select(
        *[
            F.when(edited, F.col("new_category")).otherwise(F.col("category")).alias("category")
            if c == "category"
            else F.col(c)
            for c in ledger.columns
        ],
        edited.alias("edited"),
    )


def rejected_edits(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """Edits whose entry does not exist, with the reason.

    'empty_ledger' when there are no entries, 'out_of_range' below 1 or past
    the highest id, else 'not_found' (for example a gap left by an undo).
    """
    bounds = ledger.agg(F.count(F.lit(1)).alias("n"), F.max("entry_id").alias("top"))
    n = bounds.select("n").scalar()
    top = bounds.select("top").scalar()
    missing = edits.join(ledger.select("entry_id"), "entry_id", "left_anti")
    reason = (
        F.when(n == 0, F.lit("empty_ledger"))
        .when((F.col("entry_id") < 1) | (F.col("entry_id") > top), F.lit("out_of_range"))
        .otherwise(F.lit("not_found"))
    )
    return missing.select("seq", "user_id", "entry_id", "category", reason.alias("reason"))


def edits_by_position(ledger: DataFrame, edits: DataFrame, keys_per_bucket: int = KEYS_PER_BUCKET) -> DataFrame:
    """Category edits that name an entry by its row number: entry_id, position, user_id, old_category, category.

    ``edits`` has seq, position and category. The newest edit of a position
    holds; positions that the ledger doesn't have are left out.
    """
    latest = edits.groupBy("position").agg(F.max_by("category", "seq").alias("new_category"))
    entries = ledger.select("entry_id", "user_id", F.col("category").alias("old_category"))
    found = rows_at(entries, "entry_id", latest, keys_per_bucket)
    return found.select("entry_id", "position", "user_id", "old_category", F.col("new_category").alias("category"))


def undo_last(ledger: DataFrame, undos: DataFrame) -> DataFrame:
    """Entries removed by undo clicks: per user, one newest entry per click.

    A user with k clicks (distinct ``seq``) loses their k entries with the
    largest ids, whatever their type or date. Positions are computed with
    range buckets, so a user owning a third of the ledger is still spread
    over many tasks.
    """
    clicks = undos.groupBy("user_id").agg(F.count_distinct("seq").alias("clicks"))
    owned = ledger.select("user_id", "entry_id").join(clicks, "user_id", "left_semi")
    ranked = dense_position(owned, "entry_id", group_by=["user_id"], descending=True, out="from_top")
    return ranked.join(clicks, "user_id").where(F.col("from_top") <= F.col("clicks")).select(
        "user_id", "entry_id"
    )


def apply_corrections(ledger: DataFrame, edits: DataFrame, undos: DataFrame) -> DataFrame:
    """The ledger after a batch of undo clicks, then the latest category edits."""
    removed = undo_last(ledger, undos)
    kept = ledger.select(*LEDGER_COLUMNS).join(removed.select("entry_id"), "entry_id", "left_anti")
    return set_category(kept, edits).drop("edited").select(*LEDGER_COLUMNS)
