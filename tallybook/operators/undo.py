"""Which entry every undo removes.

An undo removes the user's present entry with the largest id. Ids needn't arrive
in rising order, so a user's entries form a priority queue, not a stack.

Whether an undo finds anything among a set of entries depends on counts only:
with +1 for each entry of the set as it arrives and -1 for each undo, an undo
finds nothing exactly where the running sum reaches a new low below zero. Users
with a long history are therefore cut in halves by entry id, again and again:
an undo that finds an entry in the upper half stays there, the others move on to
the lower half. After a few rounds every part is small enough for a heap, and a
user with a third of all changes is spread over many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.operators.joins import likely_in
from tallybook.operators.ordering import KEYS_PER_BUCKET, dense_position, key_bucket

PART = 1 << 17  # entries of one user that a single task may hold


def _finds_any(undos: DataFrame, entries: DataFrame, keys: list[str], keys_per_bucket: int) -> DataFrame:
    """Add ``found`` to undos: whether the entries with the same keys leave one for it.

    Sums and minima are taken in ranges of ``seq`` first and across ranges over a
    table with one row each, so no task sees the whole history of a key.
    """
    stored = entries.filter("seq is null").groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    arrivals = entries.filter("seq is not null").select(*keys, "seq", F.lit(1).alias("d"))
    events = arrivals.unionByName(undos.select(*keys, "seq", F.lit(-1).alias("d"))).withColumn("b", key_bucket("seq", keys_per_bucket))
    block = [*keys, "b"]
    inside = Window.partitionBy(*block).orderBy("seq")
    events = events.withColumn("sum", F.sum("d").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    events = events.withColumn("low", F.min("sum").over(inside.rowsBetween(Window.unboundedPreceding, -1)))

    before = Window.partitionBy(*keys).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    blocks = events.groupBy(*block).agg(F.sum("d").alias("total"), F.min("sum").alias("least")).join(stored, keys, "left")
    blocks = blocks.withColumn("start", F.coalesce("n", F.lit(0)) + F.coalesce(F.sum("total").over(before), F.lit(0)))
    blocks = blocks.withColumn("low_before", F.min(F.col("start") + F.col("least")).over(before)).select(*block, "start", "low_before")
    lowest = F.least(F.lit(0), F.col("low_before"), F.col("start") + F.col("low"))
    summed = events.filter("d < 0").join(blocks, block)
    return summed.select(*keys, "seq", (F.col("start") + F.col("sum") >= lowest).alias("found"))


def _split(entries: DataFrame, undos: DataFrame, longest: int, part: int, keys_per_bucket: int) -> tuple[DataFrame, DataFrame]:
    """Cut long histories into parts of at most ``part`` entries and as many undos, numbered from the highest ids."""
    ranked = dense_position(entries, "entry_id", group_by=["user_id"], descending=True, out="rank", keys_per_bucket=keys_per_bucket)
    ranked = ranked.withColumn("rank", F.col("rank") - 1).checkpoint()
    undos = _finds_any(undos, ranked, ["user_id"], keys_per_bucket).filter("found").withColumn("part", F.lit(0).cast("bigint"))
    size = 1 << max(0, longest - 1).bit_length()
    while size > part:
        upper = ranked.filter(F.col("rank") % size < size // 2).withColumn("part", F.floor(F.col("rank") / size))
        halved = _finds_any(undos, upper, ["user_id", "part"], keys_per_bucket)
        size //= 2
        undos = halved.withColumn("part", 2 * F.col("part") + F.when(F.col("found"), 0).otherwise(1)).checkpoint()
    return ranked.withColumn("part", F.floor(F.col("rank") / size)).drop("rank"), undos.drop("found")


def _pop_largest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay parts one after the other, in order of ``seq``; only one part's ids are held."""
    part, heap = None, []
    for batch in batches:
        seqs, ids = [], []
        for user, number, seq, entry in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (user, number) != part:
                part, heap = (user, number), []
            if entry is not None:
                heapq.heappush(heap, -entry)
            elif heap:
                seqs.append(seq)
                ids.append(-heapq.heappop(heap))
        yield pa.record_batch({"seq": pa.array(seqs, pa.int64()), "entry_id": pa.array(ids, pa.int64())})


def top_ranges(owned: DataFrame, clicks: DataFrame) -> DataFrame:
    """The ranges of ids that an undo can reach: user_id, b, undos, and the number of entries ``above`` the range.

    Of a user's stored entries no more can go than there are undos, so only these ranges are sorted, each on its own.
    """
    higher = Window.partitionBy("user_id").orderBy(F.desc("b")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = owned.groupBy("user_id", "b").agg(F.count(F.lit(1)).alias("n")).join(clicks, "user_id")
    return ranges.select("user_id", "b", "undos", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above")).filter("above < undos")


def match_undos(
    stored: DataFrame, appends: DataFrame, undos: DataFrame, part: int = PART, keys_per_bucket: int = KEYS_PER_BUCKET
) -> DataFrame:
    """The entry that each undo removes: (seq, entry_id). Undos that find nothing are left out.

    ``stored`` has user_id and entry_id of the entries present beforehand,
    ``appends`` also the ``seq`` at which each entry arrives, ``undos`` user_id
    and seq. Ids and seqs are unique.
    """
    clicks = undos.groupBy("user_id").agg(F.count(F.lit(1)).alias("undos"))
    owned = stored.select("user_id", "entry_id", key_bucket("entry_id", keys_per_bucket).alias("b"))
    ranges = top_ranges(owned, clicks)
    inside = Window.partitionBy("user_id", "b").orderBy(F.desc("entry_id"))
    top = likely_in(owned, ranges, ["user_id", "b"]).join(ranges, ["user_id", "b"])
    top = top.withColumn("rank", F.row_number().over(inside)).filter(F.col("above") + F.col("rank") <= F.col("undos"))
    entries = top.select("user_id", "entry_id", F.lit(None).cast("bigint").alias("seq")).unionByName(
        appends.select("user_id", "entry_id", "seq").join(clicks.select("user_id"), "user_id", "left_semi")
    ).checkpoint()
    undos = undos.select("user_id", "seq")

    sizes = entries.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).join(clicks, "user_id")
    long = sizes.filter(F.col("n") + F.col("undos") > part).select("user_id", "n").checkpoint()
    longest = long.agg(F.max("n")).first()[0]
    whole = F.lit(0).cast("bigint").alias("part")
    if longest is None:
        entries, undos = entries.select("*", whole), undos.select("*", whole)
    else:
        cut = _split(*(x.join(long, "user_id", "left_semi") for x in (entries, undos)), longest, part, keys_per_bucket)
        entries, undos = (
            x.join(long, "user_id", "left_anti").select("*", whole).unionByName(y) for x, y in zip((entries, undos), cut, strict=True)
        )
    events = entries.unionByName(undos, allowMissingColumns=True).select("user_id", "part", "seq", "entry_id")
    ordered = events.repartition("user_id", "part").sortWithinPartitions("user_id", "part", "seq")
    return ordered.mapInArrow(_pop_largest, "seq bigint, entry_id bigint")
