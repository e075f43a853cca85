"""Dense 1-based positions over a sort key, without a single-partition sort.

A global ``row_number()`` moves every row into one task. Here rows are cut
into buckets that are contiguous ranges of the key; each bucket is counted, the
counts are turned into offsets over a table of at most (groups x buckets)
rows, and a row's position is its bucket's offset plus its row number inside
the bucket. Unique integer keys are cut at fixed widths, so a bucket never holds
more than KEYS_PER_BUCKET rows however large the table is, and a group that
holds a third of all rows is still spread over every bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEYS_PER_BUCKET = 1 << 20


def key_bucket(key: str, keys_per_bucket: int = KEYS_PER_BUCKET) -> Column:
    """The number of the fixed-width range that an integer key falls into."""
    return F.floor(F.col(key) / keys_per_bucket)


def dense_position(
    df: DataFrame,
    order_by: str | Sequence[str],
    *,
    group_by: Sequence[str] = (),
    bucket_by: Sequence[str] | None = None,
    descending: bool = False,
    out: str = "position",
    keys_per_bucket: int = KEYS_PER_BUCKET,
) -> DataFrame:
    """Add ``out``: 1 + the number of rows of the same group that sort before.

    ``order_by`` must be unique within a group. ``bucket_by`` names columns
    whose values are contiguous ranges of the order (for example a file and a
    block of its line numbers); without it, a single integer ``order_by``
    column is cut into ranges of ``keys_per_bucket`` values.
    """
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    groups = list(group_by)
    if bucket_by is None:
        if len(order) != 1:
            raise ValueError("fixed-width buckets need a single integer order column")
        df = df.withColumn("_bucket", key_bucket(order[0], keys_per_bucket))
        buckets = ["_bucket"]
    else:
        buckets = list(bucket_by)

    keys = groups + buckets
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    bucket_order = [F.desc(b) for b in buckets] if descending else [F.asc(b) for b in buckets]
    w = Window.partitionBy(*groups).orderBy(*bucket_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))

    row_order = [F.desc(c) for c in order] if descending else [F.asc(c) for c in order]
    inner = Window.partitionBy(*keys).orderBy(*row_order)
    positioned = df.join(offsets, keys).withColumn(
        out, (F.col("_offset") + F.row_number().over(inner)).cast("bigint")
    )
    drop = ["_offset"] + (["_bucket"] if bucket_by is None else [])
    return positioned.drop(*drop)


def rows_at(df: DataFrame, key: str, positions: DataFrame, keys_per_bucket: int = KEYS_PER_BUCKET) -> DataFrame:
    """The rows at given positions: the columns of ``df``, then those of ``positions``.

    ``positions`` has unique numbers in ``position``; 1 is the row with the
    smallest ``key``, a unique integer. Positions beyond the rows are left out.
    Only the ranges of keys that hold a wanted row are numbered.
    """
    counts = df.groupBy(key_bucket(key, keys_per_bucket).alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    ranges = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # A range spans at most two blocks of as many positions as it may hold.
    block = F.explode(F.sequence(F.floor((F.col("_offset") + 1) / keys_per_bucket), F.floor((F.col("_offset") + F.col("_n")) / keys_per_bucket)))
    wanted = positions.withColumn("_block", F.floor(F.col("position") / keys_per_bucket)).join(ranges.withColumn("_block", block), "_block")
    place = F.col("position") - F.col("_offset")
    wanted = wanted.withColumn("_place", place).filter((F.col("_place") >= 1) & (F.col("_place") <= F.col("_n"))).drop("_block", "_n", "_offset")
    inside = Window.partitionBy("_bucket").orderBy(key)
    touched = df.withColumn("_bucket", key_bucket(key, keys_per_bucket)).join(wanted.select("_bucket").distinct(), "_bucket", "left_semi")
    return touched.withColumn("_place", F.row_number().over(inside)).join(wanted, ["_bucket", "_place"]).drop("_bucket", "_place")


def positions_of(df: DataFrame, key: str, wanted: DataFrame, keys_per_bucket: int = KEYS_PER_BUCKET) -> DataFrame:
    """The 1-based positions of some rows of ``df`` by their unique integer ``key``: (key, position).

    Only the ranges of keys that hold a wanted row are numbered.
    """
    counts = df.groupBy(key_bucket(key, keys_per_bucket).alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    touched = offsets.join(wanted.select(key_bucket(key, keys_per_bucket).alias("_bucket")).distinct(), "_bucket")
    rows = df.select(key, key_bucket(key, keys_per_bucket).alias("_bucket")).join(touched, "_bucket")
    place = F.col("_offset") + F.row_number().over(Window.partitionBy("_bucket").orderBy(key))
    return rows.select(key, place.alias("position")).join(wanted.select(key), key, "left_semi")
