"""Joins that hold up when one key has a large share of all rows, or when few rows of a large table match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARE = 1000  # a key with more than one in so many rows is hot, so there are fewer hot keys than this
SKETCH_BITS = 1 << 27  # a sketch of keys takes 16 MB at most
BLOCK_BITS = 15  # Spark's bitmaps have 2^15 bits each


def look_up(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Left join ``rows`` to a ``table`` that is unique in ``keys``.

    Hot keys, of which there can't be many, are broadcast, so their rows stay
    where they are; only the others are shuffled. Keys must not be null.
    """
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    hot = counts.filter(F.col("n") * SHARE > F.lit(rows.count())).select(*keys)
    hot = F.broadcast(hot.join(table, keys, "left").withColumn("is_hot", F.lit(True)))
    marked = rows.join(hot, keys, "left")
    rest = marked.filter("is_hot is null").select(*rows.columns).join(table, keys, "left")
    return marked.filter("is_hot").drop("is_hot").unionByName(rest)


def _marked(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``likely``: false only where the keys are surely not in ``wanted``.

    Every wanted key sets one bit by its hash. The bits are broadcast, so rows
    are told apart where they lie. Many millions of keys set most bits; then more
    rows are likely, and results stay the same.
    """
    bit = F.pmod(F.xxhash64(*keys), F.lit(SKETCH_BITS))
    block, place = F.shiftright(bit, BLOCK_BITS), bit.bitwiseAND((1 << BLOCK_BITS) - 1)
    sketch = wanted.groupBy(block.alias("_block")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set: Column = F.getbit(byte, place.bitwiseAND(7).cast("int")) == 1
    found = rows.withColumn("_block", block).join(F.broadcast(sketch), "_block", "left")
    return found.select(*rows.columns, F.coalesce(is_set, F.lit(False)).alias("likely"))


def likely_in(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """All rows whose keys are in ``wanted``, and a few others: a filter before a join, which then shuffles little."""
    return _marked(rows, wanted, keys).filter("likely").drop("likely")


def without(rows: DataFrame, unwanted: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose keys aren't in ``unwanted``. Only rows that may be are shuffled."""
    marked = _marked(rows, unwanted, keys)
    rest = marked.filter("likely").join(unwanted, keys, "left_anti")
    return marked.filter("not likely").unionByName(rest).drop("likely")
