"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.common import stored

EDGES = "a bigint, b bigint"


def _shortcuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of each batch by a star around every smallest node."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            top = x
            while parent.setdefault(top, top) != top:
                top = parent[top]
            while parent[x] != top:
                parent[x], x = top, parent[x]
            return top

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        nodes = [x for x in parent if root(x) != x]
        yield pa.record_batch({"a": pa.array(map(root, nodes), pa.int64()), "b": pa.array(nodes, pa.int64())})


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour, then the smaller ones.

    Both halves keep components intact; repeated, they end in stars. Only a
    minimum is gathered per node, so a node with very many edges is no burden.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    large = both.filter("b > a").join(least, "a").select(F.col("m").alias("a"), "b").filter("a < b").distinct()
    least = large.groupBy("b").agg(F.min("a").alias("m"))
    down = large.join(least, "b")
    return (
        down.select(F.col("m").alias("x"), F.col("a").alias("y"))
        .union(least.select("m", "b"))
        .filter("x < y")
        .select(F.col("x").alias("a"), F.col("y").alias("b"))
        .distinct()
    )


def components(edges: DataFrame) -> DataFrame:
    """Map every node that has a smaller node in its component to the smallest: (node, component).

    ``edges`` has bigint columns a and b; direction, repeats and loops don't
    matter, and edges with a null end are ignored.
    """
    now = edges.select("a", "b").filter("a <> b").mapInArrow(_shortcuts, EDGES).distinct()
    before = None
    while True:
        now = stored(now, "components")
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return now.select(F.col("b").alias("node"), F.col("a").alias("component"))
        before = state
        now = _toward_smallest(now)
