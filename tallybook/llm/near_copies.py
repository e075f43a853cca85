"""Near-duplicate documents by MinHash signatures and inverted lists.

Every distinct set of five-word shingles gets a signature of 32 coordinates,
each the minimum of the set under one hash function. Two sets with a
similarity of s agree in a coordinate with probability s. Documents are posted
under their coordinate values; pairs that collide in enough
coordinates are candidates, and full sets confirm them.

* Prefix: two signatures that agree in m of 32 coordinates agree in at
  least one of any 32 - m + 1, so only that many are posted, the rarest
  values first. Values shared by very many unrelated texts are hardly posted.
* Skip: lists are first read in sorted order, linking neighbours only. Then
  lists whose members are already connected are skipped, and in the others
  only members outside the largest component are compared with the rest. So are
  texts with too many shingles of their own: what no other text in the lists
  has bounds the similarity to all of them.

A group of near copies thus costs about as many comparisons as it has members.
How many coordinates must agree follows from the similarity limit: a pair at the
limit is missed with a probability of at most MISSED, and one above it with less.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybook.llm import common as C
from tallybook.llm.components import components

SHINGLE = 5
COORDINATES = 32
MISSED = 3e-5
FREQUENT = 64  # a list longer than this is posted last
NEIGHBOURS = 4  # links per document that the first round confirms at most

_MASKS = C.mix(np.arange(1, COORDINATES + 1, dtype=np.uint64) * np.uint64(7919))
_FACTORS = C.mix(_MASKS) | np.uint64(1)


def matches_at(percent: int) -> int:
    """In how many coordinates a pair must agree at least, to miss few of a similarity of ``percent``."""
    s, missed = percent / 100, 0.0
    for n in range(COORDINATES):
        missed += math.comb(COORDINATES, n) * s**n * (1 - s) ** (COORDINATES - n)
        if missed > MISSED:
            return n
    return COORDINATES


def shingle_sets(batch: pa.RecordBatch, column: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all rows, ascending within a row, and the n + 1 row offsets."""
    data, at = C.flat_text(batch.column(column))
    starts, ends, first = C.words(data, at)
    hashes = C.word_hashes(data, starts, ends, lower=True)
    runs = C.run_hashes(hashes, SHINGLE)
    sets = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= SHINGLE:
            sets.append(np.unique(runs[a : b - SHINGLE + 1]))
        else:
            sets.append(C.run_hashes(hashes[a:b], b - a) if b > a else hashes[:0])
    sizes = np.array([len(s) for s in sets], np.int64)
    return np.concatenate(sets) if sets else runs[:0], np.concatenate([[0], np.cumsum(sizes)])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in C.pieces(batches, "text"):
        values, at = shingle_sets(batch)
        sizes = np.diff(at)
        full = np.flatnonzero(sizes)
        signature = np.zeros((batch.num_rows, COORDINATES), np.uint64)
        digest = np.zeros((batch.num_rows, 2), np.uint64)
        if len(full):
            for i in range(COORDINATES):
                signature[full, i] = np.minimum.reduceat((values ^ _MASKS[i]) * _FACTORS[i], at[full])
            for i in range(2):
                digest[full, i] = np.add.reduceat(C.mix(values + np.uint64(i + 1)), at[full])
        low = np.ascontiguousarray(signature).view(np.int32)[:, ::2].ravel()
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id").cast(pa.int64()),
                "n_shingles": pa.array(sizes, pa.int64()),
                "digest1": pa.array(digest[:, 0].view(np.int64)),
                "digest2": pa.array(digest[:, 1].view(np.int64)),
                "signature": pa.ListArray.from_arrays(
                    pa.array(np.arange(0, len(low) + 1, COORDINATES), pa.int32()), pa.array(low)
                ),
            }
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in C.pieces(batches, "text"):
        values, at = shingle_sets(batch)
        shingles = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values.view(np.int64)))
        yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()), "shingles": shingles})


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of consecutive rows that stand in the same list."""
    last = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if last is not None:
            table = pa.concat_tables([last, table])
        last = table.slice(table.num_rows - 1)
        i, v, doc = (table.column(k).to_numpy() for k in ("i", "v", "doc"))
        same = (i[1:] == i[:-1]) & (v[1:] == v[:-1])
        a, b = doc[:-1][same], doc[1:][same]
        yield pa.record_batch({"a": pa.array(np.minimum(a, b)), "b": pa.array(np.maximum(a, b))})


def _matches(x: str, y: str) -> Column:
    return F.size(F.filter(F.zip_with(x, y, lambda p, q: p == q), lambda same: same))


def _linked(x: str, y: str, percent: int) -> Column:
    """Whether two full shingle sets overlap enough."""
    return (100 + percent) * F.size(F.array_intersect(x, y)) >= percent * (F.size(x) + F.size(y))


def _posts(sets: DataFrame, prefix: int) -> DataFrame:
    """Post every set under its ``prefix`` rarest coordinate values: (i, v, doc, tail)."""
    coordinates = sets.select("doc", F.posexplode("signature").alias("i", "v"))
    frequent = coordinates.groupBy("i", "v").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > FREQUENT)
    late = (
        coordinates.join(frequent, ["i", "v"])
        .groupBy("doc")
        .agg(F.map_from_entries(F.collect_list(F.struct("i", "n"))).alias("late"))
    )
    ranked = F.transform(
        "signature", lambda v, i: F.struct(F.coalesce(F.try_element_at("late", i), F.lit(0)).alias("n"), i.alias("i"), v.alias("v"))
    )
    post = F.explode(F.slice(F.array_sort(ranked), 1, prefix)).alias("post")
    following = [F.get("signature", (F.col("post.i") + k) % COORDINATES) for k in (1, 2, 3)]
    return (
        sets.join(late, "doc", "left")
        .select("doc", "signature", post)
        .select("post.i", "post.v", "doc", F.array(*following).alias("tail"))
    )


def _shingles(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The full shingle sets of the documents named in ``wanted``: (doc_id, shingles)."""
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("shingles", T.ArrayType(T.LongType()))])
    return docs.join(wanted, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(_sets, schema)


def _mixed(lists: DataFrame, found: DataFrame) -> DataFrame:
    """The lists whose members are not all connected, with each member's component and the largest one."""
    placed = lists.join(found, lists["doc"] == found["node"], "left").withColumn("component", F.coalesce("component", "doc"))
    largest = (
        placed.groupBy("i", "v", "component")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("i", "v")
        .agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("parts"))
        .filter("parts > 1")
    )
    return placed.drop("node").join(largest.drop("parts"), ["i", "v"])


def _comparable(mixed: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Add ``own``, the shingles that no other text in the lists has; drop texts that it sets apart.

    With k of n shingles its own, a text shares at most n - k with a text of m
    shingles, and together they have at least m + k.
    """
    sets = _shingles(docs, mixed.select(F.col("doc").alias("doc_id")).distinct())
    single = (
        sets.select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc"), F.count(F.lit(1)).alias("n"))
        .filter("n = 1")
    )
    own = single.groupBy("doc").agg(F.count(F.lit(1)).alias("own"))
    smallest = mixed.groupBy("i", "v").agg(F.min("n_shingles").alias("smallest"))
    known = mixed.join(own, "doc", "left").join(smallest, ["i", "v"]).withColumn("own", F.coalesce("own", F.lit(0)))
    shared = F.col("n_shingles") - F.col("own")
    return known.filter(100 * shared >= percent * (F.greatest("smallest", shared) + F.col("own"))).drop("smallest")


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = _shingles(docs, wanted)
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").filter(_linked("x", "y", percent)).select("a", "b")


def near_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents that are linked by a shingle similarity of ``percent`` or more.

    Takes doc_id and text; returns doc_id, n_shingles, component_id (the
    smallest doc_id that links lead to) and kept (true for that document).
    Texts without words are linked with nothing, and neither are rows without a
    doc_id, whose component_id is null. Rows that repeat a doc_id count as
    copies of each other where their texts are equal.
    """
    matches = matches_at(percent)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    schema = "doc_id bigint, n_shingles bigint, digest1 bigint, digest2 bigint, signature array<int>"
    signed = C.stored(docs.mapInArrow(_signatures, schema), "signatures")
    same = ["n_shingles", "digest1", "digest2"]
    classes = C.stored(
        signed.filter("n_shingles > 0 and doc_id is not null")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("doc"), F.first("signature").alias("signature")),
        "shingle-classes",
    )
    sized = classes.select("doc", "n_shingles", "signature")
    posts = C.stored(_posts(sized, COORDINATES - matches + 1), "posts")

    def likely(pairs: DataFrame) -> DataFrame:
        x = sized.select(F.col("doc").alias("a"), F.col("signature").alias("x"), F.col("n_shingles").alias("n"))
        y = sized.select(F.col("doc").alias("b"), F.col("signature").alias("y"), F.col("n_shingles").alias("m"))
        fit = 100 * F.least("n", "m") >= percent * F.greatest("n", "m")
        scored = pairs.join(x, "a").join(y, "b").filter(fit).select("a", "b", _matches("x", "y").alias("matches"))
        return scored.filter(F.col("matches") >= matches)

    ordered = posts.repartitionByRange("i", "v", "tail", "doc").sortWithinPartitions("i", "v", "tail", "doc")
    near = C.stored(likely(ordered.select("i", "v", "doc").mapInArrow(_neighbours, "a bigint, b bigint").distinct()), "near")
    ends = near.select("a", "b", "matches", F.explode(F.array("a", "b")).alias("doc"))
    best = ends.groupBy("doc").agg(
        F.slice(F.sort_array(F.collect_set(F.struct("matches", "a", "b")), asc=False), 1, NEIGHBOURS).alias("best")
    )
    tested = C.stored(best.select(F.explode("best").alias("p")).select("p.a", "p.b").distinct(), "tested")
    links = C.stored(_confirmed(tested, docs, percent), "links")
    found = components(links)

    # What is left are lists with several components. Most of their texts are edits of one
    # original, which shows in having the fewest shingles of its own: compare with that first.
    lists = C.stored(_mixed(posts.drop("tail").join(sized.drop("signature"), "doc"), found), "mixed-lists")
    lists = C.stored(_comparable(lists, docs, percent).drop("component", "main"), "comparable")
    centres = lists.groupBy("i", "v").agg(F.min_by("doc", F.struct("own", "doc")).alias("centre"))
    spokes = lists.join(centres, ["i", "v"]).filter("doc <> centre")
    spokes = likely(spokes.select(F.least("doc", "centre").alias("a"), F.greatest("doc", "centre").alias("b")).distinct())
    spokes = C.stored(spokes.select("a", "b").join(tested, ["a", "b"], "left_anti"), "spokes")
    joined = found.select(F.col("component").alias("a"), F.col("node").alias("b"))
    found = components(joined.union(_confirmed(spokes, docs, percent)))

    # In each list, compare what is outside the largest component with all others. The
    # full sets travel along, so that only links leave the join.
    mixed = C.stored(_mixed(lists, found), "still-mixed")
    full = _shingles(docs, mixed.select(F.col("doc").alias("doc_id")).distinct()).withColumnRenamed("doc_id", "doc")
    mixed = C.stored(mixed.join(sized.select("doc", "signature"), "doc").join(full, "doc"), "full-sets")
    renamed = [F.col(c).alias(f"{c}1") for c in ("doc", "component", "n_shingles", "own", "signature", "shingles")]
    few = mixed.filter("component <> main").select("i", "v", *renamed)
    across = (
        (F.col("component") != F.col("component1"))
        & ((F.col("component") == F.col("main")) | (F.col("doc") < F.col("doc1")))
        & (100 * F.least("n_shingles", "n_shingles1") >= percent * F.greatest("n_shingles", "n_shingles1"))
        & (100 * (F.col("n_shingles") - F.col("own")) >= percent * (F.col("n_shingles1") + F.col("own")))
        & (100 * (F.col("n_shingles1") - F.col("own1")) >= percent * (F.col("n_shingles") + F.col("own1")))
        & (_matches("signature", "signature1") >= matches)
        & _linked("shingles", "shingles1", percent)
    )
    more = mixed.alias("m").join(few.alias("f"), (F.col("m.i") == F.col("f.i")) & (F.col("m.v") == F.col("f.v")) & across)
    more = more.select(F.least("doc", "doc1").alias("a"), F.greatest("doc", "doc1").alias("b"))
    groups = components(found.select(F.col("component").alias("a"), F.col("node").alias("b")).union(more))

    named = classes.join(groups, classes["doc"] == groups["node"], "left").select(
        *same, F.coalesce("component", "doc").alias("component_id")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        signed.select("doc_id", *same)
        .join(named, same, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))
    )


def without_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One document of every group of near copies, and all documents outside groups.

    Equal rows count as one; rows without a doc_id stay.
    """
    kept = near_copies(docs, percent).filter("kept and doc_id is not null").select("doc_id").distinct()
    one = docs.join(kept, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return one.unionByName(docs.filter("doc_id is null"))
