"""The trie of shared conversation beginnings.

Conversations that begin with the same turns share a path from the root. Most
prefixes belong to one conversation only, so they are screened before grouping:

1. Turns are reduced to two hashes and a word count. Streaming through each
   conversation in order gives every prefix a 128-bit digest.
2. A count-min sketch counts the digests. It never underestimates, so a prefix
   estimated to occur once does: its node is complete as it stands.
3. Only prefixes that may be shared are shuffled and grouped exactly.

A node is named by its smallest member and its depth. Subtree sums need no pass
per level: what a node adds is laid on its smallest member at the node's depth,
and every conversation hands what lies at or below a prefix to that prefix.

The sketch has a fixed greatest size, so tasks can hold it. On corpora that
outgrow it more prefixes reach the exact grouping; results stay the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.llm import common as C

MAX_CELLS = 1 << 27  # for each hash function; one bit a cell, 16 MB
BITMAP = 1 << 15  # cells in one of Spark's bitmaps
IDS_PER_CHUNK = 1 << 16
HEAVY = 1000  # a parent is heavy with more than one in so many children, so there are fewer than this

KEY, PARENT = ["p1", "p2"], ["q1", "q2"]
PREFIX = "conv_id bigint, depth bigint, p1 bigint, p2 bigint, q1 bigint, q2 bigint, words bigint, last boolean"
NAMES = [x.split()[0] for x in PREFIX.split(", ")]


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest every prefix as turns stream by in order; memory doesn't grow with a conversation.

    A digest is the sum of its turns' hashes, each mixed with its position, so
    the parent's digest is a subtraction away. The newest row is held back
    until it is known whether its conversation goes on.
    """
    conv, depth, sums, held = None, 0, np.zeros(2, np.uint64), None

    def rows(columns: list[np.ndarray], last: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(x) for x in columns] + [pa.array(last)], NAMES)

    for batch in batches:
        if not batch.num_rows:
            continue
        ids = np.asarray(batch.column("conv_id"))
        new = np.append(ids[0] != conv or conv is None, ids[1:] != ids[:-1])
        starts = np.flatnonzero(new)
        runs = np.diff(np.append(starts, len(ids)))
        ahead = 0 if new[0] else int(np.argmax(new)) if new.any() else len(ids)
        depths = np.append(np.arange(depth + 1, depth + 1 + ahead), C.spread(np.zeros(len(runs), np.int64), runs))
        digests, parents = [], []
        for lane in (0, 1):
            hashes = np.asarray(batch.column(f"h{lane + 1}")).view(np.uint64)
            step = C.mix(hashes ^ C.mix(depths.astype(np.uint64) * np.uint64(2) + np.uint64(lane)))
            step[depths == 0] = 0
            total = np.cumsum(step, dtype=np.uint64)
            before = np.append(np.full(ahead, np.uint64(0) - sums[lane]), np.repeat(total[starts], runs))
            digest = total - before
            digests.append(digest.view(np.int64))
            parents.append((digest - step).view(np.int64))
            sums[lane] = digest[-1]
        conv, depth = ids[-1], int(depths[-1])
        columns = [ids, depths, *digests, *parents, np.asarray(batch.column("words"))]
        if held is not None:
            columns = [np.append(a, b) for a, b in zip(held, columns, strict=True)]
        held = [x[-1:] for x in columns]
        if len(columns[0]) > 1:
            yield rows([x[:-1] for x in columns], columns[0][1:] != columns[0][:-1])
    if held is not None:
        yield rows(held, np.ones(1, bool))


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and prefix, from the empty one at depth 0 to the whole."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.lit(True).alias("said"),
        F.col("turn").cast("bigint").alias("turn"),
        F.xxhash64(F.lit(1), role, text).alias("h1"),
        F.xxhash64(F.lit(2), role, text).alias("h2"),
        F.regexp_count(text, F.lit(C.NOT_SPACE + "+")).cast("bigint").alias("words"),
    ).filter("conv_id is not null")
    ids = said.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).filter("conv_id is not null"))
    zero = F.lit(0).cast("bigint")
    roots = ids.distinct().select(
        "conv_id", F.lit(False).alias("said"), zero.alias("turn"), zero.alias("h1"), zero.alias("h2"), zero.alias("words")
    )
    ordered = roots.unionByName(said).repartition("conv_id").sortWithinPartitions("conv_id", "said", "turn", "h1", "h2")
    return ordered.select("conv_id", "h1", "h2", "words").mapInArrow(_prefixes, PREFIX)


def _cells(keys: list[str], cells: int) -> list[Column]:
    """The cell of a digest under each hash function; the second ones follow the first."""
    return [F.pmod(F.xxhash64(F.lit(i), *keys), F.lit(cells)) + F.lit(i * cells) for i in (0, 1)]


def _sketch(found: DataFrame, cells: int) -> np.ndarray:
    """One bit per cell: whether two prefixes or more fell into it."""
    cell = F.col("cell") + 1  # Spark's bitmaps count from 1
    often = found.select(F.explode(F.array(*_cells(KEY, cells))).alias("cell")).groupBy("cell").count().filter("count > 1")
    maps = often.groupBy(F.bitmap_bucket_number(cell).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    out = np.zeros((2 * cells // BITMAP, BITMAP // 8), np.uint8)
    for bucket, bits in C.stored(maps, "prefix-sketch").toLocalIterator():
        out[bucket - 1] = np.frombuffer(bits, np.uint8)
    return out.reshape(-1)


def screen(found: DataFrame) -> DataFrame:
    """Add ``shared`` and ``parent_shared``: false only where a prefix has a single member."""
    spark = found.sparkSession
    cells = min(MAX_CELLS, max(BITMAP, 1 << (4 * found.count()).bit_length()))
    bits = spark.sparkContext.broadcast(_sketch(found, cells))

    @F.pandas_udf("boolean")
    def often(a: pd.Series, b: pd.Series) -> pd.Series:
        hit = [(bits.value[x >> 3] >> (x & 7).astype(np.uint8)) & 1 for x in (a.to_numpy(), b.to_numpy())]
        return pd.Series(hit[0] & hit[1] > 0)

    parent = often(*_cells(PARENT, cells)) & (F.col("depth") > 0)
    return found.select("*", often(*_cells(KEY, cells)).alias("shared"), parent.alias("parent_shared"))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each node's chunks of ids by commas and digest them, in constant memory."""
    key, state = None, None
    for batch in batches:
        done = []
        for p1, p2, ids in zip(*(batch.column(c).to_pylist() for c in ("p1", "p2", "ids")), strict=True):
            if (p1, p2) == key:
                state.update(b",")
            else:
                if key is not None:
                    done.append((*key, state.hexdigest()))
                key, state = (p1, p2), hashlib.sha256()
            state.update(ids.encode())
        yield _end_rows(done)
    if key is not None:
        yield _end_rows([(*key, state.hexdigest())])


def _end_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    schema = pa.schema([("p1", pa.int64()), ("p2", pa.int64()), ("ends", pa.string())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)


def _ends(screened: DataFrame) -> DataFrame:
    """Digest the ids of the conversations that end at each shared node.

    Ids are first joined in ranges, in parallel, so that a node where very many
    conversations end leaves one task only a short list of long strings.
    """
    chunk = F.floor(F.col("conv_id") / IDS_PER_CHUNK)
    chunks = screened.filter("shared and last").groupBy(*KEY, chunk.alias("chunk")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    ordered = chunks.repartition(*KEY).sortWithinPartitions(*KEY, "chunk")
    return ordered.mapInArrow(_hash_ends, "p1 bigint, p2 bigint, ends string")


def _subtree_sums(screened: DataFrame, nodes: DataFrame) -> DataFrame:
    """Leaves below each shared node and the words saved there, itself included."""
    zero = F.lit(0).cast("bigint")
    place = ["conv_id", "depth"]
    own = nodes.select(
        *place, ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), (F.col("n_children") == 0).cast("bigint").alias("leaves")
    ).filter("saved > 0 or leaves > 0")
    tails = screened.filter("last and not shared").select(*place, zero.alias("saved"), F.lit(1).cast("bigint").alias("leaves"))
    asking = screened.filter("shared").select(*place, zero.alias("saved"), zero.alias("leaves"), *KEY)
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = asking.unionByName(own.unionByName(tails), allowMissingColumns=True).select(
        *KEY, F.sum("saved").over(below).alias("saved"), F.sum("leaves").over(below).alias("leaves")
    )
    return summed.filter("p1 is not null").groupBy(*KEY).agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))


def _with_parent(children: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the parent's name to nodes with a shared parent.

    Parents with very many children are few, and are broadcast; the children of
    the others are joined by key, without a hot one.
    """
    total = nodes.agg(F.sum("n_children")).first()[0] or 0
    named = nodes.select(F.col("p1").alias("q1"), F.col("p2").alias("q2"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    is_heavy = F.col("n_children") * HEAVY > total
    heavy = F.broadcast(named.filter(is_heavy).drop("n_children"))
    rest = children.join(heavy, PARENT, "left_anti").join(named.filter(~is_heavy).drop("n_children"), PARENT)
    return children.join(heavy, PARENT).unionByName(rest)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations, as a node of their trie.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name
    further conv_ids, which have no turns. A node stands for the first
    ``depth`` turns of conversation ``conv_id``, its smallest member. Returns

    * conv_id, depth, parent_conv_id (null for the root)
    * n_convs (members), n_children, n_leaves (childless nodes in the subtree)
    * saved_tokens: words that needn't be processed again if every shared turn
      of the subtree is processed once
    * ends_sha256: digest of the comma-joined ids of members that end here

    Null roles and texts count as empty, turns without a number come first, and
    turns with equal numbers follow each other in order of their hashes. Rows
    without a conv_id belong to no conversation. Without conversations there
    are no nodes.
    """
    screened = C.stored(screen(C.stored(prefixes(turns, conversations), "prefixes")), "screened-prefixes")
    grouped = screened.filter("shared").groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        *[F.max(c).alias(c) for c in ("depth", "words", *PARENT, "parent_shared")],
    )
    grouped = C.stored(grouped, "shared-prefixes")
    single = screened.filter("not shared")
    children = grouped.filter("parent_shared").select(*PARENT).unionByName(single.filter("parent_shared").select(*PARENT))
    counted = children.groupBy(F.col("q1").alias("p1"), F.col("q2").alias("p2")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = C.stored(grouped.join(counted, KEY, "left").fillna(0, ["n_children"]), "shared-nodes")

    out = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "parent_shared", *PARENT]
    nobody = F.sha2(F.lit(""), 256)
    many = nodes.join(_subtree_sums(screened, nodes), KEY).join(_ends(screened), KEY, "left")
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    alone = single.select(
        "*",
        one.alias("n_convs"),
        (~F.col("last")).cast("bigint").alias("n_children"),
        one.alias("n_leaves"),
        zero.alias("saved_tokens"),
        F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nobody).alias("ends_sha256"),
    )
    every = many.withColumn("ends_sha256", F.coalesce("ends", nobody)).select(out).unionByName(alone.select(out))
    below = _with_parent(every.filter("parent_shared"), nodes)
    own = every.filter("not parent_shared").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    return below.unionByName(own).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
