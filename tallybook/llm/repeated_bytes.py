"""Strings of 400 bytes that occur twice, by sorting suffixes.

Sorting all suffixes of a corpus is out of reach, and not needed: every
400-byte string has an anchor, the 64-byte piece in it with the smallest hash,
and equal strings have equal anchors at equal places. So

1. only suffixes that begin at anchors are sorted, and of those only the ones
   whose anchor repeats by a merged sketch. Spark sorts them by the text that
   follows, spilling sorted runs to disk and merging them through a priority
   queue, so a shard may be far larger than memory;
2. the order of all other suffixes is induced. Suffixes that begin one byte
   earlier are ordered by that byte first and by the known order second, and the
   common prefix of two new neighbours is the smallest one between them so far,
   plus the bytes gone back. So every 400-byte string gets its neighbours, and it
   repeats if it shares 400 bytes with one of them.

Rows that share an anchor are held by one task together. Where too many do, as
with a line that a third of all documents have, their strings are dealt out by
the longer pieces around the anchor that they must share as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm import common as C
from tallybook.llm.repeated_windows import estimated_often, merged_sketch, sketch_size

LENGTH = 400
PIECE = 64
REACH = LENGTH - PIECE  # an anchor begins at most so far inside its string
CHUNK_ROWS = 1 << 12  # suffixes that a task compares at a time; more than these under one anchor are dealt out
PARTS = 4
SLOTS = 1 << 16  # crowded anchors are remembered by slot, so that their list has a fixed greatest size

SUFFIXES = "anchor bigint, row_key bigint, start int, until int, lead binary, follow binary"
SPANS = "row_key bigint, first int, last int"


def anchors(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """All anchors: hash, position, first and last start of the strings they stand for, and row."""
    counts = np.maximum(np.diff(at) - LENGTH + 1, 0)
    starts, rows = C.spread(at[:-1], counts), np.repeat(np.arange(len(counts)), counts)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none, none
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(C.byte_terms(data), dtype=np.uint64))
    hashes = C.mix((sums[PIECE:] - sums[:-PIECE]) * C.step_back(len(data) - PIECE + 1))
    # The position in the low bits makes the leftmost of equal hashes the smallest.
    low = np.uint64((1 << max(24, len(data).bit_length())) - 1)
    keys = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    width = REACH + 1
    blocks = np.append(keys, np.full(-len(keys) % width, ~np.uint64(0))).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    place = (np.minimum(behind[starts], ahead[starts + REACH]) & low).astype(np.int64)
    new = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (rows[1:] != rows[:-1])))
    return hashes[place[new]], place[new], starts[new], starts[np.append(new[1:], len(starts)) - 1], rows[new]


def follows_its_equal(data: np.ndarray, found: tuple[np.ndarray, ...]) -> np.ndarray:
    """Which suffixes are equal to the one before, as in a text that repeats a phrase over and over."""
    hashes, place, first, last, rows = found
    alike = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1]) & (first[1:] == last[:-1] + 1)
    alike &= (np.diff(place - first) == 0) & (np.diff(last - first) == 0)
    out = np.zeros(len(first), bool)
    for i in np.flatnonzero(alike).tolist():
        a, b, size = first[i], first[i + 1], last[i] - first[i] + LENGTH
        out[i + 1] = data[a : a + size].tobytes() == data[b : b + size].tobytes()
    return out


def _anchor_hashes(batch: pa.RecordBatch) -> np.ndarray:
    return anchors(*C.flat_text(batch.column("text")))[0]


def _cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(ends - starts))
    content = data[C.spread(starts, ends - starts)]
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)])


def _matrix(column: pa.Array, width: int, step: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings as rows of a matrix, read backwards with a ``step`` of -1, and their lengths."""
    rows = column.to_pylist()
    data = b"".join(x[::step].ljust(width, b"\0") for x in rows)
    return np.frombuffer(data, np.uint8).reshape(len(rows), width), np.array([len(x) for x in rows], np.int64)


def repeats(anchor: np.ndarray, lead: pa.Array, follow: pa.Array) -> np.ndarray:
    """For sorted suffixes at anchors: which strings, by their distance before the anchor, repeat.

    Rows are in order of anchor and ``follow``. The result has a row for each
    suffix and a column for each distance from 0 to REACH.
    """
    after, size = _matrix(follow, LENGTH)
    before, reach = _matrix(lead, REACH, -1)
    n = len(anchor)
    differ = after[1:] != after[:-1]
    common = np.where(differ.any(1), differ.argmax(1), LENGTH)
    common = np.minimum(common, np.minimum(size[1:], size[:-1]))
    minima = [np.append(0, common).astype(np.int16)]  # minima[k][i]: the smallest of 2^k values from i on
    while 2 << len(minima) - 1 <= n:
        half = 1 << len(minima) - 1
        minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
    table = np.zeros((len(minima), n), np.int16)
    for k, values in enumerate(minima):
        table[k, : len(values)] = values

    out = np.zeros((n, REACH + 1), bool)
    rows = np.arange(n)
    group = np.append(0, np.cumsum(anchor[1:] != anchor[:-1]))
    for distance in range(REACH + 1):
        beside = np.flatnonzero(group[1:] == group[:-1])
        if not len(beside):
            break
        low, high = rows[beside] + 1, rows[beside + 1]
        k = np.frexp(high - low + 1)[1] - 1
        shared = np.minimum(table[k, low], table[k, high + 1 - (1 << k)])
        equal = beside[shared + distance >= LENGTH]
        out[rows[equal], distance] = out[rows[equal + 1], distance] = True
        # One byte back: order by that byte within each group, and leave out who stands alone.
        paired = np.zeros(len(rows), bool)
        paired[beside] = paired[beside + 1] = True
        paired &= reach[rows] > distance
        rows, group = rows[paired], group[paired]
        if distance == REACH or not len(rows):
            break
        key = group * 256 + before[rows, distance]
        order = np.argsort(key, kind="stable")
        rows, key = rows[order], key[order]
        group = np.append(0, np.cumsum(key[1:] != key[:-1]))
    return out


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of string starts that repeat, from suffixes in order of anchor and text."""

    def solve(table: pa.Table) -> pa.RecordBatch:
        batch = table.combine_chunks().to_batches()[0]
        found = repeats(np.asarray(batch.column("anchor")), batch.column("lead"), batch.column("follow"))
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, near = np.nonzero(edges == 1)
        far = np.nonzero(edges == -1)[1] - 1
        anchor_at = np.asarray(batch.column("start")) + np.asarray(pa.compute.binary_length(batch.column("lead")))
        keys = np.asarray(batch.column("row_key"))[row]
        return pa.record_batch(
            {
                "row_key": pa.array(keys, pa.int64()),
                "first": pa.array(anchor_at[row] - far, pa.int32()),
                "last": pa.array(anchor_at[row] - near, pa.int32()),
            }
        )

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.num_rows
        anchor = np.asarray(batch.column("anchor"))
        new = np.flatnonzero(anchor[1:] != anchor[:-1])
        if size >= CHUNK_ROWS and len(new):
            cut = int(new[-1]) + 1  # the last anchor may go on in the next batch
            yield solve(pa.Table.from_batches([*held[:-1], batch.slice(0, cut)]))
            held, size = [batch.slice(cut)], batch.num_rows - cut
    if held:
        yield solve(pa.Table.from_batches(held))


def _dealt_out(rows: DataFrame, reach: int) -> tuple[DataFrame, DataFrame]:
    """Suffixes of crowded anchors under several new anchors, and the spans of those that are equal.

    Strings begin up to ``reach`` bytes before their anchor. Those that begin in
    the same part of this stretch share nearly all of their 400 bytes if they are
    equal, so a hash of the shared bytes is their new anchor. It lies at most
    ``reach // PARTS`` bytes behind their starts. Of equal suffixes, all strings
    repeat, and one suffix goes on to be compared with others.
    """
    near = reach // PARTS
    size = F.octet_length("lead") + F.octet_length("follow")
    rows = rows.withColumn("twin", F.sha2(F.concat("lead", "follow"), 256)).withColumn("before", F.octet_length("lead"))
    rows = rows.withColumn("spot", F.xxhash64("row_key", "start"))
    alike = ["anchor", "twin", "before"]
    twins = C.stored(rows.groupBy(*alike).agg(F.min("spot").alias("one"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "equal-suffixes")
    equal = rows.join(twins, alike, "left_semi").select("row_key", F.col("start").alias("first"), (F.col("start") + size - LENGTH).alias("last"))

    single = rows.join(twins, alike, "left").filter("one is null or one = spot")
    shifts = F.array(*[F.lit(k * (near + 1)) for k in range(PARTS)])
    dealt = single.select("*", F.explode(F.filter(shifts, lambda x: x <= F.col("before"))).alias("shift"))
    place = F.col("before") - F.col("shift")
    begin = F.greatest(place - near, F.lit(0))
    whole = F.concat("lead", "follow")
    dealt = dealt.select(
        F.col("anchor").alias("old"),
        "shift",
        "row_key",
        (F.col("start") + begin).cast("int").alias("start"),
        F.substring(whole, begin + 1, place - begin).alias("lead"),
        F.substring(whole, place + 1, F.lit(LENGTH)).alias("follow"),
    ).filter(size >= LENGTH)
    shared = F.substring("follow", F.lit(1), F.lit(LENGTH - near))
    return dealt.select(F.xxhash64("old", "shift", shared).alias("anchor"), "row_key", "start", "lead", "follow"), equal


def repeated_spans(rows: DataFrame) -> DataFrame:
    """Runs of string starts that repeat (row_key, first, last), from the suffixes at anchors."""
    slot = F.pmod("anchor", F.lit(SLOTS))
    rows = C.stored(rows, "suffixes")
    equal = [rows.filter("until is not null").select("row_key", F.col("start").alias("first"), F.col("until").alias("last"))]
    rows, calm, reach = rows.drop("until"), [], REACH
    while True:
        crowds = rows.groupBy("anchor").count().filter(F.col("count") > CHUNK_ROWS)
        crowds = C.stored(crowds.select(slot.alias("slot")).distinct(), "crowded-anchors")
        if crowds.isEmpty():
            break
        rows = rows.withColumn("slot", slot)
        calm.append(rows.join(F.broadcast(crowds), "slot", "left_anti").drop("slot"))
        rows, same = _dealt_out(rows.join(F.broadcast(crowds), "slot", "left_semi").drop("slot"), reach)
        rows = C.stored(rows, "suffixes")
        equal.append(same)
        # Once anchors lie at the starts of their strings, only equal strings share one, and of those one is left.
        reach //= PARTS
    for more in calm:
        rows = rows.unionByName(more)
    ordered = rows.repartition("anchor").sortWithinPartitions("anchor", "follow")
    spans = ordered.mapInArrow(_spans, SPANS)
    for more in equal:
        spans = spans.unionByName(more)
    return spans


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in C.pieces(batches, "text"):
        data, at = C.flat_text(batch.column("text"))
        depth = np.zeros(len(data) + 1, np.int64)
        for name, sign, extra in (("first", 1, 0), ("last", -1, LENGTH)):
            column = batch.column(name)
            sizes = np.asarray(column.value_lengths().fill_null(0))
            np.add.at(depth, np.asarray(column.flatten()).astype(np.int64) + np.repeat(at[:-1], sizes) + extra, sign)
        gone = np.cumsum(depth[:-1]) > 0
        whole = np.asarray(batch.column("copied")).astype(bool) & (np.diff(at) >= LENGTH)
        gone |= np.repeat(whole, np.diff(at))
        begins = gone & ~np.append(False, gone[:-1])
        full = at[:-1][np.diff(at) > 0]
        begins[full] = gone[full]
        left = np.append(0, np.cumsum(~gone))[at]
        kept = data[~gone]
        removed = np.append(0, np.cumsum(gone))[at]
        runs = np.append(0, np.cumsum(begins))[at]
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "kept": _cut(kept, left[:-1], left[1:]),
                "n_bytes": pa.array(np.diff(at), pa.int64()),
                "n_removed": pa.array(np.diff(removed), pa.int64()),
                "n_spans": pa.array(np.diff(runs), pa.int64()),
            }
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte under a 400-byte string that also starts elsewhere, in any document.

    Returns doc_id, kept (the bytes left; a cut may fall inside a character),
    n_bytes, n_removed and n_spans, the number of removed runs. Strings are
    judged on the given texts and don't cross documents. A null text is empty.
    Equal rows are copies of each other like any equal texts.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").withColumn("row_key", F.xxhash64("doc_id", "text"))
    size = F.octet_length("text")
    # Whole copies go entirely; one of them still stands for its text in the search.
    texts = docs.filter(size >= LENGTH).select("row_key", F.sha2("text", 256).alias("digest"))
    groups = texts.groupBy("digest").agg(F.min("row_key").alias("one"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    copied = C.stored(texts.join(groups, "digest").select("row_key", "one").distinct(), "copied-texts")
    single = docs.filter(size >= LENGTH).join(copied.filter("row_key <> one"), "row_key", "left_anti")
    total = docs.agg(F.sum(size)).first()[0] or 0
    bits = docs.sparkSession.sparkContext.broadcast(merged_sketch(single, sketch_size(total // 128), _anchor_hashes))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in C.pieces(batches, "text"):
            data, at = C.flat_text(batch.column("text"))
            hashes, place, first, last, rows = anchors(data, at)
            often = estimated_often(bits.value, hashes)
            found = tuple(x[often] for x in (hashes, place, first, last, rows))
            # One of a run of equal suffixes stands for all, and their strings are known to repeat.
            heads = np.flatnonzero(~follows_its_equal(data, found))
            ends = np.append(heads[1:], len(found[0]))[: len(heads)] - 1
            until = found[3][ends]
            hashes, place, first, last, rows = (x[heads] for x in found)
            yield pa.record_batch(
                {
                    "anchor": pa.array(hashes.view(np.int64)),
                    "row_key": batch.column("row_key").take(pa.array(rows)),
                    "start": pa.array(first - at[rows], pa.int32()),
                    "until": pa.array(until - at[rows], pa.int32(), mask=ends == heads),
                    "lead": _cut(data, first, place),
                    "follow": _cut(data, place, last + LENGTH),
                }
            )

    found = single.select("row_key", "text").mapInArrow(suffixes, SUFFIXES)
    spans = repeated_spans(found).groupBy("row_key").agg(
        F.collect_list("first").alias("first"), F.collect_list("last").alias("last")
    )
    whole = copied.select("row_key", F.lit(True).alias("copied"))
    marks = C.stored(spans.join(whole, "row_key", "full"), "byte-spans")
    marked = docs.join(marks, "row_key", "left").select("doc_id", "text", "first", "last", F.coalesce("copied", F.lit(False)).alias("copied"))
    return marked.mapInArrow(_without_spans, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
