"""Passages that repeat across documents, by exact 13-word windows.

Most windows occur once, so two passes avoid grouping them all:

1. Every partition sketches its documents in a count-min sketch, and the
   sketches are merged. What is counted is the anchor of each window, the
   smallest hash among its six-word runs: equal windows have equal anchors, and
   neighbouring windows mostly share one, which leaves about a fifth to count.
   A sketch never underestimates, so no repeated window is lost.
2. Only windows whose anchor is estimated to occur in two documents or more are
   grouped exactly, by 96-bit hashes.

The merged sketch has a fixed greatest size, so tasks can hold it. On corpora
that outgrow it more windows reach the second pass; results stay the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm import common as C

WINDOW = 13
RUN = 6
ROWS = 2
BLOCK = 1 << 16
MAX_CELLS = 1 << 27  # per sketch row; merged to one bit a cell, 16 MB


def anchors(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows (word positions), the row of each, and the anchor of each."""
    runs = C.run_hashes(hashes, RUN)
    rows = np.repeat(np.arange(len(first) - 1), np.maximum(np.diff(first) - WINDOW + 1, 0))
    starts = C.spread(first[:-1], np.maximum(np.diff(first) - WINDOW + 1, 0))
    if not len(starts):
        return starts, rows, runs[:0]
    least = runs[: len(hashes) - WINDOW + 1].copy()
    for i in range(1, WINDOW - RUN + 1):
        np.minimum(least, runs[i : i + len(least)], out=least)
    return starts, rows, least[starts]


def _cells(anchor: np.ndarray, cells: int) -> list[np.ndarray]:
    return [((C.mix(anchor + np.uint64(r)) >> np.uint64(20)) & np.uint64(cells - 1)).astype(np.int64) for r in range(ROWS)]


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of words of every text and a 128-bit hash of their sequence."""
    for batch in C.pieces(batches, "text"):
        data, at = C.flat_text(batch.column("text"))
        starts, ends, first = C.words(data, at)
        hashes = C.word_hashes(data, starts, ends)
        place = (np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))).astype(np.uint64)
        full = np.flatnonzero(np.diff(first))
        digest = np.zeros((batch.num_rows, 2), np.uint64)
        for i in range(2 if len(full) else 0):
            digest[full, i] = np.add.reduceat(C.mix(hashes ^ C.mix(place * np.uint64(2) + np.uint64(i + 1))), first[full])
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id").cast(pa.int64()),
                "n_words": pa.array(np.diff(first), pa.int64()),
                "digest1": pa.array(digest[:, 0].view(np.int64)),
                "digest2": pa.array(digest[:, 1].view(np.int64)),
            }
        )


def _document_anchors(batch: pa.RecordBatch) -> np.ndarray:
    """The distinct anchors of every document: one that repeats itself counts once."""
    data, at = C.flat_text(batch.column("text"))
    starts, ends, first = C.words(data, at)
    _, rows, anchor = anchors(C.word_hashes(data, starts, ends), first)
    order = np.lexsort((anchor, rows))
    rows, anchor = rows[order], anchor[order]
    return anchor[np.append(True, (anchor[1:] != anchor[:-1]) | (rows[1:] != rows[:-1]))[: len(anchor)]]


def merged_sketch(docs: DataFrame, cells: int, keys: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Which cells at least two keys fall into: one row of bits per hash function."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list[np.ndarray]] = [[] for _ in range(ROWS)]
        for batch in C.pieces(batches, "text"):
            for row, cell in enumerate(_cells(keys(batch), cells)):
                found[row].append(cell.astype(np.uint32))
        for row, parts in enumerate(found):
            cell = np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.uint32)
            # Two entries tell as much as more would.
            cell = cell[np.append([True, True], cell[2:] != cell[:-2])[: len(cell)]]
            blocks, first = np.unique(cell // BLOCK, return_index=True)
            low = (cell % BLOCK).astype(np.uint16)
            values = [x.tobytes() for x in np.split(low, first[1:])] if len(blocks) else []
            yield pa.record_batch(
                {
                    "block": pa.array(blocks.astype(np.int64) + row * (cells // BLOCK), pa.int64()),
                    "cells": pa.array(values, pa.binary()),
                }
            )

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BLOCK, np.uint8)
        for batch in batches:
            for cells_of in batch.column("cells"):
                new = np.bincount(np.frombuffer(cells_of.as_buffer(), np.uint16), minlength=BLOCK)
                counts = np.minimum(counts + new, 2).astype(np.uint8)
        yield pa.record_batch({"block": pa.array([key[0].as_py()], pa.int64()), "bits": pa.array([np.packbits(counts > 1).tobytes()])})

    sketches = docs.select("text").mapInArrow(sketch, "block bigint, cells binary")
    merged = sketches.groupBy("block").applyInArrow(merge, "block bigint, bits binary")
    out = np.zeros((ROWS * cells // BLOCK, BLOCK // 8), np.uint8)
    for block, bits in C.stored(merged, "sketch").toLocalIterator():
        out[block] = np.frombuffer(bits, np.uint8)
    return out.reshape(ROWS, -1)


def sketch_size(keys: int) -> int:
    """Cells for so many keys: a power of two, up to MAX_CELLS."""
    return min(MAX_CELLS, max(BLOCK, 1 << (4 * keys).bit_length()))


def estimated_often(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether a merged sketch has seen each key twice or more; never false for those it has."""
    often = np.ones(len(keys), bool)
    for row, cell in enumerate(_cells(keys, 8 * bits.shape[1])):
        often &= (bits[row][cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 > 0
    return often


def _repeated(docs: DataFrame, total_words: int) -> DataFrame:
    """Windows estimated to repeat: (w1, w2, doc_id, at, shared), ``at`` being the first word's position."""
    sketch = merged_sketch(docs, sketch_size(total_words // 4), _document_anchors)
    bits = docs.sparkSession.sparkContext.broadcast(sketch)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in C.pieces(batches, "text"):
            data, at = C.flat_text(batch.column("text"))
            starts, ends, first = C.words(data, at)
            hashes = C.word_hashes(data, starts, ends)
            start, rows, anchor = anchors(hashes, first)
            often = estimated_often(bits.value, anchor)
            start, rows = start[often], rows[often]
            hashed = [C.run_hashes(hashes, WINDOW, seed)[start] for seed in (1, 2)]
            ids = np.asarray(batch.column("doc_id").cast(pa.int64()))
            yield pa.record_batch(
                {
                    "w1": pa.array(hashed[0].view(np.int64)),
                    "w2": pa.array((hashed[1] >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                    "doc_id": pa.array(ids[rows], pa.int64()),
                    "at": pa.array(start - first[rows], pa.int32()),
                    "shared": pa.array(np.asarray(batch.column("shared")).astype(bool)[rows]),
                }
            )

    return docs.select("doc_id", "text", "shared").mapInArrow(windows, "w1 bigint, w2 int, doc_id bigint, at int, shared boolean")


def _without_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words under the windows in ``found``, or all words.

    Where a window's hash is given, it must stand at that position, so rows that share a doc_id keep what only another one repeats.
    """
    for batch in C.pieces(batches, "text"):
        data, at = C.flat_text(batch.column("text"))
        starts, ends, first = C.words(data, at)
        found = batch.column("found")
        sizes = np.asarray(found.value_lengths().fill_null(0))
        place, hashed = found.flatten().flatten()
        begin = np.asarray(place).astype(np.int64) + np.repeat(first[:-1], sizes)
        if hashed.null_count < len(hashed):
            inside = begin + WINDOW <= np.repeat(first[1:], sizes)
            begin, hashed = begin[inside], hashed.filter(pa.array(inside))
            same = C.run_hashes(C.word_hashes(data, starts, ends), WINDOW, 1)[begin].view(np.int64) == np.asarray(hashed.fill_null(0))
            begin = begin[same | np.asarray(hashed.is_null())]
        depth = np.zeros(len(starts) + 1, np.int64)
        np.add.at(depth, begin, 1)
        np.add.at(depth, np.minimum(begin + WINDOW, len(starts)), -1)
        gone = np.cumsum(depth[:-1]) > 0
        gone |= np.repeat(np.asarray(batch.column("copy")).astype(bool), np.diff(first))
        left = np.flatnonzero(~gone)
        # Words follow each other with one space between; the last space of a text is cut off.
        lengths = ends[left] - starts[left]
        padded = np.append(data, np.uint8(32))
        source = C.spread(starts[left], lengths + 1)
        source[np.cumsum(lengths + 1) - 1] = len(data)
        rows = np.searchsorted(left, first)
        text_ends = np.append(0, np.cumsum(lengths + 1))[rows]
        joined = padded[source].tobytes()
        texts = [joined[a : b - 1] if b > a else b"" for a, b in zip(text_ends[:-1], text_ends[1:], strict=True)]
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "text": pa.array(texts, pa.binary()).cast(pa.string()),
                "n_words": pa.array(np.diff(first), pa.int64()),
                "n_removed": pa.array(np.diff(first) - np.diff(rows), pa.int64()),
            }
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every word under a 13-word window that also starts in a document of smaller doc_id.

    Returns doc_id, text (the words left, single-spaced), n_words and
    n_removed. Windows are judged on the given texts. Null texts count as empty.
    Rows without a doc_id keep all their words and take none from others; rows
    that share a doc_id take none from each other, and each is judged by its own text.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    digests = C.stored(docs.mapInArrow(_digest, "doc_id bigint, n_words bigint, digest1 bigint, digest2 bigint"), "word-digests")
    long = digests.filter(F.col("doc_id").isNotNull() & (F.col("n_words") >= WINDOW))
    # Whole copies need no windows: all their words go, and the first copy stands for them.
    same = ["n_words", "digest1", "digest2"]
    firsts = long.groupBy(*same).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    by_id = digests.filter("doc_id is not null").join(firsts, same, "left").groupBy("doc_id")
    special = by_id.agg(
        F.min(F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))).alias("copy"),
        (F.min(F.struct(*same)) != F.max(F.struct(*same))).alias("shared"),
    )
    special = C.stored(special.filter("copy or shared"), "copies")
    copies = special.filter("copy").select("doc_id")
    total = long.agg(F.sum("n_words")).first()[0] or 0

    single = docs.filter("doc_id is not null").join(special, "doc_id", "left").filter("copy is null or not copy")
    single = single.withColumn("shared", F.coalesce("shared", F.lit(False)))
    found = _repeated(single, total)
    origin = found.groupBy("w1", "w2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    later = found.join(origin.drop("last"), ["w1", "w2"]).filter("doc_id > first")
    spots = later.groupBy("doc_id").agg(F.collect_list(F.struct("at", F.when(F.col("shared"), F.col("w1")).alias("w1"))).alias("found"))
    marks = spots.withColumn("copy", F.lit(False)).unionByName(
        copies.select("doc_id", F.array().cast("array<struct<at:int,w1:bigint>>").alias("found"), F.lit(True).alias("copy"))
    )
    marked = docs.join(marks, "doc_id", "left").select("doc_id", "text", "found", F.coalesce("copy", F.lit(False)).alias("copy"))
    return marked.mapInArrow(_without_windows, "doc_id bigint, text string, n_words bigint, n_removed bigint")
