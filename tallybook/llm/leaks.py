"""Benchmark passages inside documents, edited ones included.

By the q-gram lemma, a region within e edits of a passage of m characters
shares at least m + 1 - q - q * e of its q-grams, all on diagonals (document
position minus passage position) at most e apart. Shared q-grams are counted in
diagonal bands that overlap by half, so one band always holds them all; bands
that reach the bound are checked by an alignment limited to the band.

Texts are compared without regard to case, punctuation and spacing. Long
benchmark items are cut into parts, each searched by itself. Short items must
occur exactly, as whole words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm import common as C

Q = 8
PART = 256  # bytes of a long item that are searched together, at least
EDITED_FROM = 40  # bytes from which an item may have edits; shorter ones must occur exactly
SHORTEST = 16  # shorter items, such as single words, occur everywhere and are no evidence of a leak
BLOCK_BYTES = 2 << 20  # benchmark text that tasks hold at a time
_TABLE_BITS = 24

# Letters and digits in lower case, bytes of other scripts as they are, all else 0.
_KEEP = np.array([c if c >= 128 else ord(chr(c).lower()) if chr(c).isalnum() else 0 for c in range(256)], np.uint8)

RESULT = "doc_id bigint, item_id bigint, start bigint, end bigint, edits int"


def plain(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased letters and digits with single spaces between words: bytes, their positions, row offsets."""
    if not len(data):
        return data, np.zeros(0, np.int64), np.zeros(len(at), np.int64)
    out = _KEEP[data]
    word = out > 0
    first = np.zeros(len(data) + 1, bool)
    first[at] = True
    gap = ~word & np.concatenate([[False], word[:-1]]) & ~first[:-1]
    out[gap] = 32
    kept = np.flatnonzero(word | gap)
    return out[kept], kept, np.searchsorted(kept, at)


def grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one integer."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    data = np.ascontiguousarray(data)
    return np.ndarray((len(data) - Q + 1,), "<u8", data.data, strides=(1,)).copy()


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)


def banded_alignment(part: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int]:
    """The fewest edits between a part and any piece of a region, with that piece's bounds.

    Only the diagonals on which the part fits into the region, give or take
    ``budget``, are computed. Returns (budget + 1, 0, 0) where more edits are needed.
    """
    width = max(len(region) - len(part), 0) + 2 * budget + 1
    padded = np.zeros(len(part) + width, np.uint8)
    padded[budget : budget + len(region)] = region
    diagonal = np.arange(width)
    cost, start = np.zeros(width, np.int64), diagonal.copy()
    for i, byte in enumerate(part):
        swap = cost + (padded[i : i + width] != byte)
        drop = np.append(cost[1:] + 1, budget + 1)
        take = swap <= drop
        cost = np.where(take, swap, drop)
        start = np.where(take, start, np.append(start[1:], 0))
        # An extra region byte moves one diagonal up for one edit.
        source = np.minimum.accumulate((cost - diagonal) * width + diagonal) % width
        cost, start = cost[source] + diagonal - source, start[source]
        if cost.min() > budget:
            return budget + 1, 0, 0
    end = int(cost.argmin())
    clip = lambda x: min(max(int(x) - budget, 0), len(region))
    return int(cost[end]), clip(start[end]), clip(end + len(part))


def whole_words(data: np.ndarray, part: np.ndarray, start: int) -> bool:
    """Whether ``part`` stands at ``start``, with no letter before or after it."""
    end = start + len(part)
    if start < 0 or end > len(data) or not np.array_equal(data[start:end], part):
        return False
    return (start == 0 or data[start - 1] == 32) and (end == len(data) or data[end] == 32)


class Passages:
    """An index of benchmark parts by q-gram, small enough for every task."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        self.parts: list[np.ndarray] = []
        self.items: list[int] = []
        for item, text in items:
            raw = np.frombuffer((text or "").encode(), np.uint8)
            data, _, _ = plain(raw, np.array([0, len(raw)]))
            data = data[: len(data) - 1] if len(data) and data[-1] == 32 else data
            if len(data) >= SHORTEST:
                for part in np.array_split(data, max(1, len(data) // PART)):
                    self.parts.append(part)
                    self.items.append(item)
        lengths = np.array([len(p) for p in self.parts], np.int64)
        self.budgets = np.where(lengths < EDITED_FROM, 0, lengths * edit_share).astype(np.int64)
        self.bounds = np.maximum(lengths + 1 - Q - Q * self.budgets, 1)
        keys = np.concatenate([grams(p) for p in self.parts]) if self.parts else np.zeros(0, np.uint64)
        counts = np.maximum(lengths - Q + 1, 0)
        order = np.argsort(keys, kind="stable")
        self.part = np.repeat(np.arange(len(counts)), counts)[order]
        self.offset = C.spread(np.zeros(len(counts), np.int64), counts)[order]
        self.keys, self.first, self.count = np.unique(keys[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << _TABLE_BITS, bool)
        self.seen[_slot(self.keys)] = True

    def bands(self, data: np.ndarray) -> np.ndarray:
        """Rows (part, lowest diagonal) of all bands with enough shared q-grams."""
        keys = grams(data)
        at = np.flatnonzero(self.seen[_slot(keys)])
        if not len(at) or not len(self.keys):
            return np.zeros((0, 2), np.int64)
        found = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
        real = self.keys[found] == keys[at]
        at, found = at[real], found[real]
        posts = C.spread(self.first[found], self.count[found])
        part = self.part[posts]
        diagonal = np.repeat(at, self.count[found]) - self.offset[posts] + (1 << 20)
        half = self.budgets[part] + 1
        out = []
        for shift in (0, 1):  # bands are two halves wide
            band = (diagonal // half + shift) // 2
            key, n = np.unique(part << 40 | band, return_counts=True)
            which = key >> 40
            full = n >= self.bounds[which]
            which, band = which[full], (key & ((1 << 40) - 1))[full]
            out.append(np.stack([which, (2 * band - shift) * (self.budgets[which] + 1) - (1 << 20)], 1))
        return np.concatenate(out)

    def search(self, data: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item, start, end, edits) of the best region for every item found in ``data``."""
        best: dict[int, tuple[int, int, int]] = {}
        for which, lowest in self.bands(data).tolist():
            part, budget = self.parts[which], int(self.budgets[which])
            if len(part) < EDITED_FROM:
                for start in (lowest, lowest + 1):
                    if whole_words(data, part, start):
                        new = (0, start, start + len(part))
                        best[self.items[which]] = min(best.get(self.items[which], new), new)
                continue
            a = max(0, lowest - budget)
            region = data[a : max(0, lowest + 3 * budget + 2 + len(part))]
            at = region.tobytes().find(part.tobytes())
            edits, start, end = (0, at, at + len(part)) if at >= 0 else banded_alignment(part, region, budget)
            if edits <= budget:
                new = (edits, a + start, a + end)
                best[self.items[which]] = min(best.get(self.items[which], new), new)
        for item, (edits, start, end) in sorted(best.items()):
            yield item, start, end, edits


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item, text in benchmark.select("item_id", "text").toLocalIterator():
        if item is None or not text:
            continue
        if block and size + len(text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.08) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains.

    Returns doc_id, item_id, start, end (code points of the document, end
    exclusive) and edits. The benchmark is read in blocks of bounded size, each
    of which is compared with all documents. Null texts hold nothing; items
    without an id or with under 16 letters are left out, and those with under 40
    are found without edits only; equal rows give equal results once each.
    """
    spark = docs.sparkSession
    results = []
    for block in _blocks(benchmark):
        shared = spark.sparkContext.broadcast(block)
        index: list[Passages] = []

        def search(batches: Iterator[pa.RecordBatch], shared=shared, index=index) -> Iterator[pa.RecordBatch]:
            if not index:
                index.append(Passages(shared.value, edit_share))
            for batch in C.pieces(batches, "text"):
                raw, at = C.flat_text(batch.column("text"))
                data, position, rows = plain(raw, at)
                ids = batch.column("doc_id").cast(pa.int64()).to_pylist()
                hits = []
                for row in np.flatnonzero(np.diff(rows) >= SHORTEST):
                    a, b = rows[row], rows[row + 1]
                    for item, start, end, edits in index[0].search(data[a:b]):
                        text = raw[at[row] : at[row + 1]]
                        first = position[a + start] - at[row]
                        last = position[a + max(end, start + 1) - 1] + 1 - at[row]
                        points = [int(np.count_nonzero((text[:k] & 0xC0) != 0x80)) for k in (first, last)]
                        hits.append((ids[row], item, *points, edits))
                columns = list(zip(*hits, strict=True)) or [()] * 5
                kinds = [pa.int64()] * 4 + [pa.int32()]
                names = ["doc_id", "item_id", "start", "end", "edits"]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        results.append(docs.select("doc_id", "text").mapInArrow(search, RESULT))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item.

    Rows are judged by their own text, also where they share a doc_id or have none.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")
    found = C.stored(find_leaks(keyed, benchmark).select(F.col("doc_id").alias("leaking")).distinct(), "leaks")
    return docs.join(found, F.xxhash64(docs["doc_id"], docs["text"]) == found["leaking"], "left_anti")
