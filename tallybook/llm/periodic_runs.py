"""Stretches of text that repeat themselves right away, such as loops in generated or scraped text.

A run has period q if words q apart are identical throughout, and counts from
four repetitions and six words on. Seeds are extended along diagonals:

1. A run of period q overlaps itself, shifted by q, in at least 3q words. Lags
   are therefore taken in classes, [a, 3a/2], and each class indexes word runs of
   the overlap that its smallest lag guarantees. These are so long that within a
   run the next occurrence is exactly one period away, so only neighbouring
   occurrences are paired, however often a word run recurs.
2. Each pair is extended to both sides while words match. A table of how far
   each lag is covered already skips the other pairs of the same run.

A word run that occurs once can't be part of a longer one that recurs, so later
classes look only at what recurred before: next to nothing in normal prose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallybook.llm import common as C

MIN_WORDS = 6
MIN_TIMES = 4
BASE = 0x9FB21C651E98DF25  # of the rolling hash over words; odd, so that it has an inverse
BASE_BACK = pow(BASE, -1, 1 << 64)

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _overlap(lag: int) -> int:
    """Words in which a shortest run of this period overlaps itself, shifted by one period."""
    return max(MIN_WORDS, MIN_TIMES * lag) - lag


def _seeds(words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pairs of equal word runs that lie next to each other in a document: (lag, rising positions)."""
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(words * C.powers(BASE, len(words)), dtype=np.uint64))
    back = C.powers(BASE_BACK, len(words))
    row_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    room = first[1:][row_of] - np.arange(len(words))
    at, lag = np.arange(len(words)), 1
    while True:
        size = _overlap(lag)
        at = at[room[at] >= size]
        if not len(at):
            return
        key = C.mix((sums[at + size] - sums[at]) * back[at] ^ C.mix(row_of[at].astype(np.uint64)))
        order = np.argsort(key, kind="stable")
        key, at = key[order], at[order]
        same = key[1:] == key[:-1]
        gaps = at[1:] - at[:-1]
        beyond = (3 * lag + 3) // 2
        found = np.flatnonzero(same & (gaps >= lag) & (gaps < beyond))
        for gap in np.unique(gaps[found]):
            places = np.sort(at[found[gaps[found] == gap]])
            # Neighbouring pairs lie on one diagonal; the first stands for them.
            yield int(gap), places[np.append(True, np.diff(places) > 1)]
        at = np.sort(at[np.append(same, False) | np.append(False, same)])
        lag = beyond


def _matching(words: np.ndarray, at: int, lag: int, end: int, step: int) -> int:
    """Follow a diagonal from ``at`` while words match, up to ``end``; ``step`` is 1 or -1."""
    size = 32
    while at != end:
        size = min(2 * size, abs(end - at))
        low = at if step > 0 else at - size
        differ = words[low : low + size] != words[low + lag : low + lag + size]
        if differ.any():
            return low + int(np.argmax(differ)) if step > 0 else low + size - int(np.argmax(differ[::-1]))
        at += step * size
    return at


def _shortest(words: np.ndarray, start: int, lag: int) -> bool:
    """Whether a run's period is its shortest; a shorter one would divide it."""
    block, rest, factor = words[start : start + lag], lag, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor:
            factor += 1
            continue
        while rest % factor == 0:
            rest //= factor
        shorter = lag // factor
        if np.array_equal(block, words[start + shorter : start + shorter + lag]):
            return False
    return True


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs in documents of hashed words: rows of (start, length, period), sorted.

    ``first`` has the n + 1 offsets of the documents' words; starts count from
    the first word of all.
    """
    runs = []
    for lag, places in _seeds(words, first):
        covered = -1
        for at in places.tolist():
            if at < covered:
                continue
            row = int(np.searchsorted(first, at, "right")) - 1
            start = _matching(words, at, lag, int(first[row]), -1)
            covered = _matching(words, at, lag, int(first[row + 1]) - lag, 1)
            length = covered - start + lag
            if length >= max(MIN_WORDS, MIN_TIMES * lag) and _shortest(words, start, lag):
                runs.append((start, length, lag))
    found = np.array(runs, np.int64).reshape(-1, 3)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in C.pieces(batches, "text"):
        data, at = C.flat_text(batch.column("text"))
        starts, ends, first = C.words(data, at)
        runs = find_runs(C.word_hashes(data, starts, ends), first)
        depth = np.zeros(len(starts) + 1, np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
        kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
        row = np.searchsorted(first, runs[:, 0], "right") - 1
        offsets = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)), pa.int32())
        fields = [runs[:, 0] - first[row], runs[:, 1], runs[:, 2]]
        found = pa.StructArray.from_arrays([pa.array(x) for x in fields], fields=list(RUNS.value_type))
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id").cast(pa.int64()),
                "text": C.joined_words(data, starts[kept], ends[kept], np.searchsorted(kept, first)),
                "runs": pa.ListArray.from_arrays(offsets, found, type=RUNS),
            }
        )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Reduce every periodic run of words to its first period.

    Returns, per row of ``docs``, doc_id, text (the words left, single-spaced)
    and runs: start (the number of the run's first word, from 0), length and
    period in words, by start and period. Runs may overlap; a word stays unless
    it lies behind the first period of one. Null texts count as empty.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _collapse, "doc_id bigint, text string, runs array<struct<start: bigint, length: bigint, period: bigint>>"
    )
