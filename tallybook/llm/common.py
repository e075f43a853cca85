"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.session import fresh_folder

# Characters that separate words: space and U+0009 to U+000D.
SPACES = " \t\n\x0b\x0c\r"
WORD_BREAK = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"

# Texts are handled in pieces of about this many bytes, which bounds a task's memory.
PIECE_BYTES = 1 << 20


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    This computes it once, cuts its lineage, and survives lost executors.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column as one UTF-8 byte array and the n + 1 offsets of its rows; null is empty."""
    return flat_bytes(column.cast(pa.large_string()).cast(pa.large_binary()))


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A binary column as one byte array and the n + 1 offsets of its rows; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if at[0] == at[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(at), np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``limit`` bytes of ``column``, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = flat_text(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) - np.repeat(ends - lengths - starts, lengths)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SPACE = np.zeros(256, bool)
_SPACE[[ord(c) for c in SPACES]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def byte_terms(data: np.ndarray) -> np.ndarray:
    """Summands of a rolling hash: a sum over a stretch, times ``step_back`` at its start, depends on its bytes only."""
    return _BYTE_VALUES[data] * powers(_STEP, len(data))


def step_back(n: int) -> np.ndarray:
    return powers(_STEP_BACK, n)


def words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the n + 1 offsets of each row's words among them."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(at), np.int64)
    solid = ~_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[at] = True
    before = np.concatenate([[False], solid[:-1]])
    starts = np.flatnonzero(solid & (~before | first[:-1]))
    after = np.concatenate([solid[1:], [False]])
    ends = np.flatnonzero(solid & (~after | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, at)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of every word, lower-casing A to Z first on request."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    terms = byte_terms(_LOWER[data] if lower else data)
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64))
    return mix((sums[ends] - sums[starts]) * step_back(len(data))[starts])


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> pa.Array:
    """Texts made of the given words with one space between; ``first`` has the n + 1 offsets of the texts' words."""
    at = np.append(0, np.cumsum(ends - starts + 1))
    source = spread(starts, ends - starts + 1)
    source[at[1:] - 1] = len(data)
    joined = np.append(data, np.uint8(ord(" ")))[source].tobytes()
    texts = [joined[a : max(a, b - 1)] for a, b in zip(at[first[:-1]], at[first[1:]], strict=True)]
    return pa.array(texts, pa.binary()).cast(pa.string())


def run_hashes(hashes: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """A hash of every run of ``n`` consecutive word hashes, by the position of its first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    weights = mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(1000 * seed + n)) | np.uint64(1)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for i, w in enumerate(weights):
        out += hashes[i : len(hashes) - n + 1 + i] * w
    return mix(out)
