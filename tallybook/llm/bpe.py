"""Byte-level BPE: encoding and decoding in batches.

The symbols of many words lie in one flat array. Every round looks up all
adjacent pairs by binary search in the sorted keys of the merge table and, in
each word, merges the pair of the lowest rank wherever it occurs; words without
a known pair leave the batch. Since words recur, their ids are remembered.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm import common as C
from tallybook.llm.pieces import PieceTable

# How byte-level vocabularies split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a vocabulary: itself if printable, else from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class ByteBPE:
    """A vocabulary file with its merge table as sorted arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        letters = byte_letters()
        self.of_byte = np.array([vocab[x] for x in letters], np.int64)
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        special = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.special_break = regex.compile(f"({special})") if special else None
        self.split = regex.compile(SPLIT)
        byte = {x: b for b, x in enumerate(letters)}
        size = max([*vocab.values(), *self.special.values()]) + 1
        content = [b""] * size
        for token, i in vocab.items():
            content[i] = bytes(byte[x] for x in token)
        for token, i in self.special.items():
            content[i] = token.encode()
        self.lengths = np.array([len(x) for x in content], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(content), np.uint8)
        self.table = PieceTable(self._encode_pieces)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and the number of ids of each word."""
        sizes = np.array([len(w) for w in words], np.int64)
        ids = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            pair = np.append(ids[:-1] << 32 | ids[1:], -1)
            found = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            known = (self.keys[found] == pair) & np.append(word[1:] == word[:-1], False)
            rank = np.where(known, self.ranks[found], NO_RANK)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.minimum.reduceat(rank, first)
            lengths = np.diff(np.append(first, len(word)))
            lowest = np.repeat(lowest, lengths)
            finished = lowest == NO_RANK
            if finished.any():
                done.append((word[finished], ids[finished]))
            at = np.flatnonzero((rank == lowest) & ~finished)
            if len(at):  # of overlapping occurrences, as in "aaa", take every second
                begin = np.append(True, np.diff(at) != 1)
                run = np.maximum.accumulate(np.where(begin, at, 0))
                at = at[(at - run) % 2 == 0]
                ids[at] = self.merged[rank[at]]
            keep = ~finished
            keep[at + 1] = False
            ids, word = ids[keep], word[keep]
        if not done:
            return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
        word, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words: list[str] = []
        counts = []
        for piece in pieces:
            body = piece[1:] if piece[:1] == " " else piece
            if body.isalpha():
                words.append(piece)
                counts.append(1)
            elif body[:-1].isalpha() and body[-1] in ".,":
                words += (piece[:-1], piece[-1])
                counts.append(2)
            elif body and body == body.strip():
                found = self.split.findall(piece)
                words += found
                counts.append(len(found))
            else:
                # More than a single space stood here: the split depends on what is around it.
                counts.append(-1)
        ids, sizes = self.merge([w.encode() for w in words])
        counts = np.array(counts, np.int64)
        ends = np.cumsum(np.maximum(counts, 0))
        sums = np.append(0, np.cumsum(sizes))
        return ids, np.where(counts < 0, -1, sums[ends] - sums[ends - np.maximum(counts, 0)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the n + 1 offsets of the texts."""
        pieces, at = [], [0]
        for text in texts:
            first, *rest = text.split(" ")
            pieces.append(first)
            pieces += [" " + x for x in rest]
            at.append(len(pieces))
        rows = self.table.look_up(pieces)
        counts = self.table.counts[rows]
        special = [i for i, t in enumerate(texts) if any(s in t for s in self.special)]
        odd = np.union1d(np.searchsorted(at, np.flatnonzero(counts < 0), "right") - 1, np.array(special, np.int64)).astype(int)
        ids = self.table.gather(rows)
        sizes = np.diff(np.append(0, np.cumsum(np.maximum(counts, 0)))[np.array(at)])
        if not len(odd):
            return ids, np.append(0, np.cumsum(sizes))
        parts = np.split(ids, np.cumsum(sizes)[:-1])
        for i in odd:
            parts[i] = self._encode_whole(texts[i])
        return np.concatenate(parts), np.append(0, np.cumsum([len(p) for p in parts]))

    def _encode_whole(self, text: str) -> np.ndarray:
        out = []
        for part in self.special_break.split(text) if self.special_break else [text]:
            if part in self.special:
                out.append(np.array([self.special[part]], np.int64))
            elif part:
                out.append(self.merge([w.encode() for w in self.split.findall(part)])[0])
        return np.concatenate(out) if out else np.zeros(0, np.int64)

    def decode(self, ids: np.ndarray, at: np.ndarray) -> list[str]:
        """The text of every run of ids; bytes that are no UTF-8 become U+FFFD."""
        lengths = self.lengths[ids]
        data = self.bytes[C.spread(self.starts[ids], lengths)].tobytes()
        ends = np.append(0, np.cumsum(lengths))[at].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]


@cache
def vocabulary(path: str) -> ByteBPE:
    """Load a vocabulary once per process."""
    return ByteBPE(path)


def encode(docs: DataFrame, path: str) -> DataFrame:
    """Token ids of every text: doc_id and ids. A null text counts as empty.

    ``path`` names a byte-level vocabulary file that every executor can read.
    The strings of its special tokens are encoded as those tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in C.pieces(batches, "text"):
            texts = batch.column("text").fill_null("").to_pylist()
            ids, at = vocabulary(path).encode(texts)
            values = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()), "ids": values})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """Add the column ``text`` that the ids stand for; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for row in range(0, whole.num_rows, 512):
                batch = whole.slice(row, 512)
                lists = batch.column("ids")
                sizes = np.asarray(lists.value_lengths().fill_null(0))
                ids = np.asarray(lists.flatten()).astype(np.int64)
                texts = vocabulary(path).decode(ids, np.append(0, np.cumsum(sizes)))
                yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": lists, "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, text string")


def digests(decoded: DataFrame) -> DataFrame:
    """Reduce ids and text to a count and digests."""
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"),
    )
