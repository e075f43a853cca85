"""Token ids in binary files, with constant-time access by document key.

Documents are sorted by key and cut into shards. A shard has two files:

* ``.tokens``: the ids of its documents, one after the other, as little-endian
  unsigned integers of two or four bytes;
* ``.index``: a minimal perfect hash of the keys, and for each slot a
  fingerprint of its key and where the document's ids start. Keys themselves are
  not stored; a fingerprint of 32 bits tells strangers apart.

The perfect hash works in levels. Each key sets one bit of a level's bit array;
keys that share a bit move on to the next level. A key's slot is the number of
bits set before its own.
"""

from __future__ import annotations

import io
import json
import re
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallybook.llm import common as C
from tallybook.llm.bpe import byte_letters
from tallybook.llm.pieces import PieceTable

BITS_PER_KEY = 2
MANIFEST = "shard string, first_key bigint, last_key bigint, n_docs bigint, n_ids bigint"


def _key_hash(keys: np.ndarray, seed: int) -> np.ndarray:
    return C.mix(keys.astype(np.int64).view(np.uint64) ^ C.mix(np.array([seed + 1], np.uint64)))


class PerfectHash:
    """Maps n distinct integer keys to the slots 0 to n - 1."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        sizes = [int(x.sum()) for x in levels]
        self.before = np.append(0, np.cumsum(sizes))
        self.ranks = [np.cumsum(x) - x for x in (y.astype(np.int64) for y in levels)]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = 8 * max(1, -(-BITS_PER_KEY * len(keys) // 8))
            place = (_key_hash(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            counts = np.bincount(place, minlength=size)
            levels.append(counts == 1)
            keys = keys[counts[place] > 1]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key; -1 or any slot for keys that were not built in."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            place = (_key_hash(keys[left], level) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[place]
            out[left[hit]] = self.before[level] + self.ranks[level][place[hit]]
            left = left[~hit]
        return out


def write_index(keys: np.ndarray, starts: np.ndarray, width: int) -> bytes:
    """An index file: a line of JSON with the sizes, then bits, fingerprints and starts.

    ``starts`` has one entry more than ``keys``; a document ends where the next begins.
    """
    table = PerfectHash.build(keys)
    slot = table.slots(keys)
    marks, spans = np.zeros(len(keys), "<u4"), np.zeros((len(keys), 2), "<u8")
    marks[slot] = (_key_hash(keys, -1) >> np.uint64(32)).astype("<u4")
    spans[slot] = np.stack([starts[:-1], np.diff(starts)], 1)
    head = json.dumps({"keys": len(keys), "width": width, "levels": [len(x) for x in table.levels]})
    return b"".join([head.encode(), b"\n", *(np.packbits(x).tobytes() for x in table.levels), marks.tobytes(), spans.tobytes()])


class Index:
    """An index file in memory."""

    def __init__(self, data: bytes):
        file = io.BytesIO(data)
        head = json.loads(file.readline())
        self.width = head["width"]
        levels = [np.unpackbits(np.frombuffer(file.read(n // 8), np.uint8)).astype(bool) for n in head["levels"]]
        self.table = PerfectHash(levels)
        self.marks = np.frombuffer(file.read(4 * head["keys"]), "<u4")
        self.spans = np.frombuffer(file.read(16 * head["keys"]), "<u8").reshape(-1, 2).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and number of ids of every key; -1 and 0 for unknown ones."""
        slot = self.table.slots(keys)
        known = slot >= 0
        known[known] = self.marks[slot[known]] == (_key_hash(keys[known], -1) >> np.uint64(32)).astype("<u4")
        starts, counts = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
        starts[known], counts[known] = self.spans[slot[known]].T
        return starts, counts


PLAIN = re.compile("([a-zß-öø-ÿ]+)([.,]?)")


class WordTokens:
    """A vocabulary that drops white space, so that words can be encoded one by one and remembered."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.table = PieceTable(self._encode)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.letters = byte_letters()
        self.direct = self._takes_plain_words_whole()

    def _takes_plain_words_whole(self) -> bool:
        """Whether words of Latin letters reach the model in lower case, in one piece and as byte letters."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if normalizer is None or splitter is None or normalizer.normalize_str("ABÉ") != "abé":
            return False
        return [piece for piece, _ in splitter.pre_tokenize_str("abé.")] == [self._spelled("abé"), "."]

    def _spelled(self, word: str) -> str:
        return word if word.isascii() else "".join(self.letters[b] for b in word.encode())

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words one by one; plain ones go straight to the model, which is several times faster."""
        model, found = self.tokenizer.model, []
        for word in words:
            plain = PLAIN.fullmatch(word.lower()) if self.direct else None
            if plain:
                found.append([t.id for part in plain.groups() if part for t in model.tokenize(self._spelled(part))])
            else:
                found.append(self.tokenizer.encode(word, add_special_tokens=False).ids)
        return np.array([i for ids in found for i in ids], np.int64), np.array([len(x) for x in found], np.int64)

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end``, and the number of ids of each."""
        lists = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = lists.flatten().dictionary_encode()
        rows = self.table.look_up(words.dictionary.to_pylist())[np.asarray(words.indices)]
        at = np.append(0, np.cumsum(np.asarray(lists.value_lengths())))
        ids = self.table.gather(rows)
        ends = np.append(0, np.cumsum(self.table.counts[rows]))[at]
        return np.insert(ids, ends[1:], end), np.diff(ends) + 1


@cache
def vocabulary(path: str) -> WordTokens:
    """Load a vocabulary once per process."""
    return WordTokens(path)


def write_store(docs: DataFrame, path: str, folder: str, end: int) -> DataFrame:
    """Encode all texts and write them to ``folder`` in shards of ascending doc_id.

    Returns the shards that count: name, first and last key, documents, ids and
    ``start``, the number of ids in earlier shards. Files of failed or repeated
    tasks have names of their own and are not listed. ``end`` follows the ids of
    every document. A null text has no other ids; rows without a doc_id are left
    out, and of rows that share one the text that sorts first is stored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        name = uuid.uuid4().hex
        keys: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        last, sink = None, None
        words = vocabulary(path)
        for batch in C.pieces(batches, "text"):
            ids = np.asarray(batch.column("doc_id"))
            new = np.append(ids[0] != last, ids[1:] != ids[:-1])
            last = ids[-1]
            texts = batch.column("text").filter(pa.array(new)).fill_null("")
            if not len(texts):
                continue
            tokens, counts = words.encode(texts, end)
            if sink is None:
                files.create_dir(root, recursive=True)
                sink = files.open_output_stream(f"{root}/{name}.tokens")
            sink.write(tokens.astype(f"<u{words.width}").tobytes())
            keys.append(ids[new])
            sizes.append(counts)
        if sink is None:
            return
        sink.close()
        key, starts = np.concatenate(keys), np.append(0, np.cumsum(np.concatenate(sizes)))
        with files.open_output_stream(f"{root}/{name}.index") as index:
            index.write(write_index(key, starts, words.width))
        row = [name, int(key[0]), int(key[-1]), len(key), int(starts[-1])]
        yield pa.record_batch([pa.array([x]) for x in row], [x.split()[0] for x in MANIFEST.split(", ")])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").filter("doc_id is not null")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = C.stored(ordered.mapInArrow(run, MANIFEST), "shards")
    earlier = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    return shards.withColumn("start", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))


def read_store(keys: DataFrame, shards: DataFrame, folder: str) -> DataFrame:
    """Fetch documents by key: doc_id, start (ids before it in the whole store) and payload.

    ``payload`` holds the ids as little-endian unsigned 32-bit integers. Keys
    that the store doesn't hold are left out.
    """
    table = sorted(shards.select("first_key", "last_key", "shard", "start").toLocalIterator())  # one row per shard
    bounds = np.array([r[0] for r in table], np.int64)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = np.asarray(batch.column("doc_id"))
            shard = np.searchsorted(bounds, key, "right") - 1
            yield pa.record_batch({"doc_id": pa.array(key[shard >= 0]), "shard": pa.array(shard[shard >= 0], pa.int64())})

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        at, index, tokens = None, None, None
        for batch in batches:
            shard, key = np.asarray(batch.column("shard")), np.asarray(batch.column("doc_id"))
            cuts = np.append(np.flatnonzero(np.append(True, shard[1:] != shard[:-1])), len(shard))
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if at != shard[a]:
                    at = shard[a]
                    name = table[at][2]
                    with files.open_input_file(f"{root}/{name}.index") as file:
                        index = Index(file.read())
                    tokens = files.open_input_file(f"{root}/{name}.tokens")
                starts, counts = index.find(key[a:b])
                for row in range(0, b - a, 256):
                    found = [i for i in range(row, min(row + 256, b - a)) if starts[i] >= 0]
                    raw = [tokens.read_at(int(counts[i]) * index.width, int(starts[i]) * index.width) for i in found]
                    wide = [np.frombuffer(x, f"<u{index.width}").astype("<u4").tobytes() for x in raw]
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array(key[a:b][found], pa.int64()),
                            "start": pa.array(starts[found] + table[at][3], pa.int64()),
                            "payload": pa.array(wide, pa.binary()),
                        }
                    )

    routed = keys.select(F.col("doc_id").cast("bigint").alias("doc_id")).filter("doc_id is not null").distinct()
    routed = routed.mapInArrow(route, "doc_id bigint, shard bigint") if len(table) else routed.withColumn("shard", F.lit(0)).limit(0)
    return (
        routed.repartitionByRange("shard", "doc_id")
        .sortWithinPartitions("shard", "doc_id")
        .mapInArrow(fetch, "doc_id bigint, start bigint, payload binary")
    )
