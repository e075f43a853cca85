"""The language of a text, by prediction by partial matching.

Each language has a tree of byte contexts of up to five bytes, with counts of
what follows them. A text costs in a language what an arithmetic coder would
spend on it: a byte is coded in the longest context that is known, and where it
never followed that context, an escape is paid and the next shorter one tried.
The cheapest language wins. Counts are frozen after fitting.

Contexts begin with the space before a word. A word's cost is therefore the same
wherever it stands, and is worked out once for each distinct word of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.llm import common as C

ORDER = 5
LONGEST = ORDER + 1  # bytes in a node: a context and what follows it
UNKNOWN = "und"
PREDICTED = "lang_pred string, score double"


@dataclass
class Model:
    """Context trees of all languages, one row per node and one column per language.

    A byte's cost is ``coded`` of the longest node that ends with it, plus
    ``escapes`` of the longest node that ends just before it. The last row
    stands for bytes that were never seen.
    """

    languages: list[str]
    keys: np.ndarray
    coded: np.ndarray
    escapes: np.ndarray


def _packed(node: bytes) -> int:
    return int.from_bytes(node, "big") | len(node) << 48


def sample(labelled: DataFrame, texts: int, languages: int) -> DataFrame:
    """Some ``texts`` texts of each of the most frequent languages, chosen by a hash of their ids."""
    known = labelled.filter("doc_id is not null and lang is not null and text is not null")
    rank = F.xxhash64("doc_id")
    frequent = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages)
    # Ranks are spread evenly, so this leaves about four times as many rows as needed to sort.
    near = rank.cast("double") < F.lit(2.0**64) * 4 * texts / F.col("count") - 2.0**63
    ranked = known.join(F.broadcast(frequent), "lang").filter(near).select("lang", rank.alias("rank"))
    first = ranked.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("rank"))).filter(F.col("n") <= texts)
    bound = first.groupBy("lang").agg(F.max("rank").alias("bound"))
    return known.join(F.broadcast(bound), "lang").filter(rank <= F.col("bound")).select("lang", "text")


def count_nodes(texts: DataFrame, nodes: int) -> DataFrame:
    """The most frequent nodes of every language's context tree: (lang, node, n)."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(f"({C.NOT_SPACE}{{1,100}})"))
    counted = texts.select("lang", F.explode(words).alias("word")).groupBy("lang", "word").count()
    marked = counted.select("lang", F.encode(F.concat(F.lit(" "), "word", F.lit(" ")), "utf-8").alias("w"), "count")
    ends = f"""explode(flatten(transform(sequence(2, length(w)),
        i -> transform(sequence(1, least(i, {LONGEST})), m -> substring(w, i - m + 1, m)))))"""
    found = marked.select("lang", F.expr(ends).alias("node"), "count").groupBy("lang", "node").agg(F.sum("count").alias("n"))
    # A node is at least as frequent as the longer ones made from it, so none loses its parents.
    order = Window.partitionBy("lang").orderBy(F.desc("n"), F.length("node"), "node")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= nodes).drop("place")


def fit(labelled: DataFrame, texts: int = 1000, nodes: int = 30000, languages: int = 32) -> Model:
    """Learn languages from rows with doc_id, text and lang.

    Up to ``languages`` languages are learned, each from about ``texts`` whole
    texts, keeping ``nodes`` nodes of its tree. These bounds keep the model small
    enough to send to every task, whatever the size of the corpus.
    """
    rows = count_nodes(sample(labelled, texts, languages), nodes).toArrow().to_pydict()
    names = sorted(set(rows["lang"]))
    column = {name: i for i, name in enumerate(names)}
    grams = sorted(set(rows["node"]), key=lambda g: (len(g), g))
    place = {g: i for i, g in enumerate(grams)} | {b"": len(grams)}
    counts = np.zeros((len(grams) + 1, len(names)))
    counts[[place[g] for g in rows["node"]], [column[x] for x in rows["lang"]]] = rows["n"]

    context = np.array([place[g[:-1]] for g in grams], np.int64)
    shorter = np.array([place[g[1:]] for g in grams], np.int64)
    total, kinds = np.zeros_like(counts), np.zeros_like(counts)
    np.add.at(total, context, counts[:-1])
    np.add.at(kinds, context, counts[:-1] > 0)
    known = total > 0
    all_of = np.where(known, total + kinds, 1)
    escape = np.where(known, np.log2(all_of / np.where(known, kinds, 1)), 0)

    cost, escapes = np.zeros_like(counts), np.zeros_like(counts)
    cost[-1] = 8  # a byte by itself, once every context has been escaped from
    sizes = np.array([len(g) for g in grams], np.int64)
    for size in range(1, LONGEST + 1):
        at = np.flatnonzero(sizes == size)
        before, less, seen = context[at], shorter[at], counts[at]
        cost[at] = np.where(seen > 0, np.log2(all_of[before] / np.maximum(seen, 1)), escape[before] + cost[less])
        escapes[at] = escapes[less] + (escape[at] if size <= ORDER else 0)
    coded = cost.copy()
    coded[:-1] -= escapes[context]
    coded[-1] += escape[-1]
    keys = np.array([_packed(g) for g in grams], np.uint64)
    order = np.argsort(keys)
    rows_in_order = np.append(order, len(grams))
    return Model(names, keys[order], coded[rows_in_order].astype(np.float32), escapes[rows_in_order].astype(np.float32))


def _longest_nodes(model: Model, data: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The row of the longest node that ends at every byte; ``place`` counts bytes from each word's start."""
    code = np.zeros(len(data), np.uint64)
    for i in range(LONGEST):
        code[i:] |= data[: len(data) - i].astype(np.uint64) << np.uint64(8 * i)
    found = np.full(len(data), len(model.keys))
    left = np.arange(len(data))
    for size in range(LONGEST, 0, -1):
        fits = left[place[left] >= size - 1]
        key = code[fits] & np.uint64((1 << 8 * size) - 1) | np.uint64(size << 48)
        at = np.minimum(np.searchsorted(model.keys, key), len(model.keys) - 1)
        hit = model.keys[at] == key
        found[fits[hit]] = at[hit]
        left = left[found[left] == len(model.keys)]
    return found


def word_costs(model: Model, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bits that each word and the space behind it take in every language."""
    sizes = ends - starts + 2
    first = np.cumsum(sizes) - sizes
    source = C.spread(starts - 1, sizes)
    source[first] = source[first + sizes - 1] = len(data)
    marked = np.append(data, np.uint8(ord(" ")))[source]
    node = _longest_nodes(model, marked, np.arange(len(marked)) - np.repeat(first, sizes))
    coded, escapes = model.coded[node], model.escapes[node]
    coded[first] = 0
    escapes[first + sizes - 1] = 0
    return np.add.reduceat(coded + escapes, first, axis=0)


def code_lengths(model: Model, texts: pa.Array) -> np.ndarray:
    """Bits that every text takes in every language."""
    data, at = C.flat_text(texts)
    starts, ends, first = C.words(data, at)
    out = np.zeros((len(texts), len(model.languages)))
    if len(starts):
        _, one, which = np.unique(C.word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        costs = word_costs(model, data, starts[one], ends[one])
        full = np.flatnonzero(np.diff(first))
        out[full] = np.add.reduceat(costs[which], first[full], axis=0, dtype=np.float64)
    return out


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to doc_id, for every row of ``docs``.

    The score is the probability of the language, all learned ones being as
    likely beforehand. Texts that are null or hold no letter are ``und``, with a
    score of 0, as is everything if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in C.pieces(batches, "text"):
            best, score = np.full(batch.num_rows, -1), np.zeros(batch.num_rows)
            if model.languages:
                bits = code_lengths(model, batch.column("text"))
                least = bits.min(axis=1, keepdims=True)
                known = np.asarray(batch.column("has_letters"))
                best = np.where(known, bits.argmin(axis=1), -1)
                score = np.where(known, 1 / np.exp2(np.maximum(least - bits, -1000)).sum(axis=1), 0)
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), "lang_pred": pa.array(names[best], pa.string()), "score": pa.array(score, pa.float64())}
            )

    has_letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    lowered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.lower("text").alias("text"), has_letters.alias("has_letters"))
    return lowered.mapInArrow(run, f"doc_id bigint, {PREDICTED}")
