"""Periodic runs against a version that tries every period at every place."""

from __future__ import annotations

import random
import re

import numpy as np

from tallybook.llm.common import mix
from tallybook.llm.periodic_runs import collapse_runs, find_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch of at least six words and four periods, by start and period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i < len(words) and words[i] == words[i - period]:
                continue
            stretch = words[start:i]
            shorter = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if len(stretch) >= max(6, 4 * period) and not shorter:
                found.append((start, len(stretch), period))
            start = i - period + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def random_words(rng: random.Random) -> list[int]:
    n, kinds = rng.choice([0, 3, 20, 60, 150]), rng.choice([1, 2, 2, 3, 5])
    words = [rng.randrange(kinds) for _ in range(n)]
    if n and rng.random() < 0.7:
        at = rng.randrange(n)
        period = 1 + rng.randrange(max(1, (n - at) // 3))
        words = [words[i] if i < at else words[at + (i - at) % period] for i in range(n)]
    return words


def test_runs_match_all_periods_on_few_different_words():
    rng = random.Random(1)
    for _ in range(300):
        docs = [random_words(rng) for _ in range(rng.randrange(1, 5))]
        first = np.append(0, np.cumsum([len(d) for d in docs])).astype(np.int64)
        hashed = mix(np.array([w + 1 for d in docs for w in d], np.uint64))
        want = [(start + int(at), n, p) for d, at in zip(docs, first, strict=False) for start, n, p in all_runs(d)]
        assert [tuple(r) for r in find_runs(hashed, first).tolist()] == sorted(want, key=lambda r: (r[0], r[2]))


def test_texts_are_reduced_to_first_periods(spark):
    texts = [
        None, "", " \n", "no run at all here", "go " * 5, "go " * 6, "a b " * 4 + "a", "x " + "say it again " * 9 + "end",
        "Ö 日 z\t" * 5, "wide " * 300_000, " ".join(str(i % 5000) for i in range(30_000)),
    ]
    rows = [(i if i % 4 else None, t, "clash") for i, t in enumerate([*texts, texts[7]])]
    got = collapse_runs(spark.createDataFrame(rows, "doc_id bigint, text string, runs string").coalesce(1)).collect()
    assert [r.doc_id for r in got] == [r[0] for r in rows]
    for (_, text, _), r in zip(rows, got, strict=True):
        words = WORD.findall(text or "")
        runs = [(x.start, x.length, x.period) for x in r.runs]
        if len(words) < 1000:
            assert runs == all_runs(words)
        gone = {i for start, n, period in runs for i in range(start + period, start + n)}
        assert r.text == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert [(x.length, x.period) for x in got[9].runs] == [(300_000, 1)]
    assert [(x.length, x.period) for x in got[10].runs] == [(30_000, 5000)]


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
