"""The conversation trie against a plain version that keeps every prefix."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest

from tallybook.llm.prefix_trie import prefix_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def all_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = collections.defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = collections.Counter(path[:-1] for path in members if path)
    leaves, saved = collections.Counter(), collections.Counter()
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * len(WORD.findall(path[-1][1])) if path else 0
    found = set()
    for path, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found.add((min(convs), len(path), parent, len(convs), children[path], leaves[path], saved[path], digest))
    return found


@pytest.fixture
def tiny_batches(spark):
    """Record batches of three rows, so that conversations cross their borders."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "3")
    yield
    spark.conf.set(name, before)


def test_trie_matches_all_prefixes(spark, tiny_batches):
    # Made-up chat turns. Few different ones, so that conversations branch off at every depth.
    rng = random.Random(3)
    said = [("user", "hello there"), ("assistant", "good  day to you"), ("user", ""), ("", "bye\tnow")]
    conversations = {c: [rng.choice(said) for _ in range(rng.randrange(7))] for c in range(-2, 60)}
    conversations |= {c: said[:3] for c in range(100, 140)}  # exact copies
    conversations[200] = said * 20
    rows = [(c, t, role or None, text or None, "clash") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "of no conversation", "")]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), ids).collect()
    assert len(got) == len({r[:2] for r in got})
    assert set(map(tuple, got)) == all_nodes(conversations)


def test_turns_without_number_come_first(spark):
    rows = [(5, None, "user", "a", ""), (5, 0, "user", "b", ""), (7, 0, "user", "a", "")]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.conv_id, r.depth, r.n_convs) for r in got} == {(5, 0, 2), (5, 1, 2), (5, 2, 1)}


def test_one_conversation_and_none(spark):
    one = spark.createDataFrame([(3, 0, "user", "a b", "")], SCHEMA)
    assert {tuple(r)[:7] for r in prefix_trie(one).collect()} == {(3, 0, None, 1, 1, 1, 0), (3, 1, 3, 1, 0, 1, 0)}
    assert prefix_trie(one.limit(0)).collect() == []
