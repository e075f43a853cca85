"""Change-log replay against a plain step-by-step model of the ledger."""

from __future__ import annotations

import collections
import datetime as dt
import heapq
import os
import random
from decimal import Decimal

import pandas as pd
import pytest

from tallybook.operators.replay import audit_changes, rejected_appends, replay_changes
from tallybook.schema import LEDGER_CHANGES_SCHEMA, LEDGER_SCHEMA
from tallybook.sources.tables import read_table
from tests.conftest import bag


def model(ledger: pd.DataFrame, changes: pd.DataFrame) -> tuple[list[tuple], list[tuple]]:
    """The entries left, and what every change did."""
    present = {int(r.entry_id): r._asdict() for r in ledger.itertuples(index=False)}
    ids = collections.defaultdict(list)
    for i, r in present.items():
        heapq.heappush(ids[r["user_id"]], -i)
    ever, audit = set(present), []
    for c in changes.sort_values("seq").itertuples(index=False):
        outcome, hit, old = "ignored", None, None
        eid = None if pd.isna(c.entry_id) else int(c.entry_id)
        if c.op == "append":
            outcome = "no_id" if eid is None else "duplicate_id" if eid in ever else "added"
            if outcome == "added":
                hit = eid
                ever.add(eid)
                heapq.heappush(ids[c.user_id], -eid)
                present[eid] = dict(entry_id=eid, user_id=c.user_id, amount=c.amount, description=c.description,
                                    category=c.category, txn_type=c.txn_type, ts=c.ts)
        elif c.op == "set_category":
            outcome = "edited" if eid in present else "no_entry"
            if outcome == "edited":
                hit, old = eid, present[eid]["category"]
                present[eid]["category"] = c.category
        elif c.op == "undo":
            outcome = "removed" if ids[c.user_id] else "nothing_to_undo"
            if outcome == "removed":
                hit = -heapq.heappop(ids[c.user_id])
                old = present.pop(hit)["category"]
        audit.append((c.seq, c.user_id, c.op, outcome, hit, old if isinstance(old, str) else None))
    cols = ["entry_id", "user_id", "amount", "description", "category", "txn_type", "ts"]
    left = [tuple(None if (not isinstance(r[c], str) and pd.isna(r[c])) else r[c] for c in cols) for r in present.values()]
    return left, audit


def _norm(rows):
    out = []
    for r in rows:
        r = list(r)
        if isinstance(r[6], pd.Timestamp):
            r[6] = r[6].to_pydatetime()
        out.append(tuple(r))
    return out


def test_stack_edge_cases(spark):
    t = dt.datetime(2025, 1, 1)
    ledger = spark.createDataFrame(
        [(1, "a", Decimal(1), "x", "A", "Expense", t), (2, "a", Decimal(2), "y", "B", "Expense", t),
         (3, "b", Decimal(3), "z", "C", "Income", None)], LEDGER_SCHEMA)
    log = [
        (10, "undo", "a", None), (11, "append", "a", 5), (12, "set_category", "x", 5),
        (13, "undo", "a", None), (14, "undo", "a", None), (15, "undo", "a", None),
        (16, "append", "a", 6), (17, "append", "a", 5), (18, "set_category", "x", 6),
        (19, "set_category", "x", 7), (20, "append", "b", 7), (21, "undo", "c", None),
        (22, "append", "a", 2), (23, "set_category", "x", 3), (24, "frobnicate", "b", 3),
    ]
    rows = [(s, op, u, e, Decimal(1) if op == "append" else None, "d" if op == "append" else None,
             f"cat{s}", "Expense" if op == "append" else None, t) for s, op, u, e in log]
    changes = spark.createDataFrame(rows, LEDGER_CHANGES_SCHEMA)
    got = replay_changes(ledger, changes, part=2, keys_per_bucket=3)
    want, audit = model(ledger.toPandas(), changes.toPandas())
    assert bag(got.collect()) == bag(_norm(want))
    assert {r.entry_id for r in got.collect()} == {3, 6, 7}
    assert bag(audit_changes(ledger, changes, part=2, keys_per_bucket=3).collect()) == bag(audit)


def test_undo_removes_the_largest_id_when_ids_arrive_out_of_order(spark):
    t = dt.datetime(2025, 1, 1)
    ledger = spark.createDataFrame(
        [(1, "a", Decimal(1), "x", "A", "Expense", t), (5, "a", Decimal(2), "y", "B", "Expense", t),
         (7, "b", Decimal(2), "y", "B", "Expense", t)], LEDGER_SCHEMA)
    log = [(10, "append", "a", 3), (11, "undo", "a", None), (12, "append", "b", 9), (13, "append", "b", 8),
           (14, "undo", "b", None), (15, "append", "c", 20), (16, "undo", "c", None), (17, "append", "b", None)]
    changes = spark.createDataFrame([(s, op, u, e, None, None, None, None, t) for s, op, u, e in log], LEDGER_CHANGES_SCHEMA)
    assert {r.entry_id for r in replay_changes(ledger, changes).collect()} == {1, 3, 7, 8}
    assert [r.seq for r in rejected_appends(changes).collect()] == [17]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_replay_matches_model_on_tables(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    ledger = read_table(spark, base, "ledger_entries")
    changes = read_table(spark, base, "ledger_changes")
    got = replay_changes(ledger, changes, part=50, keys_per_bucket=500)
    want, audit = model(ledger.toPandas(), changes.toPandas())
    assert bag(got.collect()) == bag(_norm(want))
    assert bag(audit_changes(ledger, changes, part=50, keys_per_bucket=500).collect()) == bag(audit)


def test_one_user_with_most_changes_and_ids_in_any_order(spark):
    # Made-up log: user "a" sends nine of ten changes, and edits one entry over and over.
    rng = random.Random(4)
    t = dt.datetime(2025, 1, 1)
    ids = rng.sample(range(1000), 500)
    ledger = spark.createDataFrame([(i, "a" if k % 10 else "b", None, "x", None, "Expense", t) for k, i in enumerate(ids[:200])], LEDGER_SCHEMA)
    log = []
    for seq in range(900):
        op = rng.choice(["append", "undo", "undo", "set_category"])
        eid = {"append": rng.choice(ids), "undo": None, "set_category": rng.choice([*ids, *[min(ids)] * 500])}[op]
        log.append((seq * 7, op, "b" if seq % 10 == 0 else "a", eid, None, None, rng.choice([None, "A", "B"]), None, t))
    changes = spark.createDataFrame(log, LEDGER_CHANGES_SCHEMA).repartition(5)
    want, audit = model(ledger.toPandas(), changes.toPandas())
    assert bag(replay_changes(ledger, changes, part=8, keys_per_bucket=100).collect()) == bag(_norm(want))
    assert bag(audit_changes(ledger, changes, part=8, keys_per_bucket=100).collect()) == bag(audit)
