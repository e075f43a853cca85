"""Versions of the ledger: what a commit reports, rewrites and leaves alone."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallybook.operators.replay import replay_changes
from tallybook.schema import LEDGER_CHANGES_SCHEMA, LEDGER_SCHEMA
from tallybook.sources import versions
from tallybook.sources.tables import read_table
from tests.conftest import bag


def entry(i: int, month: int | None, category: str | None = "A", user: str = "u") -> tuple:
    return (i, user, Decimal(i), "d", category, "Expense", month and dt.datetime(2025, month, 3))


@pytest.fixture
def store(spark):
    found = versions.LedgerVersions(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    found.create(spark.createDataFrame([entry(1, 1), entry(2, 2), entry(3, 2, None), entry(4, 3), entry(5, None)], LEDGER_SCHEMA))
    return found


def log(spark, *changes):
    rows = [(seq, op, "u", i, Decimal(7) if op == "append" else None, None, category, None, day) for seq, op, i, category, day in changes]
    return spark.createDataFrame(rows, LEDGER_CHANGES_SCHEMA)


def written(store) -> set[str]:
    """Month folders that the newest version wrote itself."""
    latest = store.latest()
    return {str(m.month) for m in latest.months if m.folder == latest.folder}


def test_one_edit_rewrites_one_month(spark, store):
    report = store.commit(log(spark, (10, "set_category", 2, "B", None), (11, "set_category", 1, "A", None)))
    assert {(str(r.month), r.status, r.recategorized) for r in report.collect()} == {
        ("2025-01-01", "kept", 0), ("2025-02-01", "written", 1), ("2025-03-01", "kept", 0), ("None", "kept", 0),
    }
    assert written(store) == {"2025-02-01"}
    assert {r.entry_id: r.category for r in store.entries().collect()} == {1: "A", 2: "B", 3: None, 4: "A", 5: "A"}
    assert {r.entry_id: r.category for r in store.entries(0).collect()}[2] == "A"


def test_removed_ids_stay_unusable_and_months_can_go(spark, store):
    day = dt.datetime(2025, 4, 1)
    store.commit(log(spark, (10, "undo", None, None, None), (11, "undo", None, None, None), (12, "append", 9, "C", day)))
    assert sorted(r.entry_id for r in store.entries().collect()) == [1, 2, 3, 9]
    assert {str(m.month) for m in store.latest().months} == {"2025-01-01", "2025-02-01", "2025-04-01"}
    report = store.commit(log(spark, (20, "undo", None, None, None), (21, "append", 9, "C", day), (22, "append", 4, "C", day)))
    assert sorted(r.entry_id for r in store.entries().collect()) == [1, 2, 3]
    assert {str(r.month): r.status for r in report.collect()}["2025-04-01"] == "dropped"
    assert store.latest().high_water == 9


def test_a_stopped_commit_leaves_the_old_version_current(spark, store, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    edit = log(spark, (10, "set_category", 2, "B", None))
    with monkeypatch.context() as patched:
        patched.setattr(versions.LedgerVersions, "_add", stop)
        with pytest.raises(RuntimeError):
            store.commit(edit)
    assert store.latest().version == 0
    assert {r.category for r in store.entries().collect()} == {"A", None}
    store.commit(edit, number=5)
    assert store.commit(edit, number=5).collect() == []
    assert store.latest().version == 5


def test_effects_are_merged_when_they_lie_in_many_folders(spark, store, monkeypatch):
    monkeypatch.setattr(versions, "MAX_FOLDERS", 1)
    day = dt.datetime(2025, 2, 9)
    for seq, op, i in ((10, "append", 8), (11, "undo", None), (12, "append", 8), (13, "set_category", 1)):
        store.commit(log(spark, (seq, op, i, "Z", day)))
    assert len(store.latest().effects) == 1
    assert {r.entry_id: r.category for r in store.entries().collect()} == {1: "Z", 2: "A", 3: None, 4: "A", 5: "A"}
    assert bag(store.sums().collect()) == bag(versions.report_sums(store.entries()).collect())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_report_matches_a_comparison_of_both_versions(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    old, changes = (read_table(spark, base, t) for t in ("ledger_entries", "ledger_changes"))
    found = versions.LedgerVersions(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    found.create(old)
    report = found.commit(changes)
    new = replay_changes(old, changes).checkpoint()
    assert bag(found.entries().collect()) == bag(new.collect())
    sides = [x.select("entry_id", F.trunc("ts", "month").alias("month"), F.struct("category").alias(c)) for x, c in ((old, "before"), (new, "after"))]
    both = F.col("before").isNotNull() & F.col("after").isNotNull()
    months = sides[0].join(sides[1].withColumnRenamed("month", "new_month"), "entry_id", "full").groupBy(F.coalesce("month", "new_month").alias("month"))
    want = months.agg(
        F.count("before"), F.count("after"), F.count_if(F.col("before").isNull()), F.count_if(F.col("after").isNull()),
        F.count_if(both & ~F.col("before.category").eqNullSafe(F.col("after.category"))),
    )
    assert bag(report.drop("status").collect()) == bag(want.collect())
    assert all((r.status == "kept") == (r.added + r.removed + r.recategorized == 0) for r in report.collect())
