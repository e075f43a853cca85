"""Versions of the ledger that share the months in which they don't differ.

Every commit has a folder of its own:

* ``entries``: the months it wrote, partitioned by month;
* ``changes``: the changes it applied; ``effects``: what they did to the ledger;
* ``rejected_appends``: appends without an entry id.

A row in the ``commits`` table makes it a version. The row says in which folder
each month lies, so a month without changes is taken over as it stands. It is
written last: until then the version before is the current one, and what a
stopped commit left behind is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallybook.functions.money import amount_or_zero, type_or_expense
from tallybook.operators.joins import without
from tallybook.operators.replay import net_changes, rejected_appends
from tallybook.schema import LEDGER_COLUMNS, LEDGER_SCHEMA, UNCATEGORIZED
from tallybook.sources.tables import read_if_present

# ``effects`` lists the folders whose effects lead from the first version to this one.
COMMIT = """version bigint, folder string, max_seq bigint, high_water bigint, effects array<string>,
    months array<struct<month: date, folder: string, entries: bigint>>"""
REPORT = "month date, entries_before bigint, entries_after bigint, added bigint, removed bigint, recategorized bigint, status string"
UNDATED = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a null partition value
MAX_FOLDERS = 100  # effects are merged when they lie in more folders
SUM_KEYS = ["user_id", "day", "txn_type", "category"]


def report_sums(rows: DataFrame, sign: int = 1) -> DataFrame:
    """Number and exact amount of entries per user, day, type and category, missing values read by default."""
    keyed = rows.select(
        "user_id",
        F.to_date("ts").alias("day"),
        type_or_expense("txn_type").alias("txn_type"),
        F.coalesce("category", F.lit(UNCATEGORIZED)).alias("category"),
        amount_or_zero("amount").alias("amount"),
    )
    counted = keyed.groupBy(*SUM_KEYS).agg(F.count(F.lit(1)).alias("entries"), F.sum("amount").cast("decimal(38,4)").alias("amount"))
    return counted.select(*SUM_KEYS, (F.col("entries") * sign).alias("entries"), (F.col("amount") * sign).cast("decimal(38,4)").alias("amount"))


class LedgerVersions:
    """A ledger under ``root``, as a row of versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        return read_if_present(self.spark, f"{self.root}/commits")

    def latest(self) -> Row | None:
        """The commit of the newest version."""
        commits = self._commits()
        return None if commits is None else commits.orderBy(F.desc("version")).first()

    def _version(self, number: int | None) -> Row:
        return self.latest() if number is None else self._commits().where(F.col("version") == number).first()

    def _read(self, folders: list[str], table: str) -> DataFrame | None:
        return self.spark.read.parquet(*[f"{self.root}/{f}/{table}" for f in folders]) if folders else None

    def _months(self, months: list[Row]) -> DataFrame:
        paths = [f"{self.root}/{m.folder}/entries/month={m.month or UNDATED}" for m in months]
        if not paths:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(*paths).select(*LEDGER_COLUMNS)

    def entries(self, version: int | None = None) -> DataFrame:
        """The entries of a version, by default the newest."""
        return self._months(self._version(version).months)

    def sums(self) -> DataFrame:
        """The sums behind the reports: user_id, day, txn_type, category, entries, amount.

        They come from the first version's sums and what every commit since has
        done to them; entries aren't read.
        """
        found = self._read([self._version(0).folder], "sums")
        effects = self._read(self.latest().effects, "effects")
        if effects is not None:
            gone = effects.where("effect in ('removed', 'recategorized')")
            gone = gone.withColumn("category", F.when(F.col("effect") == "removed", F.col("category")).otherwise(F.col("old_category")))
            found = found.unionByName(report_sums(effects.where("effect in ('added', 'recategorized')"))).unionByName(report_sums(gone, -1))
        summed = found.groupBy(*SUM_KEYS).agg(F.sum("entries").alias("entries"), F.sum("amount").cast("decimal(38,4)").alias("amount"))
        return summed.where("entries > 0")

    def _write_months(self, rows: DataFrame, folder: str) -> None:
        """Write rows by month from where they lie; a ledger is mostly in order of time, so a task has few months."""
        dated = rows.select(*LEDGER_COLUMNS, F.trunc("ts", "month").alias("month"))
        dated.write.partitionBy("month").parquet(f"{self.root}/{folder}/entries")

    def _add(self, *commit) -> None:
        self.spark.createDataFrame([commit], COMMIT).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def create(self, ledger: DataFrame) -> None:
        """Write the first version, number 0, unless there is one."""
        if self.latest() is not None:
            return
        folder = uuid.uuid4().hex
        self._write_months(ledger, folder)
        report_sums(ledger).write.parquet(f"{self.root}/{folder}/sums")
        months = ledger.groupBy(F.trunc("ts", "month").alias("month")).agg(F.count(F.lit(1)).alias("n"), F.max("entry_id").alias("top")).collect()
        self._add(0, folder, None, max((m.top for m in months), default=0), [], [(m.month, folder, m.n) for m in months])

    def commit(self, changes: DataFrame, number: int | None = None) -> DataFrame:
        """Apply changes as a new version that rewrites only the months they touch; report on every month.

        Changes take effect in ``seq`` order. If some come before changes that
        were applied earlier, the whole log is applied to the first version
        again. A ``number`` that is committed already does nothing.
        """
        last = self.latest()
        low, high = changes.agg(F.min("seq"), F.max("seq")).first()
        if low is None or (number is not None and number <= last.version):
            return self.spark.createDataFrame([], REPORT)
        folder, base, log = uuid.uuid4().hex, last, changes
        changes.write.parquet(f"{self.root}/{folder}/changes")
        rejected_appends(changes).write.parquet(f"{self.root}/{folder}/rejected_appends")
        if last.max_seq is not None and low <= last.max_seq:
            base = self._version(0)
            earlier = [r.folder for r in self._commits().where("version > 0").select("folder").collect()]
            log = self._read([*earlier, folder], "changes")

        before = self._read(base.effects, "effects")
        retired = None if before is None else before.where("effect in ('removed', 'passed')").select("entry_id")
        effects = net_changes(self._months(base.months), log, retired)
        chain = [*base.effects, folder]
        effects.write.parquet(f"{self.root}/{folder}/effects")
        effects = self._read([folder], "effects")

        report = self._report(base.months, effects)
        touched = {r.month for r in report if r.status != "kept"}
        if any(r.status == "written" for r in report):
            stale = effects.where("effect in ('removed', 'recategorized')").select("entry_id")
            kept = without(self._months([m for m in base.months if m.month in touched]), stale, ["entry_id"])
            fresh = effects.where("effect in ('added', 'recategorized')").select(*LEDGER_COLUMNS)
            self._write_months(kept.unionByName(fresh), folder)
        months = [tuple(m) for m in base.months if m.month not in touched]
        months += [(r.month, folder, r.entries_after) for r in report if r.status == "written"]
        if len(chain) > MAX_FOLDERS:
            merged = uuid.uuid4().hex
            self._read(chain, "effects").write.parquet(f"{self.root}/{merged}/effects")
            chain = [merged]
        issued = log.where("op = 'append'").agg(F.max("entry_id")).first()[0] or 0
        newest = high if last.max_seq is None else max(high, last.max_seq)
        self._add(last.version + 1 if number is None else number, folder, newest, max(last.high_water, issued), chain, months)
        return self.spark.createDataFrame(report, REPORT)

    def _report(self, months: list[Row], effects: DataFrame) -> list[Row]:
        """What happens to each month: one row per month, so it is small."""
        kinds = ("added", "removed", "recategorized")
        counts = effects.groupBy(F.trunc("ts", "month").alias("month")).agg(*[F.count_if(F.col("effect") == k).alias(k) for k in kinds])
        changed = {r.month: [r[k] for k in kinds] for r in counts.collect()}
        stored = {m.month: m.entries for m in months}
        rows = []
        for month in stored.keys() | changed.keys():
            added, removed, recategorized = changed.get(month, (0, 0, 0))
            n = stored.get(month, 0)
            after = n + added - removed
            status = "kept" if not (added or removed or recategorized) else "written" if after else "dropped"
            if n or after:
                rows.append(Row(month=month, entries_before=n, entries_after=after, added=added, removed=removed, recategorized=recategorized, status=status))
        return rows
