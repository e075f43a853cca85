"""Category texts: merging spellings, and suggestions for entries without a category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.money import type_or_expense
from tallybook.functions.parsing import is_blank, strip_space
from tallybook.operators.joins import look_up
from tallybook.schema import UNCATEGORIZED


def _category() -> Column:
    return F.coalesce("category", F.lit(UNCATEGORIZED))


def canonical_categories(ledger: DataFrame) -> DataFrame:
    """One row per category text: category, entries, canonical.

    Texts that differ only in case or surrounding white space belong together.
    The stripped text that most of their entries have becomes the canonical
    one, ties going to the first in code point order. It is its own canonical
    text, so merging twice changes nothing more.
    """
    counted = ledger.groupBy(_category().alias("category")).agg(F.count(F.lit(1)).alias("entries"))
    counted = counted.withColumn("stripped", strip_space(F.col("category"))).withColumn("folded", F.lower("stripped"))
    stripped = counted.groupBy("folded", "stripped").agg(F.sum("entries").alias("n"))
    best = stripped.groupBy("folded").agg(F.min(F.struct((-F.col("n")).alias("order"), "stripped"))["stripped"].alias("canonical"))
    return counted.join(best, "folded").select("category", "entries", "canonical")


def with_canonical_categories(ledger: DataFrame, canonical: DataFrame) -> DataFrame:
    """The ledger with every category replaced by its canonical text, all else unchanged."""
    named = ledger.withColumn("category", _category())
    merged = look_up(named, canonical.select("category", "canonical"), ["category"])
    return merged.withColumn("category", F.col("canonical")).select(*ledger.columns)


def suggest_categories(ledger: DataFrame) -> DataFrame:
    """A category for uncategorized entries: entry_id, user_id, category, source, support.

    It is the most frequent one among categorized entries of the same type and
    description, without regard to case and padding: the user's own entries if
    there are any (source 'own'), else everyone's ('all'). ``support`` counts
    them. Entries without such evidence are left out.
    """
    topic = F.lower(strip_space(F.coalesce("description", F.lit(""))))
    rows = ledger.select("entry_id", "user_id", type_or_expense("txn_type").alias("txn_type"), topic.alias("topic"), _category().alias("category"))
    rows = rows.filter(~F.col("topic").isin("", "n/a"))
    same, own_same = ["txn_type", "topic"], ["txn_type", "topic", "user_id"]
    known = rows.filter((F.col("category") != UNCATEGORIZED) & ~is_blank(F.col("category")))
    counted = known.groupBy(*own_same, "category").agg(F.count(F.lit(1)).alias("n"))

    def best(counts: DataFrame, keys: list[str], source: str) -> DataFrame:
        top = F.min(F.struct((-F.col("n")).alias("order"), "category", "n"))
        return counts.groupBy(*keys).agg(top.alias("top")).select(*keys, F.struct("top.category", F.lit(source).alias("source"), F.col("top.n").alias("support")).alias(source))

    everyone = counted.groupBy(*same, "category").agg(F.sum("n").alias("n"))
    to_fill = rows.filter(F.col("category") == UNCATEGORIZED).drop("category")
    found = look_up(look_up(to_fill, best(counted, own_same, "own"), own_same), best(everyone, same, "all"), same)
    return found.withColumn("found", F.coalesce("own", "all")).filter("found is not null").select("entry_id", "user_id", "found.*")
