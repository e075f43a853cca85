"""Quality rules: per-document counts and line frequency across documents.

Lines that recur in many different documents of one source (menus, licence
notices, signatures) are not content. They are found by counting, per source
and normalised line, the distinct documents that hold it, and removed;
documents of which little is left are rejected. Everything here runs as
DataFrame expressions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.common import NOT_SPACE, SPACES, WORD_BREAK, let, stored

SYMBOLS = "#*$%&|<>"
WINDOW = 5


def word_list(text: Column) -> Column:
    return F.array_remove(F.split(text, WORD_BREAK), "")


def worded_lines(text: Column) -> Column:
    """The lines that hold at least one word, in order."""
    return F.filter(F.split(text, "\n", -1), lambda line: line.rlike(NOT_SPACE))


def line_key(line: Column) -> Column:
    """Hash of a line without regard to case, spacing and digits."""
    return F.xxhash64(F.regexp_replace(F.lower(line), r"[\x20\x09-\x0D0-9]+", " "))


def _covered(starts: Column) -> Column:
    """Words under the windows that begin at the given ascending positions."""
    return F.aggregate(
        starts,
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda acc, at: F.struct(at.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("n")),
        lambda acc: acc["n"],
    )


def _repeat_starts(windows: Column) -> Column:
    """Positions of windows whose hash occurs more than once, ascending."""
    ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return let(
        ranked,
        lambda r: F.array_sort(
            F.transform(
                F.filter(
                    r,
                    lambda x, i: (F.get(r, i - 1)["h"].eqNullSafe(x["h"])) | (F.get(r, i + 1)["h"].eqNullSafe(x["h"])),
                ),
                lambda x: x["i"],
            )
        ),
    )


def repeated_words(words: Column) -> Column:
    """Words inside five-word windows that occur at least twice in the text."""

    def count(w: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])
        )
        covered = let(
            windows,
            lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(_covered(_repeat_starts(h))),
        )
        return F.when(F.size(w) > WINDOW, covered).otherwise(F.lit(0))

    return let(words, count)


def text_counts(docs: DataFrame, min_words: int = 10, max_repeat_pct: int = 20) -> DataFrame:
    """Add word, symbol and repetition counts and the verdict on them.

    New columns: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words
    (bigint) and base_failed (boolean). A null text counts as empty. Input
    columns of the same names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = let(worded_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    counted = docs.withColumns(
        {
            "n_words": F.size(word_list(text)).cast("bigint"),
            "word_chars": F.length(F.translate(text, SPACES, "")).cast("bigint"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint"),
            "n_dup_lines": lines.cast("bigint"),
            "n_repeat_words": repeated_words(word_list(text)).cast("bigint"),
        }
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def common_lines(docs: DataFrame, max_share: float = 0.01, min_docs: int = 20) -> DataFrame:
    """Lines held by too many different documents of one source: (host, line).

    A line is common if at least ``min_docs`` documents and more than
    ``max_share`` of the source's documents hold it. Copies must not make a text
    look like boilerplate, so equal texts count as one, and so do texts whose
    other lines, without those that are frequent themselves, begin with the same
    hash. A null source is a source of its own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keys = F.array_distinct(F.transform(worded_lines(text), line_key))
    host = F.coalesce(F.col("source"), F.lit(""))
    texts = stored(docs.select(host.alias("host"), F.xxhash64(text).alias("digest"), keys.alias("keys")), "line-keys")
    sizes = texts.select("host", "digest").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("host_docs"))

    def often(held: DataFrame) -> DataFrame:
        lines = held.distinct().groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_docs)
        return lines.join(sizes, "host").filter(F.col("n") > max_share * F.col("host_docs")).select("host", "line")

    frequent = often(texts.select("host", F.explode("keys").alias("line"), "digest"))
    # A source has few of them, so the documents need not be dealt out again.
    frequent = stored(frequent.groupBy("host").agg(F.collect_set("line").alias("frequent")), "frequent-lines")
    own = F.coalesce(F.array_min(F.array_except("keys", "frequent")), "digest")
    return often(texts.join(frequent, "host").select("host", F.explode(F.array_intersect("keys", "frequent")).alias("line"), own.alias("own")))


def judge(docs: DataFrame, min_left_pct: int = 10, **limits) -> DataFrame:
    """Apply all rules: ``text_counts`` plus removed_lines and kept.

    ``removed_lines`` holds the keys of the document's lines that are common in
    its source; ``kept`` is false if the counts failed or if the other lines
    hold under ``min_left_pct`` percent of the words. Rows with equal doc_id are
    judged one by one, on the lines of all of them. A null doc_id is an id.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    host = F.coalesce(F.col("source"), F.lit(""))
    lines = F.transform(
        worded_lines(text), lambda x: F.struct(line_key(x).alias("line"), F.size(word_list(x)).alias("n"))
    )
    held = docs.select(
        F.col("doc_id").alias("held_by"), host.alias("host"), F.explode(F.array_distinct(F.transform(worded_lines(text), line_key))).alias("line")
    )
    removed = (
        held.join(common_lines(docs, **limits), ["host", "line"])
        .groupBy("held_by")
        .agg(F.collect_set("line").alias("removed_lines"))
    )
    counted = text_counts(docs).withColumn("line_words", lines).drop("removed_lines", "kept")
    joined = counted.join(removed, F.col("doc_id").eqNullSafe(F.col("held_by")), "left").drop("held_by")
    left = F.aggregate(
        F.filter("line_words", lambda x: ~F.array_contains(F.col("removed_lines"), x["line"])),
        F.lit(0),
        lambda acc, x: acc + x["n"],
    )
    enough = F.col("removed_lines").isNull() | (100 * left >= min_left_pct * F.col("n_words"))
    return joined.withColumn("kept", ~F.col("base_failed") & enough).drop("line_words")


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their common lines, in their own columns."""
    # Other columns may have the names of counts, so they travel in a struct.
    needed = ["doc_id", "text", "source"]
    others = [c for c in docs.columns if c not in needed]
    packed = docs.select(*needed, *([F.struct(*others).alias("others")] if others else []))
    lines = F.filter(
        F.split("text", "\n", -1), lambda x: ~(x.rlike(NOT_SPACE) & F.array_contains(F.col("removed_lines"), line_key(x)))
    )
    text = F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))
    kept = judge(packed).filter("kept").withColumn("text", text)
    kept = kept.select(*[c if c in needed else F.col("others")[c].alias(c) for c in docs.columns])
    if "n_chars" in others:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept
