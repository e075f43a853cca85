"""Runnable corpus jobs: (spark, folder) -> DataFrame, each over a whole table.

A job calls one operator of this package with production parameters and
reduces its output to keys, counts and digests, so that results stay small
and can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm import (
    bpe,
    chat,
    languages,
    leaks,
    near_copies,
    periodic_runs,
    personal_data,
    quality,
    repeated_bytes,
    repeated_windows,
    token_store,
    web_pages,
)
from tallybook.session import fresh_folder
from tallybook.sources.tables import table_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    return quality.judge(_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies.near_copies(_documents(spark, folder))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(_documents(spark, folder))
    return found.select(
        "doc_id",
        *[personal_data.count_of(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(personal_data.label(F.col("base")), 256).alias("base_sha256"),
        personal_data.label(F.array_sort(F.concat("base", "learned"))).alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    return web_pages.main_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing passages repeated across documents leaves of every document."""
    return repeated_windows.remove_repeats(_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256")
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 400-byte strings leaves of every document."""
    return repeated_bytes.remove_repeats(_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def byte_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document with a byte-level vocabulary, and decode it again."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.digests(bpe.decode(bpe.encode(_documents(spark, folder), path), path))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return leaks.find_leaks(_documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, and digest what can be read back from the result."""
    return chat.read_back(chat.format_turns(turns))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning, to measure accuracy."""
    docs = _documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = languages.predict(docs, languages.fit(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Count the periodic runs of every document, name the one that repeats most often, and digest what is left."""
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    ranked = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("times"), r["start"], r["period"], r["length"]))
    return periodic_runs.collapse_runs(docs).withColumn("most", F.array_min(ranked)).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(line, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def stored_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Write every document's ids to binary files, and read them back by key."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = _documents(spark, folder)
    store = fresh_folder(spark, "token-store")
    shards = token_store.write_store(docs, path, store, end=2)
    return token_store.read_store(docs, shards, store).select(
        "doc_id",
        "start",
        (F.length("payload") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("payload").alias("ids_crc32"),
    )
