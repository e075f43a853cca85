"""From raw documents to token-ready text, stage by stage.

Every stage takes all documents that the one before it kept. Its result is
written as Parquet and read again as the next one's input, so a lost executor
or a stop costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallybook.llm import bpe, leaks, near_copies, personal_data, quality
from tallybook.llm.common import stored
from tallybook.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop poor documents, and lines that recur all over a source."""
    return quality.clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies, linked from a similarity of 0.8."""
    return near_copies.without_copies(docs, percent=80)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return leaks.without_leaks(docs, spark.read.parquet(table_path(folder, "benchmark")))


def personal_data_redaction(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.redact(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.decode(bpe.encode(docs, path), path)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark leaks", benchmark_leaks),
    ("personal data", personal_data_redaction),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
