"""Reading the ledger's tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<table>.parquet`` inside a folder.
Columns are selected by name and cast to the expected schema, so the scan
reads only what a job asks for and a source with wider types still fits.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybook import schema as S

SCHEMAS: dict[str, T.StructType] = {
    "ledger_entries": S.LEDGER_SCHEMA,
    "entry_requests": S.ENTRY_REQUESTS_SCHEMA,
    "ledger_changes": S.LEDGER_CHANGES_SCHEMA,
    "category_edits": S.CATEGORY_EDITS_SCHEMA,
    "undo_requests": S.UNDO_REQUESTS_SCHEMA,
    "chat_messages": S.CHAT_MESSAGES_SCHEMA,
    "search_terms": S.SEARCH_TERMS_SCHEMA,
    "sheet_rows": S.SHEET_ROWS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared column types."""
    df = spark.read.parquet(table_path(folder, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet dataset, or None if nothing was written there yet; other failures are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ledger_entries")


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], S.LEDGER_SCHEMA)
