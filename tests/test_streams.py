"""Streaming jobs: a stop and restart neither loses nor repeats input."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from tallybook.schema import ENTRY_REQUESTS_SCHEMA, LEDGER_CHANGES_SCHEMA
from tallybook.operators.replay import replay_changes
from tallybook.sources.tables import read_table
from tallybook.streaming.changes import stream_apply_changes, stream_message_changes
from tallybook.sources.versions import LedgerVersions, report_sums
from tests.conftest import bag


def _land(df, path, parts):
    """Write ``df`` into ``path`` as ``parts`` files split by seq ranges."""
    df.repartitionByRange(parts, "seq").write.mode("append").parquet(path)


@pytest.mark.parametrize("job", [
    
    stream_message_changes, stream_apply_changes,
])
def test_tables_of_several_files_stream_like_single_files(spark, data_dir, job):
    single = os.path.join(data_dir, "sf0.001")
    split = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in ("ledger_entries", "entry_requests", "ledger_changes", "chat_messages"):
        read_table(spark, single, table).repartition(3).write.parquet(f"{split}/{table}.parquet")
    assert bag(job(spark, split).collect()) == bag(job(spark, single).collect())
    with pytest.raises(AnalysisException):
        job(spark, f"{split}/nowhere")
