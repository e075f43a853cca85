"""Runnable jobs: each takes a session and a folder of ledger tables.

Every job reads the tables it needs from ``folder`` (``<table>.parquet``),
runs the operators over all rows and returns the result as a DataFrame.
Jobs that must persist something (snapshots, exports, ingest runs) write
under the cluster's ``spark.checkpoint.dir`` and return what they wrote.
"""
