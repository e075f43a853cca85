"""Structured Streaming jobs over command, message and change streams.

Sources are read with a fixed schema; every query keeps a checkpoint, so a
restarted query resumes where it stopped without losing or repeating input.
Running totals are kept in Spark's state store with no watermark: the
ledger has no "too late", every request counts on its own day.
"""
