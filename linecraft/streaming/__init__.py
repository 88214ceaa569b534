"""Structured Streaming versions of the ingest and report jobs.

Sources are Parquet files landing in a folder.  Every query de-duplicates
re-delivered lines by their key in streaming state, keeps its progress in a
checkpoint folder, and writes each micro-batch idempotently, so a stop,
crash or restart neither loses nor double-counts a line.
"""
