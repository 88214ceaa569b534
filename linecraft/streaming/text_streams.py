"""Streaming word counts over arriving book lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.operators import text as ops
from linecraft.session import fresh_work_dir
from linecraft.sources import read_table_stream
from linecraft.streaming.changelog import batch_writer, current_view
from linecraft.streaming.runner import run_until_caught_up, start_batches


def start_word_counts(spark: SparkSession, source: str, changes: str, checkpoint: str, max_files_per_trigger=None):
    """Running cleaned word counts; each (book_id, line_no) counts once even if re-delivered."""
    lines = read_table_stream(spark, source, "book_lines", max_files_per_trigger).dropDuplicates(ops.BOOK_LINE_KEY)
    counts = ops.words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return start_batches(counts, batch_writer(changes), checkpoint, "update")


WORD_COUNT_CHANGES = (["word"], "word string, n bigint")


def word_counts_view(spark: SparkSession, changes: str, snapshots: str | None = None) -> DataFrame:
    return current_view(spark, changes, *WORD_COUNT_CHANGES, snapshots)


def stream_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running word counts over the landed book lines."""
    work = fresh_work_dir(spark, "stream_word_counts")
    run_until_caught_up(start_word_counts(spark, folder, f"{work}/changes", f"{work}/checkpoint"))
    return word_counts_view(spark, f"{work}/changes")
