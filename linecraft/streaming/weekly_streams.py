"""Streaming weekly-series jobs: continuous ingest with quarantine and running monthly means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions.weekly import SERIES_COLUMNS
from linecraft.operators import weekly as ops
from linecraft.session import fresh_work_dir
from linecraft.sources import read_table_stream
from linecraft.streaming.changelog import batch_writer, current_view, read_batches, split_batch_writer
from linecraft.streaming.runner import run_until_caught_up, start_batches

LINE_KEY = ["file_name", "pos"]
WEEKLY_TABLE_COLUMNS = ["file_name", "pos", "week_start", *SERIES_COLUMNS]
WEEKLY_SCHEMA = "file_name string, pos bigint, week_start date, " + ", ".join(f"{s} bigint" for s in SERIES_COLUMNS)


def start_weekly_ingest(spark: SparkSession, source: str, target: str, quarantine: str, checkpoint: str, max_files_per_trigger=None):
    """Start the weekly ingest: typed weeks to ``target``, rejected lines to ``quarantine``."""
    lines = read_table_stream(spark, source, "weekly_lines", max_files_per_trigger).dropDuplicates(LINE_KEY)
    parsed = ops.parse_weekly_series(lines)

    def split(batch: DataFrame):
        return (
            ops.valid_weekly_records(batch).select(*WEEKLY_TABLE_COLUMNS),
            ops.valid_weekly_records(batch, valid=False).select("file_name", "pos", "line"),
        )

    return start_batches(parsed, split_batch_writer(target, quarantine, split), checkpoint, "append")


def ingested_weeks(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, target, WEEKLY_SCHEMA).select(*WEEKLY_TABLE_COLUMNS)


def quarantined_weekly_lines(spark: SparkSession, quarantine: str) -> DataFrame:
    return read_batches(spark, quarantine, "file_name string, pos bigint, line string").select("file_name", "pos", "line")


def start_monthly_average(spark: SparkSession, source: str, changes: str, checkpoint: str, max_files_per_trigger=None):
    """Running sum and count of the national count per month of the year."""
    lines = read_table_stream(spark, source, "weekly_lines", max_files_per_trigger).dropDuplicates(LINE_KEY)
    weeks = ops.valid_weekly_records(ops.parse_weekly_series(lines)).where(F.col("arg").isNotNull())
    sums = weeks.groupBy(F.month("week_start").cast("int").alias("month")).agg(
        F.sum(F.col("arg").cast("double")).alias("total"), F.count("arg").alias("weeks")
    )
    return start_batches(sums, batch_writer(changes), checkpoint, "update")


MONTHLY_SUM_CHANGES = (["month"], "month int, total double, weeks bigint")


def monthly_average_view(spark: SparkSession, changes: str, snapshots: str | None = None) -> DataFrame:
    sums = current_view(spark, changes, *MONTHLY_SUM_CHANGES, snapshots)
    monthly = sums.select("month", (F.col("total") / F.col("weeks")).cast("double").alias("avg_value"))
    return ops.ranked_months(monthly)


def stream_weekly_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed weekly lines into a typed table under a fresh work folder and return it."""
    work = fresh_work_dir(spark, "stream_weekly_ingest")
    run_until_caught_up(start_weekly_ingest(spark, folder, f"{work}/weeks", f"{work}/quarantine", f"{work}/checkpoint"))
    return ingested_weeks(spark, f"{work}/weeks")


def stream_monthly_average(spark: SparkSession, folder: str) -> DataFrame:
    """Running month-of-year mean of the national count over the landed weekly lines."""
    work = fresh_work_dir(spark, "stream_monthly_average")
    run_until_caught_up(start_monthly_average(spark, folder, f"{work}/changes", f"{work}/checkpoint"))
    return monthly_average_view(spark, f"{work}/changes")
