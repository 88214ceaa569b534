"""Streaming access-log jobs: continuous ingest and running reports.

Every job parses arriving lines, keeps one line per (file_name, pos) in
streaming de-duplication state (re-deliveries are dropped however late they
come) and then aggregates or writes.  Large key state belongs in the RocksDB
state store (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.operators import weblog as ops
from linecraft.operators.common import share_within
from linecraft.session import fresh_work_dir
from linecraft.sources import read_table_stream
from linecraft.streaming.changelog import batch_writer, current_view, read_batches, split_batch_writer
from linecraft.streaming.runner import run_until_caught_up, start_batches

RECORD_TABLE_COLUMNS = ["file_name", "pos", *ops.RECORD_COLUMNS]
RECORD_SCHEMA = (
    "file_name string, pos bigint, host string, remote_identity string, local_identity string, "
    "time timestamp_ntz, method string, endpoint string, protocol string, status_code int, size double"
)


def parsed_stream(lines: DataFrame) -> DataFrame:
    """Parsed, de-duplicated stream of log lines (one per file and position).

    Lines are hash-partitioned on their key first: a micro-batch of a few
    large files is then parsed by every core, and the de-duplication state
    uses that same partitioning, so no second shuffle follows.
    """
    return ops.parse_access_log(lines.repartition(*ops.LINE_KEY).dropDuplicates(ops.LINE_KEY))


def valid_stream(lines: DataFrame, *columns: str) -> DataFrame:
    """Valid records of a line stream, projected to ``columns``, one per file and position."""
    spread = lines.repartition(*ops.LINE_KEY)
    parsed = ops.parse_access_log(spread, parse_time="time" in columns)
    records = ops.valid_log_records(parsed).select(*ops.LINE_KEY, *columns)
    return records.dropDuplicates(ops.LINE_KEY)


def start_access_log_ingest(
    spark: SparkSession, source: str, target: str, quarantine: str, checkpoint: str, max_files_per_trigger: int | None = None
):
    """Start the ingest: valid records to ``target``, rejected lines to ``quarantine``."""
    lines = read_table_stream(spark, source, "access_log", max_files_per_trigger)

    def split(batch: DataFrame):
        return (
            ops.valid_log_records(batch).select(*RECORD_TABLE_COLUMNS),
            ops.valid_log_records(batch, valid=False).select("file_name", "pos", "line"),
        )

    return start_batches(parsed_stream(lines), split_batch_writer(target, quarantine, split), checkpoint, "append")


def ingested_records(spark: SparkSession, target: str) -> DataFrame:
    """The typed request table written by the ingest."""
    return read_batches(spark, target, RECORD_SCHEMA).select(*RECORD_TABLE_COLUMNS)


def quarantined_lines(spark: SparkSession, quarantine: str) -> DataFrame:
    """The rejected lines written by the ingest."""
    return read_batches(spark, quarantine, "file_name string, pos bigint, line string").select("file_name", "pos", "line")


def _running(spark, source, changes, checkpoint, build, max_files_per_trigger=None):
    lines = read_table_stream(spark, source, "access_log", max_files_per_trigger)
    return start_batches(build(lines), batch_writer(changes), checkpoint, "update")


def start_daily_not_found(spark, source, changes, checkpoint, max_files_per_trigger=None):
    """Running 404 count per day of the month."""
    def build(lines):
        records = ops.with_day(ops.not_found_records(valid_stream(lines, "time", "status_code")))
        return records.groupBy("day").agg(F.count(F.lit(1)).alias("n"))

    return _running(spark, source, changes, checkpoint, build, max_files_per_trigger)


DAILY_NOT_FOUND_CHANGES = (["day"], "day int, n bigint")
STATUS_COUNT_CHANGES = (["status_code"], "status_code int, n bigint")
ENDPOINT_HIT_CHANGES = (["endpoint"], "endpoint string, n bigint")
DAILY_HOST_CHANGES = (["day", "host"], "day int, host string, n bigint")


def daily_not_found_view(spark, changes, snapshots=None):
    return current_view(spark, changes, *DAILY_NOT_FOUND_CHANGES, snapshots).orderBy("day")


def start_status_counts(spark, source, changes, checkpoint, max_files_per_trigger=None):
    """Running request count per status code."""
    def build(lines):
        return valid_stream(lines, "status_code").groupBy("status_code").agg(F.count(F.lit(1)).alias("n"))

    return _running(spark, source, changes, checkpoint, build, max_files_per_trigger)


def status_distribution_view(spark, changes, snapshots=None):
    counts = current_view(spark, changes, *STATUS_COUNT_CHANGES, snapshots)
    return share_within(counts, "n", None, "fraction").withColumn("percent", F.col("fraction") * 100.0)


def start_endpoint_hits(spark, source, changes, checkpoint, max_files_per_trigger=None):
    """Running request count per endpoint."""
    def build(lines):
        return valid_stream(lines, "endpoint").groupBy("endpoint").agg(F.count(F.lit(1)).alias("n"))

    return _running(spark, source, changes, checkpoint, build, max_files_per_trigger)


def endpoint_hits_view(spark, changes, snapshots=None):
    return current_view(spark, changes, *ENDPOINT_HIT_CHANGES, snapshots)


def start_daily_host_requests(spark, source, changes, checkpoint, max_files_per_trigger=None):
    """Running requests per (day, host): the state behind exact distinct hosts per day.

    Exact distinct counts are not a streaming aggregate, but requests per
    (day, host) are, and they give both the distinct hosts and the requests
    of a day when the current view is read.
    """
    def build(lines):
        records = ops.with_day(valid_stream(lines, "host", "time"))
        return records.groupBy("day", "host").agg(F.count(F.lit(1)).alias("n"))

    return _running(spark, source, changes, checkpoint, build, max_files_per_trigger)


def daily_unique_hosts_view(spark, changes, snapshots=None):
    per_host = current_view(spark, changes, *DAILY_HOST_CHANGES, snapshots)
    return (
        per_host.groupBy("day")
        .agg(F.count(F.lit(1)).alias("unique_hosts"), F.sum("n").cast("bigint").alias("requests"))
        .orderBy("day")
    )


# ---------------------------------------------------------------------------
# One-shot runs over a folder (process what has landed, then return the result)


def _run(spark, name, start, view, folder):
    work = fresh_work_dir(spark, name)
    run_until_caught_up(start(spark, folder, f"{work}/changes", f"{work}/checkpoint"))
    return view(spark, f"{work}/changes")


def stream_access_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed access log into a typed table under a fresh work folder and return it."""
    work = fresh_work_dir(spark, "stream_access_log_ingest")
    run_until_caught_up(
        start_access_log_ingest(spark, folder, f"{work}/records", f"{work}/quarantine", f"{work}/checkpoint")
    )
    return ingested_records(spark, f"{work}/records")


def stream_daily_not_found(spark: SparkSession, folder: str) -> DataFrame:
    """Running 404s per day over the landed access log."""
    return _run(spark, "stream_daily_not_found", start_daily_not_found, daily_not_found_view, folder)


def stream_status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Running status distribution over the landed access log."""
    return _run(spark, "stream_status_distribution", start_status_counts, status_distribution_view, folder)


def stream_endpoint_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Running requests per endpoint over the landed access log."""
    return _run(spark, "stream_endpoint_hits", start_endpoint_hits, endpoint_hits_view, folder)


def stream_daily_unique_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Running distinct hosts and requests per day over the landed access log."""
    return _run(spark, "stream_daily_unique_hosts", start_daily_host_requests, daily_unique_hosts_view, folder)
