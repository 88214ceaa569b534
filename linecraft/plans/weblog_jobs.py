"""Access-log jobs: from the raw ``access_log`` table to typed records and reports.

Each report reads the raw lines, parses them, keeps the valid records (one
per distinct file and position) and aggregates.  Only the fields a report
needs are extracted and shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.operators import navigation
from linecraft.operators import weblog as ops
from linecraft.operators.common import drop_copies
from linecraft.operators.log_summary import summary_reports
from linecraft.session import fresh_work_dir
from linecraft.sources import read_table, require_absent

PARSED_COLUMNS = ["file_name", "pos", "line", *ops.RECORD_COLUMNS, "is_valid"]


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_log")


def _records(spark: SparkSession, folder: str, *columns: str, distinct_lines: bool = True) -> DataFrame:
    return ops.valid_records(_lines(spark, folder), list(columns), distinct_lines=distinct_lines)


def access_log_parse(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every distinct (file_name, pos) line with its parsed fields and ``is_valid``.

    Copies are dropped on the raw lines first, so each line is parsed once.  With
    ``output`` the valid records are written to its folder ``records`` and the rejected
    lines to ``rejected``; the result is then their counts, as in ``ingest_access_log``.
    """
    if output is not None:
        return ingest_access_log(spark, folder, f"{output}/records", f"{output}/rejected")
    lines = drop_copies(_lines(spark, folder), ops.LINE_KEY)
    return ops.parse_access_log(lines).select(*PARSED_COLUMNS)


def ingest_access_log(spark: SparkSession, folder: str, target: str, quarantine: str) -> DataFrame:
    """Write valid records as a typed Parquet table and rejected lines to a quarantine table.

    Fails before writing anything if either exists.  Returns a one-row DataFrame
    ``valid, rejected``, counted from the written tables.
    """
    require_absent(spark, target, quarantine)
    parsed = access_log_parse(spark, folder)
    ops.valid_log_records(parsed).drop("line").write.mode("errorifexists").parquet(target)
    ops.valid_log_records(parsed, valid=False).write.mode("errorifexists").parquet(quarantine)
    counts = spark.read.parquet(target).count(), spark.read.parquet(quarantine).count()
    return spark.createDataFrame([counts], "valid bigint, rejected bigint")


def access_log_reports(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The fourteen summary reports of the log in one table (see ``summary_reports``).

    The log is parsed once, in the run that writes it to ``output`` (default: a new folder under the
    session's checkpoint folder): valid records go to its part ``outcome=valid``, the raw text of
    rejected lines to ``outcome=rejected``.  The reports are made from the records written there, and
    ``reports_of_written_log`` gives the same ones again later.
    """
    target = output or fresh_work_dir(spark, "access-log")
    require_absent(spark, target)
    outcome = F.when(F.col("is_valid"), "valid").otherwise("rejected")
    # A valid record stands for its line; only rejected lines are kept as they came.
    parsed = access_log_parse(spark, folder).select(
        *ops.LINE_KEY, F.when(~F.col("is_valid"), F.col("line")).alias("line"), *ops.RECORD_COLUMNS, outcome.alias("outcome")
    )
    parsed.write.mode("errorifexists").partitionBy("outcome").parquet(target)
    return reports_of_written_log(spark, target)


def reports_of_written_log(spark: SparkSession, written: str) -> DataFrame:
    """The summary reports of a log that ``access_log_reports`` has written."""
    return summary_reports(spark.read.parquet(written).where("outcome = 'valid'"))


def merged_daily_log(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The logs of all servers as one log per UTC day, in true time order.

    With ``output`` the raw lines are also written there as text: a folder ``utc_date=...`` for each
    day, whose part files hold its lines in order when read by name.
    """
    merged = ops.merge_by_utc_day(_records(spark, folder, "line", "time", "offset_minutes"))
    if output is not None:
        ordered = merged.sortWithinPartitions("utc_date", "n")
        ordered.select("utc_date", "line").write.mode("errorifexists").partitionBy("utc_date").text(output)
    return merged


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often visitors go from one page straight to the next, within 30 minutes."""
    return navigation.page_transitions(_records(spark, folder, "host", "time", "endpoint"))


def broken_link_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The pages that link to missing ones, from the referrers of 404 responses."""
    return navigation.broken_link_sources(_records(spark, folder, "status_code", "endpoint", "time", "referrer"))


def not_found_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """404 responses per day of the month (the headline log job)."""
    return ops.daily_not_found(_records(spark, folder, "time", "status_code"))


def not_found_records(spark: SparkSession, folder: str) -> DataFrame:
    """All valid records with status 404, with every parsed column."""
    return ops.not_found_records(_records(spark, folder, *ops.RECORD_COLUMNS))


def not_found_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """First 40 distinct 404 endpoints in endpoint order."""
    records = _records(spark, folder, "endpoint", "status_code", distinct_lines=False)
    return ops.not_found_endpoints(records)


def top_not_found_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 endpoints with the most 404 responses."""
    return ops.top_not_found_endpoints(_records(spark, folder, "endpoint", "status_code"))


def top_not_found_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 hosts with the most 404 responses."""
    return ops.top_not_found_hosts(_records(spark, folder, "host", "status_code"))


def content_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum, maximum and mean response size."""
    return ops.content_size_stats(_records(spark, folder, "size"))


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per status code and their share."""
    return ops.status_distribution(_records(spark, folder, "status_code"))


def frequent_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 20 hosts with more than 10 requests, by host name."""
    return ops.frequent_hosts(_records(spark, folder, "host"))


def endpoint_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per endpoint."""
    return ops.endpoint_hits(_records(spark, folder, "endpoint"))


def top_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most requested endpoints."""
    return ops.top_endpoints(_records(spark, folder, "endpoint"))


def top_error_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 endpoints with the most non-200 responses."""
    return ops.top_error_endpoints(_records(spark, folder, "endpoint", "status_code"))


def top_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 hosts with the most requests."""
    return ops.top_hosts(_records(spark, folder, "host"))


def unique_host_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct hosts (copies cannot change it, so no de-duplication pass)."""
    return ops.unique_host_count(_records(spark, folder, "host", distinct_lines=False))


def approx_unique_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct hosts in fixed memory."""
    return ops.approx_unique_host_count(_records(spark, folder, "host", distinct_lines=False))


def daily_unique_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct hosts per day of the month."""
    return ops.daily_unique_hosts(_records(spark, folder, "host", "time", distinct_lines=False))


def approx_daily_unique_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct hosts per day of the month."""
    return ops.approx_daily_unique_hosts(_records(spark, folder, "host", "time", distinct_lines=False))


def daily_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per day of the month."""
    return ops.daily_requests(_records(spark, folder, "time"))


def daily_requests_per_host(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per distinct host and day, by integer division."""
    return ops.daily_requests_per_host(_records(spark, folder, "host", "time"))


def daily_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per day and status code with the day's share."""
    return ops.daily_status_counts(_records(spark, folder, "time", "status_code"))


def daily_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, 4xx, 5xx and error share per day of the month, for spotting error spikes."""
    return ops.daily_error_rate(_records(spark, folder, "time", "status_code"))


def host_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per host, visits separated by more than 30 minutes without a request."""
    return ops.host_sessions(_records(spark, folder, "host", "time"))


def daily_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes served and size statistics per day."""
    return ops.daily_size_stats(_records(spark, folder, "time", "size"))


def daily_top_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most requested endpoints of each day."""
    return ops.daily_top_endpoints(_records(spark, folder, "time", "endpoint"))


def endpoint_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per endpoint and status code."""
    return ops.endpoint_status_counts(_records(spark, folder, "endpoint", "status_code"))


def endpoint_not_found_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, 404s and 404 share per endpoint."""
    return ops.endpoint_not_found_rate(_records(spark, folder, "endpoint", "status_code"))


def host_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and 404s per host."""
    return ops.host_request_counts(_records(spark, folder, "host", "status_code"))


def host_daily_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and 404s per host and day."""
    return ops.host_daily_requests(_records(spark, folder, "host", "time", "status_code"))


def hourly_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and 404s per wall-clock hour."""
    return ops.hourly_requests(_records(spark, folder, "time", "status_code"))


def approx_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of response size."""
    return ops.size_quantiles(_records(spark, folder, "size"))


def approx_top_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10 most requested endpoints from a bounded sketch."""
    return ops.approx_top_endpoints(_records(spark, folder, "endpoint"))


def log_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file: delivered rows, distinct lines, valid, rejected and NULL-time lines."""
    return ops.log_file_quality(_lines(spark, folder))
