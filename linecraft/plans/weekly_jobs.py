"""Weekly-series jobs: from raw ``weekly_lines`` CSV lines to typed weeks and monthly means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions.weekly import SERIES_COLUMNS
from linecraft.operators import outlook
from linecraft.operators import weekly as ops
from linecraft.sources import read_if_exists, read_table, require_absent

PARSED_COLUMNS = ["file_name", "pos", "line", "week_start", *SERIES_COLUMNS, "is_valid"]
UPSERT_COLUMNS = ["file_name", "week_start", "pos", *SERIES_COLUMNS]

# A merged weekly table is made with one bucket for so many files, and with this number of buckets at least.
FILES_PER_BUCKET = 64
MIN_BUCKETS = 16


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return ops.parse_weekly_series(read_table(spark, folder, "weekly_lines"))


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return ops.valid_weekly_records(_parsed(spark, folder))


def weekly_series_parse(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every weekly line with its parsed date and counts and ``is_valid``.

    With ``output`` the valid records are written to its folder ``records`` and the rejected
    lines to ``rejected``; the result is then their counts, as in ``ingest_weekly_series``.
    """
    if output is not None:
        return ingest_weekly_series(spark, folder, f"{output}/records", f"{output}/rejected")
    return _parsed(spark, folder).select(*PARSED_COLUMNS)


def ingest_weekly_series(spark: SparkSession, folder: str, target: str, quarantine: str) -> DataFrame:
    """Write valid weekly records as a typed Parquet table and rejected lines to a quarantine table.

    Fails before writing anything if either exists.  Returns a one-row DataFrame
    ``valid, rejected``, counted from the written tables.
    """
    require_absent(spark, target, quarantine)
    parsed = _parsed(spark, folder)
    ops.valid_weekly_records(parsed).write.mode("errorifexists").parquet(target)
    ops.valid_weekly_records(parsed, valid=False).write.mode("errorifexists").parquet(quarantine)
    counts = spark.read.parquet(target).count(), spark.read.parquet(quarantine).count()
    return spark.createDataFrame([counts], "valid bigint, rejected bigint")


def monthly_average_report(spark: SparkSession, folder: str) -> DataFrame:
    """Month-of-year mean of the national count, highest first, with month names."""
    return ops.ranked_months(ops.monthly_average(_valid(spark, folder), "arg"))


def monthly_average_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Month-of-year mean of the national count for each file."""
    return ops.monthly_average(_valid(spark, folder), "arg", by=["file_name"]).select(
        "file_name", "month", "weeks", "avg_value"
    )


def monthly_average_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Month-of-year count and mean of each of the six series."""
    return ops.monthly_average_by_series(_valid(spark, folder))


def ranked_months_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Months ranked by mean within each series."""
    return ops.ranked_months_by_series(ops.monthly_average_by_series(_valid(spark, folder)))


def yearly_monthly_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean national count per calendar year and month."""
    return ops.yearly_monthly_average(_valid(spark, folder))


def approx_monthly_median(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median national count per month of the year."""
    return ops.monthly_median(_valid(spark, folder))


def weekly_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines, valid, rejected, repeated weeks, first and last week."""
    return ops.weekly_file_quality(_parsed(spark, folder))


def merge_weekly_records(spark: SparkSession, updates: DataFrame, table: str, buckets: int | None = None) -> DataFrame:
    """Merge weekly records into the Parquet table at ``table``, keyed by (file_name, week_start).

    The record with the largest ``pos`` wins per key, so merging the same
    rows again, or batches in any order, leaves the same table.  The table is
    partitioned into hash buckets of ``file_name``; only the buckets an update
    touches are read, merged and overwritten (dynamic partition overwrite), so a
    batch from a few files rewrites a small part of a large table.  The number of
    buckets is set when the table is made and kept in its folder names: ``buckets``, or
    one for every ``FILES_PER_BUCKET`` files of the first batch.
    The merged rows are checkpointed first, which cuts their lineage to the
    old files before those are replaced.
    """
    fresh = ops.latest_per_week(updates.select(*UPSERT_COLUMNS))
    existing = read_if_exists(spark, table)
    first = None if existing is None else existing.select("buckets").first()
    if first is not None:
        buckets = first["buckets"]
    elif buckets is None:
        files = updates.agg(F.approx_count_distinct("file_name").alias("n")).first()["n"]
        buckets = max(MIN_BUCKETS, files // FILES_PER_BUCKET)
    placed = [F.lit(buckets).alias("buckets"), F.pmod(F.xxhash64("file_name"), F.lit(buckets)).cast("int").alias("bucket")]
    if existing is not None:
        touched = fresh.select(*placed).distinct()
        current = existing.join(F.broadcast(touched), ["buckets", "bucket"], "left_semi").select(*UPSERT_COLUMNS)
        fresh = ops.latest_per_week(current.unionByName(fresh))
    merged = fresh.select(*UPSERT_COLUMNS, *placed).checkpoint(eager=True)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("buckets", "bucket")
        .parquet(table)
    )
    return spark.read.parquet(table).select(*UPSERT_COLUMNS)


def weekly_series_upsert(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Current record per (file_name, week_start): a later line revises an earlier one.

    With ``table`` the valid weekly records are merged into that persistent
    table and its merged content is returned.
    """
    valid = _valid(spark, folder)
    if table is not None:
        return merge_weekly_records(spark, valid, table)
    return ops.latest_per_week(valid).select(*UPSERT_COLUMNS)


def weekly_outbreak_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks in which a site's national count is unusually high for the season."""
    return outlook.outbreak_alerts(weekly_series_upsert(spark, folder))


def weekly_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's expected national counts of the coming 52 weeks, and of its last 52 for comparison."""
    return outlook.seasonal_forecast(weekly_series_upsert(spark, folder))
