"""All summary reports of an access log at once, from typed request records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecraft.operators.common import top_k

SUMMARY_COLUMNS = ["report", "item", "value"]


def summary_reports(records: DataFrame) -> DataFrame:
    """Fourteen reports in one table of ``report, item, value``.

    ``report`` has the name of the report's own job, ``item`` its key as text and ``value`` its
    measure; lists without a measure have NULL there.  Records with a NULL time count in all reports but the
    daily ones.  Without records, sizes are NULL, the number of hosts is 0 and the other reports are empty.

    ``records`` (one row per request) is read twice, whatever the number of reports:
    once into counts per page and status, once into counts per host and day.  Both are
    written to the checkpoint folder, and every report adds up one of them.
    """
    pages = (
        records.groupBy("endpoint", "status_code")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("size").alias("min_size"),
            F.max("size").alias("max_size"),
            F.sum("size").alias("total_size"),
        )
        .checkpoint()
    )
    hosts = (
        records.groupBy("host", F.dayofmonth("time").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status_code") == 404).alias("not_found"))
        .checkpoint()
    )
    missing_pages = pages.where("status_code = 404")
    per_host = hosts.groupBy("host").agg(F.sum("n").alias("n"), F.sum("not_found").alias("not_found"))
    # A host has one row per day here, so counting its rows counts it once.
    per_day = (
        hosts.where("day IS NOT NULL")
        .groupBy("day")
        .agg(F.sum("n").alias("requests"), F.count(F.lit(1)).alias("hosts"), F.sum("not_found").alias("not_found"))
    )
    sizes = pages.agg(
        F.min("min_size").alias("min_size"),
        F.max("max_size").alias("max_size"),
        F.try_divide(F.sum("total_size"), F.sum("n")).alias("avg_size"),
    )
    reports = [
        _rows(sizes.unpivot([], ["min_size", "max_size", "avg_size"], "item", "value"), "content_size_stats", "item", "value"),
        _rows(_total(pages, "status_code"), "status_distribution", "status_code", "n"),
        _rows(per_host.where("n > 10").orderBy("host").limit(20), "frequent_hosts", "host"),
        _rows(_total(pages, "endpoint"), "endpoint_hits", "endpoint", "n"),
        _rows(_top(pages, "endpoint", 10), "top_endpoints", "endpoint", "n"),
        _rows(_top(pages.where("status_code != 200"), "endpoint", 10), "top_error_endpoints", "endpoint", "n"),
        _rows(per_host.agg(F.count(F.lit(1)).alias("n")), "unique_host_count", F.lit("unique_hosts"), "n"),
        _rows(per_day, "daily_unique_hosts", "day", "hosts"),
        _rows(per_day, "daily_requests", "day", "requests"),
        _rows(per_day, "daily_requests_per_host", "day", F.floor(F.col("requests") / F.col("hosts"))),
        _rows(missing_pages.select("endpoint").orderBy("endpoint").limit(40), "not_found_endpoints", "endpoint"),
        _rows(_top(missing_pages, "endpoint", 30), "top_not_found_endpoints", "endpoint", "n"),
        _rows(top_k(per_host.where("not_found > 0"), "not_found", "host", 25), "top_not_found_hosts", "host", "not_found"),
        _rows(per_day.where("not_found > 0"), "not_found_daily_report", "day", "not_found"),
    ]
    return reduce(DataFrame.unionByName, reports)


def _total(counts: DataFrame, key: str) -> DataFrame:
    return counts.groupBy(key).agg(F.sum("n").alias("n"))


def _top(counts: DataFrame, key: str, k: int) -> DataFrame:
    return top_k(_total(counts, key), "n", key, k)


def _rows(result: DataFrame, report: str, item: str | Column, value: str | Column | None = None) -> DataFrame:
    item = F.col(item) if isinstance(item, str) else item
    value = F.lit(None) if value is None else F.col(value) if isinstance(value, str) else value
    return result.select(F.lit(report).alias("report"), item.cast("string").alias("item"), value.cast("double").alias("value"))
