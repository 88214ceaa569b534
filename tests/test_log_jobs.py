"""Jobs that look at the whole log: all reports at once, the merged daily log, steps between pages, broken links.

The log lines are made up for the tests.
"""

import datetime
import glob

import pytest
from pyspark.sql import functions as F

from linecraft.operators import navigation
from linecraft.operators.log_summary import summary_reports
from linecraft.operators.weblog import merge_by_utc_day, valid_records
from linecraft.plans import weblog_jobs, weblog_sql
from tests.oracle import assert_same


def _log(spark, *lines, file="f"):
    return spark.createDataFrame([(file, i + 1, line) for i, line in enumerate(lines)], "file_name string, pos bigint, line string")


def _at(clock, request="GET / HTTP/1.0", host="h", day="01/Jul/2024", zone="+0000", tail="200 5"):
    return f'{host} - - [{day}:{clock} {zone}] "{request}" {tail}'


def test_summary_of_a_small_log(spark):
    lines = [_at("10:00:00", host="a")] * 11 + [
        _at("11:00:00", "GET /x", host="b", tail="404 -"),
        _at("11:00:00", "GET /x", host="b", day="01/Jun/2024", tail="404 -"),
        _at("11:00:00", "GET /y", host="a", day="02/Jun/2024", tail="304 0"),
        _at("11:00:00", "GET /z", host="c", day="31/Jun/2024", tail="500 66"),
    ]
    got = {(r.report, r.item): r.value for r in summary_reports(valid_records(_log(spark, *lines))).collect()}
    assert got == {
        ("content_size_stats", "min_size"): 0.0, ("content_size_stats", "max_size"): 66.0,
        ("content_size_stats", "avg_size"): (55 + 66) / 15,
        ("status_distribution", "200"): 11.0, ("status_distribution", "404"): 2.0,
        ("status_distribution", "304"): 1.0, ("status_distribution", "500"): 1.0,
        ("frequent_hosts", "a"): None,
        ("endpoint_hits", "/"): 11.0, ("endpoint_hits", "/x"): 2.0, ("endpoint_hits", "/y"): 1.0, ("endpoint_hits", "/z"): 1.0,
        ("top_endpoints", "/"): 11.0, ("top_endpoints", "/x"): 2.0, ("top_endpoints", "/y"): 1.0, ("top_endpoints", "/z"): 1.0,
        ("top_error_endpoints", "/x"): 2.0, ("top_error_endpoints", "/y"): 1.0, ("top_error_endpoints", "/z"): 1.0,
        ("unique_host_count", "unique_hosts"): 3.0,
        ("daily_unique_hosts", "1"): 2.0, ("daily_unique_hosts", "2"): 1.0,
        ("daily_requests", "1"): 13.0, ("daily_requests", "2"): 1.0,
        ("daily_requests_per_host", "1"): 6.0, ("daily_requests_per_host", "2"): 1.0,
        ("not_found_endpoints", "/x"): None, ("top_not_found_endpoints", "/x"): 2.0,
        ("top_not_found_hosts", "b"): 2.0, ("not_found_daily_report", "1"): 2.0,
    }


def test_summary_of_an_empty_log(spark):
    got = {(r.report, r.item): r.value for r in summary_reports(valid_records(_log(spark, "junk"))).collect()}
    sizes = {("content_size_stats", item): None for item in ("min_size", "max_size", "avg_size")}
    assert got == {**sizes, ("unique_host_count", "unique_hosts"): 0.0}


@pytest.mark.parametrize("name,sql", [
    ("access_log_reports", weblog_sql.ACCESS_LOG_REPORTS_SQL),
    ("merged_daily_log", weblog_sql.MERGED_DAILY_LOG_SQL),
    ("page_transitions", weblog_sql.PAGE_TRANSITIONS_SQL),
    ("broken_link_sources", weblog_sql.BROKEN_LINK_SOURCES_SQL),
])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, name, sql):
    folder = request.getfixturevalue(folder)
    assert_same(getattr(weblog_jobs, name)(spark, folder), sql, folder)


def test_reports_come_from_one_parse_and_again_from_the_written_log(spark, sf001, workdir):
    reports = weblog_jobs.access_log_reports(spark, sf001, output=f"{workdir}/log")
    assert "regexp_replace" not in reports._jdf.queryExecution().toString()
    again = weblog_jobs.reports_of_written_log(spark, f"{workdir}/log")
    assert sorted(map(tuple, reports.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    written = spark.read.parquet(f"{workdir}/log")
    parsed = weblog_jobs.access_log_parse(spark, sf001)
    assert written.where("outcome = 'valid'").count() == parsed.where("is_valid").count()
    rejected = written.where("outcome = 'rejected'").select("file_name", "pos", "line")
    assert sorted(map(tuple, rejected.collect())) == sorted(map(tuple, parsed.where("NOT is_valid").select("file_name", "pos", "line").collect()))
    with pytest.raises(FileExistsError):
        weblog_jobs.access_log_reports(spark, sf001, output=f"{workdir}/log")


def test_merge_follows_true_time(spark):
    lines = _log(
        spark,
        _at("12:00:00", zone="+0530"),   # 06:30 UTC
        _at("02:29:59", zone="-0400"),   # 06:29:59 UTC, written later, comes first
        _at("22:00:00", zone="-0400"),   # 02:00 UTC on the next day
        _at("00:10:00", zone="+0100"),   # 23:10 UTC on the day before
        _at("12:00:00", zone="0530x"),   # no offset
        _at("12:00:00", zone="+053a"),
        _at("12:00:60"),                 # no time
    )
    merged = merge_by_utc_day(valid_records(lines, ["line", "time", "offset_minutes"])).collect()
    clock = datetime.datetime
    assert sorted((str(r.utc_date), r.n, r.pos, r.utc_time) for r in merged) == [
        ("2024-06-30", 1, 4, clock(2024, 6, 30, 23, 10)),
        ("2024-07-01", 1, 2, clock(2024, 7, 1, 6, 29, 59)),
        ("2024-07-01", 2, 1, clock(2024, 7, 1, 6, 30)),
        ("2024-07-02", 1, 3, clock(2024, 7, 2, 2, 0)),
    ]


def test_a_day_in_many_tasks_is_numbered_without_gaps(spark, workdir):
    rows = spark.range(20_000).select(
        F.lit("f").alias("file_name"), "id", F.pmod(F.col("id") * 7919, F.lit(100_000)).alias("second")
    )
    records = rows.select(
        "file_name", F.col("id").alias("pos"), F.concat(F.lit("line "), F.col("id")).alias("line"), F.lit(0).alias("offset_minutes"),
        (F.lit(datetime.datetime(2024, 7, 1)).cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("second"))).alias("time"),
    )
    # So few rows would otherwise be put together in one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        merged = merge_by_utc_day(records)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert merged.where("utc_date = '2024-07-01'").select(F.spark_partition_id()).distinct().count() > 2
    rows = sorted((r.utc_date, r.n, r.utc_time, r.pos) for r in merged.collect())
    days = sorted({r[0] for r in rows})
    assert len(days) == 2
    for day in days:
        of_day = [r for r in rows if r[0] == day]
        assert [r[1] for r in of_day] == list(range(1, len(of_day) + 1))
        assert [r[2:] for r in of_day] == sorted(r[2:] for r in of_day)


def test_written_days_hold_their_lines_in_order(spark, sf001, workdir):
    merged = weblog_jobs.merged_daily_log(spark, sf001, output=f"{workdir}/days").collect()
    for day in {r.utc_date for r in merged}:
        text = "".join(open(part, encoding="utf-8", newline="\n").read() for part in sorted(glob.glob(f"{workdir}/days/utc_date={day}/part-*")))
        assert text.split("\n")[:-1] == [r.line for r in sorted((r for r in merged if r.utc_date == day), key=lambda r: r.n)]


def test_steps_cross_midnight_slices_and_files(spark):
    first = _log(
        spark,
        _at("23:55:00", "GET /a"),
        _at("23:55:00", "GET /b"),                        # same second: the later position follows
        _at("00:25:00", "GET /c", day="02/Jul/2024"),     # exactly 30 minutes, past midnight
        _at("00:55:01", "GET /d", day="02/Jul/2024"),     # a second more: no step
        _at("23:56:00", "GET /z", host="H"),              # another host
        _at("00:10:00", "GET /n", day="31/Jun/2024"),     # no time
    )
    second = _log(spark, _at("00:56:00", "GET /d", day="02/Jul/2024"), _at("23:57:00", "GET /a", host="H"), file="g")
    records = valid_records(first.union(second), ["host", "time", "endpoint"])
    got = sorted(tuple(r) for r in navigation.page_transitions(records).collect())
    assert got == [("/a", "/b", 1, 1), ("/b", "/c", 1, 1), ("/d", "/d", 1, 1), ("/z", "/a", 1, 1)]


def test_requests_are_ordered_in_slices_of_a_host(spark, sf001):
    plan = weblog_jobs.page_transitions(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert any("[host" in line and "slice" in line.split("], [")[1] for line in windows)


def test_referrers_of_missing_pages(spark):
    lines = _log(
        spark,
        _at("10:00:00", "GET /x", tail='404 - "http://a.test/x" "Agent/1"'),
        _at("11:00:00", "GET /x", tail='404 - "http://a.test/x"'),
        _at("12:00:60", "GET /x", tail='404 - "http://A.test/x?q=1" "Agent/1"'),
        _at("10:00:00", "GET /x", tail='404 - "-" "Agent/1"'),
        _at("10:00:00", "GET /x", tail='404 - "" "Agent/1"'),
        _at("10:00:00", "GET /x", tail='404 - "http://no-end.test'),
        _at("10:00:00", "GET /x", tail='404 -  "http://two-blanks.test"'),
        _at("10:00:00", "GET /x", tail="404 -"),
        _at("10:00:00", "GET /x", tail='200 5 "http://found.test/"'),
    )
    records = valid_records(lines, ["status_code", "endpoint", "time", "referrer"])
    got = sorted(tuple(r) for r in navigation.broken_link_sources(records).collect())
    assert got == [
        ("http://A.test/x?q=1", "/x", 1, None),
        ("http://a.test/x", "/x", 2, datetime.datetime(2024, 7, 1, 11)),
    ]
