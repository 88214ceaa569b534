"""Log reports on a small parsed log (values worked out by hand) and against reference SQL."""

import datetime

import pytest
from pyspark.sql import functions as F

from linecraft.operators import weblog as ops
from linecraft.plans import weblog_jobs, weblog_sql
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def small_log(spark):
    t = datetime.datetime
    rows = [
        ("a", t(1995, 7, 1, 10), "/x", 200, 100.0),
        ("a", t(1995, 7, 1, 11), "/y", 404, 0.0),
        ("b", t(1995, 8, 1, 10), "/y", 404, 0.0),
        ("b", t(1995, 7, 2, 10), "/x", 304, 0.0),
        ("c", None, "/z", 404, 50.0),
    ]
    return spark.createDataFrame(rows, "host string, time timestamp_ntz, endpoint string, status_code int, size double")


def test_size_and_status(small_log):
    assert ops.content_size_stats(small_log).collect()[0].asDict() == {"min_size": 0.0, "max_size": 100.0, "avg_size": 30.0}
    dist = {r["status_code"]: (r["n"], round(r["fraction"], 6)) for r in ops.status_distribution(small_log).collect()}
    assert dist == {200: (1, 0.2), 304: (1, 0.2), 404: (3, 0.6)}


def test_hosts(small_log):
    assert [r[0] for r in ops.frequent_hosts(small_log, more_than=1).collect()] == ["a", "b"]
    assert ops.frequent_hosts(small_log, more_than=2).count() == 0
    assert ops.unique_host_count(small_log).collect()[0][0] == 3
    assert [tuple(r) for r in ops.top_not_found_hosts(small_log).collect()] == [("a", 1), ("b", 1), ("c", 1)]


def test_endpoints(small_log):
    assert sorted(tuple(r) for r in ops.endpoint_hits(small_log).collect()) == [("/x", 2), ("/y", 2), ("/z", 1)]
    assert [tuple(r) for r in ops.top_endpoints(small_log).collect()] == [("/x", 2), ("/y", 2), ("/z", 1)]
    assert [tuple(r) for r in ops.top_error_endpoints(small_log).collect()] == [("/y", 2), ("/x", 1), ("/z", 1)]
    assert [r[0] for r in ops.not_found_endpoints(small_log).collect()] == ["/y", "/z"]
    assert [tuple(r) for r in ops.top_not_found_endpoints(small_log).collect()] == [("/y", 2), ("/z", 1)]


def test_daily_reports_merge_months_and_skip_null_times(small_log):
    assert [tuple(r) for r in ops.daily_unique_hosts(small_log).collect()] == [(1, 2), (2, 1)]
    assert [tuple(r) for r in ops.daily_requests(small_log).collect()] == [(1, 3), (2, 1)]
    assert [tuple(r) for r in ops.daily_requests_per_host(small_log).collect()] == [(1, 1), (2, 1)]
    assert [tuple(r) for r in ops.daily_not_found(small_log).collect()] == [(1, 2)]
    assert ops.not_found_records(small_log).count() == 3
    rates = [(r["day"], r["requests"], r["client_errors"], r["server_errors"]) for r in ops.daily_error_rate(small_log).collect()]
    assert rates == [(1, 3, 2, 0), (2, 1, 0, 0)]


EXACT = [
    ("access_log_parse", weblog_sql.ACCESS_LOG_PARSE_SQL, False),
    ("not_found_daily_report", weblog_sql.NOT_FOUND_DAILY_SQL, True),
    ("not_found_records", weblog_sql.NOT_FOUND_RECORDS_SQL, False),
    ("not_found_endpoints", weblog_sql.NOT_FOUND_ENDPOINTS_SQL, True),
    ("top_not_found_endpoints", weblog_sql.TOP_NOT_FOUND_ENDPOINTS_SQL, True),
    ("top_not_found_hosts", weblog_sql.TOP_NOT_FOUND_HOSTS_SQL, True),
    ("content_size_stats", weblog_sql.CONTENT_SIZE_STATS_SQL, False),
    ("status_distribution", weblog_sql.STATUS_DISTRIBUTION_SQL, False),
    ("frequent_hosts", weblog_sql.FREQUENT_HOSTS_SQL, True),
    ("endpoint_hits", weblog_sql.ENDPOINT_HITS_SQL, False),
    ("top_endpoints", weblog_sql.TOP_ENDPOINTS_SQL, True),
    ("top_error_endpoints", weblog_sql.TOP_ERROR_ENDPOINTS_SQL, True),
    ("top_hosts", weblog_sql.TOP_HOSTS_SQL, True),
    ("unique_host_count", weblog_sql.UNIQUE_HOST_COUNT_SQL, False),
    ("daily_unique_hosts", weblog_sql.DAILY_UNIQUE_HOSTS_SQL, True),
    ("daily_requests", weblog_sql.DAILY_REQUESTS_SQL, True),
    ("daily_requests_per_host", weblog_sql.DAILY_REQUESTS_PER_HOST_SQL, True),
    ("daily_status_counts", weblog_sql.DAILY_STATUS_COUNTS_SQL, True),
    ("daily_size_stats", weblog_sql.DAILY_SIZE_STATS_SQL, True),
    ("daily_error_rate", weblog_sql.DAILY_ERROR_RATE_SQL, True),
    ("host_sessions", weblog_sql.HOST_SESSIONS_SQL, False),
    ("daily_top_endpoints", weblog_sql.DAILY_TOP_ENDPOINTS_SQL, False),
    ("endpoint_status_counts", weblog_sql.ENDPOINT_STATUS_COUNTS_SQL, False),
    ("endpoint_not_found_rate", weblog_sql.ENDPOINT_NOT_FOUND_RATE_SQL, False),
    ("host_request_counts", weblog_sql.HOST_REQUEST_COUNTS_SQL, False),
    ("host_daily_requests", weblog_sql.HOST_DAILY_REQUESTS_SQL, False),
    ("hourly_requests", weblog_sql.HOURLY_REQUESTS_SQL, True),
    ("log_file_quality", weblog_sql.LOG_FILE_QUALITY_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", EXACT, ids=[e[0] for e in EXACT])
def test_matches_reference_sql_on_odd_tables(spark, odd, name, sql, ordered):
    assert_same(getattr(weblog_jobs, name)(spark, odd), sql, odd, ordered=ordered)


@pytest.mark.parametrize("name", ["not_found_daily_report", "top_endpoints", "log_file_quality", "daily_top_endpoints"])
def test_matches_reference_sql_on_small_tables(spark, sf001, name):
    sql = dict((n, (s, o)) for n, s, o in EXACT)[name]
    assert_same(getattr(weblog_jobs, name)(spark, sf001), sql[0], sf001, ordered=sql[1])


def test_ingest_writes_typed_table_and_quarantine(spark, sf001, workdir):
    counts = weblog_jobs.ingest_access_log(spark, sf001, f"{workdir}/records", f"{workdir}/rejected").collect()[0]
    records = spark.read.parquet(f"{workdir}/records")
    rejected = spark.read.parquet(f"{workdir}/rejected")
    assert records.count() == counts["valid"] and rejected.count() == counts["rejected"]
    assert "line" not in records.columns and rejected.columns == ["file_name", "pos", "line"]
    parsed = weblog_jobs.access_log_parse(spark, sf001)
    assert counts["valid"] + counts["rejected"] == parsed.count()
    with pytest.raises(Exception):
        weblog_jobs.ingest_access_log(spark, sf001, f"{workdir}/records", f"{workdir}/other")


def test_reports_start_from_the_written_records(spark, odd, workdir):
    counts = weblog_jobs.access_log_parse(spark, odd, output=f"{workdir}/log").first()
    records = spark.read.parquet(f"{workdir}/log/records")
    assert counts["valid"] == records.count() and counts["rejected"] > 0
    for name in ["top_endpoints", "daily_requests", "status_distribution", "host_sessions"]:
        from_lines = getattr(weblog_jobs, name)(spark, odd).collect()
        assert sorted(map(str, getattr(ops, name)(records).collect())) == sorted(map(str, from_lines)), name


def test_hours_ignore_the_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [("h", datetime.datetime(2024, 3, 10, 2, 30), 200), ("h", datetime.datetime(2024, 3, 10, 2, 59), 404)]
        df = spark.createDataFrame(rows, "host string, time timestamp_ntz, status_code int")
        got = [tuple(r) for r in ops.hourly_requests(df).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [(datetime.datetime(2024, 3, 10, 2, 0), 2, 1)]


def _python_sessions(rows, gap):
    out = {}
    for host in sorted({h for h, _ in rows}):
        times = sorted(t for h, t in rows if h == host)
        sessions = []
        for t in times:
            if not sessions or (t - sessions[-1][1]).total_seconds() > gap:
                sessions.append([t, t, 0])
            sessions[-1][1] = t
            sessions[-1][2] += 1
        for i, (a, b, n) in enumerate(sessions):
            out[(host, i + 1)] = (a, b, n)
    return out


def test_sessions_cross_midnight_and_split_busy_hosts(spark):
    import random

    rng = random.Random(3)
    start = datetime.datetime(2024, 6, 30, 22, 0)
    rows = []
    # a busy host with requests every few minutes across midnight, then a long pause
    t = start
    for _ in range(400):
        t += datetime.timedelta(seconds=rng.choice([0, 30, 300, 1799, 1800, 1801, 4000]))
        rows.append(("busy", t))
    for host in ["a", "b", "c"]:
        for _ in range(30):
            rows.append((host, start + datetime.timedelta(seconds=rng.randrange(0, 3 * 86400))))
    df = spark.createDataFrame(rows, "host string, time timestamp_ntz").withColumn("status_code", F.lit(200))
    got = {(r["host"], r["session_no"]): (r["session_start"], r["session_end"], r["requests"]) for r in ops.host_sessions(df).collect()}
    assert got == _python_sessions(rows, 1800)
