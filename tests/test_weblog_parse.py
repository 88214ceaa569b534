"""Parser behaviour on hand-written log lines (inputs made up for the test)."""

import datetime

import pytest
from pyspark.sql import functions as F

from linecraft.functions.weblog import parse_log_time
from linecraft.operators.weblog import parse_access_log, valid_log_records

PREFIX = "h - - [01/Jul/1995:00:00:01 -0400] "

# (request part of the line, expected [method, endpoint, protocol, status, size] or None if rejected)
CASES = [
    ('"GET /a?x=1 HTTP/1.0" 200 100', ["GET", "/a?x=1", "HTTP/1.0", 200, 100.0]),
    ('"GET /a HTTP/1.0" 404 -', ["GET", "/a", "HTTP/1.0", 404, 0.0]),
    ('"GET /a" 200 5', ["GET", "/a", "", 200, 5.0]),
    ('"GET /a b HTTP/1.0" 200 5', ["GET", "/a", "b HTTP/1.0", 200, 5.0]),
    ('"get /a HTTP/1.0" 200 5', ["", "get", "/a HTTP/1.0", 200, 5.0]),
    ('"GET" 400 5', ["GE", "T", "", 400, 5.0]),
    ('"GET /a HTTP/1.0" 200 5 "-" "agent"', ["GET", "/a", "HTTP/1.0", 200, 5.0]),
    ('"" 400 5', None),
    ('"GET /a HTTP/1.0" 200', None),
    ('"GET /a HTTP/1.0" 200 12d', None),
    ('"GET /a HTTP/1.0" 200 12k', None),
    ('"GET /a HTTP/1.0" 200 nan', None),
    ('"GET /a HTTP/1.0" 200 inf', None),
    ('"GET /a HTTP/1.0" 99999999999 5', None),
    ('"GET /a HTTP/1.0" 200 1.5e3', ["GET", "/a", "HTTP/1.0", 200, 1500.0]),
]


def test_request_grammar(spark):
    rows = [(i, PREFIX + text) for i, (text, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "pos bigint, line string")
    got = {
        r["pos"]: r
        for r in parse_access_log(df).collect()
    }
    for i, (_, want) in enumerate(CASES):
        r = got[i]
        if want is None:
            assert r["is_valid"] is False, CASES[i]
            assert r["host"] is None and r["status_code"] is None and r["time"] is None
        else:
            assert r["is_valid"] is True, CASES[i]
            assert [r["method"], r["endpoint"], r["protocol"], r["status_code"], r["size"]] == want, CASES[i]
            assert r["host"] == "h" and r["remote_identity"] == "-" and r["local_identity"] == "-"
            assert r["time"] == datetime.datetime(1995, 7, 1, 0, 0, 1)


def test_junk_and_leading_text(spark):
    long_junk = "x" * 5000
    rows = [
        (1, ""),
        (2, long_junk),
        (3, "  " + PREFIX + '"GET / HTTP/1.0" 200 5'),
        (4, "noise " + PREFIX + '"GET / HTTP/1.0" 200 5'),
        (5, "h - - 01/Jul/1995:00:00:01 -0400 \"GET / HTTP/1.0\" 200 5"),
    ]
    df = spark.createDataFrame(rows, "pos bigint, line string")
    got = {r["pos"]: r for r in parse_access_log(df).collect()}
    assert not got[1]["is_valid"] and not got[2]["is_valid"] and not got[5]["is_valid"]
    assert got[3]["is_valid"] and got[3]["host"] == "h"
    # text before the first place the grammar matches is ignored
    assert got[4]["is_valid"] and got[4]["host"] == "h" and got[4]["remote_identity"] == "-"


TIMES = [
    ("01/Aug/1995:00:00:01 -0400", datetime.datetime(1995, 8, 1, 0, 0, 1)),
    ("02/Apr/1995:02:30:00 +0000", datetime.datetime(1995, 4, 2, 2, 30, 0)),
    ("01/Aug/1995:00:00:01", None),
    ("01/AUG/1995:00:00:01 -0400", None),
    ("31/Feb/1995:00:00:01 -0400", None),
    ("31/Jun/2024:10:00:00 +0200", None),
    ("01/Aug/1995:23:59:60 -0400", None),
    ("garbage", None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_log_time_is_wall_clock(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string")
        got = [r[0] for r in df.select(parse_log_time(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [w for _, w in TIMES]


def test_unreadable_time_keeps_record_valid(spark):
    df = spark.createDataFrame([(1, 'h - - [01/JUL/1995:00:00:01 -0400] "GET / HTTP/1.0" 200 5')], "pos bigint, line string")
    r = parse_access_log(df).collect()[0]
    assert r["is_valid"] and r["time"] is None and r["endpoint"] == "/"


def test_valid_and_rejected_partition_the_input(spark, odd):
    from linecraft.sources import read_table

    lines = read_table(spark, odd, "access_log")
    parsed = parse_access_log(lines)
    valid = valid_log_records(parsed).count()
    rejected = valid_log_records(parsed, valid=False).count()
    assert valid + rejected == lines.count()
    assert rejected > 0
    assert valid_log_records(parsed, valid=False).columns == ["file_name", "pos", "line"]
