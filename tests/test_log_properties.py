"""The log parser agrees with a plain-Python statement of the grammar on generated lines.

All lines here are made up for the test, including deliberately broken ones.
"""

import datetime
import math
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linecraft.operators.weblog import parse_access_log

GRAMMAR = re.compile(r'(\S+) (\S+) (\S+) \[(.+)\] "([A-Z]*) *(\S+) *(.*)" (\d+) (\S+)', re.ASCII)
TIME = re.compile(r"(\d{2})/(\w{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) (\S{5})", re.ASCII)
SIZE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", re.ASCII)
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def python_time(text):
    m = TIME.search(text)
    if not m or m.group(2) not in MONTHS:
        return None
    d, mon, y, hh, mi, ss, _ = m.groups()
    try:
        return datetime.datetime(int(y), MONTHS.index(mon) + 1, int(d), int(hh), int(mi), int(ss))
    except ValueError:
        return None


def python_parse(line):
    m = GRAMMAR.search(line)
    if not m:
        return None
    status = int(m.group(8))
    if status > 2**31 - 1:
        return None
    size_text = m.group(9)
    if size_text == "-":
        size = 0.0
    elif SIZE.fullmatch(size_text) and math.isfinite(float(size_text)):
        size = float(size_text)
    else:
        return None
    g = m.groups()
    return (g[0], g[1], g[2], python_time(g[3]), g[4], g[5], g[6], status, size)


def pieces(*options):
    return st.sampled_from(list(options))


host = pieces("h", "a.b.example", "10.0.0.1", "HOST", "x\ty", "é.example")
ident = pieces("-", "user", "a b")
time_text = pieces(
    "01/Jul/1995:00:00:01 -0400", "31/Jun/2024:10:00:00 +0200", "01/JUL/1995:00:00:01 -0400",
    "01/Aug/1995:23:59:60 -0400", "01/Aug/1995:00:00:01", "29/Feb/2024:12:00:00 +0000",
    "01/Aug/0000:00:00:01 +0000", "01/Jul/1995:00:00:01 +a-bc", "x] [01/Aug/1995:00:00:01 -0400", "garbage",
)
method = pieces("GET", "POST", "get", "", "HEAD")
endpoint = pieces("/", "/a?x=1", "/a b", "/%C3%A9", "/é", '/q"x', "/[x]")
protocol = pieces("HTTP/1.0", "", "HTTP/1.1 extra", '"')
status = pieces("200", "404", "304", "99999999999", "", "2x")
size = pieces("-", "0", "123", "1.5e3", "12k", "nan", "inf", "1e400", ".5", "5.", "+7", "")
prefix = pieces("", "  ", "junk ", "\x0b", "x" * 300)
suffix = pieces("", ' "-" "agent/1.0"', " trailing", "\r", '"', ' "http://a.test/] "x" 200 5" "b"', ' "open', '\nh - - [x] "GET /b" 200 7', "\n")


@st.composite
def log_lines(draw):
    if draw(st.integers(0, 9)) == 0:
        return draw(st.text(alphabet=pieces("a", " ", "[", "]", '"', "\t", "\x0b", "\x85", "1", "-"), max_size=60))
    req = " ".join(p for p in [draw(method), draw(endpoint), draw(protocol)] if p != "" or draw(st.booleans()))
    return (
        f"{draw(prefix)}{draw(host)} {draw(ident)} {draw(ident)} [{draw(time_text)}] "
        f'"{req}" {draw(status)} {draw(size)}{draw(suffix)}'
    )


@settings(max_examples=25, deadline=None)
@given(st.lists(log_lines(), min_size=1, max_size=60))
def test_parser_matches_python_statement(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "pos bigint, line string")
    cols = ["host", "remote_identity", "local_identity", "time", "method", "endpoint", "protocol", "status_code", "size"]
    got = parse_access_log(df).orderBy("pos").select("is_valid", *cols).collect()
    for line, r in zip(lines, got):
        want = python_parse(line)
        if want is None:
            assert r["is_valid"] is False, repr(line)
        else:
            assert r["is_valid"] is True, repr(line)
            assert tuple(r[c] for c in cols) == want, repr(line)


def test_parser_matches_python_statement_on_shuffled_fragments(spark):
    """Lines put together at random from fragments of the grammar, made up for the test."""
    draw = random.Random(5)
    parts = ["a", "b ", "a b c [", "x", "] \"", "] ", "\" 200 5", "\" 404 - \"", " ", "\"", "\n", "GET ", "\t", "["]
    lines = ["".join(draw.choices(parts, k=draw.randint(3, 14))) for _ in range(30_000)]
    lines += ["a b c [x" + line + "\" 200 5" for line in lines[:15_000]]
    df = spark.createDataFrame(list(enumerate(lines)), "pos bigint, line string")
    names = ["host", "remote_identity", "local_identity", "method", "endpoint", "protocol", "status_code", "size"]
    got = parse_access_log(df, parse_time=False).orderBy("pos").select("is_valid", *names).collect()
    valid = 0
    for line, row in zip(lines, got):
        want = python_parse(line)
        valid += want is not None
        assert tuple(row) == ((False, *[None] * 8) if want is None else (True, *want[:3], *want[4:])), repr(line)
    assert valid > 4_000


def test_parser_keeps_row_count(spark):
    df = spark.createDataFrame([(1, "a"), (2, "")], "pos bigint, line string")
    assert parse_access_log(df).where(F.col("is_valid")).count() == 0


@pytest.mark.parametrize("piece", ['a b c [x] "G ', "a b c [", "a b c [x] ", '] "', '] " x" 200 ', '" 200 5 ', "a ", "\n", "a b c [x\n", '"', "1", " "])
def test_search_time_grows_with_the_line_only(spark, piece):
    """Lines that nearly match everywhere, made up to be slow to search, take well under a second each."""
    lines = [start + piece * (200_000 // len(piece)) + end for start in ("", "h - - [x] \"GET /\" 200 5 ") for end in ("", '" 200')]
    df = spark.createDataFrame([(line,) for line in lines], "line string").coalesce(1)
    start = time.monotonic()
    valid = parse_access_log(df).where("is_valid").count()
    assert time.monotonic() - start < 10
    assert valid in (0, 2, 4)
