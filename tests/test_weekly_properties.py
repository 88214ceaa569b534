"""The weekly parser agrees with a plain-Python statement of the grammar on generated lines.

The lines are made up for the test, including broken ones.
"""

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from linecraft.operators.weekly import parse_weekly_series

WEEKLY = re.compile(r"^(\d{4})-(\d{2})-(\d{2}),(\d*),(\d*),(\d*),(\d*),(\d*),(\d*)", re.ASCII)


def python_parse(line):
    m = WEEKLY.match(line)
    if not m:
        return None
    y, mo, d = (int(x) for x in m.groups()[:3])
    try:
        day = datetime.date(y, mo, d)
    except ValueError:
        return None
    values = []
    for text in m.groups()[3:]:
        if text == "":
            values.append(None)
        else:
            v = int(text)
            if v > 2**63 - 1:
                return None
            values.append(v)
    return (day, *values)


date = st.sampled_from(["2005-01-02", "2010-02-30", "0000-01-01", "2024-12-31", "10/04/2005", "2005-1-02", "Date"])
field = st.sampled_from(["", "0", "7", "12", "-3", "6.5", " 4", "99999999999999999999", "9223372036854775807", "x"])
tail = st.sampled_from(["", "\r", ",provisional", " ", ",,"])


@st.composite
def weekly_lines(draw):
    n = draw(st.integers(3, 8))
    return draw(date) + "".join("," + draw(field) for _ in range(n)) + draw(tail)


@settings(max_examples=15, deadline=None)
@given(st.lists(weekly_lines(), min_size=1, max_size=60))
def test_weekly_parser_matches_python_statement(spark, lines):
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, pos bigint, line string")
    cols = ["week_start", "arg", "bsas", "caba", "mdza", "stafe", "cba"]
    got = parse_weekly_series(df).orderBy("pos").select("is_valid", *cols).collect()
    for line, r in zip(lines, got):
        want = python_parse(line)
        if want is None:
            assert r["is_valid"] is False, repr(line)
        else:
            assert r["is_valid"] is True, repr(line)
            assert tuple(r[c] for c in cols) == want, repr(line)
