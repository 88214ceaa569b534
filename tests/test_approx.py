"""Approximate reports stay within their stated error against exact answers."""

import pytest
from pyspark.sql import functions as F

from linecraft.operators import weblog as wops
from linecraft.plans import text_jobs, weblog_jobs, weekly_jobs


def _rel(a, b):
    return abs(a - b) / max(b, 1)


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_distinct_estimates(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    exact = weblog_jobs.unique_host_count(spark, folder).collect()[0][0]
    est = weblog_jobs.approx_unique_hosts(spark, folder).collect()[0][0]
    assert _rel(est, exact) <= 0.05
    exact_days = {r["day"]: r["unique_hosts"] for r in weblog_jobs.daily_unique_hosts(spark, folder).collect()}
    est_days = {r["day"]: r["unique_hosts"] for r in weblog_jobs.approx_daily_unique_hosts(spark, folder).collect()}
    assert exact_days.keys() == est_days.keys()
    assert all(_rel(est_days[d], exact_days[d]) <= 0.05 for d in exact_days)
    vocab = text_jobs.unique_word_count(spark, folder).collect()[0][0]
    assert _rel(text_jobs.approx_vocabulary_size(spark, folder).collect()[0][0], vocab) <= 0.05


def _rank_ok(sorted_values, v, q, n):
    lo = sum(1 for x in sorted_values if x < v) + 1
    hi = sum(1 for x in sorted_values if x <= v)
    return v in sorted_values and lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n


def test_size_quantiles_rank_rule(spark, sf01):
    sizes = sorted(r[0] for r in wops.valid_records(weblog_jobs._lines(spark, sf01), ["size"]).select("size").collect())
    q = weblog_jobs.approx_size_quantiles(spark, sf01).collect()[0]
    n = len(sizes)
    for col, frac in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
        assert _rank_ok(sizes, q[col], frac, n), (col, q[col])


def test_monthly_median_rank_rule(spark, sf01):
    valid = weekly_jobs._valid(spark, sf01).where(F.col("arg").isNotNull())
    values = {}
    for r in valid.select(F.month("week_start").alias("m"), "arg").collect():
        values.setdefault(r["m"], []).append(r["arg"])
    got = {r["month"]: r["median_value"] for r in weekly_jobs.approx_monthly_median(spark, sf01).collect()}
    assert got.keys() == values.keys()
    for m, vs in values.items():
        vs.sort()
        assert _rank_ok(vs, got[m], 0.5, len(vs))


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_heavy_hitters_bounds(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    exact = {r["endpoint"]: r["n"] for r in weblog_jobs.endpoint_hits(spark, folder).collect()}
    total = sum(exact.values())
    c10 = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    got = weblog_jobs.approx_top_endpoints(spark, folder).collect()
    assert len(got) == min(10, len(exact))
    assert [r["n"] for r in got] == sorted((r["n"] for r in got), reverse=True)
    names = {r["endpoint"] for r in got}
    for r in got:
        c = exact[r["endpoint"]]
        assert c <= r["n"] <= c + 0.001 * total
        assert c >= c10 - 0.001 * total
    assert all(e in names for e, c in exact.items() if c > c10 + 0.001 * total)


def test_quantiles_of_nothing_are_null(spark):
    empty = spark.createDataFrame([], "size double")
    assert wops.size_quantiles(empty).collect()[0].asDict() == {"p50": None, "p90": None, "p99": None}
    one = spark.createDataFrame([(None,), (7.0,)], "size double")
    assert wops.size_quantiles(one).collect()[0].asDict() == {"p50": 7.0, "p90": 7.0, "p99": 7.0}


def test_distinct_estimate_of_nothing_is_zero(spark):
    empty = spark.createDataFrame([], "host string")
    assert wops.approx_unique_host_count(empty).collect()[0][0] == 0.0
    nulls = spark.createDataFrame([(None,), ("a",), ("a",)], "host string")
    assert wops.approx_unique_host_count(nulls).collect()[0][0] == 1.0
