"""Alerts and forecasts of weekly counts, on made-up series and against reference SQL."""

import datetime
import math

import pytest

from linecraft.operators.outlook import outbreak_alerts, seasonal_forecast
from linecraft.plans import weekly_jobs, weekly_sql
from tests.oracle import assert_same

NOW = datetime.date(2020, 1, 5)


def weeks_ago(n):
    return NOW - datetime.timedelta(weeks=n)


def weekly(spark, rows):
    return spark.createDataFrame(rows, "file_name string, week_start date, arg bigint")


def at(df, week=NOW, site="a"):
    return df.where((df.file_name == site) & (df.week_start == week)).collect()[0]


def test_baseline_is_fifteen_weeks_of_the_same_season(spark):
    counts = {52 * y + k: 10 * y + k for y in range(1, 6) for k in (-1, 0, 1)}
    others = {n: 1000 for n in (-1, 1, 50, 54, 102, 262, 311, 312, 313)}
    rows = [("a", weeks_ago(n), c) for n, c in {**counts, **others, 0: 50}.items()]
    rows += [("a", weeks_ago(52) + datetime.timedelta(days=1), 1000), ("b", weeks_ago(52), 1000)]
    row = at(outbreak_alerts(weekly(spark, rows)))
    values = list(counts.values())
    mean = sum(values) / 15
    assert row.baseline_weeks == 15
    assert row.threshold == pytest.approx(mean + 2 * math.sqrt(sum((v - mean) ** 2 for v in values) / 14))
    assert row.is_high is False


@pytest.mark.parametrize("past,arg,weeks,threshold,is_high", [
    ({}, 5, 0, None, None),
    ({52: 3}, 5, 1, None, None),
    ({52: 3, 53: None}, 5, 1, None, None),
    ({52: 0, 104: 0}, 5, 2, 0.0, True),
    ({52: 4, 260: 6}, 8, 2, 5 + 2 * math.sqrt(2), True),
    ({52: 4, 260: 6}, 7, 2, 5 + 2 * math.sqrt(2), False),
    ({52: 4, 260: 6}, None, 2, 5 + 2 * math.sqrt(2), None),
])
def test_missing_weeks_and_null_counts_are_no_baseline(spark, past, arg, weeks, threshold, is_high):
    row = at(outbreak_alerts(weekly(spark, [("a", NOW, arg), *[("a", weeks_ago(n), c) for n, c in past.items()]])))
    assert (row.baseline_weeks, row.is_high) == (weeks, is_high)
    assert row.threshold == (None if threshold is None else pytest.approx(threshold))


@pytest.mark.parametrize("name,sql", [
    ("weekly_outbreak_alerts", weekly_sql.WEEKLY_OUTBREAK_ALERTS_SQL),
    ("weekly_forecast", weekly_sql.WEEKLY_FORECAST_SQL),
])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, name, sql):
    folder = request.getfixturevalue(folder)
    assert_same(getattr(weekly_jobs, name)(spark, folder), sql, folder)


def test_forecast_covers_the_last_and_the_next_year(spark):
    rows = [("a", weeks_ago(n), 100 + n % 52) for n in range(160) if n != 7] + [("new", NOW, None), ("short", weeks_ago(3), 6), ("short", NOW, 8)]
    got = seasonal_forecast(weekly(spark, rows)).collect()
    of = {s: {r.week_start: r for r in got if r.file_name == s} for s in ("a", "new", "short")}
    assert sorted(of["a"]) == sorted(weeks_ago(n) for n in range(-52, 52) if n != 7)
    assert all((r.arg is None) == (w > NOW) for w, r in of["a"].items())
    assert all(math.isfinite(r.forecast) for r in of["a"].values())
    assert len(of["new"]) == 53 and all(r.forecast is None for r in of["new"].values())
    # Nothing is known before the last year of a young site; its later weeks follow what it has.
    assert [of["short"][w].forecast for w in (weeks_ago(3), NOW, weeks_ago(-26))] == [None, None, 7.0]


def test_back_test_does_not_see_its_own_year(spark):
    def forecasts(last_year):
        rows = [(s, weeks_ago(n), last_year if n < 52 else 50 + n % 52) for s in ("a", "b") for n in range(200)]
        return {(r.file_name, r.week_start): r.forecast for r in seasonal_forecast(weekly(spark, rows)).collect() if r.week_start <= NOW}

    assert forecasts(1) == forecasts(10_000)


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_error_is_well_below_that_of_monthly_means(spark, request, folder):
    folder = request.getfixturevalue(folder)
    past = weekly_jobs.weekly_series_upsert(spark, folder).toPandas()
    got = weekly_jobs.weekly_forecast(spark, folder).toPandas().dropna(subset=["arg", "forecast"])
    first = got.groupby("file_name")["week_start"].min()
    past = past[past["week_start"] < past["file_name"].map(first)].dropna(subset=["arg"])
    month = [d.month for d in past["week_start"]]
    monthly, overall = past.groupby(["file_name", month])["arg"].mean().to_dict(), past.groupby("file_name")["arg"].mean()
    naive = [monthly.get((f, w.month), overall[f]) for f, w in zip(got["file_name"], got["week_start"])]
    assert (got["arg"] - got["forecast"]).abs().sum() <= 0.7 * (got["arg"] - naive).abs().sum()
