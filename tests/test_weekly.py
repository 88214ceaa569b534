"""Weekly parser and monthly means on hand-written lines, merges, and reference SQL."""

import datetime
import pathlib

import pytest
from pyspark.sql import functions as F

from linecraft.operators import weekly as ops
from linecraft.plans import weekly_jobs, weekly_sql
from tests.oracle import assert_same

D = datetime.date
LINES = [
    ("Date,arg,bsas,caba,mdza,stafe,cba", None),
    ("2005-01-02,10,1,2,3,4,5", [D(2005, 1, 2), 10, 1, 2, 3, 4, 5]),
    ("2006-01-29,21,,,,,", [D(2006, 1, 29), 21, None, None, None, None, None]),
    ("2005-01-09,,1,2,3,4,5", [D(2005, 1, 9), None, 1, 2, 3, 4, 5]),
    ("2005-03-06,,1,2,3,4,5", [D(2005, 3, 6), None, 1, 2, 3, 4, 5]),
    ("2005-08-07,40,1,2,3,4,6.5,extra", [D(2005, 8, 7), 40, 1, 2, 3, 4, 6]),
    ("2005-12-04,0,1,2,3,4,5\r", [D(2005, 12, 4), 0, 1, 2, 3, 4, 5]),
    ("2005-02-30,7,1,2,3,4,5", None),
    ("2005-04-03,-7,1,2,3,4,5", None),
    ("2005-04-10,7,1,2", None),
    ("2005-04-17, 7,1,2,3,4,5", None),
    ("2005-04-24,7.0,1,2,3,4,5", None),
    ("2005-05-01,99999999999999999999,1,2,3,4,5", None),
    ("10/04/2005,7,1,2,3,4,5", None),
    ("# exported", None),
    ("", None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([("f", i + 1, line) for i, (line, _) in enumerate(LINES)], "file_name string, pos bigint, line string")
    return ops.parse_weekly_series(df)


def test_parse(parsed):
    got = {r["pos"]: r for r in parsed.collect()}
    for i, (line, want) in enumerate(LINES):
        r = got[i + 1]
        if want is None:
            assert r["is_valid"] is False, line
            assert r["week_start"] is None and r["arg"] is None
        else:
            assert r["is_valid"] is True, line
            assert [r["week_start"], r["arg"], r["bsas"], r["caba"], r["mdza"], r["stafe"], r["cba"]] == want, line


def test_monthly_means(parsed):
    valid = ops.valid_weekly_records(parsed)
    monthly = {r["month"]: r["avg_value"] for r in ops.monthly_average(valid).collect()}
    assert monthly == {1: 15.5, 8: 40.0, 12: 0.0}
    ranked = [r["month_name"] for r in ops.ranked_months(ops.monthly_average(valid)).collect()]
    assert ranked == ["Aug", "Jan", "Dec"]
    cba = {r["month"]: (r["weeks"], r["avg_value"]) for r in ops.monthly_average(valid, "cba").collect()}
    assert cba == {1: (2, 5.0), 3: (1, 5.0), 8: (1, 6.0), 12: (1, 5.0)}


EXACT = [
    ("weekly_series_parse", weekly_sql.WEEKLY_SERIES_PARSE_SQL, False),
    ("monthly_average_report", weekly_sql.MONTHLY_AVERAGE_REPORT_SQL, True),
    ("monthly_average_per_file", weekly_sql.MONTHLY_AVERAGE_PER_FILE_SQL, False),
    ("monthly_average_by_series", weekly_sql.MONTHLY_AVERAGE_BY_SERIES_SQL, False),
    ("ranked_months_by_series", weekly_sql.RANKED_MONTHS_BY_SERIES_SQL, False),
    ("yearly_monthly_average", weekly_sql.YEARLY_MONTHLY_AVERAGE_SQL, True),
    ("weekly_file_quality", weekly_sql.WEEKLY_FILE_QUALITY_SQL, False),
    ("weekly_series_upsert", weekly_sql.WEEKLY_SERIES_UPSERT_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder_name, name, sql, ordered):
    folder = request.getfixturevalue(folder_name)
    assert_same(getattr(weekly_jobs, name)(spark, folder), sql, folder, ordered=ordered)


def test_merge_is_idempotent_and_order_free(spark, sf01, workdir):
    valid = weekly_jobs._valid(spark, sf01)
    want = sorted(tuple(r) for r in weekly_jobs.weekly_series_upsert(spark, sf01).collect())

    once = f"{workdir}/once"
    weekly_jobs.weekly_series_upsert(spark, sf01, once)
    again = weekly_jobs.weekly_series_upsert(spark, sf01, once)
    assert sorted(tuple(r) for r in again.collect()) == want

    batched = f"{workdir}/batched"
    late, early = valid.where(F.col("pos") % 3 == 0), valid.where(F.col("pos") % 3 != 0)
    weekly_jobs.merge_weekly_records(spark, late, batched)
    merged = weekly_jobs.merge_weekly_records(spark, early, batched)
    assert sorted(tuple(r) for r in merged.collect()) == want


def test_a_small_batch_rewrites_few_buckets(spark, workdir):
    table = f"{workdir}/table"
    counts = "1 arg, 1 bsas, 1 caba, 1 mdza, 1 stafe, 1 cba"
    files = spark.range(40).selectExpr("concat('f', id) file_name", "DATE '2020-01-05' week_start", "1L pos", *counts.split(", "))
    weekly_jobs.merge_weekly_records(spark, files, table, buckets=200)
    parts = {p: p.stat().st_mtime_ns for p in pathlib.Path(table).glob("buckets=*/bucket=*/*.parquet")}
    revised = files.where("file_name = 'f7'").withColumns({"pos": F.lit(2), "arg": F.lit(9)})
    merged = weekly_jobs.merge_weekly_records(spark, revised, table)
    left = {p: p.stat().st_mtime_ns for p in pathlib.Path(table).glob("buckets=*/bucket=*/*.parquet")}
    assert len(set(parts.items()) - set(left.items())) == 1 and len(parts) > 30
    assert sorted((r.file_name, r.arg) for r in merged.collect()) == sorted((f"f{i}", 9 if i == 7 else 1) for i in range(40))


def test_ingest_splits_valid_and_rejected(spark, sf001, workdir):
    counts = weekly_jobs.weekly_series_parse(spark, sf001, output=f"{workdir}/weekly").first()
    parsed = weekly_jobs.weekly_series_parse(spark, sf001)
    assert counts["valid"] == spark.read.parquet(f"{workdir}/weekly/records").count() == parsed.where("is_valid").count()
    assert counts["rejected"] == spark.read.parquet(f"{workdir}/weekly/rejected").count() == parsed.where("NOT is_valid").count()
