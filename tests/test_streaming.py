"""Streaming jobs survive restarts and re-delivered rows, and end equal to the batch jobs."""

import os

import pyarrow.parquet as pq
import pytest

from linecraft.plans import text_jobs, weblog_jobs, weekly_jobs
from linecraft.streaming import text_streams, weblog_streams, weekly_streams
from linecraft.streaming.runner import run_until_caught_up
from tests.oracle import spark_rows


def _land(folder: str, table: str, source_folder: str, parts: int, start: int, stop: int, redeliver: bool):
    """Copy slices of a table into ``folder`` as separate files, optionally re-sending a slice."""
    data = pq.read_table(os.path.join(source_folder, f"{table}.parquet"))
    n = data.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    for i in range(start, stop):
        pq.write_table(data.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(folder, f"{table}-{i:03d}.parquet"))
    if redeliver:
        pq.write_table(data.slice(0, max(1, n // 10)), os.path.join(folder, f"{table}-{stop:03d}-again.parquet"))


def _same(a, b):
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def _run_twice(spark, workdir, source, table, start, view):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    changes, ckpt = f"{workdir}/changes", f"{workdir}/checkpoint"
    _land(landing, table, source, 4, 0, 2, redeliver=False)
    run_until_caught_up(start(spark, landing, changes, ckpt, max_files_per_trigger=1))
    _land(landing, table, source, 4, 2, 4, redeliver=True)
    run_until_caught_up(start(spark, landing, changes, ckpt, max_files_per_trigger=1))
    # a restart with nothing new changes nothing
    run_until_caught_up(start(spark, landing, changes, ckpt))
    return view(spark, changes)


def test_daily_not_found_resumes(spark, odd, workdir):
    got = _run_twice(spark, workdir, odd, "access_log", weblog_streams.start_daily_not_found, weblog_streams.daily_not_found_view)
    _same(got, weblog_jobs.not_found_daily_report(spark, odd))


def test_status_distribution_resumes(spark, odd, workdir):
    got = _run_twice(spark, workdir, odd, "access_log", weblog_streams.start_status_counts, weblog_streams.status_distribution_view)
    _same(got, weblog_jobs.status_distribution(spark, odd))


def test_daily_unique_hosts_resumes(spark, odd, workdir):
    got = _run_twice(
        spark, workdir, odd, "access_log", weblog_streams.start_daily_host_requests, weblog_streams.daily_unique_hosts_view
    )
    hosts = weblog_jobs.daily_unique_hosts(spark, odd)
    requests = weblog_jobs.daily_requests(spark, odd)
    _same(got, hosts.join(requests, "day").select("day", "unique_hosts", "requests"))


def test_word_counts_resume(spark, odd, workdir):
    got = _run_twice(spark, workdir, odd, "book_lines", text_streams.start_word_counts, text_streams.word_counts_view)
    _same(got, text_jobs.word_counts(spark, odd))


def test_monthly_average_resumes(spark, odd, workdir):
    got = _run_twice(spark, workdir, odd, "weekly_lines", weekly_streams.start_monthly_average, weekly_streams.monthly_average_view)
    assert spark_rows(got) == spark_rows(weekly_jobs.monthly_average_report(spark, odd))


def test_access_log_ingest_resumes(spark, odd, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    target, quarantine, ckpt = f"{workdir}/records", f"{workdir}/quarantine", f"{workdir}/checkpoint"
    _land(landing, "access_log", odd, 3, 0, 1, redeliver=False)
    run_until_caught_up(weblog_streams.start_access_log_ingest(spark, landing, target, quarantine, ckpt))
    _land(landing, "access_log", odd, 3, 1, 3, redeliver=True)
    run_until_caught_up(weblog_streams.start_access_log_ingest(spark, landing, target, quarantine, ckpt, 1))
    parsed = weblog_jobs.access_log_parse(spark, odd)
    want_valid = parsed.where("is_valid").select(*weblog_streams.RECORD_TABLE_COLUMNS)
    _same(weblog_streams.ingested_records(spark, target), want_valid)
    _same(weblog_streams.quarantined_lines(spark, quarantine), parsed.where("NOT is_valid").select("file_name", "pos", "line"))


def test_weekly_ingest_resumes(spark, odd, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    target, quarantine, ckpt = f"{workdir}/weeks", f"{workdir}/quarantine", f"{workdir}/checkpoint"
    _land(landing, "weekly_lines", odd, 2, 0, 1, redeliver=False)
    run_until_caught_up(weekly_streams.start_weekly_ingest(spark, landing, target, quarantine, ckpt))
    _land(landing, "weekly_lines", odd, 2, 1, 2, redeliver=True)
    run_until_caught_up(weekly_streams.start_weekly_ingest(spark, landing, target, quarantine, ckpt))
    parsed = weekly_jobs.weekly_series_parse(spark, odd)
    _same(weekly_streams.ingested_weeks(spark, target), parsed.where("is_valid").select(*weekly_streams.WEEKLY_TABLE_COLUMNS))
    _same(weekly_streams.quarantined_weekly_lines(spark, quarantine), parsed.where("NOT is_valid").select("file_name", "pos", "line"))


@pytest.mark.parametrize(
    "stream,batch",
    [
        (weblog_streams.stream_endpoint_hits, weblog_jobs.endpoint_hits),
        (weblog_streams.stream_access_log_ingest, None),
    ],
)
def test_one_shot_runs_over_a_folder(spark, sf001, stream, batch):
    got = stream(spark, sf001)
    if batch is not None:
        _same(got, batch(spark, sf001))
    else:
        assert got.count() == weblog_jobs.access_log_parse(spark, sf001).where("is_valid").count()


def test_compacted_view_equals_full_view(spark, odd, workdir):
    from linecraft.streaming.changelog import compact_changes

    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    changes, ckpt, snaps = f"{workdir}/changes", f"{workdir}/checkpoint", f"{workdir}/snapshots"
    keys, schema = weblog_streams.ENDPOINT_HIT_CHANGES
    _land(landing, "access_log", odd, 4, 0, 2, redeliver=False)
    run_until_caught_up(weblog_streams.start_endpoint_hits(spark, landing, changes, ckpt, max_files_per_trigger=1))
    first = compact_changes(spark, changes, keys, schema, snaps)
    assert first is not None
    assert compact_changes(spark, changes, keys, schema, snaps) == first
    _land(landing, "access_log", odd, 4, 2, 4, redeliver=True)
    run_until_caught_up(weblog_streams.start_endpoint_hits(spark, landing, changes, ckpt, max_files_per_trigger=1))
    want = weblog_jobs.endpoint_hits(spark, odd)
    _same(weblog_streams.endpoint_hits_view(spark, changes, snaps), want)
    assert compact_changes(spark, changes, keys, schema, snaps) > first
    _same(weblog_streams.endpoint_hits_view(spark, changes, snaps), want)
    _same(weblog_streams.endpoint_hits_view(spark, changes), want)
