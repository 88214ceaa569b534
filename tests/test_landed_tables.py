"""Tables stored as folders of part files, existing outputs, and lines that are hard to search."""

import time

import pytest
from pyspark.errors import AnalysisException

from linecraft.functions.text import strip_whitespace
from linecraft.operators import weblog as ops
from linecraft.plans import text_jobs, weblog_jobs, weekly_jobs
from linecraft.sources import read_if_exists
from linecraft.streaming import text_streams, weblog_streams, weekly_streams


@pytest.mark.parametrize(
    ("table", "stream", "batch"),
    [
        ("access_log", weblog_streams.stream_daily_not_found, weblog_jobs.not_found_daily_report),
        ("book_lines", text_streams.stream_word_counts, text_jobs.word_counts),
        ("weekly_lines", weekly_streams.stream_monthly_average, weekly_jobs.monthly_average_report),
    ],
)
def test_streams_read_part_files(spark, sf001, workdir, table, stream, batch):
    spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{workdir}/{table}.parquet")
    spark.range(3).write.parquet(f"{workdir}/{table}_old.parquet")
    found = sorted(map(str, stream(spark, workdir).collect()))
    assert found and found == sorted(map(str, batch(spark, workdir).collect()))


def test_existing_quarantine_leaves_no_target(spark, sf001, workdir):
    spark.range(1).write.parquet(f"{workdir}/bad")
    for ingest in (weblog_jobs.ingest_access_log, weekly_jobs.ingest_weekly_series):
        with pytest.raises(FileExistsError):
            ingest(spark, sf001, f"{workdir}/good", f"{workdir}/bad")
        assert read_if_exists(spark, f"{workdir}/good") is None


def test_unreadable_tables_are_not_taken_for_missing_ones(spark, workdir):
    with open(f"{workdir}/notes.txt", "w") as file:
        file.write("no table")
    with pytest.raises(Exception) as raised:
        read_if_exists(spark, workdir)
    assert not isinstance(raised.value, AnalysisException) or raised.value.getCondition() != "PATH_NOT_FOUND"


def test_cut_off_requests_are_searched_in_seconds(spark):
    start = '1.example - - [01/Jun/2024:00:00:00 +0000] "'
    lines = [start + "A" * 20_000, start + "GET /" + "a" * 48_000, start + 'GET /x HTTP/1.0" 200 5']
    df = spark.createDataFrame([("f", k, line) for k, line in enumerate(lines)], "file_name string, pos long, line string")
    began = time.time()
    assert [r.is_valid for r in ops.parse_access_log(df).orderBy("pos").collect()] == [False, False, True]
    assert time.time() - began < 20


def test_only_ascii_white_space_is_stripped(spark):
    texts = ["\t foo \u0085", "  foo \r\n", " \x0b\f", "a b "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(strip_whitespace(df.t)).collect()] == ["foo \u0085", "  foo", "", "a b"]


def test_stored_postings_answer_one_word(spark, workdir):
    rows = [(1, 1, "The cat, the hat"), (1, 2, "a hat"), (1, 2, "a hat"), (2, 1, "Cat")]
    spark.createDataFrame(rows, "book_id long, line_no long, line string").write.parquet(f"{workdir}/book_lines.parquet")
    postings = text_jobs.top_words_postings(spark, workdir, output=f"{workdir}/index")
    assert sorted((r.word, r.line_no) for r in postings.collect()) == [("a", 2), ("cat", 1), ("cat", 3), ("hat", 1), ("hat", 2), ("the", 1)]
    assert sorted(r.line_no for r in text_jobs.lines_with_word(spark, f"{workdir}/index", "cat").collect()) == [1, 3]
