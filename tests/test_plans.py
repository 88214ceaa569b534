"""Physical plans stay in the JVM, prune columns and bound what crosses a shuffle."""

import pytest

from linecraft.plans import text_jobs, weblog_jobs, weekly_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ALL_JOBS = [
    (weblog_jobs, n)
    for n in [
        "access_log_parse",
        "not_found_daily_report",
        "top_endpoints",
        "daily_top_endpoints",
        "status_distribution",
        "log_file_quality",
        "approx_top_endpoints",
    ]
] + [
    (text_jobs, n)
    for n in ["word_counts", "top_words_report", "anagram_groups", "anagram_pair_check", "word_book_index", "book_word_stats"]
] + [(weekly_jobs, n) for n in ["monthly_average_report", "ranked_months_by_series", "weekly_file_quality"]]


@pytest.mark.parametrize("module,name", ALL_JOBS, ids=[n for _, n in ALL_JOBS])
def test_no_python_evaluation(spark, sf001, module, name):
    plan = _plan(getattr(module, name)(spark, sf001))
    for node in ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"]:
        assert node not in plan, (name, node)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(weblog_jobs.top_endpoints(spark, sf001))
    assert "ReadSchema: struct<file_name:string,pos:bigint,line:string>" in plan
    plan = _plan(text_jobs.anagram_pair_check(spark, sf001))
    assert "ReadSchema: struct<pair_id:bigint,a:string,b:string>" in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, sf001):
    df = weblog_jobs.daily_top_endpoints(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_global_top_k_is_bounded(spark, sf001):
    plan = _plan(weblog_jobs.top_endpoints(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_grammar_searched_once_per_line(spark, sf001):
    plan = _plan(weblog_jobs.not_found_daily_report(spark, sf001))
    assert plan.count("regexp_replace(concat(line") == 1
    assert "RLIKE(line" not in plan


@pytest.mark.parametrize("name", ["host_sessions", "approx_top_endpoints"])
def test_one_log_search_for_the_whole_report(spark, sf001, name):
    assert _plan(getattr(weblog_jobs, name)(spark, sf001)).count("regexp_replace(concat(line") == 1


def test_copies_fold_with_a_hash_aggregate(spark, sf001):
    plan = _plan(weblog_jobs.top_endpoints(spark, sf001))
    assert "SortAggregate" not in plan
    plan = _plan(text_jobs.word_counts(spark, sf001))
    assert "SortAggregate" not in plan


def test_sessions_order_requests_per_host_and_day(spark, sf001):
    import re

    plan = _plan(weblog_jobs.host_sessions(spark, sf001))
    specs = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", plan)
    request_windows = [p for p, order in specs if "secs" in order]
    assert request_windows and all("host" in p and "day" in p for p in request_windows)
