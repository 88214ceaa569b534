"""Text operators on hand-written words and lines, and the book jobs against reference SQL."""

import math

import pytest
from pyspark.sql import functions as F

from linecraft.functions.text import clean_tokens, is_anagram, normalize_text, raw_tokens
from linecraft.operators import text as ops
from linecraft.operators.common import add_totals
from linecraft.plans import text_jobs, text_sql
from linecraft.sources import from_values
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def animals(spark):
    return from_values(spark, ["cat", "elephant", "rat", "rat", "cat"], 4)


def test_word_statistics(spark, animals):
    assert sorted(tuple(r) for r in ops.word_counts(animals).collect()) == [("cat", 2), ("elephant", 1), ("rat", 2)]
    assert [tuple(r) for r in ops.top_words(animals, 1).collect()] == [("cat", 2)]
    assert ops.unique_word_count(animals).collect()[0][0] == 3
    r = ops.mean_word_frequency(animals).collect()[0]
    assert (r["total_words"], r["unique_words"]) == (5, 3) and abs(r["mean_frequency"] - 5 / 3) < 1e-12
    plurals = {r["word"]: (r["plural"], r["plural_length"]) for r in ops.plural_word_lengths(animals).collect()}
    assert plurals == {"cat": ("cats", 4), "elephant": ("elephants", 9), "rat": ("rats", 4)}


def test_empty_input_statistics(spark):
    empty = from_values(spark, [], 2)
    r = ops.mean_word_frequency(empty).collect()[0]
    assert (r["total_words"], r["unique_words"], r["mean_frequency"]) == (0, 0, None)
    assert ops.unique_word_count(empty).collect()[0][0] == 0


LINES = [
    ("The cat,  the RAT.", ["The", "cat,", "", "the", "RAT."], ["the", "cat", "the", "rat"]),
    ("", [""], []),
    ("Café well-known a_b 42", ["Café", "well-known", "a_b", "42"], ["caf", "wellknown", "ab", "42"]),
    ("\tcat x\ty ", ["\tcat", "x\ty", ""], ["cat", "x\ty"]),
    ("?!", ["?!"], []),
    (" lead", ["", "lead"], ["lead"]),
]


def test_tokens(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _, _) in enumerate(LINES)], "i int, line string")
    got = df.orderBy("i").select(raw_tokens(F.col("line")), clean_tokens(F.col("line"))).collect()
    for (line, raw, clean), r in zip(LINES, got):
        assert list(r[0]) == raw, line
        assert list(r[1]) == clean, line


def test_normalize_strips_all_ascii_whitespace(spark):
    df = spark.createDataFrame([("\x0b\f Hello, World!\r\n",)], "line string")
    assert df.select(normalize_text(F.col("line"))).collect()[0][0] == "hello world"


def test_raw_counts_and_rendering(spark):
    df = spark.createDataFrame([(line,) for line, _, _ in LINES], "line string")
    counts = {r["word"]: r["n"] for r in ops.word_count_raw(df).collect()}
    assert counts[""] == 4 and counts["The"] == 1 and counts["the"] == 1 and counts["\tcat"] == 1
    lines = sorted(r["line"] for r in ops.format_counts(ops.word_count_raw(df)).collect())
    assert ":\t4" in lines and "The:\t1" in lines


def test_numbering_and_index_of_small_book(spark):
    rows = [(7, i + 1, line) for i, (line, _, _) in enumerate(LINES[:5])]
    rows.append(rows[0])  # a repeated delivery of line 1
    df = spark.createDataFrame(rows, "book_id bigint, line_no bigint, line string")
    numbered = ops.number_lines(df).orderBy("n").collect()
    assert [r["n"] for r in numbered] == [1, 2, 3, 4, 5]
    index = {r["word"]: list(r["line_nos"]) for r in ops.inverted_index(ops.number_lines(df)).collect()}
    assert index["cat"] == [1, 4] and index["the"] == [1]


PAIRS = [
    ("manola", "alamon", True),
    ("jamon", "mango", False),
    ("pepepepe", "pepepe", False),
    ("aab", "abb", False),
    ("Tar", "rat", False),
    ("a b", "ab", False),
    ("été", "téé", True),
    ("é", "é", False),
    ("", "", True),
    ("a", None, None),
    ("😀a", "a😀", True),
]


def test_anagram_predicate(spark):
    df = spark.createDataFrame([(i, a, b) for i, (a, b, _) in enumerate(PAIRS)], "i int, a string, b string")
    got = df.orderBy("i").select(is_anagram(F.col("a"), F.col("b")), is_anagram(F.col("b"), F.col("a"))).collect()
    for (a, b, want), r in zip(PAIRS, got):
        assert r[0] == want and r[1] == want, (a, b)


def test_anagram_groups(spark):
    words = from_values(spark, ["rat", "tar", "rat", "art", "cat"])
    got = [tuple(r) for r in ops.anagram_groups(words).collect()]
    assert [(s, n, list(w)) for s, n, w in got] == [("art", 3, ["art", "rat", "tar"])]


EXACT = [
    ("normalize_lines", text_sql.NORMALIZE_LINES_SQL, False),
    ("tokenize_lines", text_sql.TOKENIZE_LINES_SQL, False),
    ("word_counts", text_sql.WORD_COUNTS_SQL, False),
    ("top_words_report", text_sql.TOP_WORDS_SQL, True),
    ("raw_word_count_report", text_sql.RAW_WORD_COUNTS_SQL, False),
    ("unique_word_count", text_sql.UNIQUE_WORD_COUNT_SQL, False),
    ("mean_word_frequency", text_sql.MEAN_WORD_FREQUENCY_SQL, False),
    ("plural_word_lengths", text_sql.PLURAL_WORD_LENGTHS_SQL, False),
    ("word_length_distribution", text_sql.WORD_LENGTH_DISTRIBUTION_SQL, True),
    ("book_word_stats", text_sql.BOOK_WORD_STATS_SQL, False),
    ("top_words_per_book", text_sql.TOP_WORDS_PER_BOOK_SQL, False),
    ("word_book_index", text_sql.WORD_BOOK_INDEX_SQL, False),
    ("repeated_line_texts", text_sql.REPEATED_LINE_TEXTS_SQL, False),
    ("anagram_groups", text_sql.ANAGRAM_GROUPS_SQL, False),
    ("anagram_pair_check", text_sql.ANAGRAM_PAIR_CHECK_SQL, False),
    ("numbered_lines_export", text_sql.NUMBERED_LINES_SQL, False),
    ("inverted_index_job", text_sql.INVERTED_INDEX_SQL, False),
    ("book_word_weights", text_sql.BOOK_WORD_WEIGHTS_SQL, False),
    ("word_collocations", text_sql.WORD_COLLOCATIONS_SQL, False),
]


def _books(spark, *lines):
    return spark.createDataFrame([(book, i, line) for i, (book, line) in enumerate(lines)], "book_id bigint, line_no bigint, line string")


def test_words_found_in_every_book_weigh_nothing(spark):
    lines = _books(spark, (1, "the cat the"), (1, "The dog"), (2, "the bird"), (3, " ... "))
    got = {(r.book_id, r.word): (r.n, r.n_books, r.weight) for r in ops.book_word_weights(lines).collect()}
    assert got == {
        (1, "the"): (3, 2, 0.0),
        (1, "cat"): (1, 1, pytest.approx(math.log(2) / 5)),
        (1, "dog"): (1, 1, pytest.approx(math.log(2) / 5)),
        (2, "the"): (1, 2, 0.0),
        (2, "bird"): (1, 1, pytest.approx(math.log(2) / 2)),
    }


def test_neighbours_on_one_line(spark):
    lines = _books(spark, (1, "very very very old"), (1, "Old  - man"), (1, "old"), (2, "old man!"), (2, ""))
    got = {(r.first_word, r.second_word): (r.n, r.lift) for r in ops.word_collocations(lines).collect()}
    # five pairs: "very" comes first in three and second in two
    assert got == {
        ("very", "very"): (2, pytest.approx(2 * 5 / (3 * 2))),
        ("very", "old"): (1, pytest.approx(1 * 5 / (3 * 1))),
        ("old", "man"): (2, pytest.approx(2 * 5 / (2 * 2))),
    }


@pytest.mark.parametrize("share", [1, 4, 10_000])
def test_totals_are_the_same_for_frequent_and_rare_keys(spark, share):
    rows = spark.createDataFrame([("a", i) for i in range(8)] + [("b", 5), ("c", 7), (None, 3)], "k string, n bigint")
    got = sorted((r.k, r.n, r.total) for r in add_totals(rows, "k", "n", "total", share=share).collect())
    assert got == [("a", i, 28) for i in range(8)] + [("b", 5, 5), ("c", 7, 7)]


def test_rows_of_frequent_words_are_not_shuffled_for_their_totals(spark):
    rows = spark.range(100_000).selectExpr("if(id % 3 = 0, 'the', concat('w', id)) k", "1L n").checkpoint()
    df = add_totals(rows, "k", "n", "total")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


@pytest.mark.parametrize("name,sql,ordered", EXACT, ids=[e[0] for e in EXACT])
def test_matches_reference_sql_on_odd_tables(spark, odd, name, sql, ordered):
    assert_same(getattr(text_jobs, name)(spark, odd), sql, odd, ordered=ordered)


def test_reports_write_their_lines(spark, sf001, workdir):
    top = text_jobs.top_words_report(spark, sf001, f"{workdir}/top")
    written = [r[0] for r in spark.read.text(f"{workdir}/top").collect()]
    assert written == [r["rendered"] for r in top.collect()]
    raw = text_jobs.raw_word_count_report(spark, sf001, f"{workdir}/raw")
    assert sorted(r[0] for r in spark.read.text(f"{workdir}/raw").collect()) == sorted(
        r["rendered"] for r in raw.collect()
    )


def test_numbered_export_round_trip(spark, sf001, workdir):
    out = f"{workdir}/numbered"
    numbered = text_jobs.numbered_lines_export(spark, sf001, out)
    back = spark.read.text(out).select(F.split("value", "\t", 2).alias("p"))
    back = back.select(F.col("p")[0].cast("bigint").alias("n"), F.col("p")[1].alias("line"))
    n = numbered.count()
    assert back.count() == n
    assert back.agg(F.min("n"), F.max("n"), F.count_distinct("n")).collect()[0] == (1, n, n)
    with pytest.raises(Exception):
        text_jobs.numbered_lines_export(spark, sf001, out)


def test_inverted_index_written(spark, sf001, workdir):
    index = text_jobs.inverted_index_job(spark, sf001, f"{workdir}/index")
    assert spark.read.parquet(f"{workdir}/index").count() == index.count()
