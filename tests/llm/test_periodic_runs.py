"""Runs of repeated words against a search of all stretches, on made-up texts."""

import random
import re
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linecraft.llm.periodic_runs import add_runs, find_runs, strongest_run
from linecraft.llm.words import split_words

BLANK = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text, min_repeats=4, min_length=6):
    """Every run (start, length, period), found by trying each period at each word, and the collapsed text."""
    words = BLANK.findall(text or "")
    runs = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(min_length, min_repeats * period):
                runs.setdefault((start, length), period)
            start = end + 1
    runs = sorted((start, length, period) for (start, length), period in runs.items())
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    runs.sort(key=lambda r: (r[0], r[2]))
    return runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_text(draw):
    """Some loops of random words between other words, over few or many different words."""
    vocabulary = [f"w{i}" for i in range(draw.choice([1, 2, 3, 8, 200]))] + ["Ha", "ha"]
    words = []
    for _ in range(draw.randint(0, 6)):
        loop = draw.choices(vocabulary, k=draw.randint(1, 9))
        cut = draw.randint(0, len(loop))
        words += loop * draw.randint(1, 7) + loop[:cut] + draw.choices(vocabulary, k=draw.randint(0, 5))
    return "".join(w + draw.choice([" ", "  ", "\n", "\t ", "\x0b"]) for w in words)


@pytest.mark.parametrize("limits", [(4, 6), (2, 3), (3, 12)])
def test_equals_brute_force(spark, limits):
    draw = random.Random(sum(limits))
    texts = [made_up_text(draw) for _ in range(600)] + [None, "", " \n ", "ha", "a a " * 9, "a " * 6, "a " * 5, "é b " * 4]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    rows = {r.doc_id: r for r in add_runs(docs, min_repeats=limits[0], min_length=limits[1]).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert ([tuple(r) for r in rows[i].runs], rows[i].collapsed) == brute_force(text, *limits), repr(text)


def test_rows_and_other_columns_stay(spark):
    docs = spark.createDataFrame([(None, "a b " * 5, 1), (7, "x", 2), (7, "x", 2), (7, None, None)], "doc_id bigint, text string, RUNS int")
    got = add_runs(docs.repartition(3))
    assert got.columns == ["doc_id", "text", "runs", "collapsed"]
    assert sorted((str(r.doc_id), r.collapsed, len(r.runs)) for r in got.collect()) == [("7", "", 0), ("7", "x", 0), ("7", "x", 0), ("None", "a b", 1)]
    assert add_runs(docs.limit(0)).count() == 0


def test_strongest_run(spark):
    runs = [(9, 14, 3), (40, 28, 6), (2, 9, 2), (20, 9, 2), (20, 18, 4)]
    row = spark.createDataFrame([(runs,), ([],)], "runs array<struct<start:bigint,length:bigint,period:bigint>>")
    best = [r[0] for r in row.select(strongest_run(F.col("runs"))).collect()]
    assert (best[0].start, best[0].length, best[0].period) == (9, 14, 3) and best[1] is None


@pytest.mark.parametrize("make", [
    lambda n: ["a"] * n,
    lambda n: ["a", "b"] * (n // 2),
    lambda n: [random.Random(1).choice("ab") for _ in range(1)] + [str(i % 1000) for i in range(n)],
    lambda n: [bin(i).count("1") % 2 and "a" or "b" for i in range(n)],
    lambda n: random.Random(1).choices("ab", k=n),
    lambda n: [w for i in range(n // 8) for w in ["x", "x", "x", "x", "x", "x", str(i // 4), "y"]],
], ids=["one word", "two words", "long loop", "no cubes", "random", "nested"])
def test_long_texts_take_seconds(make):
    text = " ".join(make(300_000))
    start = time.monotonic()
    runs = find_runs(split_words(pa.array([text]), lower=False))
    assert time.monotonic() - start < 20
    assert (runs.lengths >= 4 * runs.periods).all()
