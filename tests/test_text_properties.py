"""Cleaning, tokenizing and anagram keys agree with a plain-Python statement of the rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linecraft.functions.text import char_signature, clean_tokens, is_anagram, normalize_text, raw_tokens

_WS = " \t\n\r\x0b\f"


def python_clean(s):
    return re.sub(r"[^A-Za-z0-9 \t\n\r\x0b\f]", "", s).lower().strip(_WS)


def python_raw_tokens(s):
    return s.split(" ")


def python_clean_tokens(s):
    return [t for t in python_clean(s).split(" ") if t != ""]


def python_anagram(a, b):
    return sorted(a) == sorted(b)


# Text drawn from ASCII, accented letters, whitespace of every kind, punctuation and emoji.
alphabet = st.sampled_from(list("aZ9 _-.,'\t\n\r\x0b\f") + ["é", "ß", "ø", "́", "😀", " ", "Ω"])
texts = st.lists(st.text(alphabet=alphabet, max_size=30), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(texts)
def test_cleaning_and_tokens(spark, batch):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(batch)], "i int, s string")
    got = df.orderBy("i").select(
        normalize_text(F.col("s")), raw_tokens(F.col("s")), clean_tokens(F.col("s"))
    ).collect()
    for s, r in zip(batch, got):
        assert r[0] == python_clean(s), repr(s)
        assert list(r[1]) == python_raw_tokens(s), repr(s)
        assert list(r[2]) == python_clean_tokens(s), repr(s)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet=alphabet, max_size=8), st.text(alphabet=alphabet, max_size=8)), min_size=1, max_size=40))
def test_anagram_relation(spark, pairs):
    # add each pair's reversed first string, so true anagrams are common
    rows = []
    for a, b in pairs:
        rows += [(a, b), (a, a[::-1])]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "i int, a string, b string")
    got = df.orderBy("i").select(is_anagram(F.col("a"), F.col("b")), char_signature(F.col("a"))).collect()
    for (a, b), r in zip(rows, got):
        assert r[0] == python_anagram(a, b), (a, b)
        assert r[1] == "".join(sorted(a)), a
