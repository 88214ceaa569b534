import math
import random
import re

import pyarrow as pa

from linecraft.llm.quality import binomial_tail, judge, measure

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    hit = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(hit),
        "n_echoes": sum(a == b for a, b in zip(words, words[1:])),
    }


def test_measures_equal_brute_force():
    rng = random.Random(5)
    make = lambda n: "".join(rng.choice(["a", "b ", "é", "\n", "\n", " a b a b", "#", " ", "\r"]) for _ in range(n))
    texts = [make(rng.randrange(80)) for _ in range(200)] + [None, "", "\n \n", "word", "a\n" * 9]
    found = measure(pa.array(texts))
    for k, text in enumerate(texts):
        expected = brute_force(text)
        assert {name: int(found[name][k]) for name in expected} == expected


def test_binomial_tail():
    exact = sum(math.comb(60, k) * 0.1**k * 0.9 ** (60 - k) for k in range(3))
    assert math.isclose(binomial_tail(2, 60, 0.1), exact, rel_tol=1e-12)
    assert binomial_tail(0, 0, 0.1) == binomial_tail(6, 60, 0.1) == 1.0
    assert 0 <= binomial_tail(10_000, 10_000_000, 0.01) < 1e-300


def test_cutoffs_need_proof(spark):
    """Symbols mark bad documents in both languages, but only one has the labels to prove it."""
    rng = random.Random(1)
    prose = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(40))
    rows, labels = [], []
    for k in range(900):
        bad = k % 3 == 0
        rows.append((k, prose().replace(" ", "%%% ") if bad else prose(), "aa" if k % 10 else "bb"))
        if k < 800 and (k % 10 or k < 100):
            labels.append((k, 0 if bad else 1))
    rows += [(900, None, None), (901, "", "aa"), (902, "too short", "aa"), (0, rows[0][1], "aa")]
    labels += [(1, 1), (None, 1), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 AS kept", "2 AS N_WORDS")
    out = judge(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert len(out) == len(rows)
    for row in out:
        if row.doc_id >= 900:
            assert row.base_failed and not row.kept
        elif row.lang == "aa":
            assert row.kept == (row.doc_id % 3 != 0)
        else:
            assert row.kept
    none = judge(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int"))
    assert none.count() == 0


def test_rules_together_stay_within_the_bound(spark):
    """Each of two rules would reject 3% of the good documents, and both together 6%."""
    rng = random.Random(3)
    prose = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(40))
    rows, labels = [], []
    for k in range(8000):
        text, bad = prose(), k % 2 == 0
        if k % 4 == 0 or k % 200 in (1, 3, 5):
            text = text.replace(" ", "%%% ")
        elif k % 8 == 2 or k % 200 in (7, 9, 11):
            text = text.upper()
        rows.append((k, text, "aa"))
        labels.append((k, 0 if bad else 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    lost = {r.doc_id for r in judge(docs, spark.createDataFrame(labels, "doc_id long, quality int")).where("NOT kept").collect()}
    assert all(k in lost for k in range(0, 8000, 4))
    assert not any(k % 8 == 2 for k in lost)
    assert sum(k % 2 for k in lost) == 120
    looser = judge(docs, spark.createDataFrame(labels, "doc_id long, quality int"), max_false_rejection=0.1)
    assert looser.where("NOT kept").count() == 2000 + 1000 + 240
