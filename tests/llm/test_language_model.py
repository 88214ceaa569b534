import math
import random
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from linecraft.llm.language_model import discounts, score_texts


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def katz(texts):
    """The chance of a word after another one, worked out from dictionaries."""
    words = Counter(t for text in texts for t in tokens(text))
    pairs = Counter(p for text in texts for p in zip([None, *tokens(text)], tokens(text), strict=False))
    word_factors, pair_factors = (discounts(Counter(c.values())) for c in (words, pairs))
    room = sum(words.values()) + 1
    single = {w: n * word_factors[min(n, 6)] / room for w, n in words.items()}
    unknown = 1 - sum(single.values())

    def chance(before, word):
        after = {w: n for (v, w), n in pairs.items() if v == before}
        if not after:
            return single.get(word, unknown)
        size = sum(after.values()) + (min(after.values()) > 5)
        kept = {w: n * pair_factors[min(n, 6)] / size for w, n in after.items()}
        if word in kept:
            return kept[word]
        return single.get(word, unknown) * (1 - sum(kept.values())) / (1 - sum(single[w] for w in after))

    return words, chance


def make_texts():
    rng = random.Random(2)
    word = lambda: rng.choice("abcdeF") * min(int(rng.expovariate(0.5)) + 1, 9) + rng.choice(["", "", "x", str(rng.randrange(60))])
    after = {c: word() for c in "abcdeF"}

    def make(size):
        """Half of the words follow from the first letter of the one before."""
        found = [word()]
        for _ in range(size):
            found.append(after[found[-1][0]] if rng.random() < 0.5 else word())
        return " ".join(found)

    return [(k, make(rng.randrange(60))) for k in range(150)] + [(200, None), (201, ""), (202, "A a")]


def test_scores(spark):
    """Every pair of words counts, however rare; the model beats word frequencies on new texts."""
    rows = make_texts()
    train = rows[:100] + [(300, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 AS row", "1 AS score")
    found = {r.doc_id: r for r in score_texts(df, spark.createDataFrame(train, "doc_id long, text string")).collect()}
    assert len(found) == len(rows)
    counts, chance = katz([text for _, text in train])
    total = sum(counts.values())
    for key, text in rows:
        own, row = tokens(text), found[key]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
        assert row.score == pytest.approx(sum(math.log10(chance(v, w)) for v, w in zip([None, *own], own, strict=False)))
    held = range(100, 150)
    assert sum(found[k].score for k in held) > sum(found[k].base_score for k in held)


def test_chances_sum_to_one():
    """Over every word that can follow, and one that stands for all new words; the scores above equal these chances."""
    for texts in (["a b a c a b d e f a a b g g h a b c d a i j k k l l"], [t for _, t in make_texts()], ["a b"] * 9):
        words, chance = katz(texts)
        assert all(sum(chance(v, w) for w in [*words, "new"]) == pytest.approx(1) for v in [*words, "new"])


def test_rare_words_have_a_context(spark):
    """Two words that are rarer than thousands of others are still scored as the pair they form."""
    common = " ".join(f"w{k} w{k}" for k in range(3000))
    train = spark.createDataFrame([(1, common), (2, "left right"), (3, "up down")], "doc_id long, text string")
    probes = spark.createDataFrame([(1, "left right"), (2, "left down")], "doc_id long, text string")
    known, mixed = (r.score for r in score_texts(probes, train).orderBy("doc_id").collect())
    assert known > mixed + 2


def test_parts_and_chunks_do_not_matter(spark):
    """Texts in many small chunks, and frequent words shared by many parts, get the same scores."""
    df = spark.createDataFrame(make_texts(), "doc_id long, text string").coalesce(2)
    whole, cut = ({r.doc_id: r for r in score_texts(df, F.col("doc_id") < 100, **sizes).collect()} for sizes in ({}, {"chunk_bytes": 3000, "part_size": 300}))
    assert whole.keys() == cut.keys()
    for key, row in whole.items():
        assert tuple(cut[key])[1:4] == tuple(row)[1:4]
        assert tuple(cut[key])[4:] == pytest.approx(tuple(row)[4:])


def test_kept_data_stays_small(spark):
    """What is written between the steps takes less room than the texts, though nearly every pair of words is new."""
    rng = random.Random(5)
    rows = [(k, " ".join(f"word{int(rng.paretovariate(0.7)) % 5000}" for _ in range(500))) for k in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    written = lambda: sum(f.stat().st_size for f in folder.rglob("part-*"))
    before = written()
    assert score_texts(df, df).count() == len(rows)
    assert written() - before < sum(len(text) for _, text in rows)


def test_every_row_has_its_own_score(spark):
    """Rows without a key, and different texts under one key, stay apart."""
    rows = [(None, "a b c"), (None, "a"), (1, "b"), (1, "b a b a"), (1, "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = score_texts(df, df).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found) == [(0, 2), (0, 4), (1, 2), (1, 2), (1, 5)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score_texts(none, one).count() == 0
    row = score_texts(one, none).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and row.score <= 0
