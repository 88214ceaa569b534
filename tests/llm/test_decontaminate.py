import random
import re

import pytest

from linecraft.llm import decontaminate
from linecraft.llm.decontaminate import find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, phrases, window):
    own, hit, items = words(text), set(), set()
    for name, phrase in phrases:
        other = words(phrase)
        size = min(window, len(other))
        for k in range(len(other) - size + 1 if size else 0):
            for at in range(len(own) - size + 1):
                if own[at : at + size] == other[k : k + size]:
                    hit.update(range(at, at + size))
                    items.add(str(name))
    return len(own), len(hit), sorted(items)


@pytest.mark.parametrize("block_words", [1_000_000, 12])
def test_equals_brute_force(spark, monkeypatch, block_words):
    """Texts over a few words, so that windows match often, overlap and repeat."""
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block_words)
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["a", "B", "c,", "é", "x-y"]) for _ in range(n))
    phrases = [(k, text(n)) for k, n in enumerate([6, 4, 9, 2, 0])] + [(7, None), (8, "same same same same"), (9, "same same same same")]
    docs = [(k, text(rng.randrange(60))) for k in range(60)] + [(100, None), (101, ""), (102, "Same " * 50), (102, "Same " * 50)]
    found = find_passages(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("spans", decontaminate.F.lit("taken")),
        spark.createDataFrame(phrases, "item_id long, text string"),
        window=4,
    ).collect()
    assert len(found) == len(docs)
    for row in found:
        assert (row.n_words, row.n_hit, row["items"]) == brute_force(row.text, phrases, 4)
        covered = [k for s in row.spans for k in range(s.first_word, s.end_word)]
        assert len(covered) == len(set(covered)) == row.n_hit


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert find_passages(none, one, item="doc_id").count() == 0
    assert find_passages(one, none, item="doc_id").first().n_hit == 0
