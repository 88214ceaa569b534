import random

import numpy as np
import pyarrow as pa

from linecraft.llm import language
from linecraft.llm.language import count_phrases, identify_language, letters_only


def greedy_phrases(text, sample):
    count, at = 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in sample:
            size += 1
        count, at = count + 1, at + size
    return count


def test_phrases_equal_brute_force(monkeypatch):
    monkeypatch.setattr(language, "STRETCH", 10_000)
    rng = random.Random(4)
    make = lambda n: "".join(rng.choice("aab cé") for _ in range(n)).encode()
    samples = (make(50), make(300))
    texts = pa.array([make(n).decode() for n in (1, 2, 40, 200, 3)])
    data, offsets = letters_only(texts)
    found = count_phrases(data, offsets, samples)
    for k in range(len(texts)):
        text = data[offsets[k] : offsets[k + 1]].tobytes()
        assert [greedy_phrases(text, s) for s in samples] == found[k].tolist()
    assert np.all(count_phrases(data[:0], np.zeros(3, dtype=np.int64), samples) == 0)


def test_languages_of_other_texts(spark):
    """Made-up languages: words over different letters, with some shared ones."""
    rng = random.Random(6)
    letters = {"aa": "abcdefo", "bb": "abxyzéo"}
    word = lambda name: "".join(rng.choice(letters[name]) for _ in range(rng.randrange(2, 7)))
    text = lambda name: " ".join(word(name) for _ in range(60)).capitalize()
    rows = [(k, text(name), name) for k, name in enumerate(["aa", "bb"] * 60)]
    known = spark.createDataFrame([*rows[:60], (900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string")
    odd = [(200, None, "aa"), (201, "", None), (202, "12 – 3 €!", "bb"), (60, *rows[60][1:])]
    docs = spark.createDataFrame(rows[60:] + odd, "doc_id long, text string, lang string").selectExpr("*", "'x' AS SCORE")
    found = identify_language(docs, known).collect()
    assert len(found) == 64
    for row in found:
        assert row.lang_pred == (row.lang if row.doc_id < 200 else "und") and 0 <= row.score <= 1
    assert {r.lang_pred for r in identify_language(docs, known.limit(0)).collect()} == {"und"}
