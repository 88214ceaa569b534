import tracemalloc

import pyarrow as pa

from linecraft.llm.words import split_words


def test_equal_words_share_a_hash_at_any_place():
    long = "x" * 65_531
    words = split_words(pa.array([f"one two {long} one two", None, f"{long} two  one", "TWO " * 40_000])).hashes.tolist()
    one, two, other = words[:3]
    assert len({one, two, other}) == 3
    assert words == [one, two, other, one, two, other, two, one, *[two] * 40_000]


def test_splitting_takes_a_small_multiple_of_the_text():
    text = "paragraph " * 400_000
    texts = pa.array([text])
    tracemalloc.start()
    try:
        assert split_words(texts).counts.tolist() == [400_000]
        assert tracemalloc.get_traced_memory()[1] < 16 * len(text)
    finally:
        tracemalloc.stop()
