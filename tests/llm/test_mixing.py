import re

import pytest

from linecraft.llm.mixing import SCHEDULES, mix_documents, plan_mixture


def targets(sizes):
    """Shares by weight; what lies above three times a source is reshared until nothing does."""
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weight = {n: 1 + k % 3 for k, n in enumerate(names)}
    full = {}
    while True:
        left, rest = sum(sizes.values()) - sum(full.values()), sum(w for n, w in weight.items() if n not in full)
        share = {n: left * w / rest for n, w in weight.items() if n not in full}
        over = {n: 3 * sizes[n] for n, s in share.items() if s > 3 * sizes[n]}
        if not over:
            return share | full
        full |= over


def documents(spark):
    sources = ["b", "a", "é", None, "c", "Z"]
    rows = [(k, "w " * (k * 7 % 23), sources[0] if k % 3 else sources[k % 6]) for k in range(600)]
    rows += [(900, None, "a"), (901, "", "empty"), (902, None, None), (1, rows[1][1], "b"), (903, "x y\tz", "tiny")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS Target")


def test_targets_and_words_taken(spark):
    rows, df = documents(spark)
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + size(text)
    expected, taken = targets(sizes), dict.fromkeys(sizes, 0)
    found = plan_mixture(df).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.size == size(r.text) and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(expected[r.source])
        assert r.taken == r.size * len(r.positions) <= 3 * r.size
        assert r.positions == sorted(r.positions) and all(0 <= p <= 1 for p in r.positions)
        taken[r.source] += r.taken
    for source, words in taken.items():
        assert abs(words - expected[source]) <= 12
    assert sorted(map(str, plan_mixture(df.repartition(7)).collect())) == sorted(map(str, found))
    assert plan_mixture(df.limit(0)).count() == 0


def test_order_follows_the_schedules(spark):
    """A source whose weight falls gives more words in the first half than in the second."""
    df = spark.range(3000).selectExpr("id AS doc_id", "'one two' AS text", "concat('s', id % 3) AS source")
    rows = mix_documents(df).collect()
    assert [r.position for r in rows] == sorted(r.position for r in rows)
    for k, (start, end) in enumerate(SCHEDULES):
        own = [r.position for r in rows if r.source == f"s{k}"]
        first_half = (start + (start + end) / 2) / 2 / (start + end)
        assert abs(sum(p < 0.5 for p in own) / len(own) - first_half) < 0.01


def test_schedules_may_start_or_end_at_zero(spark):
    df = spark.range(3000).selectExpr("id AS doc_id", "'one two' AS text", "concat('s', id % 3) AS source")
    rows = mix_documents(df, schedules=((0.0, 2.0), (2.0, 0.0), (0.0, 0.0))).collect()
    half = {s: [r.position < 0.5 for r in rows if r.source == s] for s in ("s0", "s1", "s2")}
    assert len(half["s0"]) == len(half["s1"]) == 1500 and not half["s2"]
    assert sum(half["s0"]) == pytest.approx(375, abs=2) and sum(half["s1"]) == pytest.approx(1125, abs=2)
