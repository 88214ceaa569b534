import random
from collections import Counter

from linecraft.llm.sharding import communication_matrix, hypergeometric, shuffle_into_shards


def test_hypergeometric_distribution():
    from math import comb

    rng, n = random.Random(1), 40_000
    found = Counter(hypergeometric(rng, 7, 9, 6) for _ in range(n))
    for k in range(7):
        expected = comb(7, k) * comb(9, 6 - k) / comb(16, 6)
        assert abs(found[k] / n - expected) < 5 * (expected / n) ** 0.5 + 1e-4
    large = [hypergeometric(rng, 10**10, 15 * 10**10, 10**7) for _ in range(200)]
    assert abs(sum(large) / 200 - 10**7 / 16) < 400


def test_matrix_has_exact_sums():
    sizes = [0, 5, 100, 3, 41]
    matrix = communication_matrix(sizes, 7, seed=3)
    assert [sum(row) for row in matrix] == sizes
    totals = [sum(column) for column in zip(*matrix)]
    assert sum(totals) == sum(sizes) and max(totals) - min(totals) <= 1


def test_shards_are_even_gapless_and_repeatable(spark):
    rows = [(k, f"text {k % 50}") for k in range(990)] + [(None, None)] * 5 + [(7, "text 7")] * 8
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS Slot")
    found = [tuple(r) for r in shuffle_into_shards(df, shards=16, blocks=8).collect()]
    assert Counter(r[:2] for r in found) == Counter(rows)
    sizes = Counter(r[2] for r in found)
    assert set(sizes) == set(range(16)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r[3] for r in found if r[2] == shard) == list(range(size))
    again = shuffle_into_shards(df.repartition(5), shards=16, blocks=8)
    assert Counter(map(tuple, again.collect())) == Counter(found)
    assert Counter(map(tuple, shuffle_into_shards(df, seed=1, blocks=8).collect())) != Counter(found)
    assert shuffle_into_shards(df.limit(0)).count() == 0


def test_every_row_reaches_every_shard(spark):
    """Over many seeds, one row's shard is close to uniform."""
    df = spark.range(40).repartition(1)
    found = Counter(shuffle_into_shards(df, shards=2, seed=s, blocks=4).where("id = 3").first().shard for s in range(24))
    assert min(found[0], found[1]) >= 3
