import random
import re

import pytest

from linecraft.llm import similar
from linecraft.llm.components import connected_components
from linecraft.llm.similar import group_similar, split_by_ids


def brute_force(rows, width, percent):
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {k: k for k in sets}
    keys = sorted(sets)
    links = [(a, b) for a in keys for b in keys if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != group[b]
            group[a] = group[b] = low
    return {k: (len(sets[k]), group[k]) for k in sets}, links


@pytest.mark.parametrize(("least_frequent", "width", "percent"), [(50, 3, 90), (3, 3, 90), (2, 2, 80)])
def test_groups_equal_brute_force(spark, monkeypatch, least_frequent, width, percent):
    """Copies with a few changed words, around the threshold; with rare shingles alone and with pairs of frequent ones."""
    monkeypatch.setattr(similar, "LEAST_FREQUENT", least_frequent)
    rng = random.Random(least_frequent)
    word = lambda: "".join(rng.choice("abcdeF") for _ in range(4))
    texts = []
    for size in (12, 40, 60, 130, 300):
        base = [word() for _ in range(size)]
        for _ in range(25):
            own = list(base)
            for _ in range(rng.randrange(2 + size // 40)):
                own[rng.randrange(len(own))] = word()
            if rng.random() < 0.4:
                del own[: rng.randrange(1 + size // 12)]
            texts.append(" ".join(own))
    texts += [" ".join(word() for _ in range(rng.randrange(12))) for _ in range(20)] + ["a b", "A  b", "a", "a", None, None, "", " "]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    expected, links = brute_force(rows, width, percent)
    assert len(links) > 100
    df = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string").selectExpr("*", "0 AS n_shingles", "1 AS keys")
    found = group_similar(df, width=width, percent=percent).collect()
    assert len(found) == len(rows) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_index_entries_are_stored_once(spark, monkeypatch):
    """The index is the largest table, and only entries that lead from a document to another one are kept."""
    stored = []
    frame = type(spark.range(0))
    checkpoint = frame.checkpoint

    def record(df, *args):
        saved = checkpoint(df, *args)
        if "keys" in saved.columns:
            stored.append(saved.count())
        return saved

    monkeypatch.setattr(frame, "checkpoint", record)
    text = " ".join(f"w{k}" for k in range(100))
    rows = [(1, text), (2, text + " end"), (3, " ".join(f"v{k}" for k in range(100)))]
    found = group_similar(spark.createDataFrame(rows, "doc_id long, text string"), width=3, percent=90)
    assert {r.doc_id: r.component_id for r in found.collect()} == {1: 1, 2: 1, 3: 3}
    # Sets of 98 and 99 shingles are indexed by their first 10.
    assert len(stored) == 1 and 0 < stored[0] <= 10


def test_empty_table(spark):
    assert group_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 200), (None, 3), (130, 129)]
    found = connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()
    assert {r.node: r.component for r in found} == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 131)}


def test_rows_are_told_apart_by_ids_without_a_shuffle(spark):
    rows = spark.range(1000).selectExpr("id", "concat('text ', id) text")
    near, far = split_by_ids(rows, "id", spark.createDataFrame([(3,), (3,), (998,), (5000,)], "other long"))
    assert {3, 998} <= {r.id for r in near.collect()} and near.count() < 20
    assert sorted(r.id for r in near.union(far).collect()) == list(range(1000))
