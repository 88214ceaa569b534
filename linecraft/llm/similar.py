"""Link documents whose sets of word shingles are similar, and group what is linked.

Two sets can only be similar when they share a shingle among the first few of each, in
an order that puts rare shingles first.  Rare shingles are indexed alone.  Frequent
ones, which many documents share, are indexed in pairs: prefixes are made longer, so that
similar sets share several of them, and shingles are paired within classes so that the
number of pairs stays in proportion to the prefix.  All candidates are then verified.

Groups are not compared pair by pair.  Each index entry first compares its members with
one of them; only members that this leaves in different groups are compared further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.llm.columns import add_text_columns
from linecraft.llm.components import connected_components
from linecraft.llm.words import mix, pieces, split_words, window_hashes, windows
from linecraft.sources.tables import table_path

#: At most so many shingles are told apart by how frequent they are; all others count as rare.
FREQUENT = 200_000
#: Seen so often by tasks that met it repeatedly, a shingle is frequent.
LEAST_FREQUENT = 10
#: Places in the filter for documents that a join may concern.
FILTER_SLOTS = 1 << 22
#: A pair that shares many keys is skipped where both members share one of so many keys just before.
KEYS_BEFORE = 4
#: Bits in a set's sketch: which of so many classes hold an odd number of its shingles.
SKETCH_BITS = 2048


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text with their texts, by text and hash.

    A text of fewer words than ``width`` is one shingle; a text without words has none.
    """
    words = split_words(texts)
    found, at = windows(words, width)
    owners = words.owners()[at]
    for size in range(1, width):
        short = np.flatnonzero(words.counts == size)
        found = np.concatenate([found, window_hashes(words.hashes, words.first[short], size)])
        owners = np.concatenate([owners, short])
    order = np.lexsort((found, owners))
    found, owners = found[order], owners[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (owners[1:] != owners[:-1])
    return found[new], owners[new]


def _lists(values: np.ndarray, owners: np.ndarray, n: int, kind: pa.DataType) -> pa.Array:
    """Values sorted by owner as one list per owner."""
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=n))]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values, type=kind))


def set_prints(found: np.ndarray, owners: np.ndarray, texts: int) -> dict[str, object]:
    """The size of each text's set, 128 bits that tell it from other sets, and the parities of classes of its shingles."""
    n = np.bincount(owners, minlength=texts)
    some = np.flatnonzero(n)
    first = (np.cumsum(n) - n)[some]
    prints = np.zeros((3, texts), dtype=np.uint64)
    if len(some):
        prints[0, some] = np.add.reduceat(mix(found), first)
        prints[1, some] = np.add.reduceat(mix(found + np.uint64(7)), first)
        prints[2, some] = np.bitwise_xor.reduceat(np.uint64(1) << (found >> np.uint64(58)), first)
    prints = prints.view(np.int64)
    odd = np.bincount(owners * SKETCH_BITS + (found % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=texts * SKETCH_BITS) & 1
    sketch = np.packbits(odd.astype(bool)).view(np.int64)
    holders = np.repeat(np.arange(texts), SKETCH_BITS // 64)
    return {"n_shingles": n, "print_a": prints[0], "print_b": prints[1], "parity": prints[2], "sketch": _lists(sketch, holders, texts, pa.int64())}


def frequent_shingles(documents: DataFrame, text: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles in hash order, with their ranks (1: least frequent).

    Tasks report what several of their texts share, so the counts are estimates.  They only
    set the order and class of a shingle; any order finds the same links.
    """

    def repeated(texts: pa.Array) -> dict[str, object]:
        found, count = np.unique(shingles(texts, width)[0], return_counts=True)
        found, count = found[count > 1].view(np.int64), count[count > 1]
        owners = np.arange(len(found)) * len(texts) // max(len(found), 1)
        return {"s": _lists(found, owners, len(texts), pa.int64()), "n": _lists(count, owners, len(texts), pa.int64())}

    seen = add_text_columns(documents, text, repeated, "s array<bigint>, n array<bigint>", keep=[])
    top = (
        seen.select(F.inline(F.arrays_zip("s", "n")))
        .groupBy("s")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= LEAST_FREQUENT)
        .orderBy(F.col("n").desc(), "s")
        .limit(FREQUENT)
        .toPandas()
    )
    hashes = top["s"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], (len(hashes) - np.arange(len(hashes)))[order]


def _least_overlap(n: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a set of ``n`` shares at least with any similar set."""
    return -(-n * percent // 100)


def _classes(n: np.ndarray, percent: int) -> np.ndarray:
    """In how many classes sets of this size pair their frequent shingles: a power of two near the prefix length."""
    return 1 << np.floor(np.log2(np.maximum(n - _least_overlap(n, percent) + 1, 1))).astype(np.int64)


def _pairs(row: np.ndarray, classes: int) -> np.ndarray:
    """Index keys for pairs of the frequent shingles in a prefix."""
    # Similar sets share over ``classes`` shingles in prefixes of this length, so two of them are in one class.
    group = row % np.uint64(classes)
    order = np.lexsort((row, group))
    row, group = row[order], group[order]
    keys = []
    for step in range(1, len(row)):
        same = group[step:] == group[:-step]
        if not same.any():
            break
        keys.append(mix(row[:-step][same] * np.uint64(31) + mix(row[step:][same] + np.uint64(classes))))
    return np.concatenate([np.zeros(0, dtype=np.uint64), *keys])


def index_keys(texts: pa.Array, width: int, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> dict[str, object]:
    """The index keys of each text's set: first ``n_alone`` rare shingles in order, then pairs of the ``n_frequent`` frequent ones."""
    found, owners = shingles(texts, width)
    n = np.bincount(owners, minlength=len(texts))
    rank = np.zeros(len(found), dtype=np.int64)
    if len(frequent[0]) and len(found):
        at = np.minimum(np.searchsorted(frequent[0], found), len(frequent[0]) - 1)
        rank = np.where(frequent[0][at] == found, frequent[1][at], 0)
    order = np.lexsort((found, rank, owners))
    found, rank, owners = found[order], rank[order], owners[order]
    first = np.concatenate([[0], np.cumsum(n)])
    place = np.arange(len(found)) - first[owners]
    prefix = n - _least_overlap(n, percent) + 1
    alone = (rank == 0) & (place < prefix[owners])
    keys, of = [found[alone]], [owners[alone]]
    n_frequent = np.bincount(owners[rank > 0], minlength=len(texts))
    for k in np.flatnonzero((n > 1) & (n_frequent >= _least_overlap(n, percent))):
        sizes = np.array([_least_overlap(n[k], percent), n[k], n[k] * 100 // percent])
        for classes in np.unique(_classes(sizes, percent)):
            start = slice(first[k], min(first[k + 1], first[k] + prefix[k] + classes))
            row = found[start][rank[start] > 0]
            made = np.unique(_pairs(row, classes))
            keys.append(made)
            of.append(np.full(len(made), k))
    of = np.concatenate(of)
    order = np.argsort(of, kind="stable")
    return {
        "keys": _lists(np.concatenate(keys)[order].view(np.int64), of[order], len(texts), pa.int64()),
        "size": n.astype(np.int32),
        "n_alone": np.bincount(owners[alone], minlength=len(texts)).astype(np.int32),
        "n_frequent": n_frequent.astype(np.int32),
    }


def _least_shared(sizes: Column, percent: int) -> Column:
    """Shingles that two similar sets share at least, from the sum of their sizes: |a & b| >= p / (1 + p) (|a| + |b|)."""
    return F.ceil(sizes * percent / (100 + percent) - 1e-9)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether the sizes, shared parts and parity bits of two sets allow them to be similar."""
    sizes = F.col(f"{a}.n") + F.col(f"{b}.n")
    least = _least_shared(sizes, percent)
    differ = F.bit_count(F.col(f"{a}.parity").bitwiseXOR(F.col(f"{b}.parity")))
    return (F.least(f"{a}.room", f"{b}.room") >= least) & (differ <= sizes - 2 * least)


def _alike(pairs: DataFrame, sets: DataFrame, key: str, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches differ in no more classes than similar sets can."""
    known = sets.select(key, "n_shingles", "sketch")
    bits = F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    sizes = F.col("n_a") + F.col("n_b")
    both = pairs.join(known.toDF("a", "n_a", "sketch_a"), "a").join(known.toDF("b", "n_b", "sketch_b"), "b")
    return both.where(differ <= sizes - 2 * _least_shared(sizes, percent)).select("a", "b").distinct().checkpoint()


def split_by_ids(rows: DataFrame, key: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be in the only column of ``ids``, and those whose key surely is not.

    A filter of bounded size tells them apart, so no row is shuffled.
    """
    slot = lambda column: F.pmod(F.xxhash64(column), F.lit(FILTER_SLOTS))
    taken = F.broadcast(ids.select(slot(ids.columns[0]).alias("_slot")).distinct())
    same = slot(rows[key]) == taken["_slot"]
    return rows.join(taken, same, "left_semi"), rows.join(taken, same, "left_anti")


def _verified(pairs: DataFrame, documents: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar."""
    # Most documents are in no pair and need not be shuffled; the joins below are exact.
    near, _ = split_by_ids(documents.select(key, text), key, pairs.select(F.explode(F.array("a", "b"))))
    # Texts shuffle in less room than their shingles, which do not compress.
    left, right = near.select(F.col(key).alias("a"), F.col(text).alias("text_a")), near.select(F.col(key).alias("b"), F.col(text).alias("text_b"))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text_a"):
            x, of_x = shingles(piece.column("text_a"), width)
            y, of_y = shingles(piece.column("text_b"), width)
            in_both = np.isin(mix(x + mix(of_x.astype(np.uint64))), mix(y + mix(of_y.astype(np.uint64))))
            both = np.bincount(of_x[in_both], minlength=len(piece))
            total = np.bincount(of_x, minlength=len(piece)) + np.bincount(of_y, minlength=len(piece)) - both
            yield piece.select(["a", "b"]).filter(pa.array(100 * both >= percent * total))

    found = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return found.mapInArrow(similar, found.select("a", "b").schema)


def group_similar(documents: DataFrame, text: str = "text", key: str = "doc_id", width: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for each row of ``documents``.

    Two documents are linked when their sets of ``width``-word shingles (A to Z read as a
    to z) have a Jaccard similarity of ``percent``/100 or more; a component is
    everything that links connect, named by its smallest key.  Documents without words are
    linked with nothing.  ``key`` identifies a document; repeated rows of one are each
    returned, and rows with a null key are components of their own (null).
    """
    prints = ["print_a", "print_b", "n_shingles"]
    schema = "n_shingles bigint, print_a bigint, print_b bigint, parity bigint, sketch array<bigint>"
    sets = add_text_columns(documents, text, lambda texts: set_prints(*shingles(texts, width), len(texts)), schema, keep=[key]).checkpoint()
    # Equal sets are one from here on, under their smallest key.
    filled = sets.where((F.col("n_shingles") > 0) & F.col(key).isNotNull())
    same = filled.groupBy(*prints).agg(F.min(key).alias("_first"), F.first("parity").alias("_parity"))
    kinds = same.select(F.col("_first").alias("doc"), F.col("n_shingles").cast("int").alias("n"), F.col("_parity").alias("parity"))

    frequent = frequent_shingles(documents, text, width)
    indexed = add_text_columns(
        documents.where(F.col(key).isNotNull()),
        text,
        lambda texts: index_keys(texts, width, percent, frequent),
        "keys array<bigint>, size int, n_alone int, n_frequent int",
        keep=[key],
    )
    placed = indexed.withColumnRenamed(key, "doc").join(kinds, "doc").select("*", F.posexplode("keys").alias("_place", "_key"))
    # How much a set can at most share with another one that has the key too.
    room = F.when(F.col("_place") < F.col("n_alone"), F.col("size") - F.col("_place")).otherwise(F.col("n_frequent"))
    entries = placed.select(F.col("_key").alias("keys"), "doc", "n", "parity", room.alias("room"))
    # The member with the most to share stands for its entry in the index.  Most keys belong to one set only and are dropped here.
    members = Window.partitionBy("keys").orderBy(F.col("room").desc(), "doc").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    led = (
        entries.select(
            "keys",
            "doc",
            F.struct("n", "parity", "room").alias("x"),
            F.first(F.struct("doc", "n", "parity", "room")).over(members).alias("y"),
            (F.count(F.lit(1)).over(members) > 2).alias("crowded"),
        )
        .where("doc != y.doc")
        .select("keys", "doc", F.col("y.doc").alias("head"), "x", "crowded", _may_link("x", "y", percent).alias("close"))
        .distinct()
        .checkpoint()
    )
    to_head = led.where("close").select(F.col("doc").alias("a"), F.col("head").alias("b"))
    links = _verified(_alike(to_head.distinct(), sets, key, percent), documents, key, text, width, percent).checkpoint()
    groups = connected_components(links, "a", "b").checkpoint()

    # Members that are still apart from their entry's head are compared with all other groups in the entry.
    # An entry of two has no others.  Near copies share most of their keys: a pair that shares one of the keys just before
    # is left to that key, where both have at least as much room, so the first key they share always names it.
    earlier = Window.partitionBy("doc").orderBy(F.col("x.room").desc(), "keys").rowsBetween(-KEYS_BEFORE, -1)
    crowded = led.where("crowded")
    grouped = (
        crowded.join(groups.toDF("doc", "_own"), "doc", "left")
        .withColumn("before", F.collect_list("keys").over(earlier))
        .select("keys", "doc", "x", "before", F.coalesce("_own", "doc").alias("own"))
    )
    # An entry has one head, so its group is looked up once and not for each member.
    heads = crowded.select("keys", "head").distinct().join(groups.toDF("head", "_heads"), "head", "left")
    named = grouped.join(heads.select("keys", F.coalesce("_heads", "head").alias("main")), "keys")
    apart = named.where("own != main").select("keys", F.col("doc").alias("a"), F.col("own").alias("own_a"), "x", F.col("before").alias("before_a"))
    others = named.select("keys", F.col("doc").alias("b"), F.col("own").alias("own_b"), "main", F.col("x").alias("y"), F.col("before").alias("before_b"))
    further = (
        apart.join(others, "keys")
        .where((F.col("own_a") != F.col("own_b")) & ((F.col("own_b") == F.col("main")) | (F.col("a") < F.col("b"))) & _may_link("x", "y", percent))
        .where(~F.arrays_overlap("before_a", "before_b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    more = _verified(_alike(further, sets, key, percent), documents, key, text, width, percent)
    final = connected_components(links.union(more), "a", "b")
    return (
        sets.select(key, *prints)
        .join(same, prints, "left")
        .join(final, F.col("_first") == F.col("node"), "left")
        .select(
            key,
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.coalesce("component", "_first")).otherwise(F.col(key)).alias("component_id"),
        )
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word shingles."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    return group_similar(documents, width=3, percent=90)
