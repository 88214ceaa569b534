"""Nearest neighbours of many query vectors by cross-polytope hashing.

Each of ``TABLES`` hash tables turns all vectors by a random rotation of its own and files them under the axis, with
its sign, that they then lie nearest to.  A query looks under its ``PROBES`` nearest signed axes of each table.  Vectors near it
turn up in table after table, so those met most often become candidates, about ``CANDIDATES`` for each query, whose
distances are then measured on the original vectors.

The rotations are products of random sign flips and Walsh-Hadamard transforms, which take additions only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.sources.tables import table_path

#: With these, 97% of the ten nearest neighbours were found among 50,000 unit vectors of 64 dimensions that are hardly nearer
#: than the rest of their cluster (cosines of 0.45 against 0.25).
TABLES = 32
PROBES = 16
CANDIDATES = 1500

#: Queries are searched for in blocks of so many, one pass over the vectors each.
QUERIES_IN_BLOCK = 8192
#: A task compares so many vectors with a block of queries at once ...
ROWS_AT_ONCE = 2048
#: ... and measures so many distances.
PAIRS_AT_ONCE = 1 << 16

FOUND_SCHEMA = "query_id bigint, vec_id bigint, score double"


@lru_cache(maxsize=4)
def _signs(tables: int, size: int) -> np.ndarray:
    """Three random sign flips of each table; the same in every task and run."""
    return np.random.default_rng(size).choice(np.array([-1, 1], dtype=np.float32), (3, size, tables, 1))


def rotated(vectors: np.ndarray, tables: int) -> np.ndarray:
    """The vectors as each table turns them (axis, table, vector), up to a common factor."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.zeros((size, 1, len(vectors)), dtype=np.float32)
    # Very large or small components would leave the range of single precision.
    turned[: vectors.shape[1], 0] = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).T
    for flips in _signs(tables, size):
        turned = turned * flips
        half = 1
        while half < size:
            pairs = turned.reshape(-1, 2, half, tables, len(vectors))
            turned = np.empty_like(pairs)
            np.add(pairs[:, 0], pairs[:, 1], out=turned[:, 0])
            np.subtract(pairs[:, 0], pairs[:, 1], out=turned[:, 1])
            half *= 2
        turned = turned.reshape(size, tables, len(vectors))
    return turned


def nearest_axes(vectors: np.ndarray, tables: int) -> np.ndarray:
    """The signed axis next to each vector in each table: the axis' number, plus their count if it points the other way."""
    turned = rotated(vectors, tables)
    nearest, farthest = np.zeros(turned.shape[1:], dtype=np.int64), np.zeros(turned.shape[1:], dtype=np.float32)
    for axis, values in enumerate(turned):
        for number, distance in ((axis, values), (axis + len(turned), -values)):
            farther = distance > farthest
            np.copyto(nearest, number, where=farther)
            np.copyto(farthest, distance, where=farther)
    return nearest


def probed_axes(queries: np.ndarray, tables: int, probes: int) -> np.ndarray:
    """For each table and signed axis, which queries look there."""
    looks = []
    for k in range(0, len(queries), ROWS_AT_ONCE):
        turned = rotated(queries[k : k + ROWS_AT_ONCE], tables)
        signed = np.concatenate([turned, -turned]).transpose(1, 2, 0)
        n = min(probes, signed.shape[2])
        chosen = np.argpartition(-signed, n - 1, axis=2)[:, :, :n]
        here = np.zeros(signed.shape, dtype=np.uint8)
        np.put_along_axis(here, chosen, 1, axis=2)
        looks.append(here.transpose(0, 2, 1))
    return np.ascontiguousarray(np.concatenate(looks, axis=2))


class Nearest:
    """The nearest vectors met so far of each query in a block."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int, share: float) -> None:
        self.ids, self.queries, self.k, self.share = ids, queries, k, share
        self.looks = probed_axes(queries, TABLES, PROBES)
        self.found = np.zeros(0, dtype=[("query", np.int64), ("distance", np.float64), ("id", np.int64)])
        #: The distance of the k-th; nothing farther is kept.
        self.reach = np.full(len(ids), np.inf)

    def candidates(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of vectors and queries that met in most tables: a ``share`` of the vectors for each query, ``k`` at least."""
        hits = np.zeros((len(vectors), len(self.ids)), dtype=np.uint8)
        for look, axes in zip(self.looks, nearest_axes(vectors, TABLES), strict=True):
            hits += look[axes]
        place = len(vectors) - min(len(vectors), max(self.k + 1, int(np.ceil(self.share * len(vectors)))))
        return np.nonzero(hits >= np.partition(hits, place, axis=0)[place])

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        rows, queries = self.candidates(vectors)
        kept = [self.found]
        for k in range(0, len(rows), PAIRS_AT_ONCE):
            row, query = rows[k : k + PAIRS_AT_ONCE], queries[k : k + PAIRS_AT_ONCE]
            distance = np.sqrt(np.square(vectors[row] - self.queries[query]).sum(axis=1))
            near = (distance <= self.reach[query]) & (ids[row] != self.ids[query])
            new = np.empty(near.sum(), dtype=self.found.dtype)
            new["query"], new["distance"], new["id"] = query[near], distance[near], ids[row[near]]
            kept.append(new)
        found = np.concatenate(kept)
        found = found[np.lexsort((found["id"], found["distance"], found["query"]))]
        first = np.searchsorted(found["query"], np.arange(len(self.ids) + 1))
        place = np.arange(len(found)) - first[found["query"]]
        self.found = found[place < self.k]
        full = np.diff(first) >= self.k
        self.reach[full] = found["distance"][first[:-1][full] + self.k - 1]


def _search(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, share: float) -> DataFrame:
    """The ``k`` nearest vectors of each query that each task finds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = Nearest(ids, queries, k, share)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                values = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
                nearest.add(part.column(0).to_numpy(), values.astype(np.float64))
        found = nearest.found
        yield pa.RecordBatch.from_arrays([pa.array(ids[found["query"]]), pa.array(found["id"]), pa.array(found["distance"])], schema=_FOUND)

    return vectors.mapInArrow(run, FOUND_SCHEMA)


_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """The ``k`` vectors nearest to each query: ``query_id, rank, vec_id, score``.

    ``score`` is the Euclidean distance in double precision; equal ones go by ``vec_id``.  Both tables have the columns ``key``
    (bigint) and ``vector``; others are ignored.  A query finds every row but those with its own id.  Rows whose id or vector is null, whose
    vector holds nulls or numbers that are not finite, or only zeros, take no part, and only vectors of the same length are
    compared.  Of queries with the same id one is taken; repeated rows are found as often as they are there.

    Nearly all of the nearest are found, but not always all.  A query has ``k`` results wherever there are so many other
    rows; in a table of up to ``CANDIDATES`` rows it is compared with each of them.

    Queries pass through the driver in blocks of ``QUERIES_IN_BLOCK``, and each task reports ``k`` rows a query.  The
    vectors are read in four tasks per core of the cluster at most, so these reports grow with the queries only.
    """
    spark = vectors.sparkSession
    rows, asked = _valid(vectors, vector, key), _valid(queries, vector, key)
    asked = asked.groupBy("id").agg(F.min("v").alias("v")).withColumn("size", F.size("v")).checkpoint()
    tasks = 4 * spark.sparkContext.defaultParallelism
    share = CANDIDATES / max(1, vectors.count())
    results = []
    for size, n in sorted((r["size"], r["n"]) for r in asked.groupBy("size").agg(F.count(F.lit(1)).alias("n")).collect()):
        same_size = rows.where(F.size("v") == size).coalesce(tasks)
        blocks = -(-n // QUERIES_IN_BLOCK)
        for block in range(blocks):
            part = asked.where((F.col("size") == size) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).select("id", "v").toArrow()
            ids, values = part.column("id").to_numpy(), part.column("v").combine_chunks().flatten().to_numpy().reshape(-1, size).astype(np.float64)
            results.append(_ranked(_search(same_size, ids, values, k, share), k).checkpoint())
    if not results:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    whole = results[0]
    for found in results[1:]:
        whole = whole.unionByName(found)
    return whole.select("query_id", "rank", "vec_id", "score")


def _valid(table: DataFrame, vector: str, key: str) -> DataFrame:
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = table.select(F.col(key).alias("id"), F.col(vector).alias("v"))
    return rows.where(F.col("id").isNotNull() & F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
