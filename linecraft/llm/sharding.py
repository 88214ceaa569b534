"""A uniform shuffle of a table into shards whose sizes differ by one row at most.

Rows fall into blocks by hash.  How many rows each block sends to each shard is drawn
from the exact (multivariate hypergeometric) distribution that a uniform shuffle of
the whole table has.  Each block is permuted and dealt out by these counts, and each
shard is permuted again in pieces, so no task holds a whole shard.
"""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.sources.tables import table_path


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items, taken without return, come from the ``good`` ones."""
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    ways = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    below = above = mode
    under = over = chance = math.exp(ways(good, mode) + ways(bad, draws - mode) - ways(good + bad, draws))
    left = rng.random() - chance
    # Outwards from the likeliest count, so the steps are about as many as the standard deviation.
    while left >= 0 and (below > low or above < high):
        if above < high:
            over *= (good - above) * (draws - above) / ((above + 1) * (bad - draws + above + 1))
            above += 1
            left -= over
            if left < 0:
                return above
        if below > low:
            under *= below * (bad - draws + below) / ((good - below + 1) * (draws - below + 1))
            below -= 1
            left -= under
            if left < 0:
                return below
    return mode


def communication_matrix(block_sizes: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; the shards' totals differ by one at most."""
    rng = random.Random(seed)
    total = sum(block_sizes)
    room = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = []
    for size in block_sizes:
        row, left, rest = [], size, sum(room)
        for k in range(shards):
            rest -= room[k]
            row.append(hypergeometric(rng, room[k], rest, left))
            left -= row[-1]
        room = [free - sent for free, sent in zip(room, row, strict=True)]
        matrix.append(row)
    return matrix


def _small_table(spark: SparkSession, rows: list[dict[str, object]], schema: str) -> DataFrame:
    """A table of a bounded number of rows from the driver."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def shuffle_into_shards(df: DataFrame, shards: int = 16, seed: int = 0, blocks: int = 1024) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard (from 0, without gaps).

    The result depends only on the rows and the seed, not on how the table is stored
    or which tasks run again.  Rows are ranked by a hash of all their columns; full
    copies of a row can trade places without a difference.  Null values count like
    any other.  An empty table stays empty; input columns called ``shard`` or ``slot``
    are replaced.  The driver holds ``blocks`` times ``shards`` numbers, whatever the size
    of the table.
    """
    columns = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    # Null values leave a hash as it is, so their places are hashed too.
    nulls = F.concat(*[F.col(f"`{c}`").isNull().cast("string") for c in columns])
    row_hash: Column = F.xxhash64(F.lit(seed), nulls, *[f"`{c}`" for c in columns])
    keyed = df.select(*[f"`{c}`" for c in columns], row_hash.alias("_hash"))
    block = F.pmod("_hash", F.lit(blocks)).cast("int")
    sizes = {r["_block"]: r["count"] for r in keyed.groupBy(block.alias("_block")).count().collect()}
    names = sorted(sizes)
    matrix = communication_matrix([sizes[b] for b in names], shards, seed)
    until = [{"_at": b, "_until": [sum(row[: k + 1]) for k in range(shards)]} for b, row in zip(names, matrix, strict=True)]
    bounds = _small_table(df.sparkSession, until, "_at:int,_until:array<bigint>")

    first_order = Window.partitionBy("_block").orderBy(F.xxhash64(F.lit("deal"), "_hash"), "_hash")
    dealt = (
        keyed.withColumn("_block", block)
        .withColumn("_place", F.row_number().over(first_order))
        .join(F.broadcast(bounds), F.col("_block") == F.col("_at"))
        .withColumn("shard", F.size(F.filter("_until", lambda u: u < F.col("_place"))))
        .withColumn("_piece", F.pmod(F.xxhash64(F.lit("piece"), "_hash"), F.lit(blocks)).cast("int"))
        .drop("_block", "_place", "_at", "_until")
    )
    # Pieces times shards rows at most.
    before = Window.partitionBy("_s").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (
        dealt.groupBy(F.col("shard").alias("_s"), F.col("_piece").alias("_p"))
        .count()
        .select("_s", "_p", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    )
    second_order = Window.partitionBy("shard", "_piece").orderBy(F.xxhash64(F.lit("slot"), "_hash"), "_hash")
    return (
        dealt.withColumn("_rank", F.row_number().over(second_order))
        .join(F.broadcast(pieces), (F.col("shard") == F.col("_s")) & (F.col("_piece") == F.col("_p")))
        .select(*[f"`{c}`" for c in columns], "shard", (F.col("_before") + F.col("_rank") - 1).cast("bigint").alias("slot"))
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document in a uniform shuffle into 16 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(table_path(folder, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shuffle_into_shards(documents).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
