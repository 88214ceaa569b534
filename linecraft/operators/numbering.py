"""Global row numbers 1..N in a total order, without a single-partition window.

A plain ``row_number()`` over an unpartitioned window sends every row to one
task, and ``monotonically_increasing_id`` leaves gaps.  Instead the rows are
range-partitioned and sorted on the order key, each row gets its partition
index and position inside the partition, and a tiny table of per-partition
row counts (one row per partition, so its size is bounded by the partition
count, not by the data) turns those into exact offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    name: str = "n",
    distinct_keys: bool = False,
    within: str | None = None,
) -> DataFrame:
    """Add ``name`` = 1..N following ``order`` (ascending), with no gaps or restarts.

    With ``within`` the numbers start again at 1 for each value of that column, which
    must never decrease along ``order`` (such as the date of the time that comes first in it)
    and never be NULL.  A value with very many rows is still spread over many tasks.

    ``order`` must be a unique key of ``df`` (or of its distinct rows when
    ``distinct_keys`` is set, which drops exact copies of rows first).  The tagged rows are checkpointed to
    the session's reliable checkpoint folder, so both passes over them see the
    same partitioning even after a lost executor forces a recomputation.
    """
    order = list(order)
    if distinct_keys:
        # Copies are folded before the range shuffle: the distinct aggregates
        # partially in every task, so a line delivered very many times cannot
        # fill one range partition.
        df = df.distinct()
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright("_row_id", _POSITION_BITS))
    )
    groups = ["_part"] if within is None else ["_part", within]
    position = F.col("_row_id").bitwiseAND(F.lit(_POSITION_MASK))
    per_part = tagged.groupBy(*groups).agg(F.count(F.lit(1)).alias("_rows"), F.min(position).alias("_first"))
    before = Window.partitionBy(*groups[1:]).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")
    numbered = tagged.join(F.broadcast(per_part.select(*groups, offset.alias("_offset"))), groups)
    return numbered.select((F.col("_offset") + position + F.lit(1)).cast("bigint").alias(name), *df.columns)
