"""Shared relational helpers: de-duplication, keyed counts and top-k.

All of them aggregate before they shuffle (Spark's partial aggregation), so a
hot key costs one partial row per task instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column] | str | Column) -> list[str | Column]:
    if isinstance(cols, (str, Column)):
        return [cols]
    return list(cols)


def drop_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, for tables whose repeated deliveries are exact copies.

    The landed tables promise that rows sharing their key are identical in
    every column, and every column derived from them is too, so the distinct
    rows are exactly one row per key.  Grouping on all columns plans as a
    hash aggregate with partial de-duplication before the shuffle, whereas
    keeping the first of the other columns would force two full sorts.  The
    shuffle is hash-partitioned on all columns, so even a file or book that
    holds a third of all rows spreads evenly over the tasks.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} not in {df.columns}")
    return df.distinct()


def count_by(df: DataFrame, keys: Sequence[str | Column] | str | Column, name: str = "n") -> DataFrame:
    """Rows per key as ``name`` (bigint)."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties broken by ascending ``key``.

    Planned as a bounded per-partition top-k plus a final merge
    (``TakeOrderedAndProject``), never a full sort.
    """
    return df.orderBy(F.col(measure).desc(), F.col(key).asc()).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str] | str,
    measure: str,
    key: str,
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` in each group, ranked 1..k.

    Ties go to the smaller ``key``.  Spark inserts a partial window-group
    limit before the shuffle, so each task sends at most ``k`` rows per group.
    """
    groups = _cols(group)
    w = Window.partitionBy(*groups).orderBy(F.col(measure).desc(), F.col(key).asc())
    return (
        df.withColumn(rank_name, F.row_number().over(w).cast("int"))
        .where(F.col(rank_name) <= k)
    )


def share_within(df: DataFrame, measure: str, group: Sequence[str] | str | None, name: str) -> DataFrame:
    """Each row's ``measure`` divided by its group's total, as a double.

    Meant for already-aggregated rows (one per status code, per day and
    status, ...), so the window only ever sees a small table.
    """
    w = Window.partitionBy(*_cols(group)) if group else Window.partitionBy()
    total = F.sum(measure).over(w)
    return df.withColumn(name, (F.col(measure) / total).cast("double"))


def add_totals(rows: DataFrame, key: str, measure: str | Column, name: str, share: int = 10_000) -> DataFrame:
    """Add ``name``, the sum of ``measure`` over all rows with the same ``key``, where some keys have very many rows.

    A plain join would send all rows of a frequent word to one task.  Keys that hold more than one in
    ``share`` rows are therefore broadcast with their totals (there are fewer than ``share`` of them), and
    only the rows of other keys are shuffled.  ``rows`` is read three times and should be checkpointed.  Rows with a NULL key are left out.
    """
    measure = F.col(measure) if isinstance(measure, str) else measure
    totals = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum(measure).alias(name), F.count(F.lit(1)).alias("_rows")).checkpoint()
    n_rows = totals.agg(F.sum("_rows")).first()[0] or 0
    is_frequent = F.col("_rows") * share > n_rows
    frequent = F.broadcast(totals.where(is_frequent).drop("_rows"))
    others = rows.join(frequent, key, "left_anti").join(totals.where(~is_frequent).drop("_rows"), key)
    return rows.join(frequent, key).unionByName(others).select(*rows.columns, name)


def approx_quantiles(
    df: DataFrame,
    value: str,
    fractions: dict[str, float],
    by: Sequence[str | Column] = (),
    k: int = 2000,
    fan_in: int = 1024,
) -> DataFrame:
    """Approximate quantiles of ``value`` (per ``by`` group), each a value that occurs in the data.

    Every task folds its rows into one KLL sketch per group (``k`` = 2000
    keeps the rank error near 0.2%).  The sketches are merged as a tree: a
    first aggregation keyed by the task's partition number modulo ``fan_in``
    merges them in parallel, and only ``fan_in`` merged sketches per group
    reach the last step, however many tasks read the input.  Groups without
    values get NULL.  ``fractions`` maps output column names to ranks in [0, 1].
    """
    groups = [F.col(g) if isinstance(g, str) else g for g in _cols(by)]
    level1 = df.where(F.col(value).isNotNull()).groupBy(
        *groups, (F.spark_partition_id() % fan_in).alias("_fan")
    ).agg(
        F.kll_sketch_agg_double(F.col(value).cast("double"), k).alias("_sketch"),
        F.count(F.lit(1)).alias("_n"),
    )
    keys = [c for c in level1.columns if c not in ("_fan", "_sketch", "_n")]
    merged = level1.groupBy(*keys).agg(
        F.kll_merge_agg_double("_sketch", k).alias("_sketch"), F.sum("_n").alias("_n")
    )
    return merged.select(
        *keys,
        *[
            F.when(F.col("_n") > 0, F.kll_sketch_get_quantile_double("_sketch", F.lit(float(q)))).alias(name)
            for name, q in fractions.items()
        ],
    )


def approx_distinct(
    df: DataFrame,
    value: str,
    name: str,
    by: Sequence[str | Column] = (),
    lg_k: int = 14,
    fan_in: int = 1024,
) -> DataFrame:
    """Estimated number of distinct ``value`` (per ``by`` group) as a double; 0 when there are none.

    Each task builds one HyperLogLog sketch per group (``lg_k`` = 14 gives a
    relative standard error near 0.8%).  As with the quantile sketches, a
    first union keyed by the task's partition number modulo ``fan_in`` merges
    them in parallel, so the final union per group reads at most ``fan_in``
    sketches however many tasks there were.
    """
    groups = [F.col(g) if isinstance(g, str) else g for g in _cols(by)]
    level1 = df.where(F.col(value).isNotNull()).groupBy(
        *groups, (F.spark_partition_id() % fan_in).alias("_fan")
    ).agg(F.hll_sketch_agg(value, lg_k).alias("_sketch"))
    keys = [c for c in level1.columns if c not in ("_fan", "_sketch")]
    merged = level1.groupBy(*keys).agg(F.hll_union_agg("_sketch").alias("_sketch"))
    estimate = F.coalesce(F.hll_sketch_estimate("_sketch").cast("double"), F.lit(0.0))
    return merged.select(*keys, estimate.alias(name))
