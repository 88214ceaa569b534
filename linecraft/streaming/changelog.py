"""Idempotent micro-batch sinks and the current view of a running aggregate.

A running aggregate in ``update`` mode emits, per micro-batch, the keys whose
values changed.  Each batch is written to its own ``batch_id=N`` folder with
overwrite, so replaying a batch after a failure rewrites the same folder
instead of appending twice.  The current result is, per key, the row of the
latest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.sources import read_if_exists


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each micro-batch to ``<path>/batch_id=<id>`` (replay-safe)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def split_batch_writer(valid_path: str, rejected_path: str, split: Callable[[DataFrame], tuple[DataFrame, DataFrame]]):
    """foreachBatch function writing the two halves of ``split(batch)`` to two replay-safe sinks."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            valid, rejected = split(batch)
            valid.write.mode("overwrite").parquet(f"{valid_path}/batch_id={batch_id}")
            rejected.write.mode("overwrite").parquet(f"{rejected_path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return write


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows written by a batch writer, with their ``batch_id``.

    ``schema`` (without ``batch_id``) lets the reader return an empty table
    before the first batch has been written.
    """
    if schema is None:
        return spark.read.option("basePath", path).parquet(path)
    stored = read_if_exists(spark, path)
    return stored if stored is not None else spark.createDataFrame([], f"{schema}, batch_id int")


def current_values(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the values of the latest batch that changed it."""
    values = [c for c in changes.columns if c not in (*keys, "batch_id")]
    return (
        changes.groupBy(*keys)
        .agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
        .select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
    )


def _latest_snapshot(spark: SparkSession, snapshots: str):
    stored = read_if_exists(spark, snapshots)
    if stored is None:
        return None
    upto = stored.agg(F.max("upto")).first()[0]
    if upto is None:
        return None
    return stored.where(F.col("upto") == upto).drop("upto"), upto


def current_view(
    spark: SparkSession, changes: str, keys: Sequence[str], schema: str, snapshots: str | None = None
) -> DataFrame:
    """Current values per key from the latest snapshot (if any) plus the change sets written after it."""
    batches = read_batches(spark, changes, schema)
    if snapshots is not None:
        latest = _latest_snapshot(spark, snapshots)
        if latest is not None:
            base, upto = latest
            batches = base.withColumn("batch_id", F.lit(upto).cast("int")).unionByName(
                batches.where(F.col("batch_id") > upto)
            )
    return current_values(batches, keys)


def compact_changes(
    spark: SparkSession, changes: str, keys: Sequence[str], schema: str, snapshots: str
) -> int | None:
    """Fold every change set written so far into a new snapshot ``<snapshots>/upto=<last batch>``.

    Later views then read the snapshot and only the change sets after it,
    instead of every micro-batch since the start.  Run it between triggers
    (for example after an ``availableNow`` run), when no batch is being
    written.  Returns the last batch folded in, or None when there is nothing.
    """
    upto = read_batches(spark, changes, schema).agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    latest = _latest_snapshot(spark, snapshots)
    if latest is not None and latest[1] >= upto:
        return latest[1]
    view = current_view(spark, changes, keys, schema, snapshots)
    view.write.mode("errorifexists").parquet(f"{snapshots}/upto={upto}")
    return upto
