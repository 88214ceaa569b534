"""How visitors move between pages: steps from page to page, and links that lead nowhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linecraft.operators.weblog import wall_seconds

#: A host's requests are ordered in slices of so many seconds.
SLICE_SECONDS = 600


def page_steps(records: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """``host, from_endpoint, to_endpoint`` for each request that the same host follows with another one.

    A host's requests are ordered by ``time, file_name, pos``; a step takes at most
    ``gap_seconds``.  Records without a time are left out.

    Sorting whole hosts would leave a relay that sends a third of all requests to one task.
    Requests are therefore ordered within slices of ``SLICE_SECONDS``; then the first and the last
    request of each slice are ordered per host, which links the slices up.
    """
    order = ["time", "file_name", "pos"]
    seconds = wall_seconds(F.col("time"))
    timed = records.where(F.col("time").isNotNull()).select(
        "host", *order, "endpoint", seconds.alias("secs"), F.floor(seconds / SLICE_SECONDS).alias("slice")
    )
    follower = F.struct("endpoint", "secs")
    in_slice = Window.partitionBy("host", "slice").orderBy(*order)
    placed = timed.select("*", F.lead(follower).over(in_slice).alias("next"), F.row_number().over(in_slice).alias("place"))
    # The others stay in their slice, so that one pass serves both and the log is parsed once.
    inner = F.col("next").isNotNull() & (F.col("place") > 1)
    across = Window.partitionBy("host", F.when(inner, F.col("slice"))).orderBy(*order)
    return (
        placed.withColumn("next", F.coalesce("next", F.lead(follower).over(across)))
        .where(F.col("next.secs") - F.col("secs") <= gap_seconds)
        .select("host", F.col("endpoint").alias("from_endpoint"), F.col("next.endpoint").alias("to_endpoint"))
    )


def page_transitions(records: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per pair of pages, the steps from the first to the second (``n``) and the ``hosts`` that took them."""
    per_host = page_steps(records, gap_seconds).groupBy("from_endpoint", "to_endpoint", "host").agg(F.count(F.lit(1)).alias("n"))
    return per_host.groupBy("from_endpoint", "to_endpoint").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("hosts"))


def broken_link_sources(records: DataFrame) -> DataFrame:
    """Per referrer and missing page (404), the requests ``n`` that came that way and the ``last_time`` of one.

    Requests without a referrer, or with ``-`` in its place, are left out.
    """
    return (
        records.where((F.col("status_code") == 404) & F.col("referrer").isNotNull() & (F.col("referrer") != "-"))
        .groupBy("referrer", "endpoint")
        .agg(F.count(F.lit(1)).alias("n"), F.max("time").alias("last_time"))
    )
