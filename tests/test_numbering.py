"""Global numbering is exactly 1..N in key order whatever the partitioning."""

import random

from pyspark.sql import functions as F

from linecraft.operators.numbering import number_rows


def test_numbers_span_many_partitions(spark):
    rng = random.Random(7)
    keys = [(rng.randrange(50), i) for i in range(5000)]
    rows = [(b, i, f"line {b}-{i}") for b, i in keys]
    df = spark.createDataFrame(rows, "book_id bigint, line_no bigint, line string").repartition(13)
    copies = df.limit(40)
    numbered = number_rows(df.unionByName(copies), ["book_id", "line_no"], distinct_keys=True)
    got = [(r["n"], r["book_id"], r["line_no"]) for r in numbered.collect()]
    got.sort()
    want = sorted(set((b, i) for b, i in keys))
    assert [n for n, _, _ in got] == list(range(1, len(want) + 1))
    assert [(b, i) for _, b, i in got] == want


def test_empty_input(spark):
    df = spark.createDataFrame([], "k bigint, v string")
    assert number_rows(df, ["k"]).count() == 0


def test_no_single_partition_window_over_rows(spark):
    df = spark.range(1000).withColumnRenamed("id", "k").withColumn("v", F.lit("x"))
    plan = number_rows(df, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
