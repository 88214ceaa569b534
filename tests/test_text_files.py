"""Reading and numbering plain text files split into many pieces, and writing them back."""

import os

from pyspark.sql import functions as F

from linecraft.plans import text_jobs
from linecraft.sources import read_lines


def _write_files(folder):
    expected = []
    for f in range(3):
        lines = [f"file {f} line {i}" if i % 7 else "" for i in range(4000 + 500 * f)]
        with open(os.path.join(folder, f"part-{f}.txt"), "w") as out:
            out.write("\n".join(lines) + "\n")
        expected += lines
    return expected


def test_numbering_follows_file_order_over_many_splits(spark, workdir):
    src = os.path.join(workdir, "text")
    os.makedirs(src)
    expected = _write_files(src)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        assert read_lines(spark, src).rdd.getNumPartitions() > 6
        out = os.path.join(workdir, "numbered")
        numbered = text_jobs.number_text_files(spark, src, out)
        got = [r["text"] for r in numbered.orderBy("n").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [f"{i + 1}\t{line}" for i, line in enumerate(expected)]
    back = spark.read.text(out).select(F.split("value", "\t", 2)[0].cast("bigint").alias("n"))
    assert back.count() == len(expected)
    assert back.agg(F.min("n"), F.max("n")).collect()[0] == (1, len(expected))
