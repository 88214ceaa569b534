"""From raw documents to training shards, in five stages.

Each stage reads what the one before it has written, so a run that loses executors
repeats single tasks and never an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm.decontaminate import find_passages
from linecraft.llm.mixing import mix_documents
from linecraft.llm.quality import judge
from linecraft.llm.sharding import shuffle_into_shards
from linecraft.llm.similar import group_similar, split_by_ids
from linecraft.session import fresh_work_dir
from linecraft.sources.tables import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_columns_aside(docs: DataFrame, used: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``work`` returns, with the columns of ``docs`` as they came.

    ``work`` sees the ``used`` columns only.  The others travel in one column of their own, so what it computes can't replace them.
    """
    others = [c for c in docs.columns if c not in used]
    aside = [F.struct(*[f"`{c}`" for c in others]).alias("_others")] if others else []
    done = work(docs.select(*used, *aside))
    return done.select(*[F.col("_others").getField(c).alias(c) if c in others else c for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that fail the quality rules."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return with_columns_aside(docs, ["doc_id", "text", "lang"], lambda d: judge(d, labels).where("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share most of their five-word shingles, keep the one with the smallest id.

    Another text under the same id stays.  Where there are any, documents are grouped by a key of id and text instead.
    Otherwise only documents that may have to go are shuffled with their texts.
    """
    texts_of_id = docs.groupBy("doc_id").agg(F.count_distinct(F.xxhash64("text")).alias("n"), F.count(F.lit(1)).alias("n_rows"))
    if texts_of_id.where("n > 1 OR doc_id IS NULL").isEmpty():
        copies = group_similar(docs, width=5, percent=80).where("component_id != doc_id").select("doc_id").checkpoint()
        repeated = texts_of_id.where("n_rows > 1").select("doc_id")
        doubtful, single = split_by_ids(docs, "doc_id", copies.union(repeated))
        return doubtful.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns).union(single)
    keyed = docs.withColumn("_document", F.xxhash64("doc_id", "text"))
    groups = group_similar(keyed, key="_document", width=5, percent=80).select("_document", "component_id").distinct()
    members = keyed.select("_document", "doc_id").distinct().join(groups, "_document")
    kept = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "_document")).alias("first")).select("first._document")
    return keyed.join(kept, "_document", "left_semi").dropDuplicates(["_document"]).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that repeat a passage of the benchmark."""
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    return with_columns_aside(docs, ["doc_id", "text"], lambda d: find_passages(d, benchmark).where("n_hit = 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in training order; a source that is to weigh more repeats its documents."""
    return with_columns_aside(docs, ["doc_id", "text", "source"], mix_documents)


def shuffle_to_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the documents to 16 shards of equal row counts."""
    return shuffle_into_shards(docs, shards=16)


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixture", mix_sources),
    ("sharding", shuffle_to_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the landed ``documents``; returns them with their ``shard`` and ``slot``.

    The stages' tables are written below the session's shared checkpoint folder.
    """
    docs = spark.read.parquet(table_path(folder, "documents"))
    work = fresh_work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(path := f"{work}/{number}")
        docs = spark.read.parquet(path)
    return docs
