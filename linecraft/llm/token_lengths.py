"""Token counts of a corpus at every context limit, from an exact histogram of document lengths."""

from __future__ import annotations

import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.llm.byte_pairs import SPLIT_PATTERN, BytePairs, read_rank_file
from linecraft.llm.columns import add_text_columns
from linecraft.sources.tables import table_path

#: Lengths are summed in blocks of so many, then over the blocks.
BLOCK = 1024


@lru_cache(maxsize=1)
def _encoder(ranks: bytes, pattern: str) -> BytePairs:
    return BytePairs(read_rank_file(ranks), pattern)


def add_token_count(documents: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens``, the length of each whole text in tokens (0 for null and empty ones).

    ``ranks`` is the content of a rank file, so only the driver needs to read it.
    """

    def compute(texts: pa.Array) -> dict[str, object]:
        encoder = _encoder(ranks, pattern)
        return {"n_tokens": [len(encoder.encode(t)) if t else 0 for t in texts.to_pylist()]}

    return add_text_columns(documents, text, compute, "n_tokens bigint", keep)


def length_report(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row for each document length that occurs, taken as a context limit.

    Columns: ``context`` (the length), ``n_documents`` of just that length,
    ``n_longer`` and ``tokens_in_longer`` (documents beyond it), ``truncated_tokens``
    (the corpus total if every document were cut to it) and ``share_within``
    (documents that fit; the first row at or above q is the q-quantile).  Documents
    are counted before the shuffle.  Rows without a length are left out; an empty
    table gives no rows.
    """
    histogram = (
        lengths.where(F.col(length).isNotNull())
        .groupBy(F.col(length).alias("context"))
        .agg(F.count(F.lit(1)).alias("n_documents"))
        .withColumn("_block", F.floor(F.col("context") / BLOCK))
        # It is used twice below, and the texts must not be encoded twice for it.
        .checkpoint()
    )
    tokens = F.col("context") * F.col("n_documents")
    blocks = histogram.groupBy("_block").agg(F.sum("n_documents").alias("_n"), F.sum(tokens).alias("_tokens"))
    # One row per block: as many as the longest document has thousands of tokens.
    later = Window.orderBy(F.col("_block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = blocks.select(
        "_block",
        F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_n_later"),
        F.coalesce(F.sum("_tokens").over(later), F.lit(0)).alias("_tokens_later"),
        F.sum("_n").over(everything).alias("_n_all"),
        F.sum("_tokens").over(everything).alias("_tokens_all"),
    )
    longer = Window.partitionBy("_block").orderBy(F.col("context").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (
        histogram.join(blocks, "_block")
        .withColumn("n_longer", F.col("_n_later") + F.coalesce(F.sum("n_documents").over(longer), F.lit(0)))
        .withColumn("tokens_in_longer", F.col("_tokens_later") + F.coalesce(F.sum(tokens).over(longer), F.lit(0)))
        .select(
            "context",
            "n_documents",
            "n_longer",
            "tokens_in_longer",
            (F.col("_tokens_all") - F.col("tokens_in_longer") + F.col("context") * F.col("n_longer")).alias("truncated_tokens"),
            (1 - F.col("n_longer") / F.col("_n_all")).alias("share_within"),
        )
    )


def token_totals(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Corpus size in tokens at every context limit.

    ``vocabulary`` is a rank file on the driver; by default the byte-level one in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()
    documents = spark.read.parquet(table_path(folder, "documents"))
    return length_report(add_token_count(documents, ranks, keep=[]))
