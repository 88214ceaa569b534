"""Book-text jobs: from the raw ``book_lines`` table to word statistics and indexes.

Every job counts each distinct (book_id, line_no) once.  Jobs whose answer
cannot change when a repeated line is seen twice (distinct words, anagram
classes, vocabulary estimates) read the lines without the de-duplicating
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.operators import text as ops
from linecraft.sources import read_lines, read_table, write_lines

#: Parts of a stored inverted index; a lookup reads one.
POSTING_BUCKETS = 64


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "book_lines")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return ops.distinct_lines(_raw(spark, folder))


def normalize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned text of every distinct book line."""
    return ops.normalize_lines(_lines(spark, folder))


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per cleaned word occurrence with its book, line and position."""
    return ops.tokenize_lines(_lines(spark, folder))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every cleaned word."""
    return ops.word_counts(ops.words(_lines(spark, folder)))


def top_words_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The 15 most frequent cleaned words with ``word:<TAB>count`` lines, in rank order.

    With ``output`` the rendered lines are also written there as text.
    """
    report = ops.with_rendered(ops.top_words(ops.words(_lines(spark, folder)), 15))
    if output is not None:
        # at most k rows: one sorted file keeps the rank order on disk
        write_lines(report.orderBy(F.col("n").desc(), "word").coalesce(1), output, "rendered")
    return report


def raw_word_count_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Counts of raw space-separated tokens (case, punctuation and empty tokens kept), rendered.

    With ``output`` the rendered lines are also written there as text.
    """
    report = ops.with_rendered(ops.word_count_raw(_lines(spark, folder)))
    if output is not None:
        write_lines(report, output, "rendered")
    return report


def unique_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact vocabulary size."""
    return ops.unique_word_count(ops.words(_raw(spark, folder)))


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated vocabulary size in fixed memory."""
    return ops.approx_vocabulary_size(ops.words(_raw(spark, folder)))


def mean_word_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Total words, distinct words and mean occurrences per distinct word."""
    return ops.mean_word_frequency(ops.words(_lines(spark, folder)))


def plural_word_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Naive plural and its length for every distinct word."""
    return ops.plural_word_lengths(ops.words(_raw(spark, folder)))


def word_length_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Word occurrences and distinct words per length."""
    return ops.word_length_distribution(ops.words(_lines(spark, folder)))


def book_word_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per book: lines, word occurrences, distinct words, mean frequency."""
    return ops.book_word_stats(_lines(spark, folder))


def top_words_per_book(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 most frequent words of each book."""
    return ops.top_words_per_book(_lines(spark, folder))


def word_book_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per word: total occurrences and the books containing it."""
    return ops.word_book_index(_lines(spark, folder))


def book_word_weights(spark: SparkSession, folder: str) -> DataFrame:
    """How characteristic each word is of each book (TF-IDF)."""
    return ops.book_word_weights(_lines(spark, folder))


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Which words stand next to each other more often than chance would have it."""
    return ops.word_collocations(_lines(spark, folder))


def repeated_line_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Line texts shared by two or more books."""
    return ops.repeated_line_texts(_lines(spark, folder))


def anagram_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of two or more distinct book words that are anagrams of one another."""
    return ops.anagram_groups(ops.words(_raw(spark, folder)))


def anagram_pair_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each string pair of ``word_pairs`` is an anagram pair."""
    return ops.anagram_pair_check(read_table(spark, folder, "word_pairs"))


def numbered_lines_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Number all distinct book lines 1..N in (book_id, line_no) order as ``n<TAB>line``.

    With ``output`` the text lines are written to that new folder; the job
    fails without writing if it already exists.
    """
    numbered = ops.numbered_text(ops.number_lines(read_table(spark, folder, "book_lines")))
    if output is not None:
        write_lines(numbered, output, "text")
    return numbered


def inverted_index_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """For every cleaned word, the sorted distinct corpus line numbers it occurs on.

    With ``output`` the index is also written there as a Parquet table.
    """
    index = ops.inverted_index(ops.number_lines(read_table(spark, folder, "book_lines")))
    if output is not None:
        index.write.mode("errorifexists").parquet(output)
    return index


def top_words_postings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The inverted index as one row per word and line, however frequent the word is.

    With ``output`` the rows are written there, partitioned by ``bucket``, so that
    ``lines_with_word`` reads one bucket only.
    """
    postings = ops.inverted_index_postings(ops.number_lines(read_table(spark, folder, "book_lines")))
    bucketed = postings.withColumn("bucket", _word_bucket(F.col("word")))
    if output is not None:
        bucketed.write.mode("errorifexists").partitionBy("bucket").parquet(output)
        return spark.read.parquet(output).select(*bucketed.columns)
    return bucketed


def _word_bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(POSTING_BUCKETS)).cast("int")


def lines_with_word(spark: SparkSession, postings: str, word: str) -> DataFrame:
    """``line_no`` of the lines that hold ``word``, from postings that ``top_words_postings`` wrote."""
    bucket = spark.range(1).select(_word_bucket(F.lit(word))).first()[0]
    return spark.read.parquet(postings).where((F.col("bucket") == bucket) & (F.col("word") == word)).select("line_no")


def number_text_files(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Number the lines of plain text files 1..N in file order as ``n<TAB>line``.

    ``path`` is a text file, folder or glob.  With ``output`` the numbered
    lines are written there as text; the job fails without writing if it exists.
    """
    numbered = ops.number_file_lines(read_lines(spark, path, with_position=True))
    text = numbered.select("n", "file_name", F.concat(F.col("n").cast("string"), F.lit("\t"), F.col("line")).alias("text"))
    if output is not None:
        write_lines(text, output, "text")
    return text
