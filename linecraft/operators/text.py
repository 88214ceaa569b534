"""Text operators: cleaning, tokenizing, word statistics, indexes and anagram classes.

Book lines arrive as ``(book_id, line_no, line)``.  Words are the cleaned
tokens: everything but ASCII letters, digits and whitespace is deleted, the
rest lower-cased and stripped, then split at single spaces with empty tokens
dropped.  Raw tokens keep case, punctuation and empty tokens.

Counts are computed with partial aggregation, so a very frequent word costs
one partial row per task.  Jobs whose answer does not depend on how often a
line occurs (vocabulary size, distinct words, anagram classes) may skip the
de-duplication of repeated line deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.functions.text import (
    char_signature,
    clean_tokens,
    format_count,
    is_anagram,
    normalize_text,
    pluralize,
    raw_tokens,
    strip_whitespace,
    word_length,
)
from linecraft.operators.common import add_totals, approx_distinct, count_by, drop_copies, top_k, top_k_per_group
from linecraft.operators.numbering import number_rows

BOOK_LINE_KEY = ["book_id", "line_no"]

# Postings are sorted in blocks of 2**POSTING_BLOCK_BITS consecutive line
# numbers before the blocks of one word are concatenated, so no single task
# sorts a whole posting list.
POSTING_BLOCK_BITS = 16


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (book_id, line_no): repeated deliveries are exact copies."""
    return drop_copies(lines, BOOK_LINE_KEY)


def normalize_lines(lines: DataFrame) -> DataFrame:
    """``book_id, line_no, clean``: the cleaned text of every line."""
    return lines.select("book_id", "line_no", normalize_text(F.col("line")).alias("clean"))


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """One row per cleaned word with its line and 1-based position among the line's words."""
    return lines.select(
        "book_id",
        "line_no",
        F.posexplode(clean_tokens(F.col("line"))).alias("token_no", "word"),
    ).select("book_id", "line_no", (F.col("token_no") + 1).cast("int").alias("token_no"), "word")


def words(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per cleaned word occurrence, keeping the ``keep`` columns."""
    return lines.select(*keep, F.explode(clean_tokens(F.col("line"))).alias("word"))


def raw_words(lines: DataFrame) -> DataFrame:
    """One row per raw space-separated token, empty tokens included."""
    return lines.select(F.explode(raw_tokens(F.col("line"))).alias("word"))


def word_count_raw(lines: DataFrame) -> DataFrame:
    """``word, n`` over raw space-separated tokens: case, punctuation and empty tokens kept."""
    return count_by(raw_words(lines), "word")


def word_counts(word_rows: DataFrame) -> DataFrame:
    """Occurrences per word."""
    return count_by(word_rows, "word")


def with_rendered(counts: DataFrame) -> DataFrame:
    """Add ``rendered`` = ``word:<TAB>n``."""
    return counts.withColumn("rendered", format_count(F.col("word"), F.col("n")))


def format_counts(counts: DataFrame) -> DataFrame:
    """One printable ``word:<TAB>n`` line per count, as a ``line`` column ready for a text sink."""
    return counts.select(format_count(F.col("word"), F.col("n")).alias("line"))


def top_words(word_rows: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most frequent words, ties by word."""
    return top_k(word_counts(word_rows), "n", "word", k)


def unique_word_count(word_rows: DataFrame) -> DataFrame:
    """Exact number of distinct words (0 when there are none)."""
    return word_rows.agg(F.count_distinct("word").alias("unique_words"))


def approx_vocabulary_size(word_rows: DataFrame) -> DataFrame:
    """Estimated number of distinct words, from HyperLogLog sketches merged as a tree."""
    return approx_distinct(word_rows, "word", "unique_words")


def mean_word_frequency(word_rows: DataFrame) -> DataFrame:
    """Total words, distinct words and their ratio (NULL when there are no words)."""
    return word_rows.agg(
        F.count(F.lit(1)).alias("total_words"), F.count_distinct("word").alias("unique_words")
    ).select(
        "total_words",
        "unique_words",
        F.try_divide(F.col("total_words").cast("double"), F.col("unique_words").cast("double")).alias("mean_frequency"),
    )


def plural_word_lengths(word_rows: DataFrame) -> DataFrame:
    """Naive plural of every distinct word and the plural's length."""
    distinct = word_rows.select("word").distinct()
    plural = pluralize(F.col("word"))
    return distinct.select("word", plural.alias("plural"), word_length(plural).alias("plural_length"))


def word_length_distribution(word_rows: DataFrame) -> DataFrame:
    """Word occurrences and distinct words per word length."""
    return (
        word_rows.groupBy(word_length(F.col("word")).alias("length"))
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("word").alias("distinct_words"))
        .orderBy("length")
    )


def book_word_stats(lines: DataFrame) -> DataFrame:
    """Per book: lines, word occurrences, distinct words and mean occurrences per distinct word.

    Both sides are aggregated by ``book_id`` before they meet, so the join
    works on one row per book and each side is already partitioned on it.
    """
    per_book_lines = count_by(lines, "book_id", "lines")
    per_book_words = words(lines, "book_id").groupBy("book_id").agg(
        F.count(F.lit(1)).alias("total_words"), F.count_distinct("word").alias("unique_words")
    )
    joined = per_book_lines.join(per_book_words, "book_id", "left")
    total = F.coalesce(F.col("total_words"), F.lit(0)).cast("bigint")
    unique = F.coalesce(F.col("unique_words"), F.lit(0)).cast("bigint")
    return joined.select(
        "book_id",
        F.col("lines").cast("bigint").alias("lines"),
        total.alias("total_words"),
        unique.alias("unique_words"),
        F.try_divide(total.cast("double"), unique.cast("double")).alias("mean_frequency"),
    )


def top_words_per_book(lines: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most frequent words of each book, ranked."""
    counts = count_by(words(lines, "book_id"), ["book_id", "word"])
    return top_k_per_group(counts, "book_id", "n", "word", k).select("book_id", "rank", "word", "n")


def word_book_index(lines: DataFrame) -> DataFrame:
    """Per word: total occurrences, number of books and the sorted book ids."""
    per_book = count_by(words(lines, "book_id"), ["word", "book_id"])
    return per_book.groupBy("word").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.count(F.lit(1)).alias("n_books"),
        F.sort_array(F.collect_list("book_id")).alias("book_ids"),
    )


def book_word_weights(lines: DataFrame) -> DataFrame:
    """How characteristic each word is of each book (TF-IDF): ``book_id, word, n, n_books, weight``.

    ``weight`` is the word's share of the book's words times the natural logarithm of how many times
    fewer books have the word than have any; a word found in every book weighs 0.
    """
    counts = count_by(words(lines, "book_id"), ["book_id", "word"]).checkpoint()
    n_books = counts.agg(F.count_distinct("book_id")).first()[0]
    known = add_totals(add_totals(counts, "word", F.lit(1), "n_books"), "book_id", "n", "_book_words")
    weight = F.col("n") / F.col("_book_words") * F.log(F.lit(n_books) / F.col("n_books"))
    return known.select("book_id", "word", "n", F.col("n_books").cast("bigint").alias("n_books"), weight.alias("weight"))


def word_collocations(lines: DataFrame) -> DataFrame:
    """Neighbouring words of a line: ``first_word, second_word``, how often (``n``) and ``lift``.

    ``lift`` is how many times more often the pair occurs than if both words were placed by chance.
    """
    tokens = lines.select(clean_tokens(F.col("line")).alias("t")).where(F.size("t") > 1)
    n_pairs = F.size("t") - 1
    neighbours = F.arrays_zip(F.slice("t", 1, n_pairs).alias("first_word"), F.slice("t", 2, n_pairs).alias("second_word"))
    pairs = count_by(tokens.select(F.inline(neighbours)), ["first_word", "second_word"]).checkpoint()
    total = pairs.agg(F.sum("n")).first()[0] or 0
    known = add_totals(add_totals(pairs, "first_word", "n", "_first"), "second_word", "n", "_second")
    lift = F.col("n") * F.lit(float(total)) / (F.col("_first").cast("double") * F.col("_second"))
    return known.select("first_word", "second_word", "n", lift.alias("lift"))


def repeated_line_texts(lines: DataFrame) -> DataFrame:
    """Stripped, non-empty line texts found in two or more books."""
    texts = lines.select("book_id", strip_whitespace(F.col("line")).alias("text")).where(F.col("text") != "")
    return (
        texts.groupBy("text")
        .agg(F.count_distinct("book_id").alias("n_books"), F.count(F.lit(1)).alias("n_lines"))
        .where(F.col("n_books") >= 2)
    )


def anagram_groups(word_rows: DataFrame) -> DataFrame:
    """Classes of two or more distinct words made of the same characters.

    Words are grouped on their sorted-character signature; no pairs are
    formed, so the work is linear in the vocabulary.
    """
    distinct = word_rows.select("word").distinct()
    return (
        distinct.groupBy(char_signature(F.col("word")).alias("signature"))
        .agg(F.count(F.lit(1)).alias("n_words"), F.sort_array(F.collect_list("word")).alias("words"))
        .where(F.col("n_words") >= 2)
    )


def anagram_pair_check(pairs: DataFrame) -> DataFrame:
    """``pair_id, is_anagram`` for every string pair (NULL when either string is NULL)."""
    return pairs.select("pair_id", is_anagram(F.col("a"), F.col("b")).alias("is_anagram"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Number distinct book lines 1..N in (book_id, line_no) order: ``n, book_id, line_no, line``.

    Copies are dropped inside the same range shuffle that orders the lines.
    """
    return number_rows(lines.select(*BOOK_LINE_KEY, "line"), BOOK_LINE_KEY, "n", distinct_keys=True)


def number_file_lines(positioned: DataFrame) -> DataFrame:
    """Number lines read with ``read_lines(..., with_position=True)`` 1..N in file order.

    Files are taken in path order and lines in their order inside each file,
    however many splits the files were read in: ``file_block_start`` orders
    the splits of a file and ``pos`` the lines inside a split.
    """
    order = ["file_name", "file_block_start", "pos"]
    return number_rows(positioned.select(*order, "line"), order, "n").select("n", "file_name", "line")


def numbered_text(numbered: DataFrame) -> DataFrame:
    """``n, book_id, line_no, text`` with ``text`` = number, tab, line."""
    return numbered.select(
        "n", "book_id", "line_no", F.concat(F.col("n").cast("string"), F.lit("\t"), F.col("line")).alias("text")
    )


def inverted_index_postings(numbered: DataFrame) -> DataFrame:
    """Distinct ``(word, line_no)`` postings: the scalable form of the index, one row each."""
    return numbered.select(
        F.col("n").alias("line_no"), F.explode(F.array_distinct(clean_tokens(F.col("line")))).alias("word")
    ).select("word", "line_no")


def inverted_index(numbered: DataFrame) -> DataFrame:
    """Per word: ``n_lines`` and the ascending distinct line numbers it occurs on.

    Postings are first sorted in blocks of ``2**POSTING_BLOCK_BITS``
    consecutive line numbers (many small parallel sorts); a word's row then
    only concatenates its already sorted blocks in block order.
    """
    postings = inverted_index_postings(numbered)
    blocks = postings.groupBy("word", F.shiftright("line_no", POSTING_BLOCK_BITS).alias("block")).agg(
        F.sort_array(F.collect_list("line_no")).alias("ids")
    )
    index = blocks.groupBy("word").agg(
        F.array_sort(F.collect_list(F.struct("block", "ids"))).alias("blocks")
    )
    line_nos = F.flatten(F.transform(F.col("blocks"), lambda b: b["ids"]))
    return index.select("word", F.size(line_nos).cast("bigint").alias("n_lines"), line_nos.alias("line_nos"))
