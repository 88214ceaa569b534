"""Find passages of test sets inside training documents.

Every piece of training text gets an FM-index: the Burrows-Wheeler transform of
its word sequence, with ranks from a wavelet matrix.  All windows of the test
phrases are searched backwards at once, their occurrences are located through
sampled suffix positions, and overlapping ones are merged into spans.

A word that no test phrase contains cannot be part of a match.  Such words split
the text, and only the stretches between them that are long enough to hold a
window enter the index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm.columns import add_text_columns
from linecraft.llm.words import ALPHANUMERIC, split_words
from linecraft.sources.tables import table_path

#: Test phrases are searched in blocks of at most so many words, which bounds what a task holds.
BLOCK_WORDS = 1_000_000
#: Every so many words the index keeps a suffix position.
SAMPLE_STEP = 8

SPANS = "array<struct<first_word:bigint,end_word:bigint>>"


class Phrases(NamedTuple):
    """One block of test phrases: its vocabulary, and windows of vocabulary places by their length."""

    vocabulary: np.ndarray
    windows: dict[int, tuple[np.ndarray, np.ndarray]]  # length -> (windows x length, item of each)
    items: np.ndarray


class FmIndex:
    """Backward search over a sequence of symbols 1..n, in which 0 ends each stretch."""

    def __init__(self, symbols: np.ndarray, alphabet: int) -> None:
        n = len(symbols)
        order = _suffix_order(symbols)
        before = np.roll(symbols, 1)[order]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=alphabet + 1))])
        self.bits = max(1, int(alphabet).bit_length())
        self.last_column = before
        self.levels = []
        row = before
        for bit in reversed(range(self.bits)):
            ones = ((row >> bit) & 1).astype(bool)
            count = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, count, n - int(count[-1])))
            row = np.concatenate([row[~ones], row[ones]])
        # Stretch beginnings are always sampled, so a walk never crosses from one stretch into another.
        sampled = (order % SAMPLE_STEP == 0) | (before == 0)
        self.position = np.where(sampled, order, -1)

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the last column above the row."""
        low = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            low = np.where(one, zeros + ones[low], low - ones[low])
            row = np.where(one, zeros + ones[row], row - ones[row])
        return row - low

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each pattern (a row of ``patterns``)."""
        low = np.zeros(len(patterns), dtype=np.int64)
        high = np.full(len(patterns), len(self.last_column), dtype=np.int64)
        live = np.arange(len(patterns))
        for k in reversed(range(patterns.shape[1])):
            symbol = patterns[live, k]
            low[live] = self.first[symbol] + self.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.rank(symbol, high[live])
            live = live[low[live] < high[live]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the sequence the suffixes in these rows begin."""
        rows, found, steps = rows.copy(), np.zeros(len(rows), dtype=np.int64), 0
        live = np.arange(len(rows))
        while len(live):
            at = self.position[rows[live]]
            found[live[at >= 0]] = at[at >= 0] + steps
            live = live[at < 0]
            symbol = self.last_column[rows[live]]
            rows[live] = self.first[symbol] + self.rank(symbol, rows[live])
            steps += 1
        return found


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffixes in order, by doubling the compared length; each 0 counts as smaller than all later ones."""
    n = len(symbols)
    ends = np.flatnonzero(symbols == 0)
    rank = symbols.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    length = 1
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[:-length] = rank[length:] + 1
        key = rank * (n + int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        rising = np.concatenate([[0], np.diff(key[order]) != 0])
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(rising)
        if rising.sum() == n - 1:
            return order
        length *= 2


def _phrase_blocks(phrases: DataFrame, item: str, text: str, window: int) -> Iterator[Phrases]:
    """The test phrases in blocks of bounded size, read one partition at a time."""
    held, size = [], 0
    for name, hashes in _phrase_words(phrases, item, text):
        if held and size + len(hashes) > BLOCK_WORDS:
            yield _phrases(held, window)
            held, size = [], 0
        held.append((name, hashes))
        size += len(hashes)
    yield _phrases(held, window)


def _phrase_words(phrases: DataFrame, item: str, text: str) -> Iterator[tuple[str, np.ndarray]]:
    rows = phrases.select(F.col(item).cast("string"), F.col(text)).where(F.col(item).isNotNull())
    for name, words in rows.toLocalIterator():
        hashes = split_words(pa.array([words], pa.string()), ALPHANUMERIC).hashes
        if len(hashes):
            yield name, hashes


def _phrases(items: list[tuple[str, np.ndarray]], window: int) -> Phrases:
    vocabulary = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *[h for _, h in items]]))
    by_length: dict[int, tuple[list[np.ndarray], list[int]]] = {}
    for k, (_, hashes) in enumerate(items):
        places = np.searchsorted(vocabulary, hashes) + 1
        size = min(window, len(places))
        rows, owners = by_length.setdefault(size, ([], []))
        found = np.lib.stride_tricks.sliding_window_view(places, size)
        rows.append(found)
        owners += [k] * len(found)
    windows = {size: (np.concatenate(rows), np.array(owners)) for size, (rows, owners) in by_length.items()}
    return Phrases(vocabulary, windows, np.array([name for name, _ in items], dtype=object))


def _search(texts: pa.Array, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word counts of the texts, which words are hit, and the (text, item) pairs that match."""
    words = split_words(texts, ALPHANUMERIC)
    hit = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    none = np.zeros(0, dtype=np.int64)
    if not len(words.hashes) or not len(phrases.vocabulary):
        return words.first, hit[:-1] > 0, none, none
    place = np.searchsorted(phrases.vocabulary, words.hashes)
    place[place == len(phrases.vocabulary)] = 0
    known = phrases.vocabulary[place] == words.hashes
    # Stretches of known words inside one text.
    cut = np.zeros(len(known) + 1, dtype=bool)
    cut[words.first] = True
    begins = np.flatnonzero(known & (cut[:-1] | ~np.concatenate([[False], known[:-1]])))
    ends = np.flatnonzero(known & (cut[1:] | ~np.concatenate([known[1:], [False]]))) + 1
    long = ends - begins >= min(phrases.windows)
    begins, ends = begins[long], ends[long]
    if not len(begins):
        return words.first, hit[:-1] > 0, none, none
    # The indexed sequence: each stretch, then a 0.
    sizes = ends - begins + 1
    shift = np.repeat(begins - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
    word_at = np.arange(len(shift)) + shift
    symbols = np.where(word_at < np.repeat(ends, sizes), place[np.minimum(word_at, len(known) - 1)] + 1, 0)
    index = FmIndex(symbols, len(phrases.vocabulary))
    texts_hit, items_hit = [none], [none]
    owners = words.owners()
    for size, (patterns, items) in phrases.windows.items():
        low, high = index.search(patterns)
        found = np.flatnonzero(high > low)
        times = (high - low)[found]
        rows = np.arange(times.sum()) + np.repeat(low[found] - np.cumsum(times) + times, times)
        starts = word_at[index.locate(rows)]
        np.add.at(hit, starts, 1)
        np.add.at(hit, starts + size, -1)
        texts_hit.append(owners[starts])
        items_hit.append(np.repeat(items[found], times))
    pairs = np.unique(np.stack([np.concatenate(texts_hit), np.concatenate(items_hit)], axis=1), axis=0)
    return words.first, np.cumsum(hit)[:-1] > 0, pairs[:, 0], pairs[:, 1]


def find_passages(
    documents: DataFrame,
    phrases: DataFrame,
    text: str = "text",
    item: str = "item_id",
    phrase_text: str = "text",
    window: int = 10,
    keep: list[str] | None = None,
) -> DataFrame:
    """Mark the words of ``documents`` that repeat a window of ``window`` words of a test phrase.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with A
    to Z read as a to z.  A phrase shorter than the window is searched whole.
    New columns: ``n_words``, ``n_hit`` (words inside a match), ``items`` (the
    matching phrases' ids as sorted strings) and ``spans`` (merged runs of hit words, as
    word places from 0, end exclusive).  Null and empty texts have no words and
    match nothing, as do phrases without words or id.  Repeated phrases each
    count under their own id.  The documents are not shuffled; test phrases
    beyond BLOCK_WORDS words are searched in further passes over the same rows.
    """
    schema = f"n_words bigint, items array<string>, spans {SPANS}"
    found = None
    blocks = list(_phrase_blocks(phrases, item, phrase_text, window))
    needed = keep if keep is None or len(blocks) == 1 else [*keep, text]
    for block in blocks:

        def compute(texts: pa.Array, block: Phrases = block) -> dict[str, object]:
            first, hit, at, items = _search(texts, block)
            names: list[list[str]] = [[] for _ in range(len(texts))]
            for k, name in zip(at.tolist(), block.items[items].tolist(), strict=True):
                names[k].append(name)
            spans: list[list[dict[str, int]]] = [[] for _ in range(len(texts))]
            edge = np.concatenate([[False], hit, [False]])
            inner = first[(first > 0) & (first < len(hit))]
            starts = np.union1d(np.flatnonzero(edge[1:] & ~edge[:-1]), inner[hit[inner]])
            ends = np.union1d(np.flatnonzero(edge[:-1] & ~edge[1:]), inner[hit[inner - 1]])
            owners = np.searchsorted(first, starts, side="right") - 1
            for k, start, end in zip(owners, starts - first[owners], ends - first[owners], strict=True):
                spans[k].append({"first_word": int(start), "end_word": int(end)})
            return {"n_words": np.diff(first), "items": [sorted(set(x)) for x in names], "spans": spans}

        if found is None:
            found = add_text_columns(documents, text, compute, schema, needed)
        else:
            renamed = found.withColumnsRenamed({"items": "_items", "spans": "_spans"})
            found = add_text_columns(renamed, text, compute, schema).select(
                *[f"`{c}`" for c in renamed.columns if c not in ("_items", "_spans", "n_words")],
                "n_words",
                F.array_sort(F.array_union("_items", "items")).alias("items"),
                _merge_spans(F.concat("_spans", "spans")).alias("spans"),
            )
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end_word"] - s["first_word"])
    out = found.withColumn("n_hit", n_hit)
    return out if needed == keep else out.drop(text)


def _merge_spans(spans: F.Column) -> F.Column:
    """Join overlapping and touching spans."""

    def step(done: F.Column, span: F.Column) -> F.Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["first_word"].alias("first_word"), F.greatest(last["end_word"], span["end_word"]).alias("end_word"))
        touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end_word"] >= span["first_word"])
        return F.when(touches, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))).otherwise(
            F.concat(done, F.array(span))
        )

    return F.aggregate(F.array_sort(spans), F.array().cast(SPANS), step)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats the benchmark, and which of its items."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    found = find_passages(documents, benchmark, keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
