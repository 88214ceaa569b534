"""Align the tokens of two tokenizers over the same texts, and tell which pairings are usual in the corpus.

Each text is encoded whole by both tokenizers.  Where a token that begins with a space starts at the same
byte in both, their tokens end together just before it.  These anchors cut a text into windows of a word or so.
The same windows come again and again, so each pair of id tuples is aligned once and remembered.
"""

from __future__ import annotations

import math
import os
from array import array
from functools import lru_cache
from itertools import chain
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.llm.byte_pairs import BytePairs, read_byte_level_json
from linecraft.llm.columns import add_text_columns, text_rows
from linecraft.llm.words import mix
from linecraft.session import fresh_work_dir
from linecraft.sources.tables import table_path

if TYPE_CHECKING:
    import sentencepiece

#: A task forgets its windows after so many, which bounds its memory.
REMEMBERED = 100_000

#: So many characters are aligned at once (a longer text stands alone); a token takes about 200 bytes while it is.
CHARACTERS_AT_ONCE = 1_000_000

#: So many pairs of ids are held in memory with their counts at once.
PAIRS_IN_BLOCK = 2_000_000

ALIGNED_SCHEMA = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, links binary"


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each id of a sentence-piece model stands for."""
    pieces = ((model.id_to_piece(i), model.is_byte(i)) for i in range(model.get_piece_size()))
    return [bytes([int(piece[1:-1], 16)]) if is_byte else piece.replace("▁", " ").encode() for piece, is_byte in pieces]


def _ranges(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All places of several ranges in a row."""
    sizes = ends - begins
    return np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)


def _window_prints(ids: np.ndarray, edges: np.ndarray, side: int) -> np.ndarray:
    """A 64-bit number for each window, made of its ids and their places in it."""
    if not len(ids):
        return np.zeros(0, dtype=np.uint64)
    place = np.arange(len(ids)) - np.repeat(edges[:-1], np.diff(edges))
    return np.add.reduceat(mix(ids.astype(np.uint64) << np.uint64(32) | (4 * place + side).astype(np.uint64)), edges[:-1])


class Aligner:
    """Two tokenizers and the windows that were aligned before."""

    def __init__(self, byte_pairs: str, pieces: bytes) -> None:
        import sentencepiece

        ranks = read_byte_level_json(byte_pairs)
        self.a = BytePairs(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]
        self.b_bytes = piece_bytes(self.b)
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        self.a_spaced, self.b_spaced = (np.array([t.startswith(b" ") for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        # How an id is written inside a group and at the end of its side of it, first for a, then for b.
        self.written = [f"{i}{end}" for i in range(len(self.a_bytes)) for end in ",|"]
        self.written += [f"{i}{end}" for i in range(len(self.b_bytes)) for end in ",;"]
        self.forget()

    def forget(self) -> None:
        self.known: dict[tuple[bytes, bytes], int] = {}
        self.groups: list[str] = []  # each with a ";" at its end
        self.n_groups = array("q")
        self.links = array("Q")  # pairs of ids in one number, window by window
        self.first_link = array("q", [0])

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both tokenizers for a space and each text; none where b changes the text (a works on its bytes and never does)."""
        a = [self.a.encode(" " + t) if t else [] for t in texts]
        b = self.b.encode([t or "" for t in texts], num_threads=1)
        for k, text in enumerate(texts):
            whole = (" " + text).encode() if text else b""
            if b"".join(map(self.b_bytes.__getitem__, b[k])) != whole:
                a[k], b[k] = [], []
        return a, b

    def learn(self, a: np.ndarray, b: np.ndarray, a_edges: np.ndarray, b_edges: np.ndarray) -> None:
        """Align new windows and remember them; the edges tell where each begins and ends among the ids (two rows)."""
        a, b = a[_ranges(*a_edges)], b[_ranges(*b_edges)]
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        n_a, n_b = a_edges[1] - a_edges[0], b_edges[1] - b_edges[0]
        window_ends = a_ends[np.cumsum(n_a) - 1]

        # Between two neighbouring token ends, of whichever side, lies one token of each: these overlap.
        ends = np.union1d(a_ends, b_ends)
        links = a[np.searchsorted(a_ends, ends)].astype(np.uint64) << np.uint64(32) | b[np.searchsorted(b_ends, ends)].astype(np.uint64)
        self.links.frombytes(links.tobytes())
        self.first_link.frombytes((self.first_link[-1] + np.searchsorted(ends, window_ends, "right")).tobytes())

        # A group ends where both sides have an end; its a ids are written before its b ids.
        a_last, b_last = np.isin(a_ends, b_ends, assume_unique=True), np.isin(b_ends, a_ends, assume_unique=True)
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        a_before, b_before = np.flatnonzero(a_last) + 1, np.concatenate([[0], np.flatnonzero(b_last) + 1])
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + b_before[a_group]] = 2 * a.astype(np.int64) + a_last
        order[np.arange(len(b)) + a_before[b_group]] = 2 * (len(self.a_bytes) + b.astype(np.int64)) + b_last
        written = list(map(self.written.__getitem__, order.tolist()))
        edges = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        self.groups += ["".join(written[i:j]) for i, j in zip(edges[:-1], edges[1:], strict=True)]
        self.n_groups.frombytes(np.diff(np.searchsorted(a_ends[a_last], window_ends, "right"), prepend=0).tobytes())

    def align(self, texts: pa.Array) -> dict[str, object]:
        """The columns of ``ALIGNED_SCHEMA`` for any number of texts."""
        values = texts.to_pylist()
        part = np.cumsum([len(t or "") for t in values], dtype=np.int64) // CHARACTERS_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(values)]
        parts = [self.align_part(values[i:j]) for i, j in zip(cuts, cuts[1:], strict=False)]
        return {name: list(chain.from_iterable(p[name] for p in parts)) for name in parts[0]}

    def align_part(self, texts: list[str | None]) -> dict[str, object]:
        if len(self.groups) > REMEMBERED:
            self.forget()
        a_lists, b_lists = self.encode(texts)
        n_a, n_b = (np.array([len(x) for x in lists], dtype=np.int64) for lists in (a_lists, b_lists))
        a, b = (np.fromiter(chain.from_iterable(lists), dtype=np.uint32, count=n.sum()) for lists, n in ((a_lists, n_a), (b_lists, n_b)))
        del a_lists, b_lists  # far larger than the arrays
        # Both cover the same bytes, so places in the joined texts can be compared.
        a_starts, b_starts = (np.cumsum(sizes) - sizes for sizes in (self.a_sizes[a], self.b_sizes[b]))
        a_spaces, b_spaces = np.flatnonzero(self.a_spaced[a]), np.flatnonzero(self.b_spaced[b])
        a_cuts = a_spaces[np.isin(a_starts[a_spaces], b_starts[b_spaces], assume_unique=True)]
        b_cuts = b_spaces[np.isin(b_starts[b_spaces], a_starts[a_spaces], assume_unique=True)]

        a_ids, b_ids, known = a.tobytes(), b.tobytes(), self.known
        a_edges, b_edges = np.append(a_cuts, len(a)), np.append(b_cuts, len(b))
        # Most windows stand in these texts more than once; each is looked up once.
        prints = _window_prints(a, a_edges, 1) + _window_prints(b, b_edges, 2)
        _, distinct, same = np.unique(prints, return_index=True, return_inverse=True)
        numbers, new = np.empty(len(distinct), dtype=np.int64), []
        edges = [(4 * side[at]).tolist() for side in (a_edges, b_edges) for at in (distinct, distinct + 1)]
        for k, (i, i_end, j, j_end) in enumerate(zip(*edges, strict=True)):
            key = (a_ids[i:i_end], b_ids[j:j_end])
            number = known.get(key)
            if number is None:
                number = known[key] = len(known)
                new.append(k)
            numbers[k] = number
        if new:
            fresh = distinct[new]
            self.learn(a, b, *(np.stack([side[fresh], side[fresh + 1]]) for side in (a_edges, b_edges)))
        numbers = numbers[same]
        windows = numbers.tolist()

        # Every text that has tokens begins with an anchor, so no window crosses texts.
        first = np.searchsorted(a_cuts, np.concatenate([[0], np.cumsum(n_a)]))
        groups = ["".join(map(self.groups.__getitem__, windows[i:j]))[:-1] for i, j in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
        in_window = np.frombuffer(self.first_link, dtype=np.int64)
        begins, n_links = in_window[numbers], in_window[numbers + 1] - in_window[numbers]
        places = _ranges(begins, begins + n_links)
        links = np.frombuffer(self.links, dtype=np.uint64)[places] if len(places) else np.zeros(0, dtype=np.uint64)
        links_before = np.concatenate([[0], np.cumsum(n_links)])[first]
        groups_before = np.concatenate([[0], np.cumsum(np.frombuffer(self.n_groups, dtype=np.int64)[numbers])])[first] if len(numbers) else first
        return {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.diff(groups_before),
            "n_links": np.diff(links_before),
            "groups": groups,
            "links": [_packed(links[i:j]) for i, j in zip(links_before[:-1], links_before[1:], strict=True)],
        }


def _packed(links: np.ndarray) -> bytes:
    """Each pair of ids once, followed by how often each occurs."""
    pairs, times = np.unique(links, return_counts=True)
    return pairs.tobytes() + times.astype(np.uint32).tobytes()


def _unpacked(links: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs and times of many texts in a row, and the text that each belongs to."""
    packed = [x or b"" for x in links.to_pylist()]
    sizes = np.array([len(x) // 12 for x in packed], dtype=np.int64)
    pairs = np.frombuffer(b"".join(x[: 8 * n] for x, n in zip(packed, sizes.tolist(), strict=True)), dtype=np.uint64)
    times = np.frombuffer(b"".join(x[8 * n :] for x, n in zip(packed, sizes.tolist(), strict=True)), dtype=np.uint32)
    return pairs, times, np.repeat(np.arange(len(packed)), sizes)


@lru_cache(maxsize=1)
def _aligner(byte_pairs: str, pieces: bytes) -> Aligner:
    return Aligner(byte_pairs, pieces)


def align_tokens(documents: DataFrame, byte_pairs: str, pieces: bytes, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the alignment of two tokenizers to each text.

    ``byte_pairs`` is the content of a byte-level tokenizer file (a), ``pieces`` that of a sentence-piece model (b).
    A text is encoded with a space before it.  Columns:

    * ``n_a``, ``n_b``: tokens of each;
    * ``groups``: the smallest groups of tokens that cover the same bytes, as ``a1,a2|b1;a3|b2,b3`` in ids, and ``n_groups``;
    * ``n_links``: pairs of an a and a b token whose bytes overlap; ``links`` packs them for ``add_link_counts``.

    Null and empty texts, and those that a tokenizer doesn't give back as they were, have no tokens.  Rows are
    treated one by one; other columns are kept, but for those with the name of a new one.
    """
    return add_text_columns(documents, text, lambda texts: _aligner(byte_pairs, pieces).align(texts), ALIGNED_SCHEMA, keep)


def count_links(aligned: DataFrame) -> DataFrame:
    """``pair`` (both ids in one number), the documents ``n`` that have it linked, and whether no link of its a id has more (``best``)."""

    def count(links: pa.Array) -> dict[str, object]:
        pairs, times = np.unique(_unpacked(links)[0], return_counts=True)
        return {"pair": pairs.view(np.int64), "n": times}

    counts = text_rows(aligned, "links", count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    same_a = Window.partitionBy(F.shiftright("pair", 32))
    return counts.select("pair", "n", (F.col("n") == F.max("n").over(same_a)).alias("best"))


def add_link_counts(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by ``count_sum`` and ``n_best``.

    The count of a pair of ids is the number of documents that have it linked.  ``count_sum`` adds it up over all
    links of a document; ``n_best`` counts the links whose pair no other pair with the same a id exceeds.

    The aligned rows are written to the session's checkpoint folder first, so texts are encoded once.  The counts are
    brought to the rows in blocks of about ``PAIRS_IN_BLOCK`` pairs, one pass each; two vocabularies of common size rarely need a second.
    """
    spark = aligned.sparkSession
    stored = fresh_work_dir(spark, "aligned-tokens")
    aligned.write.option("compression", "zstd").parquet(stored)
    rows = spark.read.parquet(stored)
    counts = count_links(rows).checkpoint()
    blocks = max(1, math.ceil(counts.count() / PAIRS_IN_BLOCK))
    rows = rows.withColumns({"n_best": F.lit(0).cast("bigint"), "count_sum": F.lit(0).cast("bigint")})
    for block in range(blocks):
        part = counts.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block).toArrow().sort_by("pair")
        rows = _add_block(rows, *(part.column(c).to_numpy() for c in ("pair", "n", "best")))
        if blocks > 1:
            rows = rows.checkpoint()
    return rows.drop("links")


def _add_block(rows: DataFrame, pairs: np.ndarray, counts: np.ndarray, best: np.ndarray) -> DataFrame:
    def compute(links: pa.Array) -> dict[str, object]:
        found, times, owners = _unpacked(links)
        found = found.view(np.int64)
        at = np.minimum(np.searchsorted(pairs, found), max(len(pairs) - 1, 0))
        here = pairs[at] == found if len(pairs) else np.zeros(len(found), dtype=bool)
        at, times, owners = at[here], times[here].astype(np.int64), owners[here]
        add = {"_best": best[at] * times, "_count": counts[at] * times}
        total = {}
        for name, values in add.items():
            total[name] = np.zeros(len(links), dtype=np.int64)
            np.add.at(total[name], owners, values)
        return total

    added = add_text_columns(rows, "links", compute, "_best bigint, _count bigint")
    sums = {"n_best": F.col("n_best") + F.col("_best"), "count_sum": F.col("count_sum") + F.col("_count")}
    return added.withColumns(sums).drop("_best", "_count")


def document_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two common tokenizers line up in each document.

    ``tokenizers`` is a folder on the driver with the files ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; by
    default the one that the environment variable TOKENIZER_DIR names.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(files, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(files, "piece_bpe_32k.model"), "rb") as b:
        aligned = align_tokens(spark.read.parquet(table_path(folder, "documents")), a.read(), b.read(), keep=["doc_id"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = add_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
