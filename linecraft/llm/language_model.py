"""Score texts with a Katz backoff model that is counted from the corpus itself.

Low counts are discounted by Good-Turing, and backoff weights are set so that every
distribution sums to one.

The counts of words and of pairs grow with the corpus and stay partitioned.  Texts are
held in chunks of some megabytes.  Each chunk sends its distinct words, and then its
distinct pairs, to the parts that total them, and is scored with what comes back.  Most
pairs are rare, so a row for each would take many times the room of the texts; the
numbers travel as packed arrays, one for each chunk and part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm.packing import pack, unpack
from linecraft.llm.words import mix, pieces, split_words
from linecraft.sources.tables import table_path

#: Counts up to this one are discounted.
DISCOUNTED = 5

#: Stands for the end of a text, and for what comes before its first word.
END = np.uint64(1)

#: Texts are counted in chunks of about so many bytes: larger ones repeat fewer words and pairs, but need more memory.
CHUNK_BYTES = 12_000_000

#: A part totals the words or pairs of about so many tokens.
PART_SIZE = 2_000_000

#: What chunks and parts send each other: packed arrays, and sums over a part.
MESSAGE = "chunk bigint, step int, part bigint, data array<binary>, sums array<double>"


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of all texts, each text followed by END, and where each text begins."""
    words = split_words(texts)
    first = words.first + np.arange(len(words.first))
    found = np.full(first[-1], END, dtype=np.uint64)
    found[np.arange(len(words.hashes)) + words.owners()] = words.hashes
    return found, first


def discounts(count_of_counts: dict[int, int]) -> np.ndarray:
    """Good-Turing factors by count (the last one, 1, is for all higher counts).

    Where the counts of a small corpus give no factor below 1, half a count is taken off.
    """
    n = [count_of_counts.get(r, 0) for r in range(DISCOUNTED + 2)]
    factors = np.ones(DISCOUNTED + 2)
    rest = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) if n[r] and rest < 1 else 1.0
        factors[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return factors


class Model(NamedTuple):
    """What holds for all words, and the contexts that several parts share."""

    total: int
    distinct: int
    unknown: float  # chance of a new word
    word_factors: np.ndarray
    pair_factors: np.ndarray
    first: np.ndarray  # shared contexts
    covered: np.ndarray  # per shared context: chance, as single words, of all words that follow it
    low: np.ndarray  # for each discounted count and shared context: pairs with that count


def chances(n: np.ndarray, factors: np.ndarray, total: int) -> np.ndarray:
    """The chance of single words that were counted ``n`` times; one more occurrence leaves room for new words."""
    return n * factors[np.minimum(n, DISCOUNTED + 1)] / (total + 1)


class Chunk(NamedTuple):
    """Distinct words of some texts with their totals, and the distinct pairs that these words form."""

    at: np.ndarray  # per token: its word
    pair: np.ndarray  # per token: the pair that it ends
    ids: np.ndarray  # per word
    n: np.ndarray  # per word: times in all training texts
    before: np.ndarray  # per pair: its first word
    word: np.ndarray  # per pair: its second word
    part: np.ndarray  # per pair: the part that counts it
    order: np.ndarray  # pairs as they are sent: by part, first and second word, without those whose first word is new


def _lists(table: pa.Table, column: str = "data") -> list[list[bytes]]:
    return table.column(column).to_pylist()


def _message(rows: list[tuple]) -> pa.Table:
    names = ["chunk", "step", "part", "data", "sums"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.binary()), pa.list_(pa.float64())]
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.table([pa.array(list(c), type=t) for c, t in zip(columns, types, strict=True)], names=names)


def _slices(part: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The parts in a sorted array, and where each of them lies."""
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else []
    for start, end in zip(cuts, cuts[1:], strict=False):
        yield int(part[start]), slice(start, end)


def _count_low(times: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2 and so on, up to one more than is discounted."""
    return np.bincount(times[(times > 0) & (times <= DISCOUNTED + 1)], minlength=DISCOUNTED + 2)[1:]


def _chunks(texts: DataFrame, size: int) -> DataFrame:
    """Rows of ``key``, ``text``, ``learnt`` and ``scored`` as packed lists of words, one for some megabytes of text."""
    keys = texts.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 33
        for i, piece in enumerate(pieces(batches, "text", size)):
            split = [tokens(p.column("text")) for p in pieces(iter([piece]), "text")]
            found, sizes = np.concatenate([x for x, _ in split]), np.concatenate([np.diff(first) for _, first in split])
            words, at = np.unique(np.append(found, END), return_inverse=True)
            whole = pa.array([0, piece.num_rows], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([task + i], pa.int64()),
                    *[pa.ListArray.from_arrays(whole, piece.column(c)) for c in ("key", "learnt", "scored")],
                    pa.array([pack(np.diff(words, prepend=np.uint64(0)))], pa.binary()),
                    pa.array([[pack(at[:-1]), pack(sizes)]], pa.list_(pa.binary())),
                    pa.array([len(found)], pa.int64()),
                    pa.array([int(sizes[np.array(piece.column("learnt"), dtype=bool)].sum())], pa.int64()),
                ],
                names=["chunk", "keys", "learnt", "scored", "words", "data", "size", "size_learnt"],
            )

    return texts.mapInArrow(run, f"chunk bigint, keys array<{keys}>, learnt array<boolean>, scored array<boolean>, words binary, data array<binary>, size bigint, size_learnt bigint")


def _open(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word of each token, the tokens of each text, and which tokens are learnt from."""
    at, sizes = (unpack(x) for x in row["data"])
    return at, sizes, np.repeat(np.array(row["learnt"], dtype=bool), sizes)


def _ask_words(parts: int):
    """Send the words of each chunk, with their counts, to the parts that total them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = np.cumsum(unpack(row["words"]).view(np.uint64))
                at, _, learnt = _open(row)
                n = np.bincount(at[learnt], minlength=len(words))
                part = (((words >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)
                asked = [(row["chunk"], 1, p, [pack(np.diff(words[s], prepend=np.uint64(0))), pack(n[s])], None) for p, s in _slices(part)]
                yield from _message(asked).to_batches()

    return run


def _total_words(parts: int, share: int):
    """Answer each chunk with a short number and the total of each of its words; frequent words get small numbers."""

    def run(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        asked = [(np.cumsum(unpack(k).view(np.uint64)), unpack(n)) for k, n in _lists(table)]
        words, at = np.unique(np.concatenate([k for k, _ in asked]), return_inverse=True)
        total = np.bincount(at, weights=np.concatenate([n for _, n in asked]), minlength=len(words)).astype(np.int64)
        ids = np.empty(len(words), dtype=np.int64)
        ids[np.argsort(-total, kind="stable")] = np.arange(len(words)) * parts + part
        often = ids[total >= share]
        answers = [(None, 1, part, [pack(often)], [float(total.sum()), float((total > 0).sum()), *_count_low(total).astype(float)])]
        ends = np.cumsum([len(k) for k, _ in asked])
        for chunk, own in zip(table.column("chunk").to_pylist(), np.split(at, ends[:-1]), strict=True):
            answers.append((chunk, 1, part, [pack(ids[own]), pack(total[own])], None))
        return _message(answers)

    return run


def _pairs(row: dict, answers: list[dict], parts: int, share: int) -> Chunk:
    """The pairs of a chunk, in the same order each time, from what came back for its words."""
    at, sizes, _ = _open(row)
    answers = sorted((a for a in answers if a["step"] == 1), key=lambda a: a["part"])
    ids, n = (np.concatenate([unpack(a["data"][k]) for a in answers]) for k in (0, 1))
    before = np.roll(at, 1)
    before[np.cumsum(sizes) - sizes] = 0  # END is the smallest hash, so it comes first
    pairs, pair = np.unique(before * len(ids) + at, return_inverse=True)
    before, word = np.divmod(pairs, len(ids))
    # The pairs of a frequent first word are shared out among several parts.
    own = ids[word] % (1 + n[before] // share)
    part = (mix((ids[before] + (own << 44)).astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((ids[word], ids[before], part))
    return Chunk(at, pair, ids, n, before, word, part, order[n[before[order]] > 0])


def _ask_pairs(parts: int, share: int):
    """Send the pairs of a chunk, with their counts, to the parts that total them."""

    def run(state: pa.Table, answers: pa.Table) -> pa.Table:
        asked = []
        for row in state.to_pylist():
            c = _pairs(row, answers.to_pylist(), parts, share)
            times = np.bincount(c.pair[_open(row)[2]], minlength=len(c.before))[c.order]
            before, word, n = c.ids[c.before][c.order], c.ids[c.word][c.order], c.n[c.word][c.order]
            for p, s in _slices(c.part[c.order]):
                asked.append((row["chunk"], 2, p, [pack(np.diff(before[s], prepend=0)), pack(word[s]), pack(n[s]), pack(times[s])], None))
        return _message(asked)

    return run


def _total_pairs(word_factors: np.ndarray, all_words: int, often: np.ndarray):
    """Answer each chunk with the total of each of its pairs, and with what its first words need to back off."""

    def run(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        asked = [[unpack(x) for x in data] for data in _lists(table)]
        ends = np.cumsum([len(a[0]) for a in asked])
        before = np.concatenate([np.cumsum(a[0]) for a in asked])
        word, n, times = (np.concatenate([a[k] for a in asked]) for k in (1, 2, 3))
        order = np.lexsort((word, before))
        new = np.append(True, (np.diff(before[order]) != 0) | (np.diff(word[order]) != 0))
        at = np.empty(len(order), dtype=np.int64)
        at[order] = np.cumsum(new) - 1
        total = np.bincount(at, weights=times).astype(np.int64)
        first, of = np.unique(before[order][new], return_inverse=True)
        low = np.stack([np.bincount(of[total == r], minlength=len(first)) for r in range(1, DISCOUNTED + 1)])
        covered = np.bincount(of, weights=np.where(total > 0, chances(n[order][new], word_factors, all_words), 0), minlength=len(first))
        shared = np.isin(first, often)
        answers = [(None, 2, part, [pack(np.diff(first[shared], prepend=0)), pack(covered[shared]), *[pack(x[shared]) for x in low]], _count_low(total).astype(float).tolist())]
        for chunk, own in zip(table.column("chunk").to_pylist(), np.split(at, ends[:-1]), strict=True):
            # Only where a pair is missing, or every pair is frequent, does a score need more than the pair's own total.
            mine = np.unique(of[own])
            wanted = np.unique(of[own[total[own] == 0]])
            mine = mine[(np.isin(mine, wanted) | (low[:, mine].sum(axis=0) == 0)) & ~shared[mine]]
            answers.append((chunk, 2, part, [pack(total[own]), pack(np.diff(first[mine], prepend=0)), pack(covered[mine]), *[pack(x[mine]) for x in low]], None))
        return _message(answers)

    return run


def _contexts(data: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words, the chance of all words that follow each, and how many of its pairs have each low count."""
    return np.cumsum(unpack(data[0])), unpack(data[1], np.float64), np.stack([unpack(x) for x in data[2:]])


def _score(model: Model, parts: int, share: int):
    """Score the texts of a chunk with what came back for its words and pairs."""

    def run(state: pa.Table, answers: pa.Table) -> pa.Table:
        [row], answers = state.to_pylist(), answers.to_pylist()
        c = _pairs(row, answers, parts, share)
        answers = sorted((a for a in answers if a["step"] == 2), key=lambda a: a["part"])
        times = np.zeros(len(c.before), dtype=np.int64)
        times[c.order] = np.concatenate([c.order[:0], *[unpack(a["data"][0]) for a in answers]])
        found = [model[-3:], *[_contexts(a["data"][1:]) for a in answers]]
        first, covered, low = (np.concatenate(x, axis=-1) for x in zip(*found, strict=True))

        by_id = np.argsort(c.ids)
        place = by_id[np.minimum(np.searchsorted(c.ids, first, sorter=by_id), len(by_id) - 1)]
        here = (c.ids[place] == first) & (c.n[place] > 0)
        context, covered, low = place[here], covered[here], low[:, here]
        room = np.maximum(c.n, 1)
        # A context whose pairs are all frequent keeps room for one more word, too.
        room[context] += low.sum(axis=0) == 0
        kept = c.n[context] - (np.arange(1, DISCOUNTED + 1) * (1 - model.pair_factors[1:-1])) @ low
        weight = np.ones(len(c.n))
        weight[context] = (1 - kept / room[context]) / (1 - covered)

        single = np.where(c.n > 0, chances(c.n, model.word_factors, model.total), model.unknown)
        chance = weight[c.before] * single[c.word]
        met = times > 0
        chance[met] = times[met] * model.pair_factors[np.minimum(times[met], DISCOUNTED + 1)] / room[c.before[met]]
        base = np.log10(c.n + 1) - np.log10(model.total + model.distinct + 1)

        sizes = unpack(row["data"][1])
        text = np.repeat(np.arange(len(sizes)), sizes)
        known, base, score = (np.bincount(text, weights=x, minlength=len(sizes)) for x in (c.n[c.at] > 0, base[c.at], np.log10(chance)[c.pair]))
        keys = state.column("keys").combine_chunks().flatten()
        made = {"key": keys, "n_tokens": sizes, "n_known": known.astype(np.int64), "base_score": base, "score": score}
        return pa.table(made).filter(pa.array(row["scored"]))

    return run


def _sums(answers: DataFrame, size: int) -> list[int]:
    return [int(x or 0) for x in answers.agg(*[F.sum(F.col("sums")[k]) for k in range(size)]).first()]


def _train(words: DataFrame, pairs_of: Callable[[np.ndarray, int, np.ndarray], DataFrame]) -> tuple[Model, DataFrame]:
    """The model, and the totals of all pairs, which need the chances of single words."""
    total, distinct, *steps = _sums(words, DISCOUNTED + 3)
    word_factors = discounts(dict(enumerate(steps, 1)))
    taken_off = sum(r * k * (1 - word_factors[r]) for r, k in enumerate(steps[:DISCOUNTED], 1))
    none = np.zeros(0, dtype=np.int64)
    often = np.concatenate([none, *[unpack(r.data[0]) for r in words.where("chunk IS NULL").select("data").collect()]])

    pairs = pairs_of(word_factors, total, often).checkpoint()
    pair_factors = discounts(dict(enumerate(_sums(pairs, DISCOUNTED + 1), 1)))
    shared = [_contexts(r.data) for r in pairs.where("chunk IS NULL").select("data").collect()]
    first, covered, low = (np.concatenate(x, axis=-1) for x in zip((none, none, np.zeros((DISCOUNTED, 0))), *shared, strict=True))
    first, at = np.unique(first, return_inverse=True)
    covered, *low = (np.bincount(at, weights=x, minlength=len(first)) for x in (covered, *low))
    return Model(total, distinct, (1 + taken_off) / (total + 1), word_factors, pair_factors, first, covered, np.stack(low)), pairs


def score_texts(
    documents: DataFrame,
    training: DataFrame | Column,
    text: str = "text",
    key: str = "doc_id",
    chunk_bytes: int = CHUNK_BYTES,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Score each document under a model of the ``training`` texts (a table, or a condition on ``documents``).

    Columns: ``key``, ``n_tokens`` (words and one end), ``n_known`` (tokens met in training),
    ``train_tokens``, ``base_score`` (add-one word frequencies) and ``score`` (the model), both decimal
    logarithms of the whole text's probability.  A null or empty text is an end alone.
    All new words count as one.  Each input row gives one row, whatever its key.
    """
    columns = [F.col(key).alias("key"), F.col(text).alias("text")]
    if isinstance(training, Column):
        texts = documents.select(*columns, F.coalesce(training, F.lit(False)).alias("learnt"), F.lit(True).alias("scored"))
    else:
        no_key = F.lit(None).cast(documents.select(key).schema[0].dataType).alias("key")
        texts = documents.select(*columns, F.lit(False).alias("learnt"), F.lit(True).alias("scored")).unionByName(
            training.select(no_key, columns[1], F.lit(True).alias("learnt"), F.lit(False).alias("scored"))
        )
    chunks = _chunks(texts, chunk_bytes).checkpoint()
    size, learnt = (x or 0 for x in chunks.agg(F.sum("size"), F.sum("size_learnt")).first())
    parts = size // part_size + 1
    # A word that begins so many pairs in training has them shared out among several parts.
    share = max(1, part_size * learnt // (4 * max(size, 1)))

    words = chunks.mapInArrow(_ask_words(parts), MESSAGE).groupBy("part").applyInArrow(_total_words(parts, share), MESSAGE).checkpoint()
    own = words.where("chunk IS NOT NULL")
    # From here on the answers stand for the words themselves.
    numbered = chunks.drop("words").groupBy("chunk")
    asked = numbered.cogroup(own.groupBy("chunk")).applyInArrow(_ask_pairs(parts, share), MESSAGE)
    model, pairs = _train(words, lambda *known: asked.groupBy("part").applyInArrow(_total_pairs(*known), MESSAGE))

    answers = own.unionByName(pairs.where("chunk IS NOT NULL"))
    out = f"key {texts.schema['key'].dataType.simpleString()}, n_tokens bigint, n_known bigint, base_score double, score double"
    scores = numbered.cogroup(answers.groupBy("chunk")).applyInArrow(_score(model, parts, share), out)
    return scores.select(F.col("key").alias(key), "n_tokens", "n_known", F.lit(model.total).cast("bigint").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of each document under a model learnt from six sevenths of them."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(documents, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
