"""Language identification by cross-parsing.

A text is cut into the longest phrases that occur in a sample of a language, found
by walking the sample's suffix automaton.  The language whose sample needs the
fewest phrases, weighted by what it costs to point into that sample, wins.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.llm.columns import add_text_columns
from linecraft.llm.words import sums, text_bytes
from linecraft.sources.tables import table_path

#: Texts are parsed in stretches of so many bytes, all at once; a phrase ends where its stretch does.
STRETCH = 256
UNKNOWN = "und"

_BLANK = 0x20
#: ASCII letters and everything beyond ASCII stay; the rest reads as a blank.
_CLEAN = np.where((np.arange(256) >= 0x80) | ((np.arange(256) >= ord("a")) & (np.arange(256) <= ord("z"))), np.arange(256), _BLANK).astype(np.uint8)


def letters_only(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes of all texts with each run of other characters as one blank, and the texts' bounds."""
    data, offsets = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    data = _CLEAN[data]
    kept = data != _BLANK
    kept[1:] |= data[:-1] != _BLANK
    return data[kept], np.concatenate([[0], np.cumsum(sums(kept, offsets))])


def suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that reads every substring of ``sample``; 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in sample:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[state] = copy
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
        last = state
    return moves


@lru_cache(maxsize=1)
def _tables(samples: tuple[bytes, ...]) -> tuple[np.ndarray, int, list[np.ndarray]]:
    """A column for each byte, the number of columns, and each automaton as a flat table of row starts (0: no move)."""
    known = sorted(set(b"".join(samples)))
    column = np.zeros(256, dtype=np.int32)
    column[known] = np.arange(1, len(known) + 1)
    width = len(known) + 1
    tables = []
    for sample in samples:
        moves = suffix_automaton(sample)
        table = np.zeros((len(moves), width), dtype=np.int32)
        for state, targets in enumerate(moves):
            table[state, column[list(targets)]] = [t * width for t in targets.values()]
        tables.append(table.ravel())
    return column, width, tables


def count_phrases(data: np.ndarray, offsets: np.ndarray, samples: tuple[bytes, ...]) -> np.ndarray:
    """Phrases that each text (a row) needs from each sample (a column)."""
    column, _, tables = _tables(samples)
    sizes = np.diff(offsets)
    stretches = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(len(sizes)), stretches)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    start = offsets[owner] + nth * STRETCH
    size = np.minimum(offsets[owner + 1] - start, STRETCH)
    # Longest stretches first, so that those still being read are always in front.
    order = np.argsort(-size, kind="stable")
    start, size, owner = start[order], size[order], owner[order]
    symbols = column[data]
    phrases = np.zeros((len(sizes), len(samples)), dtype=np.int64)
    for k, table in enumerate(tables):
        state = np.zeros(len(start), dtype=np.int32)
        count = np.ones(len(start), dtype=np.int64)
        for step in range(int(size[0]) if len(size) else 0):
            live = int(np.searchsorted(-size, -step, side="left"))
            symbol = symbols[start[:live] + step]
            move = table[state[:live] + symbol]
            ended = move == 0
            count[:live] += ended
            state[:live] = np.where(ended, table[symbol], move)
        phrases[:, k] = np.bincount(owner, weights=count, minlength=len(sizes))
    return phrases


def language_samples(labelled: DataFrame, text: str, language: str, key: str, documents: int, total_bytes: int) -> dict[str, bytes]:
    """A text sample of each language, from at most ``documents`` texts of each; together about ``total_bytes``.

    The texts are those with the lowest hash of ``key``, so a sample does not depend on how the table is stored.
    """
    order = Window.partitionBy(language).orderBy(F.xxhash64(key), F.xxhash64(text))
    chosen = (
        labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull())
        .select(F.col(language).cast("string").alias("language"), F.substring(text, 1, 8 * total_bytes // documents).alias("text"), F.row_number().over(order).alias("n"))
        .where(F.col("n") <= documents)
        .orderBy("language", "n")
        .collect()
    )
    found: dict[str, list[str]] = {}
    for row in chosen:
        found.setdefault(row.language, []).append(row.text)
    samples = {name: letters_only(pa.array(["\n".join(texts)]))[0].tobytes()[: total_bytes // len(found)] for name, texts in found.items()}
    return {name: sample for name, sample in samples.items() if sample.strip()}


def identify_language(
    documents: DataFrame,
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    key: str = "doc_id",
    sample_documents: int = 60,
    sample_bytes: int = 240_000,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to each document, read whole.

    The model is a sample of ``labelled``: at most ``sample_documents`` texts of each
    language and ``sample_bytes`` bytes in all.  The score is how much fewer phrases the
    winner needs than the next language; ties go to the first language by name.
    Texts that are null or have no letter are ``und`` with score 0, as is every text
    when no labelled row has a language.
    """
    found = language_samples(labelled, text, language, key, sample_documents, sample_bytes)
    names, samples = [*found, UNKNOWN], tuple(found.values())

    def compute(texts: pa.Array) -> dict[str, object]:
        data, offsets = letters_only(texts)
        readable = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        if not samples:
            return {"lang_pred": [UNKNOWN] * len(texts), "score": np.zeros(len(texts))}
        cost = count_phrases(data, offsets, samples) * np.log2([len(s) + 1 for s in samples])
        best = np.where(readable, cost.argmin(axis=1), len(samples))
        ranked = np.sort(np.column_stack([cost, np.full(len(texts), np.inf)]), axis=1)
        score = np.where(readable, 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1), 0.0)
        return {"lang_pred": [names[k] for k in best], "score": np.clip(score, 0.0, 1.0)}

    return add_text_columns(documents, text, compute, "lang_pred string, score double", keep)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from three quarters of the labelled ones."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_language(documents, documents.where(~held_out), keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
