"""Words of many texts at once, as 64-bit hashes in numpy arrays.

The operators on word windows, shingles and n-grams compare words only for
equality, so inside a task a text is a run of hashes.  A whole Arrow column is
split and hashed with a few array operations, without a Python step per word.
Two different words share a hash with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in pieces of about so many bytes, which bounds a task's memory.
PIECE_BYTES = 4_000_000

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_MASK = (1 << 64) - 1
#: Bytes are hashed in blocks of this size, so a task keeps powers for the places in one block only.
_BLOCK = 1 << 16


def _byte_table(separators: list[int]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[separators] = False
    return table


#: Everything but blanks: the complement of space, tab, LF, VT, FF and CR.
NOT_BLANK = _byte_table([0x20, *range(0x09, 0x0E)])
#: ASCII letters and digits and every character beyond ASCII.
ALPHANUMERIC = _byte_table([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


class Words(NamedTuple):
    """Words of a list of texts; text ``i`` owns the words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


def _powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base`` modulo 2^64."""
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


@lru_cache(maxsize=2)
def _block_powers(base: int) -> np.ndarray:
    return _powers(base, _BLOCK)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and where each text begins and ends (null: empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, is_word: np.ndarray = NOT_BLANK, lower: bool = True) -> Words:
    """Split texts into maximal runs of word bytes and hash each run.

    ``is_word`` says for each byte whether it belongs to words.  With ``lower``
    the letters A to Z count as a to z.  A null text has no words.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(texts) + 1, dtype=np.int64), none, none)
    inside = is_word[data]
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | breaks[1:-1]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:] | breaks[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    # A word's hash is the sum of byte value times power of its place, taken from running sums.
    # The power of a place is that of its block times that of the place in the block.
    blocks = len(data) // _BLOCK + 1
    block_up, block_down = (_powers(pow(base, _BLOCK, 1 << 64), blocks) for base in (_MULTIPLIER, _INVERSE))
    at_start, at_end = np.zeros(len(starts), dtype=np.uint64), np.zeros(len(ends), dtype=np.uint64)
    total = np.zeros(1, dtype=np.uint64)
    for k in range(blocks):
        block = data[k * _BLOCK : (k + 1) * _BLOCK]
        terms = _byte_values(lower)[block] * _block_powers(_MULTIPLIER)[: len(block)] * block_up[k : k + 1]
        running = np.cumsum(np.concatenate([total, terms]))
        total = running[-1:]
        for places, found in ((starts, at_start), (ends, at_end)):
            here = slice(*np.searchsorted(places, [k * _BLOCK, (k + 1) * _BLOCK]))
            found[here] = running[places[here] - k * _BLOCK]
    hashes = mix((at_end - at_start) * _block_powers(_INVERSE)[starts % _BLOCK] * block_down[starts // _BLOCK])
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words that stay inside one text, and where each begins."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    owners = words.owners()
    at = np.flatnonzero(owners[:n] == owners[size - 1 :])
    return window_hashes(words.hashes, at, size), at


def window_hashes(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words that begin at the places ``at``."""
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_MULTIPLIER) + hashes[at + k]
    return mix(total)


def pieces(batches: Iterator[pa.RecordBatch], column: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of a piece hold about ``size`` bytes (a longer text stands alone)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(start, end - start)


def sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between each offset and the next."""
    counts = np.zeros(len(offsets) - 1, dtype=np.int64)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        counts[filled] = np.add.reduceat(flags[: offsets[-1]], offsets[filled], dtype=np.int64)
    return counts


def repeated(values: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Which values occur more than once under the same owner."""
    keys = mix(values + mix(owners.astype(np.uint64)))
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    found = np.zeros(len(keys), dtype=bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found
