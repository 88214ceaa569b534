"""Find passages of a text that repeat themselves over and over, such as "ha ha ha ha" or a looping paragraph.

A run is a stretch of words in which every word equals the one ``period`` places before it.
Texts are searched in two steps:

1. *Recursive frequency splitting.*  A word inside a run with at least ``min_repeats`` repeats occurs that
   often in any segment that holds the run.  Words that are rarer within their segment split it, which makes
   words in the pieces rarer still, and so on until nothing changes.  Of ordinary text little is left.
2. *Lag scan.*  In each segment left, words are compared with those 1, 2, 3, ... places further on.  At lag q only
   every q-th word is looked at, since a run cannot lie between these; where several in a row
   agree, the run is followed to both ends by comparing blocks of words whose lengths are powers of two.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecraft.llm.columns import add_text_columns
from linecraft.llm.words import Words, mix, split_words

#: So many pairs of words are compared at once, which bounds a task's memory.
PAIRS_AT_ONCE = 1_000_000

#: Where a round of splitting leaves more than this share of the words, the lag scan takes over: it finds the same
#: runs in larger segments, and a text made to lose one word a round would otherwise take a round per word.
MOSTLY_LEFT = 0.98

RUNS_SCHEMA = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


class Runs(NamedTuple):
    """Runs of many texts, ordered by start, then period; ``starts`` count the words of all texts together."""

    starts: np.ndarray
    lengths: np.ndarray
    periods: np.ndarray


def _segments(owners: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Number the stretches of neighbouring places that belong to one owner."""
    new = np.ones(len(places), dtype=bool)
    new[1:] = (np.diff(places) != 1) | (np.diff(owners) != 0)
    return np.cumsum(new) - 1


def frequent_stretches(words: Words, min_repeats: int, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may belong to a run, and the number of the segment each is in."""
    places = np.arange(len(words.hashes))
    segments = words.owners()
    done: list[np.ndarray] = []
    while len(places):
        _, word, times = np.unique(mix(words.hashes[places] + mix(segments.astype(np.uint64))), return_inverse=True, return_counts=True)
        frequent = times[word] >= min_repeats
        # Segments that lost no word are final; only the others are split further.
        changed = np.zeros(segments[-1] + 1, dtype=bool)
        changed[segments[~frequent]] = True
        done.append(places[frequent & ~changed[segments]])
        split = frequent & changed[segments]
        if split.sum() > len(places) * MOSTLY_LEFT:
            done.append(places[split])
            break
        places = places[split]
        segments = _segments(segments[split], places)
        long_enough = np.bincount(segments) >= min_length if len(places) else np.zeros(0, dtype=bool)
        places, segments = places[long_enough[segments]], segments[long_enough[segments]]
    left = np.sort(np.concatenate(done)) if done else places
    numbers = _segments(words.owners()[left], left)
    if len(left):
        keep = (np.bincount(numbers) >= min_length)[numbers]
        left = left[keep]
        numbers = _segments(words.owners()[left], left)
    return left, numbers


def _block_names(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each power of two up to ``longest``, a number per place that tells blocks of that many words apart.

    Blocks that would pass the end have numbers of their own, so they equal nothing.
    """
    names, size = [codes], 1
    while 2 * size <= longest:
        last = names[-1].astype(np.int64)
        joined = last[:-size] * (int(last.max()) + 1) + last[size:]
        _, named = np.unique(joined, return_inverse=True)
        names.append(np.concatenate([named, named.max() + 1 + np.arange(size)]).astype(np.int32))
        size *= 2
    return names


def _follow(names: list[np.ndarray], at: np.ndarray, lag: np.ndarray, forward: bool) -> np.ndarray:
    """How many words in a row, from ``at`` on or just before it, equal those ``lag`` places further on."""
    reach = np.zeros(len(at), dtype=np.int64)
    for level in range(len(names) - 1, -1, -1):
        here = at + reach if forward else at - reach - (1 << level)
        inside = (here >= 0) & (here + lag < len(names[level]))
        here = np.where(inside, here, 0)
        there = np.where(inside, here + lag, 0)
        reach += (inside & (names[level][here] == names[level][there])).astype(np.int64) << level
    return reach


def find_runs(words: Words, min_repeats: int = 4, min_length: int = 6) -> Runs:
    """All runs of ``min_repeats`` periods and ``min_length`` words or more, each with its smallest period.

    A run is as long as it can be: no neighbouring word continues it.
    """
    places, segments = frequent_stretches(words, min_repeats, min_length)
    if not len(places):
        none = np.zeros(0, dtype=np.int64)
        return Runs(none, none, none)
    sizes = np.bincount(segments)
    # Between two segments stands a word that equals no other, so no comparison crosses it.
    spots = np.arange(len(places)) + segments
    _, named = np.unique(words.hashes[places], return_inverse=True)
    codes = len(places) + np.arange(len(places) + len(sizes), dtype=np.int32)
    codes[spots] = named
    names = _block_names(codes, int(sizes.max()))
    begins = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])

    found = []
    lags = sizes // min_repeats
    # One entry for each segment and lag, with the number of places to look at.
    of_segment = np.repeat(np.arange(len(sizes)), lags)
    lag = np.arange(len(of_segment)) - np.repeat(np.cumsum(lags) - lags, lags) + 1
    looks = (sizes[of_segment] - 1) // lag - (min_repeats - 2)
    ends = np.cumsum(looks)
    first = 0
    while first < len(lag):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] - looks[first] + PAIRS_AT_ONCE, "right")))
        part = slice(first, last)
        q = np.repeat(lag[part], looks[part])
        step = np.arange(len(q)) - np.repeat(np.cumsum(looks[part]) - looks[part], looks[part])
        at = np.repeat(begins[of_segment[part]], looks[part]) + step * q
        for k in range(min_repeats - 1):
            same = codes[at + k * q] == codes[at + (k + 1) * q]
            at, q = at[same], q[same]
        before = _follow(names, at, q, forward=False)
        # Several places of a run were looked at; the first one stands for it.
        at, before, q = at[before < q], before[before < q], q[before < q]
        length = before + _follow(names, at, q, forward=True) + q
        long_enough = length >= np.maximum(min_length, min_repeats * q)
        found.append(np.stack([at - before, length, q], axis=1)[long_enough])
        first = last
    runs = np.concatenate(found)
    # A run of period 2 is also one of period 4, 6, ...: the smallest comes first and stays.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    smallest = np.ones(len(runs), dtype=bool)
    smallest[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    runs = runs[smallest]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    where = np.zeros(len(codes), dtype=np.int64)
    where[spots] = places
    return Runs(where[runs[:, 0]], runs[:, 1], runs[:, 2])


def add_runs(documents: DataFrame, text: str = "text", min_repeats: int = 4, min_length: int = 6, keep: list[str] | None = None) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to each document.

    Words are whatever stands between blanks, compared as written and numbered from 0.  ``runs`` lists the
    ``start``, ``length`` and ``period`` (in words) of each run, by start, then period.  ``collapsed`` is the text
    with one period left of each run, its words joined by single spaces; words that several runs share go
    if any of them drops them.  A null, empty or blank text has no runs and collapses to ''.  Rows
    are treated one by one, so repeated rows and ids do not matter, and other columns are kept
    (input columns called ``runs`` or ``collapsed`` are replaced).  Very long texts are searched
    whole, in time that grows little faster than their length.
    """

    def compute(texts: pa.Array) -> dict[str, object]:
        words = split_words(texts, lower=False)
        runs = find_runs(words, min_repeats, min_length)
        change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        np.add.at(change, runs.starts + runs.periods, 1)
        np.add.at(change, runs.starts + runs.lengths, -1)
        kept = np.cumsum(change[:-1]) == 0
        of_text = np.searchsorted(words.first, runs.starts, "right") - 1
        with_runs = set(of_text.tolist())
        collapsed = []
        for i, value in enumerate(texts.cast(pa.large_binary()).to_pylist()):
            parts = (value or b"").split()
            if i in with_runs:
                parts = [w for w, k in zip(parts, kept[words.first[i] : words.first[i + 1]].tolist(), strict=True) if k]
            collapsed.append(b" ".join(parts))
        records = pa.StructArray.from_arrays(
            [pa.array(runs.starts - words.first[of_text]), pa.array(runs.lengths), pa.array(runs.periods)], names=["start", "length", "period"]
        )
        offsets = np.searchsorted(of_text, np.arange(len(texts) + 1)).astype(np.int32)
        return {"runs": pa.ListArray.from_arrays(offsets, records), "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string())}

    return add_text_columns(documents, text, compute, RUNS_SCHEMA, keep)


def strongest_run(runs: Column) -> Column:
    """The run that repeats most often (length by period); the first, then the one of smallest period, among equals."""
    order = F.transform(runs, lambda r: F.struct((-r["length"] / r["period"]).alias("repeats"), r["start"], r["period"], r["length"]))
    return F.array_min(order)
