"""Quality rules whose cutoffs are chosen from labelled documents at a controlled risk.

Fixed rules reject very short and very repetitive texts.  Each further rule
rejects texts in which a share, such as symbols per word, lies above a cutoff.
Cutoffs may only be used in a stratum (by default a language) where labelled
good documents prove that all of them together reject few: an exact binomial test,
corrected for the number of strata and of sets of cutoffs that could be chosen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.llm.columns import add_text_columns
from linecraft.llm.words import NOT_BLANK, repeated, split_words, sums, text_bytes, windows
from linecraft.sources.tables import table_path

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_NOT_NEWLINE = np.arange(256) != ord("\n")
_UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_LETTER = _UPPER | np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1))
_WINDOW = 5

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_lines bigint, n_marks bigint, n_upper bigint, n_letters bigint, n_echoes bigint"
)

#: For each rule, a dividend, a divisor and the cutoffs to try for their ratio.
RULES: dict[str, tuple[str, str, tuple[float, ...]]] = {
    "symbols": ("n_symbols", "n_words", (0.05, 0.1, 0.2, 0.3, 0.5, 1.0, 2.0)),
    "marks": ("n_marks", "n_words", (0.1, 0.2, 0.3, 0.5, 1.0)),
    "echoes": ("n_echoes", "n_words", (0.05, 0.1, 0.2, 0.3, 0.5)),
    "copied_lines": ("n_dup_lines", "n_lines", (0.2, 0.3, 0.5, 0.7)),
    "capitals": ("n_upper", "n_letters", (0.2, 0.3, 0.5, 0.7)),
    "word_length": ("word_chars", "n_words", (8.0, 10.0, 12.0, 15.0, 20.0)),
}


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts that the rules use, for each text; all are 0 for a null or empty one."""
    data, offsets = text_bytes(texts)
    words = split_words(texts, NOT_BLANK, lower=False)
    found, at = windows(words, _WINDOW)
    again = at[repeated(found, words.owners()[at])]
    covered = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    covered[again] += 1
    covered[again + _WINDOW] -= 1
    echoes = np.zeros(len(words.hashes), dtype=bool)
    echoes[1:] = words.hashes[1:] == words.hashes[:-1]
    echoes[words.first[:-1][words.counts > 0]] = False
    lines = split_words(texts, _NOT_NEWLINE, lower=False)
    filled = np.searchsorted(words.starts, lines.starts) < np.searchsorted(words.starts, lines.ends)
    line_keys = np.stack([lines.owners()[filled].astype(np.uint64), lines.hashes[filled]], axis=1)
    distinct = np.unique(line_keys, axis=0)[:, 0].astype(np.int64)
    n_lines = np.bincount(line_keys[:, 0].astype(np.int64), minlength=len(texts))
    return {
        "n_words": words.counts,
        "word_chars": sums(NOT_BLANK[data] & (data & 0xC0 != 0x80), offsets),
        "n_symbols": sums(_SYMBOLS[data], offsets),
        "n_dup_lines": n_lines - np.bincount(distinct, minlength=len(texts)),
        "n_repeat_words": sums(np.cumsum(covered)[:-1] > 0, words.first),
        "n_lines": n_lines,
        "n_marks": sums(data == ord("!"), offsets),
        "n_upper": sums(_UPPER[data], offsets),
        "n_letters": sums(_LETTER[data], offsets),
        "n_echoes": sums(echoes, words.first),
    }


def base_failed() -> Column:
    """Under 10 words, or more than 20% of the words in a 5-word window that the text repeats."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _ratio(rule: str) -> Column:
    dividend, divisor, _ = RULES[rule]
    return F.coalesce(F.try_divide(dividend, divisor), F.lit(0.0))


def binomial_tail(k: int, n: int, p: float) -> float:
    """The exact chance of at most ``k`` successes in ``n`` tries; 1 where ``k`` is not below the mean."""
    if n == 0 or k >= n * p:
        return 1.0
    log_term = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    term = math.exp(log_term + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    while term > total * 1e-17 and k >= 0:
        total += term
        term *= k / (n - k + 1) * (1 - p) / p
        k -= 1
    return total


def choose_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    key: str,
    quality: str,
    stratum: str,
    max_false_rejection: float,
    error: float,
) -> DataFrame:
    """One row per stratum: ``_stratum_of`` and ``_cutoffs``, a map from rule to cutoff.

    For each rule, that cutoff is proposed which rejects the most bad labelled documents over good ones, the loosest on
    a tie; a rule that gains nothing is left out.  Rules join in order of their gain, as long as good labelled documents
    would rarely be rejected in such low numbers by all of them together if the true rate were above
    ``max_false_rejection``.  The confidence is corrected for every set of cutoffs that could have been chosen in any stratum.
    """
    known = labels.select(F.col(key).alias("_key"), (F.col(quality) > 0).alias("_good")).where("_key IS NOT NULL AND _good IS NOT NULL")
    ratios = [_ratio(r).alias(r) for r in RULES]
    held = (
        measured.where(~base_failed())
        .join(known.distinct(), F.col(key) == F.col("_key"))
        .select(F.col(stratum).alias("_stratum_of"), "_good", *ratios)
        .checkpoint()
    )
    over = [F.col(r) > c for r, (_, _, cutoffs) in RULES.items() for c in cutoffs]
    counts = held.groupBy("_stratum_of").agg(F.array(*[F.sum(F.when(x, F.when(F.col("_good"), -1).otherwise(1)).otherwise(0)) for x in over]).alias("gains"))
    names = [(r, c) for r, (_, _, cutoffs) in RULES.items() for c in cutoffs]

    def propose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            proposed = []
            for row in frame.itertuples():
                best: dict[str, tuple[int, float]] = {}
                for (rule, cutoff), gain in zip(names, row.gains, strict=True):
                    if gain > 0 and (int(gain), cutoff) > best.get(rule, (0, 0.0)):
                        best[rule] = (int(gain), cutoff)
                order = sorted(best, key=lambda r: (-best[r][0], r))
                proposed.append([{"rule": r, "cutoff": best[r][1]} for r in order])
            yield pd.DataFrame({"_of": frame["_stratum_of"], "rules": proposed})

    proposals = counts.mapInPandas(propose, "_of string, rules array<struct<rule:string,cutoff:double>>").checkpoint()
    # The first proposed rule that rejects a document decides from which number of rules on it is lost.
    values = F.create_map(*[x for r in RULES for x in (F.lit(r), F.col(r))])
    rejects = F.transform("rules", lambda x: F.element_at(values, x["rule"]) > x["cutoff"])
    lost = (
        held.join(F.broadcast(proposals), F.col("_stratum_of") == F.col("_of"))
        .where("_good")
        .groupBy("_stratum_of", "rules")
        .agg(F.count(F.lit(1)).alias("n_good"), F.array(*[F.count_if(F.array_position(rejects, True) == k + 1) for k in range(len(RULES))]).alias("lost"))
    )
    sets = math.prod(len(cutoffs) + 1 for _, _, cutoffs in RULES.values())
    tests = lost.withColumn("n_tests", F.count(F.lit(1)).over(Window.partitionBy()) * sets)

    def admit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            chosen = []
            for row in frame.itertuples():
                together = np.cumsum(row.lost)[: len(row.rules)]
                passed = [binomial_tail(int(k), row.n_good, max_false_rejection) <= error / row.n_tests for k in together]
                n = passed.index(False) if False in passed else len(passed)
                chosen.append({r["rule"]: r["cutoff"] for r in row.rules[:n]})
            yield pd.DataFrame({"_stratum_of": frame["_stratum_of"], "_cutoffs": chosen})

    return tests.mapInPandas(admit, "_stratum_of string, _cutoffs map<string,double>")


def judge(
    documents: DataFrame,
    labels: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    quality: str = "quality",
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    error: float = 0.05,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to each document.

    With a chance of at least 1 - ``error``, the chosen rules together reject no more than
    ``max_false_rejection`` of the good documents in any stratum.  A stratum with too few labels
    to show that has only the fixed rules.  Null and empty texts have no words and
    fail the fixed rules; documents without a stratum form one of their own.
    Repeated rows are each judged, and the texts themselves are not shuffled.  The cutoffs
    sent to the tasks are a row for each stratum that has well over a hundred labelled
    good documents.
    """
    plain = documents.withColumn("_stratum", F.coalesce(F.col(stratum).cast("string"), F.lit("")))
    narrow = add_text_columns(plain, text, measure, MEASURES, keep=[key, "_stratum"])
    cutoffs = choose_cutoffs(narrow, labels, key, quality, "_stratum", max_false_rejection, error)
    measured = add_text_columns(plain, text, measure, MEASURES, keep=None if keep is None else [*keep, "_stratum"])
    passed = F.lit(True)
    for rule in RULES:
        cutoff = F.try_element_at("_cutoffs", F.lit(rule))
        passed &= cutoff.isNull() | (_ratio(rule) <= cutoff)
    return (
        measured.join(F.broadcast(cutoffs.where(F.size("_cutoffs") > 0)), F.col("_stratum") == F.col("_stratum_of"), "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & (F.col("_cutoffs").isNull() | passed))
        .drop("_stratum", "_stratum_of", "_cutoffs")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures of each document and whether it is kept for training."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    labels = spark.read.parquet(table_path(folder, "labels"))
    return judge(documents, labels, keep=["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
