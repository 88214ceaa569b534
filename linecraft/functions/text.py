"""Column expressions for cleaning and splitting text and for anagram keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a cleaned line keeps: ASCII letters, ASCII digits and the six
# ASCII whitespace characters (space, tab, LF, CR, VT, FF).
_NOT_KEPT = r"[^A-Za-z0-9 \t\n\r\x0B\f]"
_WHITESPACE = " \t\n\r\x0b\f"


def normalize_text(text: Column) -> Column:
    """Delete everything but ASCII letters, digits and whitespace, lower-case, strip both ends.

    Nothing replaces a deleted character (``well-known`` -> ``wellknown``,
    ``Café`` -> ``caf``, ``a_b`` -> ``ab``); inner whitespace is kept as is.
    """
    return F.trim(F.lower(F.regexp_replace(text, _NOT_KEPT, "")), F.lit(_WHITESPACE))


def strip_whitespace(text: Column) -> Column:
    """Remove ASCII whitespace (space, tab, LF, CR, VT, FF) from both ends."""
    return F.trim(text, F.lit(_WHITESPACE))


def raw_tokens(line: Column) -> Column:
    """Split at every single space, keeping empty tokens (an empty line is one empty token)."""
    return F.when(line == "", F.array(F.lit(""))).otherwise(F.split(line, " ", -1))


def clean_tokens(line: Column) -> Column:
    """Words of a line: normalize, split at single spaces, drop empty tokens."""
    return F.filter(F.split(normalize_text(line), " ", -1), lambda t: t != "")


def pluralize(word: Column) -> Column:
    """Naive plural: the word followed by ``s``."""
    return F.concat(word, F.lit("s"))


def word_length(word: Column) -> Column:
    """Number of characters (code points) of a word."""
    return F.char_length(word).cast("int")


def char_signature(text: Column) -> Column:
    """The characters of ``text`` sorted by code point and concatenated.

    Two strings are anagrams exactly when their signatures are equal.
    Characters are whole code points (``substring`` works on code points) and
    are ordered by their UTF-8 bytes, which is code-point order.
    """
    chars = F.transform(
        F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1))),
        lambda i: F.substring(text, i, 1),
    )
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(F.array_sort(chars), "")
    )


def is_anagram(a: Column, b: Column) -> Column:
    """True when ``a`` and ``b`` hold the same code points in the same amounts; NULL if either is NULL.

    Case, spaces and accents count as written: no folding or normalization.
    Comparing lengths first skips the sort for most non-anagrams.
    """
    same_length = F.char_length(a) == F.char_length(b)
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("boolean")).otherwise(
        (a == b) | (same_length & (char_signature(a) == char_signature(b)))
    )


def format_count(word: Column, n: Column) -> Column:
    """Printable ``word:<TAB>count`` line."""
    return F.format_string("%s:\t%d", word, n)
