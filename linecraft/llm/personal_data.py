"""Find personal data: patterns propose spans, checksums confirm them, nearby words adjust their score."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm.columns import add_text_columns
from linecraft.sources.tables import table_path

SPANS = "array<struct<kind:string,start:bigint,end:bigint,score:double,fixed:boolean>>"

#: The kinds in the order in which spans are listed; the first four have fixed rules.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id")

#: Spans that the fixed rules do not cover are reported from this score on.
LEAST_SCORE = 0.6
#: Characters before and after a span in which context words count.
CONTEXT = 40

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


class Proposal(NamedTuple):
    """A further pattern: the score of a match, and the words nearby that raise it."""

    kind: str
    pattern: re.Pattern[str]
    score: float
    words: re.Pattern[str]


_PHONE_WORDS = re.compile(r"\b(?:phone|telephone|tel|call|mobile|fax|telefon|anruf|téléphone|appel|teléfono|llame)", re.IGNORECASE)
_CARD_WORDS = re.compile(r"\b(?:card|visa|mastercard|amex|credit|karte|carte|tarjeta)", re.IGNORECASE)
_BANK_WORDS = re.compile(r"\b(?:iban|bank|account|konto|compte|cuenta)", re.IGNORECASE)
_ID_WORDS = re.compile(r"\b(?:ssn|social security|national id|tax id)", re.IGNORECASE)

PROPOSALS = (
    # Before cards, as part of an account number can look like one.
    Proposal("iban", re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"), 0.3, _BANK_WORDS),
    # A card or phone number that stands directly beside other digits, which the fixed rules read as one.
    Proposal("card", re.compile(r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])"), 0.3, _CARD_WORDS),
    Proposal("phone", re.compile(r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])"), 0.7, _PHONE_WORDS),
    Proposal("phone", re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"), 0.4, _PHONE_WORDS),
    Proposal("national_id", re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), 0.4, _ID_WORDS),
)

#: How many letters and digits an account number has, by its country.
ACCOUNT_SIZES = {
    country: size
    for size, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
        31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}


def luhn(digits: str) -> bool:
    """Whether a number's last digit is its Luhn check digit."""
    total = 0
    for k, digit in enumerate(reversed(digits)):
        n = int(digit) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number passes the ISO 7064 mod-97 test."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> list[tuple[int, int]]:
    """Addresses, found from their @ signs so that long runs of letters cost one pass."""
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append((start, done := domain.end()))
        at = text.find("@", max(at + 1, done))
    return found


def fixed_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Emails, IP addresses, cards and phone numbers by fixed rules; places count code points."""
    numbers = [m for m in _CARD.finditer(text) if m.end() - m.start() >= 13]
    return {
        "email": _emails(text),
        "ip": [m.span() for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))],
        "card": [m.span() for m in numbers if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)],
        "phone": [m.span() for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15],
    }


def _accounts(pattern: re.Pattern[str], text: str) -> Iterator[tuple[int, int]]:
    """Account numbers that pass their checksum, without the words and numbers that follow them."""
    at = 0
    while match := pattern.search(text, at):
        start, end = match.span()
        places = [k for k in range(start, end) if text[k] != " "]
        size = ACCOUNT_SIZES.get(match[0][:2], len(places))
        if size < len(places):
            end = places[size - 1] + 1
        if (end == match.end() or text[end] == " ") and mod97(text[start:end].replace(" ", "")):
            yield start, end
            at = end
        else:
            # What looked like the rest of this number may hold another one.
            at = start + 4


def _confirmed(kind: str, match: str) -> float:
    """What the checksum adds to the score: a failed one rules the span out."""
    if kind == "card":
        return 0.5 if luhn(_digits(match)) else -1.0
    if kind == "iban":
        return 0.6  # only numbers that pass are proposed
    return 0.0


def find_spans(text: str) -> list[tuple[str, int, int, float, bool]]:
    """All personal data in a text, by kind and then place, with scores from 0 to 1."""
    fixed = fixed_spans(text)
    found = [(kind, start, end, 1.0, True) for kind, spans in fixed.items() for start, end in spans]
    # What is taken, as stretches in order that don't overlap, so that a new span is held against its neighbours only.
    starts: list[int] = []
    ends: list[int] = []
    for start, end in sorted((start, end) for _, start, end, *_ in found):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    for kind, pattern, prior, words in PROPOSALS:
        for start, end in _accounts(pattern, text) if kind == "iban" else (m.span() for m in pattern.finditer(text)):
            score = prior + _confirmed(kind, text[start:end])
            if score < 0:
                continue
            if words.search(text, max(0, start - CONTEXT), start) or words.search(text, end, end + CONTEXT):
                score += 0.3
            at = bisect_right(ends, start)
            if score >= LEAST_SCORE and (at == len(starts) or end <= starts[at]):
                found.append((kind, start, end, min(score, 1.0), False))
                starts.insert(at, start)
                ends.insert(at, end)
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(documents: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``spans``: kind, start, end (code points, end exclusive), score, and whether a fixed rule found it.

    Null and empty texts have none.
    Repeated rows are each searched, and nothing is shuffled.
    """

    def compute(texts: pa.Array) -> dict[str, object]:
        names = ("kind", "start", "end", "score", "fixed")
        return {"spans": [[dict(zip(names, s, strict=True)) for s in find_spans(t or "")] for t in texts.to_pylist()]}

    return add_text_columns(documents, text, compute, f"spans {SPANS}", keep)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, with counts and a digest of what the fixed rules find."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    found = find_personal_data(documents, keep=["doc_id"])
    base = F.filter("spans", lambda s: s["fixed"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
