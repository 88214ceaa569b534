"""Column expressions for the web access-log grammar.

A log line is valid when it *contains* the Common Log Format pattern below
(searched, not anchored), so a Combined Log Format line also parses and simply
loses its referrer and agent.  The regular expressions are evaluated by the
JVM, inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common Log Format: host, identity, user, [time], "method endpoint protocol",
# status and size.
LOG_GRAMMAR = r'(\S+) (\S+) (\S+) \[(.+)\] "([A-Z]*) *(\S+) *(.*)" (\d+) (\S+)'

# What the grammar captures, in group order: seven texts that the first search
# finds, the fourth of which (from the time to the request's end) a second one splits.
LINE_FIELDS = ["host", "remote_identity", "local_identity", "time_and_request", "status_text", "referrer", "size_text"]
REQUEST_FIELDS = ["time_text", "method", "endpoint", "protocol"]

# The first search, as the JVM runs it; its time grows with the length of the line, whatever it holds.
# (?d) makes only "\n" a line terminator for ".".  The pieces, in order:
# 1. skip to where some text between two "\n" begins, or the line;
# 2. take the first place in it where host, identity, user and "[" follow each other.  The group
#    is atomic: if the rest does not fit behind the first such place, it fits behind none;
# 3. ask for a request and, after its first character, for a closing quote with status and size.
#    Only the first possible request is tried, since a later one leaves less room for the rest;
# 4. run to the last closing quote with status and size.
# A referrer in quotes may follow the size, as in the Combined Log Format.
_LINE_PATTERN = (
    r"(?d)^(?s:.*?)(?<![^\n])"
    r"(?>.*?(?<!\S)(\S++) (\S++) (\S++) \[)"
    r'(?=(?>.+?\] " *+\S).*" \d+ \S)'
    r'(.+)" (\d+) (\S+)(?: "([^"\n]*)")?(?s:.*)'
)
# No field can hold a "\n", so splitting on it recovers the fields exactly.  The size comes last: it is never empty.
_LINE_REPLACEMENT = "$1\n$2\n$3\n$4\n$5\n$7\n$6"

# The second search: the time runs to the last "] " that a request follows.
_REQUEST_PATTERN = r'(?d)^(.+)\] "([A-Z]*) *(\S+) *(.*)$'
_REQUEST_REPLACEMENT = "$1\n$2\n$3\n$4"

# Log time: dd/Mon/yyyy:HH:mm:ss, a space, then a five-character offset.
LOG_TIME_PATTERN = r"(\d{2})/(\w{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) (\S{5})"

# English month abbreviations, January first, matched in exact case.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# A response size is "-" (nothing sent) or a plain decimal number.
SIZE_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def searched_log_line(line: Column) -> Column:
    """The result of one grammar search over ``line`` (see ``log_line_fields``).

    A "\n" is appended before the search.  No field can contain it, so it
    never changes the match; a matching line comes back as its fields (the
    last one, the size, is never empty), and a line that does not match
    comes back unchanged, still ending in the "\n".
    """
    return F.regexp_replace(F.concat(line, F.lit("\n")), _LINE_PATTERN, _LINE_REPLACEMENT)


def log_line_matched(searched: Column) -> Column:
    """Whether the searched line matched the grammar."""
    return ~searched.endswith("\n")


def log_line_fields(searched: Column) -> Column:
    """``LINE_FIELDS`` as an array, of a searched line that matched."""
    return F.split(searched, "\n", -1)


def log_request_fields(time_and_request: Column) -> Column:
    """``REQUEST_FIELDS`` as an array, of that field of a line that matched."""
    return F.split(F.regexp_replace(time_and_request, _REQUEST_PATTERN, _REQUEST_REPLACEMENT), "\n", -1)


def parse_status(status_text: Column) -> Column:
    """Status digits as a 32-bit int; NULL when they overflow it."""
    return status_text.try_cast("int")


def parse_size(size_text: Column) -> Column:
    """Response size as a double: '-' is 0, a finite decimal number is itself, anything else NULL."""
    number = size_text.try_cast("double")
    finite = number.isNotNull() & (number != F.lit(float("inf"))) & (number != F.lit(float("-inf")))
    return (
        F.when(size_text == "-", F.lit(0.0))
        .when(size_text.rlike(SIZE_NUMBER_PATTERN) & finite, number)
        .otherwise(F.lit(None).cast("double"))
    )


_TIME_FIELDS_PATTERN = r"^(?s:.*?)" + LOG_TIME_PATTERN + r"(?s:.*)"
_TIME_FIELDS_REPLACEMENT = "$3-$2-$1-$4-$5-$6-$7"


def searched_log_time(text: Column) -> Column:
    """One search of the time pattern: ``yyyy-Mon-dd-HH-mm-ss-offset`` when it matches.

    As for log lines, a "\n" is appended first: a match never ends in it
    (the offset is never blank) and a miss always does.
    """
    return F.regexp_replace(F.concat(text, F.lit("\n")), _TIME_FIELDS_PATTERN, _TIME_FIELDS_REPLACEMENT)


def log_time_matched(searched: Column) -> Column:
    return ~searched.endswith("\n")


def log_time_parts(searched: Column) -> Column:
    """``[year, month name, day, hour, minute, second, offset]`` of a searched time that matched."""
    return F.split(searched, "-", 7)


def offset_minutes(offset: Column) -> Column:
    """Minutes east of UTC of an offset such as ``+0530`` (``hhmm``, as written); NULL if it has another form."""
    minutes = F.substring(offset, 2, 2).try_cast("int") * 60 + F.substring(offset, 4, 2).try_cast("int")
    return F.when(offset.rlike(r"^[+-][0-9]{4}\z"), F.when(offset.startswith("-"), -minutes).otherwise(minutes))


def time_from_parts(parts: Column, matched: Column) -> Column:
    """Wall-clock timestamp from ``log_time_parts``; NULL unless matched and a real time before second 60."""
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.get(parts, 1))
    second = F.get(parts, 5).try_cast("int")
    stamp = F.try_make_timestamp_ntz(
        F.get(parts, 0).try_cast("int"),
        month.cast("int"),
        F.get(parts, 2).try_cast("int"),
        F.get(parts, 3).try_cast("int"),
        F.get(parts, 4).try_cast("int"),
        second,
    )
    ok = matched & (month > 0) & (second < 60) & (F.get(parts, 0).try_cast("int") >= 1)
    return F.when(ok, stamp).otherwise(F.lit(None).cast("timestamp_ntz"))


def parse_log_time(text: Column) -> Column:
    """Wall-clock time of a log timestamp such as ``01/Aug/1995:00:00:01 -0400``.

    The first ``dd/Mon/yyyy:HH:mm:ss +zzzz`` in the text is read; the offset
    must be present but is ignored, so the result is the time as written.
    An unknown or wrongly cased month, an impossible date, second 60 or a
    missing match all give NULL.  The session time zone plays no part.
    """
    searched = searched_log_time(text)
    return time_from_parts(log_time_parts(searched), log_time_matched(searched))
