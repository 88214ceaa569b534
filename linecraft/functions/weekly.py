"""Column expressions for weekly case-count CSV lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linecraft.functions.weblog import MONTH_ABBREVIATIONS

# A weekly row starts with yyyy-MM-dd and six comma-prefixed digit fields;
# anything after the sixth field's digits is ignored.
WEEKLY_LINE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}),(\d*),(\d*),(\d*),(\d*),(\d*),(\d*)"

# The six count columns, in file order: the national count then five regions.
SERIES_COLUMNS = ["arg", "bsas", "caba", "mdza", "stafe", "cba"]

_FIELDS_PATTERN = WEEKLY_LINE_PATTERN + r"(?s:.*)"
_FIELDS_REPLACEMENT = ",".join(f"${i}" for i in range(1, 10))


def searched_weekly_line(line: Column) -> Column:
    """One search of the weekly grammar: ``yyyy,MM,dd,c1,...,c6`` when the line matches.

    A "\n" is appended first.  The captured fields are digits only, so a
    match never ends in it (it ends in a digit or a comma), while a line that
    does not match comes back unchanged and still ends in the "\n".
    """
    return F.regexp_replace(F.concat(line, F.lit("\n")), _FIELDS_PATTERN, _FIELDS_REPLACEMENT)


def weekly_line_matched(searched: Column) -> Column:
    return ~searched.endswith("\n")


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Calendar date from its digit strings; NULL for an impossible date or year 0."""
    y, m, d = year.try_cast("int"), month.try_cast("int"), day.try_cast("int")
    return F.when(y >= 1, F.try_to_date(F.format_string("%04d-%02d-%02d", y, m, d), "yyyy-MM-dd"))


def month_name(month: Column) -> Column:
    """English three-letter name of a month number 1..12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), month.cast("int"))
