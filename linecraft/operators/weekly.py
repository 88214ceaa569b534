"""Weekly case-count operators: the CSV line parser, month-of-year means and merges.

A weekly row is ``yyyy-MM-dd`` followed by six counts: the national count
``arg`` and five regional counts.  A week belongs to the calendar month it
starts in; "month-of-year" means pool all years.  Blank counts are NULL and
are skipped by the means, while 0 is a real value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linecraft.functions.weekly import (
    SERIES_COLUMNS,
    date_from_parts,
    month_name,
    searched_weekly_line,
    weekly_line_matched,
)
from linecraft.operators.common import approx_quantiles

WEEKLY_KEY = ["file_name", "week_start"]


def parse_weekly_series(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse weekly CSV lines into ``week_start`` and six counts plus ``is_valid``.

    Input columns are kept.  Headers, comments, blank lines, impossible
    dates, signs or decimal points inside the first five counts and counts
    beyond 64 bits are invalid and get NULL in every parsed column.  The
    grammar is searched once per line, inside an ``inline`` generator so that
    a pushed-down filter on ``is_valid`` does not search again.
    """
    searched = lines.select(
        "*", F.inline(F.array(F.struct(searched_weekly_line(F.col(line_col)).alias("_weekly"))))
    )
    parts = F.split(F.col("_weekly"), ",", -1)
    week_start = date_from_parts(F.get(parts, 0), F.get(parts, 1), F.get(parts, 2))
    texts = [F.get(parts, 3 + i) for i in range(len(SERIES_COLUMNS))]
    values = [F.when(t != "", t.try_cast("bigint")) for t in texts]
    overflow = F.lit(False)
    for t, v in zip(texts, values):
        overflow = overflow | ((t != "") & v.isNull())
    matched = weekly_line_matched(F.col("_weekly"))
    is_valid = F.coalesce(matched & week_start.isNotNull() & ~overflow, F.lit(False))
    return searched.select(
        *[F.col(c) for c in lines.columns],
        F.when(is_valid, week_start).alias("week_start"),
        *[F.when(is_valid, v).alias(name) for name, v in zip(SERIES_COLUMNS, values)],
        is_valid.alias("is_valid"),
    )


def valid_weekly_records(parsed: DataFrame, valid: bool = True) -> DataFrame:
    """Valid weekly records, or (``valid=False``) the rejected raw lines."""
    if valid:
        return parsed.where(F.col("is_valid")).drop("is_valid", "line")
    keep = [c for c in parsed.columns if c not in ["week_start", *SERIES_COLUMNS, "is_valid"]]
    return parsed.where(~F.col("is_valid")).select(*keep)


def monthly_average(weekly: DataFrame, value: str = "arg", by: list[str] | None = None) -> DataFrame:
    """Mean of ``value`` per calendar month of ``week_start`` (all years pooled), with ``weeks`` counted.

    Extra grouping columns go in ``by``.  Months without a value are absent.
    """
    keys = [*(by or []), F.month("week_start").cast("int").alias("month")]
    return (
        weekly.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.count(value).alias("weeks"), F.avg(F.col(value).cast("double")).alias("avg_value"))
    )


def ranked_months(monthly: DataFrame) -> DataFrame:
    """Months by descending mean (ties by month) with English names."""
    return monthly.select("month", month_name(F.col("month")).alias("month_name"), "avg_value").orderBy(
        F.col("avg_value").desc(), F.col("month").asc()
    )


def monthly_average_by_series(weekly: DataFrame) -> DataFrame:
    """Month-of-year count and mean of every series, one row per (series, month) with values.

    All six series are summed in one aggregation keyed by month, and only the
    resulting twelve rows are unpivoted, so the rows are never multiplied.
    """
    aggs = []
    for s in SERIES_COLUMNS:
        aggs += [F.count(s).alias(f"{s}__n"), F.sum(F.col(s).cast("double")).alias(f"{s}__sum")]
    per_month = weekly.groupBy(F.month("week_start").cast("int").alias("month")).agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(s).alias("series"), F.col(f"{s}__n").alias("weeks"), F.col(f"{s}__sum").alias("total"))
            for s in SERIES_COLUMNS
        ]
    )
    return (
        per_month.select("month", F.explode(entries).alias("e"))
        .where(F.col("e.weeks") > 0)
        .select(
            F.col("e.series").alias("series"),
            "month",
            F.col("e.weeks").cast("bigint").alias("weeks"),
            (F.col("e.total") / F.col("e.weeks")).cast("double").alias("avg_value"),
        )
    )


def ranked_months_by_series(by_series: DataFrame) -> DataFrame:
    """Rank months within each series by descending mean, ties by month."""
    w = Window.partitionBy("series").orderBy(F.col("avg_value").desc(), F.col("month").asc())
    return by_series.select(
        "series",
        F.row_number().over(w).cast("int").alias("rank"),
        "month",
        month_name(F.col("month")).alias("month_name"),
        "avg_value",
    )


def yearly_monthly_average(weekly: DataFrame, value: str = "arg") -> DataFrame:
    """Mean of ``value`` per calendar year and month, not pooled across years."""
    return (
        weekly.where(F.col(value).isNotNull())
        .groupBy(F.year("week_start").cast("int").alias("year"), F.month("week_start").cast("int").alias("month"))
        .agg(F.count(value).alias("weeks"), F.avg(F.col(value).cast("double")).alias("avg_value"))
        .orderBy("year", "month")
    )


def monthly_median(weekly: DataFrame, value: str = "arg") -> DataFrame:
    """Approximate median of ``value`` per month of the year (a value that occurs in the data)."""
    months = weekly.where(F.col(value).isNotNull()).withColumn("month", F.month("week_start").cast("int"))
    return approx_quantiles(months, value, {"median_value": 0.5}, by=["month"])


def weekly_file_quality(parsed: DataFrame) -> DataFrame:
    """Per file: lines, valid, rejected, repeated weeks and the first and last valid week."""
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_valid")).alias("valid"),
        F.count_distinct("week_start").alias("distinct_weeks"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
    )
    return per_file.select(
        "file_name",
        "lines",
        "valid",
        (F.col("lines") - F.col("valid")).alias("rejected"),
        (F.col("valid") - F.col("distinct_weeks")).alias("repeated_weeks"),
        "first_week",
        "last_week",
    )


def latest_per_week(records: DataFrame) -> DataFrame:
    """One record per (file_name, week_start): the one with the largest ``pos`` wins, whole.

    ``max_by`` aggregates partially before the shuffle, and taking the
    maximum is order-free and idempotent, so merging batches in any order, or
    the same batch twice, gives the same table.
    """
    payload = F.struct("pos", *SERIES_COLUMNS)
    return (
        records.groupBy(*WEEKLY_KEY)
        .agg(F.max_by(payload, F.col("pos")).alias("w"))
        .select(*WEEKLY_KEY, "w.pos", *[F.col(f"w.{s}").alias(s) for s in SERIES_COLUMNS])
    )
