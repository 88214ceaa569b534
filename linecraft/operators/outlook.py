"""What to expect of each site's weekly counts: alerts for unusual weeks and a forecast for the coming year.

Both take one row per ``file_name`` and ``week_start`` with the national count
``arg``.  A site has one row per week of the calendar, so its rows fit one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Days in 52 weeks.
YEAR_DAYS = 364


def _days(date: Column) -> Column:
    return F.datediff(date, F.lit("1970-01-01").cast("date"))


def outbreak_alerts(weekly: DataFrame, years: int = 5) -> DataFrame:
    """Flag weeks whose count is high for the season, judged by the same site's ``years`` years before.

    The baseline of a week is made of the counts 52 weeks earlier, a week to either side of that, and the same for
    each year further back.  ``baseline_weeks`` tells how many of them there are (missing
    weeks and NULL counts are none, 0 is one).  ``threshold`` is their mean plus twice their sample
    standard deviation, NULL with fewer than two; ``is_high`` says whether ``arg`` exceeds it.
    """
    # Weeks that begin on another day of the week are never a whole number of weeks away.
    aligned = Window.partitionBy("file_name", F.pmod("_day", F.lit(7))).orderBy("_day")
    seasons = [aligned.rangeBetween(-7 * (52 * y + 1), -7 * (52 * y - 1)) for y in range(1, years + 1)]
    # The frames hold three weeks each, so the lists stay short.
    baseline = F.concat(*[F.collect_list("arg").over(season) for season in seasons])
    rows = weekly.select("file_name", "week_start", "arg", _days(F.col("week_start")).alias("_day")).withColumn("_past", baseline)

    n = F.size("_past")
    mean = F.aggregate("_past", F.lit(0.0), lambda total, x: total + x) / n
    rows = rows.withColumn("_mean", F.when(n >= 2, mean))
    squares = F.aggregate("_past", F.lit(0.0), lambda total, x: total + (x - F.col("_mean")) * (x - F.col("_mean")))
    threshold = F.when(n >= 2, F.col("_mean") + 2 * F.sqrt(squares / (n - 1)))
    return rows.select(
        "file_name", "week_start", "arg", n.alias("baseline_weeks"), threshold.alias("threshold"), (F.col("arg") > threshold).alias("is_high")
    )


def seasonal_forecast(weekly: DataFrame, reach_days: int = 14, yearly_decay: float = 0.8) -> DataFrame:
    """Forecast each site's next 52 weeks, and its last 52 as if they had not happened yet.

    The forecast of a week is the mean of the site's counts within ``reach_days`` of the same date in all earlier
    years, where each year counts ``yearly_decay`` times as much as the one after it.  Where there are
    none, all the site's earlier counts are taken; without any, the forecast is NULL.

    Rows: the weeks recorded in the 52 weeks up to the site's latest one, with ``arg`` as recorded and a forecast
    made from the weeks before those only; then the 52 weeks after the latest, with ``arg`` NULL.
    """
    site = Window.partitionBy("file_name")
    recorded = weekly.select("file_name", "week_start", "arg", F.max("week_start").over(site).alias("_last"))
    coming = F.transform(F.sequence(F.lit(1), F.lit(52)), lambda k: F.date_add("_last", (7 * k).cast("int")))
    week = F.explode(F.when(F.col("week_start") == F.col("_last"), F.concat(F.array("week_start"), coming)).otherwise(F.array("week_start")))
    rows = recorded.withColumn("_week", week).select(
        "file_name", "_last", F.when(F.col("_week") == F.col("week_start"), F.col("arg")).alias("arg"), F.col("_week").alias("week_start")
    )

    age = F.datediff("_last", "week_start")
    weight = F.when(F.col("arg").isNotNull(), F.pow(F.lit(yearly_decay), F.floor(age / YEAR_DAYS)))
    rows = rows.select(
        "*",
        F.dayofyear("week_start").alias("_date"),
        weight.alias("_weight"),
        # What the back-test may know: nothing of the last 52 weeks.
        F.when(age >= YEAR_DAYS, weight).alias("_early"),
    )
    date = site.orderBy("_date")
    # The same season lies on both sides of New Year.
    season = [date.rangeBetween(shift - reach_days, shift + reach_days) for shift in (-365, 0, 365)]

    def expected(weights: str) -> Column:
        def mean(frames: list) -> Column:
            def total(c: Column) -> Column:
                return sum((F.coalesce(F.sum(c).over(frame), F.lit(0.0)) for frame in frames), F.lit(0.0))

            return F.try_divide(total(F.col(weights) * F.col("arg")), total(F.col(weights)))

        return F.coalesce(mean(season), mean([site]))

    forecast = F.when(F.col("week_start") > F.col("_last"), expected("_weight")).otherwise(expected("_early"))
    return (
        rows.select("file_name", "week_start", "arg", forecast.alias("forecast"), "_last")
        .where(F.datediff("_last", "week_start") < YEAR_DAYS)
        .drop("_last")
    )
