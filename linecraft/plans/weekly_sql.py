"""Reference SQL (DuckDB dialect) for the weekly-series jobs, over a view ``weekly_lines``."""

_WEEKLY = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}),([0-9]*),([0-9]*),([0-9]*),([0-9]*),([0-9]*),([0-9]*)"
_SERIES = ["arg", "bsas", "caba", "mdza", "stafe", "cba"]


def _value(s: str) -> str:
    return f"CASE WHEN g.{s} <> '' THEN try_cast(g.{s} AS BIGINT) END"


_OVERFLOW = " OR ".join(f"(g.{s} <> '' AND try_cast(g.{s} AS BIGINT) IS NULL)" for s in _SERIES)

PARSED_WEEKLY_SQL = f"""
SELECT file_name, pos, line,
       CASE WHEN is_valid THEN d END AS week_start,
       {", ".join(f"CASE WHEN is_valid THEN {_value(s)} END AS {s}" for s in _SERIES)},
       is_valid
FROM (
  SELECT *, coalesce(ok AND d IS NOT NULL AND NOT ({_OVERFLOW}), false) AS is_valid
  FROM (
    SELECT *, CASE WHEN try_cast(g.y AS INTEGER) >= 1
                   THEN try_cast(g.y || '-' || g.m || '-' || g.d AS DATE) END AS d
    FROM (
      SELECT file_name, pos, line, regexp_matches(line, '{_WEEKLY}') AS ok,
             regexp_extract(line, '{_WEEKLY}', ['y','m','d',{",".join(repr(s) for s in _SERIES)}]) AS g
      FROM weekly_lines)))
"""

_VALID = f"WITH parsed AS ({PARSED_WEEKLY_SQL}), valid AS (SELECT * FROM parsed WHERE is_valid)\n"

WEEKLY_SERIES_PARSE_SQL = PARSED_WEEKLY_SQL

_MONTHS = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"

MONTHLY_AVERAGE_REPORT_SQL = _VALID + f"""
SELECT CAST(month(week_start) AS INTEGER) AS month, {_MONTHS}[month(week_start)] AS month_name,
       avg(arg)::DOUBLE AS avg_value
FROM valid WHERE arg IS NOT NULL GROUP BY 1, 2 ORDER BY avg_value DESC, month"""

MONTHLY_AVERAGE_PER_FILE_SQL = _VALID + """
SELECT file_name, CAST(month(week_start) AS INTEGER) AS month, count(arg) AS weeks, avg(arg)::DOUBLE AS avg_value
FROM valid WHERE arg IS NOT NULL GROUP BY 1, 2"""

MONTHLY_AVERAGE_BY_SERIES_SQL = _VALID + """
SELECT series, CAST(month(week_start) AS INTEGER) AS month, count(value) AS weeks, avg(value)::DOUBLE AS avg_value
FROM (UNPIVOT (SELECT week_start, arg, bsas, caba, mdza, stafe, cba FROM valid)
      ON arg, bsas, caba, mdza, stafe, cba INTO NAME series VALUE value)
WHERE value IS NOT NULL GROUP BY 1, 2"""

RANKED_MONTHS_BY_SERIES_SQL = (
    "WITH by_series AS (" + MONTHLY_AVERAGE_BY_SERIES_SQL + f""")
SELECT series, CAST(row_number() OVER (PARTITION BY series ORDER BY avg_value DESC, month) AS INTEGER) AS rank,
       month, {_MONTHS}[month] AS month_name, avg_value
FROM by_series"""
)

YEARLY_MONTHLY_AVERAGE_SQL = _VALID + """
SELECT CAST(year(week_start) AS INTEGER) AS year, CAST(month(week_start) AS INTEGER) AS month,
       count(arg) AS weeks, avg(arg)::DOUBLE AS avg_value
FROM valid WHERE arg IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

WEEKLY_FILE_QUALITY_SQL = f"""
WITH parsed AS ({PARSED_WEEKLY_SQL})
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE is_valid) AS valid,
       count(*) FILTER (WHERE NOT is_valid) AS rejected,
       count(*) FILTER (WHERE is_valid) - count(DISTINCT week_start) AS repeated_weeks,
       min(week_start) AS first_week, max(week_start) AS last_week
FROM parsed GROUP BY file_name"""

WEEKLY_SERIES_UPSERT_SQL = _VALID + """
SELECT file_name, week_start, pos, arg, bsas, caba, mdza, stafe, cba
FROM (SELECT *, row_number() OVER (PARTITION BY file_name, week_start ORDER BY pos DESC) AS r FROM valid)
WHERE r = 1"""

VALID_WEEKLY_RECORDS_SQL = _VALID + """
SELECT file_name, pos, week_start, arg, bsas, caba, mdza, stafe, cba FROM valid"""

WEEKLY_OUTBREAK_ALERTS_SQL = f"""
WITH current AS ({WEEKLY_SERIES_UPSERT_SQL}),
past AS (
  SELECT w.file_name, w.week_start, w.arg, count(p.arg) AS baseline_weeks, avg(p.arg) + 2 * stddev_samp(p.arg) AS threshold
  FROM current w LEFT JOIN current p
    ON p.file_name = w.file_name AND (w.week_start - p.week_start) IN (SELECT 7 * (52 * y + k) FROM range(1, 6) a(y), range(-1, 2) b(k))
  GROUP BY ALL)
SELECT file_name, week_start, arg, baseline_weeks, threshold, arg > threshold AS is_high FROM past"""

WEEKLY_FORECAST_SQL = f"""
WITH current AS (SELECT *, max(week_start) OVER (PARTITION BY file_name) AS latest FROM ({WEEKLY_SERIES_UPSERT_SQL})),
wanted AS (
  SELECT file_name, week_start, arg, latest - 364 AS known FROM current WHERE week_start > latest - 364
  UNION ALL
  SELECT file_name, CAST(latest + CAST(7 * k AS INTEGER) AS DATE), NULL, latest FROM current, range(1, 53) r(k) WHERE week_start = latest),
weighed AS (
  SELECT w.file_name, w.week_start, w.arg, c.arg AS past, pow(0.8, (c.latest - c.week_start) // 364) AS weight,
         abs(dayofyear(w.week_start) - dayofyear(c.week_start)) AS apart
  FROM wanted w LEFT JOIN current c ON c.file_name = w.file_name AND c.arg IS NOT NULL AND c.week_start <= w.known)
SELECT file_name, week_start, arg,
       coalesce(sum(weight * past) FILTER (WHERE apart <= 14 OR apart BETWEEN 351 AND 379)
                  / sum(weight) FILTER (WHERE apart <= 14 OR apart BETWEEN 351 AND 379),
                sum(weight * past) / sum(weight)) AS forecast
FROM weighed GROUP BY ALL"""
