"""Reference SQL (DuckDB dialect) for the access-log jobs.

Each constant states, independently of the Spark code, what one job returns
over a view named ``access_log``.  Tests run them with DuckDB and compare.
The grammar is spelled with explicit character classes so that DuckDB's
regular expressions agree with the JVM's on what counts as whitespace.
"""

# Non-whitespace: anything but space, tab, LF, VT, FF and CR.
_NS = r"[^ \t\n\x0B\f\r]"
_LOG = rf'({_NS}+) ({_NS}+) ({_NS}+) \[(.+)\] "([A-Z]*) *({_NS}+) *(.*)" ([0-9]+) ({_NS}+)'
_TIME = rf"([0-9]{{2}})/([0-9A-Za-z_]{{3}})/([0-9]{{4}}):([0-9]{{2}}):([0-9]{{2}}):([0-9]{{2}}) ({_NS}{{5}})"
_SIZE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

PARSED_ACCESS_LOG_SQL = f"""
SELECT file_name, pos, line,
       CASE WHEN is_valid THEN f.host END AS host,
       CASE WHEN is_valid THEN f.remote_identity END AS remote_identity,
       CASE WHEN is_valid THEN f.local_identity END AS local_identity,
       CASE WHEN is_valid AND t_ok AND mon IS NOT NULL AND mon > 0 AND yy >= 1
                 AND hh < 24 AND mi < 60 AND ss < 60
            THEN try_cast(printf('%04d-%02d-%02d %02d:%02d:%02d', yy, mon, dd, hh, mi, ss) AS TIMESTAMP)
       END AS time,
       CASE WHEN is_valid THEN f.method END AS method,
       CASE WHEN is_valid THEN f.endpoint END AS endpoint,
       CASE WHEN is_valid THEN f.protocol END AS protocol,
       CASE WHEN is_valid THEN status END AS status_code,
       CASE WHEN is_valid THEN size END AS size,
       is_valid
FROM (
  SELECT *,
         coalesce(ok AND status IS NOT NULL AND size IS NOT NULL, false) AS is_valid,
         regexp_matches(f.time_text, '{_TIME}') AS t_ok,
         list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], t.mo) AS mon,
         try_cast(t.yy AS INTEGER) AS yy, try_cast(t.dd AS INTEGER) AS dd,
         try_cast(t.hh AS INTEGER) AS hh, try_cast(t.mi AS INTEGER) AS mi, try_cast(t.ss AS INTEGER) AS ss
  FROM (
    SELECT *,
           try_cast(f.status_text AS INTEGER) AS status,
           CASE WHEN f.size_text = '-' THEN 0.0::DOUBLE
                WHEN regexp_full_match(f.size_text, '{_SIZE}')
                     AND isfinite(try_cast(f.size_text AS DOUBLE)) THEN try_cast(f.size_text AS DOUBLE)
           END AS size,
           regexp_extract(f.time_text, '{_TIME}', ['dd','mo','yy','hh','mi','ss','zone']) AS t
    FROM (
      SELECT file_name, pos, line,
             regexp_matches(line, '{_LOG}') AS ok,
             regexp_extract(line, '{_LOG}',
               ['host','remote_identity','local_identity','time_text','method','endpoint','protocol',
                'status_text','size_text']) AS f
      FROM (SELECT DISTINCT file_name, pos, line FROM access_log)
    )
  )
)
"""

_VALID = f"WITH parsed AS ({PARSED_ACCESS_LOG_SQL}), valid AS (SELECT * FROM parsed WHERE is_valid)\n"
_DAILY = _VALID + ", daily AS (SELECT *, CAST(day(time) AS INTEGER) AS day FROM valid WHERE time IS NOT NULL)\n"

ACCESS_LOG_PARSE_SQL = PARSED_ACCESS_LOG_SQL

NOT_FOUND_DAILY_SQL = _DAILY + """
SELECT day, count(*) AS n FROM daily WHERE status_code = 404 GROUP BY day ORDER BY day"""

NOT_FOUND_RECORDS_SQL = _VALID + """
SELECT file_name, pos, host, remote_identity, local_identity, time, method, endpoint, protocol, status_code, size
FROM valid WHERE status_code = 404"""

NOT_FOUND_ENDPOINTS_SQL = _VALID + """
SELECT DISTINCT endpoint FROM valid WHERE status_code = 404 ORDER BY endpoint LIMIT 40"""

TOP_NOT_FOUND_ENDPOINTS_SQL = _VALID + """
SELECT endpoint, count(*) AS n FROM valid WHERE status_code = 404
GROUP BY endpoint ORDER BY n DESC, endpoint LIMIT 30"""

TOP_NOT_FOUND_HOSTS_SQL = _VALID + """
SELECT host, count(*) AS n FROM valid WHERE status_code = 404
GROUP BY host ORDER BY n DESC, host LIMIT 25"""

CONTENT_SIZE_STATS_SQL = _VALID + """
SELECT min(size)::DOUBLE AS min_size, max(size)::DOUBLE AS max_size, avg(size)::DOUBLE AS avg_size FROM valid"""

STATUS_DISTRIBUTION_SQL = _VALID + """
SELECT status_code, count(*) AS n,
       count(*) / sum(count(*)) OVER () AS fraction,
       count(*) / sum(count(*)) OVER () * 100.0 AS percent
FROM valid GROUP BY status_code"""

FREQUENT_HOSTS_SQL = _VALID + """
SELECT host FROM valid GROUP BY host HAVING count(*) > 10 ORDER BY host LIMIT 20"""

ENDPOINT_HITS_SQL = _VALID + """
SELECT endpoint, count(*) AS n FROM valid GROUP BY endpoint"""

TOP_ENDPOINTS_SQL = _VALID + """
SELECT endpoint, count(*) AS n FROM valid GROUP BY endpoint ORDER BY n DESC, endpoint LIMIT 10"""

TOP_ERROR_ENDPOINTS_SQL = _VALID + """
SELECT endpoint, count(*) AS n FROM valid WHERE status_code <> 200
GROUP BY endpoint ORDER BY n DESC, endpoint LIMIT 10"""

TOP_HOSTS_SQL = _VALID + """
SELECT host, count(*) AS n FROM valid GROUP BY host ORDER BY n DESC, host LIMIT 10"""

UNIQUE_HOST_COUNT_SQL = _VALID + """
SELECT count(DISTINCT host) AS unique_hosts FROM valid"""

DAILY_UNIQUE_HOSTS_SQL = _DAILY + """
SELECT day, count(DISTINCT host) AS unique_hosts FROM daily GROUP BY day ORDER BY day"""

DAILY_REQUESTS_SQL = _DAILY + """
SELECT day, count(*) AS requests FROM daily GROUP BY day ORDER BY day"""

DAILY_REQUESTS_PER_HOST_SQL = _DAILY + """
SELECT day, CAST(count(*) // count(DISTINCT host) AS BIGINT) AS requests_per_host
FROM daily GROUP BY day ORDER BY day"""

DAILY_STATUS_COUNTS_SQL = _DAILY + """
SELECT day, status_code, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS fraction
FROM daily GROUP BY day, status_code ORDER BY day, status_code"""

DAILY_ERROR_RATE_SQL = _DAILY + """
SELECT day, count(*) AS requests,
       count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS server_errors,
       (count(*) FILTER (WHERE status_code BETWEEN 400 AND 599)) / count(*) AS error_rate
FROM daily GROUP BY day ORDER BY day"""

DAILY_SIZE_STATS_SQL = _DAILY + """
SELECT day, count(*) AS requests, sum(size)::DOUBLE AS total_size, min(size)::DOUBLE AS min_size,
       max(size)::DOUBLE AS max_size, avg(size)::DOUBLE AS avg_size
FROM daily GROUP BY day ORDER BY day"""

DAILY_TOP_ENDPOINTS_SQL = _DAILY + """
SELECT day, rank, endpoint, n FROM (
  SELECT day, endpoint, n,
         CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, endpoint) AS INTEGER) AS rank
  FROM (SELECT day, endpoint, count(*) AS n FROM daily GROUP BY day, endpoint)
) WHERE rank <= 10"""

ENDPOINT_STATUS_COUNTS_SQL = _VALID + """
SELECT endpoint, status_code, count(*) AS n FROM valid GROUP BY endpoint, status_code"""

ENDPOINT_NOT_FOUND_RATE_SQL = _VALID + """
SELECT endpoint, count(*) AS requests, count(*) FILTER (WHERE status_code = 404) AS not_found,
       (count(*) FILTER (WHERE status_code = 404)) / count(*) AS not_found_rate
FROM valid GROUP BY endpoint"""

HOST_REQUEST_COUNTS_SQL = _VALID + """
SELECT host, count(*) AS requests, count(*) FILTER (WHERE status_code = 404) AS not_found
FROM valid GROUP BY host"""

HOST_DAILY_REQUESTS_SQL = _DAILY + """
SELECT host, day, count(*) AS requests, count(*) FILTER (WHERE status_code = 404) AS not_found
FROM daily GROUP BY host, day"""

HOURLY_REQUESTS_SQL = _VALID + """
SELECT date_trunc('hour', time) AS hour_start, count(*) AS requests,
       count(*) FILTER (WHERE status_code = 404) AS not_found
FROM valid WHERE time IS NOT NULL GROUP BY 1 ORDER BY 1"""

LOG_FILE_QUALITY_SQL = f"""
WITH parsed AS ({PARSED_ACCESS_LOG_SQL}),
rows AS (SELECT file_name, count(*) AS n_rows FROM access_log GROUP BY file_name)
SELECT p.file_name, r.n_rows AS rows, count(*) AS lines,
       count(*) FILTER (WHERE is_valid) AS valid,
       count(*) FILTER (WHERE NOT is_valid) AS rejected,
       count(*) FILTER (WHERE is_valid AND time IS NULL) AS null_time
FROM parsed p JOIN rows r USING (file_name)
GROUP BY p.file_name, r.n_rows"""

VALID_RECORDS_SQL = _VALID + """
SELECT file_name, pos, host, remote_identity, local_identity, time, method, endpoint, protocol, status_code, size
FROM valid"""

DAILY_HOSTS_AND_REQUESTS_SQL = _DAILY + """
SELECT day, count(DISTINCT host) AS unique_hosts, count(*) AS requests FROM daily GROUP BY day ORDER BY day"""

HOST_SESSIONS_SQL = _VALID + """
, marked AS (
  SELECT host, time,
         CASE WHEN lag(time) OVER (PARTITION BY host ORDER BY time) IS NULL
                OR epoch(time) - epoch(lag(time) OVER (PARTITION BY host ORDER BY time)) > 1800
              THEN 1 ELSE 0 END AS opens
  FROM valid WHERE time IS NOT NULL),
numbered AS (
  SELECT host, time, sum(opens) OVER (PARTITION BY host ORDER BY time, opens DESC
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM marked)
SELECT host, CAST(session_no AS BIGINT) AS session_no, min(time) AS session_start, max(time) AS session_end,
       count(*) AS requests
FROM numbered GROUP BY host, session_no"""

# Each summary report with its key and its measure (NULL: a list without one).
_SUMMARIES = [
    ("status_distribution", STATUS_DISTRIBUTION_SQL, "status_code", "n"),
    ("frequent_hosts", FREQUENT_HOSTS_SQL, "host", "NULL"),
    ("endpoint_hits", ENDPOINT_HITS_SQL, "endpoint", "n"),
    ("top_endpoints", TOP_ENDPOINTS_SQL, "endpoint", "n"),
    ("top_error_endpoints", TOP_ERROR_ENDPOINTS_SQL, "endpoint", "n"),
    ("unique_host_count", UNIQUE_HOST_COUNT_SQL, "'unique_hosts'", "unique_hosts"),
    ("daily_unique_hosts", DAILY_UNIQUE_HOSTS_SQL, "day", "unique_hosts"),
    ("daily_requests", DAILY_REQUESTS_SQL, "day", "requests"),
    ("daily_requests_per_host", DAILY_REQUESTS_PER_HOST_SQL, "day", "requests_per_host"),
    ("not_found_endpoints", NOT_FOUND_ENDPOINTS_SQL, "endpoint", "NULL"),
    ("top_not_found_endpoints", TOP_NOT_FOUND_ENDPOINTS_SQL, "endpoint", "n"),
    ("top_not_found_hosts", TOP_NOT_FOUND_HOSTS_SQL, "host", "n"),
    ("not_found_daily_report", NOT_FOUND_DAILY_SQL, "day", "n"),
]

ACCESS_LOG_REPORTS_SQL = f"""
SELECT 'content_size_stats' AS report, item, value
FROM ({CONTENT_SIZE_STATS_SQL}) UNPIVOT INCLUDE NULLS (value FOR item IN (min_size, max_size, avg_size))
""" + "".join(
    f"\nUNION ALL SELECT '{report}', CAST({item} AS VARCHAR), CAST({value} AS DOUBLE) FROM ({sql})"
    for report, sql, item, value in _SUMMARIES
)

MERGED_DAILY_LOG_SQL = _VALID + f"""
, zoned AS (
  SELECT *, regexp_extract(regexp_extract(line, '{_LOG}', 4), '{_TIME}', 7) AS zone FROM valid WHERE time IS NOT NULL),
utc AS (
  SELECT *, time - to_minutes(CAST(zone[1] || '1' AS INTEGER) * (60 * CAST(zone[2:3] AS INTEGER) + CAST(zone[4:5] AS INTEGER))) AS utc_time
  FROM zoned WHERE regexp_full_match(zone, '[+-][0-9]{{4}}'))
SELECT CAST(utc_time AS DATE) AS utc_date,
       row_number() OVER (PARTITION BY CAST(utc_time AS DATE) ORDER BY utc_time, file_name, pos) AS n,
       utc_time, file_name, pos, line
FROM utc"""

PAGE_TRANSITIONS_SQL = _VALID + """
, steps AS (
  SELECT host, endpoint AS from_endpoint, time,
         lead(endpoint) OVER next AS to_endpoint, lead(time) OVER next AS next_time
  FROM valid WHERE time IS NOT NULL
  WINDOW next AS (PARTITION BY host ORDER BY time, file_name, pos))
SELECT from_endpoint, to_endpoint, count(*) AS n, count(DISTINCT host) AS hosts
FROM steps WHERE next_time - time <= INTERVAL 30 MINUTES GROUP BY ALL"""

_REFERRER = _LOG.replace("(", "(?:") + ' "([^"]*)"'

BROKEN_LINK_SOURCES_SQL = _VALID + f"""
SELECT referrer, endpoint, count(*) AS n, max(time) AS last_time
FROM (SELECT *, regexp_extract(line, '{_REFERRER}', 1) AS referrer FROM valid WHERE status_code = 404)
WHERE referrer NOT IN ('', '-') GROUP BY ALL"""
