"""Access-log operators: the line parser and the traffic, error and size reports.

``parse_access_log`` turns raw lines into typed request records.  The reports
take the valid records (see ``valid_records``) and are plain aggregations:
each one groups on its own key with partial aggregation before the shuffle,
which keeps a hot host or endpoint cheap.  "day" is always the day of the
month of the wall-clock time, so 1 June and 1 July fall on the same day; rows
whose time could not be read are left out of the daily reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linecraft.functions.weblog import (
    LINE_FIELDS,
    REQUEST_FIELDS,
    log_line_fields,
    log_line_matched,
    log_request_fields,
    log_time_matched,
    log_time_parts,
    offset_minutes,
    searched_log_line,
    searched_log_time,
    time_from_parts,
    parse_size,
    parse_status,
)
from linecraft.operators.common import approx_distinct, approx_quantiles, count_by, drop_copies, share_within, top_k, top_k_per_group
from linecraft.operators.numbering import number_rows

# Columns of a typed request record, in order.
RECORD_COLUMNS = [
    "host",
    "remote_identity",
    "local_identity",
    "time",
    "method",
    "endpoint",
    "protocol",
    "status_code",
    "size",
]

# Columns that ``parse_access_log`` adds only where they are asked for: the
# minutes that the written time is ahead of UTC (NULL where the offset is not
# ``+hhmm`` or ``-hhmm``), and the page that the visitor came from (NULL where the line names none).
OPTIONAL_COLUMNS = ["offset_minutes", "referrer"]

LINE_KEY = ["file_name", "pos"]


def parse_access_log(
    lines: DataFrame, line_col: str = "line", parse_time: bool = True, also: Sequence[str] = ()
) -> DataFrame:
    """Parse log lines into typed records plus an ``is_valid`` flag.

    Every input column is kept.  A line is valid when it contains the log
    grammar, its status fits a 32-bit int and its size is ``-`` (read as 0)
    or a finite number.  An unreadable time leaves a valid record with a NULL
    ``time``.  Invalid lines get NULL in every parsed column.

    With ``parse_time=False`` the ``time`` column is left out and its pattern
    never searched, for callers that do not need it (a generator's output is
    never pruned, so this has to be decided up front).  ``also`` names
    ``OPTIONAL_COLUMNS`` to add; ``offset_minutes`` needs the time.

    The grammar is searched once per line for all fields, and the time
    pattern once per time text.  The searches run in ``inline`` generators:
    a filter on the typed columns (such as ``is_valid``) cannot be pushed
    below a generator's output, so the searches are never repeated inside a
    pushed-down filter or in every column derived from them.
    """
    def once(df: DataFrame, **columns) -> DataFrame:
        # Columns made by a generator are computed exactly once per row.
        return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))

    def field(name: str) -> Column:
        if name in REQUEST_FIELDS:
            return F.get(F.col("_request"), REQUEST_FIELDS.index(name))
        return F.get(F.col("_fields"), LINE_FIELDS.index(name))

    searched = once(lines, _line=searched_log_line(F.col(line_col)))
    found = once(searched, _matched=log_line_matched(F.col("_line")), _fields=log_line_fields(F.col("_line")))
    typed = once(found, _status=parse_status(field("status_text")), _size=parse_size(field("size_text")))
    is_valid = F.coalesce(F.col("_matched") & F.col("_status").isNotNull() & F.col("_size").isNotNull(), F.lit(False))

    def keep(c: Column) -> Column:
        return F.when(is_valid, c)

    records = once(typed, _request=keep(log_request_fields(field("time_and_request"))))
    if parse_time:
        records = once(records, _time_text=searched_log_time(field("time_text")))
        records = once(records, _has_time=log_time_matched(F.col("_time_text")), _parts=log_time_parts(F.col("_time_text")))
        records = once(records, _time=time_from_parts(F.col("_parts"), F.col("_has_time")))

    parsed = {
        "host": keep(field("host")),
        "remote_identity": keep(field("remote_identity")),
        "local_identity": keep(field("local_identity")),
        "time": F.col("_time") if parse_time else None,
        "method": field("method"),
        "endpoint": field("endpoint"),
        "protocol": field("protocol"),
        "status_code": keep(F.col("_status")),
        "size": keep(F.col("_size")),
    }
    if "offset_minutes" in also:
        parsed["offset_minutes"] = F.when(F.col("_has_time"), offset_minutes(F.get(F.col("_parts"), 6)))
    if "referrer" in also:
        parsed["referrer"] = keep(F.nullif(field("referrer"), F.lit("")))
    return records.select(
        *[F.col(c) for c in lines.columns],
        *[c.alias(name) for name, c in parsed.items() if c is not None],
        is_valid.alias("is_valid"),
    )


def valid_log_records(parsed: DataFrame, valid: bool = True) -> DataFrame:
    """Valid records (``valid=True``) or the rejected raw lines (``valid=False``)."""
    if valid:
        return parsed.where(F.col("is_valid")).drop("is_valid")
    return parsed.where(~F.col("is_valid")).select(*[c for c in parsed.columns if c not in RECORD_COLUMNS + ["is_valid"]])


def valid_records(lines: DataFrame, columns: Sequence[str] = RECORD_COLUMNS, distinct_lines: bool = True) -> DataFrame:
    """Valid records of raw log lines, projected to ``columns``, one per (file_name, pos).

    The parse runs first and only the needed fields travel through the
    de-duplicating shuffle, so the shuffle is much narrower than the raw
    lines.  Reports whose answer cannot change when a copy is counted twice
    (distinct hosts, distinct endpoints) pass ``distinct_lines=False`` and
    skip that shuffle altogether.  ``columns`` may name ``OPTIONAL_COLUMNS``
    and columns of ``lines``.
    """
    also = [c for c in columns if c in OPTIONAL_COLUMNS]
    parsed = parse_access_log(lines, parse_time="time" in columns, also=also)
    records = valid_log_records(parsed).select(*dict.fromkeys([*LINE_KEY, *columns]))
    return drop_copies(records, LINE_KEY) if distinct_lines else records


def with_day(records: DataFrame) -> DataFrame:
    """Add ``day`` (day of the month, int) and drop records whose time is NULL."""
    return records.where(F.col("time").isNotNull()).withColumn("day", F.dayofmonth("time").cast("int"))


# ---------------------------------------------------------------------------
# Whole-log reports


def content_size_stats(records: DataFrame) -> DataFrame:
    """Minimum, maximum and mean response size; NULLs when there are no records."""
    return records.agg(
        F.min("size").cast("double").alias("min_size"),
        F.max("size").cast("double").alias("max_size"),
        F.avg("size").cast("double").alias("avg_size"),
    )


def status_distribution(records: DataFrame) -> DataFrame:
    """Requests per status code with each code's fraction and percent of all records."""
    counts = count_by(records, "status_code")
    return share_within(counts, "n", None, "fraction").withColumn("percent", F.col("fraction") * 100.0)


def frequent_hosts(records: DataFrame, more_than: int = 10, k: int = 20) -> DataFrame:
    """Up to ``k`` hosts with strictly more than ``more_than`` requests, by host name (not a ranking)."""
    return (
        count_by(records, "host")
        .where(F.col("n") > more_than)
        .select("host")
        .orderBy("host")
        .limit(k)
    )


def endpoint_hits(records: DataFrame) -> DataFrame:
    """Requests per endpoint."""
    return count_by(records, "endpoint")


def top_endpoints(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested endpoints, ties by endpoint."""
    return top_k(endpoint_hits(records), "n", "endpoint", k)


def top_error_endpoints(records: DataFrame, k: int = 10) -> DataFrame:
    """Top endpoints over every status other than 200 (so 302 and 304 count)."""
    return top_endpoints(records.where(F.col("status_code") != 200), k)


def top_hosts(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts with the most requests, ties by host."""
    return top_k(count_by(records, "host"), "n", "host", k)


def unique_host_count(records: DataFrame) -> DataFrame:
    """Exact number of distinct hosts (0 with no records)."""
    return records.agg(F.count_distinct("host").alias("unique_hosts"))


def approx_unique_host_count(records: DataFrame) -> DataFrame:
    """Estimated distinct hosts from HyperLogLog sketches merged as a tree; 0 with no records."""
    return approx_distinct(records, "host", "unique_hosts")


def host_request_counts(records: DataFrame) -> DataFrame:
    """Requests and 404 responses per host."""
    return records.groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") == 404).alias("not_found"),
    )


def endpoint_status_counts(records: DataFrame) -> DataFrame:
    """Requests per (endpoint, status code)."""
    return count_by(records, ["endpoint", "status_code"])


def endpoint_not_found_rate(records: DataFrame) -> DataFrame:
    """Requests, 404s and the 404 share per endpoint."""
    return (
        records.groupBy("endpoint")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("status_code") == 404).alias("not_found"),
        )
        .withColumn("not_found_rate", (F.col("not_found") / F.col("requests")).cast("double"))
    )


def size_quantiles(records: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of size (KLL sketches merged as a tree); NULL with no records."""
    return approx_quantiles(records, "size", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_top_endpoints(records: DataFrame, k: int = 10, buckets: int = 64, tracked: int = 10000, fan_in: int = 64) -> DataFrame:
    """The most requested endpoints with estimated counts, from bounded frequent-items sketches in one pass.

    Endpoints are hashed into ``buckets`` disjoint groups and each group is
    folded into sketches (at most ``tracked`` items each).  The sketches are
    merged as a tree: first per (group, task number modulo ``fan_in``), then
    per group, so no step reads one sketch per task.  An endpoint's estimate
    is never below its true count, and above it by at most a small share of
    its group's requests.  The overall top ``k`` are among the groups' top ``k``.
    """
    bucket = F.pmod(F.xxhash64("endpoint"), F.lit(buckets)).alias("bucket")
    partial = records.groupBy(bucket, (F.spark_partition_id() % fan_in).alias("fan")).agg(
        F.expr(f"approx_top_k_accumulate(endpoint, {int(tracked)})").alias("sketch")
    )
    merged = partial.groupBy("bucket").agg(F.expr(f"approx_top_k_combine(sketch, {int(tracked)})").alias("sketch"))
    leaders = merged.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {int(k)})")).alias("t"))
    return top_k(leaders.select(F.col("t.item").alias("endpoint"), F.col("t.count").alias("n")), "n", "endpoint", k)


# ---------------------------------------------------------------------------
# 404 reports


def not_found_records(records: DataFrame) -> DataFrame:
    """Whole records with status 404 (parse failures are not 404s)."""
    return records.where(F.col("status_code") == 404)


def not_found_endpoints(records: DataFrame, k: int = 40) -> DataFrame:
    """Up to ``k`` distinct endpoints that returned 404, in endpoint order."""
    return not_found_records(records).select("endpoint").distinct().orderBy("endpoint").limit(k)


def top_not_found_endpoints(records: DataFrame, k: int = 30) -> DataFrame:
    """Endpoints with the most 404s."""
    return top_endpoints(not_found_records(records), k)


def top_not_found_hosts(records: DataFrame, k: int = 25) -> DataFrame:
    """Hosts with the most 404s."""
    return top_k(count_by(not_found_records(records), "host"), "n", "host", k)


# ---------------------------------------------------------------------------
# Daily and hourly reports


def daily_not_found(records: DataFrame) -> DataFrame:
    """404 responses per day of the month; days without one are absent."""
    return count_by(with_day(not_found_records(records)), "day").orderBy("day")


def daily_requests(records: DataFrame) -> DataFrame:
    """Requests per day of the month."""
    return count_by(with_day(records), "day", "requests").orderBy("day")


def daily_unique_hosts(records: DataFrame) -> DataFrame:
    """Distinct hosts per day of the month."""
    return (
        with_day(records)
        .groupBy("day")
        .agg(F.count_distinct("host").alias("unique_hosts"))
        .orderBy("day")
    )


def approx_daily_unique_hosts(records: DataFrame) -> DataFrame:
    """Estimated distinct hosts per day of the month, from HyperLogLog sketches."""
    return approx_distinct(with_day(records), "host", "unique_hosts", by=["day"]).orderBy("day")


def daily_requests_per_host(records: DataFrame) -> DataFrame:
    """Requests divided by distinct hosts per day, rounded down.

    One aggregate computes both counts, so no join of two daily tables is needed.
    """
    return (
        with_day(records)
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("host").alias("hosts"))
        .select("day", F.expr("requests div hosts").cast("bigint").alias("requests_per_host"))
        .orderBy("day")
    )


def daily_status_counts(records: DataFrame) -> DataFrame:
    """Requests per (day, status code) and their share of the day."""
    counts = count_by(with_day(records), ["day", "status_code"])
    return share_within(counts, "n", "day", "fraction").orderBy("day", "status_code")


def daily_error_rate(records: DataFrame) -> DataFrame:
    """Per day of the month: requests, 4xx and 5xx responses and the share of both together."""
    status = F.col("status_code")
    return (
        with_day(records)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if((status >= 400) & (status < 500)).alias("client_errors"),
            F.count_if((status >= 500) & (status < 600)).alias("server_errors"),
        )
        .withColumn(
            "error_rate", ((F.col("client_errors") + F.col("server_errors")) / F.col("requests")).cast("double")
        )
        .orderBy("day")
    )


def daily_size_stats(records: DataFrame) -> DataFrame:
    """Requests, bytes served and size statistics per day of the month."""
    return (
        with_day(records)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("size").cast("double").alias("total_size"),
            F.min("size").cast("double").alias("min_size"),
            F.max("size").cast("double").alias("max_size"),
            F.avg("size").cast("double").alias("avg_size"),
        )
        .orderBy("day")
    )


def daily_top_endpoints(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested endpoints of each day of the month, ranked."""
    counts = count_by(with_day(records), ["day", "endpoint"])
    return top_k_per_group(counts, "day", "n", "endpoint", k).select("day", "rank", "endpoint", "n")


def host_daily_requests(records: DataFrame) -> DataFrame:
    """Requests and 404s per (host, day of the month)."""
    return (
        with_day(records)
        .groupBy("host", "day")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("status_code") == 404).alias("not_found"),
        )
    )


def hour_start(time):
    """Wall-clock time truncated to the hour, built from its fields so no time zone can shift it."""
    return F.make_timestamp_ntz(F.year(time), F.month(time), F.dayofmonth(time), F.hour(time), F.lit(0), F.lit(0))


def hourly_requests(records: DataFrame) -> DataFrame:
    """Requests and 404s per wall-clock hour (the offset is ignored, as written in the log)."""
    return (
        records.where(F.col("time").isNotNull())
        .groupBy(hour_start(F.col("time")).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("status_code") == 404).alias("not_found"),
        )
        .orderBy("hour_start")
    )


def wall_seconds(time):
    """Seconds since 1970-01-01 00:00 of a wall-clock time, computed from its fields (no time zone)."""
    days = F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def host_sessions(records: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per host, requests grouped into sessions that end after ``gap_seconds`` of silence.

    A host's first request opens a session, and so does every request that
    comes more than ``gap_seconds`` after the host's previous one.  Rows:
    ``host, session_no`` (1, 2, ... in time order), ``session_start``,
    ``session_end`` and ``requests``.  Times are the wall clock as written.

    The work is split by (host, calendar day), so a host that sends a large
    share of all requests is spread over many tasks.  Requests are folded per
    second and joined to pieces of a session inside their day; a day has few
    pieces, and only these are ordered per host, where a piece that starts
    soon after the one before it goes on with its session.
    """
    seconds = wall_seconds(F.col("time"))
    timed = (
        records.where(F.col("time").isNotNull())
        .groupBy("host", "time")
        .agg(F.count(F.lit(1)).alias("hits"))
        .select("host", "time", "hits", seconds.alias("secs"), F.floor(seconds / 86400).alias("day"))
    )
    by_day = Window.partitionBy("host", "day").orderBy("secs")
    pieces = (
        timed.withColumn("opens", _starts_after_gap(F.col("secs"), F.lag("secs").over(by_day), gap_seconds))
        .withColumn("piece", F.sum("opens").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("host", "day", "piece")
        .agg(
            F.min("time").alias("start"),
            F.max("time").alias("end"),
            F.min("secs").alias("first"),
            F.max("secs").alias("last"),
            F.sum("hits").alias("hits"),
        )
    )
    by_host = Window.partitionBy("host").orderBy("day", "piece")
    return (
        pieces.withColumn("opens", _starts_after_gap(F.col("first"), F.lag("last").over(by_host), gap_seconds))
        .withColumn("session_no", F.sum("opens").over(by_host.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint"))
        .groupBy("host", "session_no")
        .agg(
            F.min("start").alias("session_start"),
            F.max("end").alias("session_end"),
            F.sum("hits").cast("bigint").alias("requests"),
        )
    )


def _starts_after_gap(start: Column, previous: Column, gap_seconds: int) -> Column:
    """1 where nothing came in the ``gap_seconds`` before ``start``, else 0."""
    return (previous.isNull() | (start - previous > gap_seconds)).cast("int")


def log_file_quality(lines: DataFrame) -> DataFrame:
    """Per log file: rows delivered, distinct lines, valid, rejected and valid-with-NULL-time lines.

    Copies are first folded per (file_name, pos), carrying only two flags,
    then summed per file with partial aggregation, so a very large file is
    split over many tasks.
    """
    parsed = parse_access_log(lines).select(
        "file_name", "pos", "is_valid", (F.col("is_valid") & F.col("time").isNull()).alias("null_time")
    )
    per_line = parsed.groupBy("file_name", "pos").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("is_valid").cast("int")).alias("valid"),
        F.max(F.col("null_time").cast("int")).alias("null_time"),
    )
    return per_line.groupBy("file_name").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("valid").cast("bigint").alias("valid"),
        (F.count(F.lit(1)) - F.sum("valid")).cast("bigint").alias("rejected"),
        F.sum("null_time").cast("bigint").alias("null_time"),
    )


def merge_by_utc_day(records: DataFrame) -> DataFrame:
    """Number requests from 1 within each UTC date, in true time order across servers.

    ``records`` holds ``file_name, pos, time, offset_minutes`` and the raw ``line``; those whose
    time or offset could not be read are left out.  Equal times go by file name, then position.
    The requests of one day are sorted by many tasks.
    """
    utc_time = F.col("time") - F.make_dt_interval(mins=F.col("offset_minutes"))
    placed = records.where(F.col("time").isNotNull() & F.col("offset_minutes").isNotNull()).select(
        F.to_date(utc_time).alias("utc_date"), utc_time.alias("utc_time"), *LINE_KEY, "line"
    )
    numbered = number_rows(placed, ["utc_time", *LINE_KEY], "n", within="utc_date")
    return numbered.select("utc_date", "n", "utc_time", *LINE_KEY, "line")
