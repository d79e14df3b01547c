"""Workload reports over the captured statement log (``query_log``).

Each function takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.operators import workload as wl
from opsframe.operators.sketches import merge_sketches, quantile_sketches, sketch_quantiles
from opsframe.plans.common import distinct_by, materialize, utc_day
from opsframe.sources.tables import read_table


def _log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "query_log")


def fingerprint_report(spark: SparkSession, base: str) -> DataFrame:
    """Literal-free shape and class id of every captured statement."""
    return wl.fingerprint_queries(_log(spark, base))


def digest_report(spark: SparkSession, base: str) -> DataFrame:
    """The workload digest: per statement class, counts, time statistics,
    exact quantiles, share of all time and the worst sample."""
    return wl.query_digest(_log(spark, base))


def bucketed_quantile_report(spark: SparkSession, base: str) -> DataFrame:
    """Median, p95 and stddev of query time per class from the mergeable
    logarithmic histogram."""
    return wl.bucketed_quantiles(_log(spark, base))


def merged_digest_report(spark: SparkSession, base: str) -> DataFrame:
    """Digest built from per-host, per-day partials merged together."""
    return wl.merged_daily_host_digest(_log(spark, base))


def latency_report(spark: SparkSession, base: str) -> DataFrame:
    """Events per class in decade buckets of query time."""
    return wl.latency_distribution(_log(spark, base))


def attribute_report(spark: SparkSession, base: str) -> DataFrame:
    """Top hosts, users and schemas and flag shares per class."""
    return wl.attribute_breakdown(_log(spark, base))


def top_class_report(spark: SparkSession, base: str) -> DataFrame:
    """Classes labelled top, outlier or misc under a 95% time budget and a
    rank limit of 20."""
    return wl.top_classes(wl.class_totals(_log(spark, base)))


def efficiency_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows examined per row sent and scan, temp-table and error rates per
    class and host."""
    return wl.statement_efficiency(_log(spark, base))


def profile_report(spark: SparkSession, base: str) -> DataFrame:
    """Classes ranked by total time with share, calls and variance-to-mean."""
    return wl.workload_profile(_log(spark, base))


def repeated_statement_report(spark: SparkSession, base: str) -> DataFrame:
    """Statement texts repeated at least 100 times on a host."""
    return wl.repeated_statements(_log(spark, base))


def busiest_clients_report(spark: SparkSession, base: str) -> DataFrame:
    """The ten client addresses sending most statements."""
    return wl.top_clients(_log(spark, base))


def running_total_report(spark: SparkSession, base: str) -> DataFrame:
    """Daily calls and time per host with running totals."""
    return wl.running_totals(_log(spark, base))


def risky_statement_report(spark: SparkSession, base: str) -> DataFrame:
    """Drops, truncates, grants and user changes per actor."""
    return wl.risky_statements(_log(spark, base))


def slow_statement_report(spark: SparkSession, base: str) -> DataFrame:
    """Statements of at least one second on shop, billing or no schema, not
    run by the monitor user."""
    return wl.filter_slow(_log(spark, base))


def schema_pivot_report(spark: SparkSession, base: str) -> DataFrame:
    """Statement counts per host with one column per schema."""
    return wl.schema_counts_wide(_log(spark, base))


def connection_run_report(spark: SparkSession, base: str) -> DataFrame:
    """Runs of consecutive same-class statements on each connection."""
    return wl.event_runs(_log(spark, base))


def time_slice_report(spark: SparkSession, base: str) -> DataFrame:
    """Statements from two days before 2024-03-10 12:00 UTC up to the epoch
    second 1710028800 (half-open)."""
    from opsframe.operators.timeslice import time_slice
    ev = time_slice(_log(spark, base), "ts", since="2d", until="1710028800",
                    now="2024-03-10T12:00:00Z")
    from opsframe.plans.common import distinct_by
    return distinct_by(ev.select("event_id", "ts", "host", "sql_text"), ["event_id"])


def events_with_classes(spark: SparkSession, base: str) -> DataFrame:
    """Distinct events with class id, for ad-hoc use."""
    return wl.classified_events(_log(spark, base), ["ts", "host", "query_time"])


def first_seen_bounds(df: DataFrame) -> DataFrame:
    return df.agg(F.min("ts"), F.max("ts"))


# DuckDB statements of what some of these jobs return.
_EVENTS_CTE = "WITH e AS (SELECT DISTINCT ON (event_id) * FROM query_log)\n"

REPEATED_STATEMENTS_SQL = _EVENTS_CTE + """
SELECT host, sql_text, count(*) AS n, count(DISTINCT thread_id) AS distinct_threads
FROM e GROUP BY host, sql_text HAVING count(*) >= 100
"""

BUSIEST_CLIENTS_SQL = _EVENTS_CTE + """
SELECT client_host, n, total, CAST(row_number() OVER (ORDER BY n DESC, client_host) AS INTEGER) AS rank
FROM (SELECT client_host, count(*) AS n, sum(query_time) AS total FROM e
      WHERE client_host IS NOT NULL GROUP BY client_host ORDER BY n DESC, client_host LIMIT 10)
"""

RUNNING_TOTALS_SQL = _EVENTS_CTE + """, d AS (
  SELECT host, CAST(ts AS DATE) AS day, count(*) AS calls, sum(query_time) AS time FROM e GROUP BY ALL)
SELECT host, day, calls, time,
       sum(calls) OVER (PARTITION BY host ORDER BY day) AS cum_calls,
       sum(time) OVER (PARTITION BY host ORDER BY day) AS cum_time
FROM d
"""

SLOW_STATEMENTS_SQL = _EVENTS_CTE + """
SELECT event_id, host, db, user_name, query_time FROM e
WHERE query_time >= 1.0 AND (db IN ('shop', 'billing') OR db IS NULL)
  AND user_name IS DISTINCT FROM 'monitor'
"""

SCHEMA_PIVOT_SQL = _EVENTS_CTE + """
SELECT host, count(*) FILTER (WHERE db = 'shop') AS shop, count(*) FILTER (WHERE db = 'billing') AS billing,
       count(*) FILTER (WHERE db = 'auth') AS auth, count(*) FILTER (WHERE db = 'reports') AS reports,
       count(*) FILTER (WHERE db IS NULL) AS no_db
FROM e GROUP BY host
"""

TIME_SLICE_SQL = _EVENTS_CTE + """
SELECT event_id, ts, host, sql_text FROM e
WHERE ts >= TIMESTAMPTZ '2024-03-08 12:00:00+00' AND ts < TIMESTAMPTZ '2024-03-10 00:00:00+00'
"""


def approximate_latency_report(spark: SparkSession, base: str) -> DataFrame:
    """Median, p90 and p99 of query time per host over all days, merged from stored
    daily summaries; the rank of each is off by less than 1%."""
    log = distinct_by(_log(spark, base).select("event_id", "ts", "host", "query_time"), ["event_id"])
    daily = materialize(quantile_sketches(log.withColumn("day", utc_day(F.col("ts"))), ["host", "day"], "query_time"), "sketches")
    return sketch_quantiles(merge_sketches(daily, ["host"]), {"p50": 0.5, "p90": 0.9, "p99": 0.99})
