"""Jobs over trace spans: request signals, SLOs, trees, sampling, quotas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsframe.operators import quotas as qt
from opsframe.operators import traces as tr
from opsframe.sources.tables import read_table


def _spans(spark, base):
    return read_table(spark, base, "spans")


def golden_signal_report(spark: SparkSession, base: str) -> DataFrame:
    """Traffic, errors and latency percentiles per service and hour."""
    return tr.golden_signals(_spans(spark, base))


def slo_budget_report(spark: SparkSession, base: str) -> DataFrame:
    """Daily availability against a 99% objective, with a 7-day rolling SLI."""
    return tr.slo_budget(_spans(spark, base))


def burn_rate_report(spark: SparkSession, base: str) -> DataFrame:
    """Multi-window burn-rate alerts per service every five minutes."""
    return tr.burn_rate_alerts(_spans(spark, base))


def concurrency_report(spark: SparkSession, base: str) -> DataFrame:
    """Arrivals, completions, busy time and concurrency per service and minute."""
    return tr.concurrency_profile(_spans(spark, base))


def trace_summary_report(spark: SparkSession, base: str) -> DataFrame:
    """Per trace: root, duration, spans, depth, services and error flag."""
    return tr.trace_summary(_spans(spark, base))


def service_edge_report(spark: SparkSession, base: str) -> DataFrame:
    """Service-to-service call counts and errors."""
    return tr.service_edges(_spans(spark, base))


def span_hierarchy_report(spark: SparkSession, base: str) -> DataFrame:
    """Depth and root of every span reachable from a root."""
    return tr.span_depths(_spans(spark, base))


def tail_sampling_report(spark: SparkSession, base: str) -> DataFrame:
    """Traces kept for an error, a slow root, or a 2% sample."""
    return tr.tail_sample(_spans(spark, base))


def tenant_view(spark: SparkSession, base: str, principal: str = "tenant-0003") -> DataFrame:
    """Spans visible to one tenant: every span of the traces it started."""
    return tr.tenant_spans(_spans(spark, base), principal)


def _quota(spark, base, policy):
    req = qt.root_requests(_spans(spark, base))
    if policy == "fixed_window":
        return qt.fixed_window(req, "client_id", "start_ts", "span_id")
    return qt.sequential_quota(req, policy, "client_id", "start_ts", "span_id")


def fixed_window_quota(spark: SparkSession, base: str) -> DataFrame:
    """Five requests per client per ten-minute window."""
    return _quota(spark, base, "fixed_window")


def sliding_log_quota(spark: SparkSession, base: str) -> DataFrame:
    """Fewer than five admitted requests in the last ten minutes."""
    return _quota(spark, base, "sliding_log")


def sliding_counter_quota(spark: SparkSession, base: str) -> DataFrame:
    """Weighted previous plus current window count under five."""
    return _quota(spark, base, "sliding_counter")


def token_bucket_quota(spark: SparkSession, base: str) -> DataFrame:
    """Token bucket of five, refilled at five per ten minutes."""
    return _quota(spark, base, "token_bucket")


def leaky_bucket_quota(spark: SparkSession, base: str) -> DataFrame:
    """Leaky bucket of five, draining whole units at five per ten minutes."""
    return _quota(spark, base, "leaky_bucket")


# DuckDB statements of what some of these jobs return.
_REQUESTS_CTE = """
WITH s AS (SELECT DISTINCT ON (trace_id, span_id) * FROM spans),
req AS (SELECT *, (epoch_us(end_ts) - epoch_us(start_ts)) / 1000.0 AS latency_ms,
               (status = 'ERROR' OR COALESCE(http_status >= 500, false)) AS failed
        FROM s WHERE kind = 'server' AND end_ts IS NOT NULL)
"""

GOLDEN_SIGNALS_SQL = _REQUESTS_CTE + """
SELECT service, date_trunc('hour', start_ts) AS window_start, count(*) AS requests,
       count(*) FILTER (WHERE failed) AS errors, (count(*) FILTER (WHERE failed)) / count(*) AS error_rate,
       quantile_cont(latency_ms, 0.5) AS p50, quantile_cont(latency_ms, 0.95) AS p95,
       quantile_cont(latency_ms, 0.99) AS p99
FROM req GROUP BY ALL
"""

SLO_BUDGET_SQL = _REQUESTS_CTE + """, d AS (
  SELECT service, CAST(start_ts AS DATE) AS day, count(*) AS total,
         count(*) FILTER (WHERE NOT failed) AS good FROM req GROUP BY ALL)
SELECT service, day, total, good, good / total AS sli, (1 - good / total) / 0.01 AS budget_spent,
       sum(good) OVER w / sum(total) OVER w AS rolling_sli
FROM d WINDOW w AS (PARTITION BY service ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

SERVICE_EDGES_SQL = """
WITH s AS (SELECT DISTINCT ON (trace_id, span_id) * FROM spans)
SELECT p.service AS caller, c.service AS callee, count(*) AS calls,
       count(*) FILTER (WHERE c.status = 'ERROR') AS errors
FROM s c JOIN s p ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id
WHERE c.service <> p.service GROUP BY ALL
"""

TENANT_VIEW_SQL = """
WITH s AS (SELECT DISTINCT ON (trace_id, span_id) * FROM spans)
SELECT trace_id, span_id, service, name FROM s
WHERE trace_id IN (SELECT trace_id FROM s WHERE parent_span_id IS NULL AND client_id = 'tenant-0003')
"""


def self_time_report(spark: SparkSession, base: str) -> DataFrame:
    """Time that the spans of each operation work themselves."""
    return tr.self_time_profile(_spans(spark, base))


def stack_path_report(spark: SparkSession, base: str) -> DataFrame:
    """Call paths of all traces from root to leaf, with how often each occurs."""
    return tr.stack_paths(_spans(spark, base))
