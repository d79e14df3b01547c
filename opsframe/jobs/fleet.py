"""Jobs over session polls, the index catalog, server configs, profiler
entries and the shop clickstream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.operators import audit as au
from opsframe.operators import clickstream as cs
from opsframe.operators import indexuse as iu
from opsframe.operators import profiler as pr
from opsframe.operators import sessions as se
from opsframe.session import run_dir
from opsframe.sources.tables import read_table


def executions_report(spark: SparkSession, base: str) -> DataFrame:
    """Statement executions rebuilt from process-list polls."""
    return se.executions(read_table(spark, base, "session_polls"))


def kill_candidate_report(spark: SparkSession, base: str) -> DataFrame:
    """Per poll, the long-running select a session killer would pick."""
    return se.kill_candidates(read_table(spark, base, "session_polls"))


def lock_wait_report(spark: SparkSession, base: str) -> DataFrame:
    """Waiting and blocking sessions of every lock wait."""
    return se.lock_wait_pairs(read_table(spark, base, "session_polls"))


def activity_report(spark: SparkSession, base: str) -> DataFrame:
    """Sessions by command and state per host with host totals."""
    return se.activity_summary(read_table(spark, base, "session_polls"))


def redundant_index_report(spark: SparkSession, base: str) -> DataFrame:
    """Duplicate, left-prefix and clustered-suffix indexes across the fleet."""
    return au.redundant_indexes(read_table(spark, base, "index_catalog"))


def duplicate_fk_report(spark: SparkSession, base: str) -> DataFrame:
    """Foreign keys repeating another with the same parent and columns."""
    return au.duplicate_foreign_keys(read_table(spark, base, "index_catalog"))


def large_table_report(spark: SparkSession, base: str) -> DataFrame:
    """InnoDB tables of a million rows or more, audit logs excluded."""
    return au.find_tables(read_table(spark, base, "index_catalog"))


def _settings(spark, base):
    return au.parse_configs(read_table(spark, base, "server_configs"))


def settings_report(spark: SparkSession, base: str) -> DataFrame:
    """Parsed settings per host, source and variable."""
    return _settings(spark, base)


def config_diff_report(spark: SparkSession, base: str) -> DataFrame:
    """Option-file values that differ from running values, per host."""
    return au.config_diff(_settings(spark, base))


def config_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """Running settings that stray from the fleet's most common value."""
    return au.config_drift(_settings(spark, base))


def advice_report(spark: SparkSession, base: str) -> DataFrame:
    """Advice rules fired by each host's running settings."""
    return au.variable_advice(_settings(spark, base))


def _docs(spark, base):
    return read_table(spark, base, "profiler_docs")


def document_shape_report(spark: SparkSession, base: str) -> DataFrame:
    """Operation, collection and filter/sort keys of every profiler entry."""
    return pr.document_shape(_docs(spark, base)).select(
        "ts", "ns", "op", "command", "operation", "collection", "keys", "fingerprint")


def profiler_digest_report(spark: SparkSession, base: str) -> DataFrame:
    """Digest of profiler entries per operation, namespace and shape.

    Profiles of the profiler itself are skipped and exact repeats count once;
    entries whose command is not a JSON object are written aside with their
    count, and left out."""
    d = _docs(spark, base).where(~F.col("ns").endswith("system.profile")).distinct()
    ok = F.json_object_keys("command").isNotNull()
    out = run_dir(spark, "profiler_digest")
    (d.where(~ok).agg(F.count(F.lit(1)).alias("unparsable"))
      .write.mode("overwrite").parquet(f"{out}/unparsable"))
    return pr.profiler_digest(d.where(ok))


def millis_percentile_report(spark: SparkSession, base: str) -> DataFrame:
    """Interpolated p50, p90 and p99 of operation time per namespace."""
    return pr.millis_percentiles(_docs(spark, base))


def normalized_profile_report(spark: SparkSession, base: str) -> DataFrame:
    """Profiler entries with JSON attributes pulled out as typed columns."""
    return pr.normalized_entries(_docs(spark, base))


def unused_index_report(spark: SparkSession, base: str) -> DataFrame:
    """Document-store indexes that no profiled plan used."""
    return pr.unused_indexes(read_table(spark, base, "index_catalog"), _docs(spark, base))


def _site(spark, base):
    return read_table(spark, base, "site_log")


def keyword_funnel_report(spark: SparkSession, base: str) -> DataFrame:
    """Per keyword: searches, link clicks and converted products."""
    return cs.keyword_funnel(_site(spark, base))


def series_funnel_report(spark: SparkSession, base: str) -> DataFrame:
    """Per keyword and series: links, CAD-tab sessions and conversions."""
    return cs.series_funnel(_site(spark, base))


def attribution_report(spark: SparkSession, base: str) -> DataFrame:
    """Picked products attributed to link searches of the same session."""
    return cs.search_attribution(_site(spark, base))


def latest_search_report(spark: SparkSession, base: str) -> DataFrame:
    """Latest search of every session, ties kept."""
    return cs.latest_search_per_session(_site(spark, base))


def top_keyword_report(spark: SparkSession, base: str) -> DataFrame:
    """Top three keywords per day by searches."""
    return cs.top_keywords_per_day(_site(spark, base))


def clean_clickstream_report(spark: SparkSession, base: str) -> DataFrame:
    """The clickstream deduplicated, trimmed, median-filled and dated."""
    return cs.clean_clickstream(_site(spark, base))


# DuckDB statements of what some of these jobs return.
ACTIVITY_SQL = """
WITH p AS (SELECT DISTINCT ON (host, poll_ts, conn_id) * FROM session_polls),
n AS (SELECT host, count(DISTINCT poll_ts) AS polls FROM p GROUP BY host)
SELECT host, command, state, count(*) AS rows, count(DISTINCT conn_id) AS connections,
       count(*) / any_value(n.polls) AS per_poll, max(time_s) AS max_time_s
FROM p JOIN n USING (host) GROUP BY host, command, state
UNION ALL
SELECT host, '*', '*', count(*), count(DISTINCT conn_id), count(*) / any_value(n.polls), max(time_s)
FROM p JOIN n USING (host) GROUP BY host
"""

KILL_CANDIDATES_SQL = """
WITH p AS (SELECT DISTINCT ON (host, poll_ts, conn_id) * FROM session_polls),
m AS (SELECT * FROM p WHERE command = 'Query' AND time_s >= 60
        AND regexp_matches(info, '^\\s*select', 'i') AND NOT contains(info, 'information_schema')
        AND user_name <> 'repl' AND command <> 'Binlog Dump')
SELECT host, poll_ts, arg_max(conn_id, (time_s, -conn_id)) AS conn_id, max(time_s) AS time_s,
       arg_max(info, (time_s, -conn_id)) AS info, count(*) AS matched
FROM m GROUP BY host, poll_ts
"""

LARGE_TABLES_SQL = """
SELECT host, schema_name, table_name, max(table_rows) AS size,
       count(*) FILTER (WHERE index_kind <> 'FOREIGN') AS index_count
FROM index_catalog GROUP BY ALL
HAVING min(engine) = 'innodb' AND max(table_rows) >= 1000000 AND NOT regexp_matches(table_name, '^audit_log_')
"""

_SITE_CTE = """
WITH d AS (SELECT DISTINCT * FROM site_log),
s AS (SELECT *, lower(trim(keyword)) AS kw FROM d WHERE kind = 'search'
        AND keyword IS NOT NULL AND lower(trim(keyword)) <> '')
"""

KEYWORD_FUNNEL_SQL = _SITE_CTE + """,
c AS (SELECT kw, count(*) FILTER (WHERE search_status IN ('Hit', 'NotFound')) AS searches,
             count(*) FILTER (WHERE search_status = 'LinkCtg') AS link_ctg,
             count(*) FILTER (WHERE search_status = 'Link') AS links FROM s GROUP BY kw),
v AS (SELECT s.kw, count(DISTINCT (p.session_id, p.product_code))
                FILTER (WHERE p.product_code IS NOT NULL) AS conversions
      FROM s JOIN d p ON p.kind = 'pick' AND p.session_id = s.session_id AND p.referer_url = s.page_url
      WHERE s.search_status IN ('Link', 'LinkCtg') GROUP BY s.kw)
SELECT c.kw AS keyword, searches, link_ctg, links, COALESCE(conversions, 0) AS conversions
FROM c LEFT JOIN v USING (kw)
"""

LATEST_SEARCH_SQL = _SITE_CTE + """
SELECT session_id, access_ts, keyword, search_status FROM s
QUALIFY access_ts = max(access_ts) OVER (PARTITION BY session_id)
"""

TOP_KEYWORDS_SQL = _SITE_CTE + """,
c AS (SELECT CAST(access_ts AS DATE) AS day, kw AS keyword, count(*) AS searches
      FROM s WHERE search_status IN ('Hit', 'NotFound') GROUP BY 1, 2),
r AS (SELECT *, dense_rank() OVER (PARTITION BY day ORDER BY searches DESC) AS rank FROM c)
SELECT day, keyword, searches, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 3
"""

MILLIS_PERCENTILES_SQL = """
WITH d AS (SELECT DISTINCT * FROM profiler_docs)
SELECT ns, count(*) AS n, quantile_cont(millis, 0.5) AS p50, quantile_cont(millis, 0.9) AS p90,
       quantile_cont(millis, 0.99) AS p99 FROM d GROUP BY ns
"""

SERIES_FUNNEL_SQL = _SITE_CTE + """,
k AS (SELECT * FROM s WHERE series_code IS NOT NULL),
l AS (SELECT kw, series_code, count(*) AS links FROM k
      WHERE search_status IN ('Link', 'LinkCtg') GROUP BY ALL),
t AS (SELECT k.kw, k.series_code, count(DISTINCT k.session_id) AS tab_sessions FROM k
      JOIN d x ON x.kind = 'tab' AND x.tab_name = 'cad' AND x.session_id = k.session_id
       AND x.series_code = k.series_code
      WHERE k.search_status IN ('Link', 'LinkCtg') GROUP BY ALL),
v AS (SELECT k.kw, k.series_code, count(DISTINCT (p.session_id, p.product_code))
             FILTER (WHERE p.product_code IS NOT NULL) AS conversions FROM k
      JOIN d p ON p.kind = 'pick' AND p.session_id = k.session_id AND p.referer_url = k.page_url
      WHERE k.search_status IN ('Link', 'LinkCtg') GROUP BY ALL)
SELECT l.kw AS keyword, l.series_code, links, COALESCE(tab_sessions, 0) AS tab_sessions,
       COALESCE(conversions, 0) AS conversions
FROM l LEFT JOIN t USING (kw, series_code) LEFT JOIN v USING (kw, series_code)
"""

ATTRIBUTION_SQL = _SITE_CTE + """,
srow AS (SELECT row_number() OVER () AS sid, * FROM s WHERE search_status = 'Link'),
prow AS (SELECT row_number() OVER () AS pid, * FROM d WHERE kind = 'pick')
SELECT s.kw AS keyword, s.series_code, p.product_code, count(DISTINCT (s.sid, p.pid)) AS matches
FROM srow s JOIN prow p ON p.session_id = s.session_id
 AND (p.series_code = s.series_code OR p.referer_url = s.page_url)
GROUP BY ALL
"""


def busy_session_report(spark: SparkSession, base: str) -> DataFrame:
    """Sessions running a query for at least 30 seconds, other than
    monitoring users' and information-schema statements, with reasons."""
    return se.match_sessions(read_table(spark, base, "session_polls"), busy_s=30,
                             match={"info": r"(?i)^\s*(select|update|delete|insert)"},
                             ignore={"user_name": "^monitor$", "info": "(?i)information_schema"})


def index_usage_report(spark: SparkSession, base: str) -> DataFrame:
    """How often captured plans use, or pass over, each index of the tables they access."""
    return iu.index_usage(read_table(spark, base, "index_catalog"), read_table(spark, base, "plan_rows"))


def missing_index_report(spark: SparkSession, base: str) -> DataFrame:
    """Indexes that document-store queries lack, with the cost of the scans they cause."""
    return iu.missing_indexes(read_table(spark, base, "profiler_docs"), read_table(spark, base, "index_catalog"))
