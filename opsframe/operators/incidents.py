"""Derived operational events: deadlocks, foreign-key errors, sagas,
incidents, call paths, plan normalisation and cluster change summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsframe.operators import traces as tr
from opsframe.operators.sessions import distinct_polls
from opsframe.operators.waits import deadlock_cycles


QUERY_TABLE = r"(?i)\b(?:from|update|into|join)\s+`?([\w$.`]+)"


def deadlocks(polls: DataFrame) -> DataFrame:
    """One row per transaction of each deadlock, with its session, the table its
    statement works on, and whom it waits for; a deadlock that several polls show
    is reported at the first of them."""
    cycles = deadlock_cycles(polls)
    first = cycles.groupBy("host", "trx_id", "waits_for").agg(F.min("poll_ts").alias("poll_ts"))
    sessions = distinct_polls(polls).where(F.col("trx_id").isNotNull()).groupBy("host", "poll_ts", "trx_id").agg(
        F.max(F.struct("time_s", "conn_id", "user_name", "db", F.col("info").alias("query"))).alias("s"))
    table = F.nullif(F.replace(F.regexp_extract("s.query", QUERY_TABLE, 1), F.lit("`"), F.lit("")), F.lit(""))
    return (cycles.join(first, ["host", "poll_ts", "trx_id", "waits_for"]).join(sessions, ["host", "poll_ts", "trx_id"])
            .select("host", "poll_ts", "cycle_id", "trx_id", "s.conn_id", "s.user_name", "s.db", "s.query",
                    table.alias("table_name"), "waits_for", "wait_s", "victim"))


FK_ERROR = r"(?i)(foreign key constraint fails|cannot add or update a child row|" \
           r"cannot delete or update a parent row|latest foreign key error)"
STAMP = r"^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?Z?)"


def foreign_key_errors(lines: DataFrame) -> DataFrame:
    """Time and text of every foreign-key error line, once per host, time
    and text."""
    hits = lines.where(F.col("line").rlike(FK_ERROR)).select(
        "host", "file_name", "line_no",
        F.try_to_timestamp(F.nullif(F.regexp_extract("line", STAMP, 1), F.lit(""))).alias("ts"),
        F.col("line").alias("text"))
    return hits.dropDuplicates(["host", "ts", "text"])


def cluster_changes(classified: DataFrame) -> DataFrame:
    """Cluster changes per node by event family and rule, with the time span
    the node's log covers."""
    span = classified.groupBy("host").agg(F.min("ts").alias("log_start"),
                                          F.max("ts").alias("log_end"))
    counts = (classified.where(F.col("family") != "other")
                        .groupBy("host", "family", "rule")
                        .agg(F.count(F.lit(1)).alias("events"),
                             F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    return counts.join(span, "host").withColumn(
        "log_hours", (F.unix_micros("log_end") - F.unix_micros("log_start")) / 3.6e9)


def saga_status(spans: DataFrame, timeout_s: int = 1800) -> DataFrame:
    """Each trace as a saga of steps: 'complete' when every step succeeded and
    the root finished, 'compensated' when a step failed and later steps ran
    after it (undoing work), 'stalled' when the root never finished and the
    trace was quiet for ``timeout_s`` before the end of the data, else
    'failed' (or 'running' when still within the timeout)."""
    s = tr.distinct_spans(spans)
    end_of_data = s.agg(F.max(F.coalesce("end_ts", "start_ts"))).scalar()
    per = s.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.min(F.when(F.col("status") == "ERROR", F.col("start_ts"))).alias("first_error"),
        F.max("start_ts").alias("last_start"),
        F.max(F.coalesce("end_ts", "start_ts")).alias("last_activity"),
        F.max(F.when(F.col("parent_span_id").isNull() & F.col("end_ts").isNotNull(), 1)).alias("_done"),
        F.count_if(F.col("status") == "ERROR").alias("failed_steps"))
    quiet = (F.unix_micros(end_of_data) - F.unix_micros("last_activity")) / 1e6 >= timeout_s
    status = (F.when(F.col("first_error").isNull() & (F.col("_done") == 1), "complete")
               .when(F.col("first_error").isNotNull() & (F.col("last_start") > F.col("first_error")),
                     "compensated")
               .when(F.col("_done").isNull() & quiet, "stalled")
               .when(F.col("_done").isNull(), "running")
               .otherwise("failed"))
    return per.select("trace_id", "steps", "failed_steps", "first_error", "last_activity",
                      status.alias("status"))


def stack_profile(spans: DataFrame, depth: int | None = None) -> DataFrame:
    """Collapsed call paths of leaf spans (optionally cut to ``depth``
    frames) with how often each occurs."""
    p = F.col("path")
    if depth:
        p = F.array_join(F.slice(F.split("path", ";"), 1, depth), ";")
    return (tr.stack_paths(spans, ";").groupBy(p.alias("path")).agg(F.sum("n").alias("count"))
              .withColumn("frames", F.size(F.split("path", ";"))))


IXSCAN = r"^IXSCAN \{ (.*) \}$"


def normalize_plans(catalog: DataFrame, shapes: DataFrame) -> DataFrame:
    """Profiled plans with key lists split out: the used index (by key list),
    the possible indexes (those whose leading key is a filtered key), and the
    alternatives, possible minus used; plus full-scan and id-lookup flags.

    Possible keys depend only on the namespace and the filter keys, and the
    used index only on the namespace and the scanned key list, so both are
    looked up from small distinct tables rather than per entry."""
    idx = (catalog.where((F.col("engine") == "docstore") & (F.col("index_kind") != "FOREIGN"))
                  .select(F.concat_ws(".", "schema_name", "table_name").alias("ns"),
                          "index_name", "key_columns").distinct())
    d = shapes.select("ts", "ns", "op", "plan_summary",
                      F.array_sort(F.split(F.col("keys"), ",")).alias("_keys"),
                      F.when(F.col("plan_summary").rlike(IXSCAN), F.transform(
                          F.split(F.regexp_extract("plan_summary", IXSCAN, 1), r",\s*"),
                          lambda kv: F.trim(F.substring_index(kv, ":", 1)))).alias("used_key"))
    shapes_ = d.select("ns", "_keys").distinct()
    possible = (shapes_.join(idx, "ns")
                       .where(F.array_contains("_keys", F.col("key_columns")[0]))
                       .groupBy("ns", "_keys")
                       .agg(F.array_sort(F.collect_set("index_name")).alias("possible_keys")))
    used = (idx.groupBy("ns", F.col("key_columns").alias("used_key"))
               .agg(F.min("index_name").alias("used_index")))
    j = d.join(possible, ["ns", "_keys"], "left").join(used, ["ns", "used_key"], "left")
    poss = F.coalesce("possible_keys", F.array().cast("array<string>"))
    return j.select(
        "ts", "ns", "op", "plan_summary", "used_key", "used_index", poss.alias("possible_keys"),
        F.array_except(poss, F.array(F.coalesce("used_index", F.lit("")))).alias("alternatives"),
        (F.col("plan_summary") == "COLLSCAN").alias("full_scan"),
        (F.col("plan_summary") == "IDHACK").alias("id_lookup"))


def incident_metrics(timeline: DataFrame) -> DataFrame:
    """Per service of ``incident_timeline``: incidents, mean seconds from their
    start to detection, mitigation and resolution, mean time between starts, and
    incidents per day of the time they span."""
    secs = lambda a, b: (F.unix_micros(a) - F.unix_micros(b)) / 1e6
    w = Window.partitionBy("service").orderBy("started_at")
    i = timeline.withColumn("_gap", secs(F.col("started_at"), F.lag("started_at").over(w)))
    since_start = [F.avg(secs(F.col(f"{step}_at"), F.col("started_at"))).alias(name) for step, name in (
        ("detected", "mttd_s"), ("mitigated", "mttm_s"), ("resolved", "mttr_s"))]
    return i.groupBy("service").agg(
        F.count(F.lit(1)).alias("incidents"), F.count("detected_at").alias("detected"), *since_start, F.avg("_gap").alias("mtbf_s"),
        (F.count(F.lit(1)) / F.greatest(F.lit(1.0), secs(F.max("last_failure_at"), F.min("started_at")) / 86400))
         .alias("per_day"))
