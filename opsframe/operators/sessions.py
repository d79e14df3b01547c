"""Process-list polls: executions, kill candidates, lock waits, activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsframe.plans.common import distinct_by

POLL_KEY = ["host", "poll_ts", "conn_id"]


def distinct_polls(polls: DataFrame) -> DataFrame:
    return distinct_by(polls, POLL_KEY)


def executions(polls: DataFrame, max_shift_s: float = 1.0) -> DataFrame:
    """Statement executions rebuilt from consecutive polls of a connection.

    An execution is a run of consecutive polls with command 'Query' and the
    same statement, whose timer never falls and whose implied start
    (poll time minus timer) moves by at most ``max_shift_s``. Its duration is
    the larger of the last reported timer and the observed span.
    """
    p = distinct_polls(polls)
    w = Window.partitionBy("host", "conn_id").orderBy("poll_ts")
    start_us = F.unix_micros("poll_ts") - F.col("time_s") * 1_000_000
    p = p.withColumn("_start", start_us).withColumn(
        "_ok", (F.col("command") == "Query") & F.col("info").isNotNull())
    cont = (F.col("_ok") & F.lag("_ok").over(w)
            & (F.col("info") == F.lag("info").over(w))
            & (F.col("time_s") >= F.lag("time_s").over(w))
            & (F.abs(F.col("_start") - F.lag("_start").over(w)) <= max_shift_s * 1_000_000))
    p = p.withColumn("_new", (~F.coalesce(cont, F.lit(False))).cast("int"))
    p = p.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = p.where("_ok").groupBy("host", "conn_id", "_run").agg(
        F.min("poll_ts").alias("first_poll"), F.max("poll_ts").alias("last_poll"),
        F.min_by(F.struct("_start", "user_name", "db", "info"), "poll_ts").alias("_f"),
        F.count(F.lit(1)).alias("polls"), F.max_by("time_s", "poll_ts").alias("_last_t"))
    observed = (F.unix_micros("last_poll") - F.unix_micros("first_poll")) / 1e6
    return runs.select(
        "host", "conn_id", "first_poll", "last_poll",
        F.timestamp_micros(F.col("_f._start")).alias("start_ts"), "polls",
        F.greatest(F.col("_last_t").cast("double"), observed).alias("duration_s"),
        F.col("_f.user_name").alias("user_name"), F.col("_f.db").alias("db"),
        F.col("_f.info").alias("info"))


def kill_candidates(polls: DataFrame, busy_s: int = 60, match: str = r"(?i)^\s*select",
                    ignore: str = "information_schema",
                    skip_users=("repl",), skip_commands=("Binlog Dump",)) -> DataFrame:
    """Per poll: the longest-running matching session a killer would pick
    (ties: least connection id) and how many matched. Ignore rules win."""
    p = distinct_polls(polls)
    m = p.where((F.col("command") == "Query") & (F.col("time_s") >= busy_s)
                & F.col("info").rlike(match) & ~F.col("info").contains(ignore)
                & ~F.col("user_name").isin(*skip_users) & ~F.col("command").isin(*skip_commands))
    return m.groupBy("host", "poll_ts").agg(
        F.max(F.struct(F.col("time_s"), (-F.col("conn_id")).alias("_neg"), "conn_id", "info"))
         .alias("_v"), F.count(F.lit(1)).alias("matched")).select(
        "host", "poll_ts", F.col("_v.conn_id").alias("conn_id"),
        F.col("_v.time_s").alias("time_s"), F.col("_v.info").alias("info"), "matched")


def lock_wait_pairs(polls: DataFrame) -> DataFrame:
    """One row per waiting session and transaction it waits for, with the
    blocking session of the same poll when it is visible."""
    p = distinct_polls(polls)
    waits = (p.where(F.size("blocked_by") > 0)
              .select("host", "poll_ts", "conn_id", F.col("trx_id").alias("waiting_trx_id"),
                      F.col("time_s").alias("wait_s"),
                      F.explode(F.array_distinct("blocked_by")).alias("blocking_trx_id")))
    holders = (p.where(F.col("trx_id").isNotNull())
                .groupBy("host", "poll_ts", F.col("trx_id").alias("blocking_trx_id"))
                .agg(F.min(F.struct("conn_id", "info")).alias("_h")))
    return (waits.join(holders, ["host", "poll_ts", "blocking_trx_id"], "left")
                 .select("host", "poll_ts", "conn_id", "blocking_trx_id", "waiting_trx_id",
                         "wait_s", F.col("_h.conn_id").alias("blocking_conn_id"),
                         F.col("_h.info").alias("blocking_info")))


def activity_summary(polls: DataFrame) -> DataFrame:
    """Sessions by command and state per host, plus one '*' total per host."""
    p = distinct_polls(polls)
    polls_per_host = p.groupBy("host").agg(F.countDistinct("poll_ts").alias("_polls"))
    g = p.groupingSets([["host", "command", "state"], ["host"]], "host", "command", "state").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("conn_id").alias("connections"),
        F.max("time_s").alias("max_time_s"), F.grouping("command").alias("_g"))
    g = g.join(polls_per_host, "host")
    total = F.col("_g") == 1
    return g.select(
        "host", F.when(total, "*").otherwise(F.col("command")).alias("command"),
        F.when(total, "*").otherwise(F.col("state")).alias("state"),
        "rows", "connections", (F.col("rows") / F.col("_polls")).alias("per_poll"), "max_time_s")


# Fields a session-match rule may test, as in a process list.
MATCH_FIELDS = ("user_name", "client_host", "db", "command", "state", "info", "host")


def match_sessions(polls: DataFrame, busy_s: int | None = None, idle_s: int | None = None,
                   match: dict[str, str] | None = None, ignore: dict[str, str] | None = None,
                   skip_replication: bool = True) -> DataFrame:
    """Sessions of each poll that match a spec, with the reasons they match.

    ``busy_s``: a query running at least that long; ``idle_s``: a sleeping
    connection idle at least that long; ``match`` and ``ignore`` map fields
    to Java regexes. A session matches when every given test holds and no
    ignore pattern hits (ignore wins). Replication threads are skipped.
    """
    p = distinct_polls(polls)
    reasons, ok = [], F.lit(True)
    if busy_s is not None:
        t = (F.col("command") == "Query") & (F.col("time_s") >= busy_s)
        ok, reasons = ok & t, reasons + [F.when(t, F.lit(f"busy>={busy_s}s"))]
    if idle_s is not None:
        t = (F.col("command") == "Sleep") & (F.col("time_s") >= idle_s)
        ok, reasons = ok & t, reasons + [F.when(t, F.lit(f"idle>={idle_s}s"))]
    for field, pattern in (match or {}).items():
        t = F.coalesce(F.col(field).rlike(pattern), F.lit(False))
        ok, reasons = ok & t, reasons + [F.when(t, F.lit(f"{field}~{pattern}"))]
    for field, pattern in (ignore or {}).items():
        ok = ok & ~F.coalesce(F.col(field).rlike(pattern), F.lit(False))
    if skip_replication:
        ok = ok & ~F.coalesce(F.col("command").isin("Binlog Dump", "Binlog Dump GTID"), F.lit(False))
    return (p.where(ok)
             .withColumn("reasons", F.array_compact(F.array(*reasons)) if reasons
                         else F.array().cast("array<string>")))
