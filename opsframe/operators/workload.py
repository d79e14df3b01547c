"""Workload analysis of captured statements: classes, digests and rankings.

Every operator takes a statement log with at least ``event_id``, ``ts`` and
``sql_text`` (the ``query_log`` shape) and treats rows with an equal
``event_id`` as one event. The statement class is computed on the map side,
before any shuffle, so deduplication and aggregation move narrow rows (class
id and numbers) rather than statement text. Statement text is fetched back only
for the one sample event kept per class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsframe.functions.fingerprint import class_id, fingerprint, with_fingerprint
from opsframe.plans.common import distinct_by, join_small, materialize, utc_day
from opsframe.plans.quantiles import bucketed_stats, interpolated_quantiles


def classified_events(log: DataFrame, cols: Sequence[str] = ()) -> DataFrame:
    """Distinct events with their ``class_id`` and the extra ``cols``.

    Only ``event_id``, ``class_id`` and ``cols`` cross the deduplication
    shuffle.
    """
    keep = ["event_id", *[c for c in cols if c not in ("event_id", "class_id")]]
    src = [*keep] if "sql_text" in keep else [*keep, "sql_text"]
    classified = with_fingerprint(log.select(*src)).select(*keep, "class_id")
    return distinct_by(classified, ["event_id"])


def fingerprint_queries(log: DataFrame) -> DataFrame:
    """One row per distinct event: ``event_id, fingerprint, class_id``."""
    fp = with_fingerprint(log.select("event_id", "sql_text"), id_col=None)
    return (distinct_by(fp.select("event_id", "fingerprint"), ["event_id"])
            .withColumn("class_id", class_id(F.col("fingerprint"))))


def _sample_text(log: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``(id_col, sql_text)`` of the events listed in ``ids`` (one per class)."""
    wanted = ids.select(F.col(id_col).alias("event_id")).distinct()
    texts = join_small(log.select("event_id", "sql_text"), wanted, "event_id",
                       "left_semi")
    return (distinct_by(texts, ["event_id"])
            .withColumnRenamed("event_id", id_col))


def query_digest(log: DataFrame) -> DataFrame:
    """The workload digest: one row per statement class.

    calls; total, min, max, mean, median, p95 (interpolated) and population
    stddev of query_time; lock_total; rows examined and sent; share of all
    query time; first and last seen; the worst event (largest query_time, then
    later ts, then larger event_id) and its text; the fingerprint.
    """
    # The narrow events feed two aggregations that prune different columns,
    # so Spark cannot share the scan between them; write them once.
    ev = materialize(classified_events(log, ["ts", "query_time", "lock_time",
                                             "rows_examined", "rows_sent"]), "digest_events")
    agg = ev.groupBy("class_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("query_time").alias("total"),
        F.min("query_time").alias("min"),
        F.max("query_time").alias("max"),
        F.avg("query_time").alias("mean"),
        F.stddev_pop("query_time").alias("stddev"),
        F.sum("lock_time").alias("lock_total"),
        F.sum("rows_examined").alias("rows_examined_total"),
        F.sum("rows_sent").alias("rows_sent_total"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.max(F.struct("query_time", "ts", "event_id")).alias("_worst"))
    quant = interpolated_quantiles(ev, ["class_id"], "query_time",
                                   {"median": 0.5, "p95": 0.95})
    digest = materialize(
        agg.join(quant, "class_id")
           .withColumn("worst_event_id", F.col("_worst.event_id"))
           .drop("_worst"))
    grand = digest.agg(F.sum("total")).scalar()
    texts = _sample_text(log, digest.select("worst_event_id"), "worst_event_id")
    out = (join_small(digest, texts, "worst_event_id", "left")
           .withColumnRenamed("sql_text", "worst_sql")
           .withColumn("fingerprint", fingerprint(F.col("worst_sql")))
           .withColumn("share", F.col("total") / grand))
    return out.select(
        "class_id", "fingerprint", "calls", "total", "min", "max", "mean",
        "median", "p95", "stddev", "lock_total", "rows_examined_total",
        "rows_sent_total", "share", "first_seen", "last_seen",
        "worst_event_id", "worst_sql")


def bucketed_quantiles(log: DataFrame) -> DataFrame:
    """Mergeable median, p95 and stddev of query_time per class."""
    ev = classified_events(log, ["query_time"])
    return bucketed_stats(ev, ["class_id"], "query_time")


def partial_digests(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per class and ``by``: the additive and extreme parts of a digest."""
    return events.groupBy("class_id", *by).agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("query_time").alias("total"),
        F.min("query_time").alias("min"),
        F.max("query_time").alias("max"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.sum("rows_examined").alias("rows_examined_total"),
        F.collect_set("host").alias("hosts"))


def merge_digests(*partials: DataFrame) -> DataFrame:
    """Merge partial digests (same shape) into one row per class.

    Counts and sums add, extremes take the extreme, host sets unite; so the
    result does not depend on how events were split into partials.
    """
    first, *rest = partials
    allp = first
    for p in rest:
        allp = allp.unionByName(p, allowMissingColumns=True)
    return allp.groupBy("class_id").agg(
        F.sum("calls").alias("calls"),
        F.sum("total").alias("total"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("rows_examined_total").alias("rows_examined_total"),
        F.size(F.array_distinct(F.flatten(F.collect_list("hosts")))).cast("long")
         .alias("hosts"))


def merged_daily_host_digest(log: DataFrame) -> DataFrame:
    """Partials per host and UTC day, merged into one digest."""
    ev = classified_events(log, ["ts", "host", "query_time", "rows_examined"])
    ev = ev.withColumn("day", utc_day(F.col("ts")))
    return merge_digests(partial_digests(ev, ["host", "day"]))


# Decade buckets of query time, from one microsecond to ten seconds and over;
# each label names the lower edge of its bucket.
LATENCY_DECADES = [("1us", 1e-6), ("10us", 1e-5), ("100us", 1e-4), ("1ms", 1e-3),
                   ("10ms", 1e-2), ("100ms", 1e-1), ("1s", 1.0), ("10s+", 10.0)]


def latency_bucket(v):
    """Decade label of a duration in seconds; NULL below one microsecond."""
    expr = F.when(v < LATENCY_DECADES[0][1], F.lit(None).cast("string"))
    for (label, _), (_, upper) in zip(LATENCY_DECADES, LATENCY_DECADES[1:]):
        expr = expr.when(v < upper, F.lit(label))
    return expr.otherwise(F.lit(LATENCY_DECADES[-1][0]))


def latency_distribution(log: DataFrame) -> DataFrame:
    """Events per class and decade bucket of query_time."""
    ev = classified_events(log, ["query_time"])
    return (ev.withColumn("bucket", latency_bucket(F.col("query_time")))
              .where(F.col("bucket").isNotNull())
              .groupBy("class_id", "bucket").agg(F.count(F.lit(1)).alias("n")))


STRING_ATTRIBUTES = ("host", "user_name", "db")
FLAG_ATTRIBUTES = ("full_scan", "tmp_table", "tmp_table_on_disk", "filesort")


def attribute_breakdown(log: DataFrame, top: int = 5) -> DataFrame:
    """Top values of string attributes and yes-share of flags per class."""
    ev = classified_events(log, [*STRING_ATTRIBUTES, *FLAG_ATTRIBUTES])
    calls = ev.groupBy("class_id").agg(F.count(F.lit(1)).alias("_calls"))
    stacked = ev.select("class_id", F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value"))
        for a in STRING_ATTRIBUTES])).alias("_kv")).select("class_id", "_kv.*")
    counts = stacked.groupBy("class_id", "attribute", "value").agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("class_id", "attribute").orderBy(
        F.desc("n"), F.asc_nulls_first("value"))
    strings = (counts.withColumn("_r", F.row_number().over(w))
                     .where(F.col("_r") <= top)
                     .join(calls, "class_id")
                     .select("class_id", "attribute", "value", "n",
                             (F.col("n") / F.col("_calls")).alias("share")))
    flags = ev.groupBy("class_id").agg(*[
        F.struct(F.count_if(F.col(f)).alias("n"), F.count(f).alias("d")).alias(f)
        for f in FLAG_ATTRIBUTES])
    flag_rows = (flags.select("class_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("attribute"), F.col(f"{f}.n").alias("n"),
                 F.col(f"{f}.d").alias("d")) for f in FLAG_ATTRIBUTES])).alias("_f"))
        .select("class_id", "_f.*")
        .where(F.col("d") > 0)
        .select("class_id", "attribute", F.lit("yes").alias("value"),
                F.col("n").cast("long").alias("n"),
                (F.col("n") / F.col("d")).alias("share")))
    return strings.unionByName(flag_rows)


def class_totals(log: DataFrame) -> DataFrame:
    """Per class: calls, total query_time and interpolated p95."""
    ev = classified_events(log, ["query_time"])
    agg = ev.groupBy("class_id").agg(F.count(F.lit(1)).alias("calls"),
                                     F.sum("query_time").alias("total"))
    p95 = interpolated_quantiles(ev, ["class_id"], "query_time", {"p95": 0.95})
    return agg.join(p95, "class_id")


def top_classes(totals: DataFrame, budget: float = 0.95, count: int = 20,
                min_calls: int = 2, min_p95: float = 1.0) -> DataFrame:
    """Label classes 'top', 'outlier' or 'misc'.

    Classes are ordered by total time (ties: class_id descending). A class is
    top while the time of the classes before it is under ``budget`` of all
    time and its rank is at most ``count``; otherwise an outlier when it has at
    least ``min_calls`` calls and a p95 of at least ``min_p95``; else misc.
    The ordering runs over the per-class totals, one row per class.
    """
    grand = totals.agg(F.sum("total")).scalar()
    order = Window.orderBy(F.desc("total"), F.desc("class_id"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (totals
              .withColumn("rank", F.row_number().over(order))
              .withColumn("cum_before", F.coalesce(F.sum("total").over(before), F.lit(0.0))))
    label = (F.when((F.col("cum_before") < grand * budget) & (F.col("rank") <= count), "top")
              .when((F.col("calls") >= min_calls) & (F.col("p95") >= min_p95), "outlier")
              .otherwise("misc"))
    return ranked.select("class_id", "rank", "total", "calls", "cum_before",
                         label.alias("label"))


def statement_efficiency(log: DataFrame) -> DataFrame:
    """Per class and host: examined per sent, scan, temp-disk and error rates."""
    ev = classified_events(log, ["host", "rows_examined", "rows_sent", "full_scan",
                                 "tmp_table_on_disk", "error_code", "warning_count"])
    sent = F.sum("rows_sent")
    return ev.groupBy("class_id", "host").agg(
        F.count(F.lit(1)).alias("calls"),
        F.when(sent > 0, F.sum("rows_examined") / sent).alias("examined_per_sent"),
        F.try_divide(F.count_if(F.col("full_scan")), F.count("full_scan"))
         .alias("full_scan_rate"),
        F.try_divide(F.count_if(F.col("tmp_table_on_disk")), F.count("tmp_table_on_disk"))
         .alias("tmp_disk_rate"),
        (F.count_if(F.coalesce(F.col("error_code"), F.lit(0)) != 0)
         / F.count(F.lit(1))).alias("error_rate"),
        F.sum("warning_count").cast("long").alias("warnings"))


def workload_profile(log: DataFrame) -> DataFrame:
    """Classes ranked by total time, with share, calls, per-call time and
    variance-to-mean ratio."""
    ev = classified_events(log, ["query_time"])
    agg = ev.groupBy("class_id").agg(
        F.sum("query_time").alias("total"), F.count(F.lit(1)).alias("calls"),
        F.avg("query_time").alias("_mean"), F.var_pop("query_time").alias("_var"))
    grand = agg.agg(F.sum("total")).scalar()
    order = Window.orderBy(F.desc("total"), F.asc("class_id"))
    return agg.select(
        "class_id", F.row_number().over(order).alias("rank"), "total",
        (F.col("total") / grand).alias("share"), "calls",
        (F.col("total") / F.col("calls")).alias("per_call"),
        F.when(F.col("_mean") != 0, F.col("_var") / F.col("_mean")).alias("vmr"))


def repeated_statements(log: DataFrame, min_count: int = 100) -> DataFrame:
    """Exact statement texts seen at least ``min_count`` times per host."""
    ev = distinct_by(log.select("event_id", "host", "sql_text", "thread_id"), ["event_id"])
    return (ev.groupBy("host", "sql_text")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.countDistinct("thread_id").alias("distinct_threads"))
              .where(F.col("n") >= min_count))


def top_clients(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` client addresses with most events (ties: address ascending)."""
    ev = distinct_by(log.select("event_id", "client_host", "query_time"), ["event_id"])
    agg = (ev.where(F.col("client_host").isNotNull())
             .groupBy("client_host")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("query_time").alias("total")))
    top = agg.orderBy(F.desc("n"), F.asc("client_host")).limit(k)
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("n"), F.asc("client_host"))))


def running_totals(log: DataFrame) -> DataFrame:
    """Per host and UTC day: calls and time, and their running sums."""
    ev = distinct_by(log.select("event_id", "host", "ts", "query_time"), ["event_id"])
    daily = (ev.groupBy("host", utc_day(F.col("ts")).alias("day"))
               .agg(F.count(F.lit(1)).alias("calls"), F.sum("query_time").alias("time")))
    w = Window.partitionBy("host").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.select("host", "day", "calls", "time",
                        F.sum("calls").over(w).alias("cum_calls"),
                        F.sum("time").over(w).alias("cum_time"))


# Opening phrases of risky statements; longer phrases come first so the
# longest one is reported.
RISKY_PHRASES = ("CREATE USER", "ALTER USER", "DROP USER", "RENAME USER",
                 "DROP", "TRUNCATE", "GRANT", "REVOKE")


def risky_statements(log: DataFrame) -> DataFrame:
    """Drops, truncates, grants and user changes, counted per actor."""
    ev = distinct_by(log.select("event_id", "user_name", "ts", "sql_text"), ["event_id"])
    norm = F.upper(F.trim(F.regexp_replace(F.col("sql_text"), r"\s+", " ")))
    kind = F.regexp_extract(norm, "^(" + "|".join(RISKY_PHRASES) + ")", 1)
    return (ev.withColumn("kind", kind).where(F.col("kind") != "")
              .groupBy("user_name", "kind")
              .agg(F.count(F.lit(1)).alias("statements"), F.max("ts").alias("last_ts")))


def filter_slow(log: DataFrame, min_time: float = 1.0,
                schemas: Sequence[str] = ("shop", "billing"),
                exclude_user: str = "monitor") -> DataFrame:
    """Slow statements of the given schemas (or none), skipping one user.

    The user test is NULL-safe: statements with no user are kept.
    """
    ev = log.where((F.col("query_time") >= min_time)
                   & (F.col("db").isin(*schemas) | F.col("db").isNull())
                   & ~F.col("user_name").eqNullSafe(exclude_user))
    return distinct_by(ev.select("event_id", "host", "db", "user_name", "query_time"),
                       ["event_id"])


SCHEMA_COLUMNS = ("shop", "billing", "auth", "reports")


def schema_counts_wide(log: DataFrame, schemas: Sequence[str] = SCHEMA_COLUMNS) -> DataFrame:
    """One row per host, one count column per schema plus ``no_db``."""
    ev = distinct_by(log.select("event_id", "host", "db"), ["event_id"])
    return ev.groupBy("host").agg(
        *[F.count_if(F.col("db") == s).alias(s) for s in schemas],
        F.count_if(F.col("db").isNull()).alias("no_db"))


def schema_counts_long(wide: DataFrame, schemas: Sequence[str] = SCHEMA_COLUMNS) -> DataFrame:
    """Unpivot ``schema_counts_wide`` back to ``(host, db, n)``; zero counts
    are dropped, ``no_db`` becomes a NULL schema."""
    long = wide.unpivot("host", [*schemas, "no_db"], "db", "n")
    return (long.where(F.col("n") > 0)
                .withColumn("db", F.when(F.col("db") == "no_db", F.lit(None))
                                   .otherwise(F.col("db"))))


def event_runs(log: DataFrame) -> DataFrame:
    """Runs of consecutive events of one class on one connection.

    Within each host and thread, events are ordered by ts then event_id and a
    run is a maximal stretch with equal class_id.
    """
    from opsframe.plans.sequences import islands_blocked
    ev = classified_events(log, ["host", "thread_id", "ts", "query_time"])
    runs = islands_blocked(ev, ["host", "thread_id"], ["ts", "event_id"], ["class_id"],
                           F.to_date("ts"))
    return runs.groupBy("host", "thread_id", "_run").agg(
        F.first("class_id").alias("class_id"),
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("n"), F.sum("query_time").alias("total"),
        F.max("query_time").alias("max")).drop("_run").select(
        "host", "thread_id", "start_ts", "class_id", "end_ts", "n", "total", "max")
