"""Jobs over shipped log lines: statement logs, redaction and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.functions.fingerprint import with_fingerprint
from opsframe.operators import textlogs as tl
from opsframe.operators import workload as wl
from opsframe.plans.quantiles import interpolated_quantiles
from opsframe.session import run_dir
from opsframe.sources import querylogs as ql
from opsframe.sources.tables import read_table


def _lines(spark, base):
    return read_table(spark, base, "log_lines")


def slow_log_events(spark: SparkSession, base: str) -> DataFrame:
    """Slow-log text lines parsed into one row per query event. Records that
    do not parse are written aside, with their file and line."""
    events, rejects = ql.read_slow_log(_lines(spark, base))
    rejects.write.parquet(f"{run_dir(spark, 'slow_log')}/rejects")
    return events


def general_log_statements(spark: SparkSession, base: str) -> DataFrame:
    """General-log lines parsed into statements with each thread's schema."""
    return ql.read_general_log(_lines(spark, base))


def slow_log_digest(spark: SparkSession, base: str) -> DataFrame:
    """Whole job from raw slow-log lines: parse records (banners dropped,
    unparsable records kept aside), classify statements, write the event
    table and the digest with its top-class labels."""
    out = run_dir(spark, "slow_log_digest")
    events, rejects = ql.read_slow_log(_lines(spark, base))
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    ev = with_fingerprint(events.where(F.col("sql_text").isNotNull()))
    ev.write.mode("overwrite").parquet(f"{out}/events")
    ev = spark.read.parquet(f"{out}/events")
    agg = ev.groupBy("class_id").agg(
        F.first("fingerprint").alias("fingerprint"), F.count(F.lit(1)).alias("calls"),
        F.sum("query_time").alias("total"), F.min("query_time").alias("min"),
        F.max("query_time").alias("max"), F.avg("query_time").alias("mean"),
        F.sum("rows_examined").alias("rows_examined_total"),
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    p95 = interpolated_quantiles(ev, ["class_id"], "query_time", {"p95": 0.95})
    labels = wl.top_classes(agg.join(p95, "class_id").select("class_id", "calls", "total", "p95"))
    digest = agg.join(labels.select("class_id", "label"), "class_id")
    digest.write.mode("overwrite").parquet(f"{out}/digest")
    return spark.read.parquet(f"{out}/digest")


def redacted_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every shipped line with hosts, addresses and embedded SQL redacted."""
    return tl.redact_lines(_lines(spark, base))


def line_search(spark: SparkSession, base: str) -> DataFrame:
    """Lines with the words 'galera' and 'vote', and lines containing
    'Duplicate entry'."""
    return tl.search_lines(_lines(spark, base))
