"""Jobs deriving operational events from polls, logs, spans and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsframe.operators import clusterlog as cl
from opsframe.operators import incidents as inc
from opsframe.operators import profiler as pr
from opsframe.operators import traces as tr
from opsframe.operators.waits import deadlock_cycles
from opsframe.sources.tables import read_table


def _all_polls(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "session_polls").unionByName(read_table(spark, base, "lock_polls"))


def deadlock_report(spark: SparkSession, base: str) -> DataFrame:
    """Deadlocked transactions with their statement and table, once per deadlock."""
    return inc.deadlocks(_all_polls(spark, base))


def foreign_key_error_report(spark: SparkSession, base: str) -> DataFrame:
    """Foreign-key error lines of the shipped server logs."""
    return inc.foreign_key_errors(read_table(spark, base, "log_lines"))


def cluster_change_report(spark: SparkSession, base: str) -> DataFrame:
    """Cluster changes by event family and rule per node, and the span of
    time each node's log covers."""
    lines = cl.error_lines(read_table(spark, base, "log_lines"))
    return inc.cluster_changes(cl.classify_log_lines(lines))


def saga_report(spark: SparkSession, base: str) -> DataFrame:
    """Each trace as a saga: complete, compensated, stalled or failed."""
    return inc.saga_status(read_table(spark, base, "spans"))


def span_stack_report(spark: SparkSession, base: str) -> DataFrame:
    """Collapsed root-to-leaf call paths of the traces, with counts."""
    return inc.stack_profile(read_table(spark, base, "spans"))


def plan_report(spark: SparkSession, base: str) -> DataFrame:
    """Profiled plans with used, possible and alternative indexes."""
    shapes = pr.document_shape(read_table(spark, base, "profiler_docs"))
    return inc.normalize_plans(read_table(spark, base, "index_catalog"), shapes)


def incident_report(spark: SparkSession, base: str) -> DataFrame:
    """Mean times to detect, mitigate and resolve service incidents, time
    between incidents and their frequency."""
    return inc.incident_metrics(tr.incident_timeline(read_table(spark, base, "spans")))


def deadlock_cycle_report(spark: SparkSession, base: str) -> DataFrame:
    """Transactions that wait for each other in a cycle, per poll, with one victim a cycle."""
    return deadlock_cycles(_all_polls(spark, base))


def incident_timeline_report(spark: SparkSession, base: str) -> DataFrame:
    """When incidents of each service began, were detected, mitigated and resolved."""
    return tr.incident_timeline(read_table(spark, base, "spans"))
