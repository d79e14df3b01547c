"""Streaming jobs over the table folder, each in a fresh run folder under the
shared checkpoint folder."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from opsframe.session import run_dir
from opsframe.sources.tables import read_table, read_table_stream
from opsframe.streaming import jobs as sj


def change_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Redelivered change messages dropped from the stream."""
    return sj.dedup_messages(spark, read_table_stream(spark, base, "account_changes"),
                             run_dir(spark, "stream_dedup"))


def delete_filter(spark: SparkSession, base: str,
                  start: datetime = datetime(2024, 3, 6, tzinfo=timezone.utc)) -> DataFrame:
    """Deletion messages from 6 March on, as a continuous filter."""
    return sj.filter_deletes(spark, read_table_stream(spark, base, "account_changes"),
                             run_dir(spark, "stream_filter"), start)


def dead_letter_report(spark: SparkSession, base: str) -> DataFrame:
    """Malformed or repeatedly failing change messages with their reason."""
    return sj.divert_dead_letters(spark, read_table_stream(spark, base, "account_changes"),
                                  run_dir(spark, "dead_letters"))


def merged_accounts(spark: SparkSession, base: str) -> DataFrame:
    """The accounts table after merging the whole change stream into it."""
    return sj.merge_changes(spark, read_table(spark, base, "accounts_primary"),
                            read_table_stream(spark, base, "account_changes"),
                            run_dir(spark, "changes_upsert"))


def host_stream_totals(spark: SparkSession, base: str) -> DataFrame:
    """Statements and rows examined per host over the statement stream."""
    return sj.host_totals(spark, read_table_stream(spark, base, "query_log"),
                          run_dir(spark, "stream_totals"))


def streaming_digest(spark: SparkSession, base: str) -> DataFrame:
    """Hourly per-class digest kept current over the statement stream."""
    return sj.hourly_class_digest(spark, read_table_stream(spark, base, "query_log"),
                                  run_dir(spark, "stream_digest"))


def span_windows(spark: SparkSession, base: str) -> DataFrame:
    """Sliding request and error counts per service over the span stream."""
    return sj.service_windows(spark, read_table_stream(spark, base, "spans"),
                              run_dir(spark, "stream_windows"))


def streaming_tail_sampling(spark: SparkSession, base: str) -> DataFrame:
    """Error and slow traces decided after a quiet period on the span stream."""
    return sj.trace_decisions(spark, read_table_stream(spark, base, "spans"),
                              run_dir(spark, "stream_traces"),
                              source=read_table(spark, base, "spans"))


def streaming_token_bucket(spark: SparkSession, base: str) -> DataFrame:
    """Token-bucket decisions for every request of the two span streams, in event-time order."""
    streams = [read_table_stream(spark, base, name) for name in ("spans", "span_bursts")]
    return sj.token_bucket_decisions(spark, streams, run_dir(spark, "stream_quota"))
