"""Structured Streaming jobs over change, statement and span streams.

Every job reads its table folder as a file stream (declared schema, files in
arrival order), keeps its checkpoint and results under one folder, and runs
until it has caught up with what is available. Run it again on the same
folder after a stop or when new files arrive: offsets, state and result
versions continue where they left off.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import reduce

import pandas as pd
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from opsframe.functions.fingerprint import with_fingerprint
from opsframe.operators import changes as ch
from opsframe.operators.quotas import TokenBucket
from opsframe.streaming.sinks import (batch_writer, newest_batch, newest_rows, read_batches,
                                      run_until_caught_up, with_event_time)


def _results(spark: SparkSession, stream: DataFrame, root: str, mode: str = "append") -> DataFrame:
    """Run ``stream`` until it has caught up; its output so far, by ``batch``."""
    run_until_caught_up(
        stream.writeStream.outputMode(mode).option("checkpointLocation", f"{root}/_checkpoint")
        .foreachBatch(batch_writer(f"{root}/result")))
    return read_batches(spark, f"{root}/result", stream.schema)


def dedup_messages(spark: SparkSession, stream: DataFrame, root: str,
                   delay: str = "24 hours") -> DataFrame:
    """Drop redelivered messages (same partition and offset) arriving within
    ``delay`` of event time of the first copy; the dedup state is
    checkpointed, so a restart keeps the output exactly-once."""
    s = (with_event_time(stream, "ts").withWatermark("ts", delay)
         .dropDuplicatesWithinWatermark(["partition_id", "msg_offset"]))
    return _results(spark, s, root).drop("batch")


def filter_deletes(spark: SparkSession, stream: DataFrame, root: str,
                   start: datetime) -> DataFrame:
    """Continuous filter to deletions from ``start`` on; rows pass as they
    came, repeats included."""
    s = stream.where((F.col("op") == "delete") & (F.col("ts") >= F.lit(start)))
    return _results(spark, s, root).drop("batch")


def divert_dead_letters(spark: SparkSession, stream: DataFrame, root: str,
                        max_attempts: int = 5, delay: str = "24 hours") -> DataFrame:
    """Split messages into dead letters (with a reason, written partitioned
    by reason) and valid messages passed on unchanged."""
    cols = stream.columns
    s = (with_event_time(stream, "ts").withWatermark("ts", delay)
         .dropDuplicatesWithinWatermark(["partition_id", "msg_offset"]))
    tagged = ch.validated(s, max_attempts=max_attempts).select(*cols, "reason")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        (batch.where(F.col("reason").isNotNull()).write.mode("overwrite")
              .partitionBy("reason").parquet(f"{root}/dead/batch={batch_id}"))
        (batch.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite")
              .parquet(f"{root}/valid/batch={batch_id}"))
        batch.unpersist()

    writer = (tagged.writeStream.outputMode("append")
              .option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(write))
    run_until_caught_up(writer)
    return read_batches(spark, f"{root}/dead", tagged.schema).drop("batch")


def merge_changes(spark: SparkSession, base: DataFrame, stream: DataFrame,
                  root: str) -> DataFrame:
    """Merge a change stream into ``base`` by key.

    Invalid messages are quarantined with their reason. Valid ones are folded
    into per-key states, which merge associatively, so the final table does
    not depend on how the stream was cut into batches or on restarts. Each
    batch writes the states of its own keys, and the table is merged on reading.
    """
    cols = stream.columns
    keep_states = batch_writer(f"{root}/state", lambda batch: ch.key_states(ch.valid_changes(batch)))
    keep_bad = batch_writer(f"{root}/quarantine", lambda batch: ch.validated(batch).where(
        F.col("reason").isNotNull()).select(*cols, "reason"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        keep_bad(batch, batch_id)
        keep_states(batch, batch_id)
        batch.unpersist()

    writer = (stream.writeStream.outputMode("append")
              .option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(write))
    run_until_caught_up(writer)
    none = ch.key_states(ch.valid_changes(spark.createDataFrame([], stream.schema)))
    states = read_batches(spark, f"{root}/state", none.schema).drop("batch")
    return ch.apply_states(base, ch.merge_states(none, states))


def host_totals(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Running statements and rows examined per host; every row counts."""
    agg = stream.groupBy("host").agg(F.count(F.lit(1)).alias("statements"),
                                     F.sum("rows_examined").alias("rows_examined"))
    return newest_batch(_results(spark, agg, root, mode="complete"))


def hourly_class_digest(spark: SparkSession, stream: DataFrame, root: str,
                        delay: str = "7 hours") -> DataFrame:
    """Per class and hour: calls, total and max query time, kept current;
    repeated events within the delay count once."""
    s = with_fingerprint(with_event_time(stream, "ts").withWatermark("ts", delay)
                         .dropDuplicatesWithinWatermark(["event_id"]))
    agg = (s.groupBy("class_id", F.window("ts", "1 hour"))
            .agg(F.count(F.lit(1)).alias("calls"), F.sum("query_time").alias("total"),
                 F.max("query_time").alias("max"))
            .select("class_id", F.col("window.start").alias("window_start"),
                    "calls", "total", "max"))
    return newest_rows(_results(spark, agg, root, mode="update"), ["class_id", "window_start"])


def _requests(spans: DataFrame) -> DataFrame:
    failed = (F.col("status") == "ERROR") | F.coalesce(F.col("http_status") >= 500, F.lit(False))
    return (spans.where((F.col("kind") == "server") & F.col("end_ts").isNotNull())
                 .withColumn("failed", failed))


def service_windows(spark: SparkSession, stream: DataFrame, root: str,
                    size: str = "10 minutes", slide: str = "5 minutes",
                    delay: str = "6 hours") -> DataFrame:
    """Sliding request and error counts per service over the span stream."""
    s = (with_event_time(stream, "start_ts").withWatermark("start_ts", delay)
         .dropDuplicatesWithinWatermark(["trace_id", "span_id"]))
    agg = (_requests(s).groupBy("service", F.window("start_ts", size, slide))
           .agg(F.count(F.lit(1)).alias("requests"),
                F.count_if(F.col("failed")).alias("errors"))
           .select("service", F.col("window.start").alias("window_start"),
                   "requests", "errors",
                   (F.col("errors") / F.col("requests")).alias("error_rate")))
    return newest_rows(_results(spark, agg, root, mode="update"), ["service", "window_start"])


def _trace_aggregates(spans: DataFrame, keys) -> DataFrame:
    root_span = F.when(F.col("parent_span_id").isNull(),
                       F.struct("start_ts", "span_id", "end_ts"))
    return spans.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("spans"),
        F.max((F.col("status") == "ERROR").cast("int")).alias("err"),
        F.min(root_span).alias("root"))


def _decide(per_trace: DataFrame, slow_ms: float) -> DataFrame:
    dur = (F.unix_micros("root.end_ts") - F.unix_micros("root.start_ts")) / 1000.0
    reason = F.when(F.col("err") == 1, "error").when(dur > slow_ms, "slow")
    return (per_trace.withColumn("reason", reason).where(F.col("reason").isNotNull())
                     .select("trace_id", "reason", F.col("spans").cast("long")))


def trace_decisions(spark: SparkSession, stream: DataFrame, root: str,
                    wait: str = "10 minutes", delay: str = "5 hours",
                    slow_ms: float = 1000.0, source: DataFrame | None = None) -> DataFrame:
    """Tail sampling on a stream: a trace is decided once no span of it
    arrived for ``wait`` of event time (a session window closed by the
    watermark); error and slow traces are kept, with their span counts.

    Sessions still open when the input ends have not been decided by the
    stream; if the batch ``source`` of the stream is given, those traces are
    decided from it, so the result covers every trace.
    """
    s = (stream.withColumn("event_ts", F.coalesce("end_ts", "start_ts").cast("timestamp"))
               .withWatermark("event_ts", delay)
               .dropDuplicatesWithinWatermark(["trace_id", "span_id"]))
    agg = (_trace_aggregates(s, ["trace_id", F.session_window("event_ts", wait)])
           .select("trace_id", F.col("session_window.start").alias("session_start"),
                   "spans", "err", "root"))
    sessions = _results(spark, agg, root)
    per_trace = sessions.groupBy("trace_id").agg(
        F.sum("spans").alias("spans"), F.max("err").alias("err"), F.min("root").alias("root"))
    if source is not None:
        pending = (source.dropDuplicates(["trace_id", "span_id"])
                         .join(per_trace.select("trace_id"), "trace_id", "left_anti"))
        per_trace = per_trace.unionByName(_trace_aggregates(pending, ["trace_id"]))
    return _decide(per_trace, slow_ms)


DECISIONS = "client_id string, trace_id string, span_id string, start_ts timestamp, admitted boolean"


def _decide_requests(client: str, bucket: TokenBucket, pending: set[tuple]) -> pd.DataFrame:
    """Decide ``(us, span_id, trace_id)`` requests of one client in order."""
    rows = [(client, trace, span, us, bucket.admit(us / 1e6)) for us, span, trace in sorted(pending)]
    found = pd.DataFrame(rows, columns=["client_id", "trace_id", "span_id", "start_ts", "admitted"])
    found["start_ts"] = pd.to_datetime(found["start_ts"], unit="us")
    return found.astype({"admitted": bool})


def _bucket(window_s: int, limit: int, tokens: float | None, last_us: int | None) -> TokenBucket:
    bucket = TokenBucket(window_s, limit)
    if last_us is not None:
        bucket.tokens, bucket.last = tokens, last_us / 1e6
    return bucket


def token_bucket_decisions(spark: SparkSession, streams: Sequence[DataFrame], root: str, delay: str = "6 hours",
                           window_s: int = 600, limit: int = 5) -> DataFrame:
    """Admit or reject every request of some span streams by its client's token bucket.

    Spans arrive late, so each client's requests wait in its checkpointed state until
    the watermark has passed them, and are then decided in order of time. Copies of a
    span wait as one, and later copies are too late. Requests that still wait when the
    input ends are decided from the stored state on reading; the state keeps them, so
    the stream can go on with new files.
    """
    requests = [
        with_event_time(s, "start_ts").withWatermark("start_ts", delay)
        .where(F.col("parent_span_id").isNull() & F.col("client_id").isNotNull())
        .select("client_id", "trace_id", "span_id", "start_ts") for s in streams]

    def decide(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        tokens, last_us, waiting = state.get if state.exists else (None, None, "[]")
        pending = {tuple(request) for request in json.loads(waiting)}
        for rows in batches:
            us = rows["start_ts"].astype("datetime64[us]").astype("int64")
            pending |= set(zip(us.tolist(), rows["span_id"], rows["trace_id"]))
        passed_us = state.getCurrentWatermarkMs() * 1000
        due = {request for request in pending if request[0] <= passed_us}
        bucket = _bucket(window_s, limit, tokens, last_us)
        if due:
            yield _decide_requests(key[0], bucket, due)
        pending -= due
        last = last_us if bucket.last is None else round(bucket.last * 1e6)
        state.update((bucket.tokens, last, json.dumps(sorted(pending))))
        if pending:
            state.setTimeoutTimestamp(max(min(pending)[0] // 1000 + 1, passed_us // 1000 + 1))

    decided = reduce(DataFrame.union, requests).groupBy("client_id").applyInPandasWithState(
        decide, DECISIONS, "tokens double, last_us long, waiting string", "append", GroupStateTimeout.EventTimeTimeout)
    done = _results(spark, decided, root).drop("batch")
    try:
        state = spark.read.format("statestore").load(f"{root}/_checkpoint")
    except PySparkException as error:
        if error.getCondition() != "STDS_COMMITTED_BATCH_UNAVAILABLE":
            raise
        return done                              # nothing has arrived yet
    left = state.select("key.client_id", "value.groupState.*").where("waiting <> '[]'")

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples():
                last_us = None if pd.isna(row.last_us) else int(row.last_us)
                yield _decide_requests(row.client_id, _bucket(window_s, limit, row.tokens, last_us),
                                       {tuple(request) for request in json.loads(row.waiting)})

    return done.unionByName(left.mapInPandas(finish, DECISIONS))
