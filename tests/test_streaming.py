"""Streams equal their batch twins across micro-batches and a restart."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from opsframe.jobs import streams
from opsframe.operators import changes as ch
from opsframe.operators import quotas
from opsframe.sources.tables import read_table
from opsframe.streaming import jobs as sj
from tests.helpers import rows_of


def _chunks(df, parts):
    """``df`` cut into ``parts`` consecutive slices of its row order."""
    rows = df.withColumn("_r", F.row_number().over(Window.orderBy(F.monotonically_increasing_id())) - 1)
    n = df.count()
    bounds = [n * k // parts for k in range(parts + 1)]
    return [rows.where((F.col("_r") >= bounds[k]) & (F.col("_r") < bounds[k + 1])).drop("_r")
            for k in range(parts)]


def _arrive(chunks, feed, first):
    """Write slices as new files of the stream folder, one file each."""
    for k, c in enumerate(chunks, start=first):
        c.coalesce(1).write.parquet(os.path.join(feed, f"part{k}"))


def _stream(spark, schema, feed):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(feed))


@pytest.fixture
def change_parts(spark, small, scratch):
    changes = read_table(spark, small, "account_changes")
    return changes, _chunks(changes, 4), os.path.join(scratch, "feed")


def test_merge_changes_restart_equals_batch(spark, small, scratch, change_parts):
    changes, parts, feed = change_parts
    base = read_table(spark, small, "accounts_primary")
    root = os.path.join(scratch, "job")
    _arrive(parts[:2], feed, 0)
    sj.merge_changes(spark, base, _stream(spark, changes.schema, feed), root)
    _arrive(parts[2:], feed, 2)     # new files arrive; the job restarts on the same folder
    got = sj.merge_changes(spark, base, _stream(spark, changes.schema, feed), root)
    want = ch.apply_states(base, ch.key_states(ch.valid_changes(changes)))
    assert rows_of(got) == rows_of(want)


def test_dedup_restart_exactly_once(spark, scratch, change_parts):
    changes, parts, feed = change_parts
    root = os.path.join(scratch, "dedup")
    _arrive(parts[:3], feed, 0)
    sj.dedup_messages(spark, _stream(spark, changes.schema, feed), root)
    _arrive(parts[3:], feed, 3)
    got = sj.dedup_messages(spark, _stream(spark, changes.schema, feed), root)
    assert rows_of(got) == rows_of(changes.dropDuplicates(["partition_id", "msg_offset"]))


def test_hourly_digest_stream_matches_batch(spark, small, scratch):
    log = read_table(spark, small, "query_log")
    parts = _chunks(log, 3)
    feed = os.path.join(scratch, "feed")
    root = os.path.join(scratch, "digest")
    _arrive(parts[:2], feed, 0)
    sj.hourly_class_digest(spark, _stream(spark, log.schema, feed), root)
    _arrive(parts[2:], feed, 2)
    got = sj.hourly_class_digest(spark, _stream(spark, log.schema, feed), root)
    from opsframe.operators import workload as wl
    ev = wl.classified_events(log, ["ts", "query_time"])
    want = (ev.groupBy("class_id", F.date_trunc("hour", "ts").alias("window_start"))
              .agg(F.count(F.lit(1)).alias("calls"), F.sum("query_time").alias("total"),
                   F.max("query_time").alias("max")))
    cols = ["class_id", "window_start", "calls", "total", "max"]
    a, b = rows_of(got, cols), rows_of(want, cols)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:3] == y[:3] and abs(x[3] - y[3]) < 1e-6 and x[4] == y[4]


@pytest.mark.parametrize("stopped_in", ["state", "quarantine"])
def test_a_stop_between_the_writes_of_a_batch_loses_nothing(spark, small, scratch, change_parts, monkeypatch, stopped_in):
    changes, parts, feed = change_parts
    base = read_table(spark, small, "accounts_primary")
    root = os.path.join(scratch, "job")
    _arrive(parts, feed, 0)
    real, stops = sj.batch_writer, []

    def failing(folder, change):
        write = real(folder, change)

        def stop_after(batch, batch_id):
            write(batch, batch_id)
            if batch_id == 2 and folder.endswith(stopped_in) and not stops:
                stops.append(batch_id)
                raise OSError("stopped for the test")
        return stop_after

    monkeypatch.setattr(sj, "batch_writer", failing)
    with pytest.raises(Exception, match="stopped for the test"):
        sj.merge_changes(spark, base, _stream(spark, changes.schema, feed), root)
    got = sj.merge_changes(spark, base, _stream(spark, changes.schema, feed), root)
    assert stops == [2]
    assert rows_of(got) == rows_of(ch.apply_states(base, ch.key_states(ch.valid_changes(changes))))


def test_newest_rows_and_batches(spark, scratch):
    from opsframe.streaming.sinks import batch_writer, newest_batch, newest_rows, read_batches
    root = os.path.join(scratch, "out")
    first, second = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), spark.createDataFrame([(2, "c")], "k int, v string")
    assert read_batches(spark, root, first.schema).count() == 0
    write = batch_writer(root)
    for batch_id, batch in ((9, first), (10, second), (10, second)):
        write(batch, batch_id)
    found = read_batches(spark, root, first.schema)
    assert found.count() == 3
    assert rows_of(newest_rows(found, ["k"])) == [(1, "a"), (2, "c")]
    assert rows_of(newest_batch(found)) == [(2, "c")]


def test_token_buckets_decide_late_requests_in_order(spark, small, scratch):
    spans, bursts = [read_table(spark, small, name) for name in ("spans", "span_bursts")]
    feeds = [os.path.join(scratch, name) for name in ("spans", "bursts")]
    root = os.path.join(scratch, "quota")
    parts = [_chunks(table, 4) for table in (spans, bursts)]

    def run():
        streams = [_stream(spark, table.schema, feed) for table, feed in zip((spans, bursts), feeds)]
        return sj.token_bucket_decisions(spark, streams, root)

    for first in (0, 2):                # new files arrive, and the job goes on from its state
        for slices, feed in zip(parts, feeds):
            _arrive(slices[first:first + 2], feed, first)
        got = run()
    requests = quotas.root_requests(spans.unionByName(bursts))
    want = quotas.sequential_quota(requests, "token_bucket", "client_id", "start_ts", "span_id")
    cols = ["client_id", "trace_id", "span_id", "start_ts", "admitted"]
    assert rows_of(got, cols) == rows_of(want, cols)
    assert got.where("not admitted").count() > 10
    decided = spark.read.parquet(f"{root}/result")
    assert 0 < decided.count() < got.count()


def test_dead_letters_of_sound_messages_are_none(spark, small, scratch):
    changes = read_table(spark, small, "account_changes")
    feeds = {}
    for name, wanted in (("sound", F.col("reason").isNull()), ("all", F.lit(True))):
        feeds[name] = os.path.join(scratch, name)
        ch.validated(changes, max_attempts=5).where(wanted).select(*changes.columns).coalesce(1).write.parquet(feeds[name])
    none, found = [sj.divert_dead_letters(spark, _stream(spark, changes.schema, feeds[name]), os.path.join(scratch, f"{name}-job"))
                   for name in ("sound", "all")]
    assert none.count() == 0 and none.columns == found.columns
    bad = ch.validated(changes, max_attempts=5).where("reason IS NOT NULL").dropDuplicates(["partition_id", "msg_offset"])
    assert rows_of(found, [*changes.columns, "reason"]) == rows_of(bad, [*changes.columns, "reason"])


def test_filters_totals_and_windows_equal_their_batch_results(spark, small, scratch):
    changes, log = read_table(spark, small, "account_changes"), read_table(spark, small, "query_log")
    feeds = [os.path.join(scratch, name) for name in ("changes", "log")]
    for table, feed in zip((changes, log), feeds):
        _arrive(_chunks(table, 3), feed, 0)
    start = datetime(2024, 3, 6, tzinfo=timezone.utc)
    deletes = sj.filter_deletes(spark, _stream(spark, changes.schema, feeds[0]), os.path.join(scratch, "deletes"), start)
    assert rows_of(deletes) == rows_of(changes.where((F.col("op") == "delete") & (F.col("ts") >= F.lit(start))))
    totals = sj.host_totals(spark, _stream(spark, log.schema, feeds[1]), os.path.join(scratch, "totals"))
    assert rows_of(totals) == rows_of(log.groupBy("host").agg(
        F.count("*").alias("statements"), F.sum("rows_examined").alias("rows_examined")), totals.columns)


@pytest.mark.parametrize("files", [1, 3])
def test_token_buckets_read_tables_of_one_or_more_files(spark, scratch, files):
    start = datetime(2024, 3, 7, tzinfo=timezone.utc)
    # Made-up requests, seven at once from each client: five find a token.
    rows = [(f"c{i % 3}", f"t{i}", f"s{i:02d}", None, start) for i in range(21)]
    for name, some in (("spans", rows[:12]), ("span_bursts", rows[12:])):
        table = spark.createDataFrame(some, "client_id string, trace_id string, span_id string, parent_span_id string, start_ts timestamp")
        written = os.path.join(scratch, "written", name)
        table.repartition(files).write.parquet(written if files == 1 else os.path.join(scratch, f"{name}.parquet"))
        if files == 1:
            part = next(f for f in os.listdir(written) if f.endswith(".parquet"))
            os.link(os.path.join(written, part), os.path.join(scratch, f"{name}.parquet"))
    got = streams.streaming_token_bucket(spark, scratch)
    assert got.count() == 21 and got.where("admitted").groupBy("client_id").count().where("count = 5").count() == 3


def test_token_buckets_of_an_empty_stream_are_none(spark, scratch):
    feed = os.path.join(scratch, "feed")
    os.mkdir(feed)
    none = _stream(spark, "client_id string, trace_id string, span_id string, parent_span_id string, start_ts timestamp", feed)
    assert sj.token_bucket_decisions(spark, [none, none], os.path.join(scratch, "job")).count() == 0
