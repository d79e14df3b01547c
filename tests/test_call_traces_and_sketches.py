"""System-call traces, stored quantile summaries and fading sums against plain recomputation."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from opsframe.operators.callio import io_profile, read_calls
from opsframe.operators.sketches import merge_sketches, quantile_sketches, sketch_quantiles
from opsframe.plans.common import join_small
from opsframe.plans.sequences import decayed_sums_blocked
from opsframe.sources.textformats import read_lines

# A made-up trace: a reused descriptor, an interrupted read, failures and noise.
TRACE = '''7 1.0 openat(AT_FDCWD, "/d/a.ibd", O_RDWR) = 5 <0.1>
7 1.1 pread64(5, <unfinished ...>
8 1.2 write(9, "x) = 3 <", 8) = 8 <0.5>
7 1.3 <... pread64 resumed> ""..., 100, 0) = 60 <0.2>
8 1.4 pread64(5, ""..., 100, 60) = 40 <0.3>
7 1.5 close(5) = 0 <0.1>
7 1.6 read(5, ""..., 10) = -1 EBADF (Bad file descriptor) <0.1>
7 1.7 open("/d/b.ibd", O_RDONLY) = 5 <0.1>
8 1.8 fsync(5) = 0 <2.0>
7 1.9 open("/d/none", O_RDONLY) = -1 ENOENT (No such file or directory) <0.1>
8 2.0 --- SIGALRM ---

8 2.1 pread64(5, <unfinished ...>'''


def test_file_work_follows_descriptors(spark):
    lines = [("t", i, text) for i, text in enumerate(TRACE.split("\n"), 1)] + [("t", 99, None)]
    calls = read_calls(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    got = {(r.path, r.call): (r.calls, r.failed, r.bytes, round(r.seconds, 6)) for r in io_profile(calls).collect()}
    assert got == {
        ("/d/a.ibd", "openat"): (1, 0, 0, 0.1), ("/d/a.ibd", "pread64"): (2, 0, 100, 0.5),
        (None, "write"): (1, 0, 8, 0.5), (None, "read"): (1, 1, 0, 0.1),
        ("/d/b.ibd", "open"): (1, 0, 0, 0.1), ("/d/b.ibd", "fsync"): (1, 0, 0, 2.0), ("/d/none", "open"): (1, 1, 0, 0.1)}


def test_traces_are_parsed_once(spark, scratch):
    with open(f"{scratch}/trace.txt", "w") as f:
        f.write(TRACE)
    profile = io_profile(read_calls(read_lines(spark, scratch)))
    assert profile.inputFiles() and not [f for f in profile.inputFiles() if f.endswith("trace.txt")]
    assert profile.where("path = '/d/a.ibd' AND call = 'pread64'").first().bytes == 100


def test_merged_summaries_keep_ranks(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.lognormal(size=30_000), np.full(10_000, 2.0)])
    rows = [("a", i % 9, float(v)) for i, v in enumerate(values)] + [("a", 1, None), ("b", 1, float("nan")), (None, 1, 4.0)]
    df = spark.createDataFrame(rows, "host string, day int, v double")
    merged = merge_sketches(quantile_sketches(df, ["host", "day"], "v"), ["host"])
    got = {r.host: r for r in sketch_quantiles(merged, {"p50": 0.5, "p99": 0.99}).collect()}
    assert set(got) == {"a", None} and got["a"].n == len(values) and got[None].p50 == 4.0
    for rank, found in ((0.5, got["a"].p50), (0.99, got["a"].p99)):
        assert (values < found).mean() - 0.01 <= rank <= (values <= found).mean() + 0.01


@pytest.mark.parametrize("decay", [0.75, 0.01, 0.999])
def test_fading_sums_equal_a_plain_loop(spark, decay):
    rng = random.Random(5)
    rows = [(rng.choice(["hot", "hot", "hot", None, "x"]), i, rng.choice([0, 1, 5, None]) if i > 400 else 10 ** 6) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, i long, v long")
    got = {r.i: r.s for r in decayed_sums_blocked(df, ["k"], ["i"], {"v": "s"}, F.floor(F.col("i") / 700), decay).collect()}
    sums = {}
    for k, i, v in rows:
        sums[k] = sums.get(k, 0.0) * decay + (v or 0)
        assert got[i] == pytest.approx(sums[k], rel=1e-9, abs=1e-300)


def test_wide_rows_are_not_broadcast(spark):
    small = spark.range(10).select("id", F.repeat(F.lit("x"), 1000).alias("text"), F.array(F.lit("y")).alias("list"))
    plan = lambda df: df._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in plan(join_small(spark.range(5), small, "id"))
    assert "broadcast" not in plan(join_small(spark.range(5), small, "id", max_bytes=5000))
    assert join_small(spark.range(5), small.where("id < 0"), "id", "left").count() == 5
