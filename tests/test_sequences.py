"""Blocked sequence helpers equal their single-window forms."""

import random

from pyspark.sql import functions as F

from opsframe.operators import workload as wl
from opsframe.plans.sequences import carry_forward, carry_forward_blocked, islands, islands_blocked
from opsframe.sources.tables import read_table


def _rows(n=600, seed=3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", None])
        val = rnd.choice(["x", "y", None])
        out.append((key, i, rnd.randrange(40), val))
    return out


def test_islands_blocked_matches_islands(spark):
    df = spark.createDataFrame(_rows(), "k string, id long, pos long, v string")
    a = islands(df, ["k"], ["pos", "id"], ["v"], "_run")
    b = islands_blocked(df, ["k"], ["pos", "id"], ["v"], F.floor(F.col("pos") / 3), "_run")

    def runs(d):
        groups = {}
        for r in d.collect():
            groups.setdefault((r.k, str(r._run)), set()).add(r.id)
        return sorted(sorted(g) for g in groups.values())
    assert runs(a) == runs(b)


def test_carry_forward_blocked_matches_window(spark):
    rows = [(k, p, v) for k, _, p, v in _rows(400, 9)]
    rows = [(k, i, v) for i, (k, _, v) in enumerate(rows)]
    df = spark.createDataFrame(rows, "k string, pos long, v string")
    want = {(r.k, r.pos): r.c for r in df.withColumn("c", carry_forward("v", ["k"], ["pos"])).collect()}
    got = {(r.k, r.pos): r.c for r in carry_forward_blocked(df, ["k"], "pos", "v", "c", block=7).collect()}
    assert got == want


def test_event_runs_brute_force(spark, small):
    log = read_table(spark, small, "query_log")
    ev = wl.classified_events(log, ["host", "thread_id", "ts", "query_time"]).collect()
    by_conn = {}
    for r in ev:
        by_conn.setdefault((r.host, r.thread_id), []).append(r)
    want = set()
    for (h, t), rs in by_conn.items():
        rs.sort(key=lambda r: (r.ts, r.event_id))
        run = []
        for r in rs + [None]:
            if run and (r is None or r.class_id != run[-1].class_id):
                want.add((h, t, run[0].ts, run[0].class_id, run[-1].ts, len(run)))
                run = []
            if r is not None:
                run.append(r)
    got = {(r.host, r.thread_id, r.start_ts, r.class_id, r.end_ts, r.n) for r in wl.event_runs(log).collect()}
    assert got == want


def test_gap_sessions_blocked_model(spark):
    from opsframe.plans.sequences import gap_sessions_blocked
    rnd = random.Random(11)
    rows, t = [], {}
    for i in range(800):
        k = "hot" if rnd.random() < 0.7 else rnd.choice(["a", None])
        t[k] = t.get(k, 0) + rnd.choice([0, 5, 50, 400, 2000])      # repeats, short and long pauses
        rows.append((k, t[k], f"s{i:04d}"))
    df = spark.createDataFrame(rows, "k string, us long, tie string")
    got = {r.tie: r._seg for r in gap_sessions_blocked(df, ["k"], "us", "tie", 1000, 700).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        start, prev = None, None
        for _, us, tie in seq:
            if prev is None or us - prev >= 1000:
                start = us
            want[tie] = start
            prev = us
    assert got == want
