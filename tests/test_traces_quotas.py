"""Trace and quota operators against brute-force Python models."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsframe.operators import quotas as qt
from opsframe.operators import traces as tr
from opsframe.sources.tables import read_table


@pytest.fixture(scope="module")
def spans(spark, small):
    return read_table(spark, small, "spans")


@pytest.fixture(scope="module")
def spans_pd(spans):
    return spans.toPandas().drop_duplicates(["trace_id", "span_id"])


@pytest.mark.parametrize("policy", ["sliding_log", "sliding_counter", "token_bucket", "leaky_bucket"])
def test_quota_matches_whole_sequence_fold(spark, spans, spans_pd, policy):
    req = qt.root_requests(spans)
    got = {(r.trace_id, r.span_id): r.admitted
           for r in qt.sequential_quota(req, policy, "client_id", "start_ts", "span_id").collect()}
    roots = spans_pd[spans_pd.parent_span_id.isna() & spans_pd.client_id.notna()]
    for _, grp in roots.groupby("client_id"):
        grp = grp.sort_values(["start_ts", "span_id"])
        secs = [t.value / 1e9 for t in grp["start_ts"]]
        want = qt.fold_policy(policy, secs)
        for (tid, sid), ok in zip(zip(grp.trace_id, grp.span_id), want):
            assert got[(tid, sid)] == ok


def test_fixed_window_quota(spark, spans, spans_pd):
    req = qt.root_requests(spans)
    got = {(r.trace_id, r.span_id): r.admitted
           for r in qt.fixed_window(req, "client_id", "start_ts", "span_id").collect()}
    roots = spans_pd[spans_pd.parent_span_id.isna() & spans_pd.client_id.notna()].copy()
    roots["w"] = roots["start_ts"].map(lambda t: math.floor(t.value / 1e9 / 600))
    for _, grp in roots.groupby(["client_id", "w"]):
        grp = grp.sort_values(["start_ts", "span_id"])
        for i, (tid, sid) in enumerate(zip(grp.trace_id, grp.span_id)):
            assert got[(tid, sid)] == (i < 5)


def test_quota_policies_by_hand():
    t = [0, 1, 2, 3, 4, 5, 6, 100, 700, 1300]
    expect = [True] * 5 + [False] * 3 + [True, True]
    for p in qt.POLICIES:
        assert qt.fold_policy(p, t) == expect
    # Token bucket refills continuously: one token every 120 s.
    assert qt.fold_policy("token_bucket", [0, 0, 0, 0, 0, 0, 120, 121]) == [True] * 5 + [False, True, False]
    # Leaky bucket drains whole units and loses the fraction when it leaks.
    assert qt.fold_policy("leaky_bucket", [0, 0, 0, 0, 0, 130, 130, 250]) == \
        [True] * 5 + [True, False, True]


def test_span_depths_brute_force(spark, spans, spans_pd):
    got = {(r.trace_id, r.span_id): (r.root_span_id, r.depth) for r in tr.span_depths(spans).collect()}
    by_key = {(r.trace_id, r.span_id): r for r in spans_pd.itertuples()}
    want = {}
    for (tid, sid), r in by_key.items():
        chain, cur, seen = 0, r, set()
        while cur is not None and isinstance(cur.parent_span_id, str):
            if (tid, cur.span_id) in seen:
                cur = None
                break
            seen.add((tid, cur.span_id))
            cur = by_key.get((tid, cur.parent_span_id))
            chain += 1
        if cur is not None:
            want[(tid, sid)] = (cur.span_id, chain)
    assert got == want


def test_service_edges(spark, spans, spans_pd):
    got = {(r.caller, r.callee): (r.calls, r.errors) for r in tr.service_edges(spans).collect()}
    p = spans_pd[["trace_id", "span_id", "service"]].rename(
        columns={"span_id": "parent_span_id", "service": "caller"})
    j = spans_pd.merge(p, on=["trace_id", "parent_span_id"])
    j = j[j.caller != j.service]
    want = {}
    for (a, b), g in j.groupby(["caller", "service"]):
        want[(a, b)] = (len(g), int((g.status == "ERROR").sum()))
    assert got == want


def test_concurrency_profile_small(spark):
    base = dt.datetime(2024, 3, 4, 0, 0, 0)
    rows = [  # made-up spans for the test
        ("t1", "s1", None, "api", "GET", "server", base, base + dt.timedelta(seconds=30), "OK", 200, None),
        ("t2", "s2", None, "api", "GET", "server", base + dt.timedelta(seconds=10),
         base + dt.timedelta(seconds=70), "OK", 200, None),
        ("t3", "s3", None, "api", "GET", "server", base + dt.timedelta(seconds=120),
         base + dt.timedelta(seconds=121), "ERROR", 500, None),
        ("t4", "s4", None, "api", "GET", "server", base + dt.timedelta(seconds=5), None, "UNSET", None, None),
    ]
    schema = ("trace_id string, span_id string, parent_span_id string, service string, name string, "
              "kind string, start_ts timestamp, end_ts timestamp, status string, http_status int, "
              "client_id string")
    df = spark.createDataFrame(rows, schema)
    got = {r.bucket_start.replace(tzinfo=None) if r.bucket_start.tzinfo else r.bucket_start: r
           for r in tr.concurrency_profile(df).collect()}
    m0, m1, m2 = base, base + dt.timedelta(minutes=1), base + dt.timedelta(minutes=2)
    assert got[m0].arrivals == 2 and got[m0].completions == 1
    assert got[m0].busy_s == pytest.approx(60.0)          # union of [0, 30) and [10, 60)
    assert got[m0].concurrency == pytest.approx((30 + 50) / 60)
    assert got[m1].arrivals == 0 and got[m1].completions == 1 and got[m1].busy_s == pytest.approx(10)
    assert got[m2].arrivals == 1 and got[m2].busy_s == pytest.approx(1)


def test_burn_rate_fires_on_error_burst(spark):
    base = dt.datetime(2024, 3, 4, 0, 0, 1)
    rows = []
    for i in range(60):  # made-up requests: one a minute, the last 20 failing
        t = base + dt.timedelta(minutes=i)
        bad = i >= 40
        rows.append((f"t{i}", f"s{i}", None, "api", "GET", "server", t, t + dt.timedelta(seconds=1),
                     "ERROR" if bad else "OK", 500 if bad else 200, None))
    schema = ("trace_id string, span_id string, parent_span_id string, service string, name string, "
              "kind string, start_ts timestamp, end_ts timestamp, status string, http_status int, "
              "client_id string")
    out = tr.burn_rate_alerts(spark.createDataFrame(rows, schema)).collect()
    fast = [r for r in out if r.rule == "page_fast"]
    assert fast and all(r.long_burn > 14.4 and r.short_burn > 14.4 for r in fast)
    first = min(r.eval_ts for r in fast)
    # 1 h window at 00:50: 10 of ~50 requests failed -> burn 20 > 14.4.
    assert first.minute % 5 == 0
