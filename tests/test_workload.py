"""Workload operators checked against brute-force pandas computations."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from opsframe.operators import workload as wl
from opsframe.plans.quantiles import bucketed_stats, interpolated_quantiles, nearest_rank_quantiles
from opsframe.sources.tables import read_table


@pytest.fixture(scope="module")
def log(spark, tiny):
    return read_table(spark, tiny, "query_log")


@pytest.fixture(scope="module")
def events_pd(spark, log):
    fp = wl.fingerprint_queries(log).toPandas()
    raw = log.toPandas().drop_duplicates("event_id")
    return raw.merge(fp, on="event_id")


def test_fingerprint_queries_one_row_per_event(log, events_pd):
    assert events_pd["event_id"].is_unique
    assert len(events_pd) == log.select("event_id").distinct().count()


def test_digest_matches_brute_force(log, events_pd):
    got = wl.query_digest(log).toPandas().set_index("class_id")
    g = events_pd.groupby("class_id")
    assert set(got.index) == set(g.groups)
    grand = events_pd["query_time"].sum()
    for cid, grp in g:
        row = got.loc[cid]
        qt = grp["query_time"].to_numpy()
        assert row["calls"] == len(grp)
        assert math.isclose(row["total"], qt.sum(), rel_tol=1e-9)
        assert math.isclose(row["median"], float(np.quantile(qt, 0.5)), rel_tol=1e-9)
        assert math.isclose(row["p95"], float(np.quantile(qt, 0.95)), rel_tol=1e-9)
        assert math.isclose(row["stddev"], float(qt.std()), rel_tol=1e-6, abs_tol=1e-12)
        assert math.isclose(row["share"], qt.sum() / grand, rel_tol=1e-9)
        worst = grp.sort_values(["query_time", "ts", "event_id"]).iloc[-1]
        assert row["worst_event_id"] == worst["event_id"]
        assert row["worst_sql"] == worst["sql_text"]
        assert row["fingerprint"] == grp["fingerprint"].iloc[0]
        assert row["rows_examined_total"] == grp["rows_examined"].sum()


def test_quantile_helpers_skewed_group(spark):
    # One key holds almost every row, with many repeated values.
    vals = [float(i % 37) for i in range(5000)] + [1.0, 2.0]
    keys = ["hot"] * 5000 + ["cold", "cold"]
    df = spark.createDataFrame(list(zip(keys, vals)), "k string, v double")
    got = {r.k: r for r in interpolated_quantiles(df, ["k"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    hot = np.array(vals[:5000])
    assert math.isclose(got["hot"].p50, np.quantile(hot, 0.5))
    assert math.isclose(got["hot"].p90, np.quantile(hot, 0.9))
    assert math.isclose(got["cold"].p50, 1.5)
    nr = {r.k: r for r in nearest_rank_quantiles(df, ["k"], "v", {"p95": 95}).collect()}
    srt = np.sort(hot)
    assert nr["hot"].p95 == srt[math.ceil(0.95 * len(srt)) - 1]


def test_bucketed_small_groups_are_exact(spark):
    df = spark.createDataFrame(
        [("one", 0.5), ("two", 0.2), ("two", 0.4), ("same", 3.0), ("same", 3.0), ("same", 3.0)],
        "k string, v double")
    got = {r.k: r for r in bucketed_stats(df, ["k"], "v").collect()}
    assert got["one"].median == 0.5 and got["one"].p95 == 0.5 and got["one"].stddev == 0
    assert math.isclose(got["two"].median, 0.3) and got["two"].p95 == 0.4
    assert math.isclose(got["two"].stddev, np.std([0.2, 0.4], ddof=1))
    assert got["same"].stddev == 0 and got["same"].p95 == 3.0


def test_bucketed_within_five_percent(spark, log, events_pd):
    got = wl.bucketed_quantiles(log).toPandas().set_index("class_id")
    for cid, grp in events_pd.groupby("class_id"):
        qt = np.sort(grp["query_time"].to_numpy())
        n = len(qt)
        if n < 3 or qt.min() == qt.max():
            continue
        c = math.floor(0.95 * n) if n >= 10 else n
        exact_p95 = qt[c - 1]
        assert exact_p95 * 0.95 - 1e-12 <= got.loc[cid, "p95"] <= exact_p95 + 1e-12
        assert got.loc[cid, "stddev"] <= (qt.max() - qt.min()) / 2 + 1e-12


def test_merge_is_independent_of_split(spark, log):
    merged = wl.merged_daily_host_digest(log)
    ev = wl.classified_events(log, ["ts", "host", "query_time", "rows_examined"])
    whole = wl.merge_digests(wl.partial_digests(ev, []))
    by_host = wl.merge_digests(wl.partial_digests(ev, ["host"]))
    cols = ["class_id", "calls", "total", "min", "max", "first_seen", "last_seen",
            "rows_examined_total", "hosts"]

    def norm(df):
        p = df.select(*cols).toPandas().sort_values("class_id").reset_index(drop=True)
        p["total"] = p["total"].round(6)
        return p
    pd.testing.assert_frame_equal(norm(merged), norm(whole))
    pd.testing.assert_frame_equal(norm(by_host), norm(whole))


def test_top_classes_labels(spark):
    totals = spark.createDataFrame(
        [("A", 10, 50.0, 2.0), ("B", 5, 30.0, 0.5), ("C", 3, 15.0, 1.5),
         ("D", 1, 4.0, 4.0), ("E", 2, 1.0, 1.0)],
        "class_id string, calls long, total double, p95 double")
    got = {r.class_id: r for r in wl.top_classes(totals, budget=0.9, count=2).collect()}
    assert [got[c].rank for c in "ABCDE"] == [1, 2, 3, 4, 5]
    assert got["A"].label == "top" and got["B"].label == "top"
    assert got["C"].label == "outlier"      # rank limit reached; calls and p95 qualify
    assert got["D"].label == "misc"         # one call only
    assert got["E"].label == "outlier"
    assert got["C"].cum_before == 80.0


def test_latency_buckets_edges(spark):
    df = spark.createDataFrame([(5e-7,), (1e-6,), (9.99e-6,), (0.5,), (10.0,), (12.0,)], "v double")
    got = [r.b for r in df.select(wl.latency_bucket(F.col("v")).alias("b")).collect()]
    assert got == [None, "1us", "1us", "100ms", "10s+", "10s+"]


def test_schema_pivot_round_trip(spark, log):
    wide = wl.schema_counts_wide(log)
    back = wl.schema_counts_long(wide)
    ev = log.dropDuplicates(["event_id"]).groupBy("host", "db").count()
    known = (None, "shop", "billing", "auth", "reports")
    a = sorted((r.host, r.db or "", r.n) for r in back.collect())
    b = sorted((r.host, r.db or "", r["count"]) for r in ev.collect() if r.db in known)
    assert a == b
