"""More workload outputs checked against pandas computations and hand cases."""

import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from opsframe.operators import textlogs as tl
from opsframe.operators import workload as wl
from opsframe.sources.tables import read_table


@pytest.fixture(scope="module")
def log(spark, small):
    return read_table(spark, small, "query_log")


@pytest.fixture(scope="module")
def ev(log):
    fp = wl.fingerprint_queries(log).toPandas()
    return log.toPandas().drop_duplicates("event_id").merge(fp, on="event_id")


def test_attribute_breakdown(log, ev):
    got = {(r.class_id, r.attribute, r.value): (r.n, r.share) for r in wl.attribute_breakdown(log).collect()}
    for cid, g in ev.groupby("class_id"):
        for attr in ("host", "user_name", "db"):
            counts = g[attr].fillna("<null>").value_counts()
            items = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] != "<null>", kv[0]))[:5]
            for val, n in items:
                key = (cid, attr, None if val == "<null>" else val)
                assert got[key][0] == n and math.isclose(got[key][1], n / len(g))
        for flag in ("full_scan", "tmp_table", "tmp_table_on_disk", "filesort"):
            known = g[flag].dropna()
            key = (cid, flag, "yes")
            if len(known) == 0:
                assert key not in got
            else:
                assert got[key][0] == int(known.astype(bool).sum())


def test_statement_efficiency(log, ev):
    got = {(r.class_id, r.host): r for r in wl.statement_efficiency(log).collect()}
    for (cid, host), g in ev.groupby(["class_id", "host"]):
        r = got[(cid, host)]
        assert r.calls == len(g)
        sent = g.rows_sent.sum()
        assert (r.examined_per_sent is None) == (sent == 0)
        if sent:
            assert math.isclose(r.examined_per_sent, g.rows_examined.sum() / sent)
        fs = g.full_scan.dropna()
        assert (r.full_scan_rate is None) == (len(fs) == 0)
        err = ((g.error_code.fillna(0)) != 0).sum() / len(g)
        assert math.isclose(r.error_rate, err)


def test_latency_and_profile(log, ev):
    got = {(r.class_id, r.bucket): r.n for r in wl.latency_distribution(log).collect()}
    labels = ["1us", "10us", "100us", "1ms", "10ms", "100ms", "1s", "10s+"]
    want = {}
    for _, r in ev.iterrows():
        v = r.query_time
        if v < 1e-6:
            continue
        i = min(7, int(math.floor(math.log10(v) + 6 + 1e-12)))
        want[(r.class_id, labels[i])] = want.get((r.class_id, labels[i]), 0) + 1
    assert got == want
    prof = {r.class_id: r for r in wl.workload_profile(log).collect()}
    tot = ev.groupby("class_id").query_time.sum().sort_values(ascending=False)
    for cid, g in ev.groupby("class_id"):
        qt = g.query_time.to_numpy()
        assert math.isclose(prof[cid].vmr, qt.var() / qt.mean(), rel_tol=1e-6)
    order = sorted(tot.items(), key=lambda kv: (-kv[1], kv[0]))
    assert [prof[c].rank for c, _ in order] == list(range(1, len(order) + 1))


def test_risky_statements(log, ev):
    got = {(r.user_name, r.kind): r.statements for r in wl.risky_statements(log).collect()}
    want = {}
    for _, r in ev.iterrows():
        norm = " ".join(r.sql_text.split()).upper()
        for p in wl.RISKY_PHRASES:
            if norm.startswith(p):
                want[(r.user_name, p)] = want.get((r.user_name, p), 0) + 1
                break
    assert got == want


def test_redaction_by_hand(spark):
    rows = [  # made-up log lines for the test
        ("2024-03-08T05:39:00Z 9 [Warning] IP address '10.9.0.11' could not be resolved",),
        ("connect from app-10.svc.fleet.test port 3306 took 0.15 s",),
        ("slow: select id from t where a = 5 and b = 'x'",),
        ("nothing to see, ratio 0.25",)]
    got = [r.x for r in spark.createDataFrame(rows, "line string")
           .select(tl.redact(F.col("line")).alias("x")).collect()]
    assert got[0] == "2024-03-08T05:39:00Z 9 [Warning] IP address 'hostname' could not be resolved"
    assert got[1] == "connect from hostname port 3306 took 0.15 s"
    assert got[2] == "slow: select id from t where a = ? and b = ?"
    assert got[3] == "nothing to see, ratio 0.25"


def test_word_search_by_hand(spark):
    rows = [  # made-up log lines for the test
        ("f", 1, "Galera: member 0 initiates VOTE on seqno"), ("f", 2, "galeravote is one word"),
        ("f", 3, "Duplicate entry '42' for key"), ("f", 4, "duplicate entry lower case")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = sorted((r.mode, r.line_no) for r in tl.search_lines(df).collect())
    assert got == [("substring", 3), ("words", 1)]
