"""Fleet audits and session-poll operators against plain-Python models."""

import re
from collections import defaultdict

import pytest
from opsframe.operators import sessions as se
from opsframe.sources.tables import read_table

SIZES = {"K": 1024, "M": 1024 ** 2, "G": 1024 ** 3, "T": 1024 ** 4}


def _py_settings(rows):
    by_file = defaultdict(list)
    for r in rows:
        by_file[(r.host, r.source)].append(r)
    out = {}
    for (host, source), rs in by_file.items():
        section = None
        for r in sorted(rs, key=lambda x: x.line_no):
            t = r.line.strip()
            m = re.fullmatch(r"\[([^\]]+)\]", t)
            if m:
                section = m.group(1).lower()
                continue
            if source == "option_file":
                if section != "mysqld" or not t or t[0] in "#;" or "=" not in t:
                    continue
                name, value = t.split("=", 1)
            else:
                if "\t" not in r.line:
                    continue
                name, value = r.line.split("\t", 1)
            name, value = name.strip().lower().replace("-", "_"), value.strip()
            m = re.fullmatch(r"(\d+)([KkMmGgTt])", value)
            if m:
                value = str(int(m.group(1)) * SIZES[m.group(2).upper()])
            out[(host, source, name)] = (value, r.line_no)
    return out


@pytest.fixture(scope="module")
def polls(spark, small):
    return read_table(spark, small, "session_polls")


def test_executions_model(spark, polls):
    rows = {}
    for r in polls.collect():
        rows[(r.host, r.poll_ts, r.conn_id)] = r
    conns = defaultdict(list)
    for r in rows.values():
        conns[(r.host, r.conn_id)].append(r)
    want = {}
    for (host, conn), rs in conns.items():
        rs.sort(key=lambda r: r.poll_ts)
        run = []
        for r in rs + [None]:
            ok = r is not None and r.command == "Query" and r.info is not None
            start = r.poll_ts.timestamp() - r.time_s if ok else None
            cont = (ok and run and run[-1].info == r.info and r.time_s >= run[-1].time_s
                    and abs(start - (run[-1].poll_ts.timestamp() - run[-1].time_s)) <= 1)
            if not cont and run:
                first, last = run[0], run[-1]
                observed = last.poll_ts.timestamp() - first.poll_ts.timestamp()
                want[(host, conn, first.poll_ts)] = (len(run), max(float(last.time_s), observed),
                                                      first.info)
                run = []
            if ok:
                run.append(r)
    got = {(r.host, r.conn_id, r.first_poll): (r.polls, r.duration_s, r.info)
           for r in se.executions(polls).collect()}
    assert set(got) == set(want)
    for k, (n, d, info) in want.items():
        assert got[k][0] == n and got[k][2] == info and abs(got[k][1] - d) < 1e-6


def test_lock_wait_pairs_model(spark, polls):
    rows = {}
    for r in polls.collect():
        rows[(r.host, r.poll_ts, r.conn_id)] = r
    holders = defaultdict(list)
    for r in rows.values():
        if r.trx_id is not None:
            holders[(r.host, r.poll_ts, r.trx_id)].append(r)
    want = {}
    for r in rows.values():
        for b in set(r.blocked_by or []):
            h = sorted(holders.get((r.host, r.poll_ts, b), []), key=lambda x: x.conn_id)
            want[(r.host, r.poll_ts, r.conn_id, b)] = (r.trx_id, r.time_s, h[0].conn_id if h else None)
    got = {(r.host, r.poll_ts, r.conn_id, r.blocking_trx_id): (r.waiting_trx_id, r.wait_s, r.blocking_conn_id)
           for r in se.lock_wait_pairs(polls).collect()}
    assert got == want


def test_match_sessions_rules(spark):
    import datetime as dt
    t = dt.datetime(2024, 3, 4)
    rows = [  # made-up process-list rows for the test
        ("h", t, 1, "app", "c", "shop", "Query", 45, None, "SELECT 1", None, None),
        ("h", t, 2, "monitor", "c", "shop", "Query", 90, None, "SELECT 2", None, None),
        ("h", t, 3, "app", "c", "shop", "Query", 10, None, "SELECT 3", None, None),
        ("h", t, 4, "app", "c", "shop", "Query", 50, None, "select * from information_schema.x", None, None),
        ("h", t, 5, "repl", "c", None, "Binlog Dump", 9999, None, None, None, None),
        ("h", t, 6, "app", "c", "shop", "Sleep", 500, None, None, None, None)]
    schema = ("host string, poll_ts timestamp, conn_id long, user_name string, client_host string, "
              "db string, command string, time_s long, state string, info string, trx_id string, "
              "blocked_by array<string>")
    df = spark.createDataFrame(rows, schema)
    got = {r.conn_id: list(r.reasons) for r in se.match_sessions(
        df, busy_s=30, match={"info": "(?i)^select"}, ignore={"user_name": "^monitor$",
                                                             "info": "(?i)information_schema"}).collect()}
    assert got == {1: ["busy>=30s", "info~(?i)^select"]}
    idle = {r.conn_id for r in se.match_sessions(df, idle_s=300).collect()}
    assert idle == {6}


def test_set_union_intersect(spark):
    from opsframe.operators import relational as rel
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k long, v string")
    b = spark.createDataFrame([("x", 1), (None, 2), ("y", 3)], "v string, k long")
    assert sorted(map(tuple, rel.set_union(a, b).collect()), key=str) == sorted(
        [(1, "x"), (2, None), (3, "y")], key=str)
    assert rel.set_union(a, b, keep_all=True).count() == 6
    assert sorted(map(tuple, rel.set_intersect(a, b).collect()), key=str) == sorted([(1, "x"), (2, None)], key=str)
    assert rel.set_intersect(a, b, keep_all=True).count() == 2
