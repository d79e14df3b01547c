"""Deadlocks, call trees, incidents and state transfers against plain recomputation."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pytest

from opsframe.operators import traces, waits

START = datetime(2024, 3, 4, tzinfo=timezone.utc)
SPAN = ("trace_id string, span_id string, parent_span_id string, service string, name string, kind string, "
        "start_ts timestamp, end_ts timestamp, status string, http_status int")


def reachable(graph, start):
    seen, line = set(), [start]
    while line:
        for other in graph.get(line.pop(), ()):
            if other not in seen:
                seen.add(other)
                line.append(other)
    return seen


def plain_cycles(polls):
    """Deadlocks of ``(host, poll_ts, conn_id, trx_id, blocked_by, time_s)`` rows by following all waits."""
    rows, found = defaultdict(list), set()
    for host, ts, _, trx, blocked_by, time_s in set(polls):
        if trx is not None:
            rows[host, ts].append((trx, blocked_by or (), time_s))
    for (host, ts), sessions in rows.items():
        graph, waited = defaultdict(set), {}
        for trx, others, time_s in sessions:
            graph[trx] |= {o for o in others if o is not None and o != trx}
            waited[trx] = max(time_s, waited.get(trx, time_s))
        reach = {trx: reachable(graph, trx) for trx in graph}
        for trx in graph:
            group = sorted(o for o in reach[trx] if trx in reach.get(o, ()))
            if len(group) > 1:
                victim = min(group, key=lambda t: (-waited[t], t))
                found.add((host, ts, trx, group[0], len(group), tuple(sorted(graph[trx] & set(group))), waited[trx], trx == victim))
    return found


def test_deadlock_cycles_equal_following_all_waits(spark):
    rng = random.Random(2)
    polls = []
    for poll in range(40):
        names = [f"t{i:02}" for i in range(rng.choice([2, 4, 9, 15]))]
        for conn, trx in enumerate(names):
            blocked_by = rng.choice([None, (), *[tuple(rng.choices([*names, "gone", None], k=rng.choice([1, 2, 2])))] * 6])
            polls.append((f"h{poll % 3}", START + timedelta(seconds=poll), conn, rng.choice([*[trx] * 12, names[0], None]),
                          blocked_by, rng.randrange(4)))
    polls += polls[::7]
    df = spark.createDataFrame([(h, t, c, x, None if b is None else list(b), s) for h, t, c, x, b, s in polls],
                               "host string, poll_ts timestamp, conn_id long, trx_id string, blocked_by array<string>, time_s long")
    found = {(r.host, r.poll_ts.astimezone(timezone.utc), r.trx_id, r.cycle_id, r.size, tuple(r.waits_for), r.wait_s, r.victim)
             for r in waits.deadlock_cycles(df).collect()}
    assert found == plain_cycles(polls) and len(found) > 10


def made_up_spans(seed, traces_n=30):
    """Span trees with repeated rows, orphans, loops, unfinished and backward spans."""
    rng, rows = random.Random(seed), []
    for t in range(traces_n):
        ids = [f"s{i}" for i in range(rng.choice([1, 3, 12, 40]))]
        for i, span in enumerate(ids):
            parent = None if i == 0 else rng.choice([ids[i - 1], rng.choice(ids[:i]), rng.choice(ids[:i]), "gone", rng.choice(ids)])
            start = START + timedelta(milliseconds=rng.randrange(9_000_000))
            end = rng.choice([None, start - timedelta(seconds=1), *[start + timedelta(milliseconds=rng.randrange(5_000_000))] * 8])
            rows.append((f"t{t}", span, parent, rng.choice("ab"), rng.choice("xy"), "server", start, end, "OK", 200))
    return rows + rows[::9]


@pytest.fixture(scope="module")
def spans(spark):
    rows = made_up_spans(4)
    return spark.createDataFrame(rows, SPAN), {(r[0], r[1]): r for r in rows}


def test_stack_paths_follow_each_leaf_to_its_root(spans):
    df, rows = spans
    parents, paths = {(t, r[2]) for (t, _), r in rows.items()}, defaultdict(list)
    for (trace, span), row in rows.items():
        path, seen = [], set()
        while row and row[1] not in seen:
            seen.add(row[1])
            path.append(f"{row[3]}:{row[4]}")
            if row[2] is None:
                break
            row = rows.get((trace, row[2]))
        if (trace, span) not in parents and row and row[2] is None:
            paths[",".join(reversed(path))].append(trace)
    assert {tuple(r) for r in traces.stack_paths(df).collect()} == {(p, len(t), len(set(t))) for p, t in paths.items()}


def test_self_time_is_the_time_without_children(spans):
    df, rows = spans
    good = {k: r for k, r in rows.items() if r[7] is not None and r[7] >= r[6]}
    total, own, most, count = Counter(), Counter(), Counter(), Counter()
    for (trace, span), row in good.items():
        calls = sorted((max(c[6], row[6]), min(c[7], row[7])) for (t, s), c in good.items() if t == trace and s != span and c[2] == span)
        at, free = row[6], timedelta()
        for start, end in [c for c in calls if c[0] < c[1]]:
            free += max(start - at, timedelta())
            at = max(at, end)
        free += max(row[7] - at, timedelta())
        key, us = (row[3], row[4]), free // timedelta(microseconds=1)
        total[key] += (row[7] - row[6]) // timedelta(microseconds=1)
        own[key] += us
        most[key] = max(most[key], us)
        count[key] += 1
    found = {(r.service, r.name): tuple(r)[2:] for r in traces.self_time_profile(df).collect()}
    assert found.keys() == count.keys()
    for key, row in found.items():
        assert row == pytest.approx((count[key], total[key] / 1000, own[key] / 1000, most[key] / 1000, own[key] / sum(own.values())))


def plain_incidents(rows):
    step = timedelta(minutes=5)
    done = [(r[3], r[6], r[8] == "ERROR" or (r[9] or 0) >= 500) for r in set(rows) if r[5] == "server" and r[7]]
    first, last = min(r[1] for r in done), max(r[1] for r in done)
    evaluations = [START + step * k for k in range(3000) if first <= START + step * k <= last]
    found = []
    for service in {r[0] for r in done}:
        mine = [r for r in done if r[0] == service]

        def over(minutes, limit, at):
            hits = [bad for _, ts, bad in mine if at - timedelta(minutes=minutes) < ts <= at]
            return bool(hits) and Fraction(sum(hits), len(hits)) * 100 > Fraction(limit)

        fires = {at: (page, page or over(4320, "1", at) and over(360, "1", at)) for at in evaluations for page in [
            over(60, "14.4", at) and over(5, "14.4", at) or over(360, "6", at) and over(30, "6", at)]}
        runs = []
        for ts in sorted(ts for _, ts, bad in mine if bad):
            if runs and ts - runs[-1][-1] <= step:
                runs[-1].append(ts)
            else:
                runs.append([ts])
        for run, following in zip(runs, [*runs[1:], [last + 9 * step]]):
            detected = next((at for at in evaluations if run[0] <= at < following[0] and fires[at][1]), None)
            calm = detected and next((at for at in evaluations if at >= detected and at > run[-1] and not fires[at][0]), None)
            quiet = calm and next((at for at in evaluations if at >= calm and not fires[at][1]), None)
            found.append((service, run[0], run[-1], len(run), detected, calm, quiet))
    return found


def test_incidents_are_timed_by_the_alerts_after_them(spark):
    rng, rows = random.Random(6), []
    for i in range(900):
        start = START + timedelta(seconds=rng.choice([rng.randrange(90_000), 30_000 + rng.randrange(2_000), 60_000 + 300 * rng.randrange(9)]))
        bad = 28_000 < (start - START).seconds < 33_000 and rng.random() < 0.5 or rng.random() < 0.02
        rows.append(("t", str(i), None, rng.choice("ab"), "n", rng.choice(["server", "server", "client"]), start,
                     start + timedelta(seconds=1), "ERROR" if bad else "OK", rng.choice([None, 200])))
    rows += rows[::11]
    found = [tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in r)
             for r in traces.incident_timeline(spark.createDataFrame(rows, SPAN)).collect()]
    assert sorted(found, key=str) == sorted(plain_incidents(rows), key=str)
    assert traces.incident_timeline(spark.createDataFrame([], SPAN)).count() == 0
