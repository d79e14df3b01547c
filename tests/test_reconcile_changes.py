"""Reconciliation laws and change-log folds."""

import json

import pytest
from pyspark.sql import functions as F

from opsframe.operators import changes as ch
from opsframe.operators import reconcile as rc
from opsframe.operators import relational as rel
from opsframe.sources.tables import read_table
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def primary(spark, small):
    return read_table(spark, small, "accounts_primary")


@pytest.fixture(scope="module")
def replica(spark, small):
    return read_table(spark, small, "accounts_replica")


def test_diff_then_apply_gives_source(spark, primary, replica):
    changes = rc.change_set(primary, replica, "account_id")
    synced = rc.apply_change_set(replica, changes, "account_id")
    assert rc.table_diff(primary, synced, "account_id").count() == 0
    assert rows_of(synced) == rows_of(primary)


def test_diff_actions(spark, primary, replica):
    diff = {r.account_id: (r.action, r.changed) for r in rc.table_diff(primary, replica, "account_id").collect()}
    p = {r.account_id: r for r in primary.collect()}
    q = {r.account_id: r for r in replica.collect()}
    for k, (action, changed) in diff.items():
        if action == "INSERT":
            assert k in p and k not in q
        elif action == "DELETE":
            assert k in q and k not in p
        else:
            want = sorted(c for c in primary.columns if c != "account_id" and p[k][c] != q[k][c])
            assert changed == want
    same = [k for k in p if k in q and all(p[k][c] == q[k][c] for c in primary.columns)]
    assert not set(same) & set(diff)


def test_checksums_ignore_order_and_partitioning(spark, primary, replica):
    chunks = rc.plan_chunks(primary, "account_id", size=100)
    a = rows_of(rc.chunk_checksums(primary, "account_id", chunks))
    b = rows_of(rc.chunk_checksums(primary.repartition(7).orderBy(F.rand(3)), "account_id", chunks))
    assert a == b
    rep = {r.chunk: r for r in rc.checksum_report(primary, replica, "account_id", chunks).collect()}
    diff_keys = {r.account_id for r in rc.table_diff(primary, replica, "account_id").collect()}
    for r in rep.values():
        lo = r.lower if r.lower is not None else -10**18
        hi = r.upper if r.upper is not None else 10**18
        assert r.differs == any(lo <= k <= hi for k in diff_keys)


def test_identical_pairs_do_not_cancel(spark):
    rows = [(1, "a"), (1, "a"), (2, "b")]
    a = spark.createDataFrame(rows, "k long, v string")
    b = spark.createDataFrame([(2, "b")], "k long, v string")
    chunks = spark.createDataFrame([(1, 1, 2, 3)], "chunk int, lower bigint, upper bigint, rows bigint")
    ha = rc.chunk_checksums(a, "k", chunks).first()["hash"]
    hb = rc.chunk_checksums(b, "k", chunks).first()["hash"]
    assert ha != hb


def test_plan_chunks_cover_keys(spark, primary):
    ch_ = rc.plan_chunks(primary, "account_id", size=50).orderBy("chunk").collect()
    keys = sorted(r.account_id for r in primary.select("account_id").collect())
    assert ch_[0].lower == keys[0] and ch_[-1].upper == keys[-1]
    assert sum(c.rows for c in ch_) == len(keys)
    for a, b in zip(ch_, ch_[1:]):
        assert a.upper < b.lower and a.rows == 50
    for c in ch_:
        assert c.rows == sum(1 for k in keys if c.lower <= k <= c.upper)


def test_multiset_diff_law(spark, primary, replica):
    d = rc.multiset_diff(primary, replica).collect()
    from collections import Counter
    cols = primary.columns
    counts = Counter(tuple(r[c] for c in cols) for r in replica.collect())
    for r in d:
        counts[tuple(r[c] for c in cols)] += r.delta
    want = Counter(tuple(r[c] for c in cols) for r in primary.collect())
    assert +counts == want


def test_split_by_predicate_keeps_every_row(spark, primary):
    pred = (F.col("status") == "closed") & (F.col("updated_at") < F.lit("2024-03-01").cast("timestamp"))
    tagged = rc.split_by_predicate(primary, pred)
    assert tagged.count() == primary.count()
    assert tagged.where("dest = 'archive'").count() == primary.where(pred).count()


def test_not_in_null_semantics(spark):
    left = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id long, e string")
    right = spark.createDataFrame([("a",)], "e string")
    assert sorted(r.id for r in rel.not_in(left, right, "e").collect()) == [3]
    with_null = spark.createDataFrame([("a",), (None,)], "e string")
    assert rel.not_in(left, with_null, "e").count() == 0
    empty = spark.createDataFrame([], "e string")
    assert rel.not_in(left, empty, "e").count() == 3


def _py_fold(changes_rows, base_rows):
    """Plain-Python model of merging valid changes into a base table."""
    table = {r["account_id"]: dict(r) for r in base_rows}
    seen = set()
    valid = []
    for r in changes_rows:
        ident = (r["partition_id"], r["msg_offset"])
        if ident in seen:
            continue
        seen.add(ident)
        if r["op"] == "delete":
            valid.append(r)
            continue
        if r["op"] not in ("insert", "update") or r["payload"] is None:
            continue
        try:
            p = json.loads(r["payload"])
        except ValueError:
            continue
        if not isinstance(p, dict) or p.get("account_id") != r["account_id"]:
            continue
        import re
        if not isinstance(p.get("balance"), str) or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", p["balance"]):
            continue
        valid.append(dict(r, _p=p))
    valid.sort(key=lambda r: (r["msg_offset"], r["partition_id"]))
    for r in valid:
        k = r["account_id"]
        if r["op"] == "delete":
            table.pop(k, None)
            continue
        p = r["_p"]
        row = table.get(k) or {"account_id": k, "display_name": None, "created_at": None,
                               "notes": None, "region": None}
        row.update(email=p.get("email"), status=p.get("status"), balance=p["balance"],
                   updated_at=p.get("updated_at"))
        table[k] = row
    return table


def test_apply_states_matches_sequential_model(spark, small, primary):
    changes = read_table(spark, small, "account_changes")
    got = {r.account_id: r for r in ch.apply_states(
        primary, ch.key_states(ch.valid_changes(changes))).collect()}
    want = _py_fold([r.asDict() for r in changes.collect()], [r.asDict() for r in primary.collect()])
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g.email == w["email"] and g.status == w["status"]
        assert str(g.balance) == str(w["balance"]) or float(g.balance) == float(w["balance"])
        assert g.display_name == w["display_name"]


def test_merge_states_independent_of_batches(spark, small, primary):
    changes = read_table(spark, small, "account_changes")
    whole = ch.key_states(ch.valid_changes(changes))
    parts = changes.randomSplit([0.3, 0.3, 0.4], seed=5)
    merged = ch.key_states(ch.valid_changes(parts[0]))
    for p in parts[1:]:
        merged = ch.merge_states(merged, ch.key_states(ch.valid_changes(p)))
    assert rows_of(ch.apply_states(primary, whole)) == rows_of(ch.apply_states(primary, merged))


def test_routing_patterns(spark):
    df = spark.createDataFrame([  # made-up change messages for the test
        (0, 1, 7, "delete", None), (0, 2, 7, "update", '{"status": "closed"}'),
        (0, 3, 7, "insert", '{"status": "active"}'), (0, 4, 7, "update", "{bad")],
        "partition_id int, msg_offset bigint, account_id bigint, op string, payload string")
    got = sorted((r.msg_offset, r.queue, r.routing_key) for r in ch.route(df).collect())
    assert got == [(1, "audit", "account.delete.none"), (1, "erasure", "account.delete.none"),
                   (2, "audit", "account.update.closed"), (2, "closing", "account.update.closed"),
                   (3, "audit", "account.insert.active"), (4, "audit", "account.update.none")]


def test_ring_moves_brute_force(spark, primary):
    import bisect
    import hashlib
    from opsframe.operators.sharding import ring_moves

    def owner(nodes, h):
        ring = sorted((hashlib.md5(f"{n}#{i}".encode()).hexdigest(), n) for n in nodes for i in range(100))
        pos = [p for p, _ in ring]
        i = bisect.bisect_right(pos, h)
        return ring[i % len(ring)][1]

    before, after = ("node-a", "node-b", "node-c"), ("node-a", "node-b", "node-c", "node-d")
    want = {}
    for r in primary.select("account_id").collect():
        h = hashlib.md5(str(r.account_id).encode()).hexdigest()
        a, b = owner(before, h), owner(after, h)
        if a != b:
            want[r.account_id] = (a, b)
    got = {r.account_id: (r.before, r.after)
           for r in ring_moves(primary.select("account_id"), "account_id", before, after).collect()}
    assert got == want
    assert all(b == "node-d" for _, b in got.values())


def test_shard_shares(spark, primary):
    from opsframe.operators.sharding import assign_shards, shard_skew
    rows = shard_skew(assign_shards(primary.select("account_id"), "account_id")).collect()
    for scheme in ("range", "hash"):
        sub = [r for r in rows if r.scheme == scheme]
        assert len(sub) == 8 and abs(sum(r.share for r in sub) - 1) < 1e-9
    assert all(abs(r.share - 0.125) <= 0.02 for r in rows if r.scheme == "hash")


def test_checksums_tell_values_apart_that_join_alike(spark):
    chunks = spark.createDataFrame([(1, 1, 9, 4)], "chunk int, lower bigint, upper bigint, rows bigint")
    one = [(1, "a#b", "c"), (2, "", None), (3, "1:a", ""), (4, "n", None)]
    for changed in [(1, "a", "b#c"), (2, None, ""), (3, "1", ":a"), (4, None, "n")]:
        other = [changed if r[0] == changed[0] else r for r in one]
        a, b = (spark.createDataFrame(rows, "k long, v string, w string") for rows in (one, other))
        report = {r.chunk: r.differs for r in rc.checksum_report(a, b, "k", chunks).collect()}
        assert report == {"1": True, "below": False, "above": False}
        assert not rc.checksum_report(a, a.repartition(3), "k", chunks).where("differs").count()


def test_changes_that_do_not_fit_the_table_are_invalid(spark):
    def payload(balance, updated_at):
        return json.dumps({"account_id": 1, "balance": balance, "status": "active", "email": "a@b",
                           "updated_at": updated_at})
    good = payload("1.50", "2024-03-01T00:00:00Z")
    rows = [(0, 1, good), (0, 2, payload("1.50", "soon")), (0, 3, payload("1" * 15, "2024-03-01T00:00:00Z"))]
    changes = spark.createDataFrame(rows, "partition_id int, msg_offset long, payload string").select(
        "*", F.lit(1).cast("long").alias("account_id"), F.lit("update").alias("op"),
        F.lit("2024-03-02").cast("timestamp").alias("ts"), F.lit(1).alias("attempt"))
    assert [r.msg_offset for r in ch.valid_changes(changes).collect()] == [1]
    reasons = {r.msg_offset: r.reason for r in ch.validated(changes).collect()}
    assert reasons == {1: None, 2: "malformed", 3: "malformed"}
