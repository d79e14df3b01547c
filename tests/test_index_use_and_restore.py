"""Index reports and restored accounts against plain recomputation."""

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from opsframe.operators import changes as ch
from opsframe.operators.indexuse import index_usage, missing_indexes, wanted_keys


@pytest.mark.parametrize("command, keys", [
    ('{"find": "c", "filter": {"b": 1, "a": {"$in": [1]}, "r": {"$gt": 2}}, "sort": {"z": 1, "a": -1}}', ["a,b,r,z"]),
    ('{"q": {"x": {"y": 1}, "$and": [{"k": {"$eq": 1}}, {"$or": [{"m": 1}, {"n": {"$lt": 1}}]}]}}', ["k,m,x", "k,x,n"]),
    ('{"query": {"$or": [{"a": 1}, {"$or": [{"b": 1}, {"a": {"$in": []}}]}], "$nor": [{"z": 1}]}}', ["a", "b"]),
    ('{"pipeline": [{"$sort": {"s": 1}}, {"$match": {"d": 1, "e": {"$gte": 1, "$in": []}}}, {"$match": {"f": 1}}]}', ["d,e"]),
    ('{"filter": {"$and": [{"$or": [{"a": 1}, {"b": 1}]}, {"$or": [{"c": 1}, {"a": {"$gt": 1}}]}]}}', ["a", "a,c", "b,a", "b,c"]),
    ('{"filter": {}}', []), ('{"filter": {}, "sort": {"t": 1}}', ["t"]), ('{"filter": ', None), ("[1]", None), (None, None),
])
def test_wanted_keys(command, keys):
    assert wanted_keys(command) == keys


def test_missing_indexes_sum_the_scans(spark):
    rows = [("db.c", 5, 10, "COLLSCAN", '{"filter": {"a": 1}}'), ("db.c", 5, 10, "COLLSCAN", '{"filter": {"a": 1}}'),
            ("db.c", 7, None, "COLLSCAN", '{"filter": {"a": 2}}'), ("db.c", 9, 1, "IDHACK", '{"filter": {"a": 1}}'),
            ("db.system.profile", 9, 1, "COLLSCAN", '{"filter": {"a": 1}}'), ("db.$cmd", 9, 1, "COLLSCAN", '{"filter": {"a": 1}}'),
            ("db.d", 1, 1, "COLLSCAN", '{"filter": {"$or": [{"a": 1}, {"b": 1}]}}'), ("db.d", 1, 1, "COLLSCAN", "{broken")]
    docs = spark.createDataFrame(rows, "ns string, millis int, docs_examined long, plan_summary string, command string")
    catalog = spark.createDataFrame(
        [("h", "db", "c", "i2", "INDEX", ["a", "b"], "docstore"), ("h", "db", "c", "i1", "INDEX", ["ab"], "docstore"),
         ("h", "db", "d", "i0", "INDEX", ["a"], "innodb"), ("h", "db", "d", "i3", "INDEX", ["x", "a"], "docstore")],
        "host string, schema_name string, table_name string, index_name string, index_kind string, key_columns array<string>, engine string")
    assert {tuple(r) for r in missing_indexes(docs, catalog).collect()} == {
        ("db.c", "a", 2, 12, 10, "i2"), ("db.d", "a", 1, 1, 1, None), ("db.d", "b", 1, 1, 1, None)}


def test_index_usage_counts_each_access(spark):
    rng = random.Random(3)
    names = ["i1", "i2", "i3", "gone"]

    def some():
        return ",".join(rng.sample(names, rng.randrange(4))) or None

    plans = [(p, s, "h", rng.choice(["s", None]), rng.choice("tu"), f"q{p % 5}", some(), some()) for p in range(60) for s in (1, 2)]
    catalog = [("h", "s", t, i, kind) for t in "tuv" for i, kind in (("i1", "PRIMARY"), ("i2", "INDEX"), ("i3", "INDEX"), ("f", "FOREIGN"))]
    want = set()
    for host, schema, table, index, kind in catalog:
        mine = [(p[5], set((p[6] or "").split(",")) - {""}, set((p[7] or "").split(",")) - {""}) for p in plans if p[2:5] == (host, schema, table)]
        if kind != "FOREIGN" and mine:
            uses = [(q, possible - used) for q, possible, used in mine if index in used]
            want.add((host, schema, table, index, len(uses), len({q for q, _ in uses}), tuple(sorted(set().union(*[o for _, o in uses]))),
                      sum(index in possible - used for _, possible, used in mine)))
    found = index_usage(
        spark.createDataFrame(catalog, "host string, schema_name string, table_name string, index_name string, index_kind string"),
        spark.createDataFrame(plans + plans[::6], "plan_id long, step int, host string, schema_name string, table_name string, "
                              "query_id string, possible_keys string, used_key string"))
    assert {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in found.collect()} == want


def test_removed_rows_are_as_they_stood_before_the_delete(spark):
    rng, start = random.Random(9), datetime(2024, 3, 4, tzinfo=timezone.utc)
    base = {i: (i, f"m{i}", "open", Decimal("1.00"), start, f"note {i}") for i in range(0, 60, 2)}
    rows, table, removed = [], dict(base), {}
    for offset in range(260):
        key, op = rng.randrange(60), rng.choice(["insert", "update", "delete", "delete"])
        ts = start + timedelta(hours=offset)
        if op == "delete":
            rows.append((0, offset, key, op, ts, None, 1))
            if key in table:
                removed[key] = (*table.pop(key), ts)
        else:
            balance = rng.choice(["12.50", "7.00", "bad"])
            rows.append((0, offset, key, op, ts, f'{{"account_id": {key}, "balance": "{balance}", "status": "s{offset}", '
                         f'"email": "e{offset}", "updated_at": "2024-03-05T00:00:00Z"}}', 1))
            if balance != "bad":
                old = table.get(key)
                table[key] = (key, f"e{offset}", f"s{offset}", Decimal(balance), start + timedelta(days=1), old and old[5])
    accounts = spark.createDataFrame(list(base.values()), "account_id long, email string, status string, balance decimal(14,2), "
                                     "updated_at timestamp, notes string")
    changes = spark.createDataFrame(rows + rows[::8], "partition_id int, msg_offset long, account_id long, op string, ts timestamp, "
                                    "payload string, attempt int")
    found = {r.account_id: tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in r)
             for r in ch.removed_rows(accounts, changes).collect()}
    assert found == {key: row for key, row in removed.items() if key not in table}
