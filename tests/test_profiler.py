"""Document shapes and the profiler digest against a json-based model."""

import json
import math

import numpy as np
import pytest

from opsframe.jobs import fleet
from opsframe.operators import profiler as pr
from opsframe.sources.tables import read_table


def _names(node):
    out = set()
    if isinstance(node, dict):
        for k, v in node.items():
            if not k.startswith("$"):
                out.add(k)
            out |= _names(v)
    elif isinstance(node, list):
        for v in node:
            out |= _names(v)
    return out


def _shape(op, ns, command):
    try:
        cmd = json.loads(command)
    except ValueError:
        cmd = None
    coll = ns.split(".", 1)[1] if "." in ns else ""
    keys = set()
    if op == "query":
        operation = "FIND"
        if isinstance(cmd, dict):
            keys = _names(cmd.get("filter")) | _names(cmd.get("sort"))
    elif op in ("update", "remove"):
        operation = op.upper()
        if isinstance(cmd, dict):
            keys = _names(cmd.get("q"))
    elif op == "command" and isinstance(cmd, dict) and cmd:
        first = next(iter(cmd))
        operation, coll = first.upper(), cmd[first] if isinstance(cmd[first], str) else None
        keys = _names(cmd.get("pipeline")) if first == "aggregate" else _names(cmd.get("query"))
    else:
        operation = op.upper()
    parts = [operation, coll, ",".join(sorted(keys))]
    return " ".join(p for p in parts if p)


@pytest.fixture(scope="module")
def docs(spark, small):
    return read_table(spark, small, "profiler_docs")


def test_document_shapes(docs):
    got = sorted((r.op, r.ns, r.command, r.fingerprint) for r in pr.document_shape(docs).collect())
    want = sorted((r.op, r.ns, r.command, _shape(r.op, r.ns, r.command)) for r in docs.collect())
    assert got == want


def test_profiler_digest(spark, small, docs):
    rows = {tuple(r) for r in docs.collect() if not r.ns.endswith("system.profile")}
    good = []
    for r in rows:
        r = dict(zip(docs.columns, r))
        try:
            ok = isinstance(json.loads(r["command"]), dict)
        except ValueError:
            ok = False
        if ok:
            good.append(r)
    groups = {}
    for r in good:
        fp = _shape(r["op"], r["ns"], r["command"])
        op = fp.split(" ")[0]
        groups.setdefault((op, r["ns"], fp), []).append(r)
    total = sum(r["millis"] for r in good)
    got = {(r.operation, r.namespace, r.fingerprint): r for r in fleet.profiler_digest_report(spark, small).collect()}
    assert set(got) == set(groups)
    for k, g in groups.items():
        ms = np.sort(np.array([r["millis"] for r in g], dtype=float))
        n = len(ms)
        rank = lambda p: ms[max(0, math.ceil(p / 100 * n) - 1)]
        r = got[k]
        assert r["count"] == n and r.total == ms.sum() and r.min == ms[0] and r.max == ms[-1]
        assert r.median == rank(50) and r.p95 == rank(95) and r.p99 == rank(99)
        assert math.isclose(r.stddev, ms.std(), abs_tol=1e-9)
        assert math.isclose(r.pct, ms.sum() * 100 / total)
        ret = sum(r2["nreturned"] or 0 for r2 in g)
        ex = sum(r2["docs_examined"] for r2 in g if (r2["docs_examined"] or 0) > 0)
        assert r.returned_total == ret and r.docs_examined_total == ex
        assert math.isclose(r.ratio, ex / ret if ret else 0.0)
