"""Log readers and cluster-log operators against plain-Python models."""

import datetime as dt
import re
from collections import defaultdict

import pytest
from opsframe.sources import querylogs as ql
from opsframe.sources.tables import read_table


@pytest.fixture(scope="module")
def lines(spark, small):
    return read_table(spark, small, "log_lines")


@pytest.fixture(scope="module")
def lines_by_file(lines):
    files = defaultdict(dict)
    for r in lines.collect():
        files[(r.source, r.file_name)][r.line_no] = (r.host, r.line)
    return files


def _iso(s):
    return dt.datetime.fromisoformat(s.replace("Z", "+00:00")).replace(tzinfo=None)


def _naive(t):
    return t.replace(tzinfo=None) if t is not None and t.tzinfo else t


def test_slow_log_matches_line_model(spark, lines, lines_by_file):
    banner = re.compile(ql.BANNER)
    want = {}
    for (src, f), rows in lines_by_file.items():
        if src != "slow":
            continue
        db, rec, prev_time = None, None, False
        recs = []
        for n in sorted(rows):
            host, line = rows[n]
            starts = line.startswith("# Time:") or (line.startswith("# User@Host:") and not prev_time)
            prev_time = line.startswith("# Time:")
            if starts:
                rec = {"line_no": n, "host": host, "ts": None, "body": [], "db": db}
                recs.append(rec)
            if rec is None or banner.search(line):
                continue
            m = re.match(r"^use ([^;\s]+);?\s*$", line)
            if m:
                db = m.group(1)
                rec["db"] = db
                continue
            if line.startswith("# Time:"):
                rec["ts"] = _iso(line.split()[2])
            elif line.startswith("# Query_time:"):
                rec["qt"] = float(re.search(r"Query_time: (\S+)", line).group(1))
                rec["re"] = int(re.search(r"Rows_examined: (\S+)", line).group(1))
            elif line.startswith("# User@Host:"):
                rec["user"] = line[len("# User@Host: "):line.index("[")].strip()
            elif line.startswith("# administrator command:"):
                rec["body"].append("administrator command: " + line[25:].rstrip().rstrip(";"))
            elif line.startswith("# ") or re.match(r"^SET timestamp=\d+;?\s*$", line):
                continue
            else:
                rec["body"].append(line)
        for r in recs:
            text = "\n".join(r["body"])
            want[(f, r["line_no"])] = (r["ts"], r.get("user"), r["db"], r.get("qt"), r.get("re"),
                                       re.sub(r";\s*$", "", text) if r["body"] else None)
    events, rejects = ql.read_slow_log(lines)
    got = {(e.file_name, e.line_no): (_naive(e.ts), e.user_name, e.db, e.query_time, e.rows_examined,
                                      e.sql_text) for e in events.collect()}
    assert rejects.count() == 0
    assert got == want


def test_general_log_schema_carry(spark, lines, lines_by_file):
    header = re.compile(ql.GENERAL_HEADER)
    want = {}
    for (src, f), rows in lines_by_file.items():
        if src != "general":
            continue
        entries, cur = [], None
        for n in sorted(rows):
            line = rows[n][1]
            m = header.match(line)
            if m:
                cur = {"n": n, "thread": int(m.group(2)), "cmd": m.group(3).strip(), "arg": m.group(4)}
                entries.append(cur)
            elif cur is not None and not re.search(ql.BANNER, line):
                cur["arg"] += "\n" + line
        dbs = {}
        for e in entries:
            if e["cmd"] == "Query":
                want[(f, e["n"])] = (e["thread"], dbs.get(e["thread"]), e["arg"])
            elif e["cmd"] == "Connect":
                m = re.search(r"\son\s+(\S+)", e["arg"])
                if m:
                    dbs[e["thread"]] = m.group(1)
            elif e["cmd"] == "Init DB":
                dbs[e["thread"]] = e["arg"].strip()
    got = {(r.file_name, r.line_no): (r.thread_id, r.db, r.sql_text)
           for r in ql.read_general_log(lines).collect()}
    assert got == want


def test_comment_lines_of_a_slow_statement_are_kept(spark):
    # A made-up record whose statement holds comment lines, and one with a bad header.
    text = ["# Time: 2024-03-04T00:00:01.000000Z", "# User@Host: app[app] @ web [10.0.0.1]  Id: 7",
            "# Query_time: 0.5  Lock_time: 0.1 Rows_sent: 1  Rows_examined: 2", "SET timestamp=1709510401;",
            "# first", "SELECT 1", "# second", "FROM t;",
            "# Time: 2024-03-04T00:00:02.000000Z", "# User@Host: app[app] @ web [10.0.0.1]  Id: 7",
            "# Query_time: soon  Lock_time: 0.1 Rows_sent: 1  Rows_examined: 2", "SELECT 2;"]
    lines = spark.createDataFrame([("h", "slow", "f", i + 1, t) for i, t in enumerate(text)],
                                  "host string, source string, file_name string, line_no long, line string")
    events, rejects = ql.read_slow_log(lines)
    assert [(r.line_no, r.sql_text) for r in events.collect()] == [(1, "# first\nSELECT 1\n# second\nFROM t")]
    assert [(r.file_name, r.line_no) for r in rejects.collect()] == [("f", 9)]
