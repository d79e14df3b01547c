"""Text readers on files that Spark splits between tasks."""

import os

import pytest

from opsframe.sources import textformats as tf


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(text)


def test_statements_of_a_split_file_keep_their_order(spark, scratch, small_splits):
    # Statements made up for the test: over several lines, with every kind of end.
    ends = [";\n", "; \n", ";\r\n", ";\n;\n"]
    want = [f"SELECT {i},\n';' AS a{'b' * (i % 37)}" for i in range(500)]
    write(scratch, "a.sql", "".join(s + ends[i % 4] for i, s in enumerate(want)) + "COMMIT;")
    write(scratch, "b.sql", "BEGIN;\nROLLBACK")
    found = tf.read_statements(spark, scratch)
    assert tf._read_records(spark, scratch, ";\n").rdd.getNumPartitions() > 5
    got = sorted((r.file_name[-5:], r.statement_no, r.sql_text) for r in found.collect())
    assert got == [("a.sql", i, s) for i, s in enumerate([*want, "COMMIT"], start=1)] + [
        ("b.sql", 1, "BEGIN"), ("b.sql", 2, "ROLLBACK")]


def test_lines_of_a_split_file_are_numbered(spark, scratch, small_splits):
    want = ["" if i % 5 == 0 else f"line {i}" + "x" * (i % 41) for i in range(1000)]
    write(scratch, "a.log", "\n".join(want) + "\n")
    lines = tf.read_lines(spark, scratch)
    assert [r.line for r in lines.orderBy("line_no").collect()] == want
    assert sorted(r.line_no for r in lines.collect()) == list(range(1, 1001))


def test_blank_lines_are_no_statements(spark, scratch):
    path = f"{scratch}/dump.sql"
    with open(path, "w") as out:
        out.write("SELECT 1;\n\nSELECT 2;\n \n;\n\tSELECT\n 3;\n\n")
    found = tf.read_statements(spark, path).orderBy("statement_no").collect()
    assert [(r.statement_no, r.sql_text) for r in found] == [(1, "SELECT 1"), (2, "SELECT 2"), (3, "SELECT\n 3")]


def test_lines_of_split_files_are_numbered_in_place(spark, scratch, small_splits):
    want = {f"{name}.txt": [f"{name} {i}{'x' * (i % 50)}" if i % 7 else "" for i in range(n)] for name, n in (("a", 700), ("b", 1), ("c", 90))}
    for name, lines in want.items():
        write(scratch, name, "\n".join(lines) + "\n")
    found = tf.read_lines(spark, scratch)
    got = sorted((r.file_name[-5:], r.line_no, r.line) for r in found.collect())
    assert got == [(name, i, line) for name, lines in want.items() for i, line in enumerate(lines, 1)]
    # Windows number the few parts of the files, never their lines.
    assert "row_number" not in found._jdf.queryExecution().optimizedPlan().toString()
