"""Every lint rule has a statement that fires it and a quiet statement."""

import pytest

from opsframe.operators import lint

# Made-up statements for the test, one firing example per rule.
FIRES = {
    "multi_valued_attribute": "CREATE TABLE t (tag_ids varchar(255))",
    "self_reference": "CREATE TABLE n (id int, parent_id int REFERENCES n(id))",
    "no_primary_key": "CREATE TABLE t (a int, b int)",
    "generic_id_key": "CREATE TABLE t (id int, a int, PRIMARY KEY (id))",
    "no_foreign_key": "CREATE TABLE t (a int PRIMARY KEY)",
    "attribute_value_table": "CREATE TABLE t (attr_name varchar(10), value_text text)",
    "numbered_names": "CREATE TABLE t (phone1 varchar(10), phone2 varchar(10))",
    "imprecise_type": "CREATE TABLE t (price float)",
    "values_in_definition": "CREATE TABLE t (s enum('a','b'))",
    "file_paths": "CREATE TABLE t (image_path varchar(200))",
    "too_many_indexes": "CREATE TABLE t (a int, KEY a (a), KEY b (b), KEY c (c), KEY d (d))",
    "index_column_order": "CREATE INDEX i ON t (a, b)",
    "select_star": "SELECT * FROM t",
    "join_without_equality": "SELECT a FROM t1, t2 WHERE t1.x > 1",
    "null_comparison": "SELECT a FROM t WHERE b = NULL",
    "not_null_usage": "SELECT a FROM t WHERE b IS NOT NULL",
    "string_concatenation": "SELECT a || b FROM t",
    "group_by": "SELECT a, count(*) FROM t GROUP BY a",
    "random_order": "SELECT a FROM t ORDER BY RAND()",
    "leading_wildcard": "SELECT a FROM t WHERE b LIKE '%x'",
    "long_statement": "SELECT a FROM t WHERE b IN (" + ", ".join(str(i) for i in range(200)) + ")",
    "many_joins": "SELECT a FROM t " + " ".join(f"JOIN u{i} ON u{i}.id = t.id" for i in range(6)),
    "many_distincts": "SELECT " + ", ".join(f"count(DISTINCT c{i})" for i in range(6)) + " FROM t",
    "implicit_insert_columns": "INSERT INTO t VALUES (1, 2)",
    "having_clause": "SELECT a FROM t GROUP BY a HAVING count(*) > 1",
    "nested_selects": "SELECT a FROM t WHERE b IN (SELECT b FROM u WHERE c IN (SELECT c FROM v))",
    "or_condition": "SELECT a FROM t WHERE b = 1 OR c = 2",
    "union_usage": "SELECT a FROM t UNION SELECT a FROM u",
    "distinct_with_join": "SELECT DISTINCT t.a FROM t JOIN u ON u.id = t.id",
    "readable_password": "ALTER USER 'app'@'%' IDENTIFIED BY 'not-a-real-secret'",
}
QUIET = "UPDATE accounts SET balance = 5 WHERE id = 7"


def test_rule_table_is_complete():
    assert {r[0] for r in lint.LINT_RULES} == set(FIRES) == set(lint.RULE_NEEDS)
    assert len(lint.LINT_RULES) == 30


@pytest.fixture(scope="module")
def findings(spark):
    rows = [(i, s) for i, s in enumerate([QUIET, *FIRES.values()])]
    df = spark.createDataFrame(rows, "event_id long, sql_text string")
    got = {}
    for r in lint.lint_findings(df).collect():
        got.setdefault(r.event_id, set()).add(r.rule)
    return got


@pytest.mark.parametrize("i,rule", list(enumerate(FIRES, start=1)))
def test_rule_fires(findings, i, rule):
    assert rule in findings.get(i, set())


def test_quiet_statement(findings):
    assert findings.get(0, set()) == set()
