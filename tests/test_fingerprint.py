import pytest
from pyspark.sql import functions as F

from opsframe.functions.fingerprint import class_id, fingerprint

CASES = [
    ("SELECT /*!40001 SQL_NO_CACHE */ * FROM `invoices`", "mysqldump"),
    ("administrator command: Ping", "administrator command: Ping"),
    ("CALL refresh_rollups(113, '2024-03-28')", "call refresh_rollups"),
    ("  call  p_x(1)", "call  p_x"),
    ("use shop", "use ?"),
    ("USE billing", "use ?"),
    ("SELECT * FROM t WHERE a = 'x' AND b = \"y\"", "select * from t where a = ? and b = ?"),
    ("SELECT id FROM products WHERE name = 'O\\'Brien naïve'",
     "select id from products where name = ?"),
    ("SELECT name FROM customers_shard14 WHERE flag = TRUE or x = false",
     "select name from customers_shard? where flag = ? or x = ?"),
    ("UPDATE accounts SET balance = balance - 10.56 WHERE id = 715664",
     "update accounts set balance = balance ? ? where id = ?"),
    ("select a from t where b is NULL", "select a from t where b is ?"),
    ("SELECT id, price FROM products WHERE sku IN ('SKU-1', 'SKU-2', 'SKU-3')",
     "select id, price from products where sku in(?+)"),
    ("INSERT INTO t (a, b) VALUES (1, 'x'),(2, 'y'),(3, 'z')", "insert into t (a, b) values(?+)"),
    ("REPLACE INTO user_prefs_7 (user_id, k, v) VALUES (1943907, 'theme', \"dark\")",
     "replace into user_prefs_? (user_id, k, v) values(?+)"),
    ("SELECT 1 AS id, 'a' AS t FROM dual UNION ALL SELECT 2 AS id, 'b' AS t FROM dual "
     "UNION ALL SELECT 3 AS id, 'c' AS t FROM dual",
     "select ? as id, ? as t from dual /*repeat union all*/"),
    ("SELECT a FROM t UNION SELECT a FROM t", "select a from t /*repeat union*/"),
    ("SELECT id FROM invoices WHERE total > 1.5 ORDER BY id ASC LIMIT 193, 50",
     "select id from invoices where total > ? order by id limit ?"),
    ("SELECT id FROM t ORDER BY a asc, b ASC LIMIT 5 OFFSET 10",
     "select id from t order by a, b limit ?"),
    ("-- nightly report\nSELECT region\n  FROM invoices\n WHERE paid_at >= '2024-03-12'",
     "select region from invoices where paid_at >= ?"),
    ("SELECT id FROM sessions\n   WHERE  token = 'abc' /* web */",
     "select id from sessions where token = ?"),
    ("SELECT /*! STRAIGHT_JOIN */ a FROM t", "select /*! straight_join */ a from t"),
    ("SELECT a # trailing comment\nFROM t", "select a from t"),
    ("call p(f(1),2)", "call p"),
    ("SELECT a -- it's here\nFROM t", "select a from t"),
    ("SELECT a /**/ FROM t /* x */ WHERE b = 1", "select a from t where b = ?"),
    ("SELECT a FROM t WHERE b = '/* no comment */' AND c = '# -- '", "select a from t where b = ? and c = ?"),
    ("CREATE INDEX i ON t (a ASC)", "create index i on t (a asc)"),
    ("INSERT INTO t VALUES (f(g(1))), (2)", "insert into t values (f(g(?)))"),
    ("SELECT a FROM t UNION ALL SELECT a FROM t UNION ALL SELECT a FROM t ORDER BY a ASC, b DESC, c ASC",
     "select a from t /*repeat union all*/ order by a, b desc, c"),
    ("SELECT a FROM t UNION SELECT a FROM t2 UNION SELECT a FROM t2", "select a from t union select a from t? /*repeat union*/"),
    ("INSERT INTO t (a) VALUES (now()), (1) ON DUPLICATE KEY UPDATE a = 2", "insert into t (a) values (now())"),
]


@pytest.mark.parametrize("sql,expected", CASES)
def test_fingerprint_cases(spark, sql, expected):
    got = spark.createDataFrame([(sql,)], "s string").select(
        fingerprint(F.col("s")).alias("f")).first()["f"]
    assert got == expected


def test_null_and_class_id(spark):
    df = spark.createDataFrame([(None,), ("COMMIT",), ("commit",)], "s string")
    rows = df.select(fingerprint(F.col("s")).alias("f")).collect()
    assert [r.f for r in rows] == [None, "commit", "commit"]
    cid = df.select(class_id(fingerprint(F.col("s"))).alias("c")).collect()
    assert cid[1].c == cid[2].c and len(cid[1].c) == 32 and cid[1].c == cid[1].c.upper()
    import hashlib
    assert cid[1].c == hashlib.md5(b"commit").hexdigest().upper()


def test_class_id_is_the_digest_of_the_fingerprint(spark, small):
    import hashlib
    from opsframe.functions.fingerprint import with_fingerprint
    from opsframe.sources.tables import read_table
    classes = with_fingerprint(read_table(spark, small, "query_log")).select("fingerprint", "class_id").distinct().collect()
    assert len(classes) > 10
    assert all(hashlib.md5(r.fingerprint.encode()).hexdigest().upper() == r.class_id for r in classes)
