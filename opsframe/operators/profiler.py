"""Document-store profiler entries: shapes, digests and index use.

The command of an entry is raw JSON. Filter and sort keys are collected at
any depth by scanning the JSON text of the relevant sub-document for member
names: a tokenizer regex consumes every string literal whole, so a name is a
string followed by ':' and quoted values can never be mistaken for names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsframe.plans.quantiles import interpolated_quantiles, nearest_rank_quantiles

STRING_TOKEN = r'"[^"\\]*(?:\\.[^"\\]*)*"\s*:?'


def member_names(json_text: Column) -> Column:
    """Distinct sorted member names of a JSON document at any depth,
    leaving out names starting with '$'."""
    tokens = F.regexp_extract_all(F.coalesce(json_text, F.lit("")), F.lit(STRING_TOKEN), F.lit(0))
    names = F.transform(F.filter(tokens, lambda t: t.endswith(":")),
                        lambda t: F.regexp_extract(t, r'^"(.*)"\s*:$', 1))
    return F.array_sort(F.array_distinct(F.filter(names, lambda n: ~n.startswith("$"))))


def _sub(command: Column, path: str) -> Column:
    return F.get_json_object(command, path)


def document_shape(df: DataFrame) -> DataFrame:
    """Add ``operation``, ``collection``, ``keys`` and ``fingerprint``."""
    cmd = F.col("command")
    op = F.col("op")
    first_name = F.element_at(F.json_object_keys(cmd), 1)
    ns_coll = F.expr("substr(ns, instr(ns, '.') + 1)")
    cmd_coll = F.expr("get_json_object(command, concat('$.', element_at(json_object_keys(command), 1)))")
    query_keys = F.array_sort(F.array_distinct(F.concat(
        member_names(_sub(cmd, "$.filter")), member_names(_sub(cmd, "$.sort")))))
    command_keys = F.when(first_name == "aggregate", member_names(_sub(cmd, "$.pipeline"))) \
                    .otherwise(member_names(_sub(cmd, "$.query")))
    empty = F.array().cast("array<string>")
    keys = (F.when(op == "query", query_keys)
             .when(op.isin("update", "remove"), member_names(_sub(cmd, "$.q")))
             .when(op == "command", command_keys)
             .otherwise(empty))
    operation = F.upper(F.when(op == "query", F.lit("find"))
                         .when(op == "command", first_name).otherwise(op))
    collection = F.when(op == "command", cmd_coll).otherwise(ns_coll)
    out = (df.withColumn("operation", operation)
             .withColumn("collection", collection)
             .withColumn("keys", F.array_join(keys, ",")))
    parts = F.array(F.col("operation"), F.col("collection"), F.col("keys"))
    return out.withColumn("fingerprint", F.array_join(
        F.filter(parts, lambda p: p.isNotNull() & (p != "")), " "))


def profiler_digest(docs: DataFrame, span_s: float = 604800.0) -> DataFrame:
    """Per operation, namespace and shape: counts, rate, millis statistics
    with nearest-rank percentiles, shares, returned and examined totals.

    Examined counts add only values above zero; ``ratio`` is examined over
    returned (0 when nothing was returned).
    """
    shaped = document_shape(docs).withColumn("namespace", F.col("ns"))
    keys = ["operation", "namespace", "fingerprint"]
    agg = shaped.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"), F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"), F.sum("millis").cast("double").alias("total"),
        F.min("millis").cast("double").alias("min"), F.max("millis").cast("double").alias("max"),
        F.avg("millis").alias("avg"), F.stddev_pop("millis").alias("stddev"),
        F.sum(F.coalesce("nreturned", F.lit(0))).cast("long").alias("returned_total"),
        F.sum(F.when(F.col("docs_examined") > 0, F.col("docs_examined")).otherwise(0))
         .cast("long").alias("docs_examined_total"),
        F.count_if(F.col("plan_summary") == "COLLSCAN").alias("collscan"))
    q = nearest_rank_quantiles(shaped, keys, "millis", {"median": 50, "p95": 95, "p99": 99})
    grand = agg.agg(F.sum("total")).scalar()
    return agg.join(q, keys).select(
        *keys, "count", (F.col("count") / F.lit(span_s)).alias("qps"), "first_seen", "last_seen",
        "total", "min", "max", "avg", "median", "p95", "p99", "stddev",
        (F.col("total") * 100 / grand).alias("pct"), "returned_total", "docs_examined_total",
        F.when(F.col("returned_total") == 0, F.lit(0.0))
         .otherwise(F.col("docs_examined_total") / F.col("returned_total")).alias("ratio"),
        "collscan")


def millis_percentiles(docs: DataFrame) -> DataFrame:
    """Interpolated p50, p90 and p99 of millis per namespace."""
    d = docs.distinct()
    n = d.groupBy("ns").agg(F.count(F.lit(1)).alias("n"))
    q = interpolated_quantiles(d, ["ns"], "millis", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return n.join(q, "ns")


def normalized_entries(docs: DataFrame) -> DataFrame:
    """JSON attributes as typed columns, with safe casts and a NULL-aware
    greatest of the examined counts."""
    cmd = F.from_json("command", "limit bigint, batchSize bigint")
    return docs.select(
        "ts", "ns", "op", cmd["limit"].alias("limit_n"), cmd["batchSize"].alias("batch_size"),
        F.greatest("docs_examined", "keys_examined").alias("examined"),
        F.when(F.col("docs_examined") != 0,
               F.col("nreturned").cast("double") / F.col("docs_examined")).alias("returned_share"))


IXSCAN = r"^IXSCAN \{ (.*) \}$"


def unused_indexes(catalog: DataFrame, docs: DataFrame) -> DataFrame:
    """Document-store indexes no profiled plan used, on queried collections;
    the ``_id_`` index is never reported."""
    idx = (catalog.where((F.col("engine") == "docstore") & (F.col("index_kind") != "FOREIGN")
                         & (F.col("index_name") != "_id_"))
                  .select("host", F.concat_ws(".", "schema_name", "table_name").alias("namespace"),
                          "index_name", "key_columns"))
    queried = docs.select(F.col("ns").alias("namespace")).distinct()
    used = (docs.where(F.col("plan_summary").rlike(IXSCAN))
                .select(F.col("ns").alias("namespace"),
                        F.transform(F.split(F.regexp_extract("plan_summary", IXSCAN, 1), r",\s*"),
                                    lambda kv: F.trim(F.substring_index(kv, ":", 1)))
                         .alias("key_columns"))
                .distinct())
    return (idx.join(queried, "namespace", "left_semi")
               .join(used, ["namespace", "key_columns"], "left_anti")
               .select("host", "namespace", "index_name", "key_columns"))
