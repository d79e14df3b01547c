"""Which indexes queries use, and which ones they lack."""

from __future__ import annotations

import json
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def _names(keys: str) -> Column:
    return F.array_distinct(F.coalesce(F.split(keys, ","), F.array().cast("array<string>")))


def index_usage(catalog: DataFrame, plans: DataFrame) -> DataFrame:
    """Per index of a table that captured plans access, foreign keys left out:
    ``uses``, statement ``classes``, the ``alternatives`` those accesses had, and
    how often the index was possible but ``passed_over``."""
    table = ["host", "schema_name", "table_name"]
    index = [*table, "index_name"]
    accesses = plans.dropDuplicates(["plan_id", "step"]).select(
        *table, "query_id", _names("used_key").alias("used"), _names("possible_keys").alias("possible"))
    accesses = accesses.withColumn("left", F.array_except("possible", "used"))
    by_index = accesses.select(*table, F.explode("used").alias("index_name"), "query_id", "left")
    # Classes and alternatives are few per index, so they are made distinct before they are counted.
    uses = by_index.groupBy(*index, "query_id").agg(F.count(F.lit(1)).alias("n")).groupBy(*index).agg(
        F.sum("n").alias("uses"), F.count(F.lit(1)).alias("classes"))
    others = by_index.select(*index, F.explode("left").alias("other")).groupBy(*index).agg(
        F.array_sort(F.collect_set("other")).alias("alternatives"))
    passed = accesses.select(*table, F.explode("left").alias("index_name")).groupBy(*index).agg(
        F.count(F.lit(1)).alias("passed_over"))
    known = catalog.where("index_kind <> 'FOREIGN'").select(*index).distinct()
    found = known.join(accesses.select(*table).distinct(), table, "left_semi")
    for part in (uses, others, passed):
        found = found.join(part, index, "left")
    return found.select(
        *index, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("uses", "classes")],
        F.coalesce("alternatives", F.array().cast("array<string>")).alias("alternatives"),
        F.coalesce("passed_over", F.lit(0)).cast("long").alias("passed_over"))


Fields = tuple[frozenset, frozenset]


def filter_arms(condition: dict) -> set[Fields]:
    """``(equality fields, range fields)`` of each way in which a filter can hold.

    Members of ``$and`` belong to the filter itself. Each arm of ``$or`` is a way of
    its own, with the members beside the ``$or``. Other operators are ignored.
    """
    equal, ranges, choices = set(), set(), []
    for name, value in condition.items():
        if name == "$and" and isinstance(value, list):
            choices += [filter_arms(part) for part in value if isinstance(part, dict)]
        elif name == "$or" and isinstance(value, list):
            arms = [filter_arms(part) for part in value if isinstance(part, dict)]
            choices += [set().union(*arms)] if arms else []
        elif not name.startswith("$"):
            operators = {k for k in value if k.startswith("$")} if isinstance(value, dict) else set()
            (equal if not operators or set(value) <= {"$eq", "$in"} else ranges).add(name)
    own = (frozenset(equal), frozenset(ranges))
    return {(own[0].union(*[c[0] for c in ways]), own[1].union(*[c[1] for c in ways])) for ways in product(*choices)}


def wanted_keys(command: str | None) -> list[str] | None:
    """Key lists of the indexes that would serve a command: equality fields, range
    fields, then the sort order. None if the command cannot be read."""
    try:
        read = json.loads(command or "")
    except ValueError:
        return None
    if not isinstance(read, dict):
        return None
    stages = read.get("pipeline")
    matches = [s["$match"] for s in stages if isinstance(s, dict) and "$match" in s] if isinstance(stages, list) else []
    condition = next((c for c in [read.get("filter"), read.get("query"), read.get("q"), *matches[:1]] if isinstance(c, dict)), {})
    sort = list(read["sort"]) if isinstance(read.get("sort"), dict) else []
    keys = {",".join(dict.fromkeys([*sorted(equal), *sorted(ranges), *sort])) for equal, ranges in filter_arms(condition)}
    return sorted(keys - {""})


def missing_indexes(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Indexes that whole-collection scans ask for, with the scans' number and cost,
    and an existing index that already begins with the same keys."""
    read_keys = pandas_udf(lambda commands: commands.map(wanted_keys), "array<string>")
    collection = F.expr("substr(ns, instr(ns, '.') + 1)")
    scans = docs.where((F.col("plan_summary") == "COLLSCAN") & ~collection.contains("system.") & ~collection.contains("$"))
    wanted = scans.distinct().select("ns", "millis", "docs_examined", F.explode(read_keys("command")).alias("key_columns"))
    asked = wanted.groupBy("ns", "key_columns").agg(
        F.count(F.lit(1)).alias("scans"), F.coalesce(F.sum("millis"), F.lit(0)).cast("long").alias("total_millis"),
        F.coalesce(F.sum("docs_examined"), F.lit(0)).cast("long").alias("docs_examined"))
    # Every leading part of an index's keys is covered by it.
    lengths = F.sequence(F.lit(1), F.size("key_columns"))
    covered = (catalog.where("engine = 'docstore' AND index_kind <> 'FOREIGN' AND size(key_columns) > 0")
               .select(F.concat_ws(".", "schema_name", "table_name").alias("ns"), "index_name",
                       F.explode(F.transform(lengths, lambda n: F.array_join(F.slice("key_columns", 1, n), ","))).alias("key_columns"))
               .groupBy("ns", "key_columns").agg(F.min("index_name").alias("covered_by")))
    return asked.join(covered, ["ns", "key_columns"], "left")
