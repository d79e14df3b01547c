"""Chat turns with tool calls as ordered lines of canonical JSON.

Input rows are ``(conv_id, turn, role, text, call_id, name, arguments, after)``.
A row with the role ``call`` asks tool ``name`` with JSON ``arguments``; it may
name in ``after`` an earlier call whose result it uses. A row with the role
``result`` answers the call with its ``call_id``. Other roles are messages.

Calls meet their results in a hash join on the call's key. The chain of calls
behind each call is followed by doubling, so a chain of length d takes log d
joins, and conversations of any length are spread by call. Everything is
built-in column functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsframe.plans.common import materialize

# Variant types that a schema type accepts.
TYPES = {"string": ("STRING",), "integer": ("BIGINT",), "boolean": ("BOOLEAN",),
         "number": ("BIGINT", "DOUBLE", "DECIMAL"), "array": ("ARRAY",), "object": ("OBJECT",)}


def argument_problem(name: Column, arguments: Column, schemas: Mapping[str, Mapping[str, str]]) -> Column:
    """What is wrong with a call's arguments, or NULL.

    ``schemas`` maps each tool to its arguments and their types; a type that
    ends in ``?`` is optional. Unknown tools, unreadable JSON, missing, mistyped
    and unknown arguments are problems.
    """
    parsed = F.try_parse_json(arguments)
    problem = F.when(name.isNull() | ~name.isin(*schemas), F.lit("unknown tool")).when(
        parsed.isNull() | ~F.schema_of_variant(parsed).startswith("OBJECT"), F.lit("arguments are not a JSON object"))
    for tool, fields in schemas.items():
        given = F.json_object_keys(arguments)
        problem = problem.when((name == tool) & (F.size(F.array_except(given, F.array(*map(F.lit, fields)))) > 0),
                               F.lit("unknown argument"))
        for field, kind in fields.items():
            value = F.try_variant_get(parsed, f"$.{field}", "variant")
            absent = value.isNull() | F.is_variant_null(value)
            found = F.schema_of_variant(value)
            fits = F.lit(False)
            for accepted in TYPES[kind.rstrip("?")]:
                fits = fits | found.startswith(accepted)
            if not kind.endswith("?"):
                problem = problem.when((name == tool) & absent, F.lit(f"missing argument: {field}"))
            problem = problem.when((name == tool) & ~absent & ~fits, F.lit(f"wrong type: {field}"))
    return problem


def link_calls(turns: DataFrame) -> DataFrame:
    """One row for each call: ``(key, called, answered, depth, ready, circular)``.

    ``depth`` counts the calls behind it, and ``ready`` is the first turn at
    which all their results are there. Of repeated call ids the earliest row
    counts. Calls that wait for each other are ``circular``. An ``after`` that
    names no call is ignored.
    """
    keyed = turns.filter(F.col("call_id").isNotNull()).select(
        F.struct("conv_id", "call_id").alias("key"), "turn", "role",
        F.when(F.col("after").isNotNull(), F.struct("conv_id", F.col("after").alias("call_id"))).alias("parent"))
    calls = keyed.filter("role = 'call'").groupBy("key").agg(F.min(F.struct("turn", "parent")).alias("call"))
    results = keyed.filter("role = 'result'").groupBy("key").agg(F.min("turn").alias("answered"))
    known = materialize(calls.join(results, "key", "left").select(
        "key", F.col("call.turn").alias("called"), "answered", F.col("call.parent").alias("parent")), "calls")
    have = known.select(F.col("key").alias("parent"), F.lit(True).alias("exists"))
    walk = known.join(have, "parent", "left").select(
        "key", "called", "answered", F.when(F.col("exists"), F.col("parent")).alias("up"),
        F.when(F.col("exists"), 1).otherwise(0).cast("long").alias("depth"),
        F.greatest("called", "answered").alias("latest"), F.lit(None).cast(known.schema["called"].dataType).alias("before"))
    walk = materialize(walk, "calls")
    for _ in range(walk.count().bit_length()):
        if walk.filter("up IS NOT NULL").isEmpty():
            break
        above = walk.select(F.col("key").alias("up"), F.col("up").alias("next_up"), F.col("depth").alias("more"),
                            F.greatest("latest", "before").alias("their_latest"))
        walk = materialize(walk.join(above, "up", "left").select(
            "key", "called", "answered", F.col("next_up").alias("up"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), "latest",
            F.greatest("before", "their_latest").alias("before")), "calls")
    return walk.select("key", "called", "answered", "depth", F.greatest("called", "before").alias("ready"),
                       F.col("up").isNotNull().alias("circular"))


def format_chats(turns: DataFrame, schemas: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """``(conv_id, turn, at, step, line, problem)`` for every row of ``turns``.

    Sorted by ``at``, ``step`` and ``turn``, the lines of a conversation have each call
    after the results it uses, and each result after its call. ``line`` is JSON
    with sorted keys and without white space. ``problem`` is NULL for a sound
    row. Calls and results without an id, or without a partner, are kept in
    place and say so. Columns other than ``conv_id``, ``turn``, ``role``, ``text``,
    ``call_id``, ``name``, ``arguments`` and ``after`` are ignored.
    """
    turns = turns.select("conv_id", "turn", "role", "text", "call_id", "name", "arguments", "after")
    linked = link_calls(turns)
    keyed = turns.withColumn("key", F.when(
        F.col("role").isin("call", "result") & F.col("call_id").isNotNull(), F.struct("conv_id", "call_id")))
    rows = keyed.join(linked, "key", "left")
    is_call, is_result = F.col("role").eqNullSafe("call"), F.col("role").eqNullSafe("result")
    problem = F.when((is_call | is_result) & F.col("call_id").isNull(), F.lit("no call id")).when(
        is_result & F.col("called").isNull(), F.lit("result without a call")).when(
        is_call & F.col("circular"), F.lit("circular calls")).when(
        is_call, F.coalesce(argument_problem(F.col("name"), F.col("arguments"), schemas),
                            F.when(F.col("answered").isNull(), F.lit("call without a result"))))
    line = F.to_json(F.struct(
        F.when(is_call, F.try_parse_json("arguments")).alias("arguments"),
        F.when(is_call | is_result, F.col("call_id")).alias("call_id"),
        F.col("text").alias("content"), F.when(is_call, F.col("name")).alias("name"), F.col("role").alias("role")))
    at = F.greatest("turn", "ready")
    step = F.coalesce(2 * F.col("depth") + F.when(is_result, 1).otherwise(0), F.lit(0))
    return rows.select("conv_id", "turn", at.alias("at"), step.cast("long").alias("step"), line.alias("line"),
                       problem.alias("problem"))
