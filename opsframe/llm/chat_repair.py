"""Repair conversations with the fewest edits, by a Viterbi search run in parallel.

A repaired conversation is an optional system turn and then user and assistant
turns in pairs. Turns are kept, given another role or deleted, and empty turns are
inserted. The search needs, before each turn, the cost to finish from every state
of the conversation; only the differences between these costs decide an edit.

Long conversations are cut into chunks. Each chunk first assumes that the
conversation ends with it. Where the next chunk turns out to begin with other cost
differences than assumed, the chunk is run again, until all agree. Chunks forget
their end after a few turns, so one more pass is usually enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsframe.plans.common import materialize

SPACE = " \t\n\x0b\x0c\r"
# Turns of one chunk: 2 ** 14 at most.
CHUNK_BITS = 14

# States: nothing yet, after the system turn, after a user turn, after a pair.
EMPTY, SYSTEM, USER, PAIR = range(4)
TURNS = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: USER, SYSTEM: USER, PAIR: USER}, "a": {USER: PAIR}, "": {}}
INITIALS = list(TURNS)
# The user or assistant turn that fits a state, and the state after it.
FITTING = (("user", USER), ("user", USER), ("assistant", PAIR), ("user", USER))
DELETE, INSERT, KEEP, CHANGE = "DIKR"
DELETE_COST, INSERT_COST, CHANGE_COST, TRUNCATED_COST = 3, 2, 2, 1
NO_FAULT, TRUNCATED, DUPLICATE, BLANK = range(4)
# Costs to finish from each state after the last turn, and the inserts that do it.
END = (0, 2 * INSERT_COST, INSERT_COST, 0)
# Stands for NULL in ids and turns, so that they can be compared.
NULL = -(1 << 63)


def _choices(kind: int, after: tuple[int, ...], state: int) -> list[tuple[int, str, str | None, int]]:
    """``(cost to finish, letter, new role, next state)`` of each edit of one turn."""
    initial, fault = INITIALS[kind // 4], kind % 4
    found = [(DELETE_COST + after[state], DELETE, None, state)]
    if fault in (NO_FAULT, TRUNCATED):
        extra = TRUNCATED_COST * (fault == TRUNCATED)
        if state in TURNS[initial]:
            then = TURNS[initial][state]
            found.append((extra + after[then], KEEP, None, then))
        role, then = FITTING[state]
        found.append((CHANGE_COST + extra + after[then], CHANGE, role, then))
    return found


@cache
def _costs(kind: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to finish from each state before a turn, given those after it."""
    costs = [min(_choices(kind, after, state))[0] for state in range(4)]
    for _ in range(3):
        costs = [min(cost, INSERT_COST + costs[FITTING[state][1]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@cache
def costs_before(kind: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """``_costs`` less their minimum: equal for vectors that differ by a constant."""
    costs = _costs(kind, after)
    return tuple(cost - min(costs) for cost in costs)


@cache
def cheapest_edits(kind: int, after: tuple[int, ...], state: int) -> tuple[list[tuple[str, str | None]], int]:
    """Edits up to and including one turn, as letters with new roles, and the next state.

    A letter leads to one state only, so taking the least letter of the cheapest
    ways at every step gives the least string.
    """
    costs, edits = _costs(kind, after), []
    while True:
        ways = [w[1:] for w in _choices(kind, after, state) if w[0] == costs[state]]
        role, then = FITTING[state]
        if costs[state] == INSERT_COST + costs[then]:
            ways.append((INSERT, role, then))
        letter, role, state = min(ways, key=lambda way: way[0])
        edits.append((letter, role))
        if letter != INSERT:
            return edits, state


def first_costs(kinds: list[int], after: tuple[int, ...]) -> tuple[int, ...]:
    """Cost differences at the start of a chunk, given those at its end."""
    for kind in reversed(kinds):
        after = costs_before(kind, after)
    return after


def trace(kinds: list[int], after: tuple[int, ...], state: int) -> tuple[list[list[tuple[str, str | None]]], int]:
    """The edits of each turn of a chunk entered in ``state``, and the state at its end."""
    vectors = []
    for kind in reversed(kinds):
        vectors.append(after)
        after = costs_before(kind, after)
    edits = []
    for kind, vector in zip(kinds, reversed(vectors)):
        found, state = cheapest_edits(kind, vector, state)
        edits.append(found)
    return edits, state


def _last_edits(state: int) -> list[tuple[str, str | None]]:
    edits = []
    while END[state]:
        role, state = FITTING[state]
        edits.append((INSERT, role))
    return edits


@dataclass(frozen=True)
class Repair:
    """Results of ``repair_conversations``.

    ``audits``: per conversation ``id``, the counts ``gaps``, ``blank``,
    ``duplicate``, ``truncated`` and ``illegal``, the ``cost`` and the letters of
    the edits, ``audit``. ``turns``: the repaired turns ``(id, place, number, role,
    text)``, in the order of ``place`` and ``number``.
    """
    audits: DataFrame
    turns: DataFrame


def _null_again(column: str) -> Column:
    return F.when(F.col(column) != NULL, F.col(column)).alias(column)


def _ordered_turns(rows: DataFrame) -> DataFrame:
    """One row for each different turn, with its kind, its copies and its place in the order."""
    body = F.rtrim("text", F.lit(SPACE))
    facts = rows.select(
        "id", "turn", "role", F.substring("text", 1, 32).alias("head"), F.md5("text").alias("mark"),
        (body == "").alias("blank"), (~F.substring(body, -1, 1).isin(".", "!", "?")).alias("truncated"))
    key = ["id", "turn", "role", "head", "mark"]
    counted = materialize(facts.groupBy(*key, "blank", "truncated").agg(F.count("*").alias("copies")), "turns")
    repeated = counted.filter("not blank").groupBy("id", "role", "mark").agg(
        F.min("turn").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    initial = F.substring("role", 1, 1)
    number = F.lit(len(INITIALS) - 1)
    for i, letter in enumerate(INITIALS[:-1]):
        number = F.when(initial == letter, i).otherwise(number)
    fault = (F.when(F.col("blank"), BLANK).when(F.col("turn") > F.col("first"), DUPLICATE)
             .when(F.col("truncated"), TRUNCATED).otherwise(NO_FAULT))
    marked = counted.join(repeated, ["id", "role", "mark"], "left").select(
        *key, "copies", (number * 4 + fault).cast("int").alias("kind"))
    # Ranges split a long conversation over several tasks.
    return materialize(marked.repartitionByRange(*key).sortWithinPartitions(*key).select(
        F.monotonically_increasing_id().alias("place"), "*"), "ordered-turns")


def _chunks(ordered: DataFrame) -> DataFrame:
    """Turns in chunks of bounded length, each with its neighbours in the conversation."""
    packed = ordered.groupBy("id", F.shiftright("place", CHUNK_BITS).alias("chunk")).agg(
        F.sort_array(F.collect_list(F.struct("place", "kind", "copies"))).alias("turns"))
    packed = materialize(packed.select(
        "id", "chunk", F.col("turns.place").alias("places"), F.col("turns.kind").alias("kinds"),
        F.col("turns.copies").alias("copies")), "chunks")
    along = Window.partitionBy("id").orderBy("chunk")
    near = packed.select("id", "chunk", F.element_at("kinds", -1).alias("kind")).select(
        "id", "chunk", F.lag("kind").over(along).alias("kind_before"), F.lead("chunk").over(along).alias("next"))
    return packed.join(near, ["id", "chunk"])


def _run(chunks: DataFrame, columns: list[str], result: str, work) -> DataFrame:
    """``work(*values)`` of the given columns for each chunk, as column ``result`` of integers."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [batch.column(name).to_pylist() for name in columns]
            found = pa.array([list(work(*row)) for row in zip(*values)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("chunk"), found],
                                             ["id", "chunk", result])

    return chunks.select("id", "chunk", *columns).mapInArrow(apply, f"id long, chunk long, {result} array<int>")


def _agreed_ends(chunks: DataFrame) -> DataFrame:
    """``(id, chunk, after)``: cost differences at the end of each chunk, once all chunks agree."""
    end = F.array(*map(F.lit, END))
    assumed = chunks.select("id", "chunk", "next", end.alias("after"))
    firsts = materialize(_run(chunks, ["kinds"], "first", lambda kinds: first_costs(kinds, END)), "first-costs")
    while True:
        following = firsts.select("id", F.col("chunk").alias("next"), F.col("first").alias("found"))
        compared = materialize(
            assumed.join(following, ["id", "next"], "left").select(
                "id", "chunk", "next", F.coalesce("found", end).alias("after"),
                (F.coalesce("found", end) != F.col("after")).alias("changed")), "chunk-ends")
        assumed = compared.drop("changed")
        changed = compared.filter("changed").select("id", "chunk", "after")
        if changed.isEmpty():
            return assumed.select("id", "chunk", "after")
        again = _run(chunks.join(changed, ["id", "chunk"]), ["kinds", "after"], "first",
                     lambda kinds, after: first_costs(kinds, tuple(after)))
        firsts = materialize(
            firsts.join(again.withColumnRenamed("first", "new"), ["id", "chunk"], "left")
            .select("id", "chunk", F.coalesce("new", "first").alias("first")), "first-costs")


def _entries(chunks: DataFrame) -> DataFrame:
    """``(id, chunk, state)``: the state in which each chunk of a conversation is entered."""
    exits = _run(chunks, ["kinds", "after"], "exits", lambda kinds, after: [
        trace(kinds, tuple(after), state)[1] for state in range(4)])

    def follow(rows: pd.DataFrame) -> pd.DataFrame:
        rows, state, states = rows.sort_values("chunk"), EMPTY, []
        for leads_to in rows["exits"]:
            states.append(state)
            state = leads_to[state]
        return rows[["id", "chunk"]].assign(state=states)

    return exits.groupBy("id").applyInPandas(follow, "id long, chunk long, state int")


SOLVED = pa.schema([
    ("id", pa.int64()), ("chunk", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()),
    ("truncated", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
    ("left", pa.list_(pa.struct([("place", pa.int64()), ("number", pa.int32()), ("letter", pa.string()),
                                 ("role", pa.string())])))])
SOLVED_DDL = ("id long, chunk long, blank long, duplicate long, truncated long, illegal long, cost long, "
              "audit string, left array<struct<place: long, number: int, letter: string, role: string>>")


def _solve(row: dict) -> dict:
    """Counts, edits and remaining turns of one chunk."""
    kinds, copies = row["kinds"], row["copies"]
    edits, state = trace(kinds, tuple(row["after"]), row["state"])
    faults = [0, 0, 0, 0]
    illegal, cost, audit, left = 0, 0, [], []
    before = row["kind_before"]
    for place, kind, n, found in zip(row["places"], kinds, copies, edits):
        # Copies of a turn follow it directly; they are duplicates unless it is blank.
        faults[kind % 4] += 1
        faults[BLANK if kind % 4 == BLANK else DUPLICATE] += n - 1
        if before is not None:
            illegal += INITIALS[before // 4] + INITIALS[kind // 4] not in ("su", "ua", "au")
        illegal += n - 1
        before = kind
        for number, (letter, role) in enumerate(found):
            cost += {DELETE: DELETE_COST, INSERT: INSERT_COST, KEEP: 0, CHANGE: CHANGE_COST}[letter]
            cost += TRUNCATED_COST * (letter in (KEEP, CHANGE) and kind % 4 == TRUNCATED)
            audit.append(letter)
            if letter != DELETE:
                left.append({"place": place, "number": number, "letter": letter, "role": role})
        cost += DELETE_COST * (n - 1)
        audit.append(DELETE * (n - 1))
    if row["next"] is None:
        for number, (letter, role) in enumerate(_last_edits(state), start=len(edits[-1])):
            cost += INSERT_COST
            audit.append(letter)
            left.append({"place": row["places"][-1], "number": number, "letter": letter, "role": role})
    return {"id": row["id"], "chunk": row["chunk"], "blank": faults[BLANK], "duplicate": faults[DUPLICATE],
            "truncated": faults[TRUNCATED], "illegal": illegal, "cost": cost, "audit": "".join(audit), "left": left}


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> Repair:
    """Find the faults of every conversation and repair it at the least cost.

    Turns are ordered by number (NULL first), then role and text. A turn is blank
    if it has white space only, else a duplicate if an earlier turn has its role
    and text, else truncated if it does not end in ``.``, ``!`` or ``?``. Blank and
    duplicate turns are deleted. NULL roles and texts count as empty, and rows
    without a conversation id are one conversation. ``ids`` names conversations to
    report even if they have no turns. Other columns are ignored.
    """
    rows = turns.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NULL)).alias("id"),
        F.coalesce(F.col(turn_col).cast("long"), F.lit(NULL)).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = _ordered_turns(rows)
    chunks = _chunks(ordered)
    # Most conversations are one chunk, which begins and ends them.
    lone = F.col("next").isNull() & F.col("kind_before").isNull()
    parts = chunks.filter(~lone)
    ready = chunks.filter(lone).withColumns({"after": F.array(*map(F.lit, END)), "state": F.lit(EMPTY)})
    if not parts.isEmpty():
        ended = parts.join(_agreed_ends(parts), ["id", "chunk"])
        ready = ready.unionByName(ended.join(_entries(ended), ["id", "chunk"]))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([_solve(row) for row in batch.to_pylist()], SOLVED)

    solved = materialize(ready.mapInArrow(solve, SOLVED_DDL), "repairs")
    return Repair(_audits(ordered, solved, ids, id_col), _repaired(rows, ordered, solved))


def _audits(ordered: DataFrame, solved: DataFrame, ids: DataFrame | None, id_col: str) -> DataFrame:
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    totals = solved.groupBy("id").agg(
        *[F.sum(c).alias(c) for c in counts],
        F.array_join(F.sort_array(F.collect_list(F.struct("chunk", "audit")))["audit"], "").alias("audit"))
    gaps = (ordered.filter(F.col("turn") != NULL).select("id", "turn").distinct().groupBy("id")
            .agg((F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps")))
    found = totals.join(gaps, "id", "left")
    if ids is not None:
        asked = ids.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NULL)).alias("id")).distinct()
        found = found.join(asked, "id", "full")
    return found.na.fill(0, ["gaps", *counts]).na.fill("", ["audit"]).select(
        _null_again("id"), "gaps", *counts, "audit")


def _repaired(rows: DataFrame, ordered: DataFrame, solved: DataFrame) -> DataFrame:
    """The turns left, with their texts. Only one copy of each turn can be left."""
    left = solved.select("id", F.explode("left").alias("edit")).select(
        "id", "edit.place", "edit.number", "edit.letter", F.col("edit.role").alias("new_role"))
    same = ["id", "turn", "role", "mark"]
    texts = rows.withColumn("mark", F.md5("text")).groupBy(*same).agg(F.first("text").alias("text"))
    kept = left.filter(F.col("letter") != INSERT).join(ordered.select("place", "turn", "role", "mark"), "place")
    kept = kept.join(texts, same).select("id", "place", "number", F.coalesce("new_role", "role").alias("role"), "text")
    inserted = left.filter(F.col("letter") == INSERT).select(
        "id", "place", "number", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return kept.union(inserted).select(_null_again("id"), "place", "number", "role", "text")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``(id, sha256)`` of each conversation's ``role:text`` lines, for ``Repair.turns``.

    A digest needs a conversation's bytes in order, so one task reads them; it
    holds one batch of them at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, ids, digests = None, None, [], []
        for batch in batches:
            for chat, role, text in zip(*[batch.column(name).to_pylist() for name in ("id", "role", "text")]):
                if state is None or chat != current:
                    if state is not None:
                        ids.append(current)
                        digests.append(state.hexdigest())
                    current, state = chat, sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["id", "sha256"])
            ids, digests = [], []
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([state.hexdigest()])], ["id", "sha256"])

    ordered = turns.repartition("id").sortWithinPartitions("id", "place", "number")
    return ordered.select("id", "role", "text").mapInArrow(digest, "id long, sha256 string")


def audit_conversations(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Faults, edits and the digest of the repaired text of every conversation."""
    repair = repair_conversations(turns, ids)
    digests = conversation_digests(repair.turns).withColumnRenamed("id", "chat")
    found = repair.audits.join(digests, F.col("id").eqNullSafe(F.col("chat")), "left")
    return found.select(
        F.col("id").alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
