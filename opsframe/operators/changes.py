"""Keyed change streams: validation, compaction and merging into a table.

A change message carries ``(partition_id, msg_offset)`` as its identity, a
key, an operation and a JSON payload. Redelivered copies are identical rows.
Messages of one key are ordered by ``(msg_offset, partition_id)``.

Compaction is written as an associative merge of per-key states, so it gives
the same table however the stream is cut into batches:

* ``last``: the latest valid change (position, operation, payload fields);
* ``last_delete``: position of the latest delete.

Applying a state to a base table: if the latest change is a delete the row is
gone; if a delete came before the latest change the row was re-created, so
non-payload columns are NULL; otherwise payload fields replace the base row's,
or create a new row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAYLOAD_SCHEMA = ("account_id string, balance string, status string, "
                  "email string, updated_at string")
PAYLOAD_FIELDS = ("email", "status", "balance", "updated_at")
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
BALANCE_TYPE = "decimal(14,2)"


def parse_payload(df: DataFrame) -> DataFrame:
    """Add ``_p``: the payload as a struct of strings, NULL unless it is a
    complete JSON object (truncated text and arrays are not)."""
    obj = F.json_object_keys(F.col("payload")).isNotNull()
    return df.withColumn("_p", F.when(obj, F.from_json("payload", PAYLOAD_SCHEMA)))


def _raw_account_id(payload: Column) -> Column:
    return F.get_json_object(payload, "$.account_id")


def payload_ok(df_key: str = "account_id") -> Column:
    """True when the payload is a JSON object for this key with a decimal
    balance given as a string, and its values fit the table's types."""
    p = F.col("_p")
    raw_id = _raw_account_id(F.col("payload"))
    raw_bal = F.get_json_object(F.col("payload"), "$.balance")
    bal_is_text = F.col("payload").rlike(r'"balance"\s*:\s*"')
    return (p.isNotNull()
            & (raw_id.try_cast("long") == F.col(df_key))
            & raw_bal.rlike(DECIMAL_TEXT) & bal_is_text
            & p["balance"].try_cast(BALANCE_TYPE).isNotNull()
            & (p["updated_at"].isNull() | F.try_to_timestamp(p["updated_at"]).isNotNull()))


def validated(changes: DataFrame, max_attempts: int | None = None) -> DataFrame:
    """Add ``reason`` (NULL for a valid change), first rule that applies:
    too_many_attempts, missing_payload, malformed, bad_op."""
    df = parse_payload(changes)
    op = F.col("op")
    writes = op.isin("insert", "update")
    reason = F.when(F.lit(False), F.lit(None).cast("string"))
    if max_attempts is not None:
        reason = reason.when(F.col("attempt") > max_attempts, "too_many_attempts")
    reason = (reason
              .when(writes & F.col("payload").isNull(), "missing_payload")
              .when(F.col("payload").isNotNull() & ~F.coalesce(payload_ok(), F.lit(False)),
                    "malformed")
              .when(~F.coalesce(op.isin("insert", "update", "delete"), F.lit(False)),
                    "bad_op"))
    return df.withColumn("reason", reason)


def valid_changes(changes: DataFrame) -> DataFrame:
    """Valid changes with typed payload fields and an ordering position.

    Valid: op 'delete', or op 'insert'/'update' with a payload for this key
    whose balance is a decimal string. A balance or time that the table cannot
    hold makes a change invalid.
    """
    df = parse_payload(changes)
    ok = (F.col("op") == "delete") | (F.col("op").isin("insert", "update")
                                      & F.coalesce(payload_ok(), F.lit(False)))
    return (df.where(ok).select(
        "account_id", "op", "ts", "partition_id", "msg_offset",
        F.struct(F.col("msg_offset"), F.col("partition_id")).alias("pos"),
        F.when(F.col("op") != "delete", F.col("_p.email")).alias("email"),
        F.when(F.col("op") != "delete", F.col("_p.status")).alias("status"),
        F.when(F.col("op") != "delete",
               F.col("_p.balance").try_cast(BALANCE_TYPE)).alias("balance"),
        F.when(F.col("op") != "delete",
               F.try_to_timestamp(F.col("_p.updated_at"))).alias("updated_at")))


def key_states(valid: DataFrame) -> DataFrame:
    """Fold valid changes into one state per key (partial, mergeable)."""
    return valid.groupBy("account_id").agg(
        F.max(F.struct("pos", "op", "email", "status", "balance", "updated_at"))
         .alias("last"),
        F.max(F.when(F.col("op") == "delete", F.col("pos"))).alias("last_delete"))


def merge_states(a: DataFrame, b: DataFrame) -> DataFrame:
    """Merge two state tables; the result does not depend on their order."""
    return (a.unionByName(b).groupBy("account_id")
             .agg(F.max("last").alias("last"), F.max("last_delete").alias("last_delete")))


def compacted(states: DataFrame) -> DataFrame:
    """Latest value per key; a key whose latest change is a delete is gone."""
    return (states.where(F.col("last.op") != "delete")
                  .select("account_id", "last.email", "last.status", "last.balance",
                          "last.updated_at",
                          F.col("last.pos.msg_offset").alias("msg_offset")))


def apply_states(base: DataFrame, states: DataFrame, key: str = "account_id") -> DataFrame:
    """Apply per-key change states to ``base`` (see the module docstring)."""
    cols = base.columns
    b = base.select(key, F.struct(*[c for c in cols if c != key]).alias("_b"))
    j = b.join(states, key, "full_outer")
    untouched = F.col("last").isNull()
    deleted = F.col("last.op") == "delete"
    recreated = F.col("last_delete").isNotNull()
    out = []
    for c in cols:
        if c == key:
            out.append(F.col(key))
        elif c in PAYLOAD_FIELDS:
            out.append(F.when(untouched, F.col(f"_b.{c}"))
                        .otherwise(F.col(f"last.{c}")).alias(c))
        else:
            out.append(F.when(untouched | ~recreated, F.col(f"_b.{c}")).alias(c))
    return (j.where(~F.coalesce(deleted, F.lit(False)) & (F.col("_b").isNotNull() | ~untouched))
             .select(*out))


def removed_rows(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows of ``base`` that are gone after all ``changes``, as they stood just before
    the delete that last removed them, with its time as ``deleted_at``.

    A key's last write gives the payload fields; without one the base row does.
    Other columns are the base row's, unless a delete came before that write.
    """
    valid = valid_changes(changes)
    write = F.when(F.col("op") != "delete", F.struct("pos", *PAYLOAD_FIELDS))
    delete = F.when(F.col("op") == "delete", F.col("pos"))
    keys = valid.groupBy("account_id").agg(
        F.max(write).alias("write"), F.min(delete).alias("first_delete"), F.max(delete).alias("last_delete"))
    gone = keys.where(F.col("write").isNull() | (F.col("last_delete") > F.col("write.pos"))).drop("last_delete")
    # Later deletes find no row any more.
    removal = (valid.where("op = 'delete'").select("account_id", "pos", "ts").join(gone, "account_id")
               .where(F.col("write").isNull() | (F.col("pos") > F.col("write.pos")))
               .groupBy("account_id").agg(F.min(F.struct("pos", "ts")).alias("removal")))
    found = gone.join(removal, "account_id").join(base.withColumn("_known", F.lit(True)), "account_id", "left").where(
        F.col("write").isNotNull() | F.col("_known"))
    written = F.col("write").isNotNull()
    recreated = written & F.coalesce(F.col("first_delete") < F.col("write.pos"), F.lit(False))
    return found.select(*[
        F.col(c) if c == "account_id" else
        F.when(written, F.col(f"write.{c}")).otherwise(F.col(c)).alias(c) if c in PAYLOAD_FIELDS else
        F.when(~recreated, F.col(c)).alias(c) for c in base.columns], F.col("removal.ts").alias("deleted_at"))


# Bindings of a topic exchange: routing-key pattern and queue, where '*' is
# exactly one dot-separated word and '#' zero or more words.
DEFAULT_BINDINGS = (("account.delete.#", "erasure"),
                    ("account.*.closed", "closing"),
                    ("account.#", "audit"))


def binding_regex(pattern: str) -> str:
    """Java regex equivalent of a topic-exchange binding pattern."""
    if pattern == "#":
        return "^.*$"
    rx, need_dot = "", False
    for word in pattern.split("."):
        if word == "#":
            rx += r"(?:\.[^.]+)*" if need_dot else r"(?:[^.]+\.)*"
        else:
            piece = r"[^.]+" if word == "*" else re.escape(word)
            rx += (r"\." if need_dot else "") + piece
            need_dot = True
    return "^" + rx + "$"


def route(changes: DataFrame, bindings=DEFAULT_BINDINGS) -> DataFrame:
    """One row per message and matching queue, with its routing key
    ``account.<op>.<status>`` (status 'none' when the payload has none)."""
    status = F.coalesce(F.get_json_object(F.col("payload"), "$.status"), F.lit("none"))
    keyed = changes.withColumn("routing_key",
                               F.concat(F.lit("account."), F.col("op"), F.lit("."), status))
    matches = F.array(*[F.when(F.col("routing_key").rlike(binding_regex(p)), F.lit(q))
                        for p, q in bindings])
    return (keyed.withColumn("queue", F.explode(F.filter(matches, lambda x: x.isNotNull())))
                 .select("partition_id", "msg_offset", "queue", "routing_key"))
