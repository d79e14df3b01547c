"""Reconciliation of two copies of a table: chunks, checksums, diffs, sync.

Row equality is strict: every column equal, NULL equal to NULL, strings
compared exactly. Diffs are full outer joins on the key, which Spark runs as
sort-merge joins, so both copies stream through once, however large.

Chunk checksums are order-independent: a row hashes to the two 64-bit halves of
the MD5 of its canonical text, and a chunk is its row count and the exact sum of
each half. Sums, unlike XOR, do not cancel identical row pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsframe.plans.common import join_small, materialize


def value_columns(df: DataFrame, key: str) -> list[str]:
    return [c for c in df.columns if c != key]


def row_text(df: DataFrame, cols: Sequence[str]) -> Column:
    """Canonical text of a row: each value after its length, so that no two rows
    share a text, and 'n' for NULL. Timestamps are written as epoch microseconds."""
    types = dict(df.dtypes)
    parts = []
    for c in cols:
        v = F.col(c)
        if types[c].startswith("timestamp"):
            v = F.unix_micros(v)
        elif types[c] == "binary":
            v = F.hex(v)
        text = v.cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("n")))
    return F.concat(*parts)


def hash_half(digest: Column, start: int) -> Column:
    """The 16 hex digits of ``digest`` from ``start`` on, as an unsigned number."""
    return F.conv(F.substring(digest, start, 16), 16, 10).cast("decimal(20,0)")


def plan_chunks(df: DataFrame, key: str, size: int = 1000,
                bucket_rows: int = 100_000) -> DataFrame:
    """Key ranges of ``size`` rows each (the last may hold fewer).

    Keys are ranked without a global window: they are first spread into
    coarse buckets of about ``bucket_rows`` rows by key value, ranked inside
    each bucket, and offset by the row count of the buckets before. The
    bucket counts are a small table, one row per bucket.
    """
    keys = df.select(F.col(key).alias("k")).where(F.col("k").isNotNull())
    bounds = keys.agg(F.min("k").alias("lo"), F.max("k").alias("hi"),
                      F.count(F.lit(1)).alias("n")).first()
    if bounds is None or bounds["n"] == 0:
        return df.sparkSession.createDataFrame(
            [], "chunk int, lower bigint, upper bigint, rows bigint")
    span = bounds["hi"] - bounds["lo"] + 1
    buckets = max(1, -(-bounds["n"] // bucket_rows))
    width = max(1, -(-span // buckets))
    keyed = keys.withColumn("b", F.floor((F.col("k") - F.lit(bounds["lo"])) / F.lit(width)))
    counts = keyed.groupBy("b").agg(F.count(F.lit(1)).alias("c"))
    before = counts.withColumn("offset", F.coalesce(F.sum("c").over(
        Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = (keyed.join(before.select("b", "offset"), "b")
                   .withColumn("pos", F.col("offset") + F.row_number().over(
                       Window.partitionBy("b").orderBy("k"))))
    per_chunk = (ranked.groupBy(((F.col("pos") - 1) / size).cast("long").alias("c0"))
                       .agg(F.min("k").alias("lower"), F.count(F.lit(1)).alias("rows")))
    # Ranges are contiguous: each chunk reaches up to the next chunk's lower
    # bound, so keys missing from this copy still fall in exactly one chunk.
    following = per_chunk.select((F.col("c0") - 1).alias("c0"), F.col("lower").alias("_next"))
    return per_chunk.join(following, "c0", "left").select(
        (F.col("c0") + 1).cast("int").alias("chunk"), "lower",
        F.coalesce(F.col("_next") - 1, F.lit(bounds["hi"])).alias("upper"), "rows")


def assign_chunks(df: DataFrame, key: str, chunks: DataFrame) -> DataFrame:
    """Tag each row with its chunk id (string), or 'below' / 'above' the range.

    ``chunks`` must be contiguous ranges ``[lower, upper]``, as ``plan_chunks``
    makes them. The range lookup is an equi-join on a coarse key bucket plus a
    range filter, with as many buckets as chunks, so a row meets few chunks
    however many there are.
    """
    lo_all, hi_all, nb = chunks.agg(F.min("lower"), F.max("upper"), F.count(F.lit(1))).first()
    width = F.greatest(F.lit(1), F.ceil((hi_all - lo_all + 1) / F.lit(nb)))

    def bucket(c):
        return F.floor((c - lo_all) / width)

    spans = (chunks.select(F.col("chunk").cast("string").alias("chunk_id"),
                           F.col("lower").alias("_lo"), F.col("upper").alias("_hi"))
                   .withColumn("_b", F.explode(F.sequence(bucket(F.col("_lo")),
                                                          bucket(F.col("_hi"))))))
    inside = df.where((F.col(key) >= lo_all) & (F.col(key) <= hi_all))
    tagged = (join_small(inside.withColumn("_b", bucket(F.col(key))), spans, "_b")
              .where((F.col(key) >= F.col("_lo")) & (F.col(key) <= F.col("_hi")))
              .drop("_b", "_lo", "_hi"))
    outside = (df.where((F.col(key) < lo_all) | (F.col(key) > hi_all))
                 .withColumn("chunk_id", F.when(F.col(key) < lo_all, "below")
                                          .otherwise("above")))
    return tagged.unionByName(outside)


def chunk_checksums(df: DataFrame, key: str, chunks: DataFrame) -> DataFrame:
    """Per chunk: rows and an order-independent digest of the rows."""
    hashed = df.select(key, F.md5(row_text(df, df.columns)).alias("_md5"))
    return assign_chunks(hashed, key, chunks).groupBy("chunk_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(hash_half(F.col("_md5"), 1)).alias("_high"),
        F.sum(hash_half(F.col("_md5"), 17)).alias("_low")).select(
        "chunk_id", "rows", F.concat_ws(":", "rows", "_high", "_low").alias("hash"))


def checksum_report(src: DataFrame, dst: DataFrame, key: str,
                    chunks: DataFrame) -> DataFrame:
    """Chunks of both copies side by side, with a ``differs`` flag."""
    bounds = chunks.select(F.col("chunk").cast("string").alias("chunk_id"),
                           "lower", "upper")
    lo_all, hi_all = chunks.agg(F.min("lower"), F.max("upper")).first()
    extra = chunks.sparkSession.createDataFrame(
        [("below", None, lo_all - 1), ("above", hi_all + 1, None)],
        "chunk_id string, lower bigint, upper bigint")
    a = chunk_checksums(src, key, chunks).withColumnsRenamed(
        {"rows": "src_rows", "hash": "src_hash"})
    b = chunk_checksums(dst, key, chunks).withColumnsRenamed(
        {"rows": "dst_rows", "hash": "dst_hash"})
    rep = (bounds.unionByName(extra)
                 .join(a, "chunk_id", "left").join(b, "chunk_id", "left")
                 .select(F.col("chunk_id").alias("chunk"), "lower", "upper",
                         F.coalesce("src_rows", F.lit(0)).alias("src_rows"),
                         F.coalesce("dst_rows", F.lit(0)).alias("dst_rows"),
                         "src_hash", "dst_hash"))
    return rep.withColumn("differs", ~F.col("src_hash").eqNullSafe(F.col("dst_hash")))


def _side_by_side(src: DataFrame, dst: DataFrame, key: str) -> tuple[DataFrame, list[str]]:
    cols = value_columns(src, key)
    a = src.select(F.col(key), F.struct(*cols).alias("s"))
    b = dst.select(F.col(key), F.struct(*cols).alias("d"))
    return a.join(b, key, "full_outer"), cols


def table_diff(src: DataFrame, dst: DataFrame, key: str) -> DataFrame:
    """Actions that turn ``dst`` into ``src``: INSERT, UPDATE or DELETE per key,
    with the sorted names of changed columns for updates."""
    j, cols = _side_by_side(src, dst, key)
    changed = F.array_sort(F.filter(F.array(*[
        F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"d.{c}")), F.lit(c)) for c in cols]),
        lambda x: x.isNotNull()))
    action = (F.when(F.col("d").isNull(), "INSERT")
               .when(F.col("s").isNull(), "DELETE")
               .when(F.size(changed) > 0, "UPDATE"))
    return (j.select(key, action.alias("action"), changed.alias("_changed"))
             .where(F.col("action").isNotNull())
             .select(key, "action", F.when(F.col("action") == "UPDATE", F.col("_changed"))
                     .alias("changed")))


def change_set(src: DataFrame, dst: DataFrame, key: str) -> DataFrame:
    """``table_diff`` with the full source row for INSERT and UPDATE."""
    diff = table_diff(src, dst, key)
    return diff.join(src, key, "left")


def apply_change_set(dst: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply a change set: drop DELETE and UPDATE keys, add INSERT and UPDATE
    rows."""
    cols = dst.columns
    touched = changes.select(key)
    kept = dst.join(touched, key, "left_anti")
    added = changes.where(F.col("action").isin("INSERT", "UPDATE")).select(*cols)
    return kept.unionByName(added)


def resolve_by_newest(src: DataFrame, dst: DataFrame, key: str,
                      ts_col: str = "updated_at", min_gap_s: float = 1.0) -> DataFrame:
    """Winner side per one-sided or differing key; newer ``ts_col`` wins when
    the two differ by at least ``min_gap_s`` seconds, else 'none'."""
    j, cols = _side_by_side(src, dst, key)
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"s.{c}").eqNullSafe(F.col(f"d.{c}"))
    s_ts, d_ts = F.col(f"s.{ts_col}"), F.col(f"d.{ts_col}")
    gap = (F.unix_micros(s_ts) - F.unix_micros(d_ts)) / 1e6
    winner = (F.when(F.col("d").isNull(), "primary")
               .when(F.col("s").isNull(), "replica")
               .when(gap >= min_gap_s, "primary")
               .when(gap <= -min_gap_s, "replica")
               .otherwise("none"))
    return (j.where(F.col("s").isNull() | F.col("d").isNull() | ~same)
             .select(key, winner.alias("winner"), s_ts.alias("src_updated_at"),
                     d_ts.alias("dst_updated_at")))


def multiset_diff(src: DataFrame, dst: DataFrame) -> DataFrame:
    """Copies of each distinct row to insert (+) into or delete (-) from
    ``dst``; NULLs group together, as GROUP BY does."""
    cols = src.columns
    signed = (src.select(*cols, F.lit(1).alias("_d"))
              .unionByName(dst.select(*cols, F.lit(-1).alias("_d"))))
    return (signed.groupBy(*cols).agg(F.sum("_d").cast("long").alias("delta"))
                  .where(F.col("delta") != 0))


def symmetric_difference(a: DataFrame, b: DataFrame, cols: Sequence[str],
                         names: tuple[str, str] = ("primary", "replica")) -> DataFrame:
    """Distinct projected rows present in only one input, with their side."""
    tagged = (a.select(*cols).distinct().withColumn("side", F.lit(names[0]))
              .unionByName(b.select(*cols).distinct().withColumn("side", F.lit(names[1]))))
    return (tagged.groupBy(*cols).agg(F.collect_set("side").alias("_s"))
                  .where(F.size("_s") == 1)
                  .select(*cols, F.col("_s")[0].alias("side")))


def split_by_predicate(df: DataFrame, pred: Column,
                       names: tuple[str, str] = ("archive", "kept")) -> DataFrame:
    """Tag every row with ``names[0]`` where ``pred`` is true, else ``names[1]``
    (a NULL predicate counts as false), so no row is lost or doubled."""
    return df.withColumn("dest", F.when(F.coalesce(pred, F.lit(False)), names[0])
                                  .otherwise(names[1]))


def backfill_nulls(df: DataFrame, source: DataFrame, key: str, col: str) -> DataFrame:
    """Fill only the NULLs of ``col`` from ``source``'s value for the same key."""
    fill = source.select(key, F.col(col).alias("_fill"))
    return (df.join(fill, key, "left")
              .withColumn(col, F.coalesce(F.col(col), F.col("_fill")))
              .drop("_fill").select(*df.columns))


def copy_table(df: DataFrame, rename: dict[str, str] | None = None,
               casts: dict[str, Column] | None = None,
               drop: Sequence[str] = ()) -> DataFrame:
    """Project a table into a new schema: renames, computed casts, drops."""
    rename = rename or {}
    casts = casts or {}
    out = []
    for c in df.columns:
        if c in drop:
            continue
        if c in casts:
            out.append(casts[c])
        else:
            out.append(F.col(c).alias(rename.get(c, c)))
    return df.select(*out)
