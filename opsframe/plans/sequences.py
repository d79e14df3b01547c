"""Ordered-sequence shapes: previous row, carried values and islands.

Logs, polls and samples are sequences per key (a connection, a series, a
node). These helpers express "compare with the previous row" and "runs of
equal values" as window functions partitioned by the key, so Spark sorts each
key's rows once and every operator built on them shares that sort.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered(keys: Sequence[str], order: Sequence[str | Column]):
    return Window.partitionBy(*keys).orderBy(*order)


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` where NULL equals NULL (keys of a window
    partition may be NULL, and their rows belong together)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])


def islands(df: DataFrame, keys: Sequence[str], order: Sequence[str],
            values: Sequence[str], run_col: str = "_run") -> DataFrame:
    """Number the runs of equal ``values`` within each key, in ``order``.

    A row starts a new run when any of ``values`` differs (NULL-safe) from the
    previous row of its key. ``run_col`` is the running count of run starts,
    so rows of one run share it.
    """
    w = ordered(keys, order)
    changed = F.lit(False)
    for v in values:
        changed = changed | ~F.col(v).eqNullSafe(F.lag(v).over(w))
    start = F.when(F.lag(F.lit(1)).over(w).isNull(), True).otherwise(changed)
    return (df.withColumn("_start", start.cast("int"))
              .withColumn(run_col, F.sum("_start").over(
                  w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .drop("_start"))


def carry_forward(col: str, keys: Sequence[str], order: Sequence[str | Column]) -> Column:
    """Latest non-NULL ``col`` at or before each row of its key."""
    w = ordered(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(col, ignorenulls=True).over(w)


def streaks(df: DataFrame, keys: Sequence[str], order: Sequence[str],
            condition: Column, run_col: str = "_run") -> DataFrame:
    """Number maximal runs of consecutive rows where ``condition`` holds.

    Rows where it does not hold (including NULL) get a NULL ``run_col``.
    """
    flagged = df.withColumn("_hit", F.coalesce(condition, F.lit(False)))
    runs = islands(flagged, keys, order, ["_hit"], run_col)
    return (runs.withColumn(run_col, F.when(F.col("_hit"), F.col(run_col)))
                .drop("_hit"))


def carry_forward_blocked(df: DataFrame, keys: Sequence[str], pos: str, value: str,
                          out: str, block: int = 100_000, tie: Sequence[str] = ()) -> DataFrame:
    """Latest non-NULL ``value`` at or before each row of its key, ordered by
    the integer column ``pos``, without one window over a whole key.

    Rows are cut into blocks of ``block`` consecutive positions. The window
    runs inside each block only; a small table with the last value of every
    block, carried across blocks, fills rows whose block has no earlier
    value. A single huge file or series is therefore spread over many tasks.
    """
    b = F.floor(F.col(pos) / F.lit(block)).alias("_blk")
    d = df.withColumn("_blk", b)
    inner = Window.partitionBy(*keys, "_blk").orderBy(pos).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_local", F.last(value, ignorenulls=True).over(inner))
    last_in_block = (d.where(F.col(value).isNotNull())
                      .groupBy(*keys, "_blk").agg(F.max_by(value, pos).alias("_blast")))
    across = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = _join_null_safe(d.select(*keys, "_blk").distinct(), last_in_block, [*keys, "_blk"])
    carried = blocks.select(*keys, "_blk", F.last("_blast", ignorenulls=True).over(across)
                            .alias("_carry"))
    d = _join_null_safe(d, carried, [*keys, "_blk"])
    return (d.withColumn(out, F.coalesce("_local", "_carry"))
             .drop("_blk", "_local", "_carry"))


def islands_blocked(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    values: Sequence[str], block: Column, run_col: str = "_run") -> DataFrame:
    """``islands`` without one window over a whole key.

    ``block`` is a coarse, order-preserving bucket of ``order`` (for example
    the day of a timestamp). Windows run within (key, block); the first row
    of a block takes its predecessor from a small table holding the last row
    of every block, and a run is named by the ``order`` values of its first
    row, carried forward the same blocked way. A key holding a third of all
    rows is therefore spread over as many tasks as it has blocks.
    """
    d = df.withColumn("_blk", block)
    w_in = Window.partitionBy(*keys, "_blk").orderBy(*order)
    pos = F.struct(*[F.col(c) for c in order])
    vals = F.struct(*[F.col(v) for v in values])
    last = (d.groupBy(*keys, "_blk").agg(F.max_by(vals, pos).alias("_lastv"),
                                          F.max(pos).alias("_lastp")))
    w_blk = Window.partitionBy(*keys).orderBy("_blk")
    carried = last.select(*keys, "_blk", F.lag("_lastv").over(w_blk).alias("_prevv"),
                          F.lag("_lastp").over(w_blk).alias("_prevp"),
                          F.lag("_blk").over(w_blk).alias("_prevb"))
    d = _join_null_safe(d, carried, [*keys, "_blk"])
    first_in_block = F.row_number().over(w_in) == 1
    changed = F.lit(False)
    for v in values:
        prev = F.when(first_in_block, F.col(f"_prevv.{v}")).otherwise(F.lag(v).over(w_in))
        changed = changed | ~F.col(v).eqNullSafe(prev)
    start = F.when(first_in_block & F.col("_prevv").isNull(), True).otherwise(changed)
    d = d.withColumn("_start", F.when(start, pos))
    # Run name: the order values of the latest run start at or before the row.
    local = F.last("_start", ignorenulls=True).over(
        w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_local", local)
    block_last_start = (d.where(F.col("_start").isNotNull()).groupBy(*keys, "_blk")
                         .agg(F.max("_start").alias("_bls")))
    blocks = _join_null_safe(d.select(*keys, "_blk").distinct(), block_last_start, [*keys, "_blk"])
    carry = blocks.select(*keys, "_blk", F.last("_bls", ignorenulls=True).over(
        w_blk.rowsBetween(Window.unboundedPreceding, -1)).alias("_cs"))
    d = _join_null_safe(d, carry, [*keys, "_blk"])
    return (d.withColumn(run_col, F.coalesce("_local", "_cs"))
             .drop("_blk", "_prevv", "_prevp", "_prevb", "_start", "_local", "_cs"))


def gap_sessions_blocked(df: DataFrame, keys: Sequence[str], time_us: str, tie: str,
                         gap_us: int, block_us: int, out: str = "_seg") -> DataFrame:
    """Cut each key's rows (ordered by ``time_us`` then ``tie``) into sessions
    that start at the key's first row or after a pause of at least ``gap_us``
    microseconds; ``out`` is the start time of the row's session.

    Windows run within (key, block of ``block_us``). Pauses inside a block
    are found there; only a block's leading rows depend on earlier blocks,
    and a small table with one row per block (first time, last time, last
    pause inside) settles them in one ordered pass. One busy key therefore
    does not make one long task.
    """
    d = df.withColumn("_blk", F.floor(F.col(time_us) / F.lit(block_us)))
    w_in = Window.partitionBy(*keys, "_blk").orderBy(time_us, tie)
    prev = F.lag(time_us).over(w_in)
    d = d.withColumn("_inner", F.when(prev.isNotNull() & (F.col(time_us) - prev >= gap_us),
                                      F.col(time_us)))
    d = d.withColumn("_local", F.last("_inner", ignorenulls=True).over(
        w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    blocks = d.groupBy(*keys, "_blk").agg(F.min(time_us).alias("_first"),
                                          F.max(time_us).alias("_last"),
                                          F.max("_inner").alias("_last_inner"))
    w_blk = Window.partitionBy(*keys).orderBy("_blk")
    prev_last = F.lag("_last").over(w_blk)
    blocks = blocks.withColumn("_opens", prev_last.isNull() | (F.col("_first") - prev_last >= gap_us))
    # The session open at the end of each block, carried over the block table.
    cand = F.coalesce(F.col("_last_inner"), F.when(F.col("_opens"), F.col("_first")))
    blocks = blocks.withColumn("_end", F.last(cand, ignorenulls=True).over(
        w_blk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    blocks = blocks.withColumn("_lead", F.when(F.col("_opens"), F.col("_first"))
                                         .otherwise(F.lag("_end").over(w_blk)))
    d = _join_null_safe(d, blocks.select(*keys, "_blk", "_lead"), [*keys, "_blk"])
    return (d.withColumn(out, F.coalesce("_local", "_lead"))
             .drop("_blk", "_inner", "_local", "_lead"))


def decayed_sums_blocked(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: dict[str, str],
                         block: Column, decay: float) -> DataFrame:
    """Running sums per key in which each further row lets the earlier ones fade by ``decay``.

    ``values`` maps the columns to sum to the names of their sums; NULL adds nothing.
    ``block`` is a coarse, order-preserving bucket of ``order``. Windows run within
    (key, block), and a small table with one row per stretch of at most ``step`` rows
    carries the sums on. A row counts until its weight is zero as a double.
    """
    step = max(1, int(-100 / math.log10(decay)))          # keeps weights within 1e100
    fades_in = math.ceil(math.log(5e-324) / math.log(decay)) + step
    inside = F.row_number().over(Window.partitionBy(*keys, "_blk").orderBy(*order)) - 1
    d = df.withColumn("_blk", block).withColumn("_at", inside).withColumn(
        "_part", F.floor(F.col("_at") / step)).withColumn("_at", F.col("_at") % step)
    stretch = [*keys, "_blk", "_part"]
    so_far = Window.partitionBy(*stretch).orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weight = lambda rows: F.pow(F.lit(decay), rows)
    for value, out in values.items():
        grown = F.coalesce(F.col(value).cast("double"), F.lit(0.0)) * weight(-F.col("_at"))
        d = d.withColumn(out, F.sum(grown).over(so_far) * weight(F.col("_at")))
    sums = list(values.values())
    ends = d.groupBy(*stretch).agg(F.count(F.lit(1)).alias("_n"), F.max_by(F.struct(*sums), "_at").alias("_end"))
    along = Window.partitionBy(*keys)
    ends = ends.withColumn("_rows", F.sum("_n").over(
        along.orderBy("_blk", "_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    ends = ends.withColumn("_earlier", F.collect_list(F.struct("_rows", "_end")).over(
        along.orderBy("_rows").rangeBetween(-fades_in, -1)))

    def carried(out: str) -> Column:
        return F.aggregate("_earlier", F.lit(0.0), lambda total, e: total + e["_end"][out] * weight(
            F.col("_rows") - F.col("_n") - e["_rows"])).alias(f"_carry_{out}")

    d = _join_null_safe(d, ends.select(*stretch, *map(carried, sums)), stretch)
    for out in sums:
        d = d.withColumn(out, F.col(out) + F.col(f"_carry_{out}") * weight(F.col("_at") + 1))
    return d.drop("_blk", "_part", "_at", *[f"_carry_{out}" for out in sums])
