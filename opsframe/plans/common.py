"""Plan shapes shared by many operators.

* ``distinct_by``: one row per key where the input promises that rows with an
  equal key are copies (re-read log records, redelivered messages).
* ``materialize``: cut lineage by writing a table into the shared folder, so
  an intermediate result is computed once, its size is known, and a lost
  executor does not force recomputation from the raw scan.
* ``join_small``: broadcast the small side of a join only after checking its
  rows and bytes, and fall back to a shuffle join beyond the limits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Most rows and bytes a side may have to be broadcast by ``join_small``.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 128 << 20


def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per ``keys``; rows with equal keys must be copies.

    Select only the columns you need *before* calling this: the shuffle
    carries every column of ``df``.
    """
    return df.dropDuplicates(list(keys))


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once into a Parquet table under the shared checkpoint
    folder and read it back, cutting lineage.

    Writing Parquet computes the plan a single time (an eager RDD checkpoint
    would compute it twice unless cached), stores it columnar, and leaves a
    table any executor can re-read after a failure.
    """
    from opsframe.session import run_dir
    path = f"{run_dir(df.sparkSession, name)}/data"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes in memory: 16 a column, and what texts and
    nested values hold."""
    total = F.lit(16 * len(df.columns))
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            total = total + F.coalesce(F.octet_length(df[field.name]), F.lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            total = total + F.coalesce(F.octet_length(F.to_json(F.struct(df[field.name]))), F.lit(0))
    return total


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only if it is small.

    ``small`` should be materialized (or cheap to read): its rows and bytes are
    added up to decide. Beyond either limit the join is left to a shuffle join,
    with adaptive execution splitting skewed partitions.
    """
    rows, size = small.agg(F.count(F.lit(1)), F.coalesce(F.sum(row_bytes(small)), F.lit(0))).first()
    if rows <= max_rows and size <= max_bytes:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp (sessions run in UTC)."""
    return F.to_date(ts)


def hour_start(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact seconds between two timestamps, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
