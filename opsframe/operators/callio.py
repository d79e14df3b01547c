"""Time and bytes of file work, from traces of system calls.

A trace line names a thread, a time and a call with its result and duration:
``71 1709769600.25 pread64(12, ""..., 16384, 0) = 16384 <0.000120>``. A call that
another thread interrupts takes two lines, ``<unfinished ...>`` and ``resumed``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsframe.plans.common import materialize
from opsframe.plans.sequences import carry_forward_blocked

OPENING = ("open", "openat", "creat")
MOVING = ("read", "pread64", "readv", "preadv", "write", "pwrite64", "writev", "pwritev")
FLUSHING = ("fsync", "fdatasync", "ftruncate", "fallocate", "lseek")


def read_calls(lines: DataFrame) -> DataFrame:
    """Finished calls of trace lines ``(file_name, line_no, line)``.

    ``call, arguments, result, seconds`` stand at the line where the call ended.
    Lines that are no call, and calls that never end, give no row.
    """
    line = F.col("line")
    seen = lines.select("file_name", "line_no", line, F.regexp_extract(line, r"^\s*(\d+)\s", 1).alias("thread"),
                        line.contains("<unfinished").alias("starts"), line.rlike(r"<\.\.\. \w+ resumed").alias("ends"))
    # Only interrupted calls need the line before: a thread has one call at a time.
    before = F.lag(F.struct("line", "starts")).over(Window.partitionBy("file_name", "thread").orderBy("line_no"))
    resumed = (seen.where(F.col("starts") | F.col("ends")).withColumn("before", before)
               .where(F.col("ends") & F.col("before.starts"))
               .withColumn("line", F.concat(F.regexp_replace("before.line", r"\s*<unfinished.*$", ""),
                                            F.regexp_replace("line", r"^.*?resumed>?\s*", ""))))
    whole = seen.where(~F.col("starts") & ~F.col("ends")).select("file_name", "line_no", "thread", "line").unionByName(
        resumed.select("file_name", "line_no", "thread", "line"))
    part = lambda pattern: F.nullif(F.regexp_extract("line", pattern, 1), F.lit(""))
    return whole.select(
        "file_name", "line_no", "thread", part(r"([a-z_]\w*)\(").alias("call"), part(r"\((.*)\)\s*=").alias("arguments"),
        part(r".*\)\s*=\s*(-?\d+)").cast("long").alias("result"), part(r"<(\d+\.\d+)>\s*$").cast("double").alias("seconds"),
    ).where(F.col("call").isNotNull() & F.col("result").isNotNull())


def with_paths(calls: DataFrame) -> DataFrame:
    """Add the ``path`` each call works on: that of the latest open of its descriptor.

    A descriptor that was closed since, or opened before the trace began, has none.
    """
    opens, fails = F.col("call").isin(*OPENING), F.col("result") < 0
    named = F.regexp_extract("arguments", r'"([^"]*)"', 1)
    descriptor = F.when(opens, F.col("result")).otherwise(F.regexp_extract("arguments", r"^(\d+)", 1).try_cast("long"))
    marked = calls.withColumn("descriptor", descriptor).withColumn(
        "opened", F.when(opens & ~fails, named).when((F.col("call") == "close") & ~fails, F.lit("")))
    # Failed opens have no descriptor, so they keep their own name.
    done = marked.where(~(opens & fails))
    carried = carry_forward_blocked(done, ["file_name", "descriptor"], "line_no", "opened", "path")
    failed = marked.where(opens & fails).withColumn("path", named)
    return carried.unionByName(failed).withColumn("path", F.nullif("path", F.lit(""))).drop("opened", "descriptor")


def io_profile(calls: DataFrame, by: Sequence[str] = ("file_name", "path", "call")) -> DataFrame:
    """Calls, failed calls, bytes moved and seconds of file calls, ``by`` trace file,
    path and call or by other columns of ``calls``.

    The calls are stored first, as finding their paths takes several passes over them.
    """
    moved = F.when(F.col("call").isin(*MOVING) & (F.col("result") > 0), F.col("result")).otherwise(0)
    kept = {"file_name", "line_no", "call", "arguments", "result", "seconds", *by} - {"path"}
    stored = materialize(calls.select(*[c for c in calls.columns if c in kept]), "calls")
    return (with_paths(stored).where(F.col("call").isin(*OPENING, *MOVING, *FLUSHING))
            .groupBy(*by)
            .agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.col("result") < 0).alias("failed"),
                 F.sum(moved).alias("bytes"), F.sum("seconds").alias("seconds")))
