"""Restart-safe results for Structured Streaming jobs without a table format.

Each micro-batch writes its own output, and nothing else, to the folder
``batch=<id>``. After a stop at any point Spark runs the same batch again from
the same offsets and state, and the folder is written anew. No other folder is
touched, so nothing is lost or repeated. Readers combine the batches: all rows,
the newest row of each key, or the newest batch. The streaming checkpoint lies
beside the batches, under the shared folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def batch_writer(root: str, change: Callable[[DataFrame], DataFrame] = lambda batch: batch
                 ) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` target that keeps ``change(batch)`` in the batch's folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        change(batch).write.mode("overwrite").parquet(f"{root}/batch={batch_id}")

    return write


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows written under ``root``, with the number of their ``batch``.

    No rows if no batch has run yet, or none has written any. Any other failure
    to read is an error.
    """
    try:
        found = spark.read.schema(StructType(schema.fields).add("batch", "long")).parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(0))
    return found.select(*schema.names, "batch")


def newest_rows(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the latest batch for each key."""
    rest = [c for c in batches.columns if c not in keys and c != "batch"]
    return (batches.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch").alias("row"))
            .select(*keys, "row.*"))


def newest_batch(batches: DataFrame) -> DataFrame:
    """The rows of the latest batch, for streams that repeat their whole result."""
    last = batches.agg(F.max("batch").alias("batch"))
    return batches.join(last, "batch").drop("batch")


def run_until_caught_up(writer) -> None:
    """Start a configured ``DataStreamWriter`` on everything available, wait
    for it to finish and surface any failure."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def with_event_time(df: DataFrame, col: str) -> DataFrame:
    """Watermarks need a ``timestamp`` column (not ``timestamp_ntz``)."""
    return df.withColumn(col, F.col(col).cast("timestamp"))
