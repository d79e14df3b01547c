"""Load the operational tables of a folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "query_log", "log_lines", "profiler_docs", "spans", "metric_samples",
    "session_polls", "accounts_primary", "accounts_replica", "account_changes",
    "index_catalog", "server_configs", "site_log", "lock_polls", "plan_rows",
    "cluster_lines", "span_bursts",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``.

    Parquet keeps column pruning and filter pushdown, so callers select and
    filter right after this and the scan reads only what they use.
    """
    return spark.read.parquet(table_path(base, name))


def read_table_stream(spark: SparkSession, base: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of its files, in arrival order.

    The schema is taken from the stored table, so the stream is declared, not
    inferred per batch.
    """
    schema = read_table(spark, base, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Streams take a single file only by a pattern; it finds a folder of files as well.
    return reader.parquet(table_path(base, f"{{{name}}}"))
