"""Readers of operational text formats: SQL scripts, DDL dumps, device
counter snapshots, structured JSON logs, decoded binary logs, and packet
request/response pairing.

Each reader is a Spark job over text read from files (``spark.read.text``,
which splits large files between tasks) or over a line table; parsing is
regular expressions over columns, so it runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsframe.plans.sequences import carry_forward_blocked, islands

def _read_records(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Text between separators: ``file_name, value``, and the place of each
    record as ``_split`` (where its part of the file starts) and ``_at``
    (ascending within that part)."""
    return spark.read.text(path, lineSep=separator).select(
        F.input_file_name().alias("file_name"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_at"), "value")


def _numbered(records: DataFrame, order: Sequence[str], out: str) -> DataFrame:
    """Number the records of each file from 1, in file order.

    Windows run within one part of a file; a small table with the number of
    records in each part gives where its numbers start.
    """
    part = ["file_name", "_split"]
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = records.groupBy(*part).agg(F.count(F.lit(1)).alias("_n")).select(
        *part, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*part).orderBy(*order))
    return (records.withColumn("_inside", inside).join(starts, part)
                   .withColumn(out, F.col("_before") + F.col("_inside"))
                   .drop("_split", "_before", "_inside", *order))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path``: ``file_name, line_no, line``.

    Ids ascend by one within a part of a file, so a line's number follows from the
    first id and the number of earlier lines of its part, and no line is moved.
    """
    lines, part = _read_records(spark, path, "\n"), ["file_name", "_split"]
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first")).select(
        *part, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_shift"))
    return lines.join(F.broadcast(starts), part).select(
        "file_name", (F.col("_at") + F.col("_shift")).alias("line_no"), F.col("value").alias("line"))


# Statements end with ';' at the end of a line (spaces allowed before the
# line break), as script dumps write them. Splitting on that boundary keeps
# semicolons inside a line (in literals or comments) within their statement.
# Files are read by the plain form; the pattern finds the others, and the ';'
# that ends a file without a line break.
PLAIN_END = ";\n"
STATEMENT_END = r";[ \t]*(?:\r?\n|$)"


def read_statements(spark: SparkSession, path: str) -> DataFrame:
    """Statements of the SQL script files under ``path``: ``file_name,
    statement_no, sql_text`` (trimmed of all white space, blank ones dropped)."""
    parts = _read_records(spark, path, PLAIN_END).select(
        "file_name", "_split", "_at", F.posexplode(F.split("value", STATEMENT_END)).alias("_pos", "s"))
    parts = parts.withColumn("sql_text", F.btrim("s", F.lit(" \t\r\n"))).where(F.col("sql_text") != "").drop("s")
    return _numbered(parts, ["_at", "_pos"], "statement_no").select(
        "file_name", F.col("statement_no").cast("int").alias("statement_no"), "sql_text")


CREATE = r"(?is)^\s*create\s+table\s+(?:if\s+not\s+exists\s+)?`?([\w$]+)`?\s*\((.*)\)[^)]*$"
COLUMN = r"^\s*`([^`]+)`\s+([a-zA-Z]+(?:\([^)]*\))?)(.*)$"
KEY = r"(?i)^\s*(PRIMARY KEY|UNIQUE KEY|UNIQUE INDEX|FULLTEXT KEY|FULLTEXT INDEX|KEY|INDEX)\s*(?:`([^`]+)`)?\s*\(([^)]*)\)"
FOREIGN = r"(?i)^\s*CONSTRAINT\s+`([^`]+)`\s+FOREIGN KEY\s*\(([^)]*)\)\s*REFERENCES\s+`?([\w$.]+)`?\s*\(([^)]*)\)"


def _names(list_text):
    return F.transform(F.split(list_text, ","), lambda c: F.regexp_replace(F.trim(c), "`", ""))


def parse_ddl(statements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(columns, keys)`` of canonical CREATE TABLE statements.

    ``columns``: file_name, table_name, column_name, column_type, nullable.
    ``keys``: file_name, table_name, index_name, index_kind (PRIMARY, UNIQUE,
    INDEX, FULLTEXT, FOREIGN), key_columns, ref_table, ref_columns.
    """
    t = (statements.where(F.col("sql_text").rlike(CREATE))
                   .select("file_name", F.regexp_extract("sql_text", CREATE, 1).alias("table_name"),
                           F.regexp_extract("sql_text", CREATE, 2).alias("_body")))
    lines = t.select("file_name", "table_name",
                     F.explode(F.split("_body", r",\s*\n")).alias("_l"))
    cols = (lines.where(F.col("_l").rlike(COLUMN))
                 .select("file_name", "table_name",
                         F.regexp_extract("_l", COLUMN, 1).alias("column_name"),
                         F.lower(F.regexp_extract("_l", COLUMN, 2)).alias("column_type"),
                         ~F.upper(F.regexp_extract("_l", COLUMN, 3)).contains("NOT NULL")
                         .alias("nullable")))
    kind_txt = F.upper(F.regexp_extract("_l", KEY, 1))
    kind = (F.when(kind_txt == "PRIMARY KEY", "PRIMARY")
             .when(kind_txt.startswith("UNIQUE"), "UNIQUE")
             .when(kind_txt.startswith("FULLTEXT"), "FULLTEXT").otherwise("INDEX"))
    keys = (lines.where(F.col("_l").rlike(KEY))
                 .select("file_name", "table_name",
                         F.when(kind == "PRIMARY", F.lit("PRIMARY"))
                          .otherwise(F.regexp_extract("_l", KEY, 2)).alias("index_name"),
                         kind.alias("index_kind"), _names(F.regexp_extract("_l", KEY, 3)).alias("key_columns"),
                         F.lit(None).cast("string").alias("ref_table"),
                         F.lit(None).cast("array<string>").alias("ref_columns")))
    fks = (lines.where(F.col("_l").rlike(FOREIGN))
                .select("file_name", "table_name", F.regexp_extract("_l", FOREIGN, 1).alias("index_name"),
                        F.lit("FOREIGN").alias("index_kind"),
                        _names(F.regexp_extract("_l", FOREIGN, 2)).alias("key_columns"),
                        F.regexp_extract("_l", FOREIGN, 3).alias("ref_table"),
                        _names(F.regexp_extract("_l", FOREIGN, 4)).alias("ref_columns")))
    return cols, keys.unionByName(fks)


# Device counter snapshots: a "TS <epoch seconds>" line, then one line per
# device: major minor name and 11, 15 or 17 counters (14, 18 or 20 fields).
SNAPSHOT_STAMP = r"^TS\s+([0-9]+(?:\.[0-9]+)?)"
COUNTER_NAMES = ("reads", "reads_merged", "sectors_read", "read_ms", "writes", "writes_merged",
                 "sectors_written", "write_ms", "in_flight", "io_ms", "weighted_io_ms",
                 "discards", "discards_merged", "sectors_discarded", "discard_ms",
                 "flushes", "flush_ms")


def read_counter_snapshots(lines: DataFrame) -> DataFrame:
    """Counter table from snapshot lines ``(file_name, line_no, line)``:
    one row per device line with the stamp of the latest ``TS`` line before
    it in the file. Lines of other shapes are skipped."""
    l = lines.withColumn("_stamp", F.regexp_extract("line", SNAPSHOT_STAMP, 1))
    l = l.withColumn("_stamp", F.when(F.col("_stamp") != "", F.col("_stamp").cast("double")))
    l = carry_forward_blocked(l, ["file_name"], "line_no", "_stamp", "_ts")
    f = F.split(F.trim("line"), r"\s+")
    dev = l.where(F.col("_stamp").isNull() & F.size(f).isin(14, 18, 20) & F.col("_ts").isNotNull())
    out = [F.col("file_name"), F.timestamp_micros((F.col("_ts") * 1e6).cast("long")).alias("ts"),
           f[2].alias("device"), F.size(f).alias("fields")]
    for i, name in enumerate(COUNTER_NAMES):
        out.append(F.when(F.size(f) > 3 + i, f[3 + i].try_cast("long")).alias(name))
    return dev.select(*out)


LEVELS = {"DEBUG": 10, "INFO": 20, "WARN": 30, "WARNING": 30, "ERROR": 40, "FATAL": 50}


def read_json_logs(spark: SparkSession, path: str, schema: str,
                   min_level: str = "INFO") -> tuple[DataFrame, DataFrame]:
    """``(records, corrupt)`` of JSON-lines service logs read with a declared
    schema: records at or above ``min_level``, and the raw text of lines
    that are not valid records, routed aside.

    Lines are read as text and parsed with ``from_json`` in permissive mode,
    so a bad line becomes a corrupt-record value instead of failing the job."""
    lines = (spark.read.text(path).withColumn("file_name", F.input_file_name())
                  .where(F.trim("value") != ""))
    parsed = lines.withColumn("_r", F.from_json(
        "value", f"{schema}, _corrupt_record string",
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}))
    raw = parsed.select("file_name", "value", "_r.*")
    rank = F.lit(None).cast("int")
    for name, v in LEVELS.items():
        rank = F.when(F.upper("level") == name, F.lit(v)).otherwise(rank)
    good = (raw.where(F.col("_corrupt_record").isNull())
               .where(rank >= LEVELS[min_level.upper()]).drop("_corrupt_record", "value"))
    bad = (raw.where(F.col("_corrupt_record").isNotNull())
              .select("file_name", F.col("value").alias("_corrupt_record")))
    return good, bad


BINLOG_AT = r"^# at (\d+)\s*$"
# Labels of the numbers in an event's header line, by column.
BINLOG_LABELS = {"server_id": "server id ", "end_log_pos": "end_log_pos ", "thread_id": "thread_id=",
                 "exec_time": "exec_time=", "error_code": "error_code="}
BINLOG_TS = r"^SET TIMESTAMP=(\d+)(?:\.\d+)?/\*!\*/;\s*$"
BINLOG_USE = r"^use `?([^`;]+)`?/\*!\*/;\s*$"


def read_binlog_text(lines: DataFrame) -> DataFrame:
    """Query events of decoded binary-log text ``(file_name, line_no,
    line)``: position, server id, end position, thread, execution time,
    error code, time, schema and statement."""
    l = lines.withColumn("_at", F.when(F.col("line").rlike(BINLOG_AT), F.col("line_no")))
    l = carry_forward_blocked(l, ["file_name"], "line_no", "_at", "_ev").where(F.col("_ev").isNotNull())
    line = F.col("line")
    is_meta = (line.rlike(BINLOG_AT) | line.startswith("#") | line.rlike(BINLOG_TS)
               | line.rlike(r"^SET @@") | line.rlike(r"^/\*!") | line.rlike(r"^DELIMITER")
               | line.rlike(BINLOG_USE))
    is_head = line.startswith("#") & line.rlike(r"\sQuery\s") & line.contains(BINLOG_LABELS["thread_id"])
    ev = l.groupBy("file_name", "_ev").agg(
        F.max(F.when(line.rlike(BINLOG_AT), F.regexp_extract(line, BINLOG_AT, 1))).alias("pos"),
        F.max(F.when(is_head, line)).alias("_h"),
        F.max(F.when(line.rlike(BINLOG_TS), F.regexp_extract(line, BINLOG_TS, 1))).alias("_ts"),
        F.max(F.when(line.rlike(BINLOG_USE), F.regexp_extract(line, BINLOG_USE, 1))).alias("db"),
        F.array_sort(F.collect_list(F.when(~is_meta, F.struct("line_no", "line")))).alias("_body"))
    number = {name: F.regexp_extract("_h", label + r"(\d+)", 1).try_cast("int" if name == "error_code" else "long").alias(name)
              for name, label in BINLOG_LABELS.items()}
    sql = F.regexp_replace(F.array_join(F.transform("_body", lambda x: x["line"]), "\n"),
                           r"(?:\s*/\*!\*/;)?[\r\n]*$", "")
    return (ev.where(F.col("_h").isNotNull())
              .select("file_name", F.col("pos").cast("long").alias("pos"),
                      *number.values(),
                      F.timestamp_seconds(F.col("_ts").cast("long")).alias("ts"), "db",
                      sql.alias("sql_text")))


def pair_requests(packets: DataFrame, connection: Sequence[str] = ("client", "connection"),
                  ts: str = "ts", direction: str = "direction") -> DataFrame:
    """Timed requests from captured packets per connection: a run of request
    packets followed by a run of response packets is one request, from the
    first request packet to the last response packet. A run of requests
    with no response after it is dropped. Parallel requests of a client use
    connections of their own, so they are not mixed."""
    keys = list(connection)
    runs = islands(packets, keys, [ts], [direction], "_run")
    per = runs.groupBy(*keys, "_run").agg(
        F.first(direction).alias("_dir"), F.min(ts).alias("_first"), F.max(ts).alias("_last"),
        F.count(F.lit(1)).alias("_packets"))
    req = per.where(F.col("_dir") == "request")
    resp = per.where(F.col("_dir") == "response").select(
        *keys, (F.col("_run") - 1).alias("_run"), F.col("_last").alias("end_ts"),
        F.col("_packets").alias("response_packets"))
    return (req.join(resp, [*keys, "_run"])
               .select(*keys, F.col("_first").alias("start_ts"), "end_ts",
                       ((F.unix_micros("end_ts") - F.unix_micros("_first")) / 1e6).alias("elapsed_s"),
                       F.col("_packets").alias("request_packets"), "response_packets"))
