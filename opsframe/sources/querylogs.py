"""Readers of raw statement logs shipped as text lines.

Input is a line table ``(host, source, file_name, line_no, line)``. Lines are
assigned to records by carrying the record's first line number forward in
line order within each file (in bounded blocks, see
``plans.sequences.carry_forward_blocked``), then each record's lines are
gathered and its headers parsed with regular expressions. Line text can also
be read straight from files with ``read_log_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsframe.plans.common import distinct_by, materialize
from opsframe.plans.sequences import carry_forward_blocked

FILE_KEY = ["file_name", "line_no"]

# Slow-log header and body line shapes.
TIME_LINE = r"^# Time: (\S+)"
USER_HOST_LINE = r"^# User@Host: ([^\[]*)\[[^\]]*\] @ (.*)$"
LAST_BRACKETS = r"\[([^\]]*)\][^\[]*$"
THREAD_ID = r"\bId:\s*(\S+)"
STATS_LINE = r"^# Query_time: "
STAT = r"{name}: (\S+)"
USE_LINE = r"^use ([^;\s]+);?\s*$"
SET_TIMESTAMP = r"^SET timestamp=\d+;?\s*$"
ADMIN_LINE = r"^# administrator command: (.*?);?\s*$"
BANNER = r"(, Version: .* started with:$)|(^Tcp port: )|(^Time\s+Id\s+Command)"


def read_log_files(spark: SparkSession, path: str, host_from_name: str | None = None) -> DataFrame:
    """Lines of text files under ``path`` as ``(file_name, line_no, line)``.

    Each file is read whole so its lines keep their order (rotated log files
    are bounded in size).
    """
    files = spark.read.text(path, wholetext=True).withColumn(
        "file_name", F.input_file_name())
    lines = files.select("file_name", F.posexplode(F.split("value", "\n")).alias("pos", "line"))
    out = lines.select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")
    if host_from_name:
        out = out.withColumn("host", F.regexp_extract("file_name", host_from_name, 1))
    return out


def _num(text_col, pattern):
    raw = F.regexp_extract(text_col, pattern, 1)
    return F.nullif(raw, F.lit(""))


def slow_log_records(log_lines: DataFrame) -> DataFrame:
    """Slow-log records with parsed headers and a ``valid`` flag.

    A record starts at a ``# Time:`` line, or at ``# User@Host:`` when no
    ``# Time:`` line is right before it, and runs to the next record. Server
    banners belong to no record. The schema is the one from ``use db;`` in
    the record or the last earlier one of the file. Lines starting with ``#``
    are headers up to the record's first other line, and statement text after it.
    """
    lines = distinct_by(log_lines.where(F.col("source") == "slow"), FILE_KEY).select(
        "host", "file_name", "line_no", "line")
    is_time = F.col("line").rlike(TIME_LINE)
    prev = lines.select("file_name", (F.col("line_no") + 1).alias("line_no"),
                        F.col("line").rlike(TIME_LINE).alias("_prev_time"))
    l = lines.join(prev, FILE_KEY, "left")
    start = is_time | (F.col("line").rlike(r"^# User@Host:")
                       & ~F.coalesce(F.col("_prev_time"), F.lit(False)))
    l = l.withColumn("_start", F.when(start, F.col("line_no")))
    l = l.withColumn("_use", F.regexp_extract("line", USE_LINE, 1))
    l = l.withColumn("_use", F.when(F.col("_use") != "", F.col("_use")))
    l = carry_forward_blocked(l, ["file_name"], "line_no", "_start", "record")
    l = carry_forward_blocked(l, ["file_name"], "line_no", "_use", "_db")
    l = l.where(F.col("record").isNotNull() & ~F.col("line").rlike(BANNER))

    line = F.col("line")
    admin = F.regexp_extract(line, ADMIN_LINE, 1)
    body = (F.when(line.rlike(ADMIN_LINE), F.concat(F.lit("administrator command: "), admin))
             .when(line.rlike(USE_LINE) | line.rlike(SET_TIMESTAMP), F.lit(None))
             .otherwise(line))
    stats = F.when(line.rlike(STATS_LINE), line)
    uh = F.when(line.rlike(r"^# User@Host:"), line)
    rec = l.groupBy("host", "file_name", "record").agg(
        F.max(F.when(is_time, F.regexp_extract(line, TIME_LINE, 1))).alias("_ts"),
        F.max(uh).alias("_uh"), F.max(stats).alias("_stats"),
        F.max_by("_db", "line_no").alias("db"),
        F.min(F.when(~line.startswith("# "), F.col("line_no"))).alias("_after_headers"),
        F.array_sort(F.collect_list(F.when(body.isNotNull(), F.struct("line_no", body.alias("t")))))
         .alias("_body"))
    rec = rec.withColumn("_body", F.filter("_body", lambda x: ~x["t"].startswith("# ") | F.coalesce(
        x["line_no"] > F.col("_after_headers"), F.lit(False))))
    text = F.array_join(F.transform("_body", lambda x: x["t"]), "\n")
    text = F.regexp_replace(text, r";\s*$", "")
    out = rec.select(
        "file_name", F.col("record").alias("line_no"), "host",
        F.try_to_timestamp("_ts").alias("ts"),
        F.trim(F.regexp_extract("_uh", USER_HOST_LINE, 1)).alias("user_name"),
        F.nullif(F.regexp_extract(F.regexp_extract("_uh", USER_HOST_LINE, 2), LAST_BRACKETS, 1),
                 F.lit("")).alias("client_host"),
        _num(F.col("_uh"), THREAD_ID).alias("_thread"),
        "db",
        _num(F.col("_stats"), STAT.format(name="Query_time")).alias("_qt"),
        _num(F.col("_stats"), STAT.format(name="Lock_time")).alias("_lt"),
        _num(F.col("_stats"), STAT.format(name="Rows_sent")).alias("_rs"),
        _num(F.col("_stats"), STAT.format(name="Rows_examined")).alias("_re"),
        F.when(F.size("_body") > 0, text).alias("sql_text"))
    typed = out.select(
        "file_name", "line_no", "host", "ts", "user_name", "client_host",
        F.col("_thread").try_cast("long").alias("thread_id"), "db",
        F.col("_qt").try_cast("double").alias("query_time"),
        F.col("_lt").try_cast("double").alias("lock_time"),
        F.col("_rs").try_cast("long").alias("rows_sent"),
        F.col("_re").try_cast("long").alias("rows_examined"), "sql_text",
        "_thread", "_qt", "_lt", "_rs", "_re")
    bad = F.lit(False)
    for raw, typed_col in (("_thread", "thread_id"), ("_qt", "query_time"), ("_lt", "lock_time"),
                           ("_rs", "rows_sent"), ("_re", "rows_examined")):
        bad = bad | (F.col(raw).isNotNull() & F.col(typed_col).isNull())
    return typed.withColumn("valid", ~bad).drop("_thread", "_qt", "_lt", "_rs", "_re")


SLOW_COLUMNS = ["file_name", "line_no", "host", "ts", "user_name", "client_host", "thread_id",
                "db", "query_time", "lock_time", "rows_sent", "rows_examined", "sql_text"]


def read_slow_log(log_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(events, rejects)``: parsed records, and records whose header
    numbers do not parse, with their file and line. The lines are parsed once,
    into a table that both read."""
    rec = materialize(slow_log_records(log_lines), "slow-log-records")
    return (rec.where("valid").select(*SLOW_COLUMNS),
            rec.where(~F.col("valid")).select("file_name", "line_no", "host"))


GENERAL_HEADER = r"^(\d{4}-\d\d-\d\dT\S+)\t\s*(\d+) ([A-Za-z][A-Za-z ]*?)\t(.*)$"


def read_general_log(log_lines: DataFrame) -> DataFrame:
    """Statements of a general query log, with each connection's schema.

    A header is ``time<TAB>thread command<TAB>argument``; other lines
    continue the previous header's argument. The schema of a thread is the
    latest earlier ``Connect ... on db`` or ``Init DB`` of that thread in the
    same file. Query time is zero: the general log does not measure it.
    """
    lines = distinct_by(log_lines.where(F.col("source") == "general"), FILE_KEY).select(
        "host", "file_name", "line_no", "line")
    hdr = F.col("line").rlike(GENERAL_HEADER)
    banner = F.col("line").rlike(BANNER)
    l = lines.withColumn("_h", F.when(hdr, F.col("line_no")))
    l = carry_forward_blocked(l, ["file_name"], "line_no", "_h", "entry")
    l = l.where(F.col("entry").isNotNull() & (hdr | ~banner))
    part = lambda i: F.regexp_extract("line", GENERAL_HEADER, i)
    ent = l.groupBy("host", "file_name", "entry").agg(
        F.max(F.when(hdr, F.struct(part(1).alias("ts"), part(2).alias("thread"),
                                   F.trim(part(3)).alias("command"), part(4).alias("arg"))))
         .alias("_hd"),
        F.array_sort(F.collect_list(F.when(~hdr, F.struct("line_no", "line")))).alias("_cont"))
    arg = F.concat_ws("\n", F.col("_hd.arg"), F.array_join(F.transform("_cont", lambda x: x["line"]), "\n"))
    arg = F.when(F.size("_cont") > 0, arg).otherwise(F.col("_hd.arg"))
    e = ent.select("host", "file_name", F.col("entry").alias("line_no"),
                   F.try_to_timestamp(F.col("_hd.ts")).alias("ts"),
                   F.col("_hd.thread").cast("long").alias("thread_id"),
                   F.col("_hd.command").alias("command"), arg.alias("arg"))
    connect_db = F.regexp_extract("arg", r"\son[ \t]+(?!using\b)(\S+)", 1)
    schema = (F.when((F.col("command") == "Connect") & (connect_db != ""), connect_db)
               .when(F.col("command") == "Init DB", F.trim("arg")))
    e = e.withColumn("_db", schema)
    w = (Window.partitionBy("file_name", "thread_id").orderBy("line_no")
         .rowsBetween(Window.unboundedPreceding, -1))
    e = e.withColumn("db", F.last("_db", ignorenulls=True).over(w))
    return (e.where(F.col("command") == "Query")
             .select("file_name", "line_no", "host", "ts", "thread_id", "db",
                     F.col("arg").alias("sql_text"), F.lit(0.0).alias("query_time")))
