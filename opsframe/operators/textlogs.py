"""Whole-text work on shipped log lines: redaction and search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.functions.fingerprint import fingerprint

# A host name: one or more labels of ASCII letters, digits or inner hyphens,
# each followed by a dot, then a run of letters. An IPv4 address: four groups
# of one to three digits joined by dots.
HOST_NAME = r"(?:[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?\.)+[A-Za-z]+"
IPV4 = r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}"
# Phrases that start embedded SQL, matched case-insensitively.
SQL_START = (r"(?i)(CREATE TABLE|CREATE VIEW|CREATE DEFINER|DROP DATABASE|DROP TABLE|DROP VIEW|"
             r"DROP DEFINER|INSERT INTO|REPLACE INTO|UPDATE|SELECT.*?FROM|SET |SHOW TABLES|"
             r"SHOW DATABASES|COMMIT|LOAD DATA)")


def redact(line):
    """Replace host names and IPv4 addresses with 'hostname', then replace
    embedded SQL (from its first keyword to the end) with its fingerprint."""
    masked = F.regexp_replace(line, f"{IPV4}|{HOST_NAME}", "hostname")
    at = F.regexp_instr(masked, F.lit(SQL_START))
    tail_sql = F.substring(masked, at, 1 << 30)
    prefix = F.when(at > 1, F.substring(masked, 1, at - 1)).otherwise(F.lit(""))
    return F.when(at > 0, F.concat(prefix, fingerprint(tail_sql))).otherwise(masked)


def redact_lines(lines: DataFrame) -> DataFrame:
    """Every distinct line, redacted."""
    d = lines.dropDuplicates(["file_name", "line_no"])
    return d.select("file_name", "line_no", redact(F.col("line")).alias("redacted"))


WORD_SPLIT = r"[^\p{L}\p{N}_]+"


def words(text) -> F.Column:
    """Lower-case words: maximal runs of Unicode letters, digits and '_'."""
    return F.split(F.lower(text), WORD_SPLIT)


def search_lines(lines: DataFrame, all_words: Sequence[str] = ("galera", "vote"),
                 substring: str = "Duplicate entry") -> DataFrame:
    """Lines with all of ``all_words`` as whole words (mode 'words') and
    lines containing ``substring`` exactly (mode 'substring'). The scan reads
    every line; there is no index."""
    d = lines.dropDuplicates(["file_name", "line_no"])
    w = words(F.col("line"))
    has_all = F.lit(True)
    for x in all_words:
        has_all = has_all & F.array_contains(w, x.lower())
    a = d.where(has_all).select(F.lit("words").alias("mode"), "file_name", "line_no")
    b = d.where(F.col("line").contains(substring)).select(
        F.lit("substring").alias("mode"), "file_name", "line_no")
    return a.unionByName(b)
