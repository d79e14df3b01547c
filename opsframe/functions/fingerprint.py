"""Statement fingerprints: the literal-free shape of a SQL statement.

Statements that differ only in their literals share a fingerprint, so a workload
of millions of statements becomes a few hundred classes. Two scans do most of
the work. The first recognises quoted strings and comments together, so that
neither is mistaken for the other, and drops the comments. The second puts ``?``
in place of every literal. What remains is short, regular text, in which lists,
repeated union arms, limits and sort directions are brought to one form.

All of it is Spark string expressions, evaluated on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns that Java and Python read alike. A backslash escapes the next character.
STRING = r"""(?:'[^'\\]*+(?:\\[\s\S][^'\\]*+)*+'|"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+")"""
# Group 1 is what stays: strings, and comments that hold code for the server.
STRING_OR_COMMENT = rf"({STRING}|/\*![\s\S]*?\*/)|/\*[\s\S]*?\*/|(?:--(?=\s|$)|#)[^\r\n]*"
# Numbers may have a sign, a fraction, an exponent or hexadecimal digits, and may
# end a name. A prefix such as the x of x'1F' belongs to the literal.
LITERAL = rf"[xb.]?(?:{STRING}|[0-9+-][0-9a-f.xb+-]*)"
# One parenthesised list, with calls inside it up to five deep.
TUPLE = r"\([^()]*+\)"
for _ in range(5):
    TUPLE = rf"\([^()]*+(?:{TUPLE}[^()]*+)*+\)"

DUMP_START = "SELECT /*!40001 SQL_NO_CACHE */ * FROM `"
ADMIN_START = "administrator command: "


def without_comments(sql: Column) -> Column:
    """Statement text without comments, except ``/*! */``; strings stay whole."""
    has_comment = sql.contains("/*") | sql.contains("--") | sql.contains("#")
    return F.when(has_comment, F.regexp_replace(sql, STRING_OR_COMMENT, "$1")).otherwise(sql)


def _where(text: Column, word: str, change: Callable[[Column], Column]) -> Column:
    """Apply ``change`` to texts with ``word`` only. The text is bound to a variable,
    so that the steps before are evaluated once."""
    return F.get(F.transform(F.array(text), lambda t: F.when(t.contains(word), change(t)).otherwise(t)), F.lit(0))


def _fold_unions(text: Column) -> Column:
    """Compare each union arm with the one before it, and keep one of equal arms.

    What follows the last arm, such as an order, stays behind the mark.
    """
    def add(done: Column, arm: Column) -> Column:
        joint = F.regexp_extract(arm, "^union(?: all)? ", 0)
        query = F.substr(arm, F.length(joint) + 1)
        rest = F.substr(query, F.length(done["query"]) + 1)
        equal = query.startswith(done["query"]) & ~rest.rlike(r"^[\w.?]")
        mark = F.concat(F.lit(" /*repeat "), F.rtrim(joint), F.lit("*/"))
        return F.when(equal & (rest == ""), F.struct(done["text"].alias("text"), done["query"].alias("query"), mark.alias("mark"))).when(
            equal, F.struct(F.concat(done["text"], mark, rest).alias("text"), query.alias("query"), F.lit("").alias("mark"))).otherwise(
            F.struct(F.concat(done["text"], done["mark"], F.lit(" "), arm).alias("text"), query.alias("query"), F.lit("").alias("mark")))

    arms = F.split(text, r" (?=union (?:all )?select )")
    first = F.struct(F.get(arms, F.lit(0)).alias("text"), F.get(arms, F.lit(0)).alias("query"), F.lit("").alias("mark"))
    return F.aggregate(F.slice(arms, 2, F.size(arms)), first, add, lambda done: F.concat(done["text"], done["mark"]))


def _plain_order(text: Column) -> Column:
    """Drop the default direction from the items behind the first ORDER BY."""
    items = F.instr(text, "order by ")
    return F.when(items == 0, text).otherwise(F.concat(
        F.substr(text, F.lit(1), items), F.regexp_replace(F.substr(text, items + 1), r" asc\b", "")))


def _one_form(text: Column) -> Column:
    """Collapse what literal-free, lower-case text can still say in several ways."""
    for word in ("true", "false", "null"):
        text = _where(text, word, lambda t, word=word: F.regexp_replace(t, rf"\b{word}\b", "?"))
    text = _where(text, "value", lambda t: F.regexp_replace(
        t, rf"^((?:insert|replace) .*?\bvalues? ?{TUPLE}) ?, ?\(.*$", "$1"))
    text = F.regexp_replace(text, r"\b(in|values?) ?\([ ?,]*\)(?: ?, ?\([ ?,]*\))*", "$1(?+)")
    text = _where(text, " union ", _fold_unions)
    text = _where(text, "limit ", lambda t: F.regexp_replace(t, r"\blimit \?(?: ?, ?\?| offset \?)", "limit ?"))
    text = F.regexp_replace(text, r"^use \S+$", "use ?")
    return _where(text, " asc", _plain_order)


def fingerprint(sql: Column) -> Column:
    """Fingerprint of the statement text in column ``sql`` (NULL stays NULL)."""
    shape = F.regexp_replace(without_comments(sql), LITERAL, "?")
    shape = _one_form(F.lower(F.trim(F.regexp_replace(shape, r"\s+", " "))))
    procedure = F.regexp_extract(sql, r"^\s*((?i:call)\s+[^\s(]+)\(", 1)
    return (F.when(sql.startswith(DUMP_START), F.lit("mysqldump"))
            .when(sql.startswith(ADMIN_START), sql)
            .when(procedure != "", F.lower(procedure))
            .otherwise(shape))


def class_id(fp: Column) -> Column:
    """Class id of a fingerprint: its MD5 digest as 32 upper-case hex digits."""
    return F.upper(F.md5(fp))


def with_fingerprint(df: DataFrame, sql_col: str = "sql_text", fp_col: str = "fingerprint",
                     id_col: str | None = "class_id") -> DataFrame:
    """Add the fingerprint of ``sql_col`` and, unless ``id_col`` is None, its class id."""
    out = df.withColumn(fp_col, fingerprint(F.col(sql_col)))
    return out.withColumn(id_col, class_id(F.col(fp_col))) if id_col else out
