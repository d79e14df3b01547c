"""Anti-pattern checks over a statement corpus.

Each rule is a regular expression with a risk level, applied to the
lower-cased statement with white-space runs collapsed; all rules are counted
in one projection (``regexp_count``), then exploded to one row per finding.
Rules for table design look at DDL; the others at queries and writes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# id, group, risk (H, M, L or info), pattern; written for this library.
LINT_RULES: tuple[tuple[str, str, str, str], ...] = (
    ("multi_valued_attribute", "logical", "H", r"\b\w*_ids?\s+(?:varchar|text)\b"),
    ("self_reference", "logical", "H", r"\bparent_id\b.*\breferences\b"),
    ("no_primary_key", "logical", "M", r"^create table(?!.*\bprimary key\b)"),
    ("generic_id_key", "logical", "H", r"^create table.*\bid\s+(?:int|integer|bigint|serial)\b.*\bprimary key\s*\(\s*id\s*\)"),
    ("no_foreign_key", "logical", "M", r"^create table(?!.*\b(?:foreign key|references)\b)"),
    ("attribute_value_table", "logical", "M", r"^create table.*\b(?:attr|attribute|key)\w*\s+\w+.*\bvalue\w*\s+"),
    ("numbered_names", "logical", "M", r"^create table.*\b[a-z_]+[0-9]+\s+(?:int|varchar|text|date)"),
    ("imprecise_type", "physical", "M", r"\b(?:float|real|double)\b"),
    ("values_in_definition", "physical", "M", r"\benum\s*\(|\bcheck\s*\(.*\bin\s*\("),
    ("file_paths", "physical", "M", r"\b\w*(?:path|file_name|filename)\s+(?:varchar|text)\b"),
    ("too_many_indexes", "physical", "M", r"^(?:(?:.*?\b(?:index|key)\b){4})"),
    ("index_column_order", "physical", "L", r"\bcreate (?:unique )?index\b.*\(\s*\w+\s*,"),
    ("select_star", "query", "H", r"\bselect\s+\*"),
    ("join_without_equality", "query", "H", r"\bfrom\s+\w+(?:\s+\w+)?\s*,\s*\w+|\bjoin\b(?![^()]*\b(?:on|using)\b)"),
    ("null_comparison", "query", "info", r"(?:=|<>|!=)\s*null\b"),
    ("not_null_usage", "query", "info", r"\bnot\s+null\b"),
    ("string_concatenation", "query", "L", r"\|\||\bconcat\s*\("),
    ("group_by", "query", "L", r"\bgroup\s+by\b"),
    ("random_order", "query", "M", r"\border\s+by\s+rand\s*\(\s*\)"),
    ("leading_wildcard", "query", "M", r"\blike\s+'%"),
    ("long_statement", "query", "L", r"^.{500,}$"),
    ("many_joins", "query", "L", r"^(?:.*?\bjoin\b){6}"),
    ("many_distincts", "query", "L", r"^(?:.*?\bdistinct\b){6}"),
    ("implicit_insert_columns", "query", "L", r"\binsert\s+(?:ignore\s+)?into\s+[\w.`]+\s+values\b"),
    ("having_clause", "query", "L", r"\bhaving\b"),
    ("nested_selects", "query", "L", r"^(?:.*?\bselect\b){3}"),
    ("or_condition", "query", "L", r"\bwhere\b.*\bor\b"),
    ("union_usage", "query", "L", r"\bunion\b"),
    ("distinct_with_join", "query", "L", r"\bdistinct\b.*\bjoin\b"),
    ("readable_password", "application", "L", r"\bidentified\s+by\s+'|\bpassword\s*=\s*'"),
)

RISK_ORDER = {"H": 3, "M": 2, "L": 1, "info": 0}

# Words a rule's pattern cannot match without; a rule's regex runs only on
# statements containing one of them (an empty tuple means always).
RULE_NEEDS = {
    "multi_valued_attribute": ("varchar", "text"), "self_reference": ("parent_id",),
    "no_primary_key": ("create table",), "generic_id_key": ("create table",),
    "no_foreign_key": ("create table",), "attribute_value_table": ("create table",),
    "numbered_names": ("create table",), "imprecise_type": ("float", "real", "double"),
    "values_in_definition": ("enum", "check"), "file_paths": ("path", "file"),
    "too_many_indexes": ("index", "key"), "index_column_order": ("create",),
    "select_star": ("select",), "join_without_equality": ("join", ","),
    "null_comparison": ("null",), "not_null_usage": ("null",),
    "string_concatenation": ("||", "concat"), "group_by": ("group",), "random_order": ("rand",),
    "leading_wildcard": ("like",), "long_statement": (), "many_joins": ("join",),
    "many_distincts": ("distinct",), "implicit_insert_columns": ("insert",),
    "having_clause": ("having",), "nested_selects": ("select",), "or_condition": (" or ",),
    "union_usage": ("union",), "distinct_with_join": ("distinct",),
    "readable_password": ("identified", "password"),
}


def lint_findings(statements: DataFrame, sql_col: str = "sql_text", id_col: str = "event_id",
                  rules: Sequence[tuple] = LINT_RULES, min_risk: str = "info") -> DataFrame:
    """One row per statement and rule that fires, with the match count."""
    # The normalised text is its own projected column, computed once per row
    # and read by every rule.
    statements = statements.withColumn(
        "_norm", F.regexp_replace(F.lower(F.col(sql_col)), r"\s+", " "))
    norm = F.col("_norm")
    keep = [r for r in rules if RISK_ORDER[r[2]] >= RISK_ORDER[min_risk]]

    def count(rid, pat):
        needs = RULE_NEEDS.get(rid, ())
        n = F.regexp_count(norm, F.lit(pat))
        if not needs:
            return n
        guard = F.lit(False)
        for word in needs:
            guard = guard | norm.contains(word)
        return F.when(guard, n).otherwise(F.lit(0))

    hits = F.array(*[F.struct(F.lit(rid).alias("rule"), F.lit(grp).alias("group"),
                              F.lit(risk).alias("risk"), count(rid, pat).alias("matches"))
                     for rid, grp, risk, pat in keep])
    return (statements.select(id_col, F.explode(F.filter(hits, lambda h: h["matches"] > 0)).alias("_h"))
                      .select(id_col, "_h.*"))


def lint_summary(findings: DataFrame, classes: DataFrame | None = None) -> DataFrame:
    """Findings counted by rule and risk: statements, matches and, when a
    class table is given, distinct statement classes."""
    f = findings if classes is None else findings.join(classes, "event_id", "left")
    aggs = [F.countDistinct("event_id").alias("statements"), F.sum("matches").alias("matches")]
    if classes is not None:
        aggs.append(F.countDistinct("class_id").alias("classes"))
    return f.groupBy("rule", "group", "risk").agg(*aggs)
