"""General relational building blocks: joins with care for NULLs and fan-out,
grouped totals, window analytics, pages, samples and constraint checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def anti_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """``NOT EXISTS``: rows of ``left`` whose ``on`` has no equal in ``right``."""
    return left.join(right.select(on).where(F.col(on).isNotNull()), on, "left_anti")


def not_in(left: DataFrame, right: DataFrame, col: str) -> DataFrame:
    """SQL ``left.col NOT IN (SELECT col FROM right)``, NULL rules included.

    If ``right`` holds a NULL the predicate is never true, so nothing is
    returned; if ``right`` is empty every row is returned (NULLs too);
    otherwise a NULL ``left.col`` is unknown and dropped. The general case is a
    shuffle anti join, so neither side has to fit in memory.
    """
    has_null = right.where(F.col(col).isNull()).limit(1).count() > 0
    if has_null:
        return left.limit(0)
    if right.limit(1).count() == 0:
        return left
    return (left.where(F.col(col).isNotNull())
                .join(right.select(col).where(F.col(col).isNotNull()), col, "left_anti"))


def semi_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """``EXISTS``: each row of ``left`` with a match, once, however many match."""
    keys = [on] if isinstance(on, str) else list(on)
    return left.join(right.select(*keys), keys, "left_semi")


def join_aggregate(parent: DataFrame, children: DataFrame, key: str,
                   aggs: Mapping[str, Column], zero: Mapping[str, object]) -> DataFrame:
    """Left join ``parent`` to ``children`` aggregated to ``key`` first.

    Aggregating before the join keeps one row per parent (no fan-out); parents
    without children get ``zero`` values where given, else NULL.
    """
    agg = children.groupBy(key).agg(*[c.alias(n) for n, c in aggs.items()])
    out = parent.join(agg, key, "left")
    for n, z in zero.items():
        out = out.withColumn(n, F.coalesce(F.col(n), F.lit(z)))
    return out


def rollup_totals(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column],
                  all_label: str = "(all)", null_label: str = "(none)") -> DataFrame:
    """Totals per ``keys`` with subtotals and a grand total.

    Subtotal rows are told apart from real NULL keys by ``grouping()``: a
    rolled-up key reads ``all_label``, a real NULL ``null_label``.
    """
    grouped = df.rollup(*keys).agg(
        *[c.alias(n) for n, c in measures.items()],
        *[F.grouping(k).alias(f"_g_{k}") for k in keys])
    labels = [F.when(F.col(f"_g_{k}") == 1, F.lit(all_label))
               .otherwise(F.coalesce(F.col(k).cast("string"), F.lit(null_label)))
               .alias(f"{k}_label") for k in keys]
    return grouped.select(*labels, *measures.keys())


def window_analytics(df: DataFrame, part: str, order: Sequence[Column],
                     value: str) -> DataFrame:
    """Rank (with gaps), row number, partition total and previous value."""
    w = Window.partitionBy(part).orderBy(*order)
    whole = Window.partitionBy(part)
    return df.select(
        "*",
        F.rank().over(w).alias("rank"),
        F.row_number().over(w).alias("row_number"),
        F.sum(value).over(whole).alias(f"{part}_total"),
        F.lag(value).over(w).alias(f"prev_{value}"))


def keyset_page(df: DataFrame, keys: Sequence[str], after: Sequence, n: int) -> DataFrame:
    """The first ``n`` rows whose key tuple is greater than ``after``.

    The tuple comparison is expanded into OR-ed prefix equalities, which the
    Parquet scan can use, then the top ``n`` are taken without a full sort.
    """
    cond = F.lit(False)
    for i, k in enumerate(keys):
        term = F.col(k) > F.lit(after[i])
        for j in range(i):
            term = term & (F.col(keys[j]) == F.lit(after[j]))
        cond = cond | term
    order = [F.asc(k) for k in keys]
    page = df.where(cond).orderBy(*order).limit(n)
    return page.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def offset_page(df: DataFrame, keys: Sequence[str], offset: int, n: int) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + n`` of the order by ``keys``."""
    order = [F.asc(k) for k in keys]
    page = df.orderBy(*order).offset(offset).limit(n)
    return page.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def seeded_sample(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """``n`` rows chosen by a seeded hash of ``key``: the same seed gives the
    same rows, every row can be chosen, and only a top-``n`` is kept per task
    rather than sorting the table."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")


def count_violations(checks: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """One row per ``(table_name, rule)`` with the number of offending rows."""
    parts = [df.agg(F.count(F.lit(1)).alias("violations"))
               .select(F.lit(t).alias("table_name"), F.lit(r).alias("rule"), "violations")
             for (t, r), df in checks.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per extra copy of a key value."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1)
              .select(key, F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_copy")))


def set_union(a: DataFrame, b: DataFrame, keep_all: bool = False) -> DataFrame:
    """``UNION ALL`` when ``keep_all``, else ``UNION`` (distinct rows);
    columns are matched by name."""
    u = a.unionByName(b)
    return u if keep_all else u.distinct()


def set_intersect(a: DataFrame, b: DataFrame, keep_all: bool = False) -> DataFrame:
    """Rows present in both inputs (``INTERSECT`` or ``INTERSECT ALL``)."""
    b = b.select(*a.columns)
    return a.intersectAll(b) if keep_all else a.intersect(b)
