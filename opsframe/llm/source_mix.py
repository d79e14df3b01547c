"""Mix sources to target weights by repeating and sampling whole documents.

Words are summed per source, each source gets a target, and its rate is target
over size. A document is emitted ``floor(rate)`` times, plus one more time with
the probability of the remaining fraction. The draw is a hash of the document,
so every run and every retried task takes the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsframe.plans.common import join_small, materialize

WORD = r"[^\x20\x09-\x0D]+"
# No source is repeated more often than this.
MAX_RATE = 3


def words_in(text: Column) -> Column:
    """Number of words of a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(docs: DataFrame, source_col: str = "source", cycle: int = 3) -> DataFrame:
    """``(source, weight)``: 1, 2, .. ``cycle``, repeating, in code point order, NULL last."""
    names = docs.select(F.col(source_col).alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return names.select("source", ((place - 1) % cycle + 1).cast("double").alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_rate: int = MAX_RATE) -> DataFrame:
    """``(source, source_size, target, rate)`` from ``(source, source_size)`` and weights.

    All words are shared out by weight. No target is above ``max_rate`` times
    its source; what is over is shared by weight among the others, until no
    target is too high. Sources ordered by size per weight reach their ceiling
    in that order, so running sums find the final level in one step. The tables
    have one row per source. A source without a weight gets no words.
    """
    known = sizes.join(weights, sizes.source.eqNullSafe(weights.source), "left").select(
        sizes.source, "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    ceiling = F.col("source_size") * max_rate
    by_ratio = Window.orderBy((ceiling / F.when(F.col("weight") > 0, F.col("weight"))).asc_nulls_last(),
                              F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = known.select(
        "*", F.sum("source_size").over(everything).alias("total"),
        F.coalesce(F.sum(F.when(F.col("weight") > 0, ceiling)).over(before), F.lit(0)).alias("filled"),
        F.sum("weight").over(onward).alias("open_weight"))
    level = F.try_divide(F.col("total") - F.col("filled"), F.col("open_weight"))
    # The first source that stays below its ceiling sets the level for all after it.
    levels = levels.select("*", F.when(level * F.col("weight") <= ceiling, level).alias("level"))
    levels = levels.select("source", "source_size", "weight", F.max("level").over(everything).alias("level"))
    target = F.when(F.col("weight") <= 0, F.lit(0.0)).otherwise(F.least(
        F.coalesce(F.col("level") * F.col("weight"), ceiling.cast("double")), ceiling.cast("double")))
    return levels.select("source", "source_size", target.alias("target")).select(
        "*", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate"))


def copies_taken(rate: Column, *identity: Column, seed: int = 0) -> Column:
    """How often the mix emits a document: ``floor(rate)`` and one hash-seeded draw."""
    draw = F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def plan_mix(docs: DataFrame, weights: DataFrame | None = None, max_rate: int = MAX_RATE,
             source_col: str = "source", text_col: str = "text", id_col: str = "doc_id",
             seed: int = 0) -> DataFrame:
    """``docs`` as a column ``row``, with ``size``, ``source_size``, ``target`` and ``copies``.

    ``weights(source, weight)`` defaults to ``cyclic_weights``. A NULL source is
    a source of its own, and documents without words have size 0. Rows that
    repeat an id share one draw.
    """
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.col(source_col).alias("source"), words_in(F.col(text_col)).alias("size"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = cyclic_weights(docs, source_col) if weights is None else weights
    # One row per source, so the texts rarely need a shuffle to meet them.
    targets = materialize(source_targets(sizes, weights, max_rate).withColumnRenamed("source", "of_source"), "targets")
    return join_small(sized, targets, F.col("source").eqNullSafe(F.col("of_source")), "left").select(
        "row", "size", "source_size", "target",
        copies_taken(F.col("rate"), F.col("row")[id_col], seed=seed).alias("copies"))


def mix_documents(docs: DataFrame, weights: DataFrame | None = None, **options) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it."""
    return (plan_mix(docs, weights, **options).filter("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
