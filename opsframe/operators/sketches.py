"""Approximate quantiles from small summaries that are stored and merged.

A day is summarised once. Quantiles of any set of days, hosts or classes then
come from the summaries, without reading the values again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Summary size. The rank of an estimate is off by less than 1% of the values, with 99% confidence.
SKETCH_SIZE = 400


def quantile_sketches(df: DataFrame, keys: Sequence[str], value: str, size: int = SKETCH_SIZE) -> DataFrame:
    """One summary of ``value`` per ``keys``. NULL and NaN values do not count, and
    keys without other values have no row."""
    number = F.col(value).cast("double")
    known = df.where(number.isNotNull() & ~F.isnan(number))
    return known.groupBy(*keys).agg(F.kll_sketch_agg_double(number, size).alias("sketch"))


def merge_sketches(sketches: DataFrame, keys: Sequence[str], size: int = SKETCH_SIZE) -> DataFrame:
    """Fold summaries into one per ``keys``."""
    return sketches.groupBy(*keys).agg(F.kll_merge_agg_double("sketch", size).alias("sketch"))


def sketch_quantiles(sketches: DataFrame, ranks: dict[str, float]) -> DataFrame:
    """The number of values ``n`` and one column per rank, in place of ``sketch``."""
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name) for name, rank in ranks.items()]
    return sketches.select(*[c for c in sketches.columns if c != "sketch"],
                           F.kll_sketch_get_n_double("sketch").alias("n"), *found)
