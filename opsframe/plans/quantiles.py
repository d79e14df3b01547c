"""Exact and bucketed quantiles that stay correct and bounded under skew.

Exact quantiles are computed from ``(key, value) -> count`` rows rather than
from per-group buffers of raw values. The first aggregation combines on the map
side and shuffles on ``(key, value)``, so a hot group is spread over many
tasks; the ordered pass afterwards sees one row per *distinct* value of a
group, never one row per event, and the window it runs in spills to disk.

Two definitions are offered:

* ``interpolated``: the value at position ``q (n - 1)`` of the sorted values
  (0-based), interpolating linearly between neighbours.
* ``nearest_rank``: the smallest value with at least ``q`` of the values at or
  below it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _value_ranks(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    counts = (df.where(F.col(value).isNotNull())
                .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt")))
    ordered = Window.partitionBy(*keys).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    return (counts
            .withColumn("_cum", F.sum("_cnt").over(ordered))
            .withColumn("_n", F.sum("_cnt").over(whole)))


def interpolated_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                           qs: Mapping[str, float]) -> DataFrame:
    """Per ``keys``: one column per entry of ``qs`` (name -> q in [0, 1])."""
    ranked = _value_ranks(df, keys, value)
    aggs = []
    for name, q in qs.items():
        pos = F.lit(float(q)) * (F.col("_n") - 1)
        lo = F.floor(pos)
        hi = F.ceil(pos)
        first_rank = F.col("_cum") - F.col("_cnt")
        at_lo = (first_rank <= lo) & (lo < F.col("_cum"))
        at_hi = (first_rank <= hi) & (hi < F.col("_cum"))
        aggs += [F.max(F.when(at_lo, F.col(value))).alias(f"_{name}_lo"),
                 F.max(F.when(at_hi, F.col(value))).alias(f"_{name}_hi"),
                 F.max(pos - lo).alias(f"_{name}_frac")]
    out = ranked.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    for name in qs:
        lo_v, hi_v, frac = (F.col(f"_{name}_lo"), F.col(f"_{name}_hi"),
                            F.col(f"_{name}_frac"))
        cols.append((lo_v + (hi_v - lo_v) * frac).cast("double").alias(name))
    return out.select(*cols)


def nearest_rank_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                           pcts: Mapping[str, int]) -> DataFrame:
    """Per ``keys``: nearest-rank percentiles, ``pcts`` maps name -> percent.

    Integer percents keep the rank test exact: ``cum * 100 >= pct * n``.
    """
    ranked = _value_ranks(df, keys, value)
    aggs = [F.min(F.when(F.col("_cum") * 100 >= F.lit(int(p)) * F.col("_n"),
                         F.col(value))).cast("double").alias(name)
            for name, p in pcts.items()]
    return ranked.groupBy(*keys).agg(*aggs)


# Logarithmic histogram of durations: bucket 0 holds values below one
# microsecond; otherwise bucket = min(999, floor(284.1617969 + ln v / ln 1.05)),
# and bucket b stands for 1e-6 * 1.05 ** (b - 1), its lower edge.
LOG_BUCKET_OFFSET = 284.1617969
LOG_BUCKET_BASE = 1.05
LOG_BUCKET_MIN = 1e-6
LOG_BUCKET_LAST = 999


def log_bucket(v):
    """Bucket number of a duration column in the 1,000-bucket histogram."""
    raw = F.floor(F.lit(LOG_BUCKET_OFFSET) + F.log(v) / F.lit(_ln(LOG_BUCKET_BASE)))
    return (F.when(v < LOG_BUCKET_MIN, F.lit(0))
             .otherwise(F.least(F.lit(LOG_BUCKET_LAST), raw))).cast("int")


def log_bucket_value(b):
    """Representative (lower-edge) value of a histogram bucket."""
    return F.lit(LOG_BUCKET_MIN) * F.pow(F.lit(LOG_BUCKET_BASE), b - 1)


def _ln(x: float) -> float:
    import math
    return math.log(x)


def bucketed_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Median, p95 and stddev of ``value`` per ``keys`` from the log histogram.

    The histogram is ``(key, bucket) -> count`` with at most 1,000 rows per
    group, so it is mergeable across hosts and days and the ordered pass over
    it is tiny. Small groups are exact: with one value, or min = max, every
    statistic is that value and stddev is 0; with two values p95 is the max,
    the median the mean and stddev the sample form. Otherwise p95 is the
    bucket holding the c-th smallest value (c = floor(0.95 n) when n >= 10,
    else n), the median the highest bucket with at most floor(n / 2) values
    below it, and stddev the population form over bucket values, capped at
    (max - min) / 2.
    """
    base = df.where(F.col(value).isNotNull())
    exact = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("calls"), F.min(value).alias("_min"),
        F.max(value).alias("_max"), F.avg(value).alias("_mean"),
        F.stddev_samp(value).alias("_sd_samp"))
    hist = (base.groupBy(*keys, log_bucket(F.col(value)).alias("_b"))
                .agg(F.count(F.lit(1)).alias("_cnt")))
    ordered = Window.partitionBy(*keys).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    hist = (hist.withColumn("_cum", F.sum("_cnt").over(ordered))
                .withColumn("_n", F.sum("_cnt").over(whole))
                .withColumn("_bv", log_bucket_value(F.col("_b"))))
    c = F.when(F.col("_n") >= 10, F.floor(F.col("_n") * 0.95)).otherwise(F.col("_n"))
    half = F.floor(F.col("_n") / 2)
    below = F.col("_cum") - F.col("_cnt")
    stats = hist.groupBy(*keys).agg(
        F.min(F.when(F.col("_cum") >= c, F.col("_bv"))).alias("_p95"),
        F.max(F.when(below <= half, F.col("_bv"))).alias("_median"),
        (F.sum(F.col("_cnt") * F.col("_bv")) / F.sum("_cnt")).alias("_bmean"),
        (F.sum(F.col("_cnt") * F.col("_bv") * F.col("_bv")) / F.sum("_cnt")).alias("_bsq"))
    j = exact.join(stats, list(keys))
    one = (F.col("calls") == 1) | (F.col("_min") == F.col("_max"))
    two = F.col("calls") == 2
    pop_sd = F.sqrt(F.greatest(F.lit(0.0), F.col("_bsq") - F.col("_bmean") * F.col("_bmean")))
    capped = F.least(pop_sd, (F.col("_max") - F.col("_min")) / 2)
    return j.select(
        *keys, "calls",
        F.when(one, F.col("_min")).when(two, F.col("_mean"))
         .otherwise(F.col("_median")).alias("median"),
        F.when(one, F.col("_min")).when(two, F.col("_max"))
         .otherwise(F.col("_p95")).alias("p95"),
        F.when(one, F.lit(0.0)).when(two, F.col("_sd_samp"))
         .otherwise(capped).alias("stddev"))
