"""Key placement: range and hash shards, and consistent-hash rings.

Ring lookups are range joins: the ring is cut into intervals between
consecutive virtual-node positions, each interval is listed under the
two-hex-digit prefixes it spans, and keys join on their prefix before a
range filter, so no key is compared with every interval.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# 64-bit golden-ratio multiplier for multiplicative (Fibonacci) hashing,
# split into 32-bit halves so the product never overflows.
GOLDEN_64 = 11400714819323198485
_HI, _LO = GOLDEN_64 >> 32, GOLDEN_64 & 0xFFFFFFFF


def fibonacci_shard(key: Column, bits: int = 3) -> Column:
    """Top ``bits`` bits of ``key * GOLDEN_64 mod 2**64``: spreads dense or
    sequential integer keys evenly over ``2 ** bits`` shards."""
    x = key.cast("decimal(20,0)")
    two32 = F.lit(2 ** 32).cast("decimal(20,0)")
    low = x * F.lit(_LO).cast("decimal(20,0)")
    high = F.pmod(x * F.lit(_HI).cast("decimal(20,0)"), two32)
    prod = F.pmod(low + high * two32, F.lit(str(2 ** 64)).cast("decimal(21,0)"))
    return F.floor(prod / F.lit(2 ** (64 - bits)).cast("decimal(20,0)")).cast("int")


def assign_shards(df: DataFrame, key: str, shards: int = 8) -> DataFrame:
    """Each key's shard under a range scheme (equal key ranges from the least
    key) and a hash scheme."""
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    width = -(-(hi - lo + 1) // shards)
    bits = max(1, (shards - 1).bit_length())
    return df.select(
        key, F.floor((F.col(key) - F.lit(lo)) / F.lit(width)).cast("int").alias("range_shard"),
        F.pmod(fibonacci_shard(F.col(key), bits), F.lit(shards)).alias("hash_shard"))


def shard_skew(placed: DataFrame, shards: int = 8) -> DataFrame:
    """Accounts and share per scheme and shard, empty shards included."""
    total = placed.count()
    spark = placed.sparkSession
    grid = spark.range(shards).select(F.col("id").cast("int").alias("shard"))
    out = []
    for scheme, col in (("range", "range_shard"), ("hash", "hash_shard")):
        counts = placed.groupBy(F.col(col).alias("shard")).agg(F.count(F.lit(1)).alias("accounts"))
        out.append(grid.join(counts, "shard", "left").fillna(0, ["accounts"])
                       .select(F.lit(scheme).alias("scheme"), "shard", "accounts"))
    res = out[0].unionByName(out[1])
    return res.withColumn("share", F.col("accounts") / F.lit(float(total)))


def ring_positions(spark: SparkSession, nodes: Sequence[str], vnodes: int = 100) -> DataFrame:
    """Virtual nodes ``name#i`` of each node with their MD5 position."""
    names = spark.createDataFrame([(n,) for n in nodes], "node string")
    return (names.select("node", F.explode(F.sequence(F.lit(0), F.lit(vnodes - 1))).alias("i"))
                 .select("node", F.md5(F.concat("node", F.lit("#"), F.col("i").cast("string")))
                         .alias("pos")))


def _intervals(ring: DataFrame) -> DataFrame:
    """``[lo, hi)`` intervals owned by the virtual node at ``hi``; keys past the
    greatest position wrap to the least one."""
    w = Window.orderBy("pos")
    first = ring.orderBy("pos").first()
    inner = ring.select("node", F.coalesce(F.lag("pos").over(w), F.lit("")).alias("lo"),
                        F.col("pos").alias("hi"))
    wrap = ring.agg(F.max("pos").alias("lo")).select(
        F.lit(first["node"]).alias("node"), "lo", F.lit("g").alias("hi"))
    return inner.unionByName(wrap)


def _prefix_num(c: Column) -> Column:
    return F.conv(F.substring(F.rpad(c, 2, "0"), 1, 2), 16, 10).cast("int")


def ring_owner(keys: DataFrame, hash_col: str, ring: DataFrame, out: str) -> DataFrame:
    """Owner node of each key: the virtual node with the least position
    strictly greater than the key's hash, wrapping around."""
    iv = _intervals(ring)
    hi_prefix = F.when(F.col("hi") == "g", F.lit(255)).otherwise(_prefix_num(F.col("hi")))
    spans = (iv.withColumn("_b", F.explode(F.sequence(_prefix_num(F.col("lo")), hi_prefix)))
               .select("_b", "lo", "hi", F.col("node").alias(out)))
    k = keys.withColumn("_b", _prefix_num(F.col(hash_col)))
    # The ring has a fixed, small number of virtual nodes: broadcast it.
    j = k.join(F.broadcast(spans), "_b")
    return j.where((F.col(hash_col) >= F.col("lo")) & (F.col(hash_col) < F.col("hi"))).drop(
        "_b", "lo", "hi")


def ring_moves(df: DataFrame, key: str, before: Sequence[str], after: Sequence[str],
               vnodes: int = 100) -> DataFrame:
    """Keys whose owner node changes when the ring goes from ``before`` to
    ``after``."""
    spark = df.sparkSession
    keys = df.select(key, F.md5(F.col(key).cast("string")).alias("_h"))
    a = ring_owner(keys, "_h", ring_positions(spark, before, vnodes), "before")
    b = ring_owner(a, "_h", ring_positions(spark, after, vnodes), "after")
    return b.where(F.col("before") != F.col("after")).select(key, "before", "after")
