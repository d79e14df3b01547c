"""Order-independent document fingerprints that can be updated in place.

A fingerprint is a sum of wide vectors, one for each piece of the text, modulo
powers of two. It has two parts:

* ``exact``: eight sums of 32-bit hashes of the paragraphs (lines). Documents
  have equal sums if they have the same paragraphs equally often, in any order.
* ``sketch``: 60 counters. Every clause adds one to about half of them, chosen
  by its hash. The counters of two texts agree as far as their clauses do.

Adding the vectors of a paragraph inserts it, and subtracting them deletes it.
All of it is built-in functions on columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsframe.plans.common import materialize

EXACT_SUMS = 8
EXACT_BITS = 32
# Three 20-bit counters lie in one number, and 20 numbers make a sketch.
COUNTER_BITS = 20
PER_NUMBER = 3
NUMBERS = 20
_ONES = sum(1 << (COUNTER_BITS * k) for k in range(PER_NUMBER))
_NUMBER_MASK = (1 << (COUNTER_BITS * PER_NUMBER)) - 1
# Clauses end at a mark before white space, or at a line break.
CLAUSE_END = r"[.,;:!?|]+\s+|\n+"


def bound_to(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def _vector_sum(pieces: Column, vector, length: int, mask: int) -> Column:
    """Element-wise sum of ``vector(piece)`` over an array of pieces, modulo ``mask + 1``."""
    zero = F.array(*[F.lit(0).cast("long")] * length)
    return F.aggregate(pieces, zero, lambda total, piece: bound_to(
        vector(piece), lambda v: F.zip_with(total, v, lambda a, b: (a + b).bitwiseAND(F.lit(mask)))))


def exact_sums(text: Column) -> Column:
    """Eight sums of paragraph hashes, modulo 2**32."""
    mask = F.lit((1 << EXACT_BITS) - 1)

    def vector(line: Column) -> Column:
        hashes = [F.xxhash64(F.lit(k), line) for k in range(EXACT_SUMS // 2)]
        return F.array(*[part for h in hashes for part in (
            h.bitwiseAND(mask), F.shiftrightunsigned(h, 32))])

    return _vector_sum(F.split(text, "\n"), vector, EXACT_SUMS, (1 << EXACT_BITS) - 1)


def clause_sketch(text: Column) -> Column:
    """Number of clauses, and the 20 numbers that hold the counters."""
    clauses = F.filter(F.split(text, CLAUSE_END), lambda c: c != "")

    def vector(clause: Column) -> Column:
        return bound_to(F.xxhash64(clause), lambda h: F.array(
            *[F.shiftrightunsigned(h, k).bitwiseAND(F.lit(_ONES)) for k in range(NUMBERS)]))

    return bound_to(clauses, lambda found: F.struct(
        F.size(found).cast("long").alias("clauses"),
        _vector_sum(found, vector, NUMBERS, _NUMBER_MASK).alias("numbers")))


def fingerprint(text: Column) -> Column:
    """Struct of ``exact``, ``clauses`` and ``numbers`` for a whole text.

    Select it as a column before comparing or combining it.
    """
    return bound_to(clause_sketch(text), lambda s: F.struct(
        exact_sums(text).alias("exact"), s.clauses.alias("clauses"), s.numbers.alias("numbers")))


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """Fingerprint after adding (``sign=1``) or removing (``sign=-1``) whole paragraphs."""

    def added(x: Column, y: Column, mask: int) -> Column:
        return F.zip_with(x, y, lambda p, q: (p + F.lit(sign) * q).bitwiseAND(F.lit(mask)))

    return F.struct(added(a["exact"], b["exact"], (1 << EXACT_BITS) - 1).alias("exact"),
                    (a["clauses"] + F.lit(sign) * b["clauses"]).alias("clauses"),
                    added(a["numbers"], b["numbers"], _NUMBER_MASK).alias("numbers"))


def as_text(mark: Column) -> Column:
    """A fingerprint as lower-case hexadecimal digits of fixed length."""
    exact = F.transform(mark["exact"], lambda x: F.lpad(F.hex(x), EXACT_BITS // 4, "0"))
    numbers = F.transform(mark["numbers"], lambda x: F.lpad(F.hex(x), COUNTER_BITS * PER_NUMBER // 4, "0"))
    return F.lower(F.concat(F.array_join(exact, ""), F.array_join(numbers, "")))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common clauses, 0 to 1; equal fingerprints give 1.

    Twice the inner product of the clause counts over the sum of their squares,
    where every counter's surplus over half the clauses is one random
    projection of the counts.
    """

    def surplus(mark: Column) -> Column:
        counters = F.flatten(F.transform(mark["numbers"], lambda x: F.array(*[
            F.shiftrightunsigned(x, COUNTER_BITS * k).bitwiseAND(F.lit((1 << COUNTER_BITS) - 1))
            for k in range(PER_NUMBER)])))
        return F.transform(counters, lambda c: (2 * c - mark["clauses"]).cast("double"))

    def compare(x: Column, y: Column) -> Column:
        zero = F.lit(0.0)
        both = F.aggregate(F.zip_with(x, y, lambda p, q: 2 * p * q), zero, lambda s, v: s + v)
        each = F.aggregate(F.zip_with(x, y, lambda p, q: p * p + q * q), zero, lambda s, v: s + v)
        return F.coalesce(F.try_divide(both, each), F.lit(0.0))

    estimate = bound_to(surplus(a), lambda x: bound_to(surplus(b), lambda y: compare(x, y)))
    same = (a["exact"] == b["exact"]) & (a["numbers"] == b["numbers"]) & (a["clauses"] == b["clauses"])
    return F.when(same, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), estimate)))


def next_ids(ids: DataFrame) -> DataFrame:
    """``(id, next_id)`` for each distinct id in ascending order; the last meets the first.

    Ids are sorted into ranges, one a partition. Inside a range the next row
    follows; the last one meets the first id of the next range, for which only
    one row a range is compared.
    """
    ranges = materialize(ids.select("id").distinct().repartitionByRange("id").select(
        "id", F.spark_partition_id().alias("part")), "id-ranges")
    first = F.min("id").over(Window.partitionBy())
    starts = ranges.groupBy("part").agg(F.min("id").alias("id")).select(
        "part", F.coalesce(F.lead("id").over(Window.orderBy("id")), first).alias("after"))
    inside = F.lead("id").over(Window.partitionBy("part").orderBy("id"))
    return ranges.select("id", "part", inside.alias("next_id")).join(starts, "part").select(
        "id", F.coalesce("next_id", "after").alias("next_id"))


def with_next_halves(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, n_chars, edited, next_mark)`` for every row of ``docs``.

    ``edited`` is the text whose last half is replaced by as many characters
    from the start of the next document. ``next_mark`` is that document's
    fingerprint. A NULL text counts as empty. The next of several rows with an
    equal id is the next greater id; of several next rows the least text counts.
    A row without an id has no next document: its last half is only cut off.
    """
    every = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = every.filter(F.col("id").isNotNull())
    order = next_ids(texts)
    needs = texts.groupBy("id").agg(F.max(F.floor(F.char_length("text") / 2)).cast("int").alias("need"))
    wanted = order.join(needs, "id").select(F.col("id").alias("for_id"), F.col("next_id").alias("id"), "need")
    sent = (texts.join(wanted, "id").select("for_id", F.struct(
        F.substring("text", F.lit(1), F.col("need")).alias("start"), fingerprint(F.col("text")).alias("mark")).alias("next"))
        .groupBy("for_id").agg(F.min("next").alias("next")).withColumnRenamed("for_id", "id"))
    # Both joins deal out the same rows by id, so the texts are shuffled once.
    paired = texts.join(sent, "id")
    alone = every.filter(F.col("id").isNull()).withColumn("next", F.lit(None).cast(sent.schema["next"].dataType))
    half = F.floor(F.char_length("text") / 2).cast("int")
    kept = F.substring("text", F.lit(1), F.char_length("text") - half)
    return paired.unionByName(alone).select(
        "id", "text", F.char_length("text").cast("long").alias("n_chars"),
        F.concat(kept, F.coalesce(F.substring("next.start", F.lit(1), half), F.lit(""))).alias("edited"),
        F.col("next.mark").alias("next_mark"))
