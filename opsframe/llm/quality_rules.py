"""Document quality rules: a threshold table compiled into one projection.

Each rule bounds the ratio of two measures of a text. ``with_measures`` computes
the measures with built-in functions, and ``with_verdict`` turns the rule table
into one boolean and the list of broken rules. No user function is called.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
# Words in the windows that are searched for repetition.
WINDOW = 8

# Very frequent function words of English, French, German and Spanish.
STOP_WORDS = ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it",
              "le", "la", "les", "de", "et", "des", "un", "une", "dans", "que",
              "der", "die", "das", "und", "ist", "zu", "den", "von", "mit", "nicht",
              "el", "los", "del", "y", "en", "por", "con", "para", "su", "se")


@dataclass(frozen=True)
class Rule:
    """``low <= measure / per <= high`` must hold; a zero ``per`` counts as one.

    ``least_words`` exempts shorter texts, whose ratios say little.
    """
    name: str
    measure: str
    per: str
    low: float | None = None
    high: float | None = None
    least_words: int = 0


RULES = (
    Rule("word length", "word_chars", "n_words", 2.0, 25.0),
    Rule("symbols", "n_symbols", "n_words", high=0.2),
    Rule("exclamation", "n_exclaimed", "n_words", high=0.3),
    Rule("repeated words", "n_echoes", "n_words", high=0.3),
    Rule("repeated lines", "n_dup_lines", "n_lines", high=0.5),
    Rule("stop words", "n_stop_words", "n_words", low=0.02, least_words=100),
)


def bound_to(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it occurs."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SEPARATOR + "+"), lambda w: w != "")


def repeated_words(words: Column, width: int = WINDOW) -> Column:
    """Words covered by windows of ``width`` words that occur at least twice."""

    def window_key(hashes: Column, start: Column) -> Column:
        return F.xxhash64(*[F.get(hashes, start + k) for k in range(width)])

    def covered(keys: Column) -> Column:
        placed = F.array_sort(F.transform(keys, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))
        repeats = bound_to(placed, lambda s: F.filter(s, lambda x, i: F.coalesce(
            (x.key == F.get(s, i - 1).key) | (x.key == F.get(s, i + 1).key),
            x.key == F.get(s, i - 1).key, x.key == F.get(s, i + 1).key, F.lit(False))))
        starts = F.array_sort(F.transform(repeats, lambda x: x["at"]))
        none = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("end"))
        return F.aggregate(starts, none, lambda done, at: F.struct(
            (done.total + width - F.greatest(F.lit(0), done.end - at)).alias("total"),
            (at + width).alias("end")), lambda done: done.total)

    def from_hashes(hashes: Column) -> Column:
        keys = F.transform(F.sequence(F.lit(0), F.size(hashes) - width), lambda i: window_key(hashes, i))
        return bound_to(keys, lambda k: F.when(
            F.size(F.array_distinct(k)) == F.size(k), F.lit(0).cast("long")).otherwise(covered(k)))

    return F.when(F.size(words) <= width, F.lit(0).cast("long")).otherwise(
        bound_to(F.transform(words, lambda w: F.xxhash64(w)), from_hashes))


def repeated_lines(text: Column) -> Column:
    """Lines with a word, and how many of them equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return bound_to(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeats")))


def with_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures of each text as a struct column ``measures``.

    A NULL text counts as empty, and its measures are zero.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            repeated_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1))).cast("long").alias("n_echoes"),
            F.size(F.filter(words, lambda w: w.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"))

    counted = docs.withColumn("measures", F.struct(
        (F.char_length(text) - F.regexp_count(text, F.lit(SEPARATOR))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclaimed"),
        bound_to(words_of(text), of_words).alias("of_words"),
        repeated_lines(text).alias("of_lines")))
    m = F.col("measures")
    return counted.withColumn("measures", F.struct(
        m.of_words.n_words.alias("n_words"), m.word_chars.alias("word_chars"), m.n_symbols.alias("n_symbols"),
        m.of_lines.repeats.alias("n_dup_lines"), m.of_words.n_repeat_words.alias("n_repeat_words"),
        m.of_words.n_echoes.alias("n_echoes"), m.of_lines.lines.alias("n_lines"), m.of_words.n_stop_words.alias("n_stop_words"),
        m.n_exclaimed.alias("n_exclaimed")))


def broken_rules(measures: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Names of the rules that a text breaks, in the order of the table."""
    checks = []
    for rule in rules:
        ratio = measures[rule.measure] / F.greatest(measures[rule.per], F.lit(1))
        fails = F.lit(False)
        if rule.low is not None:
            fails = fails | (ratio < rule.low)
        if rule.high is not None:
            fails = fails | (ratio > rule.high)
        checks.append(F.when(fails & (measures["n_words"] >= rule.least_words), F.lit(rule.name)))
    return F.array_compact(F.array(*checks))


def base_failed(measures: Column) -> Column:
    """Too short to judge, or mostly repetition of itself."""
    return (measures["n_words"] < 20) | (100 * measures["n_repeat_words"] > 30 * measures["n_words"])


def judge_documents(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """Add ``measures``, ``base_failed``, ``broken`` (rule names) and ``kept``.

    Every row gets a verdict: NULL, empty and blank texts fail the base check,
    repeated rows are judged alike, and very long texts are read whole. Columns
    of ``docs`` with one of these names are replaced.
    """
    judged = with_measures(docs, text_col).withColumns({
        "base_failed": base_failed(F.col("measures")), "broken": broken_rules(F.col("measures"), rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))


def passing_documents(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` that keep every rule, with their own columns only."""
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))
    judged = judge_documents(held, rules)
    # Spark would push a plain filter below the measures and compute them again in it.
    return judged.select(F.explode(F.array(F.struct("row", "kept"))).alias("judged")).filter("judged.kept").select("judged.row.*")
