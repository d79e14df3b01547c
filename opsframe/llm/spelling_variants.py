"""Group the spelling variants of a corpus's words under their most frequent form.

Two words are near if one letter is inserted, deleted or replaced between them.
Near words are found by generating the edits of every word and probing them
against Bloom filters of the vocabulary, one for each word length. Only edits that
pass go on, as hashes, to a join with the vocabulary, where the words themselves
are compared. The filters are broadcast a bounded part at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.llm.words import mix
from opsframe.plans.common import materialize

# Letters are a-z and U+00C0 to U+00FF; A-Z count as a-z.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint8)
_TO_LETTERS = bytearray(b" " * 256)
for _code in LETTERS.tolist():
    _TO_LETTERS[_code] = _code
for _code in range(ord("A"), ord("Z") + 1):
    _TO_LETTERS[_code] = _code + 32
TO_LETTERS = bytes(_TO_LETTERS)

# Different words counted in a task before their counts are passed on.
COUNTED_WORDS = 500_000
# A filter has one 64-bit block for every four words, and each word sets four bits of
# its block. Longer words than the last length share a filter.
WORDS_PER_BLOCK = 4
LAST_LENGTH = 40
# Blocks broadcast at once: 16 MB. More words take more passes.
BROADCAST_BLOCKS = 1 << 21
# Letters of the words whose edits a task generates at once.
EDITED_LETTERS = 1 << 18

_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def letter_runs(text: str) -> list[bytes]:
    """The words of a text, in Latin-1: its longest runs of letters."""
    return text.encode("latin-1", "replace").translate(TO_LETTERS).split()


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n)`` over all texts. NULL and empty texts have no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    counts.update(letter_runs(text))
                if len(counts) > COUNTED_WORDS:
                    yield flush()
                    counts.clear()
        yield flush()

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _powers(length: int) -> np.ndarray:
    steps = np.full(length, _BASE, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def word_matrices(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length as rows of letters, with their places in ``words``."""
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes):
        places = np.flatnonzero(sizes == size)
        step = max(1, EDITED_LETTERS // int(size))
        for start in range(0, len(places), step):
            part = places[start:start + step]
            joined = "".join([words[i] for i in part]).encode("latin-1")
            yield part, np.frombuffer(joined, np.uint8).reshape(len(part), size)


def hash_words(rows: np.ndarray) -> np.ndarray:
    """One hash for each row of letters."""
    return (_VALUES[rows] * _powers(rows.shape[1])).sum(axis=1, dtype=np.uint64)


def generated_edits(rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(length, hashes, rows)`` of the edits that find each near pair once.

    These are deletions, and replacements by a letter before the present one; the
    other word of a pair is an insertion or a replacement by a later letter.
    """
    n, size = rows.shape
    powers = _powers(size)
    terms = _VALUES[rows] * powers
    total = terms.sum(axis=1, dtype=np.uint64)
    if size > 1:
        upto = np.cumsum(terms, axis=1, dtype=np.uint64)
        without = (upto - terms) + (total[:, None] - upto) * _INVERSE
        # Deleting any letter of a run of equal ones gives the same word.
        first = np.ones(rows.shape, bool)
        first[:, 1:] = rows[:, 1:] != rows[:, :-1]
        at = np.nonzero(first)
        yield size - 1, without[at], at[0]
    for letter in LETTERS:
        at = np.nonzero(rows > letter)
        if len(at[0]):
            yield size, total[at[0]] - terms[at] + _VALUES[letter] * powers[at[1]], at[0]


def _place(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block and bits of each hash in a filter of ``blocks`` blocks."""
    mixed = mix(hashes)
    bits = np.zeros(len(mixed), np.uint64)
    for k in range(4):
        bits |= np.uint64(1) << ((mixed >> np.uint64(6 * k)) & np.uint64(63))
    return (mixed >> np.uint64(24)) % np.uint64(blocks), bits


def plan_filters(counts: dict[int, int], limit: int) -> list[dict[int, tuple[int, int, int]]]:
    """Passes of filters: ``{length: (all blocks, first, end)}``, ``limit`` blocks a pass at most."""
    passes, room = [{}], limit
    for length, n in sorted(counts.items()):
        blocks = n // WORDS_PER_BLOCK + 1
        first = 0
        while first < blocks:
            if not room:
                passes.append({})
                room = limit
            end = min(blocks, first + room)
            passes[-1][length] = (blocks, first, end)
            room -= end - first
            first = end
    return passes


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def _hashed(words: DataFrame) -> DataFrame:
    """``words(word, n)`` with their hash and filter length."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            hashes = np.zeros(len(texts), np.uint64)
            for places, rows in word_matrices(texts):
                hashes[places] = hash_words(rows)
            lengths = pa.array([min(len(t), LAST_LENGTH) for t in texts], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, _signed(hashes), lengths], ["word", "n", "hash", "length"])

    return words.mapInArrow(add, "word string, n long, hash long, length int")


def _filters(words: DataFrame, part: dict[int, tuple[int, int, int]]) -> dict[int, np.ndarray]:
    """The filter blocks of one pass, built by tasks and merged by bit-wise or."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, lengths = (c.to_numpy() for c in batch.columns)
            for length, (blocks, first, end) in part.items():
                block, bits = _place(hashes[lengths == length].view(np.uint64), blocks)
                here = (block >= first) & (block < end)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(here.sum(), length, np.int32)), _signed(block[here] - np.uint64(first)), _signed(bits[here])],
                    ["length", "block", "bits"])

    merged = words.select("hash", "length").mapInArrow(place, "length int, block long, bits long").groupBy(
        "length", "block").agg(F.bit_or("bits").alias("bits")).toPandas()
    filters = {length: np.zeros(end - first, np.uint64) for length, (_, first, end) in part.items()}
    for length, rows in merged.groupby("length"):
        filters[length][rows["block"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return filters


def _probe(words: DataFrame, part: dict[int, tuple[int, int, int]]) -> DataFrame:
    """``(own, edit)``: hashes of words and of their edits that pass the filters of one pass."""
    shared = words.sparkSession.sparkContext.broadcast(_filters(words, part))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, rows in word_matrices(batch.column(0).to_pylist()):
                own = hash_words(rows)
                for length, edits, row in generated_edits(rows):
                    length = min(length, LAST_LENGTH)
                    if length not in part:
                        continue
                    blocks, first, end = part[length]
                    block, bits = _place(edits, blocks)
                    if (first, end) != (0, blocks):
                        here = (block >= first) & (block < end)
                        block, bits, edits, row = block[here] - np.uint64(first), bits[here], edits[here], row[here]
                    good = (shared.value[length][block.astype(np.int64)] & bits) == bits
                    if good.any():
                        yield pa.RecordBatch.from_arrays([_signed(own[row[good]]), _signed(edits[good])], ["own", "edit"])

    return words.select("word").mapInArrow(probe, "own long, edit long")


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for each pair of near words of ``words(word, n)``, both ways round."""
    hashed = materialize(_hashed(words), "vocabulary")
    lengths = {r.length: r["count"] for r in hashed.groupBy("length").count().collect()}
    found = None
    for part in plan_filters(lengths, BROADCAST_BLOCKS):
        passed = materialize(_probe(hashed, part), "edits")
        found = passed if found is None else found.union(passed)
    named = hashed.select("hash", "word", "n")
    pairs = (found.join(named.withColumnsRenamed({"word": "near", "n": "near_n"}), found.edit == F.col("hash")).drop("hash")
             .join(named, F.col("own") == F.col("hash")))
    pairs = materialize(pairs.filter(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct(),
                        "near-words")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the chain of forms of each word ends. Each pass doubles the steps."""
    reached = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(reached.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        reached = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return reached


def group_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, factor: int = 2,
                   text_col: str = "text") -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for the words of all texts.

    Words of at least ``least_length`` letters that occur ``least_count`` times or
    more take part. A word's form is its most frequent near word, the first in
    code-point order among equals, if that occurs ``factor`` times as often or
    more; else NULL. The root is the last of a chain of forms, or the word itself.
    Other columns are ignored; no texts give no rows.
    """
    words = materialize(count_words(docs, text_col).filter(
        (F.length("word") >= least_length) & (F.col("n") >= least_count)), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    formed = words.join(best, "word", "left").withColumn("good", -F.col("best.rank") >= factor * F.col("n"))
    formed = materialize(formed.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("good"), F.col("best.near")).alias("form"),
        F.when(F.col("good"), -F.col("best.rank")).alias("form_n")), "forms")
    roots = _roots(formed.filter("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
