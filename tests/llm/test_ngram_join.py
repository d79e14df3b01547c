"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from opsframe.llm.ngram_join import CELLS, RARE, cell_of, index_keys, keep_one_per_group, ngram_components
from opsframe.llm.words import word_hashes


def brute_groups(rows, width, percent):
    def grams(text):
        words = re.findall(r"[^ \t-\r]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        if not words:
            return frozenset()
        return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1)))

    sets = {i: grams(t) for i, t in rows}
    lead = {i: i for i in sets}

    def root(i):
        while lead[i] != i:
            i = lead[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b]:
                if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    x, y = sorted((root(a), root(b)))
                    lead[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


def made_up_corpus(seed):
    """Invented word sequences: copies with 0 to 12 changed words, quotes and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(3000)]
    passage = rng.choices(vocabulary, k=60)
    rows = []
    for base in range(14):
        words = rng.choices(vocabulary, k=rng.choice([3, 9, 11, 25, 60, 150, 400]))
        if base % 3 == 0:
            words += passage
        for _ in range(rng.choice([1, 4, 12])):
            edited = list(words)
            for _ in range(rng.randrange(13) * len(words) // 300 + rng.randrange(3)):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            rows.append(" ".join(edited))
    rows += ["", None, " \n\t ", "one", "ONE", "one two", "Élan vital", "élan vital"]
    rows += [rows[0].upper(), rows[0].replace(" ", "\n")]
    return list(enumerate(rows, start=5))


def test_groups_equal_all_pairs(spark):
    for seed, width, percent, together, rare in ((1, 3, 90, 3, 1), (2, 3, 90, 2, 0), (3, 5, 80, 2, RARE)):
        rows = made_up_corpus(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        got = {r.id: (r.n_shingles, r.component_id) for r in ngram_components(
            docs, width, percent, together=together, rare_up_to=rare).collect()}
        assert got == brute_groups(rows, width, percent)


@pytest.mark.parametrize("percent, together", [(70, 2), (80, 2), (80, 3), (90, 3)])
def test_linked_sets_share_an_index_key(percent, together):
    rng = np.random.default_rng(percent)
    for frequency in (np.zeros(CELLS, np.uint8), rng.integers(0, 3 * RARE, CELLS).astype(np.uint8), np.full(CELLS, 99, np.uint8)):
        for size in [*range(1, 40), 100, 333, 2000]:
            base = rng.integers(0, 1 << 63, 2 * size, np.uint64)
            # The other set lacks some tokens and has as many or fewer of its own.
            gone = rng.integers(0, size * (100 - percent) // 100 + 1)
            own = rng.integers(0, gone + 1)
            other = np.concatenate([base[gone:size], base[size:size + own]])
            linked = 100 * (size - gone) >= percent * (size + own)
            if linked and gone:
                first, second = [index_keys(s, frequency, percent, together) for s in (base[:size], other)]
                assert np.intersect1d(first, second).size


def test_unrelated_sets_share_no_key_through_a_common_passage():
    rng = np.random.default_rng(5)
    frequency = rng.integers(0, 60, CELLS).astype(np.uint8)
    passage = rng.integers(0, 1 << 63, 46, np.uint64)
    frequency[cell_of(passage)] = 200
    keys = [index_keys(np.concatenate([rng.integers(0, 1 << 63, size, np.uint64), passage]), frequency, 80)
            for size in rng.integers(40, 400, 400)]
    every = np.concatenate(keys)
    assert len(np.unique(every)) == len(every)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("opsframe.llm.ngram_join.BLOCK_SHINGLES", 500)
    rows = made_up_corpus(4)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.id: (r.n_shingles, r.component_id) for r in ngram_components(docs, 3, 90).collect()}
    assert got == brute_groups(rows, 3, 90)


def test_keeps_one_of_each_group_and_all_columns(spark):
    rows = [(1, "a b c d e f", "x"), (2, "a b c d e f", "y"), (3, "other words stand here now", "z"), (4, None, "n"), (None, "a b c d e f", "m")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 3, 4, None}
    assert ngram_components(docs.limit(0)).count() == 0


def test_long_texts_hash_as_in_one_piece():
    words = [f"word{k}" for k in range(400_000)]
    long_hashes, bounds = word_hashes([" ".join(words), "x" * 3_000_000 + " word7"])
    short, _ = word_hashes(words[:100])
    assert (long_hashes[:100] == short).all()
    assert list(bounds) == [0, 400_000, 400_002] and long_hashes[-1] == short[7]
