"""Spelling variants against comparing all words. The texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from opsframe.llm import spelling_variants
from opsframe.llm.spelling_variants import group_variants, plan_filters


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    rows = {}
    for word, n in words.items():
        near = [w for w in words if one_edit(word, w)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        rows[word] = (best if best and words[best] >= 2 * n else None, n, len(near))
    found = set()
    for word, (form, n, n_near) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        found.add((word, form, root, n, n_near, words.get(form)))
    return found


def made_up_texts(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abéÿ", k=rng.randint(4, 7))) for _ in range(120)] + ["a" * 60, "a" * 61, "a" * 60 + "b"]
    weights = [rng.random() ** 4 for _ in words]
    texts = [rng.choice([" ", "-", "\n", "1", "ж", "😀"]).join(
        rng.choice([w, w.upper() if w.isascii() else w]) for w in rng.choices(words, weights, k=150)) for _ in range(40)]
    return texts + [None, "", " ", "abaab " * 50_000]


@pytest.mark.parametrize("blocks", [1 << 21, 5])
def test_variants_equal_comparing_all_words(spark, monkeypatch, blocks):
    texts = made_up_texts(blocks)
    monkeypatch.setattr(spelling_variants, "BROADCAST_BLOCKS", blocks)
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = group_variants(docs).collect()
    assert len(found) == len({r.word for r in found})
    assert set(map(tuple, found)) == plain_variants(texts)


def test_no_texts(spark):
    assert group_variants(spark.createDataFrame([], "text string")).count() == 0


def test_passes_cover_each_filter_once():
    counts = {5: 1000, 6: 3, 9: 77}
    passes = plan_filters(counts, 60)
    assert all(sum(end - first for _, first, end in p.values()) <= 60 for p in passes)
    for length, n in counts.items():
        parts = [p[length] for p in passes if length in p]
        assert [parts[0][1], *[b for _, _, b in parts]] == [0, *[a for _, a, _ in parts[1:]], n // 4 + 1]
