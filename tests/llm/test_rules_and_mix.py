"""Quality rules and source mixing against plain Python."""

import random
import re

from pyspark.sql import functions as F

from opsframe.llm.quality_rules import judge_documents, passing_documents
from opsframe.llm.source_mix import mix_documents, plan_mix, source_targets


def measured(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(1)
    texts = ["", None, " \n\t", "a", "é😀 b c\n\nb\n é😀 b c\nb", "x " * 9, "x " * 8, "# <a> | b *** $5 & 7%"]
    for size in (10, 30, 200):
        for _ in range(12):
            phrase = [rng.choice("abcdefgh") for _ in range(rng.choice([3, 8, 11]))]
            words = [rng.choice(["the", "of", *"klmnopqrstuvwxyz", "w!"]) + rng.choice(["", "1", "2"]) for _ in range(size)]
            at = rng.randrange(size)
            words[at:at] = phrase * rng.choice([0, 1, 2, 3])
            texts.append("".join(w + rng.choice([" ", "\n", "\t ", " "]) for w in words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.measures.n_words, r.measures.word_chars, r.measures.n_symbols,
                      r.measures.n_dup_lines, r.measures.n_repeat_words, r.base_failed)
           for r in judge_documents(docs).collect()}
    for i, text in enumerate(texts):
        want = measured(text)
        assert got[i] == (*want, want[0] < 20 or 100 * want[4] > 30 * want[0]), (i, text)


def test_each_rule_fires_and_plain_prose_passes(spark):
    # Invented texts, one for each rule.
    rng = random.Random(2)
    prose = " ".join(rng.choice(["the", "of", "and", "river", "stone", "walked", "slowly", "green"]) + rng.choice(["", ",", "s"])
                     for _ in range(150))
    texts = {
        "plain": prose,
        "symbols": " ".join(w + "***" for w in prose.split()),
        "exclamation": " ".join(w.upper() + "!!" for w in prose.split()),
        "repeated words": " ".join(w for k in range(30) for w in [f"the{k}"] * 4),
        "word length": " ".join("x" * (30 + k) for k in range(60)),
        "repeated lines": "\n".join(f"the {k % 3} line of" for k in range(8)) + "\nthe x",
        "stop words": " ".join(f"token{k}" for k in range(120)),
    }
    rows = [(k, v, "own") for k, v in texts.items()]
    docs = spark.createDataFrame(rows, "name string, text string, kept string")
    broken = {r.name: r.broken for r in judge_documents(docs).collect()}
    assert broken.pop("plain") == []
    assert all(name in found for name, found in broken.items()), broken
    assert [tuple(r) for r in passing_documents(docs).collect()] == [("plain", prose, "own")]
    assert passing_documents(docs.limit(0)).count() == 0


def shared_out(sizes, weights, most=3):
    """Targets by the stated procedure: cap, share the excess again, repeat."""
    total, capped = sum(sizes.values()), {}
    while True:
        rest = {s: weights[s] for s in sizes if s not in capped}
        left = total - sum(capped.values())
        targets = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        over = {s: most * sizes[s] for s, t in targets.items() if t > most * sizes[s]}
        if not over:
            return {**capped, **targets}
        capped |= over


def test_targets_share_the_excess_again(spark):
    rng = random.Random(3)
    for count in (1, 2, 5, 20):
        sizes = {f"s{k:02}": rng.choice([0, 1, 10, 500, 90_000]) + k for k in range(count)}
        weights = {s: float(rng.randrange(1, 4)) for s in sizes}
        got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"),
                             spark.createDataFrame(list(weights.items()), "source string, weight double"))
        want = shared_out(sizes, weights)
        for r in got.collect():
            assert abs(r.target - want[r.source]) <= 1e-6 * (1 + want[r.source])
            assert r.target <= 3 * r.source_size


def test_mix_repeats_rows_near_the_targets_and_reruns_agree(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 40 + 1).cast("int")).alias("text"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None)).otherwise(
            F.concat(F.lit("s"), F.col("id") % 5)).alias("source"), F.lit(1).alias("size"))
    plan = plan_mix(docs)
    sums = plan.groupBy("row.source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"),
                                          F.max("target").alias("target"), F.max("copies").alias("most")).collect()
    assert len(sums) == 7 and all(abs(r.taken - r.target) < 0.1 * r.target and r.most <= 3 for r in sums)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == plan.agg(F.sum("copies")).first()[0]
    first = {tuple(r) for r in plan.select("row.doc_id", "copies").collect()}
    assert first == {tuple(r) for r in plan_mix(docs.repartition(3)).select("row.doc_id", "copies").collect()}
    assert mix_documents(docs.limit(0)).count() == 0
