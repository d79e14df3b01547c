"""Held-out accuracy of the quality classifier, and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from opsframe.llm import quality_vote
from opsframe.llm.quality_vote import accepted_documents, fit_model, score_documents, term_counts


def test_held_out_documents_are_told_apart(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    labels = spark.read.parquet(f"{small}/labels.parquet")
    out = F.col("doc_id") % 3 == 1
    model = quality_vote.train(docs, labels.filter(~out), "quality")
    scores = score_documents(docs.filter(out), model).join(labels, F.col("id") == F.col("doc_id")).toPandas()
    good, bad = scores[scores.quality == 1].score.to_numpy(), scores[scores.quality == 0].score.to_numpy()
    assert len(bad) > 5
    assert (good[:, None] > bad).mean() + 0.5 * (good[:, None] == bad).mean() > 0.97
    assert ((scores.score >= 0.5) == (scores.quality == 1)).mean() > 0.93


def test_texts_of_one_pattern_are_told_apart_by_their_words():
    # Invented texts: plain words, and nonsense with letters, case and marks in the same places.
    rng = np.random.default_rng(1)
    plain, nonsense = "river green hill stone water".split(), "rvxqz gkpwt hzzq sxjqv wqkrt".split()
    order = [rng.permutation(5) for _ in range(40)]
    texts = [" ".join(words[i] for i in o) + "." for words in (plain, nonsense) for o in order]
    labels = np.repeat([1, 0], 40)
    learned = np.arange(80) % 4 > 0
    counts = term_counts(texts)
    scores = fit_model(counts[learned], labels[learned]).score(counts[~learned])
    assert ((scores > 0.5) == (labels[~learned] == 1)).all()


def test_odd_rows_have_scores(spark):
    # Invented texts: clean prose against shouting.
    clean, loud = "the river runs by the green hill, and on.", "BUY!! NOW!! CHEAP!! DEALS!!"
    model = fit_model(term_counts([clean, loud, clean + clean]), np.array([1, 0, 1]))
    rows = [(1, None, "a"), (2, "", "b"), (3, clean, "c"), (3, clean, "c"), (4, loud * 50_000, "d"), (5, "x", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    scores = [(r.id, r.score) for r in score_documents(docs, model).collect()]
    assert len(scores) == 6 and all(0 <= s <= 1 for _, s in scores)
    found = dict(scores)
    assert found[1] == found[2] == 0 and found[3] > 0.5 > found[4]
    kept = accepted_documents(docs, model)
    assert kept.columns == docs.columns and {3} <= {r.doc_id for r in kept.collect()} <= {3, 5}
    assert score_documents(docs.limit(0), model).count() == 0


def test_a_table_without_labels_gives_a_neutral_model(spark):
    none = spark.createDataFrame([], "doc_id long, text string, quality int")
    model = quality_vote.train(none, none, "quality")
    assert model.score(term_counts(["some text", ""])).tolist() == [0.5, 0.0]
