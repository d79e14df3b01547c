"""Corpus reports: each applies one operator to a whole table of a folder.

Every function takes ``(spark, base)`` and reads ``base/<table>.parquet``.
Vocabulary files come from the folder in the environment variable
``TOKENIZER_DIR``, on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.llm import (multiset_hash, ngram_join, page_text, piece_codec, quality_rules, quality_vote, source_mix,
                          token_records, token_trees, warc)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    judged = quality_rules.judge_documents(table(spark, base, "documents"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[F.col(f"measures.{m}") for m in measures], "base_failed", "kept", "broken")


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix with weights 1, 2, 3 takes."""
    plan = source_mix.plan_mix(table(spark, base, "documents"))
    return plan.select("row.doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"), "copies")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 90% of their distinct 3-word shingles."""
    found = ngram_join.ngram_components(table(spark, base, "documents"), width=3, percent=90, together=3, rare_up_to=1)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def held_out(doc_id="doc_id"):
    """A third of the documents, by a checksum of the id, is never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def quality_model(spark: SparkSession, base: str) -> quality_vote.QualityModel:
    """The classifier of ``labels.quality``, fitted without the held-out documents."""
    labels = table(spark, base, "labels").filter(~held_out())
    return quality_vote.train(table(spark, base, "documents"), labels, "quality")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, with a mark on those never learned from."""
    scored = quality_vote.score_documents(table(spark, base, "documents"), quality_model(spark, base))
    return scored.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    coded = piece_codec.encode_pieces(table(spark, base, "documents"), vocabulary("piece_bpe_32k.model"))
    return coded.select(F.col("id").alias("doc_id"), "n_tokens", "exact", "ids")


def token_record_files(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of every document, written to record files and read back."""
    files = token_records.write_records(
        table(spark, base, "documents"), vocabulary("byte_bpe_50k.json"), end_id=2)
    return token_records.read_records(files).withColumnRenamed("id", "doc_id")


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are.

    The edit replaces the last half of a text with the start of the next document.
    """
    marked = multiset_hash.with_next_halves(table(spark, base, "documents")).select(
        "id", "n_chars", "next_mark", F.sha2("edited", 256).alias("edited_sha256"),
        multiset_hash.fingerprint(F.col("text")).alias("mark"),
        multiset_hash.fingerprint(F.col("edited")).alias("edited_mark"))
    return marked.select(
        F.col("id").alias("doc_id"), "n_chars", "edited_sha256",
        multiset_hash.as_text(F.col("mark")).alias("fingerprint"),
        multiset_hash.as_text(F.col("edited_mark")).alias("edited_fingerprint"),
        multiset_hash.likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
        multiset_hash.likeness(F.col("mark"), F.col("next_mark")).alias("near_next"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page written to WARC archives that hold each payload once, and read back."""
    return warc.read_archives(warc.write_archives(table(spark, base, "pages"))).drop("payload", "url")


def edited_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of every document, before and after masking personal data."""
    counted = token_trees.count_with_edits(table(spark, base, "documents"), vocabulary("byte_bpe_50k.json"))
    return counted.drop("token_sums").withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_text(table(spark, base, "pages")).withColumnRenamed("id", "page_id")
