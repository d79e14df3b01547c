"""Prepare a training corpus: from raw documents to token ids.

``run(spark, folder)`` reads ``folder/documents.parquet`` and applies the
stages in order. Each stage works on everything its predecessor kept, written
as Parquet in between. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsframe.llm import ngram_join, piece_codec, quality_rules, quality_vote, reports, source_mix
from opsframe.plans.common import materialize


def accept_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality_vote.accepted_documents(docs, reports.quality_model(spark, folder))


def apply_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that break a quality rule."""
    return quality_rules.passing_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return ngram_join.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and sample documents until the sources have their target weights."""
    return source_mix.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document of the mix."""
    return piece_codec.encode_pieces(docs, reports.vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", accept_quality),
    ("quality rules", apply_rules),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
