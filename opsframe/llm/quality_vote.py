"""Document quality by similarity-weighted votes of labelled neighbours.

The terms of a text are its words (hashed to a fixed number of terms), the kinds
of its neighbouring characters (letters, digits, marks and so on, three at a
time) and words that repeat a word shortly before. Terms are weighted by rarity and projected onto the leading singular
directions of the labelled sample (latent semantic analysis). Every document is
then compared with every labelled vector, block by block, and the most similar
ones vote with their similarity as weight.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.llm.words import batches_of, word_hashes

# Labelled documents kept for each label: bounds the broadcast model.
SAMPLE_PER_LABEL = 2000
DIMENSIONS = 48
NEIGHBOURS = 15

# Characters that behave alike in running text share a kind; the rest is kind 0.
_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r",
          ".", ",", "!?", ":;", "'\"`", "-_", "#*$%&@^~", "|", "<>/\\=+", "()[]{}")
_KIND_OF = np.zeros(256, np.uint16)
for _number, _characters in enumerate(_KINDS, start=1):
    _KIND_OF[list(_characters.encode())] = _number
_KIND_COUNT = len(_KINDS) + 1
_TRIPLES = _KIND_COUNT ** 3
_LAGS = 8
# Words that share a hashed term are counted together.
_WORDS = 4096
TERMS = _TRIPLES + _LAGS + _WORDS


def term_counts(texts: Sequence[str | None]) -> np.ndarray:
    """One row of term counts for each text, read whole."""
    counts = np.zeros((len(texts), TERMS), np.float32)
    hashes, bounds = word_hashes(texts)
    for i, text in enumerate(texts):
        kinds = _KIND_OF[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
        if len(kinds) > 2:
            triples = (kinds[:-2] * _KIND_COUNT + kinds[1:-1]) * _KIND_COUNT + kinds[2:]
            counts[i, :_TRIPLES] = np.bincount(triples, minlength=_TRIPLES)
        words = hashes[bounds[i]:bounds[i + 1]]
        for lag in range(1, min(_LAGS, len(words) - 1) + 1):
            counts[i, _TRIPLES + lag - 1] = np.count_nonzero(words[lag:] == words[:-lag])
        counts[i, -_WORDS:] = np.bincount((words % np.uint64(_WORDS)).astype(np.int64), minlength=_WORDS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    """Scale ``rows`` to length 1, in place: they can be most of the memory in use."""
    rows /= np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), 1e-9)[:, None]
    return rows


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    rows = np.log1p(counts)
    rows *= rarity
    return _unit(rows)


@dataclass(frozen=True)
class QualityModel:
    """Term weights, latent directions and labelled vectors; a few MB at most."""
    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_weighted(counts, self.rarity) @ self.directions)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Weighted share of label 1 among the nearest labelled vectors.

        Texts without any term are like nothing and score 0.
        """
        if not len(self.labels):
            return np.where(counts.any(axis=1), 0.5, 0.0)
        similar = self.project(counts) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        # Squared distance of unit vectors is 2 - 2 * cosine: nearer ones weigh more.
        weights = 1 / (1.001 - np.minimum(np.take_along_axis(similar, nearest, 1), 1.0))
        scores = (weights * self.labels[nearest]).sum(1) / weights.sum(1)
        return np.where(counts.any(axis=1), np.clip(scores, 0, 1), 0.0)


def fit_model(counts: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS) -> QualityModel:
    """Latent directions of labelled term counts, by randomised subspace iteration."""
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 0.1
    weighted = _weighted(counts, rarity)
    width = max(1, min(dimensions, len(counts)))
    basis = np.random.default_rng(0).standard_normal((counts.shape[1], width)).astype(np.float32)
    for _ in range(6):
        basis, _ = np.linalg.qr(weighted.T @ (weighted @ basis))
    basis = basis.astype(np.float32)
    return QualityModel(rarity, basis, _unit(weighted @ basis), labels.astype(np.float32))


def train(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
          per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Fit on at most ``per_label`` documents of label 0 and as many of label 1.

    ``labels`` has the ids of labelled documents and their labels. The sample is the
    first of them by a hash of the id, so it does not depend on row order, and only
    its texts are fetched. Rows without a label are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for part in batches_of(texts):
                # Most counts are 0, so packed rows are small.
                rows = [zlib.compress(row.tobytes(), 1) for row in term_counts(texts[part])]
                size = part.stop - part.start
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.start, size), batch.column(1).slice(part.start, size),
                     pa.array(rows, pa.binary())], ["place", "label", "counts"])

    named = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"),
                          F.xxhash64(F.col(id_col)).alias("place"))
    first, second = [named.filter(F.col("label") == label).orderBy("place", "id").limit(per_label) for label in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = texts.join(F.broadcast(first.union(second)), "id").select("place", "label", "text").mapInArrow(
        count, "place long, label int, counts binary").toPandas().sort_values(["label", "place", "counts"])
    counts = np.empty((len(found), TERMS), np.float32)
    for row, packed in zip(counts, found["counts"]):
        row[:] = np.frombuffer(zlib.decompress(packed), np.float32)
    return fit_model(counts, found["label"].to_numpy())


def score_documents(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every row: 0 to 1, higher where label 1 is likelier.

    NULL and empty texts score 0. Equal texts have equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in batches_of(texts):
                scores = shared.value.score(term_counts(texts[part])).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.start:part.stop], pa.array(scores)], ["id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        rate, "id long, score double")


def accepted_documents(docs: DataFrame, model: QualityModel, least: float = 0.5,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` that score ``least`` or more, in one pass over the table."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            for part in batches_of(texts):
                good = shared.value.score(term_counts(texts[part])) >= least
                yield batch.slice(part.start, part.stop - part.start).filter(pa.array(good))

    return docs.mapInArrow(accept, docs.schema)
