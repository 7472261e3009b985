"""Quality classifier: labelled neighbours in a latent-semantic space vote.

A text is described by its terms: words, three-character shapes (so that capitals,
symbols and digits count in any language) and repetitions of words and lines.
Term weights of a bounded, balanced sample of labelled texts are factored (SVD)
into a few latent directions. Sample vectors and directions are small and go to
every executor; there each document meets all sample vectors in exact, blocked
cosine products, and its nearest neighbours vote with their similarity as weight.

A null or empty text has no terms and scores 0. Repeated rows score alike; null
ids are scored too. Labels for unknown documents, null labels and repeated labels
are ignored (of several labels for one id the largest counts).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscal_lens.llm.text import slices

# Labelled texts per class in the sample, latent directions, neighbours that vote.
PER_CLASS = 2000
DIRECTIONS = 48
NEIGHBOURS = 15
THRESHOLD = 0.3
WORD_TERMS, SHAPE_TERMS = 2048, 2048
# Repetition terms: word as before, word seen earlier, line seen earlier.
REPEAT_TERMS = 3
TERMS = WORD_TERMS + SHAPE_TERMS + REPEAT_TERMS

# Letters count as one shape per case, digits as one; other ASCII characters as themselves.
_SHAPE = np.arange(256, dtype=np.uint32)
_SHAPE[65:91], _SHAPE[97:123], _SHAPE[48:58], _SHAPE[128:] = 1, 2, 3, 2


def term_counts(text: str | None) -> np.ndarray:
    """How often each hashed term occurs in the whole text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    out = np.zeros(TERMS, np.float32)
    if not words:
        return out
    hashes = pd.util.hash_array(np.fromiter((w for w in words), object, len(words)), categorize=False)
    out[:WORD_TERMS] = np.bincount(hashes % np.uint64(WORD_TERMS), minlength=WORD_TERMS)
    shape = _SHAPE[np.frombuffer(raw, np.uint8)]
    if len(shape) > 2:
        runs = (shape[:-2] * np.uint32(16411) + shape[1:-1] * np.uint32(131) + shape[2:]) * np.uint32(2654435761)
        out[WORD_TERMS : WORD_TERMS + SHAPE_TERMS] = np.bincount(runs >> np.uint32(21), minlength=SHAPE_TERMS)
    lines = [x for x in raw.split(b"\n") if x]
    out[-3:] = (hashes[1:] == hashes[:-1]).sum(), len(words) - len(np.unique(hashes)), len(lines) - len(set(lines))
    return out


@dataclass
class NeighbourModel:
    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @staticmethod
    def _normal(x: np.ndarray) -> np.ndarray:
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)

    def latent(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space; texts without terms give zeros."""
        return self._normal(self._normal(np.log1p(counts) * self.weights) @ self.directions)

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray, directions: int = DIRECTIONS, block: int = 256) -> NeighbourModel:
        """Term weights and latent directions of the sample, by randomised SVD with a fixed seed.
        Only one matrix of the sample's size is made; it is filled block by block."""
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
        x = np.empty(counts.shape, np.float32)
        for at in range(0, len(x), block):
            x[at : at + block] = cls._normal(np.log1p(counts[at : at + block].astype(np.float32)) * weights)
        basis = np.random.default_rng(5).standard_normal((x.shape[1], directions + 16), np.float32)
        for _ in range(4):
            basis = np.linalg.qr(x.T @ (x @ basis))[0]
        right = np.linalg.svd(x @ basis, full_matrices=False)[2]
        model = cls(weights, (basis @ right.T)[:, :directions].astype(np.float32), x[:0], labels.astype(np.float32))
        model.vectors = cls._normal(x @ model.directions)
        return model

    def scores(self, counts: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """The similarity-weighted share of label 1 among the nearest sample texts."""
        k = min(neighbours, len(self.labels))
        if not k:
            return np.zeros(len(counts))
        similar = np.maximum(self.latent(counts) @ self.vectors.T, 0)
        nearest = np.argpartition(similar, -k, axis=1)[:, -k:]
        votes = np.take_along_axis(similar, nearest, axis=1).astype(np.float64)
        total = votes.sum(axis=1)
        share = (votes * self.labels[nearest]).sum(axis=1) / np.where(total > 0, total, 1)
        return np.clip(np.where(total > 0, share, 0.0), 0, 1)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether the labels of a document are kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def fit_quality_model(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> NeighbourModel:
    """Fit on at most per_class texts of either label, chosen by a hash of their id."""
    known = (
        labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    classes = [
        known.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for label in (0, 1)
    ]
    chosen = classes[0].union(classes[1])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [np.minimum(term_counts(t), 65535).astype(np.uint16).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(rows, pa.binary())], ["quality", "terms"])

    found = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        # One text per id, so that the sample stays bounded when ids repeat.
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
        .select(F.col("quality").cast("int"), "text")
        .mapInArrow(counted, "quality int, terms binary")
    )
    rows = sorted((r.quality, bytes(r.terms)) for r in found.collect())
    qualities = np.array([quality for quality, _ in rows])
    counts = np.frombuffer(b"".join(terms for _, terms in rows), np.uint16).reshape(len(rows), TERMS)
    del rows  # as large as the counts
    return NeighbourModel.fit(counts, qualities) if len(counts) else NeighbourModel(*[counts] * 4)


def score_quality(docs: DataFrame, model: NeighbourModel, score_col: str = "score", block: int = 256) -> DataFrame:
    """docs with a score from 0 to 1 in ``score_col`` (replaced if it exists)."""
    docs = docs.drop(score_col)
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = []
            for start in range(0, batch.num_rows, block):
                texts = batch.column(at).slice(start, block).to_pylist()
                scores.append(shared.value.scores(np.stack([term_counts(t) for t in texts])))
            values = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], [*batch.schema.names, score_col])

    return docs.mapInArrow(scored, T.StructType([*docs.schema, T.StructField(score_col, T.DoubleType())]))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and verdict per document, and whether its label was held out."""
    return score_quality(docs.select("doc_id", "text"), fit_quality_model(docs, labels)).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def good_documents(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of docs that the classifier accepts, columns as they were; it
    learns from the texts in ``labelled``."""
    scored = score_quality(docs, fit_quality_model(labelled, labels), "_quality_score")
    return scored.where(F.col("_quality_score") >= THRESHOLD).drop("_quality_score")
