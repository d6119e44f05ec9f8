"""Text quality by the labels of the most similar labelled documents.

Documents become vectors of hashed three-byte sequences, weighted by how rare they are,
plus one entry for words that repeat the word before.  A singular value decomposition of
the labelled vectors gives a latent space of ``DIMENSIONS`` axes.  Every document is
compared with every labelled one there, by exact cosines computed block by block, and its
``NEIGHBOURS`` nearest vote with their labels, weighted by similarity.

The labelled vectors are broadcast.  Their number is bounded by ``MAX_LABELLED``: of more
labelled documents, those with the smallest hash of their id are taken, the same in every run.

Defined cases: texts without three bytes have no neighbours and score the labelled share of
good documents; so does every text when the labelled ones are all alike.  Without any label
the score is 0.5.  Labels of null are ignored.  Every row is judged by itself, also a repeated
one; extra columns are ignored.
"""

from __future__ import annotations

import operator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_LABELLED = 8192
FEATURES = 2048  # a power of two; the last one counts repeated words
DIMENSIONS = 64
NEIGHBOURS = 25
BLOCK = 512  # documents compared at a time


def features(text: bytes) -> np.ndarray:
    """Damped counts of the hashed three-byte sequences of a text."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(FEATURES, np.float32)
    codes = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    hashed = (codes * np.uint32(2654435761)) >> np.uint32(32 - FEATURES.bit_length() + 1)
    counts = np.bincount(hashed, minlength=FEATURES).astype(np.float32)
    words = text.split()
    counts[-1] = sum(map(operator.eq, words, words[1:]))
    return np.log1p(counts)


@F.arrow_udf(T.BinaryType())
def packed_features(text: pa.Array) -> pa.Array:
    return pa.array([features(v.as_py() or b"").astype(np.float16).tobytes()
                     for v in text.cast(pa.binary())], pa.binary())


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


class Voters:
    """The latent space and the labelled documents in it."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray) -> None:
        self.labels = labels.astype(np.float32)
        self.share = float(labels.mean()) if len(labels) else 0.5
        self.rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        weighted = unit_rows(counts * self.rarity)
        self.centre = weighted.mean(axis=0) if len(counts) else np.zeros(FEATURES, np.float32)
        weighted -= self.centre
        # The leading axes, by repeated multiplication of a random start.
        axes = np.random.default_rng(7).standard_normal((FEATURES, DIMENSIONS + 16)).astype(np.float32)
        for _ in range(6):
            axes = np.linalg.qr(weighted.T @ (weighted @ axes))[0]
        left = np.linalg.svd((weighted @ axes).T, full_matrices=False)[0]
        self.axes = (axes @ left)[:, :DIMENSIONS].astype(np.float32)
        self.vectors = unit_rows(weighted @ self.axes).T.copy()

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """The similarity-weighted share of good labels among the nearest of each row."""
        if not len(self.labels):
            return np.full(len(counts), self.share)
        latent = unit_rows((unit_rows(counts * self.rarity) - self.centre) @ self.axes)
        cosines = latent @ self.vectors
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(cosines, -k, axis=1)[:, -k:]
        weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0) ** 2
        total = weights.sum(axis=1)
        votes = (weights * self.labels[nearest]).sum(axis=1)
        known = (total > 1e-6) & counts.any(axis=1)
        return np.where(known, votes / np.maximum(total, 1e-6), self.share)


def learn(docs: DataFrame, labels: DataFrame) -> Voters:
    """Voters from ``labels`` (``doc_id``, ``label`` 0 or 1) and their documents."""
    chosen = (labels.where("doc_id IS NOT NULL AND label IS NOT NULL").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "label", packed_features("text").alias("counts"))
            .toArrow().sort_by("doc_id"))
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.float16).reshape(-1, FEATURES)
    return Voters(counts.astype(np.float32), np.array(rows["label"].to_pylist(), np.float32))


def voted_score(docs: DataFrame, labels: DataFrame) -> Column:
    """The score (0 to 1) of the column ``text`` of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(learn(docs, labels))

    @F.arrow_udf(T.DoubleType())
    def score(text: pa.Array) -> pa.Array:
        data = text.cast(pa.binary())
        parts = [shared.value.scores(np.stack([features(v.as_py() or b"") for v in data[a:a + BLOCK]]))
                 for a in range(0, len(data), BLOCK)]
        return pa.array(np.concatenate(parts).astype(np.float64) if parts else [], pa.float64())

    return score("text")


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from a score of one half) of every document."""
    scored = docs.select("doc_id", voted_score(docs, labels).alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
