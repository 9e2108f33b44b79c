"""A text quality classifier: logistic regression on hashed word n-grams.

A text's features are its distinct words and word pairs, hashed into a fixed
number of slots, each with the weight that makes the feature vector's length
one.  Runs of punctuation are words of their own.  The model is trained with
follow-the-regularised-leader updates, one text at a time, and a score is a
sparse dot product with the learned weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.tables import small_batches
from starmill.llm.words import mix, word_hashes

SLOT_BITS = 18


class FollowTheLeader:
    """Logistic regression with follow-the-regularised-leader updates on sparse features."""

    def __init__(self, slots: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.05, l2: float = 0.1) -> None:
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.pull = np.zeros(slots)
        self.squares = np.zeros(slots)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The weights that minimise the regularised sum of all losses so far."""
        pull = self.pull[at]
        rate = (self.beta + np.sqrt(self.squares[at])) / self.alpha + self.l2
        return np.where(np.abs(pull) <= self.l1, 0.0, (np.sign(pull) * self.l1 - pull) / rate)

    def update(self, at: np.ndarray, value: float, label: int) -> None:
        """Learn from one text whose features ``at`` all have the same ``value``."""
        weights = self.weights(at)
        gradient = (_logistic(value * weights.sum()) - label) * value
        squares = self.squares[at]
        rate_change = (np.sqrt(squares + gradient**2) - np.sqrt(squares)) / self.alpha
        self.pull[at] += gradient - rate_change * weights
        self.squares[at] = squares + gradient**2


def _logistic(x: float | np.ndarray) -> float | np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def features(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text, the slots of its distinct words and word pairs; slot 0 is always there."""
    words, begins = word_hashes(texts, marks=True)
    shift = np.uint64(64 - SLOT_BITS)
    for low, high in zip(begins[:-1], begins[1:]):
        own = words[low:high]
        pairs = mix(own[:-1] * np.uint64(3) + own[1:])
        yield np.unique(np.concatenate(([0], (own >> shift).astype(np.int64), (pairs >> shift).astype(np.int64))))


def train(sample: DataFrame, epochs: int = 3) -> np.ndarray:
    """Weights learned from (id, label, text) rows, in the order of their ids' hashes.

    One task reads the sample, as each update builds on the last, so bound the
    sample.  It keeps the texts' feature slots, not the texts.  With no rows,
    all weights are zero and every score is one half.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = FollowTheLeader(1 << SLOT_BITS), []
        for batch in small_batches(batches):
            labels = batch.column("label").to_pylist()
            for label, at in zip(labels, features(batch.column("text").to_pylist())):
                seen.append((label, at.astype(np.int32)))
                model.update(at, len(at) ** -0.5, label)
        for _ in range(epochs - 1):
            for label, at in seen:
                model.update(at, len(at) ** -0.5, label)
        yield pa.RecordBatch.from_pydict({"weights": [model.weights().astype(np.float32).tobytes()]})

    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("id"), "id")
    row = ordered.mapInArrow(fit, "weights binary").first()
    return np.frombuffer(row["weights"], np.float32) if row else np.zeros(1 << SLOT_BITS, np.float32)


def quality_scores(rows: DataFrame, text: Column, weights: np.ndarray) -> DataFrame:
    """``rows`` with ``score`` added: the likelihood from 0 to 1 that a text has label 1.

    Whole texts are scored, and null counts as empty.  An existing column
    called ``score`` is replaced.
    """
    names = [c for c in rows.columns if c.lower() not in ("score", "_text")]
    given = rows.select(text.alias("_text"), *[F.col(f"`{c}`") for c in names])
    schema = given.drop("_text").withColumn("score", F.lit(0.0)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column(0).to_pylist()
            scores = [float(_logistic(weights[at].sum() * len(at) ** -0.5)) for at in features(texts)]
            columns = [*batch.columns[1:], pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[1:], "score"])

    return given.mapInArrow(score, schema)
