"""Text quality from learned subword embeddings.

Every word and every run of one to three bytes has a small vector, found by
hashing. A document is the average of its vectors; a softmax over it tells good
text from poor text. Vectors and softmax are learned together by stochastic
gradient descent on a bounded sample of labelled documents. As both are linear,
scoring needs only one number for each bucket, so whole texts are scored in one
pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmgrid.llm.features import Adagrad, Hashing, SparseRows, sample_features

#: Case counts: text all in capitals is a sign of poor quality.
HASHING = Hashing(fold=False)


@dataclass(frozen=True)
class QualityModel:
    hashing: Hashing
    weights: np.ndarray  # one log-odds for each bucket
    bias: float

    def score(self, text: Column) -> Column:
        """The probability, 0 to 1, that a text is good. Null and empty texts get the model's bias alone."""
        hashing, weights, bias = self.hashing, self.weights, self.bias

        @F.arrow_udf("double")
        def good(texts: pa.Array) -> pa.Array:
            odds = hashing.project(texts, weights[:, None])[:, 0] + bias
            return pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

        return good(F.coalesce(text, F.lit("")))


def fit(rows: SparseRows, hashing: Hashing, dims: int = 8, epochs: int = 6, batch: int = 32, rate: float = 0.05) -> QualityModel:
    """Learns the vectors. Without examples of both labels the score is 0.5 for every text."""
    if len(np.unique(rows.label)) < 2:
        return QualityModel(hashing, np.zeros(hashing.size, np.float32), 0.0)
    rng = np.random.default_rng(11)
    vectors = Adagrad(rng.normal(0, 0.1, (hashing.size, dims)), rate)
    output = Adagrad(rng.normal(0, 0.1, (dims, 2)), rate)
    bias = Adagrad(np.zeros(2), rate)
    order = np.arange(len(rows))
    for _ in range(epochs):
        rng.shuffle(order)
        for at in range(0, len(order), batch):
            some = rows.take(order[at : at + batch])
            mean = some.dot(vectors.weights)
            odds = mean @ output.weights + bias.weights
            error = np.exp(odds - odds.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(some)), some.label] -= 1
            error /= len(some)
            to_vectors = error @ output.weights.T
            output.step(mean.T @ error)
            bias.step(error.sum(0))
            vectors.step(some.gradient(to_vectors))
    one = output.weights[:, 1] - output.weights[:, 0]
    return QualityModel(hashing, (vectors.weights @ one).astype(np.float32), float(bias.weights[1] - bias.weights[0]))


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = 3000, hashing: Hashing = HASHING) -> QualityModel:
    """Fits on at most ``sample`` documents.

    ``docs``: id, text. ``labels``: id, label (1 good, 0 poor; other values and
    nulls are left out). Ids that repeat count once for each of their rows.
    """
    return fit(sample_features(docs, labels.where("label in (0, 1)"), hashing, sample), hashing)
