"""Hashed features of whole texts: words, neighbouring words, and character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmgrid.llm.words import LOWER, U64, Slice, slices

_GRAM_FACTORS = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917), np.uint32(668265263))


def gram_buckets(data: np.ndarray, bounds: np.ndarray, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the run of ``size`` bytes (up to 4) at each position, and each document's number of runs.

    Documents lie end to end; runs that reach into the next one are in no
    document's number, so ``per_document`` leaves them out.
    """
    n = max(0, len(data) - size + 1)
    code = np.zeros(n, np.uint32)
    for i in range(size):
        code <<= np.uint32(8)
        code |= data[i : i + n]
    code *= _GRAM_FACTORS[size - 1]
    code ^= code >> np.uint32(15)
    code *= np.uint32(2246822519)
    code >>= np.uint32(32 - bits)
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    return code, counts


def document_features(s: Slice, bits: int, grams: tuple[int, ...], words: bool = True, fold: bool = True) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of features of a slice, each as (buckets, first position by document, count by document).

    Group g uses the buckets from g * 2**bits on. ``fold`` treats A-Z as a-z.
    """
    out = []
    data = LOWER[s.data] if fold else s.data
    for g, size in enumerate(grams):
        code, counts = gram_buckets(data, s.bounds, size, bits)
        code += np.uint32(g << bits)
        out.append((code, s.bounds[:-1], counts))
    if words:
        starts, _, docs = s.word_spans()
        hashed = s.word_hashes(starts, lower=fold)
        counts = np.bincount(docs, minlength=s.n)
        first = np.cumsum(counts) - counts
        base = len(grams) << bits
        out.append(((hashed >> U64(64 - bits)).astype(np.uint32) + np.uint32(base), first, counts))
        again = np.zeros(len(hashed), bool)  # a word that stood up to three words before
        for back in (1, 2, 3):
            again[back:] |= (hashed[back:] == hashed[:-back]) & (docs[back:] == docs[:-back])
        out.append((again.astype(np.uint32) + np.uint32(base + (1 << bits)), first, counts))
    return out


def n_buckets(bits: int, grams: tuple[int, ...], words: bool = True) -> int:
    return ((len(grams) + words) << bits) + 2 * words


def per_document(values: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums ``values`` (by position) over each document's positions."""
    total = np.zeros((len(first), *values.shape[1:]), np.float64)
    full = np.flatnonzero(counts)
    if len(full):
        edges = np.stack([first[full], first[full] + counts[full]], 1).ravel()
        tail = edges[-1] == len(values)
        total[full] = np.add.reduceat(values, edges[:-1] if tail else edges, dtype=np.float64)[::2]
    return total


@dataclass(frozen=True)
class Hashing:
    """How texts become features: n-gram lengths, buckets a group (2**bits), and whether case counts."""

    bits: int = 12
    grams: tuple[int, ...] = (1, 2, 3)
    fold: bool = True

    @property
    def size(self) -> int:
        return n_buckets(self.bits, self.grams)

    def groups(self, s: Slice) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        return document_features(s, self.bits, self.grams, fold=self.fold)

    def project(self, texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        """For each text, the sum over the groups of the mean weight of the features in it."""
        out = np.zeros((len(texts), weights.shape[1]))
        for s in slices(texts):
            for code, first, counts in self.groups(s):
                for j in range(weights.shape[1]):
                    out[s.first : s.first + s.n, j] += per_document(weights[:, j][code], first, counts) / np.maximum(counts, 1)
        return out


@dataclass
class SparseRows:
    """Feature shares of sampled documents: row i has ``feature[first[i]:first[i + 1]]`` with ``share``."""

    first: np.ndarray
    feature: np.ndarray
    share: np.ndarray
    label: np.ndarray
    size: int

    def __len__(self) -> int:
        return len(self.label)

    def take(self, rows: np.ndarray) -> SparseRows:
        counts = self.first[rows + 1] - self.first[rows]
        first = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(first[-1]) + np.repeat(self.first[rows] - first[:-1], counts)
        return SparseRows(first, self.feature[at], self.share[at], self.label[rows], self.size)

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.first))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        rows = self.row_of()
        return np.stack([np.bincount(rows, weights[self.feature, j] * self.share, len(self)) for j in range(weights.shape[1])], 1)

    def gradient(self, by_row: np.ndarray) -> np.ndarray:
        """The transposed product: what each feature's weights get from an error by row."""
        rows = self.row_of()
        return np.stack([np.bincount(self.feature, by_row[rows, j] * self.share, self.size) for j in range(by_row.shape[1])], 1)


def _shares(hashing: Hashing):
    def batches(found):
        for batch in found:
            features, shares = [], []
            for s in slices(batch.column("text")):
                groups = hashing.groups(s)
                for i in range(s.n):
                    own = [np.unique(code[first[i] : first[i] + counts[i]], return_counts=True) for code, first, counts in groups]
                    features.append(np.concatenate([b for b, _ in own]).astype(np.uint32).tobytes())
                    shares.append(np.concatenate([n / max(1, n.sum()) for _, n in own]).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_pydict({"label": batch.column("label"), "feature": pa.array(features, pa.binary()), "share": pa.array(shares, pa.binary())})

    return batches


def sample_features(docs: DataFrame, labelled: DataFrame, hashing: Hashing, most: int) -> SparseRows:
    """Features of at most ``most`` labelled documents, chosen by a hash of their id.

    ``docs`` has ``id`` and ``text``, ``labelled`` has ``id`` and an integer ``label``.
    Only the chosen documents are turned into features and sent to the trainer.
    """
    chosen = labelled.where("label is not null").orderBy(F.xxhash64("id"), "id", "label").limit(most)
    rows = docs.select("id", "text").join(F.broadcast(chosen.select("id", "label")), "id").select(F.col("label").cast("int"), "text")
    found = rows.mapInArrow(_shares(hashing), "label int, feature binary, share binary").toPandas()
    found = found.sort_values(["label", "feature", "share"], ignore_index=True)  # the same model whatever order tasks end in
    feature = [np.frombuffer(x, np.uint32) for x in found["feature"]]
    first = np.concatenate([[0], np.cumsum([len(x) for x in feature])]).astype(np.int64)
    joined = np.concatenate([*feature, np.zeros(0, np.uint32)])
    share = np.frombuffer(b"".join(found["share"]), np.float32)
    return SparseRows(first, joined, share, found["label"].to_numpy(np.int64), hashing.size)


class Adagrad:
    """Gradient steps that get shorter for weights that have moved much."""

    def __init__(self, weights: np.ndarray, rate: float):
        self.weights, self.rate, self.seen = weights, rate, np.full(weights.shape, 1e-8)

    def step(self, gradient: np.ndarray) -> None:
        self.seen += gradient * gradient
        self.weights -= self.rate * gradient / np.sqrt(self.seen)
