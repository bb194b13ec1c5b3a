"""Language identification in two steps: the language family, then the language within it.

Linear support vector machines decide both: one for every pair of families, and
one for every pair of languages inside a family, so close languages are only
told apart from each other. They work on shares of hashed words and byte runs of
the whole text, and are fitted on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmgrid.llm.features import Adagrad, Hashing, SparseRows, sample_features

#: Families of common language codes; a code that isn't here is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
#: Given to texts without any letter.
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    hashing: Hashing
    families: tuple[tuple[int, ...], ...]  # indexes into languages
    languages: tuple[str, ...]
    duels: tuple[tuple[str, int, int], ...]  # what each column of weights decides: ("family" | "language", one, other)
    weights: np.ndarray
    bias: np.ndarray

    def decide(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language index and score of each row of margins; equal votes go to the larger summed margin."""
        sure = 1 / (1 + np.exp(-np.clip(2 * margins, -500, 500)))
        family, family_sure = self._vote("family", range(len(self.families)), sure)
        language, score = np.zeros(len(margins), np.int64), np.zeros(len(margins))
        for f, members in enumerate(self.families):
            won, won_sure = self._vote("language", members, sure)
            own = family == f
            language[own], score[own] = won[own], (won_sure * family_sure)[own]
        return language, score

    def _vote(self, kind: str, members, sure: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        members = list(members)
        votes, least = np.zeros((len(sure), len(members))), np.ones((len(sure), len(members)))
        for k, (what, one, other) in enumerate(self.duels):
            if what == kind and one in members and other in members:
                for side, p in ((members.index(one), sure[:, k]), (members.index(other), 1 - sure[:, k])):
                    votes[:, side] += (p >= 0.5) + p / (len(members) + 1)
                    least[:, side] = np.minimum(least[:, side], p)
        best = votes.argmax(1)
        return np.asarray(members)[best], least[np.arange(len(sure)), best]

    def predict(self, text: Column) -> Column:
        """A struct (lang, score) for each text; texts that are null or have no letter get ``und`` and 0."""
        model = self

        @F.arrow_udf("lang string, score double")
        def known(texts: pa.Array) -> pa.Array:
            language, score = model.decide(model.hashing.project(texts, model.weights) + model.bias)
            names = np.asarray(model.languages, object)[language]
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], ["lang", "score"])

        none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
        if not self.languages:
            return none
        return F.when(F.coalesce(text, F.lit("")).rlike(r"\p{L}"), known(F.coalesce(text, F.lit("")))).otherwise(none)


def _separate(rows: SparseRows, side: np.ndarray, epochs: int, batch: int, rate: float, decay: float) -> tuple[np.ndarray, float]:
    """A linear support vector machine by subgradient steps on the squared hinge; side: 1 or -1 by row."""
    rng = np.random.default_rng(5)
    weights, bias = Adagrad(np.zeros((rows.size, 1)), rate), Adagrad(np.zeros(1), rate)
    order = np.arange(len(rows))
    for _ in range(epochs):
        rng.shuffle(order)
        for at in range(0, len(order), batch):
            picked = order[at : at + batch]
            some, y = rows.take(picked), side[picked]
            short = np.maximum(0, 1 - y * (some.dot(weights.weights)[:, 0] + bias.weights[0]))
            pull = (-2 * y * short / len(picked))[:, None]
            weights.step(some.gradient(pull) + decay * weights.weights)
            bias.step(pull.sum(0))
    return weights.weights[:, 0], float(bias.weights[0])


def fit(rows: SparseRows, languages: list[str], hashing: Hashing, epochs: int = 4, batch: int = 64, rate: float = 0.3, decay: float = 1e-6) -> LanguageModel:
    """``rows.label`` indexes ``languages``."""
    by_family = defaultdict(list)
    named = {code: family for family, codes in FAMILIES.items() for code in codes}
    for i, code in enumerate(languages):
        by_family[named.get(code.lower().split("-")[0], code)].append(i)
    families = tuple(tuple(x) for x in by_family.values())
    family_of = np.zeros(len(languages), np.int64)
    for f, members in enumerate(families):
        family_of[list(members)] = f
    duels = [("family", a, b) for a, b in combinations(range(len(families)), 2)]
    duels += [("language", a, b) for members in families for a, b in combinations(members, 2)]
    found = []
    for kind, one, other in duels:
        label = family_of[rows.label] if kind == "family" else rows.label
        own = np.flatnonzero((label == one) | (label == other))
        found.append(_separate(rows.take(own), np.where(label[own] == one, 1.0, -1.0), epochs, batch, rate, decay))
    weights = np.stack([w for w, _ in found], 1) if found else np.zeros((hashing.size, 0))
    return LanguageModel(hashing, families, tuple(languages), tuple(duels), weights.astype(np.float32), np.array([b for _, b in found]))


def train_language(docs: DataFrame, labels: DataFrame, sample: int = 4000, hashing: Hashing = Hashing()) -> LanguageModel:
    """Fits on at most ``sample`` documents. ``docs``: id, text. ``labels``: id, label (a language code; nulls are left out).

    With no labelled document there is nothing to learn: every text's language is undetermined then.
    """
    labels = labels.where("label is not null")
    languages = [r["label"] for r in labels.select("label").distinct().orderBy("label").collect()]
    if not languages:
        return LanguageModel(hashing, (), (), (), np.zeros((hashing.size, 0), np.float32), np.zeros(0))
    index = F.create_map(*[F.lit(x) for i, code in enumerate(languages) for x in (code, i)])
    return fit(sample_features(docs, labels.withColumn("label", index[F.col("label")]), hashing, sample), languages, hashing)
