"""Scoring texts with a hashed maximum-entropy language model.

A token's probability is factored: first its class, given the tokens before it,
then the token within its class by its corpus count. The class comes from a
softmax whose features are the previous token, the one before that (a skip), both
together, and the third last; each is hashed to a row of weights. Classes group
tokens that are spelled alike, so a token never seen before has one as well.

Every partition of the training text makes gradient steps of its own from the same
start, and the results are averaged, each row of weights by how often its features
occurred there. Counts are taken over the whole training text. The most frequent
tokens are known to every task; the counts of all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmgrid.llm.sharing import join_sized, stored
from filmgrid.llm.words import LOWER, U64, Slice, mix, slices

CLASSES = 32
#: Rows of weights, as a power of two; features a token has; tokens known to every task; tokens a gradient step.
ROW_BITS, FEATURES, FREQUENT, STEP = 15, 4, 1 << 18, 8192
#: The hash that stands for the end of a text, and for what comes before its start.
END = U64(0xE4D0F7E87)
_BLOCK = 1 << 10
_TURNS = [U64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]


def tokens(s: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, spelling and document of each token of a slice. Every text has an end token after its last word.

    A spelling has a bit for each of 64 groups of byte pairs that occur in the word.
    """
    starts, _, docs = s.word_spans()
    data = LOWER[s.data]
    at = np.arange(len(starts)) + docs
    n = len(starts) + s.n
    hashed, spelling, owner = np.full(n, END), np.zeros(n, U64), np.zeros(n, np.int64)
    if len(starts):
        pair = data.astype(np.uint32)
        pair[:-1] = pair[:-1] * np.uint32(31) + data[1:]
        bits = U64(1) << ((pair * np.uint32(2654435761)) >> np.uint32(26)).astype(U64)
        bits[data <= 32] = 0
        hashed[at], spelling[at] = s.word_hashes(starts), np.bitwise_or.reduceat(bits, starts)
    counts = np.bincount(docs, minlength=s.n) + 1
    owner[:] = np.repeat(np.arange(s.n), counts)
    return hashed, spelling, owner


def feature_rows(hashed: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The weight rows of each token's context."""
    before = []
    for back in (1, 2, 3):
        b = np.full(len(hashed), END)
        b[back:] = np.where(owner[back:] == owner[:-back], hashed[:-back], END)
        before.append(b)
    one, two, three = before
    keys = (one, two, one * _TURNS[3] + two, three)
    return np.stack([((k * turn) >> U64(64 - ROW_BITS)).astype(np.int64) for k, turn in zip(keys, _TURNS, strict=True)], 1)


def _bits(spelling: np.ndarray) -> np.ndarray:
    return np.unpackbits(spelling.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)


@dataclass
class Vocabulary:
    """What tasks know of the corpus: its frequent tokens, the centres of the classes, and the classes' masses."""

    token: np.ndarray  # sorted hashes
    count: np.ndarray
    kind: np.ndarray
    centres: np.ndarray
    log_mass: np.ndarray | None = None  # log10 by class, the end token's last
    start: np.ndarray | None = None  # the place of the first token with each value of the leading bits

    def place(self, hashed: np.ndarray) -> np.ndarray:
        """Where each hash is among the tokens, if it is there."""
        if self.start is None:
            self.start = np.searchsorted(self.token, np.arange(1 << 20, dtype=U64) << U64(44)).astype(np.int32)
        last = max(0, len(self.token) - 1)
        at = np.minimum(self.start[hashed >> U64(44)], last)
        ahead = np.flatnonzero(self.token[at] < hashed) if len(self.token) else at[:0]
        while len(ahead):
            ahead = ahead[at[ahead] < last]
            at[ahead] += 1
            ahead = ahead[self.token[at[ahead]] < hashed[ahead]]
        return at

    def classes(self, spelling: np.ndarray) -> np.ndarray:
        out = np.zeros(len(spelling), np.int64)
        for at in range(0, len(spelling), 1 << 16):
            some = _bits(spelling[at : at + (1 << 16)])
            out[at : at + len(some)] = (some @ self.centres.T - (self.centres**2).sum(1) / 2).argmax(1)
        return out

    def look_up(self, hashed: np.ndarray, spelling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and count of each token; the count is -1 where only the joined counts know."""
        at = self.place(hashed)
        found = self.token[at] == hashed if len(self.token) else np.zeros(len(hashed), bool)
        kind, count = np.full(len(hashed), CLASSES), np.full(len(hashed), -1)
        kind[found], count[found] = self.kind[at[found]], self.count[at[found]]
        rest = np.flatnonzero(~found & (hashed != END))
        kind[rest] = self.classes(spelling[rest])
        kind[hashed == END] = CLASSES
        return kind, count


def _centres(spelling: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Class centres by k-means over the most frequent tokens."""
    bits = _bits(spelling[:20_000])
    weight = np.sqrt(weight[:20_000].astype(np.float32))
    if not len(bits):
        return np.zeros((CLASSES, 64), np.float32)
    centres = bits[np.linspace(0, len(bits) - 1, CLASSES).astype(int)] + np.arange(CLASSES)[:, None] * np.float32(1e-6)
    for _ in range(15):
        near = (bits @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        total = np.bincount(near, weight, CLASSES)
        sums = np.stack([np.bincount(near, bits[:, j] * weight, CLASSES) for j in range(64)], 1)
        centres = np.where(total[:, None] > 0, sums / np.maximum(total, 1e-9)[:, None], centres).astype(np.float32)
    return centres


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [tokens(s)[:2] for s in slices(batch.column("text"))]
        hashed, first, n = np.unique(np.concatenate([h for h, _ in found]), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_pydict({"token": hashed.view(np.int64), "spelling": np.concatenate([x for _, x in found])[first].view(np.int64), "n": n})


def _softmax(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray) -> np.ndarray:
    odds = weights.take(rows[:, 0], 0)
    odds += bias
    for j in range(1, FEATURES):
        odds += weights.take(rows[:, j], 0)
    odds -= odds.max(1, keepdims=True)
    np.exp(odds, out=odds)
    odds /= odds.sum(1, keepdims=True)
    return odds


def _sum_by_row(flat: np.ndarray, error: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The weight rows in ``flat`` (each feature's rows, token by token), how often each is there, and its summed error."""
    order = np.argsort(flat.astype(np.uint16), kind="stable")
    ordered, token = flat[order], order % len(error)
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    n = np.diff(np.append(first, len(ordered)))
    total = error.take(token[first], 0)
    for i in np.flatnonzero(n > 32).tolist():
        total[i] = error.take(token[first[i] : first[i] + n[i]], 0).sum(0)
    # The many rows with few tokens: their second tokens at once, then their third, and so on.
    few, k = np.flatnonzero((n > 1) & (n <= 32)), 1
    while len(few):
        total[few] += error.take(token[first[few] + k], 0)
        k += 1
        few = few[n[few] > k]
    return ordered[first], n, total


def _train(shared, bias: np.ndarray, rate: float):
    """Gradient steps over a partition; gives its weights times the occurrences of each row, in blocks of rows."""

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        weights = np.zeros((1 << ROW_BITS, CLASSES + 1), np.float32)
        seen = np.zeros(1 << ROW_BITS, np.float32)
        for batch in batches:
            for s in slices(batch.column("text")):
                hashed, spelling, owner = tokens(s)
                kind, rows = known.look_up(hashed, spelling)[0], feature_rows(hashed, owner)
                for at in range(0, len(kind), STEP):
                    some, own = rows[at : at + STEP], kind[at : at + STEP]
                    error = -_softmax(weights, bias, some)
                    error[np.arange(len(own)), own] += 1
                    touched, n, total = _sum_by_row(some.T.ravel(), error)
                    seen[touched] += n
                    total *= (rate / np.sqrt(seen[touched]))[:, None]
                    weights[touched] += total
        sums = np.concatenate([weights * seen[:, None], seen[:, None]], 1).reshape(-1, _BLOCK, CLASSES + 2)
        used = [b for b in range(len(sums)) if sums[b, :, -1].any()]
        yield pa.RecordBatch.from_pydict({"block": pa.array(used, pa.int64()), "sums": pa.array([sums[b].tobytes() for b in used], pa.binary())})

    return steps


def _add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_BLOCK * (CLASSES + 2), np.float32)
    for batch in batches:
        for x in batch.column("sums"):
            total += np.frombuffer(x.as_buffer(), np.float32)
    yield pa.RecordBatch.from_pydict({"block": pa.array([key[0].as_py()]), "sums": pa.array([total.tobytes()], pa.binary())})


def _score(shared, weights_shared, bias: np.ndarray):
    """For each text: its tokens, what the model and the frequent tokens' counts give, and the other tokens."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = shared.value, weights_shared.value
        for batch in batches:
            for s in slices(batch.column("text")):
                hashed, spelling, owner = tokens(s)
                kind, count = known.look_up(hashed, spelling)
                rows = feature_rows(hashed, owner)
                chance = np.concatenate([_softmax(weights, bias, rows[at : at + STEP])[np.arange(len(k)), k] for at in range(0, len(kind), STEP) for k in [kind[at : at + STEP]]])
                model = np.log10(np.maximum(chance, 1e-30)) - known.log_mass[kind]
                rare = count < 0
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner[rare], minlength=s.n))])
                own = batch.slice(s.first, s.n)
                yield pa.RecordBatch.from_pydict({
                    "row": own.column("row"),
                    "id": own.column("id"),
                    "n_tokens": np.bincount(owner, minlength=s.n),
                    "frequent": np.bincount(owner, ~rare, s.n).astype(np.int64),
                    "log_counts": np.bincount(owner, np.log10(np.where(rare, 0, count) + 1.0), s.n),
                    "model": np.bincount(owner, model, s.n),
                    "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashed[rare].view(np.int64))),
                })

    return score


def _most_frequent(counts: DataFrame) -> DataFrame:
    """The tokens whose counts reach a bound that at most ``FREQUENT`` of them reach."""
    level = F.floor(F.log2("n") * 16)
    reached, least = 0, None
    for r in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):  # at most 16 levels for each doubling
        reached += r["count"]
        if reached > FREQUENT:
            break
        least = r["level"]
    return counts.where(level >= least) if least is not None else counts.where("false")


def score_texts(docs: DataFrame, training: str, id_col: str = "doc_id", text_col: str = "text", rate: float = 0.1) -> DataFrame:
    """Scores every text with a model learned from the rows of ``docs`` for which the SQL condition ``training`` holds.

    Returns one row per row of ``docs``: id, n_tokens, n_known (tokens that the
    training text has), train_tokens (its number of tokens), base_score (log10
    probability by add-one counts), score (log10 probability by the model). Tokens
    are runs without ASCII white space, with A-Z as a-z, and one end for each text;
    a null or empty text has the end alone. Without training text every token is
    unknown. Tokens are told apart by 64-bit hashes. ``docs`` must give the same rows
    each time, in any order.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    learned = docs.where(training).select(text)
    counts = learned.mapInArrow(_count, "token long, spelling long, n long")
    counts = stored(counts.groupBy("token").agg(F.min("spelling").alias("spelling"), F.sum("n").alias("n")))
    size = counts.agg(F.count("*").alias("types"), F.coalesce(F.sum("n"), F.lit(0)).alias("all")).first()
    top = _most_frequent(counts).orderBy(F.desc("n"), "token").toPandas()
    spelling, n = top["spelling"].to_numpy(np.int64).view(U64), top["n"].to_numpy(np.int64)
    known = Vocabulary(np.zeros(0, U64), n[:0], n[:0], _centres(spelling, n))
    token = top["token"].to_numpy(np.int64).view(U64)
    order = np.argsort(token)
    kind = np.where(token == END, CLASSES, known.classes(spelling))
    known.token, known.count, known.kind = token[order], n[order], kind[order]

    # The mass of a class: its tokens' counts, each with one more, and one token that is unknown.
    @F.arrow_udf("int")
    def kind_of(tokens: pa.Array, spellings: pa.Array) -> pa.Array:
        hashed = tokens.to_numpy(zero_copy_only=False).view(U64)
        return pa.array(np.where(hashed == END, CLASSES, known.classes(spellings.to_numpy(zero_copy_only=False).view(U64))), pa.int32())

    by_class = counts.groupBy(kind_of("token", "spelling").alias("kind")).agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect()
    mass, seen = np.ones(CLASSES + 1), np.ones(CLASSES + 1)
    for r in by_class:
        mass[r["kind"]] += r["n"] + r["types"]
        seen[r["kind"]] += r["n"]
    mass[CLASSES] = max(1.0, mass[CLASSES] - 1)  # the end is never unknown
    known.log_mass = np.log10(mass)
    bias = np.log(seen / seen.sum()).astype(np.float32)

    shared = spark.sparkContext.broadcast(known)
    blocks = learned.mapInArrow(_train(shared, bias, rate), "block long, sums binary").withColumn("some", F.expr("pmod(xxhash64(sums), 64)"))
    # Summed in two steps, so that no task reads what all partitions have learned.
    blocks = blocks.groupBy("block", "some").applyInArrow(_add, "block long, sums binary").groupBy("block").applyInArrow(_add, "block long, sums binary")
    weights = np.zeros((1 << ROW_BITS, CLASSES + 1), np.float32)
    for r in blocks.collect():
        sums = np.frombuffer(bytes(r["sums"]), np.float32).reshape(_BLOCK, CLASSES + 2)
        weights[r["block"] * _BLOCK : (r["block"] + 1) * _BLOCK] = sums[:, :-1] / np.maximum(sums[:, -1:], 1)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text)
    kind = dict(rows.dtypes)["id"]
    parts = stored(rows.mapInArrow(_score(shared, spark.sparkContext.broadcast(weights), bias), f"row long, id {kind}, n_tokens long, frequent long, log_counts double, model double, rare array<long>"))
    rare = parts.select("row", F.explode("rare").alias("token")).join(counts.select("token", "n"), "token")
    rare = stored(rare.groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_log")))
    scored = join_sized(parts.drop("rare"), rare, "row", "left")
    log_counts = F.col("log_counts") + F.coalesce("rare_log", F.lit(0.0))
    return scored.select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("frequent") + F.coalesce("rare_known", F.lit(0))).cast("long").alias("n_known"),
        F.lit(size["all"]).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * F.lit(float(np.log10(size["all"] + size["types"] + 1.0)))).alias("base_score"),
        (log_counts + F.col("model")).alias("score"),
    )
