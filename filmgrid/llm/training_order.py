"""Token sequences in training order, as shards of fixed stride.

Every text is cut into sequences of equal length. A keyed Feistel network over the
smallest even power of two that holds them all permutes their numbers; a number that
lands outside is sent through again until it lands inside. Each sequence so has one
slot of its own, in an order that looks random and follows from the key alone,
without a shuffle table. Partitions hold ranges of slots, in order, and every sequence
takes the same number of bytes. So training reads the files of a written table one after
another, and resumes at any slot.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmgrid.llm.sharing import numbered
from filmgrid.llm.words import U64, mix

ROUNDS = 6
#: Bytes of sequences in a partition, and so in a written file.
FILE_BYTES = 1 << 26


def slot_of(number: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slots, 0 to n - 1, of sequence numbers 0 to n - 1."""
    half = U64(max(1, -(-max(1, n - 1).bit_length() // 2)))
    low = U64((1 << int(half)) - 1)
    out = number.astype(U64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for r in range(ROUNDS):
            left, right = right, left ^ (mix(right + U64((key * ROUNDS + r + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) & low)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= U64(n)]
    return out.astype(np.int64)


def training_shards(docs: DataFrame, id_col: str, tokens_col: str, length: int = 1024, key: int = 1, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Sequences of ``length`` bytes of token ids, in the order that ``key`` gives.

    ``tokens_col`` is binary: token ids in a fixed number of bytes that divides
    ``length``. Returns one row per sequence: slot (from 0, without gaps), the id of its
    document, n_bytes (how many of its bytes are token ids) and tokens. A document's last
    sequence is filled up with zero bytes, which may look like a token: n_bytes tells.
    Partitions hold equal ranges of slots, sorted, so files that are written from them have
    the slots in the order of their names.

    Null and empty documents have no sequence. Documents that repeat an id are documents
    like others. Sequences are stored with their numbers before they get slots.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(tokens_col).alias("tokens")).where("octet_length(tokens) > 0")
    pieces = F.expr(f"transform(sequence(0L, (octet_length(tokens) - 1) div {length}), k -> substring(tokens, cast(k * {length} + 1 as int), {length}))")
    cut, place = numbered(rows.select("id", F.explode(pieces).alias("tokens")))
    sizes = dict(cut.groupBy(F.shiftright(place, 33)).count().collect())  # one number for each partition, as these numbers are made
    starts, n = np.zeros(max(sizes, default=0) + 1, np.int64), 0
    for part in sorted(sizes):
        starts[part] = n
        n += sizes[part]

    @F.arrow_udf("long")
    def slot(places: pa.Array) -> pa.Array:
        at = places.to_numpy()
        return pa.array(slot_of(starts[at >> 33] + (at & ((1 << 33) - 1)), n, key))

    placed = cut.select(slot(place).alias("slot"), F.col("id").alias(id_col), F.octet_length("tokens").alias("n_bytes"), "tokens")
    per_file = max(1, file_bytes // length)
    # Slots have no gaps, so ranges of equal size need no sampling.
    files = placed.repartitionById(max(1, -(-n // per_file)), F.expr(f"cast(slot div {per_file} as int)")).sortWithinPartitions("slot")
    return files.withColumn("tokens", F.expr(f"rpad(tokens, {length}, X'00')"))


def sequences_from(shards: DataFrame, slot: int) -> DataFrame:
    """The sequences from ``slot`` on, without filling, for a training run that resumes there."""
    return shards.where(F.col("slot") >= slot).withColumn("tokens", F.expr("substring(tokens, 1, n_bytes)"))
