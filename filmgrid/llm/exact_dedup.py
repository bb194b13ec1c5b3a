"""Exact deduplication of whole texts by counting quotient filters.

Every partition counts the 64-bit fingerprints of its texts in a quotient filter
of its own: the high bits of a fingerprint name a slot range, only the remainder
is stored, sorted, with a count beside it. Nothing is lost that way, so filters
merge by their sorted remainders into exact counts of the whole table.
Fingerprints counted once belong to texts that have no copy, and such texts never
move. Only texts whose fingerprint was counted more than once are compared byte
by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmgrid.llm.sharing import drop_marked, join_sized, numbered, stored
from filmgrid.llm.words import U64


def filter_of(prints: np.ndarray, counts: np.ndarray) -> bytes:
    """Packs sorted distinct fingerprints and their counts.

    Layout: the number q of quotient bits and of fingerprints; a bitmap of the
    2**q quotients in use; a bitmap that marks the last remainder of each run;
    the remainders, in as few bytes as they need; a bitmap of the counts over
    one; those counts. q fits the filter's load, so small filters stay small.
    """
    q = max(3, int(len(prints)).bit_length())
    quotients = prints >> U64(64 - q)
    used = np.zeros(1 << q, bool)
    used[quotients] = True
    run_end = np.append(quotients[1:] != quotients[:-1], True)[: len(prints)]
    width = -(-(64 - q) // 8)
    rest = (prints & U64((1 << (64 - q)) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    more = counts > 1
    head = np.array([q, len(prints)], "<u8")
    return b"".join(x.tobytes() for x in (head, np.packbits(used), np.packbits(run_end), rest, np.packbits(more), counts[more].astype("<u8")))


def entries(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints, in order, and the counts that ``filter_of`` packed."""
    q, n = (int(x) for x in np.frombuffer(packed, "<u8", 2))
    at = 16

    def take(size: int) -> np.ndarray:
        nonlocal at
        at += size
        return np.frombuffer(packed, np.uint8, size, at - size)

    used = np.flatnonzero(np.unpackbits(take((1 << q) // 8)))
    run_end = np.unpackbits(take(-(-n // 8)), count=n).astype(np.int64)
    width = -(-(64 - q) // 8)
    rest = np.zeros((n, 8), np.uint8)
    rest[:, :width] = take(n * width).reshape(n, width)
    more = np.unpackbits(take(-(-n // 8)), count=n).astype(bool)
    counts = np.ones(n, np.int64)
    counts[more] = np.frombuffer(packed, "<u8", int(more.sum()), at)
    run = np.cumsum(run_end) - run_end
    return (used[run].astype(U64) << U64(64 - q)) | rest.view("<u8")[:, 0].astype(U64), counts


def merged(filters: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The entries of several filters as one: equal fingerprints add their counts."""
    found = [entries(x) for x in filters]
    prints, counts = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(prints, kind="stable")
    prints, counts = prints[order], counts[order]
    first = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])[: len(prints)])
    return prints[first], np.add.reduceat(counts, first) if len(first) else counts


def _count_partition(bits: int):
    """One filter for each of the 2**bits fingerprint ranges that a partition has texts in."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [b.column(0).to_numpy(zero_copy_only=False).view(U64) for b in batches]
        prints, counts = np.unique(np.concatenate([*seen, np.zeros(0, U64)]), return_counts=True)
        part = (prints >> U64(64 - bits)).astype(np.int64) if bits else np.zeros(len(prints), np.int64)
        cuts = np.flatnonzero(np.diff(part)) + 1
        groups = [x for x in zip(np.split(prints, cuts), np.split(counts, cuts), np.split(part, cuts), strict=True) if len(x[0])]
        yield pa.RecordBatch.from_pydict({"part": pa.array([int(p[0]) for _, _, p in groups], pa.int64()), "filter": pa.array([filter_of(h, n) for h, n, _ in groups], pa.binary())})

    return count


def _repeated(key: tuple, filters: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    prints, counts = merged([x for batch in filters for x in batch.column("filter").to_pylist()])
    yield pa.RecordBatch.from_pydict({"print": prints[counts > 1].view(np.int64)})


def repeated_prints(prints: DataFrame, bits: int | None = None) -> DataFrame:
    """The values of a one-column table of longs that it has more than once, one row each (print)."""
    if bits is None:  # a few ranges for each task that merges them
        bits = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 2
    filters = prints.mapInArrow(_count_partition(bits), "part long, filter binary")
    return filters.groupBy("part").applyInArrow(_repeated, "print long")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """Finds equal texts and which row of each group stays: the one with the largest id.

    Returns one row per row of ``docs``: id, keep_id, group_size, kept,
    text_sha256, and ``row``, the row's number in ``row_col``. Null counts as an
    empty text, and empty texts are copies of each other. Rows that repeat both
    id and text are copies as well: the last of them stays. A null id is smaller
    than any other. Other columns are ignored. Without ``row_col``, ids and texts are
    stored and numbered first; with it, ``docs`` must be stored with these numbers.
    """
    if row_col is None:
        docs, row_col = numbered(docs.select(*dict.fromkeys([id_col, text_col])))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.col(row_col).alias("row"))
    marked = rows.withColumn("print", F.xxhash64("text"))
    repeated = stored(repeated_prints(marked.select("print")))
    # Grouping by the text itself is the comparison of bytes; copies meet within each partition first.
    groups = join_sized(marked, repeated, "print", "left_semi").groupBy("text").agg(F.max(F.struct("id", "row")).alias("last"), F.count("*").alias("size"))
    groups = stored(groups.where("size > 1").select(F.sha2("text", 256).alias("text_sha256"), "last", "size"))
    found = join_sized(rows.select("id", "row", F.sha2("text", 256).alias("text_sha256")), groups, "text_sha256", "left")
    alone = F.col("last").isNull()
    return found.select(
        F.col("id").alias(id_col),
        F.when(alone, F.col("id")).otherwise(F.col("last.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("last.row") == F.col("row"))).alias("kept"),
        "text_sha256",
        "row",
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts; the columns stay as they are."""
    docs, place = numbered(docs)
    return drop_marked(docs, place, exact_copies(docs, id_col, text_col, place))
