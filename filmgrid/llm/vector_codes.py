"""Product quantisation of vectors in whole numbers, with remembered grid cells.

A vector is cut into equal parts, and each part is replaced by the number of the nearest
entry in the codebook of its position. Codebooks are fitted on all vectors: tasks sum the
parts of each entry, Spark adds these sums up, and only the new entries, whose size doesn't
depend on the data, reach the driver.

Most entries are out of the question for most parts. So space is laid out in coarse cells,
and for each cell that a task meets it remembers the entries that can be nearest to some
point of the cell: those whose least distance to the cell's box is no more than the
smallest of all greatest distances. Parts are compared with the entries of their cell alone.
All arithmetic is exact, so results don't depend on how rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmgrid.llm.matrices import matrix, usable
from filmgrid.llm.sharing import stored

#: Whole numbers beyond this size could overflow when distances are summed.
LARGEST = 1 << 25
#: Cells that a task remembers for each part; beyond that it starts anew.
REMEMBERED = 1 << 16
#: Numbers in the largest temporary array, as a bound on the parts that are compared at a time.
AT_A_TIME = 1 << 22


class Cells:
    """The nearest entries of one codebook (entries by dimensions), found through remembered cells."""

    def __init__(self, book: np.ndarray):
        self.book = book
        # Cells about as wide as entries lie apart in one dimension hold few candidates and are met often.
        spread = max(1, int(np.ptp(book, axis=0).max(initial=1)))
        self.shift = max(1, spread.bit_length() - 2)
        self.codes = np.random.default_rng(11).integers(1, 1 << 62, book.shape[1], dtype=np.int64) | 1
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.int64)
        self.cells = np.zeros((0, self.book.shape[1]), np.int64)
        self.possible = np.zeros((0, len(self.book)), bool)

    def _candidates(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, the entries that aren't farther than another one from all of its points."""
        low = (cells << self.shift)[:, None]
        high = low + (1 << self.shift) - 1
        under, over = low - self.book, self.book - high
        least = (np.maximum(np.maximum(under, over), 0) ** 2).sum(2)
        most = (np.maximum(np.abs(under), np.abs(over)) ** 2).sum(2)
        return least <= most.min(1, keepdims=True)

    def _remember(self, hashes: np.ndarray, cells: np.ndarray) -> None:
        new, first = np.unique(hashes, return_index=True)
        hashes = np.concatenate([self.hashes, new])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.cells = np.concatenate([self.cells, cells[first]])[order]
        self.possible = np.concatenate([self.possible, self._candidates(cells[first])])[order]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest entry to each part, the lower one in a tie, and its squared distance."""
        step = min(REMEMBERED, max(1, AT_A_TIME // self.book.size))
        found = [self._nearest(parts[i : i + step]) for i in range(0, len(parts), step)]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2

    def _nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cells = parts >> self.shift
        hashes = (cells * self.codes).sum(1)
        new = ~np.isin(hashes, self.hashes)
        if new.any():
            if len(self.hashes) + new.sum() > REMEMBERED:
                self._forget()
                new[:] = True
            self._remember(hashes[new], cells[new])
        at = np.searchsorted(self.hashes, hashes)
        possible = self.possible[at]
        # Another cell with the same hash says nothing about this one.
        possible |= (self.cells[at] != cells).any(1, keepdims=True)
        row, entry = np.nonzero(possible)
        distance = ((parts[row] - self.book[entry]) ** 2).sum(1)
        first = np.searchsorted(row, np.arange(len(parts)))
        least = np.minimum.reduceat(distance, first)
        hit = np.flatnonzero(distance == least[row])
        hit = hit[np.diff(row[hit], prepend=-1) > 0]
        return entry[hit], least


def _assigned(column: pa.ListArray, cells: list[Cells]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part: its rows, their nearest entries and squared distances."""
    x = matrix(column, np.int64)
    for part, book in zip(np.split(x, len(cells), axis=1), cells, strict=True):
        yield part, *book.nearest(part)


def _sums(books: np.ndarray):
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = [Cells(b) for b in books]
        total, count = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for i, (part, entry, _) in enumerate(_assigned(batch.column(0), cells)):
                np.add.at(total[i], entry, part)
                count[i] += np.bincount(entry, minlength=len(count[i]))
        i, j = np.nonzero(count)
        yield pa.RecordBatch.from_pydict({"part": i, "entry": j, "n": count[i, j], "total": pa.array(total[i, j].tolist(), pa.list_(pa.int64()))})

    return sums


def fit_codebooks(whole: DataFrame, first: np.ndarray, rounds: int) -> np.ndarray:
    """Moves codebooks (part, entry, place) to the means of what is nearest to them, a number of times. ``whole`` has one column of whole-number vectors."""
    books = first
    for _ in range(rounds):
        sums = whole.mapInArrow(_sums(books), "part long, entry long, n long, total array<long>")
        each = [F.sum(F.col("total")[i]).alias(f"s{i}") for i in range(books.shape[2])]
        books = books.copy()
        for part, entry, n, *total in sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *each).collect():
            books[part, entry] = [t // n for t in total]
    return books


def digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' numbers by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Compresses vectors to one entry number for each of ``parts`` equal parts.

    Components count as the whole number below ``scale`` times their value. Codebooks
    start as the vectors of the smallest ids (rows that repeat an id: the smaller vector
    first); with fewer than ``entries`` vectors they have as many entries. Each round
    replaces an entry by the mean of its parts, rounded down; an entry without any stays.

    Returns the rows of ``vectors`` with the columns ``codes`` (array of int) and
    ``error`` (the squared distance to the entries' vector, a long) in place of the vector,
    and the codebooks (part, entry, place). Rows whose vector is null, empty, has a null or
    non-finite part or another length than most are left out. It is an error if that length
    can't be cut into ``parts``, or if a number exceeds ``LARGEST``.
    """
    whole = F.transform(vector_col, lambda v: F.floor(v.cast("double") * scale))
    fits = F.forall("_whole", lambda v: F.abs(v) <= LARGEST)
    rows = usable(vectors, vector_col, zero=True).withColumn("_whole", whole)
    rows = rows.withColumn("_whole", F.when(fits, F.col("_whole")).otherwise(F.raise_error(F.lit(f"a component exceeds {LARGEST} / {scale}")))).drop(vector_col)
    rows = stored(rows)
    first = np.array([r[0] for r in rows.orderBy(id_col, "_whole").limit(entries).select("_whole").collect()], np.int64)
    if not len(first):
        return rows.select("*", F.lit(None).cast("array<int>").alias("codes"), F.lit(None).cast("long").alias("error")).drop("_whole"), np.zeros((parts, 0, 0), np.int64)
    if first.shape[1] % parts:
        raise ValueError(f"vectors of {first.shape[1]} components can't be cut into {parts} equal parts")
    books = np.stack(np.split(first, parts, axis=1))
    books = fit_codebooks(rows.select("_whole"), books, rounds)

    def encode(whole: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cells = [Cells(b) for b in books]
        for column in whole:
            found = [(entry, distance) for _, entry, distance in _assigned(column, cells)]
            codes = np.stack([e for e, _ in found], axis=1).astype(np.int32)
            error = np.sum([d for _, d in found], axis=0)
            yield pa.StructArray.from_arrays([pa.array(codes.tolist(), pa.list_(pa.int32())), pa.array(error, pa.int64())], names=["codes", "error"])

    encoded = rows.withColumn("_found", F.arrow_udf(encode, "codes array<int>, error long")("_whole"))
    return encoded.select(*[c for c in rows.columns if c != "_whole"], "_found.codes", "_found.error"), books
