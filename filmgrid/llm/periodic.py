"""Runs of words that repeat with a period, found through minimizers at several scales.

A run is a stretch that consists of one sequence of words over and over, at least four
times and at least six words long. Inside a run of period q, the smallest hash in a
window of words comes back q words later. So, for each scale of periods, the window
minima of hashed word groups are picked, and neighbours of equal hash are a seed: their
distance is a period to try. Seeds are extended word by word to the whole run. Periods
that are too short for that are found by comparing all words with those a fixed
distance on.

Words are compared by hashes of 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from filmgrid.llm.words import U64, Slice, mix, slices

#: A run has at least this many words, and repeats its period at least this often.
LEAST_WORDS, REPEATS = 6, 4
#: Periods up to this one, a power of two, are found by comparing words directly.
DIRECT = 8

RUNS = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_STEP = U64(0x9E3779B97F4A7C15)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each window of ``width`` values, a power of two."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def seeds(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of window minima whose hash comes next after ``window`` to twice as many places, and that distance."""
    if len(hashes) < 2 * window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = sliding(hashes, window, np.minimum)
    # A place is a minimum of some window if the largest minimum of the windows around it is its own hash.
    rim = np.zeros(window - 1, U64)
    at = np.flatnonzero(sliding(np.concatenate([rim, least, rim]), window, np.maximum) == hashes)
    at = at[np.argsort(hashes[at], kind="stable")]
    gap = np.where(hashes[at[1:]] == hashes[at[:-1]], at[1:] - at[:-1], 0)
    good = (gap > window) & (gap <= 2 * window)
    # Later links of a chain with one distance lie in the same run as its first.
    good[1:] &= ~(good[:-1] & (gap[1:] == gap[:-1]))
    return at[:-1][good], gap[good]


def _same(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values two arrays of one length share."""
    at, size = 0, 64
    while at < len(a):
        differ = a[at : at + size] != b[at : at + size]
        if differ.any():
            return at + int(differ.argmax())
        at, size = at + size, size * 4
    return len(a)


def extended(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """Start and length of the stretch around place ``at`` that keeps ``period``; ``words`` is one document."""
    right = _same(words[at : len(words) - period], words[at + period :])
    left = _same(words[:at][::-1], words[period : at + period][::-1])
    return at - left, left + right + period


def runs_of(words: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], int]:
    """All runs in documents of hashed words: {(start, length): smallest period}. ``bounds`` are the documents' offsets."""
    found: dict[tuple[int, int], int] = {}

    def keep(start: int, length: int, period: int) -> None:
        # A run of period q keeps 2q, 3q and so on as well: the smallest counts.
        if length >= max(LEAST_WORDS, REPEATS * period):
            found[start, length] = min(period, found.get((start, length), period))

    sizes = np.diff(bounds)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    for period in range(1, min(DIRECT, len(words) - 1) + 1):
        equal = np.zeros(len(words) - period + 2, np.int8)
        equal[1:-1] = (words[period:] == words[:-period]) & (doc[period:] == doc[:-period])
        turns = np.flatnonzero(np.diff(equal))
        starts, lengths = turns[::2], turns[1::2] - turns[::2] + period
        long = lengths >= max(LEAST_WORDS, REPEATS * period)
        for start, length in zip(starts[long].tolist(), lengths[long].tolist(), strict=True):
            keep(start, length, period)

    # hashes: of as many words from each place on as ``group`` says, twice the window.
    hashes, place, group, window = words, np.arange(len(words)), 1, DIRECT
    while True:
        # Only documents that can hold a run of this scale stay; their words stay neighbours.
        fits = sizes[doc[place]] >= REPEATS * (window + 1)
        hashes, place = hashes[fits[: len(hashes)]], place[fits]
        if not len(place):
            return found
        while group < 2 * window:
            hashes = mix(hashes[:-group] * _STEP + hashes[group:]) if len(hashes) > group else hashes[:0]
            group *= 2
        for at, period in zip(*(x.tolist() for x in seeds(hashes, window)), strict=True):
            at = int(place[at])
            first, last = bounds[doc[at]], bounds[doc[at] + 1]
            if at + period < last:
                start, length = extended(words[first:last], at - int(first), period)
                keep(start + int(first), length, period)
        window *= 2


def _collapsed(part: Slice, starts: np.ndarray, ends: np.ndarray, doc: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each document, joined by one space."""
    starts, ends, doc = starts[kept], ends[kept], doc[kept]
    inner = np.append(doc[1:] == doc[:-1], False)[: len(doc)]  # a kept word follows in the document
    data = part.data.copy()
    data[ends[inner]] = 32
    edge = np.zeros(len(data) + 2, np.int8)
    edge[starts] += 1
    edge[ends + inner] -= 1
    chosen = np.cumsum(edge[: len(data)], dtype=np.int8).astype(bool)
    offsets = np.append(0, np.cumsum(chosen))[part.bounds]
    return pa.LargeStringArray.from_buffers(part.n, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[chosen]))


def _slice_runs(part: Slice) -> pa.Array:
    starts, ends, doc = part.word_spans()
    bounds = np.searchsorted(doc, np.arange(part.n + 1))
    found = sorted((s, p, n) for (s, n), p in runs_of(part.word_hashes(starts, lower=False), bounds).items())
    start, period, length = np.array(found, np.int64).reshape(-1, 3).T
    # What repeats goes: each run but its first period.
    gone = np.zeros(len(starts) + 1, np.int64)
    np.add.at(gone, start + period, 1)
    np.add.at(gone, start + length, -1)
    kept = np.cumsum(gone)[:-1] == 0
    of = doc[start]
    runs = pa.StructArray.from_arrays([pa.array(start - bounds[of]), pa.array(length), pa.array(period)], fields=list(_RUN))
    runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(part.n + 1)).astype(np.int32)), runs)
    columns = [pa.array(np.diff(bounds)), runs, _collapsed(part, starts, ends, doc, kept).cast(pa.string())]
    return pa.StructArray.from_arrays(columns, names=["n_words", "runs", "collapsed"])


def _periodic_runs(texts: pa.Array) -> pa.Array:
    parts = [_slice_runs(part) for part in slices(texts)]
    kind = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())])
    return pa.concat_arrays([x.cast(kind) for x in parts]) if parts else pa.array([], kind)


def periodic_runs(text: Column | str) -> Column:
    """The repeating runs of a text column: a struct of n_words, runs and collapsed.

    Words are stretches without ASCII white space, numbered from 0; letter case counts.
    ``runs`` has start, length and smallest period of every run, in order of start and
    period. ``collapsed`` is the text's words joined by one space, without what repeats:
    of each run only the first period stays, unless another run drops that too. Null
    counts as an empty text, which has no words and no runs.
    """
    return F.arrow_udf(_periodic_runs, RUNS)(text)
