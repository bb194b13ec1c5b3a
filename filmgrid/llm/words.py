"""Splitting and hashing whole texts with numpy, straight from Arrow string buffers.

Texts are handled in slices of whole documents of about a megabyte, so the
temporary arrays stay small whatever a batch holds. A document longer than that
is a slice of its own. Null counts as an empty text everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
U64 = np.uint64

#: ASCII white space: tab to carriage return, and the space.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[*range(9, 14), 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=U64) * U64(2) + U64(1)
_BYTE_CODES[IS_SPACE] = 0
_LOWER_CODES = _BYTE_CODES[LOWER]
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values, so that any of their bits can serve as a hash."""
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> U64(29))) * U64(0xBF58476D1CE4E5B9)
    return h ^ (h >> U64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES * 5 // 4)
        for name, step in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, step, U64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


@dataclass
class Slice:
    """Some whole documents of a batch: rows ``first`` to ``first + n`` as one byte array."""

    first: int
    n: int
    data: np.ndarray
    bounds: np.ndarray  # n + 1 offsets into data

    def word_spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and document of each run of bytes that are no ASCII white space."""
        solid = ~IS_SPACE[self.data]
        opens, closes = solid.copy(), solid.copy()
        opens[1:] &= ~solid[:-1]
        closes[:-1] &= ~solid[1:]
        inner = self.bounds[(self.bounds > 0) & (self.bounds < len(self.data))]
        opens[inner] = solid[inner]
        closes[inner - 1] = solid[inner - 1]
        starts = np.flatnonzero(opens)
        return starts, np.flatnonzero(closes) + 1, np.searchsorted(self.bounds, starts, "right") - 1

    def word_hashes(self, starts: np.ndarray, lower: bool = True) -> np.ndarray:
        """A 64-bit hash of each word; with ``lower``, A-Z counts as a-z."""
        if not len(starts):
            return np.zeros(0, U64)
        up, down = _power_tables(len(self.data))
        codes = (_LOWER_CODES if lower else _BYTE_CODES)[self.data]
        codes *= up[: len(codes)]
        return mix(np.add.reduceat(codes, starts) * down[starts])


def slices(texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts of an Arrow string column as slices of whole documents."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Slice(first, last - first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last
