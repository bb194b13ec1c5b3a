"""Byte-pair encoding by speculation and verification, and decoding.

For each distinct word, greedy longest match proposes tokens. A proposal is the
true encoding exactly when every two neighbouring tokens would also stand side by
side had the merges been carried out in order, and that is tested for all
neighbours of many words at once with array look-ups. Only words that fail are
merged step by step. Texts are split at white space, and each piece is encoded
once and remembered, within a bound.

The vocabulary is a ``tokenizers`` JSON file of a BPE model with an end-of-word
suffix, that composes characters (NFC), lower-cases, and drops white space.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from filmgrid.llm.words import slices

#: White-space separated pieces that a Python worker remembers before it starts afresh.
REMEMBERED = 1_000_000
#: White space as Unicode has it. Python's split() also splits at these four control characters.
ODD_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
INNER_CONTROL = re.compile("[\x1c-\x1f]")
_NEVER = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in plain}
    letters |= {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in letters)}
    return [letters[b] for b in range(256)]


def _cut(ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """Consecutive runs of ids as little-endian 32-bit integers."""
    packed, ends = ids.astype("<u4").tobytes(), np.cumsum(counts) * 4
    return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)] if len(counts) else []


class Encoder:
    """Encodes and decodes whole texts with one vocabulary."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self.letters = dict(enumerate(byte_letters()))
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.split_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self._index_merges(merges)
        self.longest = max(map(len, self.ids))
        self.sound = self._sound_tokens()
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self._forget()

    def _index_merges(self, merges: list[list[str]]) -> None:
        """For each token, when it is made and of what; for each pair that merges, when."""
        size = max(self.tokens) + 1
        self.size, self.born = size, np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        pairs = {}
        for r, (a, b) in enumerate(merges):
            i, j, made = self.ids[a], self.ids[b], self.ids[a + b]
            pairs.setdefault(i * size + j, r)
            if self.born[made] < 0:
                self.born[made], self.left[made], self.right[made] = r, i, j
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        self.made = np.array([self.ids[a + b] for a, b in merges], np.int64)

    def stand_together(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between each pair of neighbouring tokens alone.

        Both tokens are taken apart again, latest merge first. What then touches
        the border must not be a pair that merges before either part is merged
        away from the border. Equal merges go from left to right.
        """
        one, other = one.copy(), other.copy()
        ok = np.ones(len(one), bool)
        gone_one, gone_other = np.full(len(one), _NEVER), np.full(len(one), _NEVER)
        live = np.arange(len(one))
        while len(live):
            a, b = one[live], other[live]
            when = self._ranks(a, b)
            clash = (when < gone_one[live]) & (when <= gone_other[live]) & (when < _NEVER)
            ok[live[clash]] = False
            undo_one = self.born[a] > self.born[b]
            whole = (self.born[a] < 0) & (self.born[b] < 0)
            gone_one[live[undo_one]] = self.born[a[undo_one]]
            one[live[undo_one]] = self.right[a[undo_one]]
            undo_other = ~undo_one & ~whole
            gone_other[live[undo_other]] = self.born[b[undo_other]]
            other[live[undo_other]] = self.left[b[undo_other]]
            live = live[~clash & ~whole]
        return ok

    def merge(self, words: list[str]) -> list[bytes]:
        """The encodings by definition, for many words side by side: the earliest merge first, until none is left."""
        out = [b""] * len(words)
        sizes = np.array([len(w) for w in words], np.int64)
        for few in np.array_split(np.argsort(sizes, kind="stable"), max(1, int(sizes.sum()) // 200_000)):
            if len(few):
                for i, found in zip(few.tolist(), self._merge_rows([words[i] for i in few.tolist()]), strict=True):
                    out[i] = found
        return out

    def _merge_rows(self, words: list[str]) -> list[bytes]:
        ids, end = self.ids, self.end
        signs = [[*map(ids.get, w[:-1]), ids.get(w[-1] + end)] for w in words]
        signs = [[i for i in row if i is not None] if None in row else row for row in signs]
        width = max(map(len, signs)) + 1
        rows = np.full((len(words), width), -1, np.int64)
        rows[np.arange(width) < np.array([[len(row)] for row in signs])] = [i for row in signs for i in row]
        ranks, columns = self._ranks(rows[:, :-1], rows[:, 1:]), np.arange(width)
        live = np.arange(len(words))
        while len(live):
            at = ranks[live].argmin(1)
            best = ranks[live, at]
            live, at, best = live[best < _NEVER], at[best < _NEVER], best[best < _NEVER]
            rows[live, at] = self.made[best]
            after = np.minimum(columns + (columns > at[:, None]), width - 1)
            rows[live] = np.take_along_axis(rows[live], after, 1)
            ranks[live] = np.take_along_axis(ranks[live], np.minimum(after[:, :-1], width - 2), 1)
            ranks[live, at] = self._ranks(rows[live, at], rows[live, at + 1])
            before = np.maximum(at - 1, 0)
            ranks[live, before] = self._ranks(rows[live, before], rows[live, before + 1])
        return _cut(rows[rows >= 0], (rows >= 0).sum(1))

    def _ranks(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """When each pair merges."""
        keys = np.where((one >= 0) & (other >= 0), one * self.size + other, -1)
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NEVER)

    def _sound_tokens(self) -> dict[str, int]:
        """The tokens that merging makes from their own characters; others are never proposed."""
        tokens = [t for t in self.ids if t != self.end]
        # Where a token doesn't end a word, a sign that merges with nothing follows it.
        made = self.merge([t.removesuffix(self.end) if self.end and t.endswith(self.end) else t + "\0" for t in tokens])
        return {t: self.ids[t] for t, ids in zip(tokens, made, strict=True) if ids[:4] == np.uint32(self.ids[t]).tobytes()}

    def _propose(self, word: str) -> list[int]:
        """Greedy longest match over the word with its end marked; nothing where no token fits."""
        sound, found, at, n = self.sound, [], 0, len(word)
        while at < n:
            last = sound.get(word[at:] + self.end)
            if last is not None:
                found.append(last)
                break
            for stop in range(min(n - 1, at + self.longest), at, -1):
                token = sound.get(word[at:stop])
                if token is not None:
                    found.append(token)
                    at = stop
                    break
            else:
                return []
        return found

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of words that are written in byte letters."""
        proposed = [*map(self._propose, words)]
        counts = np.array([*map(len, proposed)], np.int64)
        flat = np.array([i for p in proposed for i in p], np.int64)
        owner = np.repeat(np.arange(len(words)), counts)
        inner = np.flatnonzero(owner[1:] == owner[:-1]) if len(flat) else np.zeros(0, np.int64)
        pairs, back = np.unique(flat[inner] * self.size + flat[inner + 1], return_inverse=True)
        bad = ~self.stand_together(pairs // self.size, pairs % self.size)[back]
        failed = np.union1d(owner[inner[bad]], np.flatnonzero(counts == 0)).tolist()
        out = _cut(flat, counts)
        for i, ids in zip(failed, self.merge([words[i] for i in failed]), strict=True):
            out[i] = ids
        return out

    def _parts(self, piece: str) -> list[str]:
        """A piece as words in byte letters, and special tokens."""
        if piece.isascii() and piece.isprintable() and "<|" not in piece:
            return self.pattern.findall(piece.lower())
        out: list[str] = []
        for part in self.split_special.split(piece) if self.split_special else [piece]:
            if part in self.special:
                out.append(part)
            elif part:
                # Lower-casing goes letter by letter, so a final sigma is like any other.
                low = "".join(map(str.lower, unicodedata.normalize("NFC", part)))
                out += [w.encode().decode("latin-1").translate(self.letters) for w in self.pattern.findall(low)]
        return out

    def _forget(self) -> None:
        self.pieces.clear()
        self.words.clear()
        # The splitting leaves special tokens whole; in byte letters no word is like one of them.
        self.words.update({t: np.uint32(i).tobytes() for t, i in self.special.items()})

    def learn(self, pieces: Iterable[str]) -> None:
        """Encodes pieces that aren't remembered yet."""
        known = self.words
        split = {p: self._parts(p) for p in pieces}
        new = list({w for parts in split.values() for w in parts if w not in known})
        known.update(zip(new, self.encode_words(new), strict=True))
        for piece, parts in split.items():
            self.pieces[piece] = known[parts[0]] if len(parts) == 1 else b"".join(map(known.__getitem__, parts))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as little-endian 32-bit integers."""
        known = self.pieces
        split = [ODD_SPACE.split(t) if INNER_CONTROL.search(t) else t.split() for t in texts]
        new = {p for pieces in split for p in pieces if p not in known}
        if len(known) + len(new) > REMEMBERED:
            self._forget()
            new = {p for pieces in split for p in pieces}
        self.learn(new)
        return [b"".join(map(known.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> str:
        """The tokens as the vocabulary writes them, with spaces between."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """One encoder for each Python worker; it keeps what it remembers from task to task."""
    return Encoder(vocabulary)


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file on this machine; it has a few megabytes whatever the data."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "token_ids", decoded_col: str | None = None) -> DataFrame:
    """Replaces the text column by the token ids of the whole text, as little-endian 32-bit integers.

    With ``decoded_col``, adds the text that decoding these ids gives. Null
    counts as an empty text, which has no ids and decodes to an empty text.
    Special tokens in a text are recognised, none is added. The other columns
    stay; one that has the name of an output column gives way to it.
    """
    made = [ids_col, *([decoded_col] if decoded_col else [])]
    rest = [f for f in docs.schema.fields if f.name not in (text_col, *made)]
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            texts = batch.column(0).cast(pa.large_string())
            for s in slices(texts):
                part = batch.slice(s.first, s.n)
                ids = own.encode([t or "" for t in texts.slice(s.first, s.n).to_pylist()])
                columns = [*part.columns[1:], pa.array(ids, pa.binary())]
                if decoded_col:
                    columns.append(pa.array([own.decode(i) for i in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names[1:], *made])

    out = StructType([*rest, StructField(ids_col, BinaryType())] + ([StructField(decoded_col, StringType())] if decoded_col else []))
    return docs.select(F.col(text_col).cast("string").alias("_text"), *[docs[f.name] for f in rest]).mapInArrow(encode, out)
