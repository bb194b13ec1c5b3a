"""Near-duplicate documents by ProbMinHash sketches, banding, and exact verification.

A document is its set of five-word shingles, however often each occurs. In a
sketch, every shingle sends arrivals at the same rate, each to a random register,
and a register keeps the earliest. Two documents agree in a register with a
probability that is the Jaccard similarity of their sets. Once
every register has had an arrival, a shingle whose clock has passed the latest of
them can't change anything and stops, so long documents cost little more than one
arrival for each shingle.

Documents that agree in a whole band of registers share a bucket. Instead of all
pairs of a bucket, each member meets the bucket's first one. For documents that are
still in different groups then, the shingles themselves are compared, within bounded
blocks that only give out links. Every link is verified on the full texts. Documents with the same shingles count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmgrid.llm.sharing import components, drop_marked, join_sized, numbered, stored
from filmgrid.llm.words import U64, Slice, mix, slices

WORDS = 5
#: 20 bands of 4 registers: two documents of similarity 0.8 miss each other once in 40,000 times.
BANDS, IN_BAND = 20, 4
REGISTERS = BANDS * IN_BAND
#: Bytes of text that are sketched together.
SKETCHED = 1 << 23
#: Documents of one bucket that are compared with each other at a time.
BLOCK = 1024
_STEPS = np.random.default_rng(41).integers(1, 1 << 63, WORDS, dtype=U64) * U64(2) + U64(1)


def shingles(s: Slice, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of each run of ``words`` words, case aside. A shorter text is one run, no word gives none."""
    starts, _, docs = s.word_spans()
    hashed = s.word_hashes(starts)
    n = max(0, len(hashed) - words + 1)
    runs = np.zeros(n, U64)
    for i in range(words):
        runs += hashed[i : i + n] * _STEPS[i]
    whole = docs[:n] == docs[words - 1 :] if n else np.zeros(0, bool)
    counts = np.bincount(docs, minlength=s.n)
    brief = np.flatnonzero((counts > 0) & (counts < words))
    first = (np.cumsum(counts) - counts)[brief]
    short = np.zeros(len(brief), U64)
    for i in range(words - 1):
        has = counts[brief] > i
        short[has] += hashed[first[has] + i] * _STEPS[i]
    return mix(np.concatenate([runs[whole], short])), np.concatenate([docs[:n][whole], brief])


def sketch(hashed: np.ndarray, docs: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """ProbMinHash registers (16 bits each) of n documents, and two hashes of each document's shingles and their counts."""
    low = U64((1 << 44) - 1)
    keys, counts = np.unique((docs.astype(U64) << U64(44)) | (hashed & low), return_counts=True)
    owner, code = (keys >> U64(44)).astype(np.int64), mix(keys & low)
    same = np.zeros((n, 2), U64)
    for j in range(2):
        np.add.at(same[:, j], owner, mix(code + U64(j + 1)) * counts.astype(U64))
    earliest = np.full(n * REGISTERS, np.inf)
    winner = np.zeros(n * REGISTERS, np.uint16)
    clock = np.zeros(len(code))
    step = 0
    while len(code):
        step += 1
        drawn = mix(code + U64(step * 0x9E3779B97F4A7C15 % (1 << 64)))
        clock = clock - np.log(((drawn >> U64(11)).astype(np.float64) + 0.5) / (1 << 53))
        slot = owner * REGISTERS + (mix(drawn) % U64(REGISTERS)).astype(np.int64)
        np.minimum.at(earliest, slot, clock)
        won = clock == earliest[slot]
        winner[slot[won]] = code[won].astype(np.uint16)
        on = clock < earliest.reshape(n, REGISTERS).max(1)[owner]
        code, owner, clock = code[on], owner[on], clock[on]
    return winner.reshape(n, REGISTERS), same


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to (row, id, text) rows their bands, and hashes that documents with the same shingles share."""
    for batch in batches:
        for part in slices(batch.column("text"), SKETCHED):
            found = [(*shingles(s), s.first) for s in slices(batch.column("text").slice(part.first, part.n))]
            hashed = np.concatenate([h for h, _, _ in found])
            docs = np.concatenate([d + first for _, d, first in found])
            registers, same = sketch(hashed, docs, part.n)
            bands = pa.FixedSizeListArray.from_arrays(pa.array(registers.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))
            empty = np.bincount(docs, minlength=part.n) == 0
            own = batch.slice(part.first, part.n)
            yield pa.RecordBatch.from_arrays(
                [own.column("row"), own.column("id"), pa.array(empty), pa.array(same[:, 0].view(np.int64)), pa.array(same[:, 1].view(np.int64)), bands],
                ["row", "id", "empty", "same_a", "same_b", "bands"],
            )


def _sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct shingles, in order."""
    out = []
    for s in slices(texts):
        hashed, docs = shingles(s)
        order = np.argsort(docs, kind="stable")
        out += [np.unique(x) for x in np.split(hashed[order], np.cumsum(np.bincount(docs, minlength=s.n))[:-1])]
    return out


def _similar(least: float):
    """Keeps the pairs (a, b, text_a, text_b) whose sets of shingles have a Jaccard similarity of ``least`` or more."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text_a"), SKETCHED):
                own = batch.slice(part.first, part.n)
                close = []
                for one, other in zip(_sets(own.column("text_a")), _sets(own.column("text_b")), strict=True):
                    both = len(np.intersect1d(one, other, assume_unique=True))
                    close.append(both >= least * (len(one) + len(other) - both))
                yield own.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    return keep


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key from batches that are sorted by it."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        keys = table.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield table.slice(a, b - a)
        rest = table.slice(cuts[-1])
    if rest is not None and len(rest):
        yield rest


def _joining(least: float):
    """From rows (part, root, text) sorted by part, links between the roots of groups that belong together.

    A document is compared exactly with all that are in other groups by then. For
    each group that it joins one link goes out, so a part gives fewer links than it
    has rows.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, "part"):
            root = group.column("root").to_numpy()
            _, label = np.unique(root, return_inverse=True)
            sets = _sets(group.column("text"))
            size = np.array([*map(len, sets)])
            first = np.cumsum(size) - size
            distinct, shingle = np.unique(np.concatenate(sets), return_inverse=True)
            held = np.zeros(len(distinct), np.int32)
            ends: list[tuple[int, int]] = []
            for i in np.flatnonzero(label != np.bincount(label).argmax()).tolist():
                own = shingle[first[i] : first[i] + size[i]]
                held[own] = 1
                both = np.add.reduceat(held[shingle], first)
                held[own] = 0
                close = np.flatnonzero((both >= least * (size + size[i] - both)) & (label != label[i]))
                joined, at = np.unique(label[close], return_index=True)
                ends += [(int(root[i]), int(root[j])) for j in close[at]]
                label[np.isin(label, joined)] = label[i]
            if ends:
                one, other = np.array(ends).T
                yield pa.RecordBatch.from_pydict({"a": np.minimum(one, other), "b": np.maximum(one, other)})

    return find


def _links_between(placed: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between the roots of documents of one bucket that are in different groups so far.

    A bucket is compared in parts of bounded size: its rows are dealt into blocks,
    and each two blocks make a part.
    """
    sizes = placed.groupBy("bucket").agg(F.min("root").alias("one"), F.max("root").alias("other"), F.count("*").alias("n"))
    sizes = stored(sizes.where("one < other").select("bucket", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    dealt = join_sized(placed, sizes, "bucket", "inner").withColumn("block", F.expr("pmod(xxhash64(row), blocks)"))
    dealt = dealt.withColumn("with", F.explode(F.expr("sequence(0L, blocks - 1)")))
    dealt = stored(dealt.select(F.xxhash64("bucket", F.least("block", "with"), F.greatest("block", "with")).alias("part"), "row", "root"))
    few = join_sized(texts, stored(dealt.select("row").distinct()), "row", "left_semi")
    full = dealt.join(few, "row").repartition("part").sortWithinPartitions("part")
    return full.select("part", "root", "text").mapInArrow(_joining(least), "a long, b long").distinct()


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The links among ``pairs`` (a, b); ``texts`` has row and text."""
    pairs = stored(pairs)
    involved = stored(pairs.select(F.col("a").alias("row")).union(pairs.select("b")).distinct())
    few = join_sized(texts, involved, "row", "left_semi")
    met = pairs.join(few.select(F.col("row").alias("a"), F.col("text").alias("text_a")), "a")
    met = met.join(few.select(F.col("row").alias("b"), F.col("text").alias("text_b")), "b")
    return met.select("a", "b", "text_a", "text_b").mapInArrow(_similar(least), "a long, b long")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8, row_col: str | None = None) -> DataFrame:
    """Groups documents that are linked, directly or through others, by a Jaccard similarity of ``least`` or more.

    Returns one row per row of ``docs``: id, group_id (the smallest id of the
    group), group_size, kept (one row of each group: that with the smallest id),
    and ``row``, the row's number in ``row_col``. Words are runs without white space,
    in lower case. A text of under five words is one shingle. Texts without a
    word, null ones too, are alone. Rows that repeat an id are rows like others.
    Other columns are ignored. Without ``row_col``, ids and texts are stored and
    numbered first; with it, ``docs`` must be stored with these numbers.
    """
    if row_col is None:
        docs, row_col = numbered(docs.select(*dict.fromkeys([id_col, text_col])))
    spark = docs.sparkSession
    rows = docs.select(F.col(row_col).alias("row"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = dict(rows.dtypes)["id"]
    sketched = stored(rows.mapInArrow(_sketches, f"row long, id {kind}, empty boolean, same_a long, same_b long, bands array<long>"))
    worded = sketched.where("not empty")
    same = stored(worded.groupBy("same_a", "same_b").agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    nodes = join_sized(sketched.select("row", "id", "same_a", "same_b", "empty"), same, ["same_a", "same_b"], "left")
    nodes = nodes.select("row", "id", F.when(F.col("empty") | F.col("first").isNull(), F.col("row")).otherwise(F.col("first")).alias("first"))

    firsts = join_sized(worded, same, ["same_a", "same_b"], "left").where("first is null or first = row")
    banded = firsts.select("row", F.posexplode("bands").alias("band", "value")).select(F.xxhash64("band", "value").alias("bucket"), "row")
    shared = stored(banded.groupBy("bucket").agg(F.min("row").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n"))
    members = stored(join_sized(banded, shared, "bucket", "inner"))
    links = _verified(members.where("row <> head").select(F.col("head").alias("a"), F.col("row").alias("b")).distinct(), rows.select("row", "text"), least)
    links = stored(links)
    roots = stored(components(spark, links))

    # What is left: members of one bucket that are in different groups so far.
    placed = join_sized(members, roots.withColumnRenamed("id", "row"), "row", "left").select("bucket", "row", F.coalesce("root", "row").alias("root"))
    more = stored(_links_between(placed, rows.select("row", "text"), least))
    nodes = join_sized(nodes, roots.select(F.col("id").alias("first"), "root"), "first", "left")
    nodes = nodes.select("row", "id", F.coalesce("root", "first").alias("root"))
    if not more.isEmpty():  # groups that belong together are few: only their roots are joined
        upper = stored(components(spark, more)).select(F.col("id").alias("root"), F.col("root").alias("top"))
        nodes = join_sized(nodes, upper, "root", "left").select("row", "id", F.coalesce("top", "root").alias("root"))
    nodes = stored(nodes)
    # A null id comes after all others.
    order = F.struct(F.col("id").isNull().alias("none"), "id", "row")
    found = stored(nodes.groupBy("root").agg(F.min(order).alias("head"), F.count("*").alias("size")).where("size > 1"))
    out = join_sized(nodes, found, "root", "left")
    alone = F.col("head").isNull()
    return out.select(
        F.col("id").alias(id_col),
        F.when(alone, F.col("id")).otherwise(F.col("head.id")).alias("group_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("head.row") == F.col("row"))).alias("kept"),
        "row",
    )


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates; the columns stay as they are."""
    docs, place = numbered(docs)
    return drop_marked(docs, place, near_copies(docs, id_col, text_col, least, place))
