"""Near-duplicate vectors, found on a flat graph with pruned ties.

Vectors are dealt to the shards of their nearest centres, several each, so shards
overlap. In each shard every vector is tied to its closest ones, leaving out those that
a closer neighbour already leads to, and its ties from all shards are united. The search
walks these ties, greedily from the shard's medoid and from the vector's own place, and
goes on through everything in range until nothing new is. In a dense group the closest
ones are all of that group, so no tie leads out of it: vectors with more neighbours in
range than they could be tied to are compared with the whole shard instead.

All similarities are computed in double precision on the vectors themselves. A shard
that many vectors crowd into is dealt into blocks, and each two blocks are searched
together, so no task holds a whole crowd. A sample of vectors is compared with all
others to measure recall; if it is too low, shards overlap more and the search runs again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmgrid.llm.sharing import components, join_sized, stored

#: Vectors that centres are fitted on, and vectors a centre; vectors of each of the audit's two samples.
FITTED, A_SHARD, AUDITED = 20_000, 1000, 256
#: The closest ones that a vector's ties are chosen from; its ties in a shard.
CANDIDATES, TIES = 40, 20
#: Vectors that are searched for at a time.
QUERIES = 256
#: How much farther than the range the walk goes on, as there may be ways back into it.
BEYOND = 1.5
#: Vectors of one shard that a task takes at a time, twice over: larger shards are dealt into blocks.
BLOCK = 8000
#: Shards a vector is in, widened step by step while the audit finds a lower recall than this.
OVERLAPS, RECALL = (3, 6, 12), 0.98


def _matrix(column: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def centres_of(sample: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Unit centres by k-means on unit vectors."""
    centres = sample[np.random.default_rng(3).choice(len(sample), k, replace=False)]
    for _ in range(rounds):
        near = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-12), centres)
    return centres


def pruned_ties(x: np.ndarray, least: float, slack: float = 1.2) -> tuple[list[np.ndarray], np.ndarray]:
    """The places that each vector is tied to, and whether more than its candidates may be in range.

    Of the closest ones, nearest first, each is left out that is closer, by ``slack``, to one already chosen.
    """
    ties: list[np.ndarray] = []
    n, width = len(x), min(CANDIDATES, len(x) - 1)
    crowded = np.zeros(n, bool)
    if width < 1:
        return [np.zeros(0, np.int64)] * n, crowded
    for at in range(0, n, QUERIES):
        own = x[at : at + QUERIES]
        rows = np.arange(len(own))
        close = own @ x.T
        close[rows, at + rows] = -2
        found = np.argpartition(-close, width - 1, axis=1)[:, :width]
        found = np.take_along_axis(found, np.argsort(-np.take_along_axis(close, found, 1), axis=1, kind="stable"), 1)
        far = 1 - np.take_along_axis(close, found, 1)
        crowded[at + rows] = far[:, -1] <= 1 - least + 1e-9
        around, left, chosen = x[found], np.ones(found.shape, bool), np.zeros(found.shape, bool)
        for _ in range(TIES):
            pick, some = left.argmax(1), left.any(1)
            chosen[rows[some], pick[some]] = True
            between = 1 - (around @ around[rows, pick][:, :, None])[:, :, 0]
            left &= slack * between > far
            left[rows, pick] = False
        ties += [found[i][chosen[i]] for i in rows]
    return ties, crowded & (width == CANDIDATES)


def _tie(least: float):
    def tie(batch: pa.Table) -> pa.Table:
        ids = batch.column("id").to_numpy()
        ties, crowded = pruned_ties(_matrix(batch.column("vector")), least)
        return pa.table({"id": ids, "ties": pa.array([ids[t] for t in ties], pa.list_(pa.int64())), "crowded": crowded})

    return tie


Pairs = tuple[np.ndarray, np.ndarray]


def walked(x: np.ndarray, queries: np.ndarray, one: np.ndarray, other: np.ndarray, least: float) -> Pairs:
    """Pairs (query, found) in range that the ties between the places ``one`` and ``other`` lead to."""
    n = len(x)
    ends = np.unique(np.concatenate([one * n + other, other * n + one]))
    to_all, first = ends % n, np.searchsorted(ends // n, np.arange(n + 1))
    medoid = int((x @ x.sum(0)).argmax())
    hits: list[Pairs] = [(queries[:0], queries[:0])]
    for at in range(0, len(queries), QUERIES):
        own = queries[at : at + QUERIES]
        rows = np.arange(len(own))
        seen = np.zeros((len(own), n), bool)
        seen[rows, own] = True
        best = np.full(len(own), -1.0)
        # Each query starts from the medoid and from its own place, whose ties are followed first.
        q, to, node_q, node = rows, np.full(len(own), medoid), rows, own
        while len(q):
            new = ~seen[q, to]
            q, to = q[new], to[new]
            seen[q, to] = True
            close = np.einsum("ij,ij->i", x[own[q]], x[to])
            hits.append((own[q[close >= least]], to[close >= least]))
            on = (1 - close <= BEYOND * (1 - least)) | (close > best[q])  # all in range, and what leads nearer
            np.maximum.at(best, q, close)
            node_q, node = np.concatenate([node_q, q[on]]), np.concatenate([node, to[on]])
            counts = first[node + 1] - first[node]
            to = to_all[np.arange(counts.sum()) + np.repeat(first[node] - np.cumsum(counts) + counts, counts)]
            met = np.unique(np.repeat(node_q, counts) * n + to)
            q, to = met // n, met % n
            node_q, node = node_q[:0], node[:0]
    return np.concatenate([a for a, _ in hits]), np.concatenate([b for _, b in hits])


def compared(x: np.ndarray, one: np.ndarray, other: np.ndarray, least: float) -> Pairs:
    """Pairs of different places in range, from ``one`` and ``other``, by comparing them all."""
    close = x[one] @ x[other].T
    q, to = np.nonzero(close >= least - 1e-9)
    # A matrix product rounds by its shape: what is this near to the limit is computed alike for both ends.
    edge = np.flatnonzero(close[q, to] < least + 1e-9)
    q, to = one[q], other[to]
    keep = q != to
    keep[edge] &= np.einsum("ij,ij->i", x[q[edge]], x[to[edge]]) >= least
    return q[keep], to[keep]


def in_range(x: np.ndarray, one: np.ndarray, other: np.ndarray, crowded: np.ndarray, block: np.ndarray, least: float) -> Iterator[Pairs]:
    """Pairs in range, each in both directions, in parts; if there are two blocks, only pairs across them."""
    n, blocks = len(x), np.unique(block)
    q, to = walked(x, np.flatnonzero(~crowded), one, other, least)
    some = ~crowded[to] & ((len(blocks) == 1) | (block[q] != block[to]))
    both = np.unique(np.concatenate([q[some] * n + to[some], to[some] * n + q[some]]))
    yield both // n, both % n
    for b in blocks:
        queries = np.flatnonzero(crowded & (block == b))
        others = np.flatnonzero((len(blocks) == 1) | (block != b))
        for at in range(0, len(queries), QUERIES):
            q, to = compared(x, queries[at : at + QUERIES], others, least)
            yield q, to
            back = ~crowded[to]
            order = np.argsort(to[back], kind="stable")
            yield to[back][order], q[back][order]


def _search(least: float):
    def search(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("id")
        ids, copies = batch.column("id").to_numpy(), batch.column("copies").to_numpy()
        shards = np.array(batch.column("shards").to_pylist()).reshape(len(ids), -1)
        here = batch.column("shard")[0].as_py()
        ties = batch.column("ties").combine_chunks()
        one = np.repeat(np.arange(len(ids)), ties.value_lengths().to_numpy(zero_copy_only=False))
        tied = ties.flatten().to_numpy()
        other = np.minimum(np.searchsorted(ids, tied), len(ids) - 1)
        known = ids[other] == tied
        crowded = batch.column("crowded").to_numpy()
        links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for q, to in in_range(_matrix(batch.column("vector")), one[known], other[known], crowded, batch.column("block").to_numpy(), least):
            # A link is counted in the first of the shards that hold both of its ends.
            counted = np.ones(len(q), bool)
            for a in shards.T:
                for b in shards.T:
                    counted &= (a[q] != b[to]) | (a[q] >= here)
            links += np.bincount(q[counted], copies[to[counted]], len(ids)).astype(np.int64)
            first = np.flatnonzero(np.diff(q, prepend=-1))
            for own, near in zip(q[first], np.split(to, first[1:]), strict=False):
                if (label[near] != label[own]).any():
                    joined = np.zeros(len(ids), bool)
                    joined[label[near]] = joined[label[own]] = True
                    label[joined[label]] = joined.argmax()
        return pa.table({"id": ids, "links": links, "label": ids[label]})

    return search


def _linked(nodes: DataFrame, centres: np.ndarray, overlap: int, least: float) -> DataFrame:
    """For each vector, shard and pair of blocks: its links counted there, and the smallest id that it reaches there."""

    @F.arrow_udf("array<long>")
    def nearest(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors) @ centres.T
        return pa.array(np.sort(np.argsort(-x, axis=1, kind="stable")[:, :overlap], axis=1).tolist(), pa.list_(pa.int64()))

    dealt = stored(nodes.withColumn("shards", nearest("vector")))
    members = dealt.withColumn("shard", F.explode("shards"))
    sizes = stored(members.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")))
    members = join_sized(members, sizes, "shard", "inner").withColumn("block", F.expr("pmod(xxhash64(id), blocks)"))
    members = members.withColumn("with", F.explode(F.expr("sequence(0L, blocks - 1)")))
    members = members.withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")}).drop("blocks", "with")
    part = ["shard", "low", "high"]
    ties = members.select(*part, "id", "vector").groupBy(*part).applyInArrow(_tie(least), "id long, ties array<long>, crowded boolean")
    ties = stored(ties.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("ties"))).alias("ties"), F.bool_or("crowded").alias("crowded")))
    return stored(members.join(ties.hint("merge"), "id").groupBy(*part).applyInArrow(_search(least), "id long, links long, label long"))


def _audit(nodes: DataFrame, found: DataFrame, least: float) -> float:
    """The share of the true links of some vectors that was found: of any vectors, and of as many that have links."""
    linked = found.where("links > 0").select("id").distinct()
    asked = [x.orderBy(F.xxhash64("id")).limit(AUDITED).select("id") for x in (nodes, linked)]
    asked = nodes.join(F.broadcast(asked[0].union(asked[1]).distinct()), "id").select("id", "vector").toArrow()
    ids, queries = asked.column("id").to_numpy(), _matrix(asked.column("vector"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            close = queries @ _matrix(batch.column("vector")).T >= least
            close &= ids[:, None] != batch.column("id").to_numpy()[None]
            total += close @ batch.column("copies").to_numpy()
        yield pa.RecordBatch.from_pydict({"id": ids, "true": total})

    true = nodes.mapInArrow(compare, "id long, true long").groupBy("id").agg(F.sum("true").alias("true"))
    got = found.join(F.broadcast(true), "id").groupBy("id").agg(F.sum("links").alias("links"), F.first("true").alias("true"))
    r = got.agg(F.sum(F.least("links", "true")).alias("links"), F.sum("true").alias("true")).first()
    return r["links"] / r["true"] if r["true"] else 1.0


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9) -> DataFrame:
    """Links vectors of a cosine of ``least`` or more, and groups what is linked directly or through others.

    Returns one row per row of ``vectors``: id (a long, unique), n_links,
    component_id (the smallest id of the group), kept (whether it is that one).
    Vectors that are null, empty or zero, have a null or non-finite part, or
    another length than most, link with nothing. Equal vectors are searched once
    and count as links of each other. If a sample shows that too few links are found
    even with the widest overlap, this is an error.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = "vector is not null and size(vector) > 0 and forall(vector, v -> v is not null and not isnan(v) and abs(v) < double('Infinity')) and exists(vector, v -> v <> 0)"
    sizes = rows.where(finite).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.withColumn("vector", F.expr(f"case when {finite} and size(vector) = {sizes['size'] if sizes else 0} then vector end"))
    nodes = stored(rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    n = nodes.count()
    if not n:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    sample = _matrix(nodes.orderBy(F.xxhash64("id")).limit(FITTED).select("vector").toArrow().column("vector"))
    centres = centres_of(sample, min(len(sample), -(-n // A_SHARD)))
    for overlap in OVERLAPS:
        found = _linked(nodes, centres, overlap, least)
        if overlap >= len(centres) or (recall := _audit(nodes, found, least)) >= RECALL:
            break
    else:
        raise RuntimeError(f"only {recall:.1%} of the links were found with each vector in {overlap} shards")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = stored(components(spark, found.select(F.col("id").alias("a"), F.col("label").alias("b"))))
    nodes = nodes.join(links, "id").join(roots, "id", "left").select("vector", (F.col("links") + F.col("copies") - 1).alias("links"), F.coalesce("root", "id").alias("root"))
    # By shuffle: these rows hold whole vectors, which no process could take all of.
    out = rows.join(stored(nodes).hint("merge"), "vector", "left")
    root = F.coalesce("root", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), root.alias("component_id"), (root == F.col("id")).alias("kept"))
