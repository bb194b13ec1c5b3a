"""Nearest neighbours by inner product, from balanced lists of vectors around centres.

Centres are fitted by splitting a bounded sample until no part is larger than the others
may be, so lists stay balanced. Vectors near the border between lists are put into several.
A graph over the centres, small enough for every task, leads from a vector to its nearest
ones. A query reads the lists whose centre is at most some ratio farther than the first few
centres. That ratio isn't guessed: some queries are compared with all vectors first, and it
is as wide as nearly all of these queries need to find nearly all of their true neighbours.

The largest inner product becomes the least distance by one more component, which brings
all vectors to the length of the longest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from filmgrid.llm.matrices import matrix, usable
from filmgrid.llm.sharing import join_sized, stored

#: Vectors that centres are fitted on: as many as fit in so many bytes.
FITTED_BYTES = 1 << 25
#: Vectors a list, as long as the sample has two or more for each list.
A_LIST = 128
#: Lists that a vector is in at most, and how much farther their centres may be than the nearest.
COPIES, BORDER = 4, 1.1
#: The centre, by nearness, whose distance a query's ratio refers to: the first may be that of a few near copies.
BASE = 8
#: Near centres that each centre links to.
LINKS = 24
#: Queries that the ratio is fitted on, the share of them that must be answered well, and the share of true neighbours that this takes.
AUDITED, ANSWERED, RECALL = 256, 0.99, 0.95
#: Vectors, and queries, of one list that a task takes at a time: longer lists are dealt into blocks.
BLOCK = 4096
BLOCKS = ("list", "turn", "part")
#: Results that a task gathers before it hands them on.
RESULTS = 1 << 20
#: Queries that are compared at a time, and numbers in a temporary array.
AT_A_TIME, NUMBERS = 256, 1 << 22


def balanced_centres(sample: np.ndarray, most: int) -> np.ndarray:
    """Means of the parts that ``sample`` is split into until none has over ``most`` rows."""
    draw = np.random.default_rng(5)
    todo, centres = [np.arange(len(sample))], []
    while todo:
        part = todo.pop()
        x = sample[part]
        pieces = []
        if len(part) > most:
            k = min(16, -(-len(part) // most))
            means = x[draw.choice(len(x), k, replace=False)]
            for _ in range(6):
                near = (x @ means.T - (means**2).sum(1) / 2).argmax(1)
                means = np.stack([x[near == i].mean(0) if (near == i).any() else means[i] for i in range(k)])
            pieces = [p for i in range(k) if len(p := part[near == i])]
        if len(pieces) > 1:
            todo += pieces
        else:
            centres.append(x.mean(0))
    return np.stack(centres).astype(np.float32)


@dataclass(frozen=True)
class Centres:
    """Centres of lists, the graph over them, and the length of the longest vector."""

    points: np.ndarray
    links: np.ndarray
    longest: float

    @classmethod
    def fit(cls, sample: np.ndarray, most: int, longest: float) -> Centres:
        points = balanced_centres(_lifted(sample, longest), most)
        n, own = len(points), np.arange(len(points))[:, None]
        near = np.empty((n, min(LINKS, n - 1)), np.int64)
        half = (points**2).sum(1) / 2
        for i in range(0, n, 1024):
            score = points[i : i + 1024] @ points.T - half
            score[np.arange(len(score)), np.arange(i, i + len(score))] = -np.inf
            near[i : i + 1024] = np.argpartition(-score, min(LINKS, n - 1), axis=1)[:, : near.shape[1]]
        # Some far links keep the graph in one piece. One that is near anyway leads back to its own centre.
        far = (own + np.random.default_rng(6).choice(np.arange(1, n), min(8, n - 1), replace=False)) % n
        far = np.where((far[:, :, None] == near[:, None]).any(2), own, far)
        return cls(points, np.concatenate([near, far], axis=1), longest)

    def nearest(self, x: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """For each row the numbers of ``beam`` near centres, nearest first, and their distances: a greedy walk on the graph."""
        beam = min(beam, len(self.points))
        parts = [self._walk(x[i : i + AT_A_TIME], beam) for i in range(0, len(x), AT_A_TIME)]
        ids, squares = (np.concatenate(p) for p in zip(*parts, strict=True))
        return ids, np.sqrt(np.maximum(squares, 0))

    def _walk(self, x: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        x = x.astype(np.float32)
        starts = np.unique(np.linspace(0, len(self.points) - 1, min(8, beam)).astype(np.int64))
        ids = np.full((len(x), beam), -1)
        far = np.full((len(x), beam), np.inf, np.float32)
        done = np.ones((len(x), beam), bool)
        ids[:, : len(starts)], done[:, : len(starts)] = starts, False
        far[:, : len(starts)] = ((x[:, None] - self.points[starts]) ** 2).sum(2)
        while len(row := np.flatnonzero(~done.all(1))):
            at = np.where(done[row], np.inf, far[row]).argmin(1)
            done[row, at] = True
            met = self.links[ids[row, at]]
            away = ((self.points[met] - x[row, None]) ** 2).sum(2)
            away[(met[:, :, None] == ids[row][:, None]).any(2)] = np.inf
            both = np.concatenate([far[row], away], axis=1)
            best = np.argpartition(both, beam - 1, axis=1)[:, :beam]
            ids[row] = np.take_along_axis(np.concatenate([ids[row], met], axis=1), best, 1)
            done[row] = np.take_along_axis(np.concatenate([done[row], np.isinf(away)], axis=1), best, 1)
            far[row] = np.take_along_axis(both, best, 1)
        order = np.argsort(far, axis=1, kind="stable")
        return np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)

    def holding(self, vectors: pa.Array) -> pa.Array:
        """The lists that hold each vector of an Arrow column."""
        if not len(vectors):
            return pa.array([], pa.list_(pa.int64()))
        ids, far = self.nearest(_lifted(matrix(vectors), self.longest), COPIES)
        return pa.array([i[f <= BORDER * f[0]].tolist() for i, f in zip(ids, far, strict=True)], pa.list_(pa.int64()))

    def asked_by(self, x: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """For each query the near centres, and their distances as ratios."""
        ids, far = self.nearest(_scaled(x, self.longest), beam)
        return ids, far / np.maximum(far[:, [min(BASE, far.shape[1]) - 1]], 1e-12)


def _lifted(x: np.ndarray, longest: float) -> np.ndarray:
    """Vectors of one length, by one more component."""
    rest = np.sqrt(np.maximum(longest**2 - (x.astype(np.float64) ** 2).sum(1), 0))
    return np.column_stack([x, rest])


def _scaled(x: np.ndarray, longest: float) -> np.ndarray:
    """Queries of that length, whose further component is zero."""
    return np.column_stack([x * (longest / np.linalg.norm(x, axis=1, keepdims=True)), np.zeros(len(x))])


def _products(q: np.ndarray, x: np.ndarray, row: np.ndarray, col: np.ndarray) -> np.ndarray:
    """Inner products of pairs, each summed in the same order whatever else is compared."""
    step = max(1, NUMBERS // q.shape[1])
    parts = [np.einsum("ij,ij->i", q[row[i : i + step]], x[col[i : i + step]]) for i in range(0, len(row), step)]
    return np.concatenate([np.zeros(0), *parts])


def _first(row: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the first ``k`` of each row by score, ties to the smaller id."""
    order = np.lexsort((ids, -score, row))
    row = row[order]
    return order[np.arange(len(row)) - np.searchsorted(row, row) < k]


def best_of(q: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its ``k`` best rows of ``x``: places of queries and rows, and scores."""
    found = []
    for i in range(0, len(q), AT_A_TIME):
        score = q[i : i + AT_A_TIME] @ x.T
        last = np.partition(score, max(0, score.shape[1] - k), axis=1)[:, [max(0, score.shape[1] - k)]]
        # A matrix product rounds by its shape: what is near the last score is computed anew.
        row, col = np.nonzero(score >= last - 1e-9 * np.maximum(1, np.abs(last)))
        score = _products(q, x, row + i, col)
        keep = _first(row, score, ids[col], k)
        found.append((row[keep] + i, col[keep], score[keep]))
    return tuple(np.concatenate(p) for p in zip(*found, strict=True))


def _merged(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """Several results (query, id, score) as one: each pair once, and the first ``k`` of each query."""
    query, ids, score = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((ids, query))
    query, ids, score = query[order], ids[order], score[order]
    once = np.append(True, (query[1:] != query[:-1]) | (ids[1:] != ids[:-1]))[: len(query)]
    query, ids, score = query[once], ids[once], score[once]
    keep = _first(query, score, ids, k)
    return query[keep], ids[keep], score[keep]


def _search(k: int):
    """Compares the queries of each block with its members. A task gets whole blocks in order, queries first."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, asking, found, size = None, None, [], 0
        for batch in batches:
            if not len(batch):
                continue
            x, node, ids = matrix(batch.column("vector")), batch.column("node").to_numpy(), batch.column("ids")
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in (*BLOCKS, "member")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
            for a, b in pairwise([0, *cuts.tolist(), len(batch)]):
                if block != (block := tuple(keys[:-1, a])):
                    asking = None
                if not keys[-1, a]:
                    asking = (x[a:b], node[a:b]) if asking is None else tuple(np.concatenate(p) for p in zip(asking, (x[a:b], node[a:b]), strict=True))
                elif asking is not None:
                    row, col, score = best_of(asking[0], x[a:b], node[a:b], k)
                    lengths = ids.value_lengths().to_numpy()[a + col]
                    every = ids.take(pa.array(a + col)).flatten().to_numpy()
                    found.append((np.repeat(asking[1][row], lengths), every, np.repeat(score, lengths)))
                    size += len(every)
                if size > RESULTS:
                    found = [_merged(found, k)]
                    if (size := len(found[0][0])) > RESULTS // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found[0]], ["query", "id", "score"])
                        found, size = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in _merged(found, k)], ["query", "id", "score"])

    return search


def _one_per_vector(rows: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Groups equal vectors, of which only the ``k`` smallest ids can be in any result.

    Returns nodes (node: the smallest id, ids, asked, vector), and for each query its node.
    Vectors without an equal one, by a hash, aren't moved.
    """
    marked = rows.withColumn("print", F.xxhash64("vector"))
    repeated = stored(marked.groupBy("print").count().where("count > 1").select("print"))
    alone = join_sized(marked, repeated, "print", "left_anti").select(F.col("id").alias("node"), F.array("id").alias("ids"), "asked", "vector")
    crowds = join_sized(marked, repeated, "print", "left_semi").select("id", "asked", "vector")
    asked = crowds.groupBy("vector").agg(F.max("asked").alias("asked"))
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    few = crowds.select("id", "vector").distinct().withColumn("place", place).where(F.col("place") <= k)
    few = few.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")).join(asked.hint("merge"), "vector")
    few = stored(few.select(F.col("ids")[0].alias("node"), "ids", "asked", "vector"))
    own = crowds.where("asked").select("id", "vector").distinct().join(few.select("node", "vector").hint("merge"), "vector")
    asks = alone.where("asked").select(F.col("node").alias("id"), "node").union(own.select("id", "node"))
    return alone.union(few), asks


def _true_neighbours(nodes: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> list:
    """For some queries: their ``k`` best other nodes, by comparison with all, and the lists that these are in."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                row, col, score = best_of(queries, matrix(batch.column("vector")), batch.column("node").to_numpy(), k + 1)
                yield pa.RecordBatch.from_pydict({"query": row, "score": score, "node": batch.column("node").take(pa.array(col)), "lists": batch.column("lists").take(pa.array(col))})

    found = nodes.select("node", "vector", "lists").mapInArrow(compare, "query long, score double, node long, lists array<long>")
    own = F.lit(ids.tolist())[F.col("query")]
    order = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    return found.where(F.col("node") != own).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).select("query", "lists").collect()


def _probes(centres: Centres, sizes: np.ndarray, beam: int, ratio: float, least: int):
    """A function from an Arrow column of queries to the lists that they read: up to ``ratio``, and with ``least`` rows or more."""

    def read(x: np.ndarray, ids: np.ndarray, far: np.ndarray) -> list[int]:
        if sizes[ids].sum() < least:  # many tiny lists: look at all centres
            ids, far = (found[0] for found in centres.asked_by(x[None], len(sizes)))
        before = np.cumsum(sizes[ids]) - sizes[ids]
        return ids[(far <= ratio) | (before < least)].tolist()

    def probes(vectors: pa.Array) -> pa.Array:
        found = []
        for i in range(0, len(vectors), AT_A_TIME):
            x = matrix(vectors[i : i + AT_A_TIME])
            found += [read(*row) for row in zip(x, *centres.asked_by(x, beam), strict=True)]
        return pa.array(found, pa.list_(pa.int64()))

    return probes


def _enough(needed: list[float], share: float) -> float:
    """The least ratio that is enough for this share of those needed."""
    return np.sort(needed)[int(np.ceil(share * len(needed))) - 1]


def _fitted_ratio(nodes: DataFrame, asks: DataFrame, centres: Centres, k: int) -> tuple[int, float]:
    """How many centres queries look up, and the ratio of distances up to which they read lists.

    Rows that ask are drawn, not different vectors, so one that many rows ask for counts as
    often. The draw doesn't depend on that of the vectors which centres are fitted on.
    """
    drawn = F.expr(f"pmod(xxhash64(id, 'audited'), {1 << 30})") < (1 << 30) * AUDITED // max(AUDITED, asks.count())
    some = nodes.join(F.broadcast(asks.where(drawn).select("node")), "node").select("node", "vector").toArrow()
    ids, queries = some["node"].to_numpy(), matrix(some["vector"])
    true = _true_neighbours(nodes, ids, queries, k) if len(ids) else []
    beam = 32
    while len(true):
        near, far = centres.asked_by(queries, beam)
        needed = {}
        for q, lists in true:
            needed.setdefault(q, []).append(far[q][np.isin(near[q], lists)].min(initial=np.inf))
        ratio = _enough([_enough(each, RECALL) for each in needed.values()], ANSWERED)
        if np.isfinite(ratio):
            return beam, float(ratio) * (1 + 1e-6)
        if beam >= len(centres.points):
            return beam, np.inf
        beam *= 2
    return beam, 1.0


def _in_blocks(side: DataFrame, other: DataFrame, own: str, others: str) -> DataFrame:
    """Deals the rows of each list to its blocks, and repeats them for each block of the other side."""
    sizes = {c: stored(x.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias(f"n_{c}"))) for c, x in ((own, side), (others, other))}
    side = join_sized(join_sized(side, sizes[own], "list", "inner"), sizes[others], "list", "inner")
    side = side.withColumn(own, F.expr(f"pmod(xxhash64(node), n_{own})")).withColumn(others, F.explode(F.expr(f"sequence(0L, n_{others} - 1)")))
    return side.drop(f"n_{own}", f"n_{others}")


def nearest_vectors(vectors: DataFrame, asked: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors, by inner product, of each row that ``asked`` marks.

    Returns query_id, rank (from 1), the neighbour's id under ``id_col``, and score, which
    is computed in double precision. Ties go to the smaller id; where there are fewer
    others, all are returned. The search is approximate: settings are fitted so that it
    finds the share ``RECALL`` of the true neighbours for nearly all of a sample of the queries.

    Ids are unique longs; rows that repeat id and vector count once. Vectors that are null,
    empty or zero, have a null or non-finite part, or another length than most take no
    part. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), asked.alias("asked"), F.col(vector_col).alias("vector"))
    rows = stored(usable(rows.where("id is not null").fillna(False, "asked"), "vector"))
    nodes, asks = _one_per_vector(rows, k + 1)
    n, n_asked, longest = nodes.agg(F.count("*"), F.count_if("asked"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double")))).first()
    names = [F.col("id").alias("query_id"), "rank", F.col("found.id").alias(id_col), "found.score"]
    if not n_asked:
        return rows.where("false").select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias(id_col), F.lit(0.0).alias("score"))

    width = rows.select(F.size("vector")).first()[0]
    fitted = min(n, FITTED_BYTES // (4 * width))
    sample = matrix(nodes.where(F.expr(f"pmod(xxhash64(node), {1 << 30})") < (1 << 30) * fitted // n).select("vector").toArrow()["vector"]) if n > fitted else matrix(nodes.select("vector").toArrow()["vector"])
    centres = Centres.fit(sample, max(2, A_LIST * fitted // n), float(longest) ** 0.5)
    nodes = stored(nodes.withColumn("lists", F.arrow_udf(centres.holding, "array<long>")("vector")))
    beam, ratio = _fitted_ratio(nodes, asks, centres, k)

    sizes = np.zeros(len(centres.points), np.int64)
    for number, size in nodes.select(F.explode("lists").alias("list")).groupBy("list").count().collect():
        sizes[number] = size
    # A vector is in COPIES lists at most, so these hold over k different ones.
    probes = F.arrow_udf(_probes(centres, sizes, beam, ratio, COPIES * (k + 1)), "array<long>")
    queries = stored(nodes.where("asked").select("node", "vector", probes("vector").alias("lists")))
    queries = queries.select("node", F.array().cast("array<long>").alias("ids"), "vector", F.explode("lists").alias("list"))
    members = nodes.select("node", "ids", "vector", F.explode("lists").alias("list"))
    asking, held = _in_blocks(queries, members, "turn", "part"), _in_blocks(members, queries, "part", "turn")
    both = asking.withColumn("member", F.lit(False)).unionByName(held.withColumn("member", F.lit(True)))
    # Near lists have near numbers, so a query meets few tasks, each of which merges what it finds.
    both = both.repartitionByRange(*BLOCKS).sortWithinPartitions(*BLOCKS, "member")
    found = both.mapInArrow(_search(k + 1), "query long, id long, score double")
    # A vector in lists of several tasks is found several times.
    found = found.repartition("query").groupBy("query", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    found = found.groupBy(F.col("query").alias("node")).agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("all"))
    others = F.slice(F.filter("all", lambda f: f["id"] != F.col("id")), 1, k)
    answers = asks.join(found.hint("merge"), "node").select("id", F.posexplode(others).alias("at", "found"))
    return answers.withColumn("rank", (F.col("at") + 1).cast("int")).select(*names)
