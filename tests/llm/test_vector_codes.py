"""Vector codes against plain loops in whole numbers. All vectors are made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from filmgrid.llm.queries import compressed_vectors
from filmgrid.llm.vector_codes import Cells, digest, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, parts=8, entries=16, rounds=6):
    """Codes and codebooks by the definition."""
    rows = sorted(((i, [math.floor(4096 * x) for x in v], g) for i, v, g in rows), key=lambda r: r[:2])
    size = len(rows[0][1]) // parts
    books = [[v[p * size : (p + 1) * size] for _, v, _ in rows[:entries]] for p in range(parts)]

    def near(p, v):
        return min((sum((a - b) ** 2 for a, b in zip(v[p * size : (p + 1) * size], e, strict=True)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        new = []
        for p in range(parts):
            members = [[] for _ in books[p]]
            for _, v, _ in rows:
                members[near(p, v)[1]].append(v[p * size : (p + 1) * size])
            new.append([[sum(c) // len(m) for c in zip(*m, strict=True)] if m else e for e, m in zip(books[p], members, strict=True)])
        books = new
    found = {}
    for i, v, g in rows:
        best = [near(p, v) for p in range(parts)]
        found.setdefault(i, []).append(([k for _, k in best], sum(d for d, _ in best), g))
    return found, books


def made(n, seed=3, size=16):
    r = random.Random(seed)
    centres = [[r.gauss(0, 0.2) for _ in range(size)] for _ in range(5)]
    rows = [(i, np.float32([x + r.gauss(0, 0.05) for x in r.choice(centres)]).tolist(), r.choice([1, 2, None])) for i in range(n)]
    rows[7] = (7, rows[3][1], 1)  # equal entries at the start: the lower one wins
    return rows + [(5, rows[9][1], 2), (n, [0.0] * size, 2)]


def test_codes_equal_plain_loops(spark, tmp_path):
    rows = made(400)
    odd = [(900, None, 1), (901, [float("nan")] * 16, 1), (902, [None] * 16, 1), (903, [], 1), (904, [1.0], 1)]
    spark.createDataFrame(rows + odd, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    want, books = plain(rows)
    got, found = vector_codes(spark.read.parquet(f"{tmp_path}/embeddings.parquet"))
    assert found.tolist() == books
    by_id = {}
    for r in got.collect():
        by_id.setdefault(r.vec_id, []).append((r.codes, r.error, r.label))
    assert {i: sorted(x, key=str) for i, x in by_id.items()} == {i: sorted(x, key=str) for i, x in want.items()}

    sums = {}
    for e, g in ((e, g) for x in want.values() for _, e, g in x):
        sums[g] = sums.get(g, 0) + e
    label = {(i, e): g for i, x in want.items() for _, e, g in x}
    sha = hashlib.sha256(",".join(str(x) for p in books for e in p for x in e).encode()).hexdigest()
    assert digest(found) == sha
    rows = compressed_vectors(spark, str(tmp_path)).collect()
    assert len(rows) == 402
    for r in rows:
        assert r.codebooks_sha256 == sha and r.label_error == sums[label[r.vec_id, r.error]]
        assert r.code in {"".join(f"{c:02x}" for c in codes) for codes, _, _ in want[r.vec_id]}


def test_remembered_cells_lose_no_nearest_entry(monkeypatch):
    monkeypatch.setattr("filmgrid.llm.vector_codes.REMEMBERED", 300)
    g = np.random.default_rng(1)
    for spread in (1, 3, 50, 4000):
        book, parts = g.integers(-spread, spread + 1, (16, 4)), g.integers(-2 * spread, 2 * spread + 1, (2000, 4))
        distance = ((parts[:, None] - book) ** 2).sum(2)
        entry, least = Cells(book).nearest(parts)
        assert (entry == distance.argmin(1)).all() and (least == distance.min(1)).all()


def test_empty_few_and_unfit_vectors(spark):
    none, books = vector_codes(spark.createDataFrame([(1, None, 1)], SCHEMA))
    assert none.count() == 0 and books.size == 0
    few, books = vector_codes(spark.createDataFrame([(4, [0.5] * 8, 1), (2, [-0.5] * 8, 1)], SCHEMA))
    assert books.shape == (8, 2, 1) and {r.vec_id: (r.codes, r.error) for r in few.collect()} == {2: ([0] * 8, 0), 4: ([1] * 8, 0)}
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes(spark.createDataFrame([(4, [0.5] * 9, 1)], SCHEMA))
    with pytest.raises(Exception, match="a component exceeds"):
        vector_codes(spark.createDataFrame([(4, [1e9] * 8, 1)], SCHEMA))
