"""Nearest vectors against a comparison with all. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmgrid.llm import posting_lists
from filmgrid.llm.posting_lists import Centres, balanced_centres, nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, score string, rank string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", None) for i, v in vectors], SCHEMA).repartition(4)


def answers(df):
    found = {}
    for r in df.collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    return {q: sorted(x) for q, x in found.items()}


def brute(vectors, asked, k):
    found = {}
    for q, v in vectors:
        if asked(q):
            scores = sorted((-float(np.dot(v, w)), i) for i, w in vectors if i != q)
            found[q] = [(n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return found


def test_small_tables_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(posting_lists, "RECALL", 1.0)  # all queries are audited here, so the search is exact
    g = np.random.default_rng(2)
    vectors = [(i, g.integers(-2, 3, 4).astype(float).tolist()) for i in range(300)]
    vectors = [(i, v) for i, v in vectors if any(v)]
    odd = [(1000, None), (1020, []), (1040, [0.0] * 4), (1060, [float("nan"), 1.0, 1.0, 1.0]), (1080, [None, 1.0, 1.0, 1.0]), (1100, [1.0]), (1120, [float("inf"), 1.0, 1.0, 1.0])]
    df = table(spark, [*vectors, *odd, vectors[0], vectors[20]])
    # Whole-number vectors: copies and equal scores everywhere.
    assert answers(nearest_vectors(df, F.col("vec_id") % 20 == 0, 20)) == brute(vectors, lambda i: i % 20 == 0, 20)
    few = vectors[:5]
    assert answers(nearest_vectors(table(spark, few), F.lit(True), 20)) == brute(few, lambda i: True, 20)
    for rows, asked in ((odd, F.lit(True)), (vectors, F.lit(None).cast("boolean")), ([], F.lit(True)), (vectors[:1], F.lit(True))):
        assert nearest_vectors(table(spark, rows), asked).count() == 0


@pytest.mark.parametrize("block", [4096, 40])
def test_recall_with_a_crowd_and_vectors_of_other_lengths(spark, monkeypatch, block):
    monkeypatch.setattr(posting_lists, "BLOCK", block)
    g = np.random.default_rng(4)
    x = g.normal(size=(2000, 12)) * g.uniform(0.5, 3, (2000, 1))
    x[:700] = x[0] + g.normal(size=(700, 12)) * 1e-4  # near copies
    x[700:1000] = x[701]  # copies
    vectors = [(i, v.tolist()) for i, v in enumerate(x)]
    got, want = answers(nearest_vectors(table(spark, vectors), F.col("vec_id") % 20 == 0)), brute(vectors, lambda i: i % 20 == 0, 20)
    assert got.keys() == want.keys()
    assert all([r for r, _, _ in rows] == list(range(1, 21)) for rows in got.values())
    assert all(abs(s - x[q] @ x[i]) < 1e-9 and q != i for q, rows in got.items() for _, i, s in rows)
    found = [len({i for _, i, _ in got[q]} & {i for _, i, _ in want[q]}) / 20 for q in want]
    assert np.mean(found) >= 0.9


def test_lists_are_balanced_and_the_graph_leads_to_the_nearest_centres():
    g = np.random.default_rng(3)
    x = np.concatenate([g.normal(size=(3000, 8)), g.normal(size=(500, 8)) * 0.01 + 5])
    points = balanced_centres(x, 50)
    sizes = np.bincount(((x[:, None] - points) ** 2).sum(2).argmin(1), minlength=len(points))
    assert sizes.max() <= 100 and len(points) < 4 * len(x) / 50
    centres = Centres.fit(x, 10, float(np.linalg.norm(x, axis=1).max()))
    y = np.column_stack([x[:300], np.zeros(300)])
    true = np.argsort(((y[:, None] - centres.points) ** 2).sum(2), axis=1)[:, :10]
    found, far = centres.nearest(y, 32)
    assert np.mean([len(set(a) & set(b[:10])) / 10 for a, b in zip(true, found, strict=True)]) > 0.95
    assert (np.diff(far, axis=1) >= 0).all()


def test_nearly_every_query_among_clusters_is_answered_well(spark):
    g = np.random.default_rng(8)
    x = g.normal(size=(200, 32))[g.integers(0, 200, 5000)] + 0.2 * g.normal(size=(5000, 32))
    got = answers(nearest_vectors(table(spark, [(i, v.tolist()) for i, v in enumerate(x)]), F.col("vec_id") % 20 == 0))
    scores = x[::20] @ x.T
    scores[np.arange(250), np.arange(0, 5000, 20)] = -np.inf
    true = np.argsort(-scores, axis=1)[:, :20]
    found = np.array([len({i for _, i, _ in got[20 * n]} & set(row.tolist())) / 20 for n, row in enumerate(true)])
    assert np.mean(found < 0.9) <= 0.02
