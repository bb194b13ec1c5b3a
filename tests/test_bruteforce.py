"""Spark jobs against plain-Python brute force on small rows built here."""

import itertools

from pyspark.sql import functions as F

from filmgrid.operators import rank_by_counts
from filmgrid.plans.canonical import Catalog
from filmgrid.plans.title_profiles import peer_outperformers
from filmgrid.sources.dumps import DUMP_COLUMNS
from filmgrid.sources.warehouse import RawTables


def _raw(spark, name, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in DUMP_COLUMNS[name]))


def _lookups(spark):
    return {
        "regions": spark.createDataFrame([], "region_id long, region_code string, iso_standard string, "
                                             "region_name string, notes string"),
        "languages": spark.createDataFrame([], "language_id long, language_code string, iso_standard string, "
                                               "language_name string, notes string"),
        "title_variant_pattern_map": spark.createDataFrame([], "pattern string, variant_category string, "
                                                               "priority int"),
    }


def test_rank_by_counts_matches_window_rank(spark):
    rows = [(g, v) for g in "ab" for v in [3, 1, 3, 2, None, 5, 5, 5]]
    df = spark.createDataFrame(rows, "g string, v int").withColumn("id", F.monotonically_increasing_id())
    got = {(r.g, r.v, r.rank, r.dense_rank, r.group_rows) for r in rank_by_counts(df, ["g"], "v").collect()
           if r.v is not None}
    want = set()
    for g in "ab":
        vals = sorted([v for gg, v in rows if gg == g and v is not None], reverse=True)
        for v in set(vals):
            # the row without a value has no rank, but belongs to the group
            want.add((g, v, vals.index(v) + 1, sorted(set(vals), reverse=True).index(v) + 1, len(vals) + 1))
    assert got == want


def test_peer_outperformers_against_pairs(spark):
    N = "\\N"
    genres = ["Drama", "Comedy,Drama", "Comedy", "Action,Comedy", "Action", "Action,Drama,Comedy", "Drama",
              "Comedy", N, "Action"]
    basics, ratings = [], []
    for i, g in enumerate(genres):
        tid = f"tt{i:02d}"
        basics.append((tid, "movie", f"T{i}", f"T{i}", "0", "2000" if i < 8 else "2001", N, "90", g))
        ratings.append((tid, f"{5 + (i * 7) % 5}.{i}", str(10 + i * 13)))
    tables = {"title_basics": _raw(spark, "title_basics", basics),
              "title_ratings": _raw(spark, "title_ratings", ratings), **_lookups(spark)}
    got = {r.title_id: r.year_avg_rating for r in
           peer_outperformers(spark, Catalog(RawTables(spark, None, tables)), share=-1.0).collect()}
    info = {}
    for (tid, *_rest, g), (_, rating, votes) in zip(basics, ratings):
        if g != N:
            info[tid] = (set(g.split(",")), float(rating), basics[int(tid[2:])][5])
    want = {}
    for tid, (gs, r, y) in info.items():
        peers = [r2 for t2, (g2, r2, y2) in info.items() if t2 != tid and y2 == y and gs & g2]
        if peers and r > sum(peers) / len(peers):
            want[tid] = sum(peers) / len(peers)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9


def test_global_ranks_match_brute_force(spark):
    import random

    rnd = random.Random(7)
    vals = [rnd.choice([None] + [round(rnd.random() * 50, 1) for _ in range(3)]) for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v double")
    got = {r.id: (r.rank, r.dense_rank, r.percent_rank) for r in rank_by_counts(df, [], "v").collect()}
    present = sorted([v for v in vals if v is not None], reverse=True)
    distinct = sorted(set(present), reverse=True)
    n = len(present)
    for i, v in enumerate(vals):
        if v is None:
            assert got[i] == (None, None, None)
        else:
            rank = present.index(v) + 1
            assert got[i][:2] == (rank, distinct.index(v) + 1)
            assert abs(got[i][2] - (rank - 1) / (n - 1)) < 1e-12
    asc = {r.id: r.rank for r in rank_by_counts(df, [], "v", descending=False).collect()}
    up = sorted(present)
    assert all(asc[i] == up.index(v) + 1 for i, v in enumerate(vals) if v is not None)
