"""Reports on earlier results against plain loops over all titles; rows are made up for the tests."""

import random
import statistics
from collections import defaultdict
from fractions import Fraction

import pytest

from filmgrid.plans.canonical import Catalog
from filmgrid.plans.success import elite_titles, predict_title_success
from filmgrid.sources.dumps import DUMP_COLUMNS
from filmgrid.sources.warehouse import RawTables

N = "\\N"


@pytest.fixture(scope="module")
def made(spark):
    rnd = random.Random(5)
    titles = []
    for i in range(90):
        genres = rnd.sample(["Action", "Comedy", "Crime", "Drama"], rnd.choice([0, 1, 2, 3]))
        year = rnd.choice([None, 2000, 2001, 2001, 2004])
        rating = rnd.choice([None, *(f"{rnd.randint(40, 99) / 10}" for _ in range(8))])
        titles.append((f"tt{i:02d}", year, genres, rating, rnd.choice([0, 5, 50])))
    credits = sorted({(t[0], f"nm{rnd.choice([1, 1, 2, 3, 4, 5, 6])}", rnd.choice(["actor", "actress", "director", "writer"])) for t in titles for _ in range(3)})

    def raw(name, rows):
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in DUMP_COLUMNS[name]))

    tables = {
        "title_basics": raw("title_basics", [(t, "movie" if int(t[2:]) % 3 else "short", t, t, "0", str(y) if y else N, N, N, ",".join(g) or N) for t, y, g, _, _ in titles]),
        "title_ratings": raw("title_ratings", [(t, r, str(v)) for t, _, _, r, v in titles]),
        "title_principals": raw("title_principals", [(t, str(i), p, role, N, N) for i, (t, p, role) in enumerate(credits)]),
        "name_basics": raw("name_basics", [(f"nm{i}", f"P{i}", N, N, N, N) for i in range(1, 7)]),
        "title_akas": raw("title_akas", [(t[0], "1", t[0], rnd.choice(["AA", "BB", N]), N, N, N, "0") for t in titles]),
        "regions": spark.createDataFrame([(1, "AA", "", "A", ""), (2, "BB", "", "B", ""), (3, "CC", "", "C", "")],
                                         "region_id long, region_code string, iso_standard string, region_name string, notes string"),
        "languages": spark.createDataFrame([], "language_id long, language_code string, iso_standard string, language_name string, notes string"),
    }
    return titles, credits, Catalog(RawTables(spark, None, tables))


def _rated(titles):
    return {t: (y, set(g), Fraction(r)) for t, y, g, r, v in titles if v and r and y}


def test_elite_titles_against_all_pairs(spark, made):
    titles, credits, catalog = made
    rated = _rated(titles)
    per_year = defaultdict(list)
    for y, _, r in rated.values():
        per_year[y].append(r)
    high = {t for t, (y, _, r) in rated.items() if r > sum(per_year[y]) / len(per_year[y])}
    acts = defaultdict(set)
    for t, p, role in credits:
        if t in high and role in ("actor", "actress"):
            acts[p].add(t)
    want = {}
    for t in high:
        linked = [o for o in high if o != t and len(rated[o][1] & rated[t][1]) >= 2]
        if linked and any(t in ts and len(ts) >= 4 for ts in acts.values()):
            want[t] = (len(linked), sum(any(g in rated[o][1] for o in linked) for g in rated[t][1]))
    got = {r.title_id: (r.connected_titles_count, r.shared_genres_count) for r in elite_titles(spark, catalog).collect()}
    assert want and got == want


def test_predictions_against_all_pairs(spark, made):
    titles, credits, catalog = made
    rated = _rated(titles)
    people = {kind: {t: {p for o, p, role in credits if o == t and role in roles} for t in rated}
              for kind, roles in (("d", ("director",)), ("a", ("actor", "actress")))}
    want = {}
    for t, (year, genres, _) in rated.items():
        before = [o for o in rated if rated[o][0] < year]
        kinds = [[[o for o in before if p in people[k][o]] for p in people[k][t]] for k in "da"]
        kinds += [[[o for o in before if g in rated[o][1]] for g in genres], [[o for o in before if len(rated[o][1] & genres) >= 2]]]
        found = []
        for records in kinds:
            records = [[float(rated[o][2]) for o in r] for r in records if r]
            if records:
                spreads = [statistics.stdev(r) for r in records if len(r) > 1]
                found.append((statistics.mean(map(statistics.mean, records)), statistics.mean(spreads) if spreads else None,
                              statistics.mean(sum(x >= 7 for x in r) / len(r) for r in records)))
        if found:
            spreads = [s for _, s, _ in found if s is not None]
            mean = statistics.mean(m for m, _, _ in found)
            want[t] = (mean, statistics.mean(spreads) if spreads else None, statistics.mean(g for _, _, g in found))
    got = {r.title_id: r for r in predict_title_success(spark, catalog).collect()}
    assert want and set(got) == set(want)
    for t, (mean, spread, good) in want.items():
        assert abs(got[t].success_probability - good) < 1e-9
        if spread is None:
            assert got[t].predicted_rating_range is None
        else:
            low, high = map(float, got[t].predicted_rating_range.split("-"))
            assert abs(low - (mean - spread)) < 0.0051 and abs(high - (mean + spread)) < 0.0051
