import math
import os

import duckdb
import pytest

from filmgrid.plans import catalog_queries as cq
from filmgrid.plans import reports
from filmgrid.plans import title_profiles as tp

from conftest import data_dir

RAW = ["title_basics", "title_ratings", "title_principals", "name_basics", "title_episode", "title_akas",
       "regions", "languages", "title_variant_pattern_map"]


def _duck(root):
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(cq.REFERENCE_SQL))
def test_query_matches_reference_sql(spark, name, sf):
    root = data_dir(sf)
    got = _rows(getattr(cq, name)(spark, root).collect())
    want = _rows(_duck(root).execute(cq.REFERENCE_SQL[name]).fetchall())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and math.isclose(float(a), float(b), abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", ["title_type", "genre", "person", "title_episode", "role_person", "title_genre"])
def test_builder_matches_reference_sql(spark, table, sf):
    from filmgrid.plans.canonical import REFERENCE_SQL, Catalog

    root = data_dir(sf)
    got = _rows(Catalog.open(spark, root).table(table).collect())
    want = _rows(_duck(root).execute(REFERENCE_SQL[table]).fetchall())
    assert got == want


def _close(got, want):
    got, want = (sorted(rows, key=lambda r: tuple((x is None, str(_norm(x))) for x in r)) for rows in (got, want))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(math.isclose(a, b, abs_tol=1e-6) if isinstance(a, float) and b is not None else a == b for a, b in zip(g, w)), (g, w)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_reports_match_reference_sql(spark, sf):
    root = data_dir(sf)
    _close(reports.genre_leaders(spark, root).collect(), _duck(root).execute(reports.GENRE_LEADERS_SQL).fetchall())
    _close(tp.peer_outperformers(spark, root).collect(), _duck(root).execute(tp.PEER_OUTPERFORMERS_SQL).fetchall())
    ages = {(r.title_type_name, int(r.time_period.split("-")[0])): r.is_golden_age for r in tp.golden_ages(spark, root).collect()}
    golden = {(t, y): g for t, y, g in _duck(root).execute(tp.GOLDEN_AGES_SQL).fetchall()}
    assert golden and {k for k, g in ages.items() if g} == {k for k, g in golden.items() if g}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [
    "multi_genre_titles", "person_main_role", "series_summary", "localization_gaps", "actor_director_pairs", "type_year_trends", "career_progression"])
def test_report_matches_reference_sql(spark, name, sf):
    root = data_dir(sf)
    sql, options = getattr(reports, f"{name.upper()}_SQL"), {}
    if name == "person_main_role":  # in tables this small, nobody's titles all have a thousand votes
        sql, options = sql.replace(">= 1000", ">= 5"), {"min_votes": 5}
    want = _duck(root).execute(sql).fetchall()
    assert want or sf == "odd"
    got = [[[tuple(x) if isinstance(x, tuple) else x for x in v] if isinstance(v, list) else v for v in r] for r in getattr(reports, name)(spark, root, **options).collect()]
    _close(got, [[[tuple(x.values()) if isinstance(x, dict) else x for x in v] if isinstance(v, list) else v for v in r] for r in want])
