"""Column profiles and counts per title against plain loops."""

import re

import pytest
from conftest import data_dir
from filmgrid.plans.estimates import people_per_genre_year_approx
from filmgrid.plans.profiling import profile_raw_dumps, profile_table
from filmgrid.sources.dumps import DUMP_COLUMNS
from filmgrid.sources.warehouse import RawTables

VALID = {"isAdult": "[01]", "isOriginalTitle": "[01]", "averageRating": r"[0-9]+\.[0-9]"}
WHOLE = ("birthYear", "deathYear", "startYear", "endYear", "runtimeMinutes", "numVotes", "ordering", "seasonNumber", "episodeNumber")


def is_valid(column, value):
    if column in WHOLE:
        found = re.fullmatch(r"\s*([+-]?[0-9]+)(\.[0-9]*)?\s*", value)
        return bool(found) and abs(int(found[1])) < 2**31
    return column not in VALID or bool(re.fullmatch(VALID[column], value))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_profiles_equal_plain_loops(spark, sf):
    raw, want = RawTables(spark, data_dir(sf)), set()
    for table, columns in DUMP_COLUMNS.items():
        rows = raw[table].collect()
        for c in columns:
            values = [r[c] for r in rows]
            given = [v for v in values if v is not None]
            bad = sum(v != "\\N" and not is_valid(c, v) for v in given)
            want.add((table, c, len(rows), len(rows) - len(given), given.count("\\N"), len(set(given)), bad))
    got = [tuple(r) for r in profile_raw_dumps(spark, raw).collect()]
    assert len(got) == len(want) and set(got) == want


def test_profile_of_an_empty_table(spark):
    rows = profile_table(spark.createDataFrame([], "tconst string, startYear string"), "t", ["tconst", "startYear"]).collect()
    assert sorted(map(tuple, rows)) == [("t", "startYear", 0, 0, 0, 0, 0), ("t", "tconst", 0, 0, 0, 0, 0)]


def test_people_are_sketched_once_per_genre_and_year(spark):
    plan = people_per_genre_year_approx(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    sketches = [line for line in plan.splitlines() if "approx_count_distinct(" in line]
    assert sketches and not any("title_id" in line.split("functions=")[0] for line in sketches)
