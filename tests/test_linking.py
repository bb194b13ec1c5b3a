"""Linked listings and similar titles against plain loops. Rows that aren't read from the test tables are made up."""

import random

import pytest
from conftest import data_dir
from filmgrid.plans.listings import link_listings, named_titles

LISTED = "id string, kind string, year int, name string"


def distance(a, b):
    """0 for equal names, 1 for one edit, 2 for more."""
    if a == b:
        return 0
    a, b = sorted((a, b), key=len)
    i = next((i for i, x in enumerate(a) if x != b[i]), len(a))
    return 1 if a[i:] == b[i + 1 :] or a[i + 1 :] == b[i + 1 :] and len(a) == len(b) else 2


def linked(listings, titles):
    out = {}
    for key, kind, year, name in listings:
        found = []
        if None not in (kind, year, name):
            found = [(d, abs(year - y), t) for t, k, y, n in titles if k == kind and abs(year - y) <= 1 and (d := distance(name, n)) < 2]
        best = [x for x in found if x[:2] == min(found)[:2]]
        out[key] = (best[0][2] if len(best) == 1 else None, len(best), *(best[0][:2] if best else (None, None)))
    return out


def test_links_equal_plain_loops(spark):
    r = random.Random(4)

    def some(prefix, n):
        return [(f"{prefix}{i}", r.choice(["movie", "short"]), r.randint(2000, 2004), "".join(r.choice("ab é") for _ in range(r.randint(1, 5)))) for i in range(n)]

    titles = some("t", 250) + [("t900", "movie", 2001, "long " * 100), ("t901", "movie", 2002, "b")]
    listings = some("l", 250) + [("l900", "movie", 2002, "long " * 99 + "lng "), ("l901", "movie", 2001, ""), ("l902", None, 2001, "a"), ("l903", "movie", None, "a"), ("l904", "movie", 2001, None)]
    got = link_listings(spark.createDataFrame(listings, LISTED), spark.createDataFrame(titles, LISTED)).collect()
    assert len(got) == len(listings) and {x[0]: tuple(x)[1:] for x in got} == linked(listings, titles)
    none = spark.createDataFrame([], LISTED)
    assert link_listings(none, none).count() == 0


def test_links_keep_no_table_whole_in_memory(spark):
    few = spark.createDataFrame([("t1", "movie", 2001, "a name")], LISTED)
    plan = link_listings(few, few)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_titles_of_the_tables_link_to_themselves(spark, sf):
    titles = named_titles(spark, data_dir(sf))
    rows = link_listings(titles, titles).collect()
    assert len(rows) == titles.count() > 0
    assert all(x.name_distance == x.year_difference == 0 and x.title_id in (None, x.listing_id) for x in rows)
