"""Merged credits and duplicate titles against plain loops. Rows that aren't read from the test tables are made up."""

import random
import re

import pytest
from conftest import data_dir

from filmgrid.operators.components import connected_components
from filmgrid.plans.quality import ensure_checkpoint_dir
from filmgrid.plans.reconciliation import find_duplicate_titles, merge_crew_credits
from filmgrid.sources.warehouse import RawTables


def roots_of(links):
    """The smallest id reachable from each one."""
    root = {x: x for link in links for x in link}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


def test_components_equal_plain_loops(spark):
    ensure_checkpoint_dir(spark)
    r = random.Random(3)
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(60)]
    links = chain + [(f"a{r.randint(0, 99):02}", f"a{r.randint(0, 99):02}") for _ in range(70)] + [("hub", f"h{i}") for i in range(50)]
    r.shuffle(links)
    got = connected_components(spark.createDataFrame(links, "a string, b string")).collect()
    want = roots_of([x for x in links if x[0] != x[1]])
    assert len(got) == len(want) and {x.id: x.root for x in got} == want
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_merged_credits_equal_plain_loops(spark, sf):
    raw = RawTables(spark, data_dir(sf))
    found = {}
    for r in raw["title_crew"].collect():
        for role, text in (("director", r.directors), ("writer", r.writers)):
            for item in (text or "").split(","):
                if item.strip() not in ("", "\\N"):
                    found.setdefault((r.tconst, item.strip(), role), set()).add("crew")
    for r in raw["title_principals"].collect():
        if r.category in ("director", "writer"):
            found.setdefault((r.tconst, r.nconst, r.category), set()).add("credits")
    people = {r.nconst for r in raw["name_basics"].collect()}
    titles = {r.tconst for r in raw["title_basics"].collect()}
    want = {(t, p, role, "crew" in s, "credits" in s, p in people, t in titles) for (t, p, role), s in found.items()}
    got = [tuple(r) for r in merge_crew_credits(spark, raw).collect()]
    assert len(got) == len(want) and set(got) == want


def duplicates(basics, akas, principals):
    year = re.compile(r"\s*([+-]?[0-9]+)(\.[0-9]*)?\s*")
    kinds, keys = {}, {}
    for r in basics:
        if r.titleType != "tvEpisode" and r.startYear and (y := year.fullmatch(r.startYear)):
            kinds[r.tconst] = (r.titleType, int(y[1]))
    for title, *names in [(r.tconst, r.primaryTitle, r.originalTitle) for r in basics] + [(r.titleId, r.title) for r in akas]:
        for name in names:
            name = " ".join((name or "").lower().split())
            if title in kinds and name not in ("", "\\n"):
                keys.setdefault((name, kinds[title]), set()).add(title)
    root = roots_of([(a, b) for group in keys.values() for a in group for b in group if a < b])
    credits = {}
    for r in principals:
        if r.tconst in root:
            credits.setdefault((root[r.tconst], r.nconst), set()).add(r.tconst)
    shares = {t for ts in credits.values() if len(ts) > 1 for t in ts}
    sizes = {}
    for x in root.values():
        sizes[x] = sizes.get(x, 0) + 1
    return {(t, x, sizes[x], t in shares) for t, x in root.items()}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_duplicate_titles_equal_plain_loops(spark, sf):
    raw = RawTables(spark, data_dir(sf))
    want = duplicates(*[raw[t].collect() for t in ("title_basics", "title_akas", "title_principals")])
    got = [tuple(r) for r in find_duplicate_titles(spark, raw).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_one_name_of_many_titles_and_names_in_other_letters(spark):
    basics = [(f"tt{i}", "movie", "The  Host" if i % 2 else " the host ", "\\N", "2001") for i in range(40)]
    basics += [("tt90", "movie", "Other", "THE HOST", "2001"), ("tt91", "movie", "the host", None, "2002"), ("tt92", "tvEpisode", "the host", None, "2001"), ("tt93", "movie", "\\N", "", "2001")]
    tables = {
        "title_basics": spark.createDataFrame(basics, "tconst string, titleType string, primaryTitle string, originalTitle string, startYear string"),
        "title_akas": spark.createDataFrame([("tt93", " OTHER"), ("tt93", " ")], "titleId string, title string"),
        "title_principals": spark.createDataFrame([("tt93", "nm1"), ("tt1", "nm1"), ("tt91", "nm1")], "tconst string, nconst string")}
    got = {r.title_id: tuple(r)[1:] for r in find_duplicate_titles(spark, RawTables(spark, None, tables)).collect()}
    assert len(got) == 42 and {x[:2] for x in got.values()} == {("tt0", 42)}
    assert {t for t, x in got.items() if x[2]} == {"tt93", "tt1"}
