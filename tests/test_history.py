"""The history of daily dumps. All rows are made up for the tests."""

import random
import tempfile

import pytest

from filmgrid.plans import history
from filmgrid.sources.warehouse import Warehouse

SCHEMA = "tconst string, primaryTitle string, startYear string, genres string"


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="filmgrid-history-"))


def rows_of(warehouse):
    return sorted((tuple(str(x) for x in r) for r in history.versions(warehouse, "t").drop("is_current").collect()))


def expected(dumps):
    """Runs of days on which a title's row stays equal, by plain loops."""
    out = []
    days = sorted(dumps)
    for key in sorted({r[0] for d in dumps.values() for r in d}):
        version = None
        for day in [*days, None]:
            row = next((r for r in dumps.get(day, []) if r[0] == key), None) if day else "end"
            if version and row != version[0]:
                out.append((*version[0], version[1], day))
                version = None
            if row and row != "end" and not version:
                version = (row, day)
    return sorted(tuple(str(x) for x in r) for r in out)


def test_versions_equal_plain_loops_and_days_can_be_repeated(spark, warehouse):
    r = random.Random(1)
    dumps = {}
    for day in ("2026-03-01", "2026-03-02", "2026-03-04", "2026-03-05"):
        dumps[day] = [(f"tt{i}", r.choice(["a", None]), r.choice(["1", "\\N"]), "g") for i in range(30) if r.random() < 0.8]
        df = spark.createDataFrame(dumps[day] + dumps[day][:3], SCHEMA)  # some rows twice
        history.apply_day(warehouse, "t", df, "tconst", day)
        want = expected(dumps)
        assert rows_of(warehouse) == want
        history.apply_day(warehouse, "t", df, "tconst", day)
        assert rows_of(warehouse) == want
    # A corrected dump of the last day takes the place of the first one.
    dumps["2026-03-05"] = dumps["2026-03-04"][:10]
    history.apply_day(warehouse, "t", spark.createDataFrame(dumps["2026-03-05"], SCHEMA), "tconst", "2026-03-05")
    assert rows_of(warehouse) == expected(dumps)
    with pytest.raises(ValueError, match="too late"):
        history.apply_day(warehouse, "t", df, "tconst", "2026-03-04")


def test_empty_dumps(spark, warehouse):
    empty, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([("tt1", None, None, None)], SCHEMA)
    for day, dump in (("2026-03-01", empty), ("2026-03-02", one), ("2026-03-03", empty)):
        history.apply_day(warehouse, "t", dump, "tconst", day)
    assert rows_of(warehouse) == [("tt1", "None", "None", "None", "2026-03-02", "2026-03-03")]
