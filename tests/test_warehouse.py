import json
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from filmgrid.plans import catalog_queries as cq
from filmgrid.plans import refresh, reports
from filmgrid.plans.canonical import Catalog
from filmgrid.sources.dumps import Lineage, landing_dump_path, scan_landing_snapshot, write_tsv
from filmgrid.sources.warehouse import RawTables, Warehouse


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="filmgrid-warehouse-"))


def test_readers_keep_their_version_and_failures_change_nothing(spark, warehouse):
    first = warehouse.replace(spark.range(3), "raw", "t")
    second = warehouse.replace(spark.range(5).withColumn("more", F.lit("x")), "raw", "t")
    assert (first.count(), second.count(), warehouse.read("raw", "t").count()) == (3, 5, 5)
    with pytest.raises(Exception, match="made to fail"):
        warehouse.replace(spark.range(9).select(F.raise_error(F.lit("made to fail")).cast("string").alias("id")), "raw", "t")
    assert warehouse.read("raw", "t").count() == 5
    assert len(warehouse.old_versions("raw", "t")) == 1
    assert not warehouse.exists("raw", "other")
    with pytest.raises(FileNotFoundError):
        warehouse.read("raw", "other")


def test_questions_give_the_same_rows_from_stored_tables(spark, sf001, warehouse):
    refresh.write_canonical(spark, RawTables(spark, sf001), Lineage(), warehouse)
    for name in ("regions", "languages"):
        warehouse.replace(RawTables(spark, sf001)[name], "lookup", name)
    for job in (cq.top_movies_of_year, cq.director_ratings, cq.titles_in_locale, reports.genre_leaders, reports.multi_genre_titles):
        stored, built = job(spark, warehouse), job(spark, sf001)
        assert built.count() and stored.exceptAll(built).isEmpty() and built.exceptAll(stored).isEmpty()


def test_a_crashed_attempt_counts_as_a_try(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        refresh.resume_catalog_refresh(spark, warehouse.root + "/no-landing", warehouse.root + "/no-lookups", warehouse=warehouse)
    assert refresh.read_retries(spark, warehouse) == 1


def test_tables_are_switched_together_and_commits_at_one_time_are_all_kept(spark, warehouse):
    def version(name, n):
        return {("x", name): warehouse.write(spark.range(n), "x", name)}

    warehouse.commit(version("a", 1) | version("b", 1))
    before, new = warehouse.pinned(), version("a", 2) | version("b", 2)
    assert [warehouse.read("x", t).count() for t in "ab"] == [1, 1]
    after = warehouse.commit(new)
    assert [w.read("x", t).count() for w in (before, after, warehouse) for t in "ab"] == [1, 1, 2, 2, 2, 2]
    versions = [version(f"t{i}", i) for i in range(12)]
    with ThreadPoolExecutor(12) as pool:
        list(pool.map(warehouse.commit, versions))
    assert warehouse.names("x") == sorted(["a", "b", *(f"t{i}" for i in range(12))])


def test_only_the_named_dump_of_a_day_is_read(spark, tmp_path):
    row = spark.createDataFrame([("tt1", "nm1", "\\N")], "tconst string, directors string, writers string")
    path = landing_dump_path(str(tmp_path), "title_crew", "2026-03-02")
    with pytest.raises(FileNotFoundError):
        scan_landing_snapshot(spark, str(tmp_path), "title_crew", "2026-03-02")
    write_tsv(row, path.replace("title.crew", "other"))
    with pytest.raises(FileNotFoundError):
        scan_landing_snapshot(spark, str(tmp_path), "title_crew", "2026-03-02")
    write_tsv(row, path)
    assert [tuple(r) for r in scan_landing_snapshot(spark, str(tmp_path), "title_crew", "2026-03-02").collect()] == [("tt1", "nm1", "\\N")]
