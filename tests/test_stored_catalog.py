"""Jobs over stored canonical tables: audited publishing, kept answers, the star schema and the model benchmark."""

import tempfile

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from filmgrid.plans import answers, publication
from filmgrid.plans.canonical import Catalog, StoredCatalog
from filmgrid.plans.quality import run_checks
from filmgrid.plans.refresh import stored_catalog
from filmgrid.sources.warehouse import RawTables, Warehouse


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="filmgrid-stored-"))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_published_tables_pass_all_error_checks(spark, warehouse, sf):
    raw = RawTables(spark, data_dir(sf))
    report = publication.publish_audited_catalog(spark, raw, warehouse=warehouse)
    first = sorted(map(tuple, report.collect()))
    published = {r.table_name for r in report.where("published").collect()}
    assert published >= {"title", "person", "title_person_role"}
    tables = {t: warehouse.read("canonical", t) for t in published}
    tables |= {t: raw[t] for t in ("regions", "languages", "title_variant_pattern_map")}
    checked = Catalog(raw)
    tables["title_localized"] = tables.get("title_localized", checked.title_localized.where("false"))
    failed = run_checks(checked, tables).where("status = 'fail' and table_name not in ('regions', 'languages', 'title_variant_pattern_map')")
    assert [r for r in failed.collect() if r.table_name in published] == []
    for name, staged, quarantined, is_published in first:
        rest = warehouse.read("quarantine", name)
        assert rest.count() == quarantined and rest.where("size(failed_checks) = 0").isEmpty()
        built = Catalog(raw).table(name)
        assert staged == built.count()
        if is_published:
            assert tables[name].count() + quarantined == staged
    # Of several rows of a title the one with most votes is published.
    most = Catalog(raw).title.where("primary_title is not null and original_title is not null and average_rating is not null and number_of_votes is not null")
    most = most.groupBy("title_id").agg(F.max("number_of_votes").alias("most"))
    assert tables["title"].join(most, "title_id").where("most <> number_of_votes").isEmpty()
    assert sorted(map(tuple, publication.publish_audited_catalog(spark, raw, warehouse=warehouse).collect())) == first


def test_a_failed_run_publishes_nothing(spark, warehouse, monkeypatch):
    before = stored_catalog(spark, data_dir("sf0.001"), warehouse).warehouse
    monkeypatch.setattr(publication, "_covered", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        publication.publish_audited_catalog(spark, data_dir("sf0.001"), warehouse=warehouse)
    assert warehouse.pinned().release == before.release


def test_all_answers_come_from_one_release(spark, warehouse, monkeypatch):
    root = data_dir("sf0.001")
    catalog = stored_catalog(spark, root, warehouse)
    # The tables are replaced by empty ones while the questions are being answered.
    empty = {("canonical", n): warehouse.write(catalog.table(n).where("false"), "canonical", n) for n in ("title", "genre", "person")}
    warehouse.commit(empty)
    kept = answers.keep_answers(spark, catalog, warehouse)
    assert len(kept) == 30 and StoredCatalog(warehouse).title.isEmpty()
    for question in answers.QUESTIONS:
        direct = question(spark, root)
        stored = kept[question.__name__]
        assert stored.columns == direct.columns
        assert sorted(map(str, stored.collect())) == sorted(map(str, direct.collect())), question.__name__
