from decimal import Decimal

from pyspark.sql import functions as F

from filmgrid.plans.canonical import Catalog
from filmgrid.plans.quality import run_checks
from filmgrid.sources.dumps import DUMP_COLUMNS
from filmgrid.sources.warehouse import RawTables


def _raw(spark, name, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in DUMP_COLUMNS[name]))


def small_catalog(spark):
    N = "\\N"
    tables = {
        "title_basics": _raw(spark, "title_basics", [
            ("tt1", "movie", "Star One", "Star One", "1", "2020", N, "100", "Drama,Drama"),
            ("tt1", "movie", "Star One", "Star One", "1", "2020", N, "100", "Drama,Drama"),
            ("tt2", "movie", "Two", "Deux", "\\N", " 2019", N, "1999.5", " Comedy, Drama "),
            ("tt3", "tvSeries", "Three", "Three", "0", "abc", N, N, N),
            ("tt4", "movie", "Four", "Four", "true", "2020", N, "90", None),
        ]),
        "title_ratings": _raw(spark, "title_ratings", [
            ("tt1", "8.5", "100"), ("tt2", "7,5", "10"), ("tt2", "6.0", "1.2K"), ("tt9", "5.0", "3")]),
        "name_basics": _raw(spark, "name_basics", [
            ("nm1", "Ann", "1970", N, "actor,actor", N), ("nm1", "Ann", "1970", N, "actor,actor", N),
            ("nm2", " Bob Jr.", "19 87", "1960", N, N), ("nm3", "Cy", N, N, "director,\\N", N)]),
        "title_principals": _raw(spark, "title_principals", [
            ("tt1", "1", "nm1", "actor", N, '["A","B"]'), ("tt1", "1", "nm1", "actor", N, '["A","B"]'),
            ("tt1", "2", "nm1", "actor", "uncredited", N), ("tt1", "3", "nm9", "actor", N, N),
            ("tt2", "1", "nm3", "director", N, N), ("tt8", "1", "nm2", "self", N, '"Host')]),
        "title_episode": _raw(spark, "title_episode", [("tt5", "tt3", "1", "1.0"), ("tt6", "tt7", N, N)]),
        "title_akas": _raw(spark, "title_akas", [
            ("tt1", "1", "Star One", "US", "en", N, "Director's Cut", "1"),
            ("tt1", "2", "Etoile", "us", "EN", N, "working title", "0"),
            ("tt2", "1", "Deux", N, N, N, N, None),
            ("tt2", "2", "Zwei", "NA", "no", N, N, N)]),
        "regions": spark.createDataFrame([(1, "US", "iso_3166_1", "United States", None),
                                          (2, "NA", "iso_3166_1", "Namibia", None)],
                                         "region_id long, region_code string, iso_standard string, "
                                         "region_name string, notes string"),
        "languages": spark.createDataFrame([(1, "en", "iso_639_1", "English", None),
                                            (2, "no", "iso_639_1", "Norwegian", None)],
                                           "language_id long, language_code string, iso_standard string, "
                                           "language_name string, notes string"),
        "title_variant_pattern_map": spark.createDataFrame(
            [("%cut%", "version", 10), ("%director%", "edition", 10), ("%working%", "working", 20)],
            "pattern string, variant_category string, priority int"),
    }
    return Catalog(RawTables(spark, None, tables))


def test_title_ratings_and_flags(spark):
    c = small_catalog(spark)
    rows = sorted(c.title.collect(), key=lambda r: (r.title_id, str(r.average_rating), str(r.number_of_votes)))
    by = [(r.title_id, r.is_adult, r.release_year, r.duration_minutes, r.average_rating, r.number_of_votes)
          for r in rows]
    assert by == [
        ("tt1", True, 2020, 100, Decimal("8.50"), 100),
        ("tt1", True, 2020, 100, Decimal("8.50"), 100),
        ("tt2", False, 2019, 1999, Decimal("6.00"), None),
        ("tt2", False, 2019, 1999, None, 10),
        ("tt3", False, None, None, Decimal("0.00"), 0),
        ("tt4", False, 2020, 90, Decimal("0.00"), 0),
    ]


def test_bridges_and_lookups(spark):
    c = small_catalog(spark)
    assert sorted(r.genre_name for r in c.genre.collect()) == [" Drama", "Comedy", "Drama"]
    assert c.title_genre.count() == 6  # tt1 twice with Drama,Drama and tt2 with two items
    assert sorted((r.person_id, r.role_id is not None) for r in c.role_person.collect()) == [
        ("nm1", True), ("nm3", True)]
    assert sorted(r.role_name for r in c.role.collect()) == ["actor", "director", "self"]
    assert sorted(r.title_type_name for r in c.title_type.collect()) == ["movie", "tvSeries"]


def test_credits_group_and_map(spark):
    c = small_catalog(spark)
    rows = {(r.title_id, r.person_id, r.job): r for r in c.title_person_role.collect()}
    assert set(rows) == {("tt1", "nm1", None), ("tt1", "nm1", "uncredited"), ("tt2", "nm3", None),
                         ("tt8", "nm2", None)}
    a = rows[("tt1", "nm1", None)]
    assert a.number_of_roles == 2 and a.characters == {"1": "A,B"}
    assert rows[("tt1", "nm1", "uncredited")].characters == {"2": "NOT DEFINED"}
    assert rows[("tt8", "nm2", None)].characters == {"1": "Host"}


def test_context_and_localized(spark):
    c = small_catalog(spark)
    ctx = {r.title_context_name: r.title_context_category for r in c.title_context.collect()}
    # two rules of priority 10 match; the smaller pattern text wins
    assert ctx == {"Director's Cut": "version", "working title": "working"}
    loc = sorted(c.title_localized.collect(), key=lambda r: (r.title_id, r.ordering))
    assert [(r.region_id, r.language_id, r.is_original_title) for r in loc] == [
        (1, 1, True), (None, None, False), (None, None, True), (2, 2, True)]
    assert loc[2].title_context_id is None and loc[0].title_context_id is not None


def test_checks_find_planted_faults(spark):
    c = small_catalog(spark)
    report = {(r.table_name, r.check_name): r for r in run_checks(c).collect()}
    assert len(report) == 80
    assert report[("title", "unique:title_id")].failures == 2
    assert report[("title", "unique:title_id")].status == "fail"
    assert report[("title_person_role", "relationship:title_id")].failures == 1
    assert report[("title_episode", "relationship:series_title_id")].status == "warn"
    assert report[("title_localized", "region_coverage:region_id")].failures == 1
    assert report[("person", "unique:person_id")].failures == 1
    assert report[("genre", "unique:genre_name")].status == "pass"


def test_credits_of_one_person_are_dealt_to_several_tasks(spark):
    raw = {**small_catalog(spark).raw._cache, "title_principals": _raw(spark, "title_principals", [(f"tt{i}", "1", "nm1", "self", "\\N", "\\N") for i in range(200)])}
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in plain}
    try:
        for k, v in plain.items():
            spark.conf.set(k, v)
        rows = Catalog(RawTables(spark, None, raw)).title_person_role.select("title_id", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len({r.title_id for r in rows}) == len(rows) == 200 and len({r.task for r in rows}) > 3
