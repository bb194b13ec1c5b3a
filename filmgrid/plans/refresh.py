"""Catalog refresh: load the dumps and lookups, rebuild the canonical tables, check them.

Every step replaces its table whole, so a rerun or a restart after a partial
run converges to the same tables.  The canonical build reads the raw tables
as written by the loads of the same run, and the checks read the canonical
tables as written, so what is checked is what is stored.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from filmgrid.plans import canonical as cb
from filmgrid.plans.quality import QualityError, run_checks
from filmgrid.plans.schemas import BUILD_ORDER, CANONICAL_SCHEMAS
from filmgrid.sources.dumps import (
    DATASETS,
    LINEAGE_COLUMNS,
    Lineage,
    dump_schema,
    scan_landing_snapshot,
    stamp_lineage,
)
from filmgrid.sources.lookups import read_lookup
from filmgrid.sources.warehouse import LOOKUPS, RawTables, Warehouse, enforce_contract

RAW, LOOKUP, CANONICAL, STATE = "raw", "lookup", "canonical", "state"


def create_raw_tables(spark: SparkSession, warehouse: Warehouse | None = None) -> DataFrame:
    """Drops and recreates the seven raw tables empty, with all-text columns plus lineage.

    Returns one row per table: table_name, column_count and row_count (0).
    """
    wh = warehouse or Warehouse(spark)
    tables = {ds: stamp_lineage(spark.createDataFrame([], dump_schema(ds)), Lineage()) for ds in DATASETS}
    return table_sizes(write_together(wh, RAW, tables), with_columns=True)


def load_dump(spark: SparkSession, landing_root: str, dataset: str, lineage: Lineage | None = None,
              warehouse: Warehouse | None = None) -> DataFrame:
    """Reads one day's dump of a dataset, stamps the run's lineage and replaces the raw table.

    A gzipped dump is read by one task; its rows are dealt out before they are written.
    Returns the raw table as stored.
    """
    lineage = lineage or Lineage()
    wh = warehouse or Warehouse(spark)
    rows = scan_landing_snapshot(spark, landing_root, dataset, lineage.snapshot_date)
    return wh.replace(stamp_lineage(rows.hint("rebalance"), lineage), RAW, dataset)


def load_lookups(spark: SparkSession, lookup_root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Loads the three typed lookup CSVs (``<root>/<name>.csv``) and replaces their tables.

    Returns one row per lookup: lookup_name and the row_count written.
    """
    wh = warehouse or Warehouse(spark)
    tables = {name: read_lookup(spark, f"{lookup_root.rstrip('/')}/{name}.csv", name) for name in LOOKUPS}
    return table_sizes(write_together(wh, LOOKUP, tables)).withColumnRenamed("table_name", "lookup_name")


def write_release(warehouse: Warehouse, tables: dict[tuple[str, str], DataFrame],
                  check: Callable[[dict[str, DataFrame]], None] | None = None) -> Warehouse:
    """Writes tables, by (layer, name), as concurrent Spark jobs and makes them current all at once.

    ``check`` sees the written tables, by name, before any reader does; if it raises, nothing
    changes. Returns a view of the release.
    """
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        versions = dict(zip(tables, pool.map(lambda t: warehouse.write(tables[t], *t), tables)))
    if check:
        check({name: warehouse.spark.read.parquet(version) for (_, name), version in versions.items()})
    return warehouse.commit(versions)


def write_together(warehouse: Warehouse, layer: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Replaces tables of one layer all at once and returns them as stored."""
    release = write_release(warehouse, {(layer, n): df for n, df in tables.items()})
    return {n: release.read(layer, n) for n in tables}


def table_sizes(tables: dict[str, DataFrame], with_columns: bool = False) -> DataFrame:
    """One row per table: table_name, its row_count and, if asked for, its column_count."""
    parts = []
    for n, t in tables.items():
        cols = [F.lit(n).alias("table_name")]
        if with_columns:
            cols.append(F.lit(len(t.columns)).alias("column_count"))
        parts.append(t.agg(F.count(F.lit(1)).alias("row_count")).select(*cols, "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def checked_tables(raw: RawTables, lineage: Lineage, names=None) -> dict[str, DataFrame]:
    """The canonical tables, not computed yet; raises if one's columns or types differ from its declared schema."""
    c = cb.Catalog(raw, lineage)
    return {n: enforce_contract(c.table(n), CANONICAL_SCHEMAS[n], LINEAGE_COLUMNS) for n in names or BUILD_ORDER}


def write_canonical(spark: SparkSession, raw: RawTables, lineage: Lineage, warehouse: Warehouse,
                    names=None) -> dict[str, DataFrame]:
    """Builds the canonical tables and replaces them all at once. Returns the stored tables."""
    return write_together(warehouse, CANONICAL, checked_tables(raw, lineage, names))


def stored_catalog(spark: SparkSession, source, warehouse: Warehouse | None = None) -> cb.StoredCatalog:
    """The canonical tables and lookups of one release.

    ``source`` is a warehouse that has them or a catalog opened from one; from a folder of
    raw tables they are built and stored in ``warehouse`` first.
    """
    if isinstance(source, cb.StoredCatalog):
        return source
    if isinstance(source, Warehouse):
        return cb.StoredCatalog(source)
    wh = warehouse or Warehouse(spark)
    raw = source.raw if isinstance(source, cb.Catalog) else source if isinstance(source, RawTables) else RawTables(spark, source)
    tables = {(CANONICAL, n): df for n, df in checked_tables(raw, Lineage()).items()}
    return cb.StoredCatalog(write_release(wh, tables | {(LOOKUP, n): raw[n] for n in LOOKUPS}))


def build_canonical_tables(spark: SparkSession, root, lineage: Lineage | None = None,
                           warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuilds all eleven canonical tables from the raw tables and reports their row counts."""
    wh = warehouse or Warehouse(spark)
    raw = root if isinstance(root, RawTables) else RawTables(spark, root)
    return table_sizes(write_canonical(spark, raw, lineage or Lineage(), wh))


def build_one(spark: SparkSession, root, name: str, lineage: Lineage | None = None,
              warehouse: Warehouse | None = None) -> DataFrame:
    """Builds and replaces one canonical table; returns it as stored, declared columns only."""
    wh = warehouse or Warehouse(spark)
    raw = root if isinstance(root, RawTables) else RawTables(spark, root)
    stored = write_canonical(spark, raw, lineage or Lineage(), wh, [name])[name]
    return stored.select(*[f.name for f in CANONICAL_SCHEMAS[name].fields])


def build_title_type(spark, root):
    """Title-type lookup: distinct raw titleType values with their hashed key."""
    return build_one(spark, root, "title_type")


def build_genre(spark, root):
    """Genre lookup: distinct items of the genre lists, without the missing marker."""
    return build_one(spark, root, "genre")


def build_role(spark, root):
    """Role lookup from professions and credit categories."""
    return build_one(spark, root, "role")


def build_person(spark, root):
    """Person table with lenient integer birth and death years."""
    return build_one(spark, root, "person")


def build_title(spark, root):
    """Typed title table with type key and rating; unrated titles get 0.00 and 0 votes."""
    return build_one(spark, root, "title")


def build_title_genre(spark, root):
    """Title-genre bridge, one row per listed genre, repeats kept."""
    return build_one(spark, root, "title_genre")


def build_role_person(spark, root):
    """Person-profession bridge, one row per person and distinct profession."""
    return build_one(spark, root, "role_person")


def build_title_episode(spark, root):
    """Episode-to-series links with nullable season and episode numbers."""
    return build_one(spark, root, "title_episode")


def build_title_context(spark, root):
    """Alternative-title contexts classified by the pattern rules."""
    return build_one(spark, root, "title_context")


def build_title_localized(spark, root):
    """Localized titles with region, language and context keys."""
    return build_one(spark, root, "title_localized")


def build_title_person_role(spark, root):
    """Credits of known people with role count and character map."""
    return build_one(spark, root, "title_person_role")


def _refresh(spark: SparkSession, landing_root: str, lookup_root: str, lineage: Lineage,
             wh: Warehouse) -> tuple[DataFrame, bool]:
    with ThreadPoolExecutor(max_workers=len(DATASETS)) as pool:
        loads = pool.map(lambda ds: load_dump(spark, landing_root, ds, lineage, wh), DATASETS)
        raw_tables = dict(zip(DATASETS, loads))
    load_lookups(spark, lookup_root, wh)
    lookups = wh.pinned()
    for name in LOOKUPS:
        raw_tables[name] = lookups.read(LOOKUP, name)
    raw = RawTables(spark, None, raw_tables)
    tables = dict(write_canonical(spark, raw, lineage, wh))
    for name in LOOKUPS:
        tables[name] = raw_tables[name]
    report = wh.replace(run_checks(cb.Catalog(raw, lineage), tables), STATE, "quality_report")
    passed = report.groupBy("table_name").agg(
        F.bool_and((F.col("severity") != "error") | (F.col("failures") == 0)).alias("passed"))
    sizes = table_sizes(tables)
    out = sizes.join(passed, "table_name", "left").select(
        "table_name", "row_count", F.coalesce("passed", F.lit(True)).alias("passed"))
    out = wh.replace(out, STATE, "last_refresh")
    failed = out.where(~F.col("passed")).limit(1).count() > 0
    return out, failed


def refresh_catalog(spark: SparkSession, landing_root: str, lookup_root: str, lineage: Lineage | None = None,
                    warehouse: Warehouse | None = None, raise_on_error: bool = True) -> DataFrame:
    """One full run: load the seven dumps and three lookups, rebuild, check, report.

    Output: one row per canonical table and lookup with table_name, row_count
    and passed (no error-level check of that table fails).  Tables are
    written before they are checked, and the report is stored with them;
    with ``raise_on_error`` the run then raises :class:`QualityError` when
    an error-level check failed.
    """
    out, failed = _refresh(spark, landing_root, lookup_root, lineage or Lineage(), warehouse or Warehouse(spark))
    if failed and raise_on_error:
        raise QualityError("error-level checks failed; see the stored quality report")
    return out


_STATE_SCHEMA = StructType([StructField("key", StringType()), StructField("value", StringType())])


def read_retries(spark: SparkSession, wh: Warehouse) -> int:
    """Retries so far, kept in a one-row state table; 0 when none is stored."""
    if not wh.exists(STATE, "refresh_retries"):
        return 0
    rows = wh.read(STATE, "refresh_retries").where(F.col("key") == "retries").collect()
    return int(rows[0]["value"]) if rows else 0


def write_retries(spark: SparkSession, wh: Warehouse, retries: int) -> None:
    wh.replace(spark.createDataFrame([("retries", str(retries))], _STATE_SCHEMA), STATE, "refresh_retries")


MAX_RETRIES = 3


def resume_catalog_refresh(spark: SparkSession, landing_root: str, lookup_root: str,
                           snapshot_date=None, ingested_at=None, retries: int | None = None,
                           warehouse: Warehouse | None = None, raise_on_error: bool = True) -> DataFrame:
    """Restarts a failed or stopped refresh with ``snapshot_try = retries + 1``.

    The retry count is kept in the warehouse between attempts (or given).
    Every table is replaced, never appended, so the outcome equals one clean
    run with that try number.  An attempt counts from its start, so one that
    crashes is not forgotten; success resets the count to 0, and once three
    retries are used no further attempt is made.
    """
    wh = warehouse or Warehouse(spark)
    r = read_retries(spark, wh) if retries is None else int(retries)
    if r > MAX_RETRIES:
        raise QualityError(f"refresh gave up after {MAX_RETRIES} retries")
    write_retries(spark, wh, r + 1)
    out, failed = _refresh(spark, landing_root, lookup_root, Lineage.of(snapshot_date, ingested_at, r + 1), wh)
    if not failed:
        write_retries(spark, wh, 0)
    if failed and raise_on_error:
        raise QualityError(f"error-level checks failed on try {r + 1}")
    return out.withColumn("snapshot_try", F.lit(r + 1))
