"""Publishing rebuilt canonical tables only after an audit.

New versions are written aside, each row with the names of the checks that it fails.
Parents are audited before the tables that refer to them, so a key must be among the
published rows of its parent. What passes becomes the new version of its table, the
rest goes to a quarantine table, and all of them become current at once. Until then,
and if anything fails, readers keep the former version.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from filmgrid.plans.quality import CHECKS, ERROR, Check, coverage_counts
from filmgrid.plans.refresh import CANONICAL, STATE, checked_tables
from filmgrid.plans.schemas import BUILD_ORDER
from filmgrid.sources.dumps import Lineage
from filmgrid.sources.warehouse import LOOKUPS, RawTables, Warehouse

STAGED, QUARANTINE = "staged", "quarantine"

#: Of title rows that share an id, the one with most votes stays, then the one with the highest rating.
PREFERRED = {"title": ["number_of_votes", "average_rating"]}


def audit_waves() -> list[list[str]]:
    """The canonical tables in groups, each after all tables that its rows must refer to."""
    waves, done = [], set(LOOKUPS)
    while len(done) < len(LOOKUPS) + len(BUILD_ORDER):
        waves.append([t for t in BUILD_ORDER if t not in done and all(c.parent[0] in done for c in _checks(t, "relationship"))])
        done.update(waves[-1])
    return waves


def _checks(table: str, *kinds: str) -> list[Check]:
    return [c for c in CHECKS if c.table == table and c.severity == ERROR and c.kind in kinds]


def with_failed_checks(df: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """Adds ``failed_checks``: the names of the error-level checks that keep a row from being published.

    Of rows without any that agree in a unique column or combination, all but one fail that check.
    """
    columns = df.columns
    failed = [F.when(F.col(c.columns[0]).isNull(), F.lit(c.name)) for c in _checks(table, "not_null")]
    for i, check in enumerate(_checks(table, "relationship")):
        parent, key = check.parent
        keys = parents[parent].select(F.col(key).alias(f"_key{i}")).distinct()
        df = df.join(keys, F.col(check.columns[0]) == F.col(f"_key{i}"), "left")
        failed.append(F.when(F.col(check.columns[0]).isNotNull() & F.col(f"_key{i}").isNull(), F.lit(check.name)))
    df = df.select(*columns, F.array_compact(F.array(*failed)).alias("failed_checks"))
    passed = F.size("failed_checks") == 0
    for check in _checks(table, "unique", "unique_combination"):
        # Rows that failed before aren't compared: each is a group of its own kind.
        order = Window.partitionBy(*check.columns, passed).orderBy(*[F.desc_nulls_last(c) for c in PREFERRED.get(table, [])], *check.columns)
        again = passed & (F.row_number().over(order) > 1)
        df = df.withColumn("failed_checks", F.when(again, F.array(F.lit(check.name))).otherwise(F.col("failed_checks")))
    return df


def _covered(raw: RawTables, localized: DataFrame) -> bool:
    """Whether as many regions and languages are resolved as the dump names."""
    pairs = (("region", "region_id"), ("language", "language_id"))
    return all(coverage_counts(raw["title_akas"], localized, code, key).first()["passed"] for code, key in pairs)


def publish_audited_catalog(spark: SparkSession, root, lineage: Lineage | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuilds the canonical tables, audits them and publishes what passes, all at once.

    Returns one row per table: table_name, staged_rows, quarantined_rows and published,
    which is false for localized titles that don't cover all regions and languages: their
    former version stays. The report is stored as well.
    """
    wh = warehouse or Warehouse(spark)
    raw = root if isinstance(root, RawTables) else RawTables(spark, root)
    built = checked_tables(raw, lineage or Lineage())
    good = {name: raw[name] for name in LOOKUPS}
    versions, sizes = {}, []

    def audit(table: str) -> None:
        staged = spark.read.parquet(wh.write(with_failed_checks(built[table], table, good), STAGED, table))
        passed = F.size("failed_checks") == 0
        version = wh.write(staged.where(passed).drop("failed_checks"), CANONICAL, table)
        rest = wh.write(staged.where(~passed), QUARANTINE, table)
        good[table] = spark.read.parquet(version)
        publish = table != "title_localized" or _covered(raw, good[table])
        if publish:
            versions[CANONICAL, table] = version
        versions[QUARANTINE, table] = rest
        sizes.append((table, staged.count(), spark.read.parquet(rest).count(), publish))

    for wave in audit_waves():
        with ThreadPoolExecutor(len(wave)) as pool:
            list(pool.map(audit, wave))
    report = spark.createDataFrame(sizes, "table_name string, staged_rows long, quarantined_rows long, published boolean")
    versions[STATE, "publication"] = wh.write(report, STATE, "publication")
    return wh.commit(versions).read(STATE, "publication")
