"""Declarative data checks over the canonical tables and lookups.

A check is a query whose rows are the violations.  The 80 checks are listed
in :data:`CHECKS`; :func:`run_checks` evaluates them all and reports one row
per check, and :func:`list_violations` lists the offending values.  Not-null
checks of one table share a single aggregate pass; unique checks are
``groupBy``-counts; relationships are anti joins against the parent key.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmgrid.functions import MARKER
from filmgrid.plans.canonical import Catalog, as_catalog

ERROR, WARN = "error", "warn"


@dataclass(frozen=True)
class Check:
    table: str
    kind: str
    columns: tuple[str, ...]
    severity: str = ERROR
    parent: tuple[str, str] | None = None  # (parent table, parent key) of a relationship
    values: tuple[str, ...] = ()  # accepted values

    @property
    def name(self) -> str:
        return f"{self.kind}:{','.join(self.columns)}"


def _nn(table, *cols, severity=ERROR):
    return [Check(table, "not_null", (c,), severity) for c in cols]


def _uq(table, *cols):
    return [Check(table, "unique", (c,)) for c in cols]


def _rel(table, col, parent, key, severity=ERROR):
    return [Check(table, "relationship", (col,), severity, (parent, key))]


CHECKS: list[Check] = [
    *_nn("title", "title_id", "title_type_id", "primary_title", "original_title", "is_adult", "average_rating",
         "number_of_votes"),
    *_uq("title", "title_id"),
    *_rel("title", "title_type_id", "title_type", "title_type_id"),
    *_nn("title_type", "title_type_id", "title_type_name"), *_uq("title_type", "title_type_id", "title_type_name"),
    *_nn("genre", "genre_id", "genre_name"), *_uq("genre", "genre_id", "genre_name"),
    *_nn("role", "role_id", "role_name"), *_uq("role", "role_id", "role_name"),
    *_nn("title_genre", "title_id", "genre_id"),
    *_rel("title_genre", "title_id", "title", "title_id"), *_rel("title_genre", "genre_id", "genre", "genre_id"),
    Check("title_genre", "unique_combination", ("title_id", "genre_id")),
    *_nn("role_person", "person_id", "role_id"),
    *_rel("role_person", "person_id", "person", "person_id"), *_rel("role_person", "role_id", "role", "role_id"),
    Check("role_person", "unique_combination", ("person_id", "role_id")),
    *_nn("person", "person_id", "name"), *_uq("person", "person_id"),
    *_nn("title_person_role", "title_id", "person_id", "role_id", "number_of_roles", "characters"),
    *_rel("title_person_role", "title_id", "title", "title_id"),
    *_rel("title_person_role", "person_id", "person", "person_id"),
    *_rel("title_person_role", "role_id", "role", "role_id"),
    Check("title_person_role", "unique_combination", ("title_id", "person_id", "role_id")),
    *_nn("title_episode", "episode_title_id", "series_title_id"),
    *_rel("title_episode", "episode_title_id", "title", "title_id", WARN),
    *_rel("title_episode", "series_title_id", "title", "title_id", WARN),
    *_nn("title_context", "title_context_id", "title_context_name", "title_context_category"),
    *_uq("title_context", "title_context_id", "title_context_name"),
    *_nn("title_localized", "title_id", "title", "ordering", "is_original_title"),
    *_rel("title_localized", "title_id", "title", "title_id", WARN),
    *_rel("title_localized", "region_id", "regions", "region_id"),
    *_rel("title_localized", "language_id", "languages", "language_id"),
    *_rel("title_localized", "title_context_id", "title_context", "title_context_id"),
    Check("title_localized", "unique_combination", ("title_id", "region_id", "language_id", "title_context_id",
                                                    "ordering")),
    Check("title_localized", "region_coverage", ("region_id",)),
    Check("title_localized", "language_coverage", ("language_id",)),
    *_nn("regions", "region_id", "region_code", "iso_standard", "region_name"),
    *_uq("regions", "region_id", "region_code"),
    *_nn("languages", "language_id", "language_code", "iso_standard", "language_name"),
    *_uq("languages", "language_id", "language_code"),
    Check("languages", "accepted_values", ("iso_standard",),
          values=("iso_639_1", "iso_639_3", "collection", "private_use")),
    *_nn("title_variant_pattern_map", "pattern", "variant_category", "priority"),
    *_uq("title_variant_pattern_map", "pattern"),
]

CANONICAL_AND_LOOKUPS = [
    "title", "title_type", "genre", "role", "title_genre", "role_person", "person", "title_person_role",
    "title_episode", "title_context", "title_localized", "regions", "languages", "title_variant_pattern_map",
]


def coverage_counts(title_akas: DataFrame, title_localized: DataFrame, code_col: str, id_col: str) -> DataFrame:
    """Distinct raw codes (without NULL and the marker) against distinct resolved keys.

    Both sides are single-row aggregates, joined on a constant key.
    """
    src = title_akas.where(F.col(code_col).isNotNull() & (F.col(code_col) != F.lit(MARKER))).agg(
        F.count_distinct(code_col).alias("source_count"))
    mod = title_localized.agg(F.count_distinct(id_col).alias("model_count"))
    one = F.lit(1).alias("_one")
    return src.select("*", one).join(mod.select("*", one), "_one").select(
        F.col("source_count").cast("long"), F.col("model_count").cast("long"),
        (F.col("source_count") == F.col("model_count")).alias("passed"))


def _tables(c: Catalog, materialize: bool) -> dict[str, DataFrame]:
    """The checked tables; with ``materialize`` each is checkpointed once, as concurrent jobs."""
    lookups = ("regions", "languages", "title_variant_pattern_map")
    frames = {n: (c.raw[n] if n in lookups else c.table(n)) for n in CANONICAL_AND_LOOKUPS}
    if not materialize:
        return frames
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        stored = pool.map(lambda n: frames[n].checkpoint(eager=True), list(frames))
        return dict(zip(frames, stored))


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Uses the cluster's ``spark.checkpoint.dir``; only when it is unset, a folder in the warehouse."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d:
            d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(d)


def _failures(check: Check, t: dict[str, DataFrame], c: Catalog) -> DataFrame:
    """One-row DataFrame with the number of failures of one check."""
    df = t[check.table]
    col = check.columns[0]
    if check.kind == "unique":
        return df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1).agg(
            F.count(F.lit(1)).alias("failures"))
    if check.kind == "unique_combination":
        return df.groupBy(*check.columns).count().where(F.col("count") > 1).agg(
            F.count(F.lit(1)).alias("failures"))
    if check.kind == "relationship":
        parent, key = check.parent
        p = t[parent].select(F.col(key).alias("_k")).distinct()
        return df.where(F.col(col).isNotNull()).join(p, F.col(col) == F.col("_k"), "left_anti").agg(
            F.count(F.lit(1)).alias("failures"))
    if check.kind == "accepted_values":
        return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(check.values))).agg(
            F.count_distinct(col).alias("failures"))
    if check.kind in ("region_coverage", "language_coverage"):
        code, key = ("region", "region_id") if check.kind == "region_coverage" else ("language", "language_id")
        cov = coverage_counts(c.raw["title_akas"], df, code, key)
        return cov.select(F.when(F.col("passed"), 0).otherwise(1).alias("failures"))
    raise ValueError(check.kind)


def run_checks(c: Catalog, tables: dict[str, DataFrame] | None = None, checks: list[Check] | None = None) -> DataFrame:
    """One row per check: table_name, check_name, severity, failures, status."""
    checks = checks if checks is not None else CHECKS
    t = tables if tables is not None else _tables(c, materialize=False)
    parts = []
    by_table: dict[str, list[Check]] = {}
    for ch in checks:
        if ch.kind == "not_null":
            by_table.setdefault(ch.table, []).append(ch)
        else:
            parts.append(_failures(ch, t, c).select(
                F.lit(ch.table).alias("table_name"), F.lit(ch.name).alias("check_name"),
                F.lit(ch.severity).alias("severity"), F.col("failures").cast("long")))
    for table, chs in by_table.items():
        # one pass over the table for all of its not-null checks
        agg = t[table].agg(*[F.count_if(F.col(ch.columns[0]).isNull()).alias(f"_{i}") for i, ch in enumerate(chs)])
        stacked = agg.select(F.explode(F.array(*[
            F.struct(F.lit(ch.name).alias("check_name"), F.lit(ch.severity).alias("severity"),
                     F.col(f"_{i}").cast("long").alias("failures")) for i, ch in enumerate(chs)])).alias("r"))
        parts.append(stacked.select(F.lit(table).alias("table_name"), "r.check_name", "r.severity", "r.failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = F.when(F.col("failures") == 0, "pass").when(F.col("severity") == WARN, "warn").otherwise("fail")
    return out.withColumn("status", status)


class QualityError(RuntimeError):
    """An error-level data check failed."""


def quality_report(spark: SparkSession, root, fail_on_error: bool = True) -> DataFrame:
    """Runs the 80 declared checks over the canonical tables built from the raw tables.

    The canonical tables are checkpointed once so that each check reads
    stored rows instead of rebuilding its table.  An error-level failure raises
    :class:`QualityError` after the report is computed; without ``fail_on_error``
    the report just says ``fail`` in its status column.
    """
    c = as_catalog(spark, root)
    ensure_checkpoint_dir(spark)
    report = run_checks(c, _tables(c, materialize=True)).checkpoint(eager=True)
    if fail_on_error:
        raise_on_failure(report)
    return report


def raise_on_failure(report: DataFrame) -> None:
    failed = report.where((F.col("status") == "fail")).select("table_name", "check_name").collect()
    if failed:
        raise QualityError("error-level checks failed: " + ", ".join(f"{r[0]}.{r[1]}" for r in failed))


def list_violations(c: Catalog, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per violation of a row-level check: table_name, check_name, detail, occurrences."""
    t = tables if tables is not None else _tables(c, materialize=False)
    first_col = {name: df.columns[0] for name, df in t.items()}
    parts = []
    for ch in CHECKS:
        df = t[ch.table]
        col = ch.columns[0]
        if ch.kind == "not_null":
            v = df.where(F.col(col).isNull()).select(F.col(first_col[ch.table]).cast("string").alias("detail"),
                                                     F.lit(1).cast("long").alias("occurrences"))
        elif ch.kind == "unique":
            v = df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1).select(
                F.col(col).cast("string").alias("detail"), F.col("count").alias("occurrences"))
        elif ch.kind == "unique_combination":
            joined = F.concat_ws("|", *[F.coalesce(F.col(x).cast("string"), F.lit("")) for x in ch.columns])
            v = df.groupBy(*ch.columns).count().where(F.col("count") > 1).select(
                joined.alias("detail"), F.col("count").alias("occurrences"))
        elif ch.kind == "relationship":
            parent, key = ch.parent
            p = t[parent].select(F.col(key).alias("_k")).distinct()
            v = df.where(F.col(col).isNotNull()).join(p, F.col(col) == F.col("_k"), "left_anti").select(
                F.col(col).cast("string").alias("detail"), F.lit(1).cast("long").alias("occurrences"))
        elif ch.kind == "accepted_values":
            v = df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(ch.values))).groupBy(col).count().select(
                F.col(col).cast("string").alias("detail"), F.col("count").alias("occurrences"))
        else:
            continue
        parts.append(v.select(F.lit(ch.table).alias("table_name"), F.lit(ch.name).alias("check_name"),
                              "detail", "occurrences"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_violations(spark: SparkSession, root) -> DataFrame:
    """Every violation of a row-level check over the canonical tables built from the raw tables."""
    c = as_catalog(spark, root)
    ensure_checkpoint_dir(spark)
    return list_violations(c, _tables(c, materialize=True))


def check_region_coverage(spark: SparkSession, root) -> DataFrame:
    """Distinct raw region codes against distinct resolved region keys; passed when equal."""
    c = as_catalog(spark, root)
    return coverage_counts(c.raw["title_akas"], c.title_localized, "region", "region_id")


def check_language_coverage(spark: SparkSession, root) -> DataFrame:
    """Distinct raw language codes against distinct resolved language keys; passed when equal."""
    c = as_catalog(spark, root)
    return coverage_counts(c.raw["title_akas"], c.title_localized, "language", "language_id")
