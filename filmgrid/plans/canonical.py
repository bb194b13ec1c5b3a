"""Builders of the eleven canonical tables from the raw dumps and lookups.

Each builder is a pure function of DataFrames.  Lookup keys are MD5 hashes of
names, so a table that needs a lookup key computes it from the name directly
instead of joining the lookup: the result is the same and a shuffle is saved.
Only the three fixed-size lookups (regions, languages, pattern rules) are
broadcast; everything that grows with the data is left to the planner.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from filmgrid.functions import (
    MARKER,
    explode_list,
    flag_is_one,
    lenient_int,
    not_zero_flag,
    sentinel_to_null,
    strip_list_text,
    surrogate_key,
)
from filmgrid.sources.dumps import LINEAGE_COLUMNS, Lineage, stamp_lineage
from filmgrid.sources.warehouse import LOOKUPS, RawTables, Warehouse
from filmgrid.plans.schemas import CANONICAL_SCHEMAS

#: Into so many parts the credits of each person are dealt when they are joined with the people.
PERSON_PARTS = 16


def _finish(df: DataFrame, name: str, lineage: Lineage | None) -> DataFrame:
    cols = [f.name for f in CANONICAL_SCHEMAS[name].fields]
    df = df.select(*cols)
    return stamp_lineage(df, lineage) if lineage is not None else df


def build_title_type(title_basics: DataFrame, lineage: Lineage | None = None) -> DataFrame:
    """Distinct raw titleType values with their hashed key; nothing filtered."""
    df = title_basics.select(F.col("titleType").alias("title_type_name")).distinct()
    return _finish(df.withColumn("title_type_id", surrogate_key("title_type_name")), "title_type", lineage)


def build_genre(title_basics: DataFrame, lineage: Lineage | None = None) -> DataFrame:
    """Distinct items of the genre lists, without the missing marker."""
    df = explode_list(title_basics.select("genres"), "genres", "genre_name").select("genre_name").distinct()
    return _finish(df.withColumn("genre_id", surrogate_key("genre_name")), "genre", lineage)


def role_names(name_basics: DataFrame, title_principals: DataFrame) -> DataFrame:
    """Professions listed by people together with every credit category, deduplicated."""
    professions = explode_list(name_basics.select("primaryProfession"), "primaryProfession", "role_name")
    categories = title_principals.select(F.col("category").alias("role_name"))
    return professions.select("role_name").unionByName(categories).distinct()


def build_role(name_basics: DataFrame, title_principals: DataFrame, lineage: Lineage | None = None) -> DataFrame:
    df = role_names(name_basics, title_principals)
    return _finish(df.withColumn("role_id", surrogate_key("role_name")), "role", lineage)


def build_person(name_basics: DataFrame, lineage: Lineage | None = None) -> DataFrame:
    """One row per raw person row; years as lenient integers, the name untouched."""
    df = name_basics.select(
        F.col("nconst").alias("person_id"),
        F.col("primaryName").alias("name"),
        lenient_int("birthYear").alias("birth_year"),
        lenient_int("deathYear").alias("death_year"),
    )
    return _finish(df, "person", lineage)


def build_title_episode(title_episode: DataFrame, lineage: Lineage | None = None) -> DataFrame:
    """Episode-to-series links with nullable numbers; orphans are kept."""
    df = title_episode.select(
        F.col("tconst").alias("episode_title_id"),
        F.col("parentTconst").alias("series_title_id"),
        lenient_int("seasonNumber").alias("season_number"),
        lenient_int("episodeNumber").alias("episode_number"),
    )
    return _finish(df, "title_episode", lineage)


def classify_by_pattern(names: DataFrame, name_col: str, rules: DataFrame, default: str = "other") -> DataFrame:
    """Adds ``category``: the rule whose LIKE pattern matches the lower-cased name.

    The lowest priority wins and ties go to the smaller pattern text; a name
    no rule matches gets ``default``.  The rule table is a fixed-size lookup,
    so it is broadcast and matched with a nested-loop join on ``LIKE``.
    """
    r = F.broadcast(rules.select("pattern", "variant_category", "priority"))
    matched = names.join(r, F.like(F.lower(F.col(name_col)), F.col("pattern")), "left")
    best = matched.groupBy(name_col).agg(
        F.min(
            F.when(
                F.col("pattern").isNotNull(),
                F.struct(F.col("priority"), F.col("pattern"), F.col("variant_category")),
            )
        ).alias("best")
    )
    return best.select(name_col, F.coalesce(F.col("best.variant_category"), F.lit(default)).alias("category"))


def build_title_context(title_akas: DataFrame, rules: DataFrame, lineage: Lineage | None = None) -> DataFrame:
    """Distinct attribute texts (whole, not split) classified by the pattern rules."""
    names = (
        title_akas.select(F.col("attributes").alias("title_context_name"))
        .where(F.col("title_context_name").isNotNull() & (F.col("title_context_name") != F.lit(MARKER)))
        .distinct()
    )
    df = classify_by_pattern(names, "title_context_name", rules).select(
        surrogate_key("title_context_name").alias("title_context_id"),
        "title_context_name",
        F.col("category").alias("title_context_category"),
    )
    return _finish(df, "title_context", lineage)


def build_title(title_basics: DataFrame, title_ratings: DataFrame, lineage: Lineage | None = None) -> DataFrame:
    """Typed titles with their type key and rating.

    A title with k rating rows gives k rows; one without gets rating 0.00 and
    0 votes.  Rating text that is not a plain number gives NULL.
    """
    ratings = title_ratings.select(
        F.col("tconst").alias("r_tconst"),
        F.col("averageRating").try_cast("decimal(18,2)").alias("r_rating"),
        F.col("numVotes").try_cast("int").alias("r_votes"),
        F.lit(True).alias("r_present"),
    )
    joined = title_basics.join(ratings, F.col("tconst") == F.col("r_tconst"), "left")
    rated = F.col("r_present").isNotNull()
    df = joined.select(
        F.col("tconst").alias("title_id"),
        surrogate_key("titleType").alias("title_type_id"),
        F.col("primaryTitle").alias("primary_title"),
        F.col("originalTitle").alias("original_title"),
        flag_is_one("isAdult").alias("is_adult"),
        lenient_int("startYear").alias("release_year"),
        lenient_int("runtimeMinutes").alias("duration_minutes"),
        F.when(rated, F.col("r_rating")).otherwise(F.lit(0).cast("decimal(18,2)")).alias("average_rating"),
        F.when(rated, F.col("r_votes")).otherwise(F.lit(0)).alias("number_of_votes"),
    )
    return _finish(df, "title", lineage)


def build_title_genre(title_basics: DataFrame, lineage: Lineage | None = None) -> DataFrame:
    """One row per listed genre of each title row; repeats are kept."""
    df = explode_list(title_basics.select("tconst", "genres"), "genres", "genre_name").select(
        F.col("tconst").alias("title_id"), surrogate_key("genre_name").alias("genre_id")
    )
    return _finish(df, "title_genre", lineage)


def build_role_person(name_basics: DataFrame, lineage: Lineage | None = None) -> DataFrame:
    """One row per person and distinct listed profession."""
    df = (
        explode_list(name_basics.select("nconst", "primaryProfession"), "primaryProfession", "role_name")
        .select(F.col("nconst").alias("person_id"), "role_name")
        .distinct()
        .select("person_id", surrogate_key("role_name").alias("role_id"))
    )
    return _finish(df, "role_person", lineage)


def build_title_person_role(
    title_principals: DataFrame, name_basics: DataFrame, lineage: Lineage | None = None
) -> DataFrame:
    """Credits of known people per title, person, category and job.

    ``number_of_roles`` counts the group's rows, repeats included;
    ``characters`` maps the billing position (text) to the cleaned character
    text, equal pairs once.  Two texts for one position in a group are an
    input error; the smaller text is kept so the build stays deterministic
    instead of failing.  Credits are aggregated per position, then per group,
    before the person filter, so the join sees one row per group. The filter is
    a semi join on the person and a part of the titles: one person may hold a
    tenth of all credits, which would otherwise meet in one task.
    """
    keys = ["tconst", "nconst", "category", "job"]
    per_position = (
        title_principals.select(
            "tconst", "nconst", "category", sentinel_to_null("job").alias("job"), "ordering",
            strip_list_text("characters").alias("text"),
        )
        .groupBy(*keys, "ordering")
        .agg(F.count(F.lit(1)).alias("n"), F.min("text").alias("text"))
    )
    grouped = per_position.groupBy(*keys).agg(
        F.sum("n").alias("number_of_roles"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col("ordering").alias("k"),
                                                                  F.col("text").alias("v"))))).alias("characters"),
    )
    people = name_basics.select("nconst").distinct().withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PERSON_PARTS - 1))))
    parted = grouped.withColumn("part", F.pmod(F.hash("tconst"), F.lit(PERSON_PARTS)))
    df = parted.join(people.hint("merge"), ["nconst", "part"], "left_semi").select(
        F.col("tconst").alias("title_id"),
        F.col("nconst").alias("person_id"),
        surrogate_key("category").alias("role_id"),
        "job",
        "number_of_roles",
        "characters",
    )
    return _finish(df, "title_person_role", lineage)


def build_title_localized(
    title_akas: DataFrame, regions: DataFrame, languages: DataFrame, lineage: Lineage | None = None
) -> DataFrame:
    """Every alternative title with region, language and context keys.

    Codes resolve by exact match against the fixed-size region and language
    lookups (broadcast); an unknown code or the missing marker gives NULL.
    The context key is the hash of the attribute text.
    """
    reg = F.broadcast(regions.select(F.col("region_code").alias("region"), "region_id"))
    lang = F.broadcast(languages.select(F.col("language_code").alias("language"), "language_id"))
    df = (
        title_akas.join(reg, "region", "left")
        .join(lang, "language", "left")
        .select(
            F.col("titleId").alias("title_id"),
            "title",
            lenient_int("ordering").alias("ordering"),
            F.col("region_id").cast("long").alias("region_id"),
            F.col("language_id").cast("long").alias("language_id"),
            F.when(
                F.col("attributes").isNotNull() & (F.col("attributes") != F.lit(MARKER)),
                surrogate_key("attributes"),
            ).alias("title_context_id"),
            not_zero_flag("isOriginalTitle").alias("is_original_title"),
        )
    )
    return _finish(df, "title_localized", lineage)


class Catalog:
    """The canonical tables over one set of raw tables, each built lazily.

    Properties return DataFrames without lineage columns; queries select what
    they need and Catalyst prunes the rest back to the Parquet scan.
    """

    def __init__(self, raw: RawTables, lineage: Lineage | None = None):
        self.raw = raw
        self.lineage = lineage

    @classmethod
    def open(cls, spark: SparkSession, root: str, lineage: Lineage | None = None) -> "Catalog":
        return cls(RawTables(spark, root), lineage)

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    @cached_property
    def title_type(self) -> DataFrame:
        return build_title_type(self.raw["title_basics"], self.lineage)

    @cached_property
    def genre(self) -> DataFrame:
        return build_genre(self.raw["title_basics"], self.lineage)

    @cached_property
    def role(self) -> DataFrame:
        return build_role(self.raw["name_basics"], self.raw["title_principals"], self.lineage)

    @cached_property
    def person(self) -> DataFrame:
        return build_person(self.raw["name_basics"], self.lineage)

    @cached_property
    def title_episode(self) -> DataFrame:
        return build_title_episode(self.raw["title_episode"], self.lineage)

    @cached_property
    def title_context(self) -> DataFrame:
        return build_title_context(self.raw["title_akas"], self.raw["title_variant_pattern_map"], self.lineage)

    @cached_property
    def title(self) -> DataFrame:
        return build_title(self.raw["title_basics"], self.raw["title_ratings"], self.lineage)

    @cached_property
    def title_genre(self) -> DataFrame:
        return build_title_genre(self.raw["title_basics"], self.lineage)

    @property
    def genre_title(self) -> DataFrame:
        """The title-genre bridge under its other name."""
        return self.title_genre

    @cached_property
    def role_person(self) -> DataFrame:
        return build_role_person(self.raw["name_basics"], self.lineage)

    @cached_property
    def title_person_role(self) -> DataFrame:
        return build_title_person_role(self.raw["title_principals"], self.raw["name_basics"], self.lineage)

    @cached_property
    def title_localized(self) -> DataFrame:
        return build_title_localized(
            self.raw["title_akas"], self.raw["regions"], self.raw["languages"], self.lineage
        )

    @property
    def regions(self) -> DataFrame:
        return self.raw["regions"]

    @property
    def languages(self) -> DataFrame:
        return self.raw["languages"]

    @property
    def pattern_rules(self) -> DataFrame:
        return self.raw["title_variant_pattern_map"]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


class _StoredRaw(RawTables):
    """The raw tables and lookups as the loads stored them in a warehouse."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark)
        self.warehouse = warehouse

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.warehouse.read("lookup" if name in LOOKUPS else "raw", name)
        return self._cache[name]


class _Stored:
    """A canonical table of a StoredCatalog, opened when it is first used."""

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(self, catalog: "StoredCatalog", owner: type) -> DataFrame:
        if self.name not in catalog.tables:
            catalog.tables[self.name] = catalog.warehouse.read("canonical", self.name)
        return catalog.tables[self.name].drop(*LINEAGE_COLUMNS)


class StoredCatalog(Catalog):
    """The canonical tables as a refresh stored them; nothing is rebuilt from the dumps.

    All tables come from the release that was current when the catalog was made, even if
    they are replaced meanwhile.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse.pinned()
        super().__init__(_StoredRaw(self.warehouse))
        self.tables: dict[str, DataFrame] = {}

    title_type = _Stored()
    genre = _Stored()
    role = _Stored()
    person = _Stored()
    title_episode = _Stored()
    title_context = _Stored()
    title = _Stored()
    title_genre = _Stored()
    role_person = _Stored()
    title_person_role = _Stored()
    title_localized = _Stored()


def as_catalog(spark: SparkSession, source) -> Catalog:
    """A Catalog from a folder of raw tables, a RawTables, a Warehouse that a refresh filled, or a Catalog."""
    if isinstance(source, Catalog):
        return source
    if isinstance(source, Warehouse):
        return StoredCatalog(source)
    if isinstance(source, RawTables):
        return Catalog(source)
    return Catalog.open(spark, source)


# --- reference SQL ---------------------------------------------------------
# Independent DuckDB statements over the raw tables (views under their own
# names) stating what some builders return; the tests compare them with the
# Spark builders row for row.

_LENIENT_INT_DUCKDB = (
    "CASE WHEN regexp_matches({c}, '^\\s*[+-]?[0-9]+(\\.[0-9]*)?\\s*$') "
    "THEN TRY_CAST(regexp_extract({c}, '^\\s*([+-]?[0-9]+)', 1) AS INTEGER) END"
)

BUILD_TITLE_TYPE_SQL = "SELECT DISTINCT md5(titleType) AS title_type_id, titleType AS title_type_name FROM title_basics"

BUILD_GENRE_SQL = r"""
SELECT DISTINCT md5(g) AS genre_id, g AS genre_name
FROM (SELECT unnest(string_split(trim(genres), ',')) AS g FROM title_basics WHERE genres IS NOT NULL)
WHERE g <> '\N'
"""

BUILD_PERSON_SQL = (
    "SELECT nconst AS person_id, primaryName AS name, "
    + _LENIENT_INT_DUCKDB.format(c="birthYear") + " AS birth_year, "
    + _LENIENT_INT_DUCKDB.format(c="deathYear") + " AS death_year FROM name_basics"
)

BUILD_TITLE_EPISODE_SQL = (
    "SELECT tconst AS episode_title_id, parentTconst AS series_title_id, "
    + _LENIENT_INT_DUCKDB.format(c="seasonNumber") + " AS season_number, "
    + _LENIENT_INT_DUCKDB.format(c="episodeNumber") + " AS episode_number FROM title_episode"
)

BUILD_ROLE_PERSON_SQL = r"""
SELECT DISTINCT nconst AS person_id, md5(p) AS role_id
FROM (SELECT nconst, unnest(string_split(trim(primaryProfession), ',')) AS p FROM name_basics
      WHERE primaryProfession IS NOT NULL)
WHERE p <> '\N'
"""

BUILD_TITLE_GENRE_SQL = r"""
SELECT tconst AS title_id, md5(g) AS genre_id
FROM (SELECT tconst, unnest(string_split(trim(genres), ',')) AS g FROM title_basics WHERE genres IS NOT NULL)
WHERE g <> '\N'
"""

REFERENCE_SQL = {
    "title_type": BUILD_TITLE_TYPE_SQL,
    "genre": BUILD_GENRE_SQL,
    "person": BUILD_PERSON_SQL,
    "title_episode": BUILD_TITLE_EPISODE_SQL,
    "role_person": BUILD_ROLE_PERSON_SQL,
    "title_genre": BUILD_TITLE_GENRE_SQL,
}
