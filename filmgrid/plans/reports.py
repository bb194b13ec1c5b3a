"""Analytical reports over the canonical tables: genres, series, careers, collaborations.

These follow the joins literally: a repeated canonical row repeats the rows it
joins.  Aggregates keyed by person are taken per person id before the person
table is joined, so a person holding a large share of all credits becomes a
single row before any shuffle by person.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from filmgrid.functions import round_half_up, rounded_mean, year_of
from filmgrid.operators import missing_members, top_n_per_group
from filmgrid.plans.canonical import as_catalog
from filmgrid.plans.catalog_queries import CANONICAL_CTES_DUCKDB, DEFAULT_AS_OF, rating_col, role_in, title_genres, type_is


def multi_genre_titles(spark: SparkSession, root, after: int = 2010, above: float = 7.0,
                       min_genres: int = 3) -> DataFrame:
    """Recent well-rated titles with at least ``min_genres`` genre rows, genres listed alphabetically."""
    c = as_catalog(spark, root)
    t = c.title.where((F.col("release_year") > after) & (F.col("average_rating") > above)).select(
        "title_id", "primary_title", "release_year", "average_rating")
    g = title_genres(c, t).groupBy("title_id", "primary_title", "release_year", "average_rating").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("genre_name")).alias("gl"))
    return g.where(F.col("n") >= min_genres).select(
        "title_id", "primary_title", "release_year", rating_col().alias("average_rating"),
        F.array_join("gl", ", ").alias("genre_list"))


def person_main_role(spark: SparkSession, root, min_titles: int = 5, min_votes: int = 1000) -> DataFrame:
    """People whose every credited known title has enough votes: commonest role and mean rating."""
    c = as_catalog(spark, root)
    tpr = c.title_person_role.select("title_id", "person_id", "role_id")
    on_titles = tpr.join(c.title.select("title_id", "number_of_votes", "average_rating"), "title_id")
    pp = on_titles.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("number_of_votes").alias("min_votes"),
        F.sum("average_rating").alias("s"), F.count("average_rating").alias("rn"))
    # a shuffle of its own keeps one busy person's credits from being counted in one task
    spread = tpr.repartition("title_id", "person_id")
    roles = spread.groupBy("person_id", "role_id").agg(F.count(F.lit(1)).alias("rc")).join(
        c.role.select("role_id", "role_name"), "role_id")
    top_role = top_n_per_group(roles, ["person_id"], [F.col("rc").desc(), F.col("role_name").asc()], 1).select(
        "person_id", F.col("role_name").alias("most_common_role"))
    g = pp.join(c.person.select("person_id", "name"), "person_id").groupBy("person_id", "name").agg(
        F.sum("n").alias("total_titles"), F.min("min_votes").alias("min_votes"),
        F.sum("s").alias("s"), F.sum("rn").alias("rn"))
    g = g.where((F.col("min_votes") >= min_votes) & (F.col("total_titles") >= min_titles))
    return g.join(top_role, "person_id", "left").select(
        "person_id", "name", "most_common_role", F.col("total_titles").cast("long"),
        (F.col("s").cast("double") / F.col("rn")).alias("avg_title_rating"))


def series_summary(spark: SparkSession, root, episode_means: bool = False) -> DataFrame:
    """Per TV series row: episode count, mean duration and rating, and its best season."""
    c = as_catalog(spark, root)
    ep = c.title.select(F.col("title_id").alias("episode_title_id"), F.col("duration_minutes").alias("ep_dur"),
                        F.col("average_rating").alias("ep_rating"))
    links = c.title_episode.select("episode_title_id", "series_title_id", "season_number").join(
        ep, "episode_title_id")
    per_series = links.groupBy("series_title_id").agg(
        F.count(F.lit(1)).alias("n_links"), F.avg("ep_dur").alias("ep_dur_mean"),
        F.avg(F.col("ep_rating").cast("double")).alias("ep_rating_mean"))
    seasons = links.groupBy("series_title_id", "season_number").agg(rounded_mean("ep_rating").alias("sr"))
    best = top_n_per_group(seasons, ["series_title_id"],
                           [F.col("sr").desc_nulls_last(), F.col("season_number").asc_nulls_last()], 1)
    series = c.title.where(type_is("tvSeries")).select(
        F.col("title_id").alias("series_title_id"), "primary_title", "duration_minutes", "average_rating")
    out = series.join(per_series, "series_title_id").join(
        best.select("series_title_id", "season_number", "sr"), "series_title_id", "left")
    dur = F.col("ep_dur_mean") if episode_means else F.col("duration_minutes").cast("double")
    rat = F.col("ep_rating_mean") if episode_means else F.col("average_rating").cast("double")
    return out.select(
        F.col("series_title_id").alias("parent_title_id"), F.col("primary_title").alias("series_title"),
        F.col("n_links").cast("long").alias("total_episodes"), dur.alias("avg_episode_duration"),
        rat.alias("avg_series_rating"), F.col("season_number").alias("best_season_number"),
        F.col("sr").alias("best_season_rating"))


def localization_gaps(spark: SparkSession, root, min_languages: int = 5,
                      required_regions: Sequence[str] = ("US", "UK"), min_missing: int = 2) -> DataFrame:
    """Titles localized in many languages that lack required regions."""
    c = as_catalog(spark, root)
    reg = F.broadcast(c.regions.select("region_id", "region_code"))
    lang = F.broadcast(c.languages.select("language_id", "language_code"))
    loc = c.title_localized.select("title_id", "region_id", "language_id").join(reg, "region_id").join(
        lang, "language_id")
    per = loc.groupBy("title_id").agg(
        F.count_distinct("language_code").alias("total_localizations"),
        F.collect_set("region_code").alias("codes"),
        F.array_sort(F.collect_set(F.struct("language_code", "region_code"))).alias("available_localizations"))
    per = per.withColumn("missing_regions", missing_members(F.col("codes"), list(required_regions)))
    per = per.where((F.col("total_localizations") >= min_languages) & (F.size("missing_regions") >= min_missing))
    return per.join(c.title.select("title_id", "primary_title"), "title_id").select(
        "title_id", "primary_title", F.col("total_localizations").cast("long"), "missing_regions",
        "available_localizations")


def actor_director_pairs(spark: SparkSession, root, min_directors: int = 3) -> DataFrame:
    """Actor-director pairs within the genres where the actor worked with enough directors."""
    c = as_catalog(spark, root)
    tpr = c.title_person_role.select("title_id", "person_id", "role_id")
    actors = tpr.where(role_in("actor")).select("title_id", F.col("person_id").alias("actor_id"))
    directors = tpr.where(role_in("director")).select("title_id", F.col("person_id").alias("director_id"))
    t = c.title.select("title_id", "average_rating")
    bridge = c.title_genre.select("title_id", "genre_id")
    rows = actors.join(directors, "title_id").join(bridge, "title_id").join(t, "title_id")
    qualified = rows.groupBy("actor_id", "genre_id").agg(F.count_distinct("director_id").alias("nd")).where(
        F.col("nd") >= min_directors).select("actor_id", "genre_id")
    kept = rows.join(qualified, ["actor_id", "genre_id"]).join(c.genre.select("genre_id", "genre_name"), "genre_id")
    pair = kept.groupBy("actor_id", "director_id").agg(
        F.count_distinct("title_id").alias("collaboration_count"),
        F.sum((F.col("average_rating") * 100).cast("long")).alias("s"), F.count("average_rating").alias("n"),
        F.array_sort(F.collect_set("genre_name")).alias("shared_genres"))
    p = c.person.select("person_id", "name").distinct()
    out = pair.join(p.withColumnsRenamed({"person_id": "actor_id", "name": "actor_name"}), "actor_id").join(
        p.withColumnsRenamed({"person_id": "director_id", "name": "director_name"}), "director_id")
    return out.select("actor_id", "actor_name", "director_id", "director_name",
                      F.col("collaboration_count").cast("long"),
                      round_half_up("s", "n").alias("avg_collaboration_rating"), "shared_genres")


def genre_leaders(spark: SparkSession, root, min_votes: int = 100, n: int = 3) -> DataFrame:
    """Top titles per genre among those with enough votes, with their percent rank in the genre."""
    c = as_catalog(spark, root)
    t = c.title.where(F.col("number_of_votes") >= min_votes).select(
        "title_id", "primary_title", rating_col().alias("rating"))
    rows = title_genres(c, t)
    best = top_n_per_group(rows, ["genre_name"], [F.col("rating").desc(), F.col("title_id").asc()], n, "genre_rank")
    # All rows above one of the best are among the best themselves, so these alone give its rank.
    rank = F.rank().over(Window.partitionBy("genre_name").orderBy(F.col("rating").desc()))
    sizes = rows.groupBy("genre_name").agg(F.count(F.lit(1)).alias("size"))
    return best.withColumn("rank", rank).join(sizes, "genre_name").select(
        "genre_name", "title_id", "primary_title", F.col("rating").alias("average_rating"), F.col("genre_rank").cast("int"),
        F.when(F.col("size") > 1, (F.col("rank") - 1) / (F.col("size") - 1)).otherwise(F.lit(0.0)).alias("percentile_rank"))


def type_year_trends(spark: SparkSession, root) -> DataFrame:
    """Per title type and known year: count, mean rating, running count, cumulative and moving means."""
    c = as_catalog(spark, root)
    t = c.title.where(F.col("release_year").isNotNull()).join(
        c.title_type.select("title_type_id", "title_type_name"), "title_type_id")
    g = t.groupBy("title_type_name", "release_year").agg(
        F.count(F.lit(1)).alias("titles_released"), F.avg(rating_col()).alias("avg_rating"))
    w = Window.partitionBy("title_type_name").orderBy("release_year")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    weighted = F.coalesce(F.col("avg_rating") * F.col("titles_released"), F.lit(0.0))
    return g.select(
        "release_year", "title_type_name", "titles_released", "avg_rating",
        F.sum("titles_released").over(upto).alias("running_total_titles"),
        (F.sum(weighted).over(upto) / F.sum("titles_released").over(upto)).alias("cumulative_avg_rating"),
        F.avg("avg_rating").over(w.rowsBetween(-4, 0)).alias("moving_avg_5yr"))


def career_progression(spark: SparkSession, root, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per person: first and last year, span, active flag and the latest change in titles per year."""
    c = as_catalog(spark, root)
    rows = c.title_person_role.select("title_id", "person_id").join(
        c.title.select("title_id", "release_year").where(F.col("release_year").isNotNull()), "title_id")
    per_year = rows.groupBy("person_id", "release_year").agg(F.count_distinct("title_id").alias("nt"))
    last_two = top_n_per_group(per_year, ["person_id"], [F.col("release_year").desc()], 2, "_k")
    change = last_two.groupBy("person_id").agg(
        (F.sum(F.when(F.col("_k") == 1, F.col("nt"))) - F.sum(F.when(F.col("_k") == 2, F.col("nt"))))
        .cast("long").alias("titles_per_year_change"))
    people = c.person.select("person_id", "name", "death_year").distinct()
    q = per_year.join(people, "person_id").where(
        F.col("death_year").isNull() | (F.col("release_year") <= F.col("death_year")))
    span = q.groupBy("person_id", "name").agg(F.min("release_year").alias("first_appearance_year"),
                                              F.max("release_year").alias("last_appearance_year"))
    return span.join(change, "person_id", "left").select(
        "person_id", "name", "first_appearance_year", "last_appearance_year",
        (F.col("last_appearance_year") - F.col("first_appearance_year") + 1).cast("int").alias("total_years_active"),
        "titles_per_year_change",
        F.when(F.col("last_appearance_year") >= year_of(as_of) - 2, 1).otherwise(0).alias("is_active"))


# --- reference SQL: what some reports return, as DuckDB statements over the raw tables ---

GENRE_LEADERS_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r"""
SELECT genre_name, title_id, primary_title, CAST(average_rating AS DOUBLE) AS average_rating, genre_rank, percentile_rank FROM (
  SELECT *, row_number() OVER (w ROWS UNBOUNDED PRECEDING) AS genre_rank,
         percent_rank() OVER (PARTITION BY genre_name ORDER BY average_rating DESC NULLS LAST) AS percentile_rank
  FROM title JOIN title_genre USING (title_id) WHERE number_of_votes >= 100
  WINDOW w AS (PARTITION BY genre_name ORDER BY average_rating DESC NULLS LAST, title_id))
WHERE genre_rank <= 3
"""

MULTI_GENRE_TITLES_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r"""
SELECT title_id, primary_title, release_year, CAST(average_rating AS DOUBLE) AS average_rating, string_agg(genre_name, ', ' ORDER BY genre_name) AS genre_list
FROM title JOIN title_genre USING (title_id) WHERE release_year > 2010 AND average_rating > 7
GROUP BY title_id, primary_title, release_year, title.average_rating HAVING count(*) >= 3
"""

PERSON_MAIN_ROLE_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r""",
main_role AS (
  SELECT person_id, role_name FROM credits GROUP BY person_id, role_name
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY count(*) DESC, role_name) = 1)
SELECT person_id, name, any_value(m.role_name) AS most_common_role, count(*) AS total_titles, CAST(sum(average_rating) AS DOUBLE) / count(average_rating) AS avg_title_rating
FROM person JOIN credits USING (person_id) JOIN title USING (title_id) JOIN main_role m USING (person_id)
GROUP BY person_id, name HAVING min(number_of_votes) >= 1000 AND count(*) >= 5
"""

SERIES_SUMMARY_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r""",
links AS (
  SELECT parentTconst AS series_id, TRY_CAST(regexp_extract(seasonNumber, '^\s*([+-]?[0-9]+)', 1) AS INTEGER) AS season, average_rating
  FROM title_episode JOIN title ON tconst = title_id),
best AS (
  SELECT series_id, season, (2 * sum(CAST(average_rating * 100 AS BIGINT)) + count(average_rating)) // (2 * count(average_rating)) / 100.0 AS season_rating
  FROM links GROUP BY series_id, season
  QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY season_rating DESC NULLS LAST, season NULLS LAST) = 1),
sizes AS (SELECT series_id, count(*) AS episodes FROM links GROUP BY series_id),
lengths AS (SELECT DISTINCT tconst, TRY_CAST(regexp_extract(runtimeMinutes, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS minutes FROM title_basics)
SELECT title_id, primary_title, episodes, CAST(minutes AS DOUBLE), CAST(average_rating AS DOUBLE), season, season_rating
FROM title JOIN sizes s ON title_id = s.series_id JOIN best b ON title_id = b.series_id JOIN lengths ON title_id = tconst
WHERE title_type_name = 'tvSeries'
"""

LOCALIZATION_GAPS_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r""",
found AS (
  SELECT titleId AS title_id, count(DISTINCT language_code) AS total_localizations, list(region_code) AS codes,
         list_sort(list(DISTINCT {'language_code': language_code, 'region_code': region_code})) AS available_localizations
  FROM title_akas JOIN regions ON region = region_code JOIN languages ON language = language_code GROUP BY titleId)
SELECT title_id, primary_title, total_localizations, [x FOR x IN ['US', 'UK'] IF NOT list_contains(codes, x)] AS missing_regions, available_localizations
FROM found JOIN title USING (title_id) WHERE total_localizations >= 5 AND len(missing_regions) >= 2
"""

ACTOR_DIRECTOR_PAIRS_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r""",
worked AS (
  SELECT a.person_id AS actor_id, d.person_id AS director_id, title_id, genre_name, average_rating
  FROM credits a JOIN credits d USING (title_id) JOIN title_genre USING (title_id) JOIN title USING (title_id)
  WHERE a.role_name = 'actor' AND d.role_name = 'director'),
qualified AS (SELECT actor_id, genre_name FROM worked GROUP BY actor_id, genre_name HAVING count(DISTINCT director_id) >= 3),
names AS (SELECT DISTINCT person_id, name FROM person)
SELECT actor_id, a.name, director_id, d.name, count(DISTINCT title_id),
       (2 * sum(CAST(average_rating * 100 AS BIGINT)) + count(average_rating)) // (2 * count(average_rating)) / 100.0, list_sort(list(DISTINCT genre_name))
FROM worked JOIN qualified USING (actor_id, genre_name) JOIN names a ON a.person_id = actor_id JOIN names d ON d.person_id = director_id
GROUP BY actor_id, a.name, director_id, d.name
"""

TYPE_YEAR_TRENDS_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r""",
years AS (
  SELECT release_year, title_type_name, count(*) AS n, avg(CAST(average_rating AS DOUBLE)) AS rating
  FROM title WHERE release_year IS NOT NULL GROUP BY release_year, title_type_name)
SELECT release_year, title_type_name, n, rating, CAST(sum(n) OVER so_far AS BIGINT),
       coalesce(sum(rating * n) OVER so_far, 0) / sum(n) OVER so_far, avg(rating) OVER (so_far ROWS 4 PRECEDING)
FROM years WINDOW so_far AS (PARTITION BY title_type_name ORDER BY release_year)
"""

CAREER_PROGRESSION_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r""",
years AS (
  SELECT person_id, release_year, count(DISTINCT title_id) AS n FROM credits JOIN title USING (title_id)
  WHERE release_year IS NOT NULL GROUP BY person_id, release_year),
latest AS (
  SELECT person_id, n - lag(n) OVER (PARTITION BY person_id ORDER BY release_year) AS change FROM years
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY release_year DESC) = 1),
people AS (
  SELECT DISTINCT nconst AS person_id, primaryName AS name, TRY_CAST(regexp_extract(deathYear, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS died FROM name_basics)
SELECT person_id, name, min(release_year), max(release_year), max(release_year) - min(release_year) + 1, any_value(change), CAST(max(release_year) >= 2024 AS INTEGER)
FROM people JOIN years USING (person_id) JOIN latest USING (person_id) WHERE died IS NULL OR release_year <= died GROUP BY person_id, name
"""
