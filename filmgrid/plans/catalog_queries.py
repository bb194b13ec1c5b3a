"""Catalog questions: rankings, filters and summaries over the canonical tables.

Every function takes a SparkSession and the folder of raw tables (or a
prepared Catalog) plus its parameters, and returns a DataFrame.  "Movies" are
titles of type ``movie``; a rating is ``average_rating`` as a double.  Joins
count as joined: a repeated canonical row repeats its matches.  Means shown
rounded are rounded half up from the exact mean of the two-decimal ratings.
Orders that could tie end with an id or name so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmgrid.functions import rounded_mean, round_half_up, surrogate_key, year_of
from filmgrid.operators import has_all, top_k, top_n_per_group
from filmgrid.plans.canonical import Catalog, as_catalog

DEFAULT_AS_OF = "2026-03-02"

def rating_col():
    """The rating as a double."""
    return F.col("average_rating").cast("double")


def type_is(name: str):
    """Predicate on ``title_type_id`` for one type name (the key is the name's hash)."""
    return F.col("title_type_id") == surrogate_key(F.lit(name))


def role_in(*names: str):
    return F.col("role_id").isin(*[surrogate_key(F.lit(n)) for n in names])


def movies(c: Catalog) -> DataFrame:
    return c.title.where(type_is("movie"))


def title_genres(c: Catalog, titles: DataFrame) -> DataFrame:
    """Title rows joined to their bridge rows and genre names (one row per bridge row)."""
    return titles.join(c.title_genre.select("title_id", "genre_id"), "title_id").join(
        c.genre.select("genre_id", "genre_name"), "genre_id"
    )


def credits(c: Catalog, titles: DataFrame, *roles: str) -> DataFrame:
    """Credit rows of the given roles joined to the given title rows."""
    tpr = c.title_person_role.select("title_id", "person_id", "role_id")
    if roles:
        tpr = tpr.where(role_in(*roles))
    return tpr.join(titles, "title_id")


def per_name(c: Catalog, per_person: DataFrame, sums: dict[str, str]) -> DataFrame:
    """Re-aggregates per-person partial sums by person name.

    Credits are first summed per person id, which turns even a person holding
    a large share of all credits into one row before any join by person.
    Joining the person table then repeats a person's sums once per person
    row, and summing by name merges namesakes.
    """
    p = c.person.select("person_id", "name")
    return per_person.join(p, "person_id").groupBy("name").agg(
        *[F.sum(src).alias(dst) for dst, src in sums.items()]
    )


# --- simple look-ups -------------------------------------------------------

def top_movies_of_year(spark: SparkSession, root, year: int = 2020, k: int = 10) -> DataFrame:
    """The k highest-rated movies released in one year."""
    c = as_catalog(spark, root)
    cand = movies(c).where((F.col("release_year") == year) & F.col("average_rating").isNotNull())
    return top_k(cand, [rating_col().desc(), F.col("title_id").asc()], k).select(
        "primary_title", rating_col().alias("average_rating"))


def movies_rated_at_least(spark: SparkSession, root, year: int = 1999, rating: float = 8) -> DataFrame:
    """Movies of one year rated at or above a threshold."""
    c = as_catalog(spark, root)
    return movies(c).where((F.col("release_year") == year) & (rating_col() >= rating)).select(
        "primary_title", rating_col().alias("average_rating"))


def movie_details(spark: SparkSession, root, name: str = "Inception") -> DataFrame:
    """All title columns of movies whose primary title equals ``name`` exactly."""
    c = as_catalog(spark, root)
    cols = ["title_id", "title_type_id", "primary_title", "original_title", "is_adult", "release_year",
            "duration_minutes", "average_rating", "number_of_votes"]
    return movies(c).where(F.col("primary_title") == F.lit(name)).select(*cols)


def adult_movies_after(spark: SparkSession, root, year: int = 2015) -> DataFrame:
    """Adult movies released strictly after a year."""
    c = as_catalog(spark, root)
    return movies(c).where(F.col("is_adult") & (F.col("release_year") > year)).select(
        "primary_title", "release_year")


def long_movies(spark: SparkSession, root, minutes: int = 150) -> DataFrame:
    """Movies strictly longer than a runtime."""
    c = as_catalog(spark, root)
    return movies(c).where(F.col("duration_minutes") > minutes).select("primary_title", "duration_minutes")


def titles_in_locale(spark: SparkSession, root, region: str = "Spain", language: str = "Spanish") -> DataFrame:
    """Distinct names of titles with a localization in both a named region and language."""
    c = as_catalog(spark, root)
    reg = F.broadcast(c.regions.where(F.col("region_name") == region).select("region_id"))
    lang = F.broadcast(c.languages.where(F.col("language_name") == language).select("language_id"))
    loc = c.title_localized.select("title_id", "region_id", "language_id").join(reg, "region_id").join(
        lang, "language_id")
    return c.title.join(loc.select("title_id"), "title_id", "left_semi").select("primary_title").distinct()


def unrated_movies(spark: SparkSession, root, zero_votes: bool = False) -> DataFrame:
    """Movies with no usable rating: NULL rating, or zero votes when ``zero_votes``."""
    c = as_catalog(spark, root)
    cond = (F.col("number_of_votes") == 0) if zero_votes else F.col("average_rating").isNull()
    return movies(c).where(cond).select("primary_title")


def titles_of_year(spark: SparkSession, root, year: int = 2023) -> DataFrame:
    """All titles of any type released in one year."""
    c = as_catalog(spark, root)
    return c.title.where(F.col("release_year") == year).select("primary_title", "release_year")


def earliest_titles(spark: SparkSession, root, k: int = 20) -> DataFrame:
    """First k titles by release year, unknown years first."""
    c = as_catalog(spark, root)
    return top_k(c.title, [F.col("release_year").asc_nulls_first(), F.col("title_id").asc()], k).select(
        "primary_title", "release_year")


def search_movies(spark: SparkSession, root, text: str = "star") -> DataFrame:
    """Movies whose primary title contains ``text`` in any letter case."""
    c = as_catalog(spark, root)
    return movies(c).where(F.lower(F.col("primary_title")).contains(text.lower())).select("primary_title")


# --- grouped questions -----------------------------------------------------

def genre_average_rating(spark: SparkSession, root, year: int = 2010) -> DataFrame:
    """Rounded mean movie rating per genre for movies released after a year."""
    c = as_catalog(spark, root)
    m = movies(c).where((F.col("release_year") > year) & F.col("average_rating").isNotNull())
    return title_genres(c, m.select("title_id", "average_rating")).groupBy("genre_name").agg(
        rounded_mean("average_rating").alias("avg_rating"))


def top_movies_in_genre(spark: SparkSession, root, genre: str = "Action", k: int = 10) -> DataFrame:
    """The k highest-rated movies of one genre (a genre listed twice gives two rows)."""
    c = as_catalog(spark, root)
    m = movies(c).where(F.col("average_rating").isNotNull()).select("title_id", "primary_title", "average_rating")
    cand = title_genres(c, m).where(F.col("genre_name") == genre)
    return top_k(cand, [rating_col().desc(), F.col("title_id").asc()], k).select(
        "primary_title", F.round(rating_col(), 2).alias("average_rating"))


def movies_per_year(spark: SparkSession, root, since: int = 2000) -> DataFrame:
    """Number of movies per release year from ``since`` on, future years included."""
    c = as_catalog(spark, root)
    return movies(c).where(F.col("release_year") >= since).groupBy("release_year").agg(
        F.count(F.lit(1)).alias("movie_count"))


def latest_movies(spark: SparkSession, root, as_of: str = DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    """Most recent movies, leaving out years after the as-of date."""
    c = as_catalog(spark, root)
    cand = movies(c).where(F.col("release_year") <= year_of(as_of))
    return top_k(cand, [F.col("release_year").desc(), F.col("title_id").asc()], k).select(
        "primary_title", "release_year", rating_col().alias("average_rating"),
        F.col("number_of_votes").cast("long").alias("number_of_votes"))


def movies_in_all_genres(spark: SparkSession, root, genres: Sequence[str] = ("Action", "Adventure")) -> DataFrame:
    """Movies having every one of the listed genres, one row per title id."""
    c = as_catalog(spark, root)
    m = movies(c).select("title_id", "primary_title")
    ids = has_all(title_genres(c, m.select("title_id")), "title_id", "genre_name", list(genres))
    # one row per title id: repeated title rows with that id collapse
    return m.join(ids, "title_id").groupBy("title_id").agg(F.min("primary_title").alias("primary_title")).select(
        "primary_title")


def top_titles_in_region(spark: SparkSession, root, region: str = "United States", k: int = 10) -> DataFrame:
    """Highest-rated titles with a localization in a region; one row per such localization."""
    c = as_catalog(spark, root)
    reg = F.broadcast(c.regions.where(F.col("region_name") == region).select("region_id"))
    loc = c.title_localized.select("title_id", "region_id", "ordering").join(reg, "region_id")
    cand = c.title.where(F.col("average_rating").isNotNull()).select(
        "title_id", "primary_title", "average_rating").join(loc, "title_id")
    return top_k(cand, [rating_col().desc(), F.col("title_id").asc(), F.col("ordering").asc_nulls_first()], k).select(
        "primary_title", F.round(rating_col(), 2).alias("average_rating"))


def low_rated_per_genre(spark: SparkSession, root, below: float = 5) -> DataFrame:
    """Per genre, bridge rows of titles rated below a threshold (unrated 0.00 included)."""
    c = as_catalog(spark, root)
    t = c.title.where(rating_col() < below).select("title_id")
    return title_genres(c, t).groupBy("genre_name").agg(F.count(F.lit(1)).alias("low_rated_movies"))


def acclaimed_titles(spark: SparkSession, root, r: float = 8, v: int = 10000) -> DataFrame:
    """Titles rated above ``r`` with at least ``v`` votes."""
    c = as_catalog(spark, root)
    return c.title.where((rating_col() > r) & (F.col("number_of_votes") >= v)).select("primary_title")


def top_titles_genre_period(spark: SparkSession, root, genre: str = "Comedy", from_year: int = 2010,
                            to_year: int = 2020, k: int = 10) -> DataFrame:
    """Highest-rated titles of one genre within an inclusive year range."""
    c = as_catalog(spark, root)
    t = c.title.where(F.col("release_year").between(from_year, to_year) & F.col("average_rating").isNotNull())
    cand = title_genres(c, t.select("title_id", "primary_title", "average_rating")).where(
        F.col("genre_name") == genre)
    return top_k(cand, [rating_col().desc(), F.col("title_id").asc()], k).select(
        "primary_title", F.round(rating_col(), 2).alias("average_rating"))


def yearly_title_summary(spark: SparkSession, root) -> DataFrame:
    """Per release year (unknown year included): rated titles and their rounded mean rating."""
    c = as_catalog(spark, root)
    return c.title.where(F.col("average_rating").isNotNull()).groupBy("release_year").agg(
        F.count(F.lit(1)).alias("title_count"), rounded_mean("average_rating").alias("avg_rating"))


def _cents(col="average_rating"):
    return (F.col(col) * F.lit(100)).cast("long")


def top_recent_actors(spark: SparkSession, root, as_of: str = DEFAULT_AS_OF, years: int = 5,
                      min_credits: int = 5, k: int = 5) -> DataFrame:
    """Actor and actress names with enough recent movie credits, by rounded mean rating."""
    c = as_catalog(spark, root)
    m = movies(c).where((F.col("release_year") >= year_of(as_of) - years) & F.col("average_rating").isNotNull())
    cr = credits(c, m.select("title_id", "average_rating"), "actor", "actress")
    pp = cr.groupBy("person_id").agg(F.sum(_cents()).alias("s"), F.count(F.lit(1)).alias("n"))
    g = per_name(c, pp, {"s": "s", "n": "n"}).where(F.col("n") >= min_credits)
    g = g.select("name", round_half_up("s", "n").alias("avg_rating"))
    return top_k(g, [F.col("avg_rating").desc(), F.col("name").asc()], k)


def top_recent_per_genre(spark: SparkSession, root, as_of: str = DEFAULT_AS_OF, years: int = 10,
                         n: int = 3) -> DataFrame:
    """The best n recent titles of each genre."""
    c = as_catalog(spark, root)
    t = c.title.where((F.col("release_year") >= year_of(as_of) - years) & F.col("average_rating").isNotNull())
    rows = title_genres(c, t.select("title_id", "primary_title", "release_year", "average_rating"))
    best = top_n_per_group(rows, ["genre_name"], [rating_col().desc(), F.col("title_id").asc()], n)
    return best.select("genre_name", "primary_title", "release_year", rating_col().alias("average_rating"))


def director_ratings(spark: SparkSession, root, min_credits: int = 10) -> DataFrame:
    """Director names with enough movie credits, with their rounded mean rating."""
    c = as_catalog(spark, root)
    m = movies(c).where(F.col("average_rating").isNotNull()).select("title_id", "average_rating")
    pp = credits(c, m, "director").groupBy("person_id").agg(
        F.sum(_cents()).alias("s"), F.count(F.lit(1)).alias("n"))
    g = per_name(c, pp, {"s": "s", "n": "n"}).where(F.col("n") >= min_credits)
    return g.select("name", round_half_up("s", "n").alias("avg_rating"))


def best_genre_per_year(spark: SparkSession, root, as_of: str = DEFAULT_AS_OF, years: int = 20) -> DataFrame:
    """For each recent year, the genre with the highest unrounded mean title rating."""
    c = as_catalog(spark, root)
    t = c.title.where((F.col("release_year") >= year_of(as_of) - years) & F.col("average_rating").isNotNull())
    g = title_genres(c, t.select("title_id", "release_year", "average_rating")).groupBy(
        "release_year", "genre_name").agg(F.avg(rating_col()).alias("avg_rating"),
                                          F.sum(_cents()).alias("s"), F.count(F.lit(1)).alias("n"))
    # rank on the exact mean (sum / count of cents), show the double mean
    exact = F.col("s").cast("decimal(20,0)") / F.col("n").cast("decimal(20,0)")
    best = top_n_per_group(g.withColumn("_exact", exact), ["release_year"],
                           [F.col("_exact").desc(), F.col("genre_name").asc()], 1)
    return best.select("release_year", "genre_name", "avg_rating")


def most_voted_actors(spark: SparkSession, root, k: int = 10) -> DataFrame:
    """Actor and actress names by total votes of their movie credits."""
    c = as_catalog(spark, root)
    m = movies(c).where(F.col("number_of_votes").isNotNull()).select("title_id", "number_of_votes")
    pp = credits(c, m, "actor", "actress").groupBy("person_id").agg(
        F.sum(F.col("number_of_votes").cast("long")).alias("v"))
    g = per_name(c, pp, {"total_votes": "v"}).select("name", F.col("total_votes").cast("long"))
    return top_k(g, [F.col("total_votes").desc(), F.col("name").asc()], k)


def adult_share_by_genre(spark: SparkSession, root, above: float = 0.2) -> DataFrame:
    """Genres whose share of adult movie rows exceeds a fraction."""
    c = as_catalog(spark, root)
    g = title_genres(c, movies(c).select("title_id", "is_adult")).groupBy("genre_name").agg(
        (F.count_if(F.col("is_adult")) / F.count(F.lit(1))).cast("double").alias("adult_share"))
    return g.where(F.col("adult_share") > above)


def movies_with_all_people(spark: SparkSession, root, names: Sequence[str] | None = None,
                           person_ids: Sequence[str] = ("nm0000002", "nm0000003")) -> DataFrame:
    """Movies crediting every one of the named people, in any role.

    Namesakes count as one name.  Without ``names``, the names of the people
    ``person_ids`` are looked up first (a handful of rows, bounded by the ids).
    """
    c = as_catalog(spark, root)
    p = c.person.select("person_id", "name")
    if names is None:
        names = [r["name"] for r in p.where(F.col("person_id").isin(list(person_ids)))
                 .select("name").distinct().collect()]
    wanted = sorted({n for n in names if n is not None})
    if not wanted:
        return spark.createDataFrame([], "primary_title string, release_year int")
    named = c.title_person_role.select("title_id", "person_id").join(
        p.where(F.col("name").isin(wanted)), "person_id")
    m = movies(c).select("title_id", "primary_title", "release_year")
    ids = has_all(named.join(m.select("title_id"), "title_id", "left_semi"), "title_id", "name", wanted)
    # one row per title id: repeated title rows with that id are copies
    return m.join(ids, "title_id").groupBy("title_id").agg(
        F.min(F.struct("primary_title", "release_year")).alias("t")
    ).select("t.primary_title", "t.release_year")


def actors_across_eras(spark: SparkSession, root, year: int = 2000, min_credits: int = 5) -> DataFrame:
    """Actor and actress names with enough movie credits both before a year and from it on."""
    c = as_catalog(spark, root)
    cr = credits(c, movies(c).select("title_id", "release_year"), "actor", "actress")
    pp = cr.groupBy("person_id").agg(
        F.count_if(F.col("release_year") < year).alias("b"), F.count_if(F.col("release_year") >= year).alias("a"))
    g = per_name(c, pp, {"before_2000": "b", "after_2000": "a"})
    return g.where((F.col("before_2000") >= min_credits) & (F.col("after_2000") >= min_credits)).select(
        "name", F.col("before_2000").cast("long"), F.col("after_2000").cast("long"))


def rating_over_peers(spark: SparkSession, root, k: int = 10) -> DataFrame:
    """Movie genre rows furthest above the rounded mean rating of their year and genre."""
    c = as_catalog(spark, root)
    m = movies(c).where(F.col("average_rating").isNotNull()).select(
        "title_id", "primary_title", "release_year", "average_rating")
    rows = m.join(c.title_genre.select("title_id", "genre_id"), "title_id")
    peers = rows.groupBy("release_year", "genre_id").agg(rounded_mean("average_rating").alias("peer"))
    cmp_ = rows.where(F.col("release_year").isNotNull()).join(peers, ["release_year", "genre_id"])
    cmp_ = cmp_.withColumn("rating_improvement", rating_col() - F.col("peer"))
    return top_k(cmp_, [F.col("rating_improvement").desc(), F.col("title_id").asc(), F.col("genre_id").asc()],
                 k).select("primary_title", "release_year", "rating_improvement")


def top_directors_per_year(spark: SparkSession, root, as_of: str = DEFAULT_AS_OF, years: int = 5,
                           min_credits: int = 3, n: int = 3) -> DataFrame:
    """Best director names per recent year: ranked on the exact mean, shown rounded."""
    c = as_catalog(spark, root)
    m = movies(c).where((F.col("release_year") >= year_of(as_of) - years) & F.col("average_rating").isNotNull())
    cr = credits(c, m.select("title_id", "release_year", "average_rating"), "director")
    pp = cr.groupBy("person_id", "release_year").agg(F.sum(_cents()).alias("s"), F.count(F.lit(1)).alias("n"))
    p = c.person.select("person_id", "name")
    g = pp.join(p, "person_id").groupBy("release_year", "name").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    exact = F.col("s").cast("decimal(20,0)") / F.col("n").cast("decimal(20,0)")
    g = g.where(F.col("n") >= min_credits).withColumn("_exact", exact)
    best = top_n_per_group(g, ["release_year"], [F.col("_exact").desc(), F.col("name").asc()], n)
    return best.select("release_year", "name", round_half_up("s", "n").alias("avg_rating"))


def original_title_in_locale(spark: SparkSession, root, year: int = 2020, language: str = "English",
                             language_code: str = "en", region: str = "United States",
                             region_code: str = "US") -> DataFrame:
    """A year's movies with their original-flagged localized name in a language and region."""
    c = as_catalog(spark, root)
    reg = F.broadcast(c.regions.where((F.col("region_name") == region) | (F.col("region_code") == region_code))
                      .select("region_id"))
    lang = F.broadcast(c.languages.where((F.col("language_name") == language) |
                                         (F.col("language_code") == language_code)).select("language_id"))
    loc = c.title_localized.where(F.col("is_original_title")).select(
        "title_id", "region_id", "language_id", F.col("title").alias("us_english_original_title")
    ).join(reg, "region_id").join(lang, "language_id")
    m = movies(c).where(F.col("release_year") == year).select("title_id", "primary_title")
    return m.join(loc, "title_id").select("primary_title", "us_english_original_title")


# --- reference SQL ---------------------------------------------------------
# Independent DuckDB statements over the raw tables (registered as views under
# their own names) that state what some of the questions above return.  The
# tests run them next to the Spark jobs and compare the rows.

CANONICAL_CTES_DUCKDB = r"""
title AS (
  SELECT b.tconst AS title_id, b.titleType AS title_type_name, b.primaryTitle AS primary_title,
         coalesce(b.isAdult = '1', false) AS is_adult,
         CASE WHEN regexp_matches(b.startYear, '^\s*[+-]?[0-9]+(\.[0-9]*)?\s*$')
              THEN TRY_CAST(regexp_extract(b.startYear, '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS release_year,
         CASE WHEN r.tconst IS NULL THEN CAST(0 AS DECIMAL(18,2))
              ELSE TRY_CAST(r.averageRating AS DECIMAL(18,2)) END AS average_rating,
         CASE WHEN r.tconst IS NULL THEN 0 ELSE TRY_CAST(r.numVotes AS INTEGER) END AS number_of_votes
  FROM title_basics b LEFT JOIN title_ratings r ON b.tconst = r.tconst),
title_genre AS (
  SELECT title_id, genre_name FROM (
    SELECT tconst AS title_id, unnest(string_split(trim(genres), ',')) AS genre_name
    FROM title_basics WHERE genres IS NOT NULL) WHERE genre_name <> '\N'),
credits AS (
  SELECT tconst AS title_id, nconst AS person_id, category AS role_name
  FROM title_principals WHERE nconst IN (SELECT nconst FROM name_basics)
  GROUP BY tconst, nconst, category, nullif(job, '\N')),
person AS (SELECT nconst AS person_id, primaryName AS name FROM name_basics)
"""

TOP_MOVIES_OF_YEAR_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r"""
SELECT primary_title, CAST(average_rating AS DOUBLE) AS average_rating FROM title
WHERE title_type_name = 'movie' AND release_year = 2020 AND average_rating IS NOT NULL
ORDER BY average_rating DESC, title_id LIMIT 10
"""

MOVIES_PER_YEAR_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r"""
SELECT release_year, COUNT(*) AS movie_count FROM title
WHERE title_type_name = 'movie' AND release_year >= 2000 GROUP BY release_year
"""

YEARLY_TITLE_SUMMARY_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r"""
SELECT release_year, COUNT(*) AS title_count,
       (2 * SUM(CAST(average_rating * 100 AS BIGINT)) + COUNT(*)) // (2 * COUNT(*)) / 100.0 AS avg_rating
FROM title WHERE average_rating IS NOT NULL GROUP BY release_year
"""

GENRE_AVERAGE_RATING_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r"""
SELECT g.genre_name,
       (2 * SUM(CAST(t.average_rating * 100 AS BIGINT)) + COUNT(*)) // (2 * COUNT(*)) / 100.0 AS avg_rating
FROM title t JOIN title_genre g USING (title_id)
WHERE t.title_type_name = 'movie' AND t.release_year > 2010 AND t.average_rating IS NOT NULL
GROUP BY g.genre_name
"""

LOW_RATED_PER_GENRE_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r"""
SELECT g.genre_name, COUNT(*) AS low_rated_movies
FROM title t JOIN title_genre g USING (title_id) WHERE CAST(t.average_rating AS DOUBLE) < 5 GROUP BY g.genre_name
"""

TOP_RECENT_ACTORS_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r"""
SELECT p.name,
       (2 * SUM(CAST(t.average_rating * 100 AS BIGINT)) + COUNT(*)) // (2 * COUNT(*)) / 100.0 AS avg_rating
FROM credits c JOIN title t USING (title_id) JOIN person p USING (person_id)
WHERE c.role_name IN ('actor', 'actress') AND t.title_type_name = 'movie' AND t.release_year >= 2021
  AND t.average_rating IS NOT NULL
GROUP BY p.name HAVING COUNT(*) >= 5 ORDER BY avg_rating DESC, p.name LIMIT 5
"""

MOST_VOTED_ACTORS_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r"""
SELECT p.name, CAST(SUM(t.number_of_votes) AS BIGINT) AS total_votes
FROM credits c JOIN title t USING (title_id) JOIN person p USING (person_id)
WHERE c.role_name IN ('actor', 'actress') AND t.title_type_name = 'movie' AND t.number_of_votes IS NOT NULL
GROUP BY p.name ORDER BY total_votes DESC, p.name LIMIT 10
"""

ACTORS_ACROSS_ERAS_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r"""
SELECT p.name, COUNT(*) FILTER (WHERE t.release_year < 2000) AS before_2000,
       COUNT(*) FILTER (WHERE t.release_year >= 2000) AS after_2000
FROM credits c JOIN title t USING (title_id) JOIN person p USING (person_id)
WHERE c.role_name IN ('actor', 'actress') AND t.title_type_name = 'movie'
GROUP BY p.name HAVING before_2000 >= 5 AND after_2000 >= 5
"""

DIRECTOR_RATINGS_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r"""
SELECT p.name,
       (2 * SUM(CAST(t.average_rating * 100 AS BIGINT)) + COUNT(*)) // (2 * COUNT(*)) / 100.0 AS avg_rating
FROM credits c JOIN title t USING (title_id) JOIN person p USING (person_id)
WHERE c.role_name = 'director' AND t.title_type_name = 'movie' AND t.average_rating IS NOT NULL
GROUP BY p.name HAVING COUNT(*) >= 10
"""

RATING_OVER_PEERS_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r""",
rows AS (SELECT t.title_id, t.primary_title, t.release_year, t.average_rating, md5(g.genre_name) AS genre_id
         FROM title t JOIN title_genre g USING (title_id)
         WHERE t.title_type_name = 'movie' AND t.average_rating IS NOT NULL),
peers AS (SELECT release_year, genre_id,
                 (2 * SUM(CAST(average_rating * 100 AS BIGINT)) + COUNT(*)) // (2 * COUNT(*)) / 100.0 AS peer
          FROM rows GROUP BY release_year, genre_id)
SELECT r.primary_title, r.release_year, CAST(r.average_rating AS DOUBLE) - p.peer AS rating_improvement
FROM rows r JOIN peers p ON r.release_year = p.release_year AND r.genre_id = p.genre_id
ORDER BY rating_improvement DESC, r.title_id, r.genre_id LIMIT 10
"""

TOP_DIRECTORS_PER_YEAR_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r""",
g AS (SELECT t.release_year, p.name, SUM(CAST(t.average_rating * 100 AS BIGINT)) AS s, COUNT(*) AS n
      FROM credits c JOIN title t USING (title_id) JOIN person p USING (person_id)
      WHERE c.role_name = 'director' AND t.title_type_name = 'movie' AND t.release_year >= 2021
        AND t.average_rating IS NOT NULL
      GROUP BY t.release_year, p.name HAVING COUNT(*) >= 3)
SELECT release_year, name, (2 * s + n) // (2 * n) / 100.0 AS avg_rating FROM (
  SELECT *, row_number() OVER (PARTITION BY release_year ORDER BY CAST(s AS DOUBLE) / n DESC, name) AS rn FROM g)
WHERE rn <= 3
"""

MOVIES_RATED_AT_LEAST_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r"""
SELECT primary_title, CAST(average_rating AS DOUBLE) AS average_rating FROM title
WHERE title_type_name = 'movie' AND release_year = 1999 AND CAST(average_rating AS DOUBLE) >= 8
"""

ADULT_MOVIES_AFTER_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r"""
SELECT primary_title, release_year FROM title WHERE title_type_name = 'movie' AND is_adult AND release_year > 2015
"""

TITLES_OF_YEAR_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r"""
SELECT primary_title, release_year FROM title WHERE release_year = 2023
"""

ACCLAIMED_TITLES_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r"""
SELECT primary_title FROM title WHERE CAST(average_rating AS DOUBLE) > 8 AND number_of_votes >= 10000
"""

EARLIEST_TITLES_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r"""
SELECT primary_title, release_year FROM title ORDER BY release_year ASC NULLS FIRST, title_id LIMIT 20
"""

LATEST_MOVIES_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r"""
SELECT primary_title, release_year, CAST(average_rating AS DOUBLE) AS average_rating,
       CAST(number_of_votes AS BIGINT) AS number_of_votes
FROM title WHERE title_type_name = 'movie' AND release_year <= 2026
ORDER BY release_year DESC, title_id LIMIT 20
"""

TOP_TITLES_GENRE_PERIOD_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r"""
SELECT t.primary_title, ROUND(CAST(t.average_rating AS DOUBLE), 2) AS average_rating
FROM title t JOIN title_genre g USING (title_id)
WHERE g.genre_name = 'Comedy' AND t.release_year BETWEEN 2010 AND 2020 AND t.average_rating IS NOT NULL
ORDER BY t.average_rating DESC, t.title_id LIMIT 10
"""

ADULT_SHARE_BY_GENRE_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r"""
SELECT genre_name, adult_share FROM (
  SELECT g.genre_name, CAST(COUNT(*) FILTER (WHERE t.is_adult) AS DOUBLE) / COUNT(*) AS adult_share
  FROM title t JOIN title_genre g USING (title_id) WHERE t.title_type_name = 'movie' GROUP BY g.genre_name)
WHERE adult_share > 0.2
"""

SEARCH_MOVIES_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r"""
SELECT primary_title FROM title WHERE title_type_name = 'movie' AND contains(lower(primary_title), 'star')
"""

UNRATED_MOVIES_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r"""
SELECT primary_title FROM title WHERE title_type_name = 'movie' AND average_rating IS NULL
"""

LONG_MOVIES_SQL = r"""
SELECT primary_title, duration_minutes FROM (
  SELECT primaryTitle AS primary_title, TRY_CAST(regexp_extract(runtimeMinutes, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS duration_minutes
  FROM title_basics b LEFT JOIN title_ratings r ON b.tconst = r.tconst WHERE titleType = 'movie')
WHERE duration_minutes > 150
"""

TOP_MOVIES_IN_GENRE_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r"""
SELECT primary_title, CAST(average_rating AS DOUBLE) AS average_rating FROM title JOIN title_genre USING (title_id)
WHERE title_type_name = 'movie' AND genre_name = 'Action' AND average_rating IS NOT NULL
ORDER BY title.average_rating DESC, title_id LIMIT 10
"""

MOVIES_IN_ALL_GENRES_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r"""
SELECT min(primary_title) AS primary_title FROM title JOIN title_genre USING (title_id)
WHERE title_type_name = 'movie' AND genre_name IN ('Action', 'Adventure')
GROUP BY title_id HAVING count(DISTINCT genre_name) = 2
"""

TITLES_IN_LOCALE_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r"""
SELECT DISTINCT primary_title FROM title WHERE title_id IN (
  SELECT titleId FROM title_akas JOIN regions ON region = region_code JOIN languages ON language = language_code
  WHERE region_name = 'Spain' AND language_name = 'Spanish')
"""

TOP_TITLES_IN_REGION_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r"""
SELECT primary_title, CAST(average_rating AS DOUBLE) AS average_rating
FROM title JOIN title_akas ON title_id = titleId JOIN regions ON region = region_code
WHERE region_name = 'United States' AND average_rating IS NOT NULL ORDER BY title.average_rating DESC, title_id LIMIT 10
"""

TOP_RECENT_PER_GENRE_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r"""
SELECT genre_name, primary_title, release_year, CAST(average_rating AS DOUBLE) AS average_rating FROM title JOIN title_genre USING (title_id)
WHERE release_year >= 2016 AND average_rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY genre_name ORDER BY title.average_rating DESC, title_id) <= 3
"""

BEST_GENRE_PER_YEAR_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r"""
SELECT release_year, genre_name, avg(CAST(average_rating AS DOUBLE)) AS avg_rating FROM title JOIN title_genre USING (title_id)
WHERE release_year >= 2006 AND average_rating IS NOT NULL GROUP BY release_year, genre_name
QUALIFY row_number() OVER (PARTITION BY release_year ORDER BY sum(CAST(title.average_rating * 100 AS BIGINT)) / count(*) DESC, genre_name) = 1
"""

MOVIES_WITH_ALL_PEOPLE_SQL = "WITH " + CANONICAL_CTES_DUCKDB + r""",
wanted AS (SELECT DISTINCT name FROM person WHERE person_id IN ('nm0000002', 'nm0000003'))
SELECT any_value(primary_title) AS primary_title, any_value(release_year) AS release_year
FROM title JOIN credits USING (title_id) JOIN person USING (person_id) JOIN wanted USING (name)
WHERE title_type_name = 'movie' GROUP BY title_id HAVING count(DISTINCT name) = (SELECT count(*) FROM wanted)
"""


REFERENCE_SQL = {
    "movies_rated_at_least": MOVIES_RATED_AT_LEAST_SQL,
    "adult_movies_after": ADULT_MOVIES_AFTER_SQL,
    "titles_of_year": TITLES_OF_YEAR_SQL,
    "acclaimed_titles": ACCLAIMED_TITLES_SQL,
    "earliest_titles": EARLIEST_TITLES_SQL,
    "latest_movies": LATEST_MOVIES_SQL,
    "top_titles_genre_period": TOP_TITLES_GENRE_PERIOD_SQL,
    "adult_share_by_genre": ADULT_SHARE_BY_GENRE_SQL,
    "director_ratings": DIRECTOR_RATINGS_SQL,
    "rating_over_peers": RATING_OVER_PEERS_SQL,
    "top_directors_per_year": TOP_DIRECTORS_PER_YEAR_SQL,
    "top_movies_of_year": TOP_MOVIES_OF_YEAR_SQL,
    "movies_per_year": MOVIES_PER_YEAR_SQL,
    "yearly_title_summary": YEARLY_TITLE_SUMMARY_SQL,
    "genre_average_rating": GENRE_AVERAGE_RATING_SQL,
    "low_rated_per_genre": LOW_RATED_PER_GENRE_SQL,
    "top_recent_actors": TOP_RECENT_ACTORS_SQL,
    "most_voted_actors": MOST_VOTED_ACTORS_SQL,
    "actors_across_eras": ACTORS_ACROSS_ERAS_SQL,
    "search_movies": SEARCH_MOVIES_SQL,
    "unrated_movies": UNRATED_MOVIES_SQL,
    "long_movies": LONG_MOVIES_SQL,
    "top_movies_in_genre": TOP_MOVIES_IN_GENRE_SQL,
    "movies_in_all_genres": MOVIES_IN_ALL_GENRES_SQL,
    "titles_in_locale": TITLES_IN_LOCALE_SQL,
    "top_titles_in_region": TOP_TITLES_IN_REGION_SQL,
    "top_recent_per_genre": TOP_RECENT_PER_GENRE_SQL,
    "best_genre_per_year": BEST_GENRE_PER_YEAR_SQL,
    "movies_with_all_people": MOVIES_WITH_ALL_PEOPLE_SQL,
}
