"""Answers to all catalog questions, kept as tables of one release."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from filmgrid.plans import catalog_queries as cq
from filmgrid.plans.canonical import StoredCatalog
from filmgrid.plans.refresh import stored_catalog, table_sizes
from filmgrid.sources.warehouse import Warehouse

ANSWERS = "answers"

#: The thirty catalog questions, each asked with its default parameters.
QUESTIONS = (
    cq.top_movies_of_year, cq.movies_rated_at_least, cq.movie_details, cq.adult_movies_after, cq.long_movies,
    cq.titles_in_locale, cq.unrated_movies, cq.titles_of_year, cq.earliest_titles, cq.search_movies,
    cq.genre_average_rating, cq.top_movies_in_genre, cq.movies_per_year, cq.latest_movies, cq.movies_in_all_genres,
    cq.top_titles_in_region, cq.low_rated_per_genre, cq.acclaimed_titles, cq.top_titles_genre_period, cq.yearly_title_summary,
    cq.top_recent_actors, cq.top_recent_per_genre, cq.director_ratings, cq.best_genre_per_year, cq.most_voted_actors,
    cq.adult_share_by_genre, cq.movies_with_all_people, cq.actors_across_eras, cq.rating_over_peers, cq.top_directors_per_year,
)

#: Questions that are answered at a time.
CONCURRENT = 6


def keep_answers(spark: SparkSession, catalog: StoredCatalog, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Answers every question from one release of the stored tables, and makes the answers current together."""
    with ThreadPoolExecutor(CONCURRENT) as pool:
        paths = pool.map(lambda q: warehouse.write(q(spark, catalog), ANSWERS, q.__name__), QUESTIONS)
        versions = {(ANSWERS, q.__name__): path for q, path in zip(QUESTIONS, paths)}
    release = warehouse.commit(versions)
    return {name: release.read(ANSWERS, name) for _, name in versions}


def answer_catalog_questions(spark: SparkSession, source, warehouse: Warehouse | None = None) -> DataFrame:
    """Stores the canonical tables, unless ``source`` is a warehouse that has them, and answers all questions from them.

    Returns one row per question: its name and the number of rows of its answer, which is
    kept in the warehouse as the table ``answers/<question>``.
    """
    warehouse = warehouse or (source if isinstance(source, Warehouse) else Warehouse(spark))
    answers = keep_answers(spark, stored_catalog(spark, source, warehouse), warehouse)
    return table_sizes(answers).withColumnRenamed("table_name", "question")
