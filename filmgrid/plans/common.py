"""Shared views of the canonical tables used by the analytical reports.

The reports treat a title as one ``title_id``: when the title table holds
several rows for an id (a repeated dump row, or several rating rows), the row
with most votes, then the highest rating, stands for it.  A title is *rated*
when it has more than zero votes.  A title's genres are its distinct genre
names; "actor" means the roles actor and actress.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmgrid.functions import surrogate_key
from filmgrid.plans.canonical import Catalog

ACTOR_ROLES = ("actor", "actress")


def role_id_in(*names: str) -> Column:
    return F.col("role_id").isin(*[surrogate_key(F.lit(n)) for n in names])


def one_title(c: Catalog) -> DataFrame:
    """One row per title_id with its type name, ``rating`` (double), ``votes`` and ``rated``.

    The choice of row is an aggregate by title id (partial aggregation keeps
    repeated ids cheap); the type name comes from the small type lookup.
    """
    t = c.title
    cols = ["title_type_id", "primary_title", "original_title", "is_adult", "release_year", "duration_minutes",
            "average_rating", "number_of_votes"]
    best = t.groupBy("title_id").agg(
        F.max_by(F.struct(*cols), F.struct("number_of_votes", "average_rating", "primary_title")).alias("b"))
    types = c.title_type.select("title_type_id", "title_type_name")
    return (
        best.select("title_id", "b.*")
        .join(types, "title_type_id", "left")
        .withColumn("rating", F.col("average_rating").cast("double"))
        .withColumn("votes", F.col("number_of_votes"))
        .withColumn("rated", F.coalesce(F.col("number_of_votes") > 0, F.lit(False)))
    )


def one_row_per(df: DataFrame, key: str) -> DataFrame:
    """One row for each value of ``key``: the greatest by its other columns in order, NULL being least."""
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.max(F.struct(*others)).alias("_row")).select(key, "_row.*")


def distinct_genres(c: Catalog) -> DataFrame:
    """Distinct (title_id, genre_name) pairs."""
    return c.title_genre.select("title_id", "genre_id").distinct().join(
        c.genre.select("genre_id", "genre_name"), "genre_id").select("title_id", "genre_name")


def genre_lists(c: Catalog) -> DataFrame:
    """Per title: its distinct genre names sorted by code point (``genres``) and the primary (first) one."""
    return distinct_genres(c).groupBy("title_id").agg(F.array_sort(F.collect_set("genre_name")).alias("genres")) \
        .withColumn("primary_genre", F.element_at("genres", 1))


def person_names(c: Catalog) -> DataFrame:
    """One row per person_id with the smallest of its names."""
    return c.person.groupBy("person_id").agg(F.min("name").alias("name"))


def credit_titles(c: Catalog, *roles: str) -> DataFrame:
    """Distinct (person_id, title_id) pairs of credits, optionally of the given roles."""
    tpr = c.title_person_role.select("title_id", "person_id", "role_id")
    if roles:
        tpr = tpr.where(role_id_in(*roles))
    return distinct_credits(tpr, "person_id", "title_id")


def distinct_credits(credits: DataFrame, *cols: str) -> DataFrame:
    """Distinct values of columns with title_id among them, spread over all of them.

    Credits come out of a join on the person. Without a shuffle of their own, a
    distinct would run on that join's partitions, where one person may hold a tenth
    of all rows.
    """
    return credits.select(*cols).repartition(*cols).distinct()


def mean_std(df: DataFrame, keys, value: str, prefix: str) -> DataFrame:
    """Per group: mean, sample standard deviation and count of a value."""
    return df.groupBy(*keys).agg(
        F.avg(value).alias(prefix + "mean"), F.stddev_samp(value).alias(prefix + "std"),
        F.count(value).alias(prefix + "n"))


def z_score(value: Column, mean: Column, std: Column) -> Column:
    """(value - mean) / std, NULL when the deviation is NULL or 0."""
    return F.when(std.isNotNull() & (std != 0), (value - mean) / std)


def scaled(col: str, lo: str, hi: str) -> Column:
    """Min-max scaling to 0..1; 0 when all values are equal."""
    return F.when(F.col(hi) > F.col(lo), (F.col(col) - F.col(lo)) / (F.col(hi) - F.col(lo))).otherwise(F.lit(0.0))


def with_constant_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attaches a one-row aggregate to every row through a join on a constant key."""
    return with_constant_key(df).join(F.broadcast(with_constant_key(totals)), "_one").drop("_one")
