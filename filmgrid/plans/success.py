"""What earlier results say about a title: its people, its genres and titles like it.

Titles that share two or more genres are never paired up. Sums over the titles that
hold a given set of genres are kept for each set, and inclusion and exclusion over the
sets within a title's own few genres gives the sums over all titles that share two.
Ratings are summed as whole hundredths, so means and comparisons are exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from filmgrid.plans.canonical import as_catalog
from filmgrid.plans.common import ACTOR_ROLES, credit_titles, distinct_genres, genre_lists, one_title

SUMS = ("n", "s", "ss", "good")


def _rated(c) -> DataFrame:
    """Rated titles with the rating in hundredths (``r``)."""
    return one_title(c).where(F.col("rated") & F.col("average_rating").isNotNull()).withColumn(
        "r", F.round(F.col("average_rating") * 100).cast("long"))


def _shared_sets(titles: DataFrame, genres: DataFrame) -> DataFrame:
    """Each title with every set of two or more of its genres (``shared``)."""
    sets = F.expr("filter(transform(sequence(1, cast(pow(2, size(genres)) as int) - 1), "
                  "m -> filter(genres, (g, i) -> ((m >> i) & 1) = 1)), s -> size(s) > 1)")
    return titles.join(genres.where(F.size("genres") > 1), "title_id").withColumn("shared", F.explode(sets)).drop("genres", "primary_genre")


def _sharing_two(value: Column) -> Column:
    """Sum over the sets of one title that counts each title sharing two or more genres once."""
    size = F.size("shared")
    return F.sum(F.when(size % 2 == 0, size - 1).otherwise(1 - size) * value)


def elite_titles(spark: SparkSession, root, other_titles: int = 3) -> DataFrame:
    """Titles above their year's mean with a well-proven actor, and how many such titles share their genres.

    An actor is well-proven who acts in at least ``other_titles`` other titles above the mean.
    """
    c = as_catalog(spark, root)
    rated = _rated(c).where(F.col("release_year").isNotNull()).select("title_id", "primary_title", "release_year", "rating", "r")
    means = rated.groupBy("release_year").agg(F.sum("r").alias("s"), F.count("r").alias("n"))
    high = rated.join(means, "release_year").where(F.col("r") * F.col("n") > F.col("s")).drop("s", "n", "r")
    acting = credit_titles(c, *ACTOR_ROLES).join(high.select("title_id"), "title_id")
    proven = acting.groupBy("person_id").count().where(F.col("count") > other_titles)
    with_proven = acting.join(proven, "person_id", "left_semi").select("title_id").distinct()
    sets = _shared_sets(high.select("title_id"), genre_lists(c))
    held = sets.join(sets.groupBy("shared").agg(F.count(F.lit(1)).alias("held")), "shared")
    linked = held.groupBy("title_id").agg(
        (_sharing_two(F.col("held")) - 1).alias("connected_titles_count"),
        F.size(F.array_distinct(F.flatten(F.collect_list(F.when(F.col("held") > 1, F.col("shared")))))).cast("long").alias("shared_genres_count"))
    return high.join(linked.where(F.col("connected_titles_count") > 0), "title_id").join(with_proven, "title_id", "left_semi").select(
        "title_id", "primary_title", "release_year", F.col("rating").alias("average_rating"), "connected_titles_count", "shared_genres_count")


def _earlier(rows: DataFrame, key: str) -> DataFrame:
    """Per key and year: sums over the key's rated titles of all earlier years."""
    r = F.col("r")
    per_year = rows.groupBy(key, "release_year").agg(
        F.count("r").alias("n"), F.sum("r").alias("s"), F.sum(r * r).alias("ss"), F.count_if(r >= 700).alias("good"))
    before = Window.partitionBy(key).orderBy("release_year").rowsBetween(Window.unboundedPreceding, -1)
    return per_year.select(key, "release_year", *[F.sum(x).over(before).alias(x) for x in SUMS]).where(F.col("n") > 0)


def _result(kind: str, records: DataFrame) -> DataFrame:
    """Mean, spread and share of good ratings of each record, averaged per title."""
    n, s = F.col("n").cast("decimal(38,0)"), F.col("s").cast("decimal(38,0)")
    variance = (n * F.col("ss") - s * s).cast("double") / (n * (n - 1)).cast("double")
    return records.where(F.col("n") > 0).select(
        "title_id", (F.col("s") / F.col("n") / 100).alias("mean"), F.when(F.col("n") > 1, F.sqrt(variance) / 100).alias("spread"),
        (F.col("good") / F.col("n")).alias("good")).groupBy("title_id").agg(
        F.avg("mean").alias("mean"), F.avg("spread").alias("spread"), F.avg("good").alias("good")).withColumn("kind", F.lit(kind))


def predict_title_success(spark: SparkSession, root) -> DataFrame:
    """Rating range and chance of a rating of 7 or more, from what was out before a title's year.

    A title's directors, actors, genres and the titles that share two of its genres each
    give records. They are averaged within these four kinds, then over the kinds.
    Confidence is the share of kinds with a record.
    """
    c = as_catalog(spark, root)
    rated = _rated(c).where(F.col("release_year").isNotNull())
    t = rated.select("title_id", "release_year", "r")
    kinds = []
    for kind, key, links in (("directors", "person_id", credit_titles(c, "director")), ("actors", "person_id", credit_titles(c, *ACTOR_ROLES)),
                             ("genres", "genre_name", distinct_genres(c))):
        rows = links.join(t, "title_id")
        kinds.append(_result(kind, rows.select("title_id", key, "release_year").join(_earlier(rows, key), [key, "release_year"])))
    sets = _shared_sets(t, genre_lists(c))
    years = sets.select("title_id", "shared", "release_year").join(_earlier(sets, "shared"), ["shared", "release_year"])
    kinds.append(_result("similar titles", years.groupBy("title_id").agg(*[_sharing_two(F.col(x)).alias(x) for x in SUMS])))
    out = reduce(DataFrame.unionByName, kinds).groupBy("title_id").agg(
        F.avg("mean").alias("predicted"), F.avg("spread").alias("spread"), F.avg("good").alias("success_probability"),
        (F.count(F.lit(1)) / 4).alias("confidence_score"),
        F.array_join(F.array_sort(F.collect_list(F.when(F.col("good") >= 0.5, F.col("kind")))), ", ").alias("key_success_factors"))

    def bound(x: Column) -> Column:
        return F.round(x, 2).cast("decimal(10,2)").cast("string")

    p = F.col("success_probability")
    return rated.select("title_id", "primary_title").join(out, "title_id").select(
        "title_id", "primary_title",
        F.concat(bound(F.col("predicted") - F.col("spread")), F.lit("-"), bound(F.col("predicted") + F.col("spread"))).alias("predicted_rating_range"),
        "success_probability", F.when(p >= 0.5, "low").when(p >= 0.2, "medium").otherwise("high").alias("risk_level"),
        "confidence_score", "key_success_factors")
