"""Approximate statistics with stated error bounds, for very large inputs.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``), whose
rank error is 1/accuracy of the group size; distinct people use the
HyperLogLog++ sketch (``approx_count_distinct``) with a chosen relative
standard deviation.  Both merge partial sketches across partitions, so a
group never needs all its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmgrid.plans.canonical import as_catalog
from filmgrid.plans.common import distinct_genres, one_title


def rating_quantiles_approx(spark: SparkSession, root, accuracy: int = 1000) -> DataFrame:
    """Per title type: rated titles and approximate rating quartiles and 90th percentile.

    Each value is one of the type's ratings whose rank is within n/accuracy
    of the exact rank (0.1% of n at the default).
    """
    c = as_catalog(spark, root)
    r = one_title(c).where("rated")
    q = r.groupBy("title_type_name").agg(
        F.count(F.lit(1)).alias("rated_titles"),
        F.percentile_approx("rating", [0.25, 0.5, 0.75, 0.9], accuracy).alias("q"))
    return q.select("title_type_name", "rated_titles", F.col("q")[0].alias("p25_rating"),
                    F.col("q")[1].alias("median_rating"), F.col("q")[2].alias("p75_rating"),
                    F.col("q")[3].alias("p90_rating"))


def people_per_genre_year_approx(spark: SparkSession, root, rsd: float = 0.01) -> DataFrame:
    """Per genre and release year: exact distinct titles and an estimate of distinct credited people.

    The titles are counted on their own. Beside an exact distinct count Spark would keep a
    sketch for every title, in place of one for every genre and year.
    """
    c = as_catalog(spark, root)
    t = one_title(c).where(F.col("release_year").isNotNull()).select("title_id", "release_year").join(distinct_genres(c), "title_id")
    credits = c.title_person_role.select("title_id", "person_id")
    keys = ["genre_name", "release_year"]
    titles = t.join(credits.select("title_id").hint("merge"), "title_id", "left_semi").groupBy(*keys).agg(F.count("*").alias("titles"))
    people = credits.join(t.hint("merge"), "title_id").groupBy(*keys).agg(F.approx_count_distinct("person_id", rsd).alias("approx_people"))
    return titles.join(people, keys).select(*keys, "titles", "approx_people")
