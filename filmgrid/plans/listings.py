"""Linking the listings of a source that has no ids in common with the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmgrid.functions import lenient_int
from filmgrid.plans.reconciliation import comparable_name
from filmgrid.sources.warehouse import RawTables

_LISTED = ["kind", "year", "name"]
#: A name and what is left of it without any one of its characters, each hashed together with kind and year.
_NEAR_FORMS = "array_distinct(transform(sequence(0, length(name)), i -> xxhash64(kind, year, if(i = 0, name, concat(substr(name, 1, i - 1), substr(name, i + 1))))))"


def named_titles(spark: SparkSession, root) -> DataFrame:
    """Titles with a known year and a name: id, kind (the title type), year, and name in comparable form."""
    raw = root if isinstance(root, RawTables) else RawTables(spark, root)
    titles = raw["title_basics"].select(
        F.col("tconst").alias("id"), F.col("titleType").alias("kind"), lenient_int("startYear").alias("year"), comparable_name("primaryTitle").alias("name"))
    return titles.where("year is not null and name is not null").distinct()


def link_listings(listings: DataFrame, titles: DataFrame) -> DataFrame:
    """The best title for each of ``listings``; both tables have the columns id, kind, year, name.

    Candidates are titles of the same kind, at most a year apart, whose name differs by at
    most one inserted, deleted or replaced character. The nearest name is best, then the
    nearest year. One row per listing: listing_id, title_id (NULL if no title or several are
    best), best_candidates (how many are), name_distance and year_difference (NULL without
    any). A listing without kind, year or name has no candidate.

    Equal names are joined as they are. Only listings left over are compared with names
    that differ: two such names are the same once one character is left out of either or
    both, so they meet by equality as well. Titles and listings that look alike are
    taken together first, so a name that thousands of titles have is compared once.

    A name has as many shortened forms as characters, so forms meet as pairs of hashes and
    names are compared afterwards. Both tables may be large, and Spark can't foresee how many
    rows the forms make: the joins are sorted ones, which need no table whole in memory.
    """
    known = titles.groupBy(*_LISTED).agg(F.count_distinct("id").alias("n"), F.min("id").alias("one")).withColumn("title", F.xxhash64(*_LISTED))
    asked = listings.select(*_LISTED).distinct().where("kind is not null and year is not null and name is not null")
    years = F.explode(F.expr("array(own_year - 1, own_year, own_year + 1)")).alias("year")

    around = asked.withColumnRenamed("year", "own_year").select("*", years)
    same = _best(around.join(known.hint("merge"), _LISTED).select("kind", "own_year", "name", "year", "n", "one"), 0)
    rest = asked.join(same.select(*_LISTED).hint("merge"), _LISTED, "left_anti").select(
        "kind", F.col("year").alias("own_year"), "name", F.xxhash64(*_LISTED).alias("listing"))
    forms = F.explode(F.expr(_NEAR_FORMS)).alias("form")
    met = rest.select("listing", "kind", "name", years).select("listing", forms).join(known.select("title", forms).hint("merge"), "form")
    near = met.select("listing", "title").distinct().join(rest.hint("merge"), "listing").join(
        known.select("title", F.col("kind").alias("kind_"), "year", F.col("name").alias("name_"), "n", "one").hint("merge"), "title")
    near = near.where("kind = kind_ and abs(year - own_year) <= 1 and levenshtein(name, name_, 1) = 1")
    best = same.union(_best(near, 1))
    return listings.select(F.col("id").alias("listing_id"), *_LISTED).join(best.hint("merge"), _LISTED, "left").select(
        "listing_id", F.when(F.col("n") == 1, F.col("one")).alias("title_id"), F.coalesce("n", F.lit(0)).cast("long").alias("best_candidates"), "name_distance", "year_difference")


def _best(candidates: DataFrame, distance: int) -> DataFrame:
    """For each kind, year and name asked for: how many titles are nearest in time, and one of them."""
    apart = F.abs(F.col("year") - F.col("own_year"))
    by_year = candidates.groupBy("kind", "own_year", "name", apart.alias("apart")).agg(F.sum("n").alias("n"), F.min("one").alias("one"))
    return by_year.groupBy("kind", F.col("own_year").alias("year"), "name").agg(F.min(F.struct("apart", "n", "one")).alias("b")).select(
        "kind", "year", "name", "b.n", "b.one", F.lit(distance).alias("name_distance"), F.col("b.apart").alias("year_difference"))
