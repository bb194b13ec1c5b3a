"""Jobs that bring together what the dumps say twice: credits from two sources, and works entered several times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmgrid.functions import MARKER, explode_list, lenient_int
from filmgrid.operators.components import connected_components
from filmgrid.plans.quality import ensure_checkpoint_dir
from filmgrid.sources.warehouse import RawTables

CREW_ROLES = {"directors": "director", "writers": "writer"}


def _raw(spark: SparkSession, root) -> RawTables:
    return root if isinstance(root, RawTables) else RawTables(spark, root)


def merge_crew_credits(spark: SparkSession, root) -> DataFrame:
    """Every director and writer that the crew lists or the credits name, with the sources that name them.

    One row per title, person and role: in_crew and in_credits tell the sources,
    is_known_person and is_known_title whether the ids are in the dumps of people and titles.
    """
    raw = _raw(spark, root)
    crew, credits = raw["title_crew"], raw["title_principals"]
    parts = []
    for column, role in CREW_ROLES.items():
        listed = crew.select(F.col("tconst").alias("title_id"), F.explode(F.split(column, ",")).alias("person_id"))
        parts.append(listed.select("title_id", F.trim("person_id", F.lit(" \t\r\n")).alias("person_id"), F.lit(role).alias("role_name"), F.lit(True).alias("in_crew"))
                     .where((F.col("person_id") != "") & (F.col("person_id") != MARKER)))
    listed = parts[0].union(parts[1])
    credited = credits.where(F.col("category").isin(list(CREW_ROLES.values()))).select(
        F.col("tconst").alias("title_id"), F.col("nconst").alias("person_id"), F.col("category").alias("role_name"), F.lit(False).alias("in_crew"))
    # One grouping instead of a full join of the two sources: repeats meet within each partition first.
    merged = listed.union(credited).groupBy("title_id", "person_id", "role_name").agg(
        F.bool_or("in_crew").alias("in_crew"), F.bool_or(~F.col("in_crew")).alias("in_credits"))
    people = raw["name_basics"].select(F.col("nconst").alias("person_id"), F.lit(True).alias("known_person")).distinct()
    titles = raw["title_basics"].select(F.col("tconst").alias("title_id"), F.lit(True).alias("known_title")).distinct()
    return merged.join(people, "person_id", "left").join(titles, "title_id", "left").select(
        "title_id", "person_id", "role_name", "in_crew", "in_credits",
        F.coalesce("known_person", F.lit(False)).alias("is_known_person"), F.coalesce("known_title", F.lit(False)).alias("is_known_title"))


def comparable_name(c: Column | str) -> Column:
    """A name in lower case with single spaces; NULL if it is missing or blank."""
    name = F.trim(F.regexp_replace(F.lower(c), "\\s+", " "))
    return F.when((name != "") & (name != MARKER.lower()), name)


def find_duplicate_titles(spark: SparkSession, root) -> DataFrame:
    """Titles that are probably one work under several ids: clusters linked by shared names.

    Titles other than episodes are linked if they have type, release year and any name in
    common, in any language. One row per title of a cluster of two or more: title_id,
    cluster_id (the smallest id in it), cluster_size, and shares_person, whether someone
    credited on it is credited on another title of the cluster.

    Of the titles that share a name, each is linked to the smallest id alone, so a very
    common name makes as many links as it has titles.
    """
    ensure_checkpoint_dir(spark)
    raw = _raw(spark, root)
    basics = raw["title_basics"].where(F.col("titleType") != "tvEpisode").withColumn("year", lenient_int("startYear")).where("year is not null")
    kinds = basics.select("tconst", "titleType", "year").distinct()
    own = basics.select("tconst", F.explode(F.array("primaryTitle", "originalTitle")).alias("name"))
    names = own.union(raw["title_akas"].select("titleId", "title")).select("tconst", comparable_name("name").alias("name"))
    keys = names.where("name is not null").distinct().join(kinds, "tconst").select("tconst", F.xxhash64("name", "titleType", "year").alias("print"), "name", "titleType", "year")
    key = ["print", "name", "titleType", "year"]
    shared = keys.groupBy(*key).agg(F.min("tconst").alias("b"), F.count("*").alias("n")).where("n > 1")
    links = keys.join(shared, key).select(F.col("tconst").alias("a"), "b")
    clusters = connected_components(links).select(F.col("id").alias("title_id"), F.col("root").alias("cluster_id"))
    clusters = clusters.join(clusters.groupBy("cluster_id").agg(F.count("*").alias("cluster_size")), "cluster_id")

    credits = raw["title_principals"].select(F.col("tconst").alias("title_id"), "nconst").join(clusters.select("title_id", "cluster_id"), "title_id").distinct()
    common = credits.groupBy("cluster_id", "nconst").agg(F.count("*").alias("titles")).where("titles > 1")
    sharing = credits.join(common, ["cluster_id", "nconst"], "left_semi").select("title_id", F.lit(True).alias("shares_person")).distinct()
    return clusters.join(sharing, "title_id", "left").select(
        "title_id", "cluster_id", "cluster_size", F.coalesce("shares_person", F.lit(False)).alias("shares_person"))
