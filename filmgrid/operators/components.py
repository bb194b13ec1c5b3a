"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each id in ``links`` (a, b): one row (id, root), root being the smallest id reachable.

    Each round moves the larger neighbours of every id to its smallest one, and then all
    smaller neighbours. Long chains shrink by half or more each time, and an id with many
    neighbours never has them gathered in one place. Rounds are stored as checkpoints, so
    a lost executor costs one round at most; the session needs a checkpoint folder.
    """
    edges = _stored(_facing_down(links))
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        edges = _stored(_facing_down(_to_smallest(_facing_down(_to_smallest(both, "b > a")), "true")))
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(roots)


def _stored(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _facing_down(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_smallest(edges: DataFrame, moved: str) -> DataFrame:
    """Links the smallest of each id and its neighbours to that id, and to the neighbours that ``moved`` selects."""
    low = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return edges.where(moved).join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", F.col("low").alias("b")))
