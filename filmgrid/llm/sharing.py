"""Helpers for jobs whose steps meet through shared storage: checkpoints, size-checked joins, components."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from filmgrid.plans.quality import ensure_checkpoint_dir

#: Rows of a few numbers that every executor may hold: some tens of megabytes.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into the shared checkpoint folder, which survives lost executors."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def kept_rows(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into Parquet files beside the checkpoints: for wide rows of which later steps read some columns."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/rows-{uuid.uuid4()}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` stored with a number for each row, in order, and the name of that column.

    Numbers made anew in each job would differ: files are dealt to partitions by the cores at hand.
    """
    place = "_place"
    while place in docs.columns:
        place += "_"
    return kept_rows(docs.withColumn(place, F.monotonically_increasing_id())), place


def join_sized(left: DataFrame, right: DataFrame, on: str | list[str], how: str, most: int = BROADCAST_ROWS) -> DataFrame:
    """Joins a stored ``right`` of a few numbers a row: broadcast up to ``most`` rows, by shuffle beyond."""
    small = right.limit(most + 1).count() <= most
    return left.join(F.broadcast(right) if small else right.hint("merge"), on, how)


def drop_marked(docs: DataFrame, place: str, marked: DataFrame) -> DataFrame:
    """``numbered`` rows without their number ``place``, and without those that ``marked`` (row, kept) says aren't kept."""
    gone = stored(marked.where("not kept").select(F.col("row").alias(place)))
    return join_sized(docs, gone, place, "left_anti").drop(place)


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): one row (id, root) per linked id, root being the smallest.

    Alternates two steps until nothing changes: each id hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. Paths shrink
    by half or more each time, and no step holds a component in one place.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _to_smallest(both, larger=True)
        seen = Observation()  # summed up while the links are stored
        found = _to_smallest(edges, larger=False).observe(seen, F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hash"))
        edges = stored(found)
        now = seen.get
        if now == before:
            break
        before = now
    roots = edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
    return roots.union(edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Links each neighbour of an id to that id's smallest neighbour; larger: only neighbours above the id."""
    # The second grouping column follows from the first. With it the join below shuffles
    # anew, so that adaptive execution can split an id with very many neighbours.
    least = edges.groupBy("a", F.expr("a % 2").alias("half")).agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    met = edges.join(least, "a")
    moved = met.where("b > a") if larger else met
    out = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        out = out.union(least.select("a", F.col("low").alias("b")))
    return out.where("a <> b").distinct()
