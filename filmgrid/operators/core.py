"""Top-k, top-n per group, relational division and skew-safe ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Global first k rows of an order; planned as a per-partition top-k and a small merge."""
    return df.orderBy(*order).limit(k)


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "_rn") -> DataFrame:
    """First n rows of each group by ``order``.

    ``row_number`` under a filter lets Spark insert a group limit before the
    shuffle, so each task forwards at most n rows per group, however large
    the group is.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def has_all(df: DataFrame, key: str | Sequence[str], col: str, values: Sequence[str]) -> DataFrame:
    """Relational division: the keys linked to every one of ``values``."""
    keys = [key] if isinstance(key, str) else list(key)
    wanted = sorted(set(values))
    return (
        df.where(F.col(col).isin(wanted))
        .groupBy(*keys)
        .agg(F.count_distinct(col).alias("_n"))
        .where(F.col("_n") == len(wanted))
        .drop("_n")
    )


def rank_by_counts(df: DataFrame, keys: Sequence[str], value: str, descending: bool = True,
                   prefix: str = "", resolution: int = 1000) -> DataFrame:
    """Adds rank, dense rank, group size and percent rank of ``value`` within ``keys``.

    Ranks come from counting rows per (group, value) and summing the counts of better
    values, so no task ever holds a whole group. The values of a group are cut into
    ranges by a fixed monotone function, ``floor(sign(v) * ln(1 + |v|) * resolution)``:
    each spans about 0.1% of relative value, and their number stays in the thousands
    whatever the scale. Values are ranked within their range; what lies before a range
    is a prefix sum over the small table of range totals.

    Rows with a NULL value get NULL ranks. They count in the size of a group, but not
    in that of the global ranking, which has no keys.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    if not keys:
        counts = counts.where(F.col(value).isNotNull())
    v = F.col(value).cast("double")
    counts = counts.withColumn("_b", F.coalesce(F.floor(F.signum(v) * F.log1p(F.abs(v)) * resolution), F.lit(0)))
    known = F.col(value).isNotNull()
    ranges = counts.groupBy(*keys, "_b").agg(
        F.sum(F.when(known, F.col("_c"))).alias("_rows"), F.count(value).alias("_vals"), F.sum("_c").alias("_all"))

    def order(c: str) -> Column:
        return F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last()

    def before(w, c: str) -> Column:
        return F.coalesce(F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    across = Window.partitionBy(*keys).orderBy(order("_b"))
    offsets = ranges.select(*keys, "_b", before(across, "_rows").alias("_row_off"), before(across, "_vals").alias("_val_off"),
                            F.sum("_all").over(Window.partitionBy(*keys)).alias("_n"))
    within = Window.partitionBy(*keys, "_b").orderBy(order(value))
    rank = F.col("_row_off") + before(within, "_c") + 1
    ranked = counts.join(offsets, [*keys, "_b"]).where(known).select(
        *keys, value, rank.cast("int").alias(prefix + "rank"),
        (F.col("_val_off") + F.row_number().over(within)).cast("int").alias(prefix + "dense_rank"),
        F.col("_n").alias(prefix + "group_rows"),
        F.when(F.col("_n") > 1, (rank - 1) / (F.col("_n") - 1)).otherwise(F.lit(0.0)).alias(prefix + "percent_rank"))
    return df.join(ranked, [*keys, value], "left")


def missing_members(array_col: Column, required: Sequence[str]) -> Column:
    """Required values absent from an array, in the order they are required."""
    req = F.array(*[F.lit(v) for v in required])
    return F.filter(req, lambda x: ~F.array_contains(array_col, x))
