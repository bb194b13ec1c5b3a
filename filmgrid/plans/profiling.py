"""Column profiles of the raw dumps, taken before the canonical build.

Each table is read once, as pairs of a column and a value. Equal pairs are counted
first, so what is shuffled and checked are the distinct values, not the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmgrid.functions import MARKER, lenient_int
from filmgrid.sources.dumps import DUMP_COLUMNS
from filmgrid.sources.warehouse import RawTables

# Columns whose intended type is an integer (years, minutes, votes, positions, season and episode numbers).
INTEGER_COLUMNS = {"birthYear", "deathYear", "startYear", "endYear", "runtimeMinutes", "numVotes", "ordering",
                   "seasonNumber", "episodeNumber"}
# Columns whose intended type is a 0/1 flag.
FLAG_COLUMNS = {"isAdult", "isOriginalTitle"}
# Columns whose intended type is a number with one decimal.
ONE_DECIMAL_COLUMNS = {"averageRating"}


def parses(column: str, value: Column) -> Column:
    """Whether a non-missing value is valid for the column's intended type."""
    if column in INTEGER_COLUMNS:
        return lenient_int(value).isNotNull()
    if column in FLAG_COLUMNS:
        return value.isin("0", "1")
    if column in ONE_DECIMAL_COLUMNS:
        return value.rlike("^[0-9]+\\.[0-9]$")
    return F.lit(True)


def profile_table(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per column, with counts of zero if the table is empty."""
    pairs = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("p"))
    counts = pairs.groupBy("p.column_name", "p.value").agg(F.count(F.lit(1)).alias("n"))
    value, marker = F.col("value"), F.col("value") == MARKER
    valid = F.coalesce(*[F.when(F.col("column_name") == c, parses(c, value)) for c in columns])

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    found = counts.groupBy("column_name").agg(
        F.sum("n").alias("rows"), rows_where(value.isNull()).alias("nulls"), rows_where(marker).alias("markers"),
        F.count("value").alias("distinct_values"), rows_where(~marker & ~valid).alias("unparsed"))
    names = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    numbers = ["rows", "nulls", "markers", "distinct_values", "unparsed"]
    return names.join(found, "column_name", "left").select(
        F.lit(table).alias("table_name"), "column_name", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in numbers])


def profile_raw_dumps(spark: SparkSession, root) -> DataFrame:
    """Rows, NULLs, missing markers, distinct values and unparsable values per raw dump column."""
    raw = root if isinstance(root, RawTables) else RawTables(spark, root)
    parts = [profile_table(raw[t], t, cols) for t, cols in DUMP_COLUMNS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
