"""The history of a table that arrives as a full dump every day.

A version of a row lasts from the day it first appears until the day on which it has
changed or gone. What is current lies in one table, which each day's dump is joined
with once; versions that ended lie in a table for each day, which is never written
again. So a day costs as much as its dump, however long the history is.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmgrid.plans.common import one_row_per
from filmgrid.sources.warehouse import Warehouse

LAYER = "history"


def _ended(table: str, day: dt.date | str) -> str:
    return f"{table}_ended_{day}"


def applied_days(warehouse: Warehouse, table: str) -> list[str]:
    """The days whose dumps the history holds, in order."""
    start = _ended(table, "")
    return [n.removeprefix(start) for n in warehouse.names(LAYER) if n.startswith(start)]


def apply_day(warehouse: Warehouse, table: str, dump: DataFrame, key: str, day: dt.date | str) -> None:
    """Brings the history of ``table`` to ``day``, whose full dump is ``dump``.

    Rows are versions of one thing if they are equal in ``key``; of several such rows in
    one dump the greatest counts. All columns are compared, NULL equals NULL. A row that
    comes back after a day without it starts a new version, even if it is unchanged.

    Days are applied in order. The last one can be applied again: it is taken back first,
    so the same dump changes nothing and a corrected one takes its place.
    """
    day = str(day)
    last = max(applied_days(warehouse, table), default="")
    if day < last:
        raise ValueError(f"{table} has been brought to {last}; {day} comes too late")
    columns = [c for c in dump.columns if c != key]
    now = one_row_per(dump, key).select(key, F.struct(*columns).alias("now"))
    date = F.lit(day).cast("date")
    if last:
        seen = warehouse.pinned()
        before = seen.read(LAYER, f"{table}_current")
        if day == last:
            before = before.where(F.col("valid_from") < date).unionByName(seen.read(LAYER, _ended(table, day)).drop("valid_to"))
    else:
        before = dump.where("false").withColumn("valid_from", date)
    both = before.select(key, "valid_from", F.struct(*columns).alias("before")).join(now, key, "full_outer")
    # NULL on one side means that the row is new, or has gone.
    same = F.col("before").isNotNull() & F.col("before").eqNullSafe(F.col("now"))
    current = both.where("now is not null").select(key, "now.*", F.when(same, F.col("valid_from")).otherwise(date).alias("valid_from"))
    ended = both.where(F.col("before").isNotNull() & ~same).select(key, "before.*", "valid_from", date.alias("valid_to"))
    written = {f"{table}_current": current, _ended(table, day): ended}
    warehouse.commit({(LAYER, name): warehouse.write(df, LAYER, name) for name, df in written.items()})


def versions(warehouse: Warehouse, table: str) -> DataFrame:
    """All versions of all rows, with valid_from, valid_to (NULL: still valid) and is_current."""
    seen = warehouse.pinned()
    ended = [seen.read(LAYER, _ended(table, day)) for day in applied_days(seen, table)]
    current = seen.read(LAYER, f"{table}_current").withColumn("valid_to", F.lit(None).cast("date"))
    return reduce(DataFrame.unionByName, ended, current).withColumn("is_current", F.col("valid_to").isNull())


def title_history(warehouse: Warehouse) -> DataFrame:
    """Every version of every title: its name, year and genres as they stood in the dumps, and the days it was valid."""
    return versions(warehouse, "title_basics").select(
        F.col("tconst").alias("title_id"), F.col("primaryTitle").alias("primary_title"),
        F.col("startYear").alias("start_year"), "genres", "valid_from", "valid_to", "is_current")
