"""Raw dump layout: column lists, the TSV reader, the landing folder and lineage.

A dump is a gzipped, tab-separated text file with a header.  Every column is
text: ``\\N`` stays literal (the canonical builders clear it column by column)
and an empty field reads as NULL.  Loading adds three lineage columns.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import StringType, StructField, StructType

# Columns of the seven dumps, in file order, as named by their headers.
DUMP_COLUMNS: dict[str, list[str]] = {
    "name_basics": ["nconst", "primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles"],
    "title_akas": ["titleId", "ordering", "title", "region", "language", "types", "attributes", "isOriginalTitle"],
    "title_basics": ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear",
                     "runtimeMinutes", "genres"],
    "title_crew": ["tconst", "directors", "writers"],
    "title_episode": ["tconst", "parentTconst", "seasonNumber", "episodeNumber"],
    "title_principals": ["tconst", "ordering", "nconst", "category", "job", "characters"],
    "title_ratings": ["tconst", "averageRating", "numVotes"],
}

DATASETS = tuple(DUMP_COLUMNS)


def dump_file_name(dataset: str) -> str:
    """File name of a dataset's dump: ``title_basics`` -> ``title.basics.tsv.gz``."""
    return dataset.replace("_", ".") + ".tsv.gz"


def dump_schema(dataset: str) -> StructType:
    """All-text schema of a dump, so nothing is inferred or cast on read."""
    return StructType([StructField(c, StringType(), True) for c in DUMP_COLUMNS[dataset]])


@dataclass(frozen=True)
class Lineage:
    """One run's lineage values, stamped on every raw and canonical row."""

    snapshot_date: _dt.date = _dt.date(2026, 3, 2)
    ingested_at: _dt.datetime = _dt.datetime(2026, 3, 2, tzinfo=_dt.timezone.utc)
    snapshot_try: int = 1

    @classmethod
    def of(cls, snapshot_date=None, ingested_at=None, snapshot_try: int = 1) -> "Lineage":
        d = snapshot_date or cls.snapshot_date
        if isinstance(d, str):
            d = _dt.date.fromisoformat(d)
        ts = ingested_at or _dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc)
        if isinstance(ts, str):
            ts = _dt.datetime.fromisoformat(ts)
        if ts.tzinfo is None:
            ts = ts.replace(tzinfo=_dt.timezone.utc)
        return cls(d, ts, int(snapshot_try))


LINEAGE_COLUMNS = ["snapshot_date", "ingested_at_timestamp", "snapshot_try"]


def stamp_lineage(df: DataFrame, lineage: Lineage) -> DataFrame:
    """Adds the three typed lineage columns, equal on every row."""
    return df.withColumns(
        {
            "snapshot_date": F.lit(lineage.snapshot_date).cast("date"),
            "ingested_at_timestamp": F.lit(lineage.ingested_at).cast("timestamp"),
            "snapshot_try": F.lit(lineage.snapshot_try).cast("int"),
        }
    )


def read_tsv(spark: SparkSession, path: str, dataset: str, keep_quotes: bool = False) -> DataFrame:
    """Reads a dump (or a folder of dump parts) with its all-text schema.

    The dumps do not quote fields, so quoting is off by default: a field that
    opens with an unclosed ``"`` is read intact instead of swallowing the rest
    of its line.  ``keep_quotes=True`` restores the CSV reader's default
    quoting.  White space is kept; an empty field reads as NULL.
    """
    reader = (
        spark.read.schema(dump_schema(dataset))
        .option("sep", "\t")
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if not keep_quotes:
        reader = reader.option("quote", "")
    return reader.csv(path)


def write_tsv(df: DataFrame, path: str) -> None:
    """Writes rows as gzipped TSV parts with a header and no quoting.

    The inverse of :func:`read_tsv`: NULL becomes an empty field and text is
    written as it is.  Values holding a tab or a line break cannot be written
    this way, as in the dumps themselves.
    """
    (
        df.write.mode("overwrite")
        .option("sep", "\t")
        .option("header", True)
        .option("quote", "")
        .option("escapeQuotes", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("compression", "gzip")
        .csv(path)
    )


def landing_dump_path(root: str, dataset: str, snapshot_date) -> str:
    """One dataset's dump for one UTC day, in a folder named by the zero-padded day.

    The day comes from ``snapshot_date``, never from the clock.
    """
    if isinstance(snapshot_date, str):
        snapshot_date = _dt.date.fromisoformat(snapshot_date)
    d = snapshot_date
    return f"{root.rstrip('/')}/{dataset}/year={d.year:04d}/month={d.month:02d}/day={d.day:02d}/{dump_file_name(dataset)}"


def scan_landing_snapshot(spark: SparkSession, root: str, dataset: str, snapshot_date) -> DataFrame:
    """Rows of one dataset's dump for one day from the landing layout.

    Only the dump of that name is read, whatever else its folder holds; if it
    is missing, this raises instead of giving an empty result.
    """
    path = landing_dump_path(root, dataset, snapshot_date)
    try:
        return read_tsv(spark, path, dataset)
    except AnalysisException as err:
        raise FileNotFoundError(f"no dump of {dataset} for {snapshot_date}: {path}") from err
