"""Where tables live: the given raw tables, and the warehouse jobs write to.

Tables are Parquet folders.  Each write of a table goes to a new folder through
Spark's file commit protocol, so a failed or repeated task never leaves partial
rows behind and a rerun gives the same table.
"""

from __future__ import annotations

import json
import threading
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LOOKUPS = ("regions", "languages", "title_variant_pattern_map")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class RawTables:
    """The raw dump tables and lookups stored as one Parquet folder per table.

    ``tables`` may supply some tables as DataFrames directly (for example
    rows a test builds); the others are read from ``root``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = dict(tables or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.root is None:
                raise KeyError(f"table {name} was not given")
            self._cache[name] = self.spark.read.parquet(table_path(self.root, name))
        return self._cache[name]


class ContractError(ValueError):
    """A table's column names or types differ from its declared schema."""


def enforce_contract(df: DataFrame, schema: StructType, extra: list[str] | None = None) -> DataFrame:
    """Returns ``df`` with the declared columns in declared order, or raises.

    Names and data types must match exactly; nullability is tested later by
    the data checks, not here.  ``extra`` names columns (such as lineage)
    that follow the declared ones.
    """
    extra = extra or []
    want = {f.name: f.dataType for f in schema.fields}
    have = {f.name: f.dataType for f in df.schema.fields}
    wanted_names = list(want) + extra
    missing = [n for n in wanted_names if n not in have]
    unexpected = [n for n in have if n not in wanted_names]
    wrong = [f"{n}: {have[n].simpleString()} != {t.simpleString()}" for n, t in want.items()
             if n in have and have[n] != t]
    if missing or unexpected or wrong:
        raise ContractError(f"schema mismatch: missing={missing} unexpected={unexpected} wrong={wrong}")
    return df.select(*wanted_names)


#: Local disks, unlike shared storage, can't refuse to rename onto a file that appears meanwhile.
_adding = threading.Lock()


class Warehouse:
    """Parquet tables under one root folder, grouped in layers (raw, lookup, canonical).

    ``write`` puts a new version of a table into a folder of its own, which nobody reads
    yet. ``commit`` makes any number of such versions current at once, by adding a release:
    a small file that names the current version of every table. So readers see all tables
    of one release, tables can be replaced while others read them, and a failed write
    changes nothing. Two commits at a time don't lose each other's tables: the later one
    starts from the earlier one's release.

    ``pinned`` gives a view that stays on the release of that moment. Old versions are
    kept; ``old_versions`` lists the folders that can go once nothing reads them.

    Without an explicit root, the tables go under the session's warehouse
    folder, which a cluster points at shared storage.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, release: int | None = None):
        self.spark = spark
        if root is None:
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/filmgrid"
        self.root = root.rstrip("/")
        self.release = release
        self._pin = None if release is None else (release, self._tables_of(release))

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _hadoop(self, path: str):
        """Hadoop's classes, the path as one of them, and its file system."""
        context = self.spark.sparkContext
        place = context._jvm.org.apache.hadoop.fs.Path(path)
        return context._jvm.org.apache.hadoop.fs, place, place.getFileSystem(context._jsc.hadoopConfiguration())

    def _release_path(self, release: int) -> str:
        return f"{self.root}/_releases/{release:010d}.json"

    def _tables_of(self, release: int) -> dict[str, str]:
        """The version folder of each table (layer/name) in a release; release 0 is the empty warehouse."""
        if not release:
            return {}
        _, place, fs = self._hadoop(self._release_path(release))
        file = fs.open(place)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8"))
        finally:
            file.close()

    def _current(self) -> tuple[int, dict[str, str]]:
        if self._pin:
            return self._pin
        _, folder, fs = self._hadoop(f"{self.root}/_releases")
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        newest = max((int(n[:10]) for n in names if n[:10].isdigit()), default=0)
        return newest, self._tables_of(newest)

    def _add_release(self, release: int, tables: dict[str, str]) -> bool:
        """Writes a release file, whole or not at all; False if there is one of that number."""
        hadoop, draft, fs = self._hadoop(f"{self.root}/_releases/_{uuid.uuid4().hex}")
        file = fs.create(draft, False)
        file.write(bytearray(json.dumps(tables, indent=1, sort_keys=True).encode()))
        file.close()
        context = self.spark.sparkContext
        files = hadoop.FileContext.getFileContext(draft.toUri(), context._jsc.hadoopConfiguration())
        keep = context._gateway.new_array(hadoop.Options.Rename, 1)
        keep[0] = hadoop.Options.Rename.NONE
        try:
            with _adding:
                files.rename(draft, hadoop.Path(self._release_path(release)), keep)
        except Py4JJavaError as err:
            fs.delete(draft, False)
            if "FileAlreadyExistsException" in str(err.java_exception):
                return False
            raise
        return True

    def write(self, df: DataFrame, layer: str, name: str) -> str:
        """Writes a new version of a table, which isn't current yet, and returns its folder."""
        version = f"{self.path(layer, name)}/v-{uuid.uuid4().hex}"
        df.write.parquet(version)
        return version

    def commit(self, versions: dict[tuple[str, str], str]) -> Warehouse:
        """Makes written versions, by (layer, name), current all at once. Returns a view of the release that they are in."""
        new = {f"{layer}/{name}": version.rsplit("/", 1)[1] for (layer, name), version in versions.items()}
        latest = Warehouse(self.spark, self.root)
        while True:
            number, tables = latest._current()
            if latest._add_release(number + 1, tables | new):
                return Warehouse(self.spark, self.root, number + 1)

    def pinned(self) -> Warehouse:
        """A view of the newest release, which later commits don't change."""
        return self if self._pin else Warehouse(self.spark, self.root, self._current()[0])

    def replace(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Writes a new version of the table, makes it current and returns it read back from storage."""
        version = self.write(df, layer, name)
        self.commit({(layer, name): version})
        return self.spark.read.parquet(version)

    def read(self, layer: str, name: str) -> DataFrame:
        version = self._current()[1].get(f"{layer}/{name}")
        if version is None:
            raise FileNotFoundError(f"no table {layer}/{name} in {self.root}")
        return self.spark.read.parquet(f"{self.path(layer, name)}/{version}")

    def names(self, layer: str) -> list[str]:
        """The tables of a layer, sorted."""
        return sorted(t.split("/", 1)[1] for t in self._current()[1] if t.startswith(f"{layer}/"))

    def exists(self, layer: str, name: str) -> bool:
        return f"{layer}/{name}" in self._current()[1]

    def old_versions(self, layer: str, name: str) -> list[str]:
        """Folders of all complete versions but the current one."""
        hadoop, folder, fs = self._hadoop(self.path(layer, name))
        found = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        current = self._current()[1].get(f"{layer}/{name}")
        paths = [f"{self.path(layer, name)}/{n}" for n in sorted(found) if n.startswith("v-") and n != current]
        return [p for p in paths if fs.exists(hadoop.Path(f"{p}/_SUCCESS"))]
