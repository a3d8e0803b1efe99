"""Tables whose changes appear all at once, and whose number of folders stays small.

A root folder holds several tables and a manifest.  Each version in the manifest names the
data folders that make up every table.  A writer first puts new rows into fresh
folders and then adds one version, a single small file that is moved into place in one step.  A
writer that stops earlier leaves folders that no version names, so no reader sees them.

Eight folders of one size are merged into one of the next size in the course of a commit.
After n commits a table has fewer than 8 folders for each of its log8(n) sizes, and
each row has been rewritten log8(n) times.  Merged folders stay on disk for readers of earlier
versions; nothing is deleted here.

One writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainbook.session import read_parquet_if_exists

SCHEMA = "number long, bound string, tables map<string, array<string>>, schemas map<string, string>"
MERGED_AT_ONCE = 8


@dataclass(frozen=True)
class Version:
    """``bound`` says how far the input was taken; folders are named ``table/size-id``."""

    number: int = 0
    bound: str | None = None
    tables: Mapping[str, list[str]] = field(default_factory=dict)
    schemas: Mapping[str, str] = field(default_factory=dict)


class VersionedTables:
    """The tables below ``root``.

    ``write(rows, path)`` writes a folder, and ``merge(name, rows)`` combines the rows of several
    folders of one table; by default they are kept as they are.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        write: Callable[[DataFrame, str], None] = lambda rows, path: rows.write.parquet(path),
        merge: Callable[[str, DataFrame], DataFrame] = lambda name, rows: rows,
    ) -> None:
        self.spark, self.root, self._write, self._merge = spark, root, write, merge

    def latest(self) -> Version:
        manifest = read_parquet_if_exists(self.spark, f"{self.root}/_versions", SCHEMA)
        last = None if manifest is None else manifest.orderBy(F.desc("number")).first()
        return Version() if last is None else Version(*last)

    def read(self, name: str, version: Version | None = None) -> DataFrame | None:
        """The rows of a table as of ``version``, by default the latest; None before its first commit."""
        version = version or self.latest()
        folders = version.tables.get(name)
        return self._merge(name, self._rows(folders, version.schemas[name])) if folders else None

    def commit(self, changes: Mapping[str, DataFrame], bound: str) -> Version:
        """Add the rows of ``changes`` to their tables and record ``bound``, all in one step."""
        before = self.latest()
        tables, schemas = dict(before.tables), dict(before.schemas)
        for name, rows in changes.items():
            schemas[name] = rows.schema.json()
            folders = [*tables.get(name, []), self._put(name, 0, rows)]
            while len({_size(f) for f in folders[-MERGED_AT_ONCE:]}) == 1 and len(folders) >= MERGED_AT_ONCE:
                merged = self._merge(name, self._rows(folders[-MERGED_AT_ONCE:], schemas[name]))
                folders[-MERGED_AT_ONCE:] = [self._put(name, _size(folders[-1]) + 1, merged)]
            tables[name] = folders
        after = Version(before.number + 1, bound, tables, schemas)
        row = self.spark.createDataFrame([(after.number, after.bound, tables, schemas)], SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/_versions")
        return after

    def _rows(self, folders: list[str], schema: str) -> DataFrame:
        # A folder without rows may hold no file to take the columns from.
        columns = StructType.fromJson(json.loads(schema))
        # Each folder may be partitioned, so each is read as a table of its own.
        parts = [self.spark.read.schema(columns).parquet(f"{self.root}/{f}").select(*columns.names) for f in folders]
        return reduce(DataFrame.union, parts)

    def _put(self, name: str, size: int, rows: DataFrame) -> str:
        folder = f"{name}/{size}-{uuid.uuid4().hex}"
        self._write(rows, f"{self.root}/{folder}")
        return folder


def _size(folder: str) -> int:
    return int(folder.rsplit("/", 1)[1].split("-")[0])
