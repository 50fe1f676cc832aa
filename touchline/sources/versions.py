"""Stored tables that change together, in one step.

A change writes new files only and then adds one small version file, which lists the folders
that make up each table. Readers take the latest version, so during a change and after a stop
in the middle they see all tables as they were before. Tables are cut into parts (buckets), and
a change replaces only the parts it names. Folders of earlier versions stay, for readers that
still use them; remove them by the retention rules of the storage.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The column that says which part a row belongs to; it is a folder name on disk.
PART = "part"


class VersionedTables:
    """The tables under ``root``, in their latest version or an earlier one. ``number`` is -1 if there is none."""

    def __init__(self, spark: SparkSession, root: str, number: int | None = None) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.number, self._tables = -1, {}
        files, folder = self._files(f"{self.root}/_versions")
        if files.exists(folder):
            names = [status.getPath().getName() for status in files.listStatus(folder)]
            numbers = [int(name.removesuffix(".json")) for name in names if name.endswith(".json") and name[0] != "."]
            if numbers:
                self.number = max(numbers) if number is None else number
                stream = files.open(self._path(f"{self.root}/_versions/{self.number}.json"))
                self._tables = json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
                stream.close()

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(name)

    def _files(self, name: str):
        path = self._path(name)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, parts: Iterable[int] | None = None) -> DataFrame:
        """The table, or some parts of it."""
        return self._read(self._tables[name], parts)

    def _read(self, table: dict, parts: Iterable[int] | None) -> DataFrame:
        schema, stored = StructType.fromJson(table["schema"]), table["parts"]
        wanted = stored if parts is None else {str(p) for p in parts} & set(stored)
        folders = [f"{self.root}/{stored[p]}" for p in sorted(wanted)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def change(self) -> Change:
        """A change on top of this version."""
        return Change(self)


class Change:
    """New parts of some tables, which nobody sees before ``commit``."""

    def __init__(self, tables: VersionedTables) -> None:
        self.tables = tables
        self._new = dict(tables._tables)

    def read(self, name: str, parts: Iterable[int] | None = None) -> DataFrame:
        """The table as it will be after the change."""
        return self.tables._read(self._new[name], parts)

    def replace(self, name: str, rows: DataFrame, parts: Iterable[int] | None = None) -> list[int]:
        """Put ``rows``, with their column PART, in place of the given parts, or of the whole table.

        Returns the parts that hold the new rows.
        """
        folder = f"{name}/{uuid.uuid4().hex}"
        full = f"{self.tables.root}/{folder}"
        # Tasks get about equal shares, however the rows are spread over the parts.
        rows.hint("rebalance", PART).write.partitionBy(PART).parquet(full)
        files, path = self.tables._files(full)
        stored = [status.getPath().getName() for status in files.listStatus(path) if status.isDirectory()]
        kept = {} if parts is None else {k: v for k, v in self._new[name]["parts"].items() if int(k) not in set(parts)}
        self._new[name] = {
            "schema": StructType([f for f in rows.schema if f.name != PART]).jsonValue(),
            "parts": kept | {part.partition("=")[2]: f"{folder}/{part}" for part in stored},
        }
        return [int(part.partition("=")[2]) for part in stored]

    def commit(self, number: int) -> VersionedTables:
        """Make the new parts the version ``number``. It must be higher than the latest one."""
        if number <= self.tables.number:
            raise ValueError(f"version {number} is not later than {self.tables.number}")
        target = f"{self.tables.root}/_versions/{number}.json"
        files, path = self.tables._files(f"{self.tables.root}/_versions/.{number}-{uuid.uuid4().hex}")
        out = files.create(path)
        out.write(bytearray(json.dumps(self._new).encode()))
        out.close()
        # Renaming never replaces a file, so of two writers only one succeeds.
        if not files.rename(path, self.tables._path(target)):
            raise ValueError(f"version {number} was written by someone else")
        return VersionedTables(self.tables.spark, self.tables.root)


def part_of(*keys: str, parts: int) -> Column:
    """The part, from 0 to ``parts`` - 1, of rows with these keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int").alias(PART)
