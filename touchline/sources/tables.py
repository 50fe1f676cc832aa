"""Reading the CRM input tables with their declared types."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.lookup import to_key
from touchline.sources.schemas import INPUT_SCHEMAS

TABLE_NAMES: tuple[str, ...] = tuple(INPUT_SCHEMAS)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns of ``schema`` from ``df``, cast to the declared types.

    Only the declared columns are kept, so a later projection prunes the
    Parquet scan down to the columns it really needs. A column missing from
    the input is an error rather than a silent NULL.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input lacks declared columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        source = df.schema[f.name].dataType
        if source != f.dataType:
            # Ids stored as text or fractions go through decimal(18,0), so '12.0' reads as 12.
            text_id = isinstance(f.dataType, T.LongType) and isinstance(source, (T.StringType, T.DecimalType, T.DoubleType, T.FloatType))
            c = to_key(c) if text_id else c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def scan_table(spark: SparkSession, path: str, schema: T.StructType, infer_schema: bool = False) -> DataFrame:
    """Read one Parquet table at ``path`` with the declared ``schema``.

    The table's own columns are looked up first, because the reader would fill a missing
    column with NULLs. ``infer_schema`` also takes the table's own types and casts them (for
    files written with other physical types).
    """
    found = spark.read.parquet(path)
    if infer_schema or not {f.name for f in schema.fields} <= set(found.columns):
        return conform(found, schema)
    return conform(spark.read.schema(schema).parquet(path), schema)


def files_version(spark: SparkSession, folder: str) -> str:
    """A digest of the names, sizes and times of all files of the input tables in ``folder``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, listing = [], files.listFiles(path, True)
    while listing.hasNext():
        status = listing.next()
        name = status.getPath().toString()
        if any(f"/{table}" in name for table in TABLE_NAMES):
            found.append(f"{name} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


class CrmTables:
    """The twelve CRM inputs of the attribution job, as lazy DataFrames.

    A table is read on first access, so a job that needs three tables never
    touches the other nine.
    """

    def __init__(self, **sources: DataFrame | Callable[[], DataFrame]):
        unknown = set(sources) - set(TABLE_NAMES)
        if unknown:
            raise ValueError(f"unknown tables {sorted(unknown)}")
        missing = set(TABLE_NAMES) - set(sources)
        if missing:
            raise ValueError(f"missing tables {sorted(missing)}")
        # Which state of the stored files the tables are read from; None if that isn't known.
        self.version: str | None = None
        self._sources = dict(sources)
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._frames:
            src = self._sources[name]
            self._frames[name] = src if isinstance(src, DataFrame) else src()
        return self._frames[name]

    @classmethod
    def load(cls, spark: SparkSession, root: str, fmt: str = "parquet", infer_schema: bool = False) -> "CrmTables":
        """Tables stored as ``root/<name>.parquet`` (or ``root/<name>`` in another format)."""
        base = root.rstrip("/")

        def reader(name: str) -> Callable[[], DataFrame]:
            schema = INPUT_SCHEMAS[name]
            if fmt == "parquet":
                return lambda: scan_table(spark, f"{base}/{name}.parquet", schema, infer_schema)
            return lambda: conform(spark.read.format(fmt).load(f"{base}/{name}"), schema)

        tables = cls(**{name: reader(name) for name in TABLE_NAMES})
        tables.version = files_version(spark, base)
        return tables

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str, names: Mapping[str, str] | None = None) -> "CrmTables":
        """Tables of a catalog database, e.g. a metastore schema.

        ``names`` gives the full names of tables that live elsewhere or are called otherwise.
        """
        full = {name: f"{database}.{name}" for name in TABLE_NAMES} | dict(names or {})
        return cls(**{name: (lambda n=name: conform(spark.table(full[n]), INPUT_SCHEMAS[n])) for name in full})

    def replace(self, **frames: DataFrame) -> "CrmTables":
        """A copy with some tables swapped, e.g. for an incremental slice."""
        current = {name: self._frames.get(name, self._sources[name]) for name in TABLE_NAMES}
        current.update(frames)
        return CrmTables(**current)
