"""Writing result tables.

Every write either replaces a table or appends to it; a replaced table is
read back so that later stages start from stored data, not from the whole
lineage (which also makes a lost executor cheap to recover from).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored rows.

    With ``partition_by`` the table is laid out by those columns, so a reader
    of one product line touches only its folder.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path).select(*df.columns)


def read_table(
    spark: SparkSession,
    path: str,
    columns: list[str] | None = None,
    fmt: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read a stored table, with its columns in the given order (partition columns move last on disk).

    Only a table with a given ``schema`` can be read when it has no rows.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    stored = reader.format(fmt).load(path)
    return stored.select(*columns) if columns else stored


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append ``df`` to the table at ``path``, aligning columns by name, not by position."""
    try:
        df = df.select(*df.sparkSession.read.format(fmt).load(path).columns)
    except AnalysisException as error:  # no table, or one without rows
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    df.write.mode("append").format(fmt).save(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; other partitions keep their rows.

    The dynamic mode is set on this write only, so concurrent writes of the
    session keep their own overwrite semantics.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format(fmt)
        .partitionBy(*partition_by)
        .save(path)
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored at ``path``, with rows or without."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the last write of the table at ``path`` went through to its end."""
    return table_exists(spark, f"{path}/_SUCCESS")
