"""Small hand-built CRM inputs for tests (all names and ids are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from touchline.sources.schemas import INPUT_SCHEMAS
from touchline.sources.tables import TABLE_NAMES, CrmTables


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def tables_from_rows(spark: SparkSession, **rows: list[tuple]) -> CrmTables:
    """CrmTables whose tables hold the given rows (missing tables are empty)."""
    frames = {}
    for name in TABLE_NAMES:
        frames[name] = spark.createDataFrame(rows.get(name, []), INPUT_SCHEMAS[name])
    return CrmTables(**frames)
