"""Row-multiset comparison of a Spark DataFrame with a DuckDB query result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

_DUCK_TO_SPARK = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE": "double",
    "DATE": "date",
    "BOOLEAN": "boolean",
}


def _norm(v, digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, round(v, digits))
    if isinstance(v, decimal.Decimal):
        return (1, round(float(v), digits))
    if isinstance(v, (dt.datetime, dt.date)):
        return (1, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x, digits) for x in v))
    return (1, v)


def duck_type(t: str) -> str:
    t = str(t)
    if t.startswith("DECIMAL"):
        return "decimal" + t[len("DECIMAL"):].replace(" ", "")
    if t.endswith("[]"):
        return f"array<{duck_type(t[:-2])}>"
    return _DUCK_TO_SPARK.get(t, t)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, con, sql: str, digits: int = 6, check_types: bool = True) -> int:
    """Assert that ``df`` and the DuckDB result of ``sql`` hold the same rows and columns."""
    rel = con.sql(sql)
    duck_cols = rel.columns
    assert df.columns == duck_cols, f"columns differ: {df.columns} vs {duck_cols}"
    if check_types:
        spark_types = [f.dataType.simpleString() for f in df.schema.fields]
        duck_types = [duck_type(t) for t in rel.types]
        assert spark_types == duck_types, f"types differ: {spark_types} vs {duck_types}"
    mine = sorted(tuple(_norm(v, digits) for v in r) for r in rows_of(df))
    theirs = sorted(tuple(_norm(v, digits) for v in r) for r in rel.fetchall())
    assert len(mine) == len(theirs), f"row counts differ: {len(mine)} vs {len(theirs)}"
    if mine != theirs:
        extra = [r for r in mine if r not in set(theirs)][:5]
        missing = [r for r in theirs if r not in set(mine)][:5]
        raise AssertionError(f"rows differ; only in Spark: {extra}; only in SQL: {missing}")
    return len(mine)
