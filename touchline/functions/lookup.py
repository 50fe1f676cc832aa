"""Small column helpers: money, id casts and typed NULLs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_money(c: Column | str, precision: int = 25) -> Column:
    """Amount rounded half-up to cents, as ``decimal(precision, 2)``."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(f"decimal({precision},2)")


def to_key(c: Column | str) -> Column:
    """Id cast to ``bigint``; text or fractional ids go through ``decimal(18,0)`` first."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("decimal(18,0)").cast("bigint")


def null_typed(dtype: str) -> Column:
    """A typed NULL for padding a column."""
    return F.lit(None).cast(dtype)
