"""Bounded random samples of labelled rows, for fitting models on the Spark driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType
from pyspark.sql.window import Window

# Texts that each group gets at least, if it has them, however long they are.
FEWEST = 100


def _of_each_group(rows: DataFrame, group: str, shares: list[tuple[object, float]], most: int, *hashed: str) -> DataFrame:
    """The given share of each group's rows, ``most`` at most, chosen by a hash that stays as the column ``place``."""
    schema = StructType([rows.schema[group], StructField("share", DoubleType())])
    chosen = rows.join(F.broadcast(rows.sparkSession.createDataFrame(shares, schema)), group)
    # The share of all 64-bit hashes, so that no group is too large to get its rows.
    chosen = chosen.withColumn("place", F.xxhash64(*hashed, F.lit(7)))
    chosen = chosen.where(F.col("place").cast("double") <= F.col("share") * 2.0**64 - 2.0**63)
    order = Window.partitionBy(group).orderBy("place")
    return chosen.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= most)


def bounded_rows(rows: DataFrame, group: str, per_group: int) -> DataFrame:
    """About ``per_group`` rows of every group, never more than twice that; the same for the same table."""
    sizes = rows.where(F.col(group).isNotNull()).groupBy(group).count().collect()
    shares = [(r[group], min(1.0, per_group / r["count"])) for r in sizes]
    return _of_each_group(rows, group, shares, 2 * per_group, *rows.columns).select(*rows.columns)


def bounded_sample(rows: DataFrame, group: str, key: str, per_group: int, total_chars: float = float("inf")) -> DataFrame:
    """About ``per_group`` rows of every group, never more than twice that.

    The column ``text`` of the sample has about ``total_chars`` characters at most, of which
    each group may use an equal part. Of a text longer than a FEWEST-th of that part, a passage
    of this length is taken from a random place. Rows are chosen by a hash of ``key`` and ``text``, so the
    same table gives the same sample.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("n"), F.sum(F.char_length("text")).alias("chars"))
    sizes = sizes.where(F.col(group).isNotNull()).collect()
    if not sizes:
        return rows.limit(0)
    part = total_chars / len(sizes)
    longest = max(1, int(min(part / FEWEST, 2**31 - 1)))
    shares = [(r[group], min(1.0, per_group / r["n"], part / max(1, min(r["chars"] or 0, r["n"] * longest)))) for r in sizes]
    chosen = _of_each_group(rows, group, shares, 2 * per_group, key, "text")
    start = F.pmod("place", F.greatest(F.char_length("text") - longest + 1, F.lit(1))).cast("int") + 1
    return chosen.withColumn("text", F.substr("text", start, F.lit(longest))).select(*rows.columns)
