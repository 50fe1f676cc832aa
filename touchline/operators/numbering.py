"""Gapless global row numbering without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition sends every row to
one task. Here the rows are range-partitioned on the ordering, sorted inside
each partition and numbered locally; the partition sizes (one number per
partition) give each partition its starting offset. The locally numbered
rows are stored once in the shared checkpoint folder, so that the sizes and
the local numbers come from the same run.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def gapless_row_numbers(
    df: DataFrame,
    order: list[Column],
    id_col: str,
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering all rows ``start, start+1, ...`` in ``order``.

    Rows tied on every ordering column get consecutive numbers in an
    unspecified order, as with ``row_number``.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    local = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _LOCAL_BITS)
    )
    local = materialize(local, "numbering")
    # One count per partition: a list as long as the partition count, not the data.
    sizes = dict(local.groupBy("_part").count().collect())
    parts = sorted(sizes)
    starts = [0, *accumulate(sizes[p] for p in parts)][:-1]
    if not parts:
        return local.withColumn(id_col, F.lit(start).cast("long")).drop("_part", "_local")
    offsets = F.create_map(*[F.lit(x) for p, o in zip(parts, starts) for x in (p, o)])
    number = F.lit(start).cast("long") + offsets[F.col("_part")].cast("long") + F.col("_local")
    return local.withColumn(id_col, number).drop("_part", "_local")
