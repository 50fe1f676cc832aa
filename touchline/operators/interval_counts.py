"""Count timed points that fall strictly between two times, per key, without a range join.

A range join of rows against points of the same key costs rows x points for
every key, which explodes for very active customers. Instead each bound is
turned into a rank: the points after the lower bound, less those at or after
the upper one. A running sum over the key's times, latest first, gives both.

* Most keys have few rows and points. They are shuffled once, by key, and
  the same partitions serve the running sum and the merge of identical rows.
* A busy key would hold up one task. Its ranks are prefix sums in two levels,
  so that no window holds a whole key: per (key, minute bucket) totals, with a
  running sum over the buckets (bounded by the number of minutes the data
  spans, not by volume), and inside a bucket a running sum over the distinct
  times. There, points are pre-aggregated to (key, time, weight) first, so
  bursts of identical times (midnight batches) cost one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import materialize

# Tie ranks at equal times: an upper bound sorts before the points, a lower bound after.
_UPPER, _POINT, _LOWER = 0, 1, 2
# Keys with more rows and points than this are counted in two levels.
BUSY = 10_000


def _minute_bucket(t: Column) -> Column:
    # Minutes since 1970-01-01 read from the zone-less fields, so it is monotone in t.
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 1440 + F.hour(t) * 60 + F.minute(t)


def count_points_between(
    rows: DataFrame,
    points: DataFrame,
    keys: list[str],
    lo: str,
    hi: str,
    point_time: str,
    out: str,
    busy: int = BUSY,
) -> DataFrame:
    """One row per distinct row of ``rows`` with ``out`` = copies x points strictly between its bounds.

    A point counts for a row when it has equal ``keys`` and
    ``lo < point_time < hi``; a NULL ``hi`` means no upper bound, a NULL
    ``lo`` or key gives 0. Repeated point rows count each time. Identical
    input rows merge into one whose count is the sum of theirs.

    Keys with more than ``busy`` rows and points are spread over many tasks. They are looked
    up first, which reads the keys of both inputs once more. There is at most one such key
    for every ``busy`` rows and points, so their list is broadcast.
    """
    key_ok = F.lit(True)
    for k in keys:
        key_ok = key_ok & F.col(k).isNotNull()
    valid = key_ok & F.col(lo).isNotNull()
    good = rows.filter(valid)
    timed = points.filter(key_ok & F.col(point_time).isNotNull()).select(*keys, F.col(point_time).alias("_t"))
    sizes = good.select(*keys).union(timed.select(*keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    crowded = materialize(sizes.filter(F.col("_size") > busy).select(*keys), "busy-keys")

    few, many = (good, timed), None
    if not crowded.isEmpty():
        few = [df.join(F.broadcast(crowded), keys, "left_anti") for df in (good, timed)]
        many = [df.join(F.broadcast(crowded), keys, "left_semi") for df in (good, timed)]
    # Equal rows have equal bounds, so a sum below 0 means that the upper bound comes first.
    total = F.greatest(F.sum("_part"), F.lit(0)).cast("bigint").alias(out)
    merge = lambda parts: parts.select(*rows.columns, "_part").groupBy(*rows.columns).agg(total)
    spread = rows.filter(~valid).withColumn("_part", F.lit(0).cast("long"))
    if many:
        spread = spread.unionByName(_count_by_minute(*many, keys, lo, hi))
    return merge(_count_by_key(*few, keys, lo, hi)).unionByName(merge(spread))


def _count_by_key(rows: DataFrame, timed: DataFrame, keys: list[str], lo: str, hi: str) -> DataFrame:
    """``rows`` once per bound, with the bound's part of the count in ``_part``; partitioned by ``keys``.

    Rows and points are shuffled as they are, and a row is repeated for its upper bound only afterwards.
    """
    others = [c for c in rows.columns if c not in (*keys, lo)]
    sent = rows.select(*keys, F.col(lo).alias("_t"), F.struct(*others).alias("_row"))
    null_row = F.lit(None).cast(sent.schema["_row"].dataType).alias("_row")
    together = sent.unionByName(timed.select(*keys, "_t", null_row)).repartition(*keys)

    end = lambda t, rank: F.struct(t.alias("t"), F.lit(rank).alias("rank"))
    lower, upper = end(F.col("_t"), _LOWER), end(F.col(f"_row.{hi}"), _UPPER)
    ends = F.when(F.col("_row").isNull(), F.array(end(F.col("_t"), _POINT)))
    ends = ends.when(F.col(f"_row.{hi}").isNull(), F.array(lower)).otherwise(F.array(lower, upper))
    events = together.select(*keys, "_t", "_row", F.explode(ends).alias("_end"))
    latest_first = Window.partitionBy(*keys).orderBy(F.desc("_end.t"), F.desc("_end.rank"))
    weight = F.when(F.col("_end.rank") == _POINT, 1).otherwise(0)
    events = events.withColumn("_n", F.sum(weight).over(latest_first.rowsBetween(Window.unboundedPreceding, 0)))
    part = F.when(F.col("_end.rank") == _LOWER, F.col("_n")).otherwise(-F.col("_n")).alias("_part")
    bounds = events.filter(F.col("_end.rank") != _POINT)
    return bounds.select(*keys, F.col("_t").alias(lo), *[F.col(f"_row.{c}").alias(c) for c in others], part)


def _count_by_minute(good: DataFrame, timed: DataFrame, keys: list[str], lo: str, hi: str) -> DataFrame:
    """``good`` once per bound, with the bound's part of the count in ``_part``; no task needs all of a key.

    Each row travels through the event stream once per bound and brings back a
    part of its count: the points before the upper bound, less those up to the
    lower one. The aggregation that merges identical rows also adds the parts,
    so rows need no join to meet their counts again.
    """
    cols = good.columns
    others = [c for c in cols if c not in keys]
    row = F.struct(*others).alias("_row")
    ends = F.array(
        F.struct(F.col(lo).alias("t"), F.lit(_LOWER).alias("rank")), F.struct(F.col(hi).alias("t"), F.lit(_UPPER).alias("rank"))
    )
    bounds = good.select(*keys, row, F.explode(ends).alias("_end")).where("_end.t IS NOT NULL")
    bounds = bounds.select(*keys, F.col("_end.t").alias("_t"), F.col("_end.rank").alias("_rank"), F.lit(0).cast("long").alias("_w"), "_row")
    null_row = F.lit(None).cast(bounds.schema["_row"].dataType).alias("_row")
    pts = timed.groupBy(*keys, "_t").agg(F.count(F.lit(1)).alias("_w")).select(*keys, "_t", F.lit(_POINT).alias("_rank"), "_w", null_row)
    events = pts.unionByName(bounds).withColumn("_b", _minute_bucket(F.col("_t")))
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_t", "_rank").rowsBetween(Window.unboundedPreceding, 0)
    events = events.withColumn("_local", F.sum("_w").over(in_bucket))

    # The minutes of all bounds and points, read without the other columns of the rows.
    asked = good.select(*keys, F.explode(F.array(lo, hi)).alias("_t")).where("_t IS NOT NULL")
    weights = timed.withColumn("_w", F.lit(1).cast("long")).unionByName(asked.withColumn("_w", F.lit(0).cast("long")))
    buckets = weights.groupBy(*keys, _minute_bucket(F.col("_t")).alias("_b")).agg(F.sum("_w").alias("_bw"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        *keys,
        "_b",
        F.coalesce(F.sum("_bw").over(before), F.lit(0)).alias("_before"),
        F.sum("_bw").over(Window.partitionBy(*keys)).alias("_total"),
    )
    n = F.col("_before") + F.col("_local")
    part = F.when(F.col("_rank") == _UPPER, n).when(F.col(f"_row.{hi}").isNull(), F.col("_total") - n).otherwise(-n)
    parts = events.filter(F.col("_rank") != _POINT).join(buckets, [*keys, "_b"])
    return parts.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in cols], part.alias("_part"))
