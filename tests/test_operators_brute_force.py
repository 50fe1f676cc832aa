"""The scalable operators agree with naive versions on small random inputs (made up for the test)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from touchline.functions.windows import in_open_interval
from touchline.operators.interval_counts import count_points_between
from touchline.operators.numbering import gapless_row_numbers

BASE = dt.datetime(2026, 1, 1)


def _time(rng):
    # Few distinct minutes and seconds, so equal times and shared minute buckets are common.
    if rng.random() < 0.1:
        return None
    return BASE + dt.timedelta(days=rng.randint(0, 3), minutes=rng.choice([0, 0, 1, 59, 60]), seconds=rng.randint(0, 2))


def test_count_points_between_matches_range_join(spark):
    _compare_with_range_join(spark)


@pytest.mark.parametrize("busy", [0, 45])
def test_busy_keys_are_counted_alike(spark, busy):
    _compare_with_range_join(spark, busy=busy)


def _compare_with_range_join(spark, **options):
    rng = random.Random(7)
    rows = []
    for i in range(300):
        lo = _time(rng)
        hi = _time(rng) if rng.random() < 0.8 else None
        row = (rng.choice(["a", "b", None]), rng.choice([1, 2, 3, None]), lo, hi, i % 50)
        rows.append(row)
        if rng.random() < 0.1:
            rows.append(row)
    points = [(rng.choice(["a", "b", None]), rng.choice([1, 2, 3, None]), _time(rng)) for _ in range(400)]
    r = spark.createDataFrame(rows, "line string, cust bigint, lo timestamp_ntz, hi timestamp_ntz, tag int")
    p = spark.createDataFrame(points, "line string, cust bigint, t timestamp_ntz")
    got = count_points_between(r, p, ["line", "cust"], "lo", "hi", "t", "n", **options)

    pp = p.select(F.col("line").alias("pl"), F.col("cust").alias("pc"), "t")
    naive = (
        r.withColumn("_id", F.monotonically_increasing_id())
        .join(pp, (F.col("line") == F.col("pl")) & (F.col("cust") == F.col("pc")) & in_open_interval("t", "lo", "hi"), "left")
        .groupBy("_id", *r.columns)
        .agg(F.count("t").alias("n"))
        .groupBy(*r.columns)
        .agg(F.sum("n").cast("bigint").alias("n"))
    )
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, naive.collect()), key=repr)


def test_gapless_numbering_matches_row_number(spark):
    rng = random.Random(11)
    data = [(rng.choice([1, 2, 2, 2, None]), rng.choice(["x", "y", None]), rng.randint(0, 5)) for _ in range(500)]
    df = spark.createDataFrame(data, "a bigint, b string, c int")
    order = [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last(), F.col("c").asc_nulls_last()]
    got = gapless_row_numbers(df, order, "n", start=100, num_partitions=7)
    ids = sorted(r["n"] for r in got.collect())
    assert ids == list(range(100, 100 + len(data)))
    # Every row's number sits inside the block of rows sharing its ordering values.
    naive = df.withColumn("n", F.row_number().over(Window.orderBy(*order)) + 99)
    blocks = naive.groupBy("a", "b", "c").agg(F.min("n").alias("lo"), F.max("n").alias("hi"))
    joined = got.join(blocks, [got[k].eqNullSafe(blocks[k]) for k in ("a", "b", "c")])
    assert joined.filter((F.col("n") < F.col("lo")) | (F.col("n") > F.col("hi"))).count() == 0
    assert joined.count() == len(data)
