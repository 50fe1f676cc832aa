"""Groups of customers who are contacted and respond alike."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import materialize

FEATURES = ["contacts", "offers", "agreed", "credited", "issued", "issue_sum"]
SCALED = [f"scaled_{name}" for name in FEATURES]
# The grouping is settled when at most this share of customers is nearer to another segment.
UNSETTLED = 0.0005


def _distances(centres: np.ndarray) -> Column:
    """The squared distance to each centre."""
    apart = lambda centre: sum(((F.col(name) - F.lit(float(x))) ** 2 for name, x in zip(SCALED, centre, strict=True)), F.lit(0.0))
    return F.array(*map(apart, centres))


def _nearest(centres: np.ndarray) -> Column:
    """The number of the nearest centre, from 1; the first of equally near ones."""
    distances = _distances(centres)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _scaled(profile: DataFrame) -> DataFrame:
    """``profile`` with the logarithm of each feature, scaled to mean 0 and deviation 1."""
    logs = {name: F.log1p(F.greatest(F.coalesce(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0))) for name in FEATURES}
    measures = [f(logs[name]).alias(f"{f.__name__}_{name}") for name in FEATURES for f in (F.min, F.max, F.avg, F.stddev_pop)]
    known = profile.agg(*measures).first()
    columns = {}
    for name, scaled in zip(FEATURES, SCALED, strict=True):
        varies = known[f"min_{name}"] != known[f"max_{name}"]
        columns[scaled] = (logs[name] - known[f"avg_{name}"]) / known[f"stddev_pop_{name}"] if varies else F.lit(0.0)
    return profile.withColumns(columns)


def _settled_centres(points: DataFrame, k: int) -> tuple[np.ndarray, dict[int, int]]:
    """Centres whose groups are settled, and the number of customers nearest to each.

    ``points`` are distinct feature rows and how many customers (``n``) have each. Only centres
    and totals come to the driver.
    """
    few = points.select(*SCALED).limit(k + 1).collect()
    if len(few) <= k:
        centres = np.array(few, float)
    else:
        vectors = VectorAssembler(inputCols=SCALED, outputCol="features").transform(points)
        centres = np.array(KMeans(k=k, seed=1, maxIter=50, weightCol="n").fit(vectors).clusterCenters())
    total = points.agg(F.sum("n")).first()[0]
    while True:
        placed = points.withColumn("segment", _nearest(centres))
        means = [(F.sum(F.col(name) * F.col("n")) / F.sum("n")).alias(name) for name in SCALED]
        groups = placed.groupBy("segment").agg(F.sum("n").alias("size"), *means).orderBy("segment").collect()
        middle = np.array([[g[name] for name in SCALED] for g in groups])
        missing = min(k, len(few)) - len(groups)
        if missing:  # a segment without customers starts anew where the others fit worst
            worst = placed.orderBy(F.desc(F.array_min(_distances(centres))), *SCALED).select(*SCALED).limit(missing)
            centres = np.vstack([middle, np.array(worst.collect(), float)])
            continue
        others = F.when(_nearest(middle) != F.col("segment"), F.col("n"))
        if (placed.agg(F.sum(others)).first()[0] or 0) <= UNSETTLED * total:
            return centres, {g["segment"]: g["size"] for g in groups}
        centres = middle


def segment_customers(profile: DataFrame, k: int = 8) -> tuple[DataFrame, DataFrame]:
    """The segment of each customer, and a description of the segments.

    ``profile`` has a customer_id and FEATURES; NULL and negative values count as 0. Segments
    are numbered from the largest, and customers with equal features share one. With fewer than
    ``k`` different customers each kind is a segment. The description has the size and the mean
    features of each segment.
    """
    scaled = materialize(_scaled(materialize(profile.select("customer_id", *FEATURES), "profiles")), "scaled-profiles")
    if scaled.isEmpty():
        found = scaled.withColumn("segment", F.lit(1))
    else:
        points = materialize(scaled.groupBy(*SCALED).agg(F.count("*").alias("n")), "distinct-profiles")
        centres, sizes = _settled_centres(points, k)
        by_size = sorted(sizes, key=lambda s: (-sizes[s], s))
        number = F.array(*(F.lit(by_size.index(s) + 1) for s in sorted(sizes)))
        found = scaled.withColumn("segment", F.element_at(number, _nearest(centres)))
    means = [F.avg(F.coalesce(F.col(name), F.lit(0)).cast("double")).alias(name) for name in FEATURES]
    return found.select("customer_id", "segment"), found.groupBy("segment").agg(F.count("*").alias("customers"), *means)
