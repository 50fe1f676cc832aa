"""Exact search for the largest inner products, with pivots to rule candidates out.

One more coordinate gives all candidates the same length. It is 0 for queries, so it adds
nothing to an inner product, and a larger inner product means a smaller distance. The index
stores each candidate's distance to every pivot. By the triangle inequality, the largest
difference between a query's and a candidate's pivot distances is a lower bound on their own
distance. Candidates are evaluated in the order of that bound, until the next one can't beat
what has been found. No candidate is skipped on a guess.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.session import checkpoint_root, materialize

PIVOTS = 32
# Queries that are broadcast together, about.
QUERY_BLOCK = 2048
# Candidates whose bounds are held at once, and those evaluated between two looks at the bound.
CANDIDATE_BLOCK = 4096
STEP = 512


def usable_vectors(table: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """(id, vector) with every component as floor(scale * x); repeated rows count once.

    Vectors that are NULL or hold a NULL, NaN or infinity are left out. Shorter vectors are
    filled up with zeros.
    """
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = table.select(F.col(key).alias("id"), F.when(finite, values).alias("vector")).where("id IS NOT NULL AND vector IS NOT NULL")
    whole = whole.select("id", F.transform("vector", lambda x: F.floor(x * scale).cast("long")).alias("vector")).distinct()
    width = whole.agg(F.max(F.size("vector"))).first()[0] or 0
    padding = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))
    return whole.select("id", F.concat("vector", padding).alias("vector"))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), np.int64).reshape(len(vectors), -1 if len(vectors) else 0)


def _lengthened(x: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with a last coordinate that makes all squared lengths ``longest``."""
    x = x.astype(np.float64)
    return np.hstack([x, np.sqrt(np.maximum(longest - np.square(x).sum(axis=1), 0))[:, None]])


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(np.square(x - p).sum(axis=1)) for p in pivots], axis=1)


def search_block(
    queries: tuple[np.ndarray, np.ndarray, np.ndarray], batches: Iterator[pd.DataFrame], longest: float, k: int
) -> Iterator[pd.DataFrame]:
    """The k best of the given candidates for each query: ids, vectors and pivot distances of the queries."""
    ids, vectors, to_pivots = queries
    squares = np.square(vectors.astype(np.float64)).sum(axis=1)
    # Doubles hold every inner product exactly below this.
    numbers = np.float64 if np.sqrt(squares.max(initial=0) * longest) < 2**53 else np.int64
    vectors = vectors.astype(numbers)
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)
    for batch in batches:
        for at in range(0, len(batch), CANDIDATE_BLOCK):
            part = batch.iloc[at : at + CANDIDATE_BLOCK]
            theirs, them = part["id"].to_numpy(), _matrix(part["vector"]).astype(numbers)
            pivot_distances = np.array(part["to_pivots"].tolist())
            for q in range(len(ids)):
                nearest = np.zeros(len(part))
                for p in range(pivot_distances.shape[1]):
                    np.maximum(nearest, np.abs(pivot_distances[:, p] - to_pivots[q, p]), out=nearest)
                # The largest inner product that the bound allows, with room for rounding.
                most = (squares[q] + longest - np.square(nearest)) / 2 + 1 + 1e-7 * (squares[q] + longest)
                scores, found = best[q]
                least = scores[-1] if len(scores) == k else -np.inf
                able = np.flatnonzero((most >= least) & (theirs != ids[q]))
                able = able[np.argsort(-most[able])]
                for start in range(0, len(able), STEP):
                    chosen = able[start : start + STEP]
                    if len(scores) == k and most[chosen[0]] < scores[-1]:
                        break
                    new = (them[chosen] @ vectors[q]).astype(np.int64)
                    if len(scores) == k:
                        chosen, new = chosen[new >= scores[-1]], new[new >= scores[-1]]
                    scores, found = np.append(scores, new), np.append(found, theirs[chosen])
                    order = np.lexsort((found, -scores))[:k]
                    scores, found = scores[order], found[order]
                best[q] = scores, found
    counts = [len(s) for s, _ in best]
    yield pd.DataFrame(
        {
            "query_id": np.repeat(ids, counts),
            "id": np.concatenate([f for _, f in best]),
            "score": np.concatenate([s for s, _ in best]),
        }
    )


def largest_inner_products(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """(query_id, rank, id, score): the k largest inner products of each query.

    ``vectors`` holds integer vectors as ``usable_vectors`` makes them; ``is_query`` is a
    condition on ``id``. All vectors with another id are candidates. Equal scores rank by the
    smaller id. Queries are sent to the tasks in blocks, and every block reads the index once.
    A block's result is stored before the next block is gathered, so the Spark driver holds one.
    Inner products must fit 64 bits.
    """
    spark = vectors.sparkSession
    vectors = materialize(vectors, "vectors")
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest = vectors.agg(F.max(squared)).first()[0] or 0.0
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).toPandas()
    pivots = _lengthened(_matrix(sample["vector"]), longest)

    @F.pandas_udf("array<double>")
    def to_pivots(batch: pd.Series) -> pd.Series:
        return pd.Series(list(_distances(_lengthened(_matrix(batch), longest), pivots)), dtype=object)

    index = materialize(vectors.withColumn("to_pivots", to_pivots("vector")), "pivot-index")
    queries = vectors.where(is_query)
    blocks = -(-queries.count() // QUERY_BLOCK)
    none = spark.createDataFrame([], "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    path = f"{checkpoint_root(spark)}/touchline-work/neighbours-{uuid.uuid4().hex}"

    def store(found: DataFrame) -> DataFrame:
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked = ranked.select("query_id", "rank", "id", "score")
        ranked.write.mode("append").parquet(path)
        return ranked

    schema = store(none).schema
    for block in range(blocks):
        chosen = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
        if len(chosen):
            asked = _matrix(chosen["vector"])
            distances = _distances(np.pad(asked.astype(np.float64), ((0, 0), (0, 1))), pivots)
            shared = spark.sparkContext.broadcast((chosen["id"].to_numpy(np.int64), asked, distances))
            store(index.mapInPandas(lambda b, s=shared: search_block(s.value, b, longest, k), none.schema))
            shared.destroy()
    return spark.read.schema(schema).parquet(path)
