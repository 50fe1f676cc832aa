"""Hard negatives for contrastive training: similar vectors of another label, but not too similar.

Scores are exact integer inner products. To get several of them from one multiplication, the
components of several candidates are made non-negative by a bias and put into separate fields
of one wide integer. An anchor's component times that integer multiplies all of them, and the
fields are wide enough that no sum runs over into the next one. The bias is taken out at the end.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.session import checkpoint_root, materialize

# Anchors that are broadcast together, and candidates that are scored at once.
ANCHOR_BLOCK = 2048
CANDIDATE_BLOCK = 1024
# Doubles hold whole numbers of so many bits, and their matrix products are the fastest.
DOUBLE_BITS = 53
# Scores share a 64-bit number with a place in the block of candidates.
MAX_SCORE_BITS = 50
NOTHING = np.iinfo(np.int64).min


@dataclass(frozen=True)
class Packing:
    """How vectors are packed: ``bias`` is added to each component, ``bits`` is the width of a field."""

    bias: int
    bits: int

    @classmethod
    def for_vectors(cls, width: int, lowest: int, highest: int) -> Packing:
        """Fields for vectors of ``width`` components between ``lowest`` and ``highest``."""
        bits = max(1, (width * (highest - lowest) ** 2).bit_length())
        if bits > MAX_SCORE_BITS or (width * max(abs(lowest), abs(highest)) ** 2).bit_length() > MAX_SCORE_BITS:
            raise ValueError(f"inner products need more than {MAX_SCORE_BITS} bits; use a smaller scale")
        return cls(-lowest, bits)

    @property
    def fields(self) -> int:
        return DOUBLE_BITS // self.bits

    def products(self, anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """The inner product of every anchor (row) with every candidate (column)."""
        a, c = anchors + self.bias, candidates + self.bias
        filled = -(-len(c) // self.fields) * self.fields
        parts = np.zeros((filled, c.shape[1]), np.int64)
        parts[: len(c)] = c
        parts = parts.reshape(-1, self.fields, c.shape[1])
        packed = (parts << (self.bits * np.arange(self.fields))[None, :, None]).sum(axis=1)
        wide = (a.astype(np.float64) @ packed.T.astype(np.float64)).astype(np.int64)
        scores = (wide[:, :, None] >> (self.bits * np.arange(self.fields))) & ((1 << self.bits) - 1)
        scores = scores.reshape(len(a), filled)[:, : len(c)]
        return scores - self.bias * (a.sum(axis=1)[:, None] + c.sum(axis=1)[None, :]) + a.shape[1] * self.bias**2


class BestSoFar:
    """The k best (score, id) of each of n rows; equal scores rank by the smaller id."""

    def __init__(self, n: int, k: int) -> None:
        self.scores = np.full((n, k), NOTHING)
        self.ids = np.full((n, k), np.iinfo(np.int64).max)

    def add(self, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Offer each row its ``allowed`` candidates; ``ids`` ascend."""
        rows = np.flatnonzero((allowed & (scores >= self.scores[:, -1:])).any(axis=1))
        if not len(rows):
            return
        # One number ranks by score and then by place, which is the order of the ids.
        n, k = len(ids), self.scores.shape[1]
        rank = np.where(allowed[rows], scores[rows] * n + (n - 1 - np.arange(n)), NOTHING)
        best = np.argpartition(~rank, min(k, n) - 1, axis=1)[:, :k]
        found = np.take_along_axis(rank, best, axis=1) != NOTHING
        new = np.where(found, np.take_along_axis(scores[rows], best, axis=1), NOTHING)
        new_ids = np.where(found, ids[best], np.iinfo(np.int64).max)
        scores, ids = np.hstack([self.scores[rows], new]), np.hstack([self.ids[rows], new_ids])
        order = np.lexsort((ids, ~scores), axis=1)[:, :k]
        self.scores[rows], self.ids[rows] = np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row numbers, ids and scores of all that was found."""
        row, place = np.nonzero(self.scores != NOTHING)
        return row, self.ids[row, place], self.scores[row, place]


def usable_rows(table: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """(id, label, vector) with each component as floor(scale * x); repeated rows count once.

    Rows without an id, a label or a vector, or with a NULL, NaN or infinite component, are
    left out. Shorter vectors are filled up with zeros.
    """
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = table.select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.when(finite, values).alias("vector")
    ).dropna()
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("long"))
    padding = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))
    return rows.withColumn("vector", F.concat(whole, padding)).distinct()


@dataclass
class Anchors:
    """A block of anchors; ``positives`` holds the scores of the positives, NOTHING where there is none."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    positives: np.ndarray | None = None


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), np.int64).reshape(len(vectors), -1 if len(vectors) else 0)


def _scored(batches: Iterator[pd.DataFrame], anchors: Anchors, packing: Packing) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids of candidates in ascending order, their scores, and whether they have the anchor's label."""
    for batch in batches:
        for at in range(0, len(batch), CANDIDATE_BLOCK):
            part = batch.iloc[at : at + CANDIDATE_BLOCK].sort_values("id")
            label = pd.factorize(np.concatenate([anchors.labels, part["label"].to_numpy()]))[0]
            same = label[: len(anchors.labels), None] == label[None, len(anchors.labels) :]
            yield part["id"].to_numpy(np.int64), packing.products(anchors.vectors, _matrix(part["vector"])), same


def nearest_of_label(batches: Iterator[pd.DataFrame], anchors: Anchors, packing: Packing, k: int) -> Iterator[pd.DataFrame]:
    """The k best other rows of each anchor's label among the given ones."""
    best = BestSoFar(len(anchors.ids), k)
    for ids, scores, same in _scored(batches, anchors, packing):
        best.add(scores, same & (anchors.ids[:, None] != ids[None, :]), ids)
    row, ids, scores = best.found()
    yield pd.DataFrame({"anchor": row, "positive": 0, "id": ids, "score": scores})


def hardest_of_others(
    batches: Iterator[pd.DataFrame], anchors: Anchors, packing: Packing, k: int, band: tuple[int, int]
) -> Iterator[pd.DataFrame]:
    """For each positive, the k best rows of other labels whose score is within ``band`` percent of its own."""
    low, high = band
    best = [BestSoFar(len(anchors.ids), k) for _ in range(anchors.positives.shape[1])]
    for ids, scores, same in _scored(batches, anchors, packing):
        for place, found in enumerate(best):
            goal = anchors.positives[:, place]
            known = goal != NOTHING
            goal = np.where(known, goal, 0)[:, None]
            # The band in whole scores: low * goal <= 100 * score <= high * goal.
            allowed = ~same & known[:, None] & (scores >= -(-low * goal // 100)) & (scores <= high * goal // 100)
            found.add(scores, allowed, ids)
    for place, found in enumerate(best):
        row, ids, scores = found.found()
        yield pd.DataFrame({"anchor": row, "positive": place, "id": ids, "score": scores})


def mine_hard_negatives(
    rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90)
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` are (id, label, vector) as ``usable_rows`` makes them, and ``is_anchor`` is a
    condition on ``id``. An anchor's positives are the ``positives`` other rows of its label
    with the highest scores. For each of them, the ``negatives`` highest scores of other labels
    between ``band[0]`` and ``band[1]`` percent of the positive's score are returned. Equal
    scores rank by the smaller id. Ids should be unique; rows that share one are candidates each.

    Anchors go to the tasks in blocks, of which the Spark driver holds one at a time. Each block
    reads all rows twice, where they lie, and moves only the best of each partition.
    """
    spark = rows.sparkSession
    rows = materialize(rows, "candidates")
    width, lowest, highest = rows.agg(
        F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))
    ).first()
    packing = Packing.for_vectors(width or 0, lowest or 0, highest or 0)
    anchors = rows.where(is_anchor)
    blocks = -(-anchors.count() // ANCHOR_BLOCK)
    path = f"{checkpoint_root(spark)}/touchline-work/hard-negatives-{uuid.uuid4().hex}"
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(path)

    def best_of_all(search: Callable, shared: Anchors, k: int, *rest) -> DataFrame:
        sent = spark.sparkContext.broadcast(shared)
        found = rows.mapInPandas(
            lambda batches: search(batches, sent.value, packing, k, *rest), "anchor long, positive long, id long, score long"
        )
        order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    for block in range(blocks):
        chosen = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
        if not len(chosen):
            continue
        shared = Anchors(chosen["id"].to_numpy(np.int64), chosen["label"].to_numpy(), _matrix(chosen["vector"]))
        near = best_of_all(nearest_of_label, shared, positives).toPandas()
        shared.positives = np.full((len(chosen), positives), NOTHING)
        shared.positives[near["anchor"], near["rank"] - 1] = near["score"]
        near = near.assign(anchor_id=shared.ids[near["anchor"]], positive=near["rank"] - 1)
        near = near.rename(columns={"id": "positive_id", "score": "positive_score"}).drop(columns="rank")
        found = best_of_all(hardest_of_others, shared, negatives, band)
        known = spark.createDataFrame(near, "anchor long, positive long, positive_id long, positive_score long, anchor_id long")
        found.join(F.broadcast(known), ["anchor", "positive"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
