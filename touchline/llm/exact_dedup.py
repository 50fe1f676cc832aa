"""Exact duplicate texts, with a Bloom filter so that only possible copies are shuffled.

The first pass deals every text's hash to two slots of a fixed-size filter and keeps the
slots that were hit at least twice. The second pass tests each row: a text with a slot hit
only once has no copy anywhere and passes straight through. The few others are grouped by
their full SHA-256, which decides exactly.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.skew import join_group_facts
from touchline.session import materialize

# Upper bound of the filter: 2^28 slots are 32 MB of bits. Far more rows than that fill
# the filter, so that more of them are shuffled; the result stays exact.
MAX_FILTER_SLOTS = 1 << 28
SLOTS_PER_ROW = 16

EXACT_COPIES_SQL = """
WITH hashed AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       text_sha256
FROM hashed
WINDOW same AS (PARTITION BY text_sha256)
"""


def text_key(text: Column) -> Column:
    """SHA-256 (hex) of the text with A-Z in lower case; NULL counts as empty."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(lower, 256)


def _slots(key: Column, slots: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(slots)) for seed in (0, 1)]


def slot_bits(hit: DataFrame, slots: int) -> np.ndarray:
    """The column ``slot`` of ``hit`` as a set of ``slots`` bits, in 64-bit words."""
    words = (
        hit.groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 AS int))")).alias("bits"))
        .toArrow()
    )
    filled = np.zeros(max(1, slots // 64), np.int64)
    filled[words["word"].to_numpy()] = words["bits"].to_numpy()
    return filled


def has_slot(bits: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (bits[slot >> 6] >> (slot & 63)) & 1 == 1


def possibly_repeated(keyed: DataFrame, key: str, max_slots: int = MAX_FILTER_SLOTS) -> Column:
    """A boolean column for ``keyed``: false only if no other row has the same key.

    The filter holds at most ``max_slots`` bits, whatever the number of rows, which bounds
    what is gathered and broadcast.
    """
    spark = keyed.sparkSession
    slots = 1024
    wanted = SLOTS_PER_ROW * keyed.count()
    while slots < min(wanted, max_slots):
        slots *= 2
    hits = keyed.select(F.explode(F.array(*_slots(F.col(key), slots))).alias("slot")).groupBy("slot").count()
    repeated = spark.sparkContext.broadcast(slot_bits(hits.where("count > 1"), slots))

    @F.pandas_udf("boolean")
    def hit_twice(first: pd.Series, second: pd.Series) -> pd.Series:
        bits = repeated.value
        return pd.Series(has_slot(bits, first.to_numpy()) & has_slot(bits, second.to_numpy()))

    return hit_twice(*_slots(F.col(key), slots))


def mark_copies(documents: DataFrame, order_by: str = "doc_id", text: str = "text", with_rows: bool = False) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical after lower-casing A-Z; NULL equals the empty
    text. Of equal texts exactly one row stays, with the largest ``order_by`` (NULL is the
    smallest); if rows repeat in full, one of the repeats. ``with_rows`` adds the whole
    input row as the struct column ``row``, so its own column names can't clash. An empty
    table gives an empty result.
    """
    columns = [F.col(order_by).alias("id"), text_key(F.col(text)).alias("text_sha256")]
    keyed = documents.select(*columns, *([F.struct("*").alias("row")] if with_rows else []))
    suspect = possibly_repeated(keyed.select("text_sha256"), "text_sha256")
    marked = materialize(
        keyed.withColumn("suspect", suspect).withColumn("tag", F.monotonically_increasing_id()), "text-keys"
    )
    rest = ["row"] if with_rows else []
    single = marked.where("NOT suspect").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"),
        "text_sha256", *rest,
    )
    suspects = marked.where("suspect").drop("suspect")
    groups = materialize(
        suspects.groupBy("text_sha256").agg(
            F.max(F.struct("id", "tag")).alias("last"), F.count("*").alias("group_size")
        ),
        "text-groups",
    )
    decided = join_group_facts(suspects, groups, "text_sha256", "group_size").select(
        "id", F.col("last.id").alias("keep_id"), "group_size", (F.col("tag") == F.col("last.tag")).alias("kept"),
        "text_sha256", *rest,
    )
    return single.unionByName(decided).withColumnRenamed("id", order_by)


def drop_copies(documents: DataFrame, order_by: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without exact copies, with the columns they came with."""
    return mark_copies(documents, order_by, text, with_rows=True).where("kept").select("row.*")
