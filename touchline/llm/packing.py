"""Pack texts into training sequences of several permitted lengths.

Every text is cut into pieces no longer than the longest permitted sequence. Pieces go, in
decreasing length, to the open sequence that they fill best. When none has room, a new one
is opened at the capacity with the least cost per token that it can expect to hold. At the
end every sequence shrinks to the shortest permitted length that holds its contents. What
comes out are whole sequences of tokens that know which documents they hold.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITIES = (2048, 8192, 32768)
# Attention costs as much as the rest of a layer at about this many tokens.
ATTENTION_SCALE = 32768
# Pieces, and bytes of tokens, that one task packs together, about. At most one sequence of each
# capacity per group is left partly filled for want of company.
GROUP_PIECES = 20_000
GROUP_BYTES = 32_000_000


def training_cost(capacity: int) -> float:
    """Relative cost of one sequence: linear in its length, plus attention's square."""
    return capacity * (1 + capacity / ATTENTION_SCALE)


def pack(
    lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES, cost: Callable[[int], float] = training_cost
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece: the number of its sequence, its offset there, and that sequence's capacity.

    No piece may be longer than the largest capacity. The largest pieces are placed first;
    equal ones in the order given.
    """
    capacities = sorted(capacities)
    order = np.argsort(-np.asarray(lengths, dtype=np.int64), kind="stable")
    ordered = np.asarray(lengths, dtype=np.int64)[order]
    if len(ordered) and ordered[0] > capacities[-1]:
        raise ValueError("a piece is longer than the largest capacity")
    # tail[k] is the total length of the pieces from the k-th on.
    tail = np.append(np.cumsum(ordered[::-1])[::-1], 0)
    price = [cost(c) for c in capacities]
    bins, offsets = np.zeros(len(ordered), np.int64), np.zeros(len(ordered), np.int64)
    sizes: list[int] = []
    filled: list[int] = []
    room: list[tuple[int, int]] = []  # (free, sequence), sorted
    free_total = 0
    for k, length in enumerate(ordered.tolist()):
        at = bisect_left(room, (length, -1))
        if at < len(room):
            free, chosen = room.pop(at)
            free_total -= length
        else:
            best = None
            for capacity, c in zip(capacities, price, strict=True):
                if capacity >= length:
                    gap = capacity - length
                    # Later pieces that fit the gap, less what the open sequences will take of them.
                    first = max(k + 1, int(np.searchsorted(-ordered, -gap)))
                    expected = length + min(gap, max(0, int(tail[first]) - free_total))
                    if best is None or c / max(1, expected) < best[0]:
                        best = (c / max(1, expected), capacity)
            free, chosen = best[1], len(sizes)
            sizes.append(free)
            filled.append(0)
            free_total += free - length
        bins[k], offsets[k] = chosen, filled[chosen]
        filled[chosen] += length
        if free > length:
            insort(room, (free - length, chosen))
    shrunk = np.array([next(c for c in capacities if c >= f) for f in filled] or [0], np.int64)
    result = np.zeros((3, len(ordered)), np.int64)
    result[:, order] = bins, offsets, shrunk[bins] if len(ordered) else bins
    return result[0], result[1], result[2]


def pack_documents(
    documents: DataFrame, tokens: str, key: str = "doc_id", token_bytes: int = 1, capacities: Sequence[int] = CAPACITIES
) -> DataFrame:
    """One row per training sequence: sequence_id, capacity, tokens, doc_ids, starts and offsets.

    The column ``tokens`` holds each document's tokens as binary, ``token_bytes`` bytes each: 1
    for the bytes of a text, 4 for what ``bpe.encode`` gives. The k-th piece of a sequence
    begins at its token ``offsets[k]`` and is from document ``doc_ids[k]``, there from token
    ``starts[k]`` on; it ends where the next one begins. Only documents longer than the largest
    capacity are cut. An empty or NULL document needs no room and is in no sequence. Pieces are
    dealt to groups at random, and each group is packed by one task.
    """
    longest = max(capacities) * token_bytes
    size = F.octet_length(F.col("tokens"))
    rows = documents.select(F.struct(F.col(key).alias("doc_id"), F.col(tokens).alias("tokens")).alias("r")).select("r.*").where(size > 0)
    count, total = rows.agg(F.sum(F.ceil(size / longest)), F.sum(size)).first()
    groups = max(1, (count or 0) // GROUP_PIECES, (total or 0) // GROUP_BYTES)
    cut = F.transform(
        F.sequence(F.lit(0), size - 1, F.lit(longest)),
        lambda at: F.struct((at / token_bytes).cast("long").alias("start"), F.substring("tokens", at + 1, F.lit(longest)).alias("tokens")),
    )
    pieces = rows.select("doc_id", F.explode(cut).alias("piece")).select("doc_id", "piece.*")
    pieces = pieces.withColumn("tag", F.monotonically_increasing_id())

    def pack_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("tag")
        lengths = pc.binary_length(rows["tokens"]).to_numpy() // token_bytes
        sequence, offset, capacity = pack(lengths, capacities)
        order = np.lexsort((offset, sequence))
        rows, sequence = rows.take(pa.array(order)), sequence[order]
        first = np.flatnonzero(np.diff(sequence, prepend=-1))
        borders = np.append(first, len(order)).astype(np.int32)
        held = rows["tokens"].to_pylist()
        lists = lambda values: pa.ListArray.from_arrays(borders, values)
        return pa.table(
            {
                "sequence_id": [f"{rows['group'][0]}-{k}" for k in sequence[first].tolist()],
                "capacity": capacity[order][first],
                "tokens": pa.array([b"".join(held[a:b]) for a, b in zip(borders, borders[1:], strict=False)], pa.binary()),
                "doc_ids": lists(rows["doc_id"].combine_chunks()),
                "starts": lists(rows["start"].combine_chunks()),
                "offsets": lists(offset[order]),
            }
        )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return pieces.withColumn("group", F.pmod(F.xxhash64("tag"), F.lit(groups))).groupBy("group").applyInArrow(
        pack_group,
        f"sequence_id string, capacity long, tokens binary, doc_ids array<{kind}>, starts array<long>, offsets array<long>",
    )
