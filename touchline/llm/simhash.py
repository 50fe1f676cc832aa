"""Near-duplicate texts by SimHash, joined by walking a binary trie against itself.

Each text gets a 64-bit fingerprint: a bit is set if most of its word shingles' hashes have
it set. Distinct fingerprints form a binary trie. Pairs of trie nodes are walked together,
one bit at a time, and a pair is given up as soon as its paths differ in more bits than
allowed. The first levels of the trie split the work over Spark's tasks; the rest of the
walk happens inside a task. Links found are reduced to a spanning forest before they leave
the task, and connected components give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.components import connected_components
from touchline.operators.skew import join_group_facts
from touchline.session import materialize

HASH_SEED = 42
# Levels of the trie that split the work: 64 nodes at least, for enough tasks, and more as the
# number of fingerprints grows.
MIN_PREFIX_BITS, MAX_PREFIX_BITS = 6, 20
# Fingerprints of one node that a task takes at once.
NODE_SIZE = 8192
# Node pairs walked at once, and the number of fingerprint pairs below which a node pair
# is compared directly.
FRONTIER = 100_000
LEAF_PAIRS = 64


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text, unsigned.

    A-Z are lower-cased and words are split at ASCII white space. Every shingle of
    ``shingle_words`` words counts, repeats included; a text with fewer words is one
    shingle, and a text without words (or NULL) has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[size - 1 :].tolist(), strict=True)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        block = np.array(hashes[at : at + 65536], dtype=">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprints(documents: DataFrame, shingle_words: int, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``documents`` and the signed 64-bit fingerprint of each whole text."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))

    return documents.withColumn(name, prints(F.col(text)))


def close_pairs(x: np.ndarray, y: np.ndarray | None, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of ``x`` and ``y`` that differ in at most ``max_bits`` bits.

    Both are sorted arrays of distinct unsigned 64-bit numbers. With ``y`` None, ``x`` is
    joined with itself and each pair comes once. Every trie node is a range of its array.
    """
    same = y is None
    y = x if same else y
    if not len(x) or not len(y):
        return
    # Columns: range in x, range in y, bits that differ so far, same node on both sides.
    todo = [(63, np.array([[0, len(x), 0, len(y), 0, int(same)]], np.int64))]
    while todo:
        bit, nodes = todo.pop()
        if len(nodes) > FRONTIER:
            todo += [(bit, nodes[FRONTIER:]), (bit, nodes[:FRONTIER])]
            continue
        small = (nodes[:, 1] - nodes[:, 0]) * (nodes[:, 3] - nodes[:, 2]) <= LEAF_PAIRS
        if bit < 0:
            small[:] = True
        leaves, nodes = nodes[small], nodes[~small]
        if len(leaves):
            width = leaves[:, 3] - leaves[:, 2]
            sizes = (leaves[:, 1] - leaves[:, 0]) * width
            leaf = np.repeat(np.arange(len(leaves)), sizes)
            place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            i = leaves[leaf, 0] + place // width[leaf]
            j = leaves[leaf, 2] + place % width[leaf]
            close = np.bitwise_count(x[i] ^ y[j]) <= max_bits
            close &= (leaves[leaf, 5] == 0) | (i < j)
            if close.any():
                yield i[close], j[close]
        if not len(nodes):
            continue
        a, b, c, d, differing, twin = nodes.T
        one = np.uint64(1) << np.uint64(bit)
        above = ~(one | (one - np.uint64(1)))
        p = np.clip(np.searchsorted(x, (x[a] & above) | one), a, b)
        q = np.clip(np.searchsorted(y, (y[c] & above) | one), c, d)
        children = [
            np.stack([a, p, c, q, differing, twin], 1),
            np.stack([p, b, q, d, differing, twin], 1),
            np.stack([a, p, q, d, differing + 1, 0 * twin], 1),
            np.stack([p, b, c, q, differing + 1, 0 * twin], 1)[twin == 0],
        ]
        nodes = np.concatenate(children)
        alive = (nodes[:, 4] <= max_bits) & (nodes[:, 0] < nodes[:, 1]) & (nodes[:, 2] < nodes[:, 3])
        if alive.any():
            todo.append((bit - 1, nodes[alive]))


def _join_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the sets of every pair (i, j); root[k] is the smallest index known in k's set."""
    while True:
        low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
        apart = low != high
        if not apart.any():
            return root
        i, j = i[apart], j[apart]
        root[high[apart]] = low[apart]
        while (further := root[root]).tobytes() != root.tobytes():
            root = further


def _node_links(pairs_of_nodes: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """A spanning forest of the links between the two nodes of one unit of work."""
    values = pairs_of_nodes["fingerprint"].to_numpy().view(np.uint64)
    left = pairs_of_nodes["first"].to_numpy(dtype=bool)
    x = np.sort(values[left])
    y = np.sort(values[~left])
    every = np.concatenate([x, y])
    root = np.arange(len(every))
    for i, j in close_pairs(x, y if len(y) else None, max_bits):
        root = _join_roots(root, i, j + len(x) if len(y) else j)
    linked = np.flatnonzero(root != np.arange(len(root)))
    return pd.DataFrame({"a": every[root[linked]].view(np.int64), "b": every[linked].view(np.int64)})


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` bits.

    ``prints`` holds distinct values in ``fingerprint`` and should be stored. Each value
    goes to the pairs of its own trie node and every node within ``max_bits`` bits. A node
    with very many values is dealt into blocks, and blocks are paired like nodes.
    """
    count = prints.count()
    bits = min(MAX_PREFIX_BITS, max(MIN_PREFIX_BITS, (count // NODE_SIZE).bit_length()))
    node = F.shiftrightunsigned("fingerprint", 64 - bits)
    # At most 2^20 rows.
    nodes = materialize(
        prints.groupBy(node.alias("node")).agg(F.ceil(F.count("*") / F.lit(NODE_SIZE)).alias("blocks")), "trie-nodes"
    )
    masks = [sum(1 << b for b in chosen) for k in range(max_bits + 1) for chosen in combinations(range(bits), k)]
    own = prints.select("fingerprint", node.alias("node")).join(F.broadcast(nodes), "node")
    own = own.withColumn("block", F.pmod(F.xxhash64("fingerprint"), "blocks")).drop("blocks")
    near = own.withColumn("mask", F.explode(F.array(*[F.lit(m).cast("long") for m in masks])))
    near = near.withColumn("other", F.col("node").bitwiseXOR(F.col("mask"))).join(
        F.broadcast(nodes.withColumnRenamed("node", "other")), "other"
    )
    near = near.withColumn("other_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    here, there = F.struct("node", "block"), F.struct(F.col("other").alias("node"), F.col("other_block").alias("block"))
    units = near.select(
        "fingerprint", F.least(here, there).alias("low"), F.greatest(here, there).alias("high"), (here <= there).alias("first")
    )
    return units.groupBy("low", "high").applyInPandas(lambda rows: _node_links(rows, max_bits), "a long, b long")


def near_duplicates(prints: DataFrame, max_bits: int) -> DataFrame:
    """(id, fingerprint, component_id) for rows of (id, fingerprint).

    ``component_id`` is the smallest id that can be reached over links of at most
    ``max_bits`` differing bits, the row's own id included. Rows with the same fingerprint
    are always linked. ``id`` may be of any orderable type; NULL is the largest id.
    """
    prints = materialize(prints.select("id", "fingerprint"), "fingerprints")
    classes = materialize(
        prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"), F.count("*").alias("n_rows")), "fingerprint-classes"
    )
    links = fingerprint_links(classes.select("fingerprint"), max_bits)
    members = connected_components(links).withColumnRenamed("node", "fingerprint")
    labelled = materialize(
        classes.join(members, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")),
        "fingerprint-members",
    )
    firsts = materialize(
        labelled.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("n_classes")),
        "fingerprint-components",
    )
    facts = materialize(
        join_group_facts(labelled, firsts, "component", "n_classes").select("fingerprint", "n_rows", "component_id"),
        "fingerprint-facts",
    )
    return join_group_facts(prints, facts, "fingerprint", "n_rows").select("id", "fingerprint", "component_id")


def drop_near_copies(
    documents: DataFrame, shingle_words: int = 3, max_bits: int = 2, order_by: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One document of each near-duplicate group, with the columns they came with.

    The one with the smallest ``order_by`` stays, then the one with the smallest text hash;
    rows that repeat in full count once.
    """
    row = F.struct("*").alias("row")
    identity = F.struct(F.col(order_by).alias("order_by"), F.sha2(F.coalesce(text, F.lit("")), 256).alias("text")).alias("id")
    stored = materialize(with_fingerprints(documents.select(row, identity, F.col(text).alias("text")), shingle_words).drop("text"), "fingerprinted")
    stays = near_duplicates(stored, max_bits).where("id <=> component_id").groupBy("id").agg(F.count("*").alias("n"))
    stays = materialize(stays, "representatives")
    joined = stored.join(stays, "id")
    once = joined.where("n = 1").select("row.*")
    repeated = joined.where("n > 1").groupBy("id").agg(F.first("row").alias("row")).select("row.*")
    return once.unionByName(repeated)
