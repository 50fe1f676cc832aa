"""A Merkle manifest of a dataset: one root digest, and a witness for each row.

Whoever holds a row, its witness and the root can tell whether the row is still the one that
was published, without the rest of the dataset.

Rows are appended to a hash tree that grows to the right. Each member gets its witness while
the tree grows: when a subtree gets a sibling, the sibling's digest extends the witnesses of
the subtree's members. The tree is cut into aligned blocks of rows, which Spark appends in
parallel. A block leaves one root, and the roots of all blocks are appended to a smaller tree
in the same way. So no task holds more than one block, and no tree passes through one task.
"""

from __future__ import annotations

import hashlib

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, ByteType, StringType, StructField, StructType

from touchline.operators.numbering import gapless_row_numbers
from touchline.operators.skew import join_group_facts
from touchline.session import materialize

# A block has up to 2**BLOCK_LEVELS members.
BLOCK_LEVELS = 12
# Where a member's sibling stands on each level; a lone last node has none.
LEFT, RIGHT, ALONE = "L", "R", "-"


def node(*children: bytes) -> bytes:
    """SHA-256 of the children's digests as hex text."""
    return hashlib.sha256(b"".join(children).hex().encode()).digest()


def row_digest(*values: Column) -> Column:
    """SHA-256 (binary) of a row: ``-`` for NULL, else the value's length in UTF-8 bytes, ``:`` and the value."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


class GrowingTree:
    """A hash tree that takes members one by one and keeps the witness of each up to date."""

    def __init__(self) -> None:
        self.sides: list[list[str]] = []
        self.siblings: list[list[bytes]] = []
        # Complete subtrees from left to right: height, digest and first member.
        self._open: list[tuple[int, bytes, int]] = []

    def append(self, digest: bytes, height: int = 0) -> None:
        """Add a leaf, or the root of a subtree; only the last one may be lower than the others."""
        self._open.append((height, digest, len(self.sides)))
        self.sides.append([])
        self.siblings.append([])
        while len(self._open) > 1 and self._open[-2][0] == self._open[-1][0]:
            self._pair()

    def close(self) -> tuple[int, bytes]:
        """Height and digest of the root; lone last nodes are hashed by themselves on each level."""
        while len(self._open) > 1:
            self._pair()
        return self._open[0][:2]

    def _pair(self) -> None:
        low, right, middle = self._open.pop()
        height, left, first = self._open.pop()
        for _ in range(low, height):
            right = node(right)
            self._extend(middle, len(self.sides), ALONE)
        self._extend(first, middle, RIGHT, right)
        self._extend(middle, len(self.sides), LEFT, left)
        self._open.append((height + 1, node(left, right), first))

    def _extend(self, first: int, end: int, side: str, *sibling: bytes) -> None:
        for k in range(first, end):
            self.sides[k].append(side)
            self.siblings[k].extend(sibling)


def fold(leaf: bytes, sides: str, siblings: bytes) -> bytes:
    """The root that a leaf and its witness lead to."""
    at = 0
    for side in sides:
        sibling = siblings[at : at + 32]
        if side == ALONE:
            leaf = node(leaf)
            continue
        leaf = node(leaf, sibling) if side == RIGHT else node(sibling, leaf)
        at += 32
    return leaf


def folded_root(leaf: str, sides: str, siblings: str) -> Column:
    """The root that each leaf and its witness lead to. An untouched row leads to the manifest's root."""

    @F.pandas_udf("binary")
    def fold_all(leaf: pd.Series, sides: pd.Series, siblings: pd.Series) -> pd.Series:
        return pd.Series([fold(*values) for values in zip(leaf, sides, siblings, strict=True)], dtype=object)

    return fold_all(leaf, sides, siblings)


def _append_block(block: pa.Table) -> pa.Table:
    """The members of one block with their witnesses in it; the first one also carries the block's root."""
    block, tree = block.sort_by("position"), GrowingTree()
    for digest, height in zip(block["digest"].to_pylist(), block["height"].to_pylist(), strict=True):
        tree.append(digest, height)
    height, root = tree.close()
    rest = [None] * (len(block) - 1)
    return (
        block.append_column("sides", pa.array(["".join(s) for s in tree.sides]))
        .append_column("siblings", pa.array([b"".join(s) for s in tree.siblings], pa.binary()))
        .append_column("block_root", pa.array([root, *rest], pa.binary()))
        .append_column("block_height", pa.array([height, *rest], pa.int8()))
    )


def _append_all(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Append ``nodes`` (tree, position, digest) to their trees.

    Returns the members of every round, from the leaves up, and the roots (tree, digest).
    """
    rounds = []
    nodes = nodes.withColumn("height", F.lit(0).cast("byte"))
    while True:
        nodes = nodes.withColumn("block", F.shiftright("position", BLOCK_LEVELS))
        added = [("sides", StringType()), ("siblings", BinaryType()), ("block_root", BinaryType()), ("block_height", ByteType())]
        schema = StructType([*nodes.schema.fields, *(StructField(*field) for field in added)])
        members = materialize(nodes.groupBy("tree", "block").applyInArrow(_append_block, schema), "manifest-blocks")
        rounds.append(members)
        nodes = members.where("block_root IS NOT NULL").select(
            "tree", F.col("block").alias("position"), F.col("block_root").alias("digest"), F.col("block_height").alias("height")
        )
        if not nodes.agg(F.max("position")).first()[0]:
            return rounds, nodes.select("tree", "digest")


def _with_whole_witnesses(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves of ``rounds``, each witness continued by those of its blocks and of its tree in ``tops``."""
    facts = [c for c in tops.columns if c not in ("tree", "sides", "siblings")]
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for members in reversed(rounds):
        above = above.withColumnsRenamed({"sides": "more_sides", "siblings": "more_siblings"})
        kept = [c for c in ("row", "digest") if c in members.columns]
        above = members.join(above, ["tree", "block"]).select(
            "tree",
            F.col("position").alias("block"),
            *(members[c] for c in kept),
            *facts,
            F.concat("sides", "more_sides").alias("sides"),
            F.concat("siblings", "more_siblings").alias("siblings"),
        )
        above = above if members is rounds[0] else above.drop(*kept)
    return above


def with_witnesses(rows: DataFrame, digest: str, order_by: str, tree: str) -> DataFrame:
    """``rows`` with the columns ``subroot``, ``root``, ``sides`` and ``siblings``.

    ``digest`` holds each row's binary digest. Rows with equal ``tree`` (a string; NULL is a
    value like any other) form one tree, in the order of ``order_by``, NULL first; ties are
    ordered by digest, so repeated rows are members like all others. The roots of the trees,
    NULL first and then bytewise, form the tree of ``root``. ``sides`` and ``siblings`` are the
    witness, from the leaf up: where each sibling stands, and the digests of those that exist.
    An empty table gives an empty result. Columns of ``rows`` with the new names are replaced.
    """
    rows = rows.drop("subroot", "root", "sides", "siblings")
    # This text sorts as the tree does and is never NULL.
    name = F.coalesce(F.concat(F.lit("="), F.col(tree)), F.lit(""))
    leaves = rows.select(name.alias("tree"), F.col(order_by).alias("key"), F.col(digest).alias("digest"), F.struct("*").alias("row"))
    leaves = gapless_row_numbers(materialize(leaves, "manifest-leaves"), [F.col(c) for c in ("tree", "key", "digest")], "place", start=0)
    firsts = materialize(leaves.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("size")), "manifest-trees")
    placed = join_group_facts(leaves, firsts, "tree", "size")
    rounds, subroots = _append_all(placed.select("tree", (F.col("place") - F.col("first")).alias("position"), "digest", "row"))

    numbered = gapless_row_numbers(subroots.withColumnRenamed("tree", "name"), [F.col("name")], "position", start=0)
    upper, roots = _append_all(numbered.select(F.lit("").alias("tree"), "position", "digest", F.struct("name").alias("row")))
    root = roots.select("digest").first()
    top = roots.select("tree", F.lit("").alias("sides"), F.lit(b"").alias("siblings"))
    trees = _with_whole_witnesses(upper, top).select(F.col("row.name").alias("tree"), F.col("digest").alias("subroot"), "sides", "siblings")
    found = _with_whole_witnesses(rounds, trees)
    root = F.lit(bytes(root[0]) if root else None).cast("binary")
    return found.select("row.*", "subroot", root.alias("root"), "sides", "siblings")
