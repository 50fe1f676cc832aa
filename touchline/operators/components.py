"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.skew import join_group_facts
from touchline.session import materialize

# Links that one task takes in a pass.
LINKS_PER_TASK = 200_000


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour or only larger ones."""
    ends = links.select(F.col("upper").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger"))
    ends = ends.union(links.select("lower", F.lit(0), F.lit(1)))
    counts = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.sum("larger").alias("larger"))
    return counts.where("smaller > 1 OR (smaller = 1 AND larger > 0)").agg(F.count("*")).first()[0] == 0


def _pull_to_minimum(links: DataFrame, both_ways: bool, tasks: int) -> DataFrame:
    """Link the neighbours of each node to the smallest of them.

    ``both_ways`` moves the larger neighbours of every node (the node itself counts as
    one of the candidates for the smallest); otherwise the smaller neighbours move.
    """
    near = links.select(F.col("upper").alias("node"), F.col("lower").alias("other"))
    if both_ways:
        near = near.union(links.select("lower", "upper"))
    smallest = materialize(
        near.groupBy("node").agg(F.least("node", F.min("other")).alias("root"), F.count("*").alias("degree")).coalesce(tasks),
        "star",
    )
    if both_ways:
        near = near.where("other > node")
    moved = join_group_facts(near, smallest, "node", "degree").select(
        F.col("other").alias("upper"), F.col("root").alias("lower")
    )
    if not both_ways:
        moved = moved.union(smallest.select("node", "root"))
    return materialize(moved.where("upper > lower").distinct().coalesce(tasks), "links")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``; component is its smallest member.

    ``links`` has two columns of one orderable type. Every pass at least halves the
    distance to the smallest member, so a chain of n links takes about log2(n) passes, and
    the loop ends only when every node is linked to its smallest member alone. Passes store
    their links in the shared checkpoint folder. A node with very many links costs no more
    than many small ones.
    NULLs and links of a node to itself add no link; a node that has only those is absent.
    """
    a, b = (F.col(c) for c in links.columns)
    links = materialize(
        links.select(F.greatest(a, b).alias("upper"), F.least(a, b).alias("lower"))
        .where(a.isNotNull() & b.isNotNull() & (a != b))
        .distinct(),
        "links",
    )
    tasks = max(links.sparkSession.sparkContext.defaultParallelism, links.count() // LINKS_PER_TASK)
    while not _are_stars(links):
        links = _pull_to_minimum(links, both_ways=True, tasks=tasks)
        links = _pull_to_minimum(links, both_ways=False, tasks=tasks)
    return links.select(F.col("upper").alias("node"), F.col("lower").alias("component")).union(
        links.select("lower", "lower").distinct()
    )
