"""Connected components and the join for hot groups, against plain Python."""

import random

from pyspark.sql import functions as F

from touchline.operators.components import connected_components
from touchline.operators.skew import join_group_facts


def _plain_components(links):
    label = {}
    for a, b in links:
        label.setdefault(a, a)
        label.setdefault(b, b)
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_long_chain_star_and_random_links(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(300)]
    links += [(1000, 1000 + i) for i in range(1, 200)]
    links += [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(180)]
    rng.shuffle(links)
    result = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    got = {r.node: r.component for r in result}
    assert len(got) == len(result)
    expected = _plain_components([(a, b) for a, b in links if a != b])
    assert got == expected


def test_no_links_nulls_and_text_nodes(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
    links = spark.createDataFrame([("b", "a"), ("c", None), ("b", "d"), ("e", "e")], "a string, b string")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {"a": "a", "b": "a", "d": "a"}


def test_hot_and_cold_groups_join_the_same_rows(spark):
    rows = spark.range(6000).select(
        F.when(F.col("id") < 3000, -1).otherwise(F.col("id")).alias("k"), F.col("id").alias("v")
    )
    groups = rows.groupBy("k").agg(F.count("*").alias("n"), F.min("v").alias("first"))
    got = join_group_facts(rows, groups, "k", "n")
    assert got.count() == 6000
    assert got.where("k = -1 and n = 3000 and first = 0").count() == 3000
