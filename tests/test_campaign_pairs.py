"""Pairs of the campaigns that customers received together."""

from __future__ import annotations

from itertools import combinations

import pytest

from touchline.insights.campaigns import _campaign_pairs


@pytest.mark.parametrize("block", [1, 2, 3, 10])
def test_campaign_pairs_of_a_set_are_the_same_for_any_block(spark, block):
    sets = [(["a", "b", "c", "d", "e", "f", "g"], 2), (["a", "c"], 3), (["b"], 5)]
    found = _campaign_pairs(spark.createDataFrame(sets, "_set array<string>, _customers long"), block)
    expected = [(a, n, b) for codes, n in sets for a, b in combinations(codes, 2)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
