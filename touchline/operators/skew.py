"""Joining rows with facts about their group when a few groups hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At most this many groups can each hold more than 1/MAX_HOT_GROUPS of all rows.
MAX_HOT_GROUPS = 1000


def join_group_facts(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups`` (one row per ``key``), safe for hot keys.

    ``size`` is a column of ``groups``: how many rows have the key, or more. Groups above
    1/1000 of all rows number at most 1000 whatever the data, so they are broadcast and
    their rows stay where they are; the others are joined by a shuffle in which no key is
    large. Both inputs are read twice and should be stored tables. NULL keys match nothing.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    limit = total / MAX_HOT_GROUPS
    hot = F.broadcast(groups.where(F.col(size) > limit))
    cold = groups.where(F.col(size) <= limit)
    spread = rows.join(hot, key)
    shuffled = rows.join(hot.select(key), key, "left_anti").join(cold, key)
    return spread.unionByName(shuffled)
