"""Customer segments: settled, whole, and numbered from the largest."""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pytest

from touchline.insights.report import customer_response_profile
from touchline.models.segments import FEATURES, segment_customers
from touchline.plans.jobs import response_inputs

SCHEMA = "customer_id long, contacts long, offers long, agreed long, credited long, issued long, issue_sum decimal(35,2)"


def _check(profile, k):
    rows = profile.collect()
    segments, description = segment_customers(profile, k)
    found = {r.customer_id: r.segment for r in segments.collect()}
    assert len(found) == len(rows) == segments.count()
    x = np.array([[math.log1p(max(0.0, float(r[f] or 0))) for f in FEATURES] for r in rows])
    spread = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1)
    x = (x - x.mean(axis=0)) / spread
    own = np.array([found[r.customer_id] for r in rows])
    kinds = len({tuple(np.round(v, 9)) for v in x})
    sizes = np.bincount(own)[1:]
    assert len(sizes) == min(k, kinds) and (sizes > 0).all() and list(sizes) == sorted(sizes, reverse=True)
    centres = np.array([x[own == s].mean(axis=0) for s in range(1, len(sizes) + 1)])
    apart = np.linalg.norm(x[:, None] - centres[None], axis=2)
    assert (apart.min(axis=1) < apart[np.arange(len(x)), own - 1] - 1e-9).mean() <= 0.001
    by_features = {}
    for r in rows:
        by_features.setdefault(tuple(r[f] for f in FEATURES), set()).add(found[r.customer_id])
    assert all(len(s) == 1 for s in by_features.values())
    told = {r.segment: r for r in description.collect()}
    assert [told[s + 1].customers for s in range(len(sizes))] == list(sizes)
    first = [float(r.contacts) for r in rows if found[r.customer_id] == 1]
    assert told[1].contacts == pytest.approx(np.mean(first))


def test_segments_of_given_customers(spark, sf001):
    _, comms, responses = response_inputs(spark, sf001)
    _check(customer_response_profile(comms, responses), 8)


def test_few_kinds_of_customers(spark):
    rows = [(k, k % 3, 1, 0, 0, 0, None if k % 2 else 0) for k in range(30)] + [(99, 7, 1, 0, 0, 0, -5)]
    profile = spark.createDataFrame([(*r[:-1], None if r[-1] is None else Decimal(r[-1])) for r in rows], SCHEMA)
    _check(profile, 8)
    _check(profile, 2)
    assert segment_customers(profile.limit(0))[0].count() == 0
