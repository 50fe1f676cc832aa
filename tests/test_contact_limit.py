"""The contact limit, against contacts gone through one by one."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from touchline.insights import contact_limit


@pytest.mark.parametrize("limit, largest_group", [(1, 200_000), (3, 200_000), (2, 12)])  # the last replays most customers by steps
def test_kept_contacts(spark, monkeypatch, limit, largest_group):
    monkeypatch.setattr(contact_limit, "GROUP_CONTACTS", largest_group)
    rng, start = random.Random(limit), dt.datetime(2026, 1, 1)
    rows = [
        (rng.choice([1, 1, 2, 3, 4, None]), rng.choice([None, *range(40)]), start + dt.timedelta(hours=12 * rng.randint(0, 60)))
        for _ in range(120)
    ]
    rows += [*rows[:10], (5, 1, None), (6, None, start), (1, 7, start + dt.timedelta(days=7)), (1, 8, start + dt.timedelta(days=7, microseconds=-1))]
    expected = set()
    for customer in {r[0] for r in rows} - {None}:
        kept = []
        for _, contact, when in sorted({r for r in rows if r[0] == customer and r[2]}, key=lambda r: (r[2], r[1] is None, r[1] or 0)):
            if sum(when - t < dt.timedelta(days=7) for _, t in kept) < limit:
                kept.append((contact, when))
        expected |= {(customer, *k) for k in kept}
    contacts = spark.createDataFrame(rows, "customer_id long, contact_id long, contact_dttm timestamp_ntz")
    got = [tuple(r) for r in contact_limit.kept_contacts(contacts, limit, 7).collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert contact_limit.kept_contacts(contacts.limit(0)).count() == 0
