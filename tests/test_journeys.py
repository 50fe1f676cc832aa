"""Credit shared among campaigns, against journeys walked one by one and chains solved one by one."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from builders import ts
from touchline.insights.journeys import contact_fatigue_curve, multi_touch_attribution

COMMS = "crm_prod_nm string, customer_id long, contact_id long, contact_dttm timestamp_ntz, campaign_cd string"
WINS = "crm_prod_nm string, customer_id long, contact_id long, contact_dttm timestamp_ntz"


def _success(steps: Counter, without: object) -> float:
    """Probability of success from the start, with every step into ``without`` a failure."""
    states = sorted({a for a, _ in steps}, key=str)
    total = Counter()
    for (a, _), n in steps.items():
        total[a] += n
    left, right = np.eye(len(states)), np.zeros(len(states))
    for (a, b), n in steps.items():
        if b == "success":
            right[states.index(a)] += n / total[a]
        elif b != "failure" and b != without:
            left[states.index(a), states.index(b)] -= n / total[a]
    return np.linalg.solve(left, right)[states.index("start")]


def _expected(comms: set, wins: set) -> dict:
    nulls_last = lambda row: [(v is None, v or 0) for v in (row[3], row[2])] + [(row[4] is None, row[4] or "")]
    result = {}
    for line in {row[0] for row in comms}:
        steps, touches = Counter(), Counter()
        for customer in {row[1] for row in comms if row[0] == line}:
            way = sorted((row for row in comms if row[:2] == (line, customer)), key=nulls_last)
            at = "start"
            for k, row in enumerate(way):
                code = ("campaign", row[4])
                steps[at, code] += 1
                touches[code] += 1
                at = code
                last = k + 1 == len(way) or way[k + 1][:4] != row[:4]
                if last and row[:4] in wins:
                    steps[at, "success"] += 1
                    at = "start"
            if at != "start":
                steps[at, "failure"] += 1
        successes = sum(n for (_, b), n in steps.items() if b == "success")
        whole = _success(steps, None)
        effects = {c: 1 - _success(steps, c) / whole if successes else None for c in touches}
        for code, effect in effects.items():
            credit = successes * effect / sum(effects.values()) if successes else None
            result[line, code[1]] = (touches[code], effect, credit)
    return result


def test_credit_equals_chains_without_each_campaign(spark):
    draw = random.Random(5)
    times = [ts("2026-01-01 10:00:00"), ts("2026-01-01 10:00:30"), ts("2026-01-02 00:00:00"), ts("2026-02-01 08:00:00"), None]
    comms = {
        (draw.choice(["pills", "monkey"]), draw.randrange(12), draw.choice([1, 2, 3, None]), draw.choice(times), draw.choice(["A", "B", "C", "D", None]))
        for _ in range(260)
    }
    comms |= {("gepard", 1, 1, times[0], "A"), ("gepard", 1, 2, times[0], None), ("pills", 99, 1, times[0], "never wins")}
    wins = {row[:4] for row in sorted(comms, key=str) if row[3] and row[1] != 99 and row[0] != "gepard" and draw.random() < 0.15}
    rows = [*comms, *list(comms)[:20], ("No product", 1, 1, times[0], "A")]
    got = multi_touch_attribution(spark.createDataFrame(rows, COMMS), spark.createDataFrame([*wins, *wins], WINS)).collect()
    want = _expected(comms, wins)
    assert len(got) == len(want)
    for row in got:
        touches, effect, credit = want[row.crm_prod_nm, row.campaign_cd]
        assert row.touches == touches
        assert row.removal_effect == (None if effect is None else pytest.approx(effect, abs=1e-9))
        assert row.credit == (None if credit is None else pytest.approx(credit, abs=1e-9))
    assert {r.removal_effect for r in got if r.campaign_cd == "never wins"} == {0.0}


def test_prior_contacts_lie_in_the_week_before(spark):
    sent = ts("2026-01-15 12:00:00")
    comms = spark.createDataFrame([("pills", 1, 10, sent, "A"), ("pills", 1, 10, sent, "B"), ("pills", 2, 11, sent, "A")], COMMS)
    wins = spark.createDataFrame([("pills", 1, 10, sent)], WINS)
    history = [(1, 10, sent), (1, 12, sent), (1, 13, ts("2026-01-08 12:00:00")), (1, 14, ts("2026-01-08 11:59:59"))]
    history += [(1, 13, ts("2026-01-08 12:00:00")), (None, 15, ts("2026-01-14 00:00:00"))]
    bulk = [(1, "monkey", ts("2026-01-14 00:00:00")), (1, "pills", ts("2026-01-14 00:00:00")), (1, "pills", None)]
    got = contact_fatigue_curve(
        comms,
        wins,
        spark.createDataFrame(history, "customer_id long, contact_id long, contact_dttm timestamp_ntz"),
        spark.createDataFrame(bulk, "customer_id long, crm_prod_nm string, contact_dt timestamp_ntz"),
    )
    assert sorted(map(tuple, got.collect())) == [("pills", 0, 1, 0, 0.0), ("pills", 3, 1, 1, 1.0)]
