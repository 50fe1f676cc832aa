"""Targeting finds the customers whom a contact changes, not those who ask anyway."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from touchline.models.targeting import gain_curve, rank_customers
from touchline.plans.model_jobs import next_campaign_targeting
from touchline.sources.schemas import CANONICAL_REQUEST, COMMUNICATIONS

START = dt.datetime(2026, 1, 1)


def _campaigns(spark, customers=6000):
    """Made-up customers: a third asks anyway, a third asks if contacted, a third never asks."""
    rng, contacts, requests = random.Random(4), [], []
    row = dict.fromkeys(COMMUNICATIONS.names)
    for customer in range(customers):
        kind, control = customer % 3, rng.random() < 0.5
        for day in (rng.randint(0, 40), rng.randint(60, 80)):
            when = START + dt.timedelta(days=day)
            agreed = int(kind == 1 and rng.random() < 0.9)
            contact = {"customer_id": customer, "contact_id": len(contacts), "contact_dttm": when, "crm_prod_nm": "dolphin"}
            contacts.append(row | contact | {"ctrl_grp_flg": int(control), "agree_resp": agreed, "channel_cd": "telepathy"})
            if rng.random() < (0.8 if kind == 0 else 0.7 if kind == 1 and not control else 0.05):
                asked = {"client_id_in_response_table": customer, "request_id": len(requests), "request_dt": when + dt.timedelta(days=2)}
                requests.append(dict.fromkeys(CANONICAL_REQUEST.names) | asked | {"crm_prod_nm": "dolphin"})
    frame = lambda rows, schema: spark.createDataFrame([tuple(r[n] for n in schema.names) for r in rows], schema)
    return frame(contacts, COMMUNICATIONS), frame(requests, CANONICAL_REQUEST)


def test_customers_whom_a_contact_changes_come_first(spark):
    ranked, held_out = rank_customers(*_campaigns(spark))
    best = ranked.where("rank <= 1500")
    assert best.where("customer_id % 3 = 1").count() > 1200
    assert ranked.agg(F.max("rank"), F.count_distinct("rank")).first() == (6000, 6000)
    curve = sorted(map(tuple, gain_curve(held_out).collect()))
    share, gain = next(step for step in curve if step[0] >= 0.3)
    assert gain > 1.5 * share * curve[-1][1] > 0  # a random order gains in proportion


def test_given_and_empty_tables(spark, odd):
    ranked = next_campaign_targeting(spark, odd)
    per_line = ranked.groupBy("crm_prod_nm").agg(F.count("*"), F.max("rank"), F.count_distinct("customer_id")).collect()
    assert per_line and all(r[1] == r[2] == r[3] for r in per_line)
    nothing = rank_customers(spark.createDataFrame([], COMMUNICATIONS), spark.createDataFrame([], CANONICAL_REQUEST))
    assert [rows.count() for rows in nothing] == [0, 0]
