"""Approximate views stay within their error bounds of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from touchline.insights import campaigns as cv
from touchline.insights import contacts as ch
from touchline.operators import attribution as attr
from touchline.operators import enrich
from touchline.plans.jobs import load


def test_heavy_customers(spark, odd):
    contacts = load(spark, odd).contact_history
    total = contacts.count()
    exact = {r[0]: r[1] for r in contacts.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").count().collect()}
    got = {r["customer_id"]: r for r in ch.heavy_customers(contacts).collect()}
    for cust, n in exact.items():
        if n / total >= 0.01:
            assert cust in got
    for cust, r in got.items():
        assert exact[cust] / total >= 0.005
        assert abs(r["approx_rows"] - exact[cust]) <= 0.05 * exact[cust]


def test_reach_per_campaign(spark, sf001):
    rows = enrich.contacts_with_offers(load(spark, sf001))
    exact = {
        r[0]: r[1]
        for r in rows.filter(F.col("campaign_cd").isNotNull())
        .groupBy("campaign_cd")
        .agg(F.countDistinct("customer_id"))
        .collect()
    }
    got = {r[0]: r[1] for r in cv.approx_reach_per_campaign(rows).collect()}
    assert set(got) == set(exact)
    for code, n in exact.items():
        if n <= 1:
            assert got[code] == n
        else:
            assert abs(got[code] - n) <= 0.05 * n
