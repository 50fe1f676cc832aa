"""What the large joins and counts send through shuffles (all rows are made up for the tests)."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from builders import tables_from_rows, ts
from touchline.insights.journeys import contact_fatigue_curve
from touchline.insights.report import customer_response_profile
from touchline.operators.attribution import attribute_last_touch, best_contact_per_day, winners_from_days
from touchline.operators.enrich import attach_offers, attach_offers_and_reactions, attach_reactions, enriched_contacts
from touchline.operators.interval_counts import count_points_between
from touchline.plans.insight_jobs import top_campaigns_by_issue_sum
from touchline.plans.pipeline import canonical_requests
from touchline.sources.schemas import COMMUNICATIONS, RESPONSES
from touchline.sources.tables import TABLE_NAMES


@pytest.fixture
def shuffled_joins(spark):
    """Only tables that are marked as small are broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def inputs(df: DataFrame, operator: str) -> list[str]:
    """The input columns of each plan node called ``operator``."""
    plan = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    return re.findall(rf"^\(\d+\) {operator}\s*\nInput \[\d+\]: (.*)$", plan, re.M)


def test_names_are_not_shuffled_with_contacts(spark, shuffled_joins):
    t = tables_from_rows(spark)
    t = t.replace(**{name: F.broadcast(getattr(t, name)) for name in ("branch_dict", "product_dict", "campaign_dict")})
    moved = [columns for columns in inputs(enriched_contacts(t), "Exchange") if "contact_" in columns]
    assert moved
    assert not [c for c in moved if re.search(r"branch_nm|_br_nm|product_name|_p_name|campaign_nm|_c_name", c)]


def test_contacts_are_not_shuffled_again_for_reactions(spark, shuffled_joins):
    t = tables_from_rows(spark)
    small = ("client_register", "branch_dict", "product_dict", "campaign_dict")
    t = t.replace(**{name: F.broadcast(getattr(t, name)) for name in small})
    assert len([columns for columns in inputs(enriched_contacts(t), "Exchange") if "contact_dttm" in columns]) == 1


@pytest.mark.parametrize("few", [0, 1, 2, 9])
def test_reactions_by_offer_equal_those_by_offer_and_customer(spark, few):
    contacts = spark.createDataFrame([(1, 10), (2, 20), (2, 20), (3, None), (4, 10), (None, 30)], "contact_id long, customer_id long")
    made = [(1, 100), (1, 101), (2, 100), (2, 102), (3, 100), (4, None), (4, 103), (None, 100)]
    offered = spark.createDataFrame(made, "contact_id long, offer_id long")
    flags = [(100, 10, 1), (100, 10, 1), (100, 20, 0), (101, 20, 1), (102, 20, None), (102, 20, 1), (None, 10, 1), (100, None, 1)]
    reactions = spark.createDataFrame(
        [(*row, 0, 1, None, 0) for row in flags],
        "offer_id long, gold_customer_id long, agree_resp int, think_resp int, delay_resp int, sounded_resp int, decline_resp int",
    )
    found = attach_offers_and_reactions(contacts, offered, reactions, few)
    expected = attach_reactions(attach_offers(contacts, offered), reactions)
    assert found.columns == expected.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_profile_does_not_repeat_rows_for_each_distinct_count(spark):
    profile = customer_response_profile(spark.createDataFrame([], COMMUNICATIONS), spark.createDataFrame([], RESPONSES))
    assert not [columns for columns in inputs(profile, "Expand") if "contact_id" in columns]


def test_top_campaigns_read_only_responses_with_an_amount(spark, tmp_path):
    t = tables_from_rows(spark)
    for name in TABLE_NAMES:
        getattr(t, name).write.parquet(f"{tmp_path}/{name}.parquet")
    plan = top_campaigns_by_issue_sum(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Filter .*isnotnull\(issue_sum#\d+\).*\n[^\n]*Relation", plan)


def test_requests_are_not_repeated_to_find_their_contact(spark):
    t = tables_from_rows(spark)
    winners = winners_from_days(canonical_requests(t), best_contact_per_day(enriched_contacts(t)))
    assert not [columns for columns in inputs(winners, "Generate") if "request_dt" in columns]


def test_counted_rows_are_shuffled_twice_at_most(spark, shuffled_joins):
    rows = spark.createDataFrame([(1, ts("2026-01-01"), ts("2026-01-03"), "x")], "k int, lo timestamp_ntz, hi timestamp_ntz, note string")
    points = spark.createDataFrame([(1, ts("2026-01-02"))], "k int, t timestamp_ntz")
    counted = count_points_between(rows, points, ["k"], "lo", "hi", "t", "n")
    assert len([c for c in inputs(counted, "Exchange") if re.search(r"note|_row", c)]) <= 2
    assert [tuple(r) for r in counted.collect()] == [(1, ts("2026-01-01"), ts("2026-01-03"), "x", 1)]


def test_rows_and_points_of_quiet_keys_are_shuffled_once(spark, shuffled_joins):
    rows = spark.createDataFrame([(1, ts("2026-01-01"), None, "x")] * 2, "k int, lo timestamp_ntz, hi timestamp_ntz, note string")
    points = spark.createDataFrame([(1, ts("2026-01-02"))], "k int, t timestamp_ntz")
    counted = count_points_between(rows, points, ["k"], "lo", "hi", "t", "n")
    # The other shuffle merges rows without a key or lower bound, which have nothing to count.
    assert len(inputs(counted, "Exchange")) <= 2
    assert [tuple(r) for r in counted.collect()] == [(1, ts("2026-01-01"), None, "x", 2)]


def test_fatigue_curve_gathers_the_contact_times_once(spark):
    t = tables_from_rows(spark)
    comms = enriched_contacts(t)
    curve = contact_fatigue_curve(comms, attribute_last_touch(comms, canonical_requests(t)), t.contact_history, t.batch_contact)
    # What the count reads is stored, so its plan has no second search for distinct times.
    assert not [columns for columns in inputs(curve, "Exchange") if "touched_at" in columns]
