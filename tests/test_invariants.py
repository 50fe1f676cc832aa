"""Properties that must hold whatever the data: row counts, unique ids, plans and partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from touchline.operators import attribution as attr
from touchline.operators.app_contacts import app_contacts
from touchline.operators.communications import build_communications
from touchline.operators.report import response_report, summarize_responses
from touchline.plans.jobs import load
from touchline.plans.pipeline import canonical_requests


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_keeps_communication_rows(spark, odd):
    t = load(spark, odd)
    comms = build_communications(t)
    responses = attr.build_responses(comms, canonical_requests(t), t.batch_contact)
    assert response_report(comms, summarize_responses(responses)).count() == comms.count()


def test_each_request_credited_at_most_once(spark, odd):
    t = load(spark, odd)
    lt = attr.attribute_last_touch(build_communications(t), canonical_requests(t))
    assert lt.count() == lt.select("crm_prod_nm", "request_id").distinct().count()


def test_app_ids_unique_and_gapless(spark, odd):
    t = load(spark, odd)
    ids = sorted(r[0] for r in app_contacts(t.app_offer_history, t.client_register, t.branch_dict).select("contact_id").collect())
    assert ids == list(range(10_000_000_001, 10_000_000_001 + len(ids)))


def test_no_cartesian_or_nested_loop_join(spark, odd):
    t = load(spark, odd)
    comms = build_communications(t)
    reqs = canonical_requests(t)
    for df in (
        attr.match_response_candidates(comms, reqs),
        attr.build_responses(comms, reqs, t.batch_contact),
    ):
        text = plan_text(df)
        assert "CartesianProduct" not in text
        assert "BroadcastNestedLoopJoin" not in text


def test_result_independent_of_shuffle_partitions(spark, odd):
    t = load(spark, odd)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            comms = build_communications(t)
            resp = attr.build_responses(comms, canonical_requests(t), t.batch_contact)
            results.append(sorted(map(tuple, resp.collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]


def test_filters_reach_the_scan(spark, odd):
    t = load(spark, odd)
    df = t.contact_history.filter(F.col("channel_cd").isin("telegramm", "telepathy")).select("contact_id")
    text = plan_text(df)
    assert "PushedFilters: [In(channel_cd" in text
    assert "ReadSchema: struct<channel_cd:string,contact_id:bigint>" in text


def test_same_result_without_broadcast(spark, odd):
    # With broadcasts switched off every lookup becomes a sort-merge join, as for large tables.
    t = load(spark, odd)
    comms = build_communications(t)
    expected = sorted(map(tuple, attr.build_responses(comms, canonical_requests(t), t.batch_contact).collect()), key=repr)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        big = build_communications(load(spark, odd))
        # Lookups are shuffled; only the one-row-per-partition offsets of the app numbering stay broadcast.
        assert "SortMergeJoin" in plan_text(big)
        got = sorted(map(tuple, attr.build_responses(big, canonical_requests(t), t.batch_contact).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert got == expected


def test_no_single_partition_exchange_over_fact_rows(spark, odd):
    # Global orderings over fact rows would send every row to one task.
    t = load(spark, odd)
    comms = build_communications(t).checkpoint()
    reqs = canonical_requests(t)
    for df in (
        attr.match_response_candidates(comms, reqs),
        attr.attribute_last_touch(comms, reqs),
        attr.build_responses(comms, reqs, t.batch_contact),
    ):
        assert "SinglePartition" not in plan_text(df)
