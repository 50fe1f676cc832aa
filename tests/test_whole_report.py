"""The stored report: rows without totals stay in place (all rows are made up for the tests)."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from builders import ts
from touchline.operators.report import response_report, summarize_responses, whole_report
from touchline.sources.schemas import COMMUNICATIONS, RESPONSES


def table(spark, schema, rows: list[dict]):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


@pytest.fixture
def stored(spark):
    """Contacts 1 to 3 of one line with responses, their second names outside the lines, and 50 contacts without."""
    key = lambda n: {"contact_id": n, "offer_id": 10 * n, "customer_id": 100 * n}
    credited = [key(n) | {"crm_prod_nm": "pills"} for n in (1, 2, 3)]
    second = [key(1) | {"crm_prod_nm": None}, key(2) | {"crm_prod_nm": "No product"}, key(3) | {"customer_id": 7}]
    nulls = [{"crm_prod_nm": "pills", "contact_id": 1}, {"contact_id": 1, "customer_id": 100}, {}]
    others = [key(n) | {"crm_prod_nm": "No product"} for n in range(50, 100)]
    comms = table(spark, COMMUNICATIONS, credited + second + nulls + others + others[:1])
    responses = [row | {"request_id": 5, "request_dt": ts("2026-01-02"), "cnt_batch_contacts_after": 1} for row in credited]
    return comms, table(spark, RESPONSES, responses + [nulls[0]])


@pytest.mark.parametrize("few", [0, 100])
def test_every_row_has_the_totals_of_its_contact_and_offer(stored, few):
    comms, responses = stored
    found, expected = whole_report(comms, responses, few=few), response_report(comms, summarize_responses(responses))
    assert found.dtypes == expected.dtypes
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, expected.collect()))
    assert found.where("request_cnt = 1").count() == 5


def test_rows_without_totals_are_not_shuffled(spark, stored):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = whole_report(*stored)
        report.collect()
        formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        plan = report._jdf.queryExecution().explainString(formatted)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = [int(float(n)) for n in re.findall(r"ShuffleQueryStage.*?rowCount=([\d.E+]+)", plan)]
    assert shuffled and max(shuffled) < 50
