"""The report kept current from arrivals equals the report over all rows, in any order and batches."""

from __future__ import annotations

import random
import uuid

import pytest
from compare import assert_same
from pyspark.sql import functions as F

from touchline.operators.communications import build_communications
from touchline.operators.sql import REPORT_SQL
from touchline.plans.pipeline import canonical_requests
from touchline.plans.stream_jobs import stream_response_report
from touchline.session import checkpoint_root, output_root
from touchline.sources.tables import CrmTables
from touchline.sources.versions import VersionedTables
from touchline.streaming.live_report import LiveReport, stream_report


def test_streamed_report_equals_the_report(spark, odd, duck_odd):
    for _ in range(2):  # the second run finds nothing new
        assert_same(stream_response_report(spark, odd), duck_odd, REPORT_SQL)


def test_any_order_and_a_stop_in_the_middle(spark, odd, duck_odd, monkeypatch):
    """Small shuffled files, two a batch; the stream stops once before a change is committed."""
    tables, folder = CrmTables.load(spark, odd), f"{checkpoint_root(spark)}/arrivals-{uuid.uuid4().hex}"
    for name, files in (("product_request", 3), ("deposit_request", 2), ("batch_contact", 3)):
        getattr(tables, name).repartition(files, F.rand(5)).write.parquet(f"{folder}/{name}.parquet")
    root = f"{output_root(spark)}/live-{uuid.uuid4().hex}"
    run = lambda: stream_report(spark, folder, lambda: build_communications(tables), f"{root}/table", f"{root}/checkpoint", max_files_per_trigger=2)
    add, calls = LiveReport.add, []

    def stops(self, requests, bulk, number):
        calls.append(number)
        if len(calls) == 2:
            raise RuntimeError("stopped for the test")
        add(self, requests, bulk, number)

    monkeypatch.setattr(LiveReport, "add", stops)
    with pytest.raises(Exception, match="stopped for the test"):
        run()
    before = VersionedTables(spark, f"{root}/table").number
    assert_same(run(), duck_odd, REPORT_SQL)
    assert calls[1] == calls[2] > before


def test_a_late_request_takes_credit_back(spark, odd):
    """One request changes only the customers that lose or gain it, and repeats change nothing."""
    tables = CrmTables.load(spark, odd)
    comms, requests = build_communications(tables), canonical_requests(tables)
    live = LiveReport(spark, f"{output_root(spark)}/live-{uuid.uuid4().hex}", lambda: comms)
    assert live.read().agg(F.sum("request_cnt")).first()[0] == 0
    live.add(requests, tables.batch_contact, 2)
    before = live.read().cache()
    before.count()
    credited = before.where("request_cnt = 1 AND customer_id IS NOT NULL").first()
    late = requests.where(F.col("client_id_in_response_table") == credited.customer_id).limit(1)
    live.add(late.withColumn("request_id", F.lit(-77).cast("long")), tables.batch_contact.limit(0), 3)
    after = live.read()
    changed = after.exceptAll(before).select("customer_id").distinct().collect()
    assert [r.customer_id for r in changed] in ([], [credited.customer_id])
    assert after.count() == before.count()
    live.add(requests, tables.batch_contact, 3)  # known already
    assert after.exceptAll(live.read()).count() == 0
