"""Streams over inputs split into several files give the batch answers, and restarts add nothing."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from touchline.insights import sql as isql
from touchline.operators import sql as osql
from touchline.plans.jobs import load, stored_communications
from touchline.sources.versions import Change, VersionedTables
from touchline.streaming import streams


def split_into_files(spark, src_folder, name, dest, parts=3):
    """Write table ``name`` as ``parts`` files (with every row copied into one extra file for some rows)."""
    df = spark.read.parquet(f"{src_folder}/{name}.parquet")
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(parts))
    (dest / f"{name}.parquet").mkdir()
    for k in range(parts):
        # Rows of bucket 0 also reappear in the last file, so copies span batches.
        part = df.filter((bucket == k) | ((bucket == 0) & F.lit(k == parts - 1)))
        part.coalesce(1).write.parquet(f"{dest}/staging_{name}_{k}")
        for f in (dest / f"staging_{name}_{k}").glob("*.parquet"):
            f.rename(dest / f"{name}.parquet" / f"part-{k}.parquet")


@pytest.fixture(scope="module")
def folder(spark, sf0001, tmp_path_factory):
    dest = tmp_path_factory.mktemp("stream-src")
    for name in ["contact_history", "batch_contact", "product_request", "deposit_request", "app_offer_history"]:
        split_into_files(spark, sf0001, name, dest)
    return dest


@pytest.fixture(scope="module")
def duck0001(sf0001):
    from conftest import duck_for

    return duck_for(sf0001)


def test_contact_ingest_keeps_each_distinct_row_once(spark, folder, duck0001, tmp_path):
    table, cp = str(tmp_path / "t"), str(tmp_path / "cp")
    out = streams.ingest_distinct_contacts(spark, str(folder), table, cp)
    assert_same(out, duck0001, isql.DISTINCT_CONTACT_ROWS_SQL)
    again = streams.ingest_distinct_contacts(spark, str(folder), table, cp)
    assert again.count() == out.count()


def test_batch_counts_survive_restart(spark, folder, duck0001, tmp_path):
    table, cp = str(tmp_path / "t"), str(tmp_path / "cp")
    glob = "part-[01].parquet"
    streams.running_batch_contact_counts(spark, str(folder), table, cp, file_glob=glob)
    # Restart with the full set of files: only the new file is read, the state carries the rest.
    out = streams.running_batch_contact_counts(spark, str(folder), table, cp)
    expected = (
        "SELECT crm_prod_nm, customer_id, COUNT(*) AS contacts, MAX(contact_dt) AS last_contact_dt FROM ("
        f"SELECT * FROM read_parquet('{folder}/batch_contact.parquet/*.parquet')) GROUP BY 1, 2"
    )
    assert_same(out, duckdb.connect(), expected)


def test_counts_after_a_merge_and_a_repeated_batch(spark, folder, tmp_path, monkeypatch):
    """One file a batch. The stream stops once after a batch is stored, so that batch comes again."""
    monkeypatch.setattr(streams, "MERGE_EVERY", 2)
    commit, numbers = Change.commit, []

    def stops(self, number):
        commit(self, number)
        numbers.append(number)
        if numbers == [0, 1]:
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(Change, "commit", stops)
    table = str(tmp_path / "t")
    run = lambda: streams.running_batch_contact_counts(spark, str(folder), table, str(tmp_path / "cp"), max_files_per_trigger=1)
    with pytest.raises(Exception, match="stopped for the test"):
        run()
    expected = (
        "SELECT crm_prod_nm, customer_id, COUNT(*) AS contacts, MAX(contact_dt) AS last_contact_dt FROM ("
        f"SELECT * FROM read_parquet('{folder}/batch_contact.parquet/*.parquet')) GROUP BY 1, 2"
    )
    assert_same(run(), duckdb.connect(), expected)
    assert numbers == [0, 1, 2]
    assert sorted(VersionedTables(spark, table)._tables["log"]["parts"]) == ["1", "2"]  # 0 and 1 are merged


def test_request_attribution_matches_batch(spark, folder, sf0001, duck0001, tmp_path):
    comms = stored_communications(spark, load(spark, sf0001))
    out = streams.stream_last_touch(spark, str(folder), comms, str(tmp_path / "t"), str(tmp_path / "cp"))
    # Copies of request rows in a later file change nothing: the result is the batch answer.
    assert_same(out, duck0001, osql.LAST_TOUCH_SQL)


def test_app_contacts_ids_are_unique_and_gapless(spark, folder, sf0001, tmp_path):
    t = load(spark, sf0001)
    table, cp = str(tmp_path / "t"), str(tmp_path / "cp")
    out = streams.stream_app_contacts(spark, str(folder), t.client_register, t.branch_dict, table, cp)
    ids = [r[0] for r in out.select("contact_id").collect()]
    assert len(ids) == len(set(ids))
    assert sorted(ids) == list(range(10_000_000_001, 10_000_000_001 + len(ids)))
    again = streams.stream_app_contacts(spark, str(folder), t.client_register, t.branch_dict, table, cp)
    assert again.count() == len(ids)
    from touchline.operators.app_contacts import app_contacts

    batch = app_contacts(t.app_offer_history, t.client_register, t.branch_dict).drop("contact_id")
    assert sorted(map(tuple, batch.collect()), key=repr) == sorted(map(tuple, out.drop("contact_id").collect()), key=repr)
