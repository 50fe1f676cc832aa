"""Small cases with results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from touchline.insights.campaigns import campaign_code_name_groups, campaign_dictionary_drift
from touchline.quality.checks import FULL_DATE
from touchline.sources import schemas
from touchline.sources.requests import RequestSource, harmonize_sources
from touchline.sources.sinks import table_exists, write_table
from touchline.sources.tables import scan_table


def test_a_chain_of_300_codes_is_one_group(spark):
    rows = [(f"C{k:04d}", f"name {k + step}") for k in range(300) for step in (0, 1)]
    rows += [("D1", None), ("D2", None), (None, "name 5"), ("E", "alone")]
    got = {r.campaign_cd: (r.group_cd, r.group_size) for r in campaign_code_name_groups(spark.createDataFrame(rows, "campaign_cd string, campaign_nm string")).collect()}
    assert len(got) == 303
    assert {got[f"C{k:04d}"] for k in range(300)} == {("C0000", 300)}
    assert got["D1"] == ("D1", 1) and got["D2"] == ("D2", 1) and got["E"] == ("E", 1)


def test_a_start_date_needs_a_day(spark):
    texts = {"2024": False, "2024-05": False, "2024-05-07": True, "2024-05-07 10:00:00": True}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.col("t").rlike(FULL_DATE).alias("full")).collect()
    assert {r.t: r.full for r in rows} == texts


def test_partitioned_tables_without_rows_or_partition_values(spark, tmp_path):
    for name, rows in (("empty", []), ("no-line", [(1, None), (2, None)])):
        stored = write_table(spark.createDataFrame(rows, "id long, line string"), str(tmp_path / name), ["line"])
        assert [tuple(r) for r in stored.orderBy("id").collect()] == rows
        assert stored.dtypes == [("id", "bigint"), ("line", "string")]
    assert not table_exists(spark, str(tmp_path / "absent"))


def test_a_missing_column_is_an_error(spark, tmp_path):
    spark.range(3).select(F.col("id").alias("branch_id")).write.parquet(str(tmp_path / "b"))
    with pytest.raises(ValueError, match="branch_nm"):
        scan_table(spark, str(tmp_path / "b"), schemas.BRANCH_DICT)


def test_stored_lines_that_the_rules_no_longer_give(spark):
    stored = [("x dolphin ", "a", "dolphin"), ("x dolphin ", "b", "Dolphin"), (None, "c", "pills"), ("other", None, None)]
    stored += [("x dolphin ", "b", "Dolphin"), ("monkey", None, "monkey"), ("monkey", None, "pills")]
    used = [("x dolphin ", "a"), ("monkey", None), ("monkey", "d"), ("monkey", "d"), (None, None)]
    got = campaign_dictionary_drift(
        spark.createDataFrame(stored, schemas.CAMPAIGN_PRODUCTS), spark.createDataFrame(used, "campaign_nm string, product_cd string")
    )
    assert set(map(tuple, got.collect())) == {
        ("x dolphin ", "b", "Dolphin", "dolphin", True),
        (None, "c", "pills", None, True),
        ("monkey", None, "pills", "monkey", True),
        ("monkey", "d", None, "monkey", False),
    }
    assert got.count() == 4


def test_three_request_sources_with_their_own_column_names(spark):
    names = ["product_nm", "client_id_in_response_table", "request_id", "request_dt", "issue_id", "issue_dt", "start_dt", "issue_sum"]
    sources = []
    for k, line in enumerate(("pills", "monkey", "gepard")):
        own = {name: f"s{k}_{name}" for name in names}
        row = spark.range(1).select(*[F.lit(None).cast("string").alias(c) for n, c in own.items() if n != "request_id"], F.lit(k).alias(own["request_id"]))
        sources.append((RequestSource(f"source_{k}", own, lambda line=line: F.lit(line)), row))
    got = harmonize_sources(sources)
    assert {(r.crm_prod_nm, r.request_id) for r in got.collect()} == {("pills", 0), ("monkey", 1), ("gepard", 2)}
    assert [f.dataType for f in got.schema] == [f.dataType for f in schemas.CANONICAL_REQUEST]
