"""Reading inputs with their declared types."""

from __future__ import annotations

import pytest

from touchline.sources.schemas import CONTACT_OFFER
from touchline.sources.tables import TABLE_NAMES, CrmTables, conform


def test_text_and_fractional_ids_read_as_bigint(spark):
    # Made-up ids written as text, as some exports do.
    df = spark.createDataFrame([("12.0", "7", "C1"), ("12.5", None, "C2")], "contact_id string, offer_id string, campaign_cd string")
    rows = conform(df, CONTACT_OFFER).collect()
    assert [(r.contact_id, r.offer_id) for r in rows] == [(12, 7), (13, None)]
    assert conform(df, CONTACT_OFFER).schema["contact_id"].dataType.simpleString() == "bigint"


def test_missing_column_is_an_error(spark):
    df = spark.createDataFrame([(1,)], "contact_id bigint")
    with pytest.raises(ValueError):
        conform(df, CONTACT_OFFER)


def test_tables_load_lazily(spark, odd):
    tables = CrmTables.load(spark, odd)
    assert tables._frames == {}
    assert tables.contact_history.columns[0] == "channel_cd"
    assert list(tables._frames) == ["contact_history"]
    assert len(TABLE_NAMES) == 12
