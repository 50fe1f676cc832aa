"""Hand-worked cases of the campaign classifier (campaign names are made up for the test)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchline.functions.classify import product_line

CASES = [
    ("Spring DOLPHIN promo", "P1", "dolphin"),
    ("a Spring DOLPHIN promo", "P1", "dolphin"),
    ("a PS b", "P1", "dolphin"),
    ("a dolphin+PS b", "P1", "dolphin"),
    ("dolphin", "P1", None),
    ("big casatka pills", "P1", "casatka"),
    ("LN_top up", "P1", "pills"),
    ("lnx", "P1", None),
    ("Gepard deposit", "P1", "gepard"),
    ("Gepard deposit", "gepard_save", "gepard"),
    ("Gepard deposit", "gepard_saved_x", "gepard_saved"),
    ("Gepard deposit", None, "gepard"),
    ("Monkey home", "gepard_save", "gepard_saved"),
    ("Monkey home", "GEPARD_SAVE", "monkey"),
    ("Fraud alert", "P1", "No product"),
    ("Lion club", "P1", "No product"),
    ("lion club", "P1", None),
    (None, "gepard_save", None),
    ("ЦФО Spring DOLPHIN promo wave  ", "P1", "dolphin"),
]


def test_classifier_cases(spark):
    df = spark.createDataFrame(CASES, "campaign_nm string, product_cd string, expected string")
    got = df.select("expected", product_line("campaign_nm", "product_cd").alias("line")).collect()
    for row, case in zip(got, CASES):
        assert row["line"] == row["expected"], case


def test_strict_mode_rejects_null_name(spark):
    df = spark.createDataFrame([(None, "P1")], "campaign_nm string, product_cd string")
    with pytest.raises(Exception):
        df.select(product_line(F.col("campaign_nm"), F.col("product_cd"), strict=True)).collect()
