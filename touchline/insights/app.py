"""Mobile-app offer show volumes and repeated shows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import DEFAULT_CONFIG, AttributionConfig
from touchline.operators.attribution import WINNER_FIELDS, last_touch_winners
from touchline.operators.enrich import assign_product_line, attach_campaigns


def _whole_row(df: DataFrame):
    return F.struct(*[F.col(c) for c in df.columns])


def app_offer_daily_volume(app_offers: DataFrame) -> DataFrame:
    """Per show date: rows, distinct rows, offers, rejected and converted shows, customers."""
    return app_offers.groupBy(F.to_date("creation_dt").alias("show_date")).agg(
        F.count(F.lit(1)).alias("shown_rows"),
        F.countDistinct(_whole_row(app_offers)).alias("distinct_rows"),
        F.countDistinct("offer_id").alias("offers"),
        F.count(F.when(F.col("product_cd") == "Rejected", 1)).alias("rejected"),
        F.count(F.when(F.col("product_cd") == "Convert", 1)).alias("converted"),
        F.countDistinct("gold_customer_id").alias("customers"),
    )


def duplicate_app_offer_views(app_offers: DataFrame) -> DataFrame:
    """Offers shown more than once to a customer: rows, distinct times, exact copies, first and last time."""
    agg = app_offers.groupBy("gold_customer_id", "offer_id").agg(
        F.count(F.lit(1)).alias("shown_rows"),
        F.countDistinct("creation_dt").alias("distinct_times"),
        F.countDistinct(_whole_row(app_offers)).alias("_distinct_rows"),
        F.min("creation_dt").alias("first_dt"),
        F.max("creation_dt").alias("last_dt"),
    )
    agg = agg.filter(F.col("shown_rows") >= 2)
    return agg.select(
        "gold_customer_id",
        "offer_id",
        "shown_rows",
        "distinct_times",
        (F.col("shown_rows") - F.col("_distinct_rows")).alias("exact_copies"),
        "first_dt",
        "last_dt",
    )


def app_offer_credit(
    comms: DataFrame, requests: DataFrame, app_rows: DataFrame, campaigns: DataFrame, config: AttributionConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Requests per line and the channel that has their credit today, and how many go to app offers.

    App offers normally earn nothing, because they carry no product line. Here each gets the
    line of its campaign and competes with the communications. The later of the two winners is
    the winner among all, so the communications are ranked once, without the app offers.
    """
    offers = attach_campaigns(app_rows.drop("campaign_nm", "crm_prod_nm"), campaigns)
    offers = assign_product_line(offers, config=config)
    winner = F.struct(*(F.col(f"w_{name}").alias(name) for name in WINNER_FIELDS)).alias("winner")
    key = ["crm_prod_nm", "request_id"]
    former = last_touch_winners(comms, requests, config).select(*key, winner, F.col("w_channel_cd").alias("former_channel"))
    by_app = last_touch_winners(offers, requests, config).select(*key, winner)
    now = former.unionByName(by_app, allowMissingColumns=True).groupBy(*key).agg(
        F.max("winner").alias("winner"), F.max("former_channel").alias("former_channel")
    )
    return now.groupBy("crm_prod_nm", "former_channel").agg(
        F.count("*").alias("requests"), F.count_if(F.col("winner.channel_cd") == config.app_channel).alias("to_app")
    )
