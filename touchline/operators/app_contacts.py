"""Mobile-app offer shows turned into communications rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import DEFAULT_CONFIG, NO_PRODUCT, AttributionConfig
from touchline.functions.lookup import null_typed
from touchline.operators.enrich import COMMUNICATION_COLUMNS
from touchline.operators.numbering import gapless_row_numbers

APP_KEY_COLUMNS = ["gold_customer_id", "creation_dt", "offer_id", "product_cd", "campaign_cd"]
# App contacts are numbered in this order.
APP_ORDER = [*APP_KEY_COLUMNS, "branch_id", "branch_nm"]


def distinct_app_offers(app_offers: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct app offer shows whose product code is a product, not a status or NULL."""
    rows = app_offers.select(*APP_KEY_COLUMNS)
    rows = rows.filter(F.col("product_cd").isNotNull() & ~F.col("product_cd").isin(*config.app_excluded_codes))
    return rows.distinct()


def shows_with_branch(
    app_offers: DataFrame,
    customers: DataFrame,
    branches: DataFrame,
    config: AttributionConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Distinct app offer shows with the customer's branch; unknown customers are kept (left join)."""
    shows = distinct_app_offers(app_offers, config)
    reg = customers.select(
        F.col("gold_customer_id").alias("_reg_customer"), F.col("branch_entity_id").alias("_reg_branch")
    )
    br = branches.select(F.col("branch_id").alias("_br_id"), F.col("branch_nm").alias("_br_nm"))
    j = shows.join(reg, shows["gold_customer_id"] == reg["_reg_customer"], "left")
    j = j.join(br, j["_reg_branch"] == br["_br_id"], "left")
    return j.select(*APP_KEY_COLUMNS, F.col("_br_id").alias("branch_id"), F.col("_br_nm").alias("branch_nm"))


def app_contacts(
    app_offers: DataFrame,
    customers: DataFrame,
    branches: DataFrame,
    config: AttributionConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Contact rows of channel ``mob_app`` with synthetic, gapless contact ids.

    Ids are the offset plus 1..N in the order customer, show time, offer, product, campaign,
    branch id, branch name, ascending with NULLs last. The rows always get the line
    ``No product``, so they are reported but never credited.
    """
    shows = shows_with_branch(app_offers, customers, branches, config)
    order = [F.col(c).asc_nulls_last() for c in APP_ORDER]
    return as_contacts(gapless_row_numbers(shows, order, "_n", start=config.app_contact_id_offset + 1), "_n", config)


def as_contacts(numbered: DataFrame, id_column: str, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Communications rows of numbered shows; ``id_column`` becomes the contact id."""
    out = numbered.select(
        F.lit(config.app_channel).alias("channel_cd"),
        F.lit("SENT").alias("contact_history_status_cd"),
        F.col(id_column).cast("bigint").alias("contact_id"),
        F.lit(0).cast("int").alias("ctrl_grp_flg"),
        F.col("gold_customer_id").alias("customer_id"),
        F.lit("SENT").alias("delivery_status"),
        null_typed("bigint").alias("participant_id"),
        F.col("creation_dt").alias("contact_dttm"),
        "branch_id",
        "branch_nm",
        "offer_id",
        "campaign_cd",
        null_typed("int").alias("agree_resp"),
        null_typed("int").alias("think_resp"),
        null_typed("int").alias("delay_resp"),
        null_typed("int").alias("sounded_resp"),
        null_typed("int").alias("decline_resp"),
        "product_cd",
        F.col("product_cd").alias("product_name"),
        F.col("product_cd").alias("campaign_nm"),
        F.lit(NO_PRODUCT).alias("crm_prod_nm"),
    )
    return out.select(*COMMUNICATION_COLUMNS)
