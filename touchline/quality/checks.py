"""Data-quality checks on the CRM inputs: orphans, unknown keys, conflicts and validation on read.

The validators split a table into valid rows and quarantined rows with the
first failing check as ``reason``; valid plus quarantined rows are exactly
the input. They are single narrow passes (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.config import DEFAULT_CONFIG, KNOWN_CHANNELS, AttributionConfig
from touchline.sources.requests import CANONICAL_COLUMNS, DEPOSIT_REQUEST_SOURCE, PRODUCT_REQUEST_SOURCE


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first check whose condition holds, NULL when none does."""
    expr = None
    for reason, failed in checks:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def contact_history_checks(channels: tuple[str, ...] = KNOWN_CHANNELS) -> list[tuple[str, Column]]:
    """Checks of a contact history row, in the order they are reported."""
    return [
        ("null_contact_id", F.col("contact_id").isNull()),
        ("null_customer_id", F.col("customer_id").isNull()),
        ("null_contact_dttm", F.col("contact_dttm").isNull()),
        ("unknown_channel", F.col("channel_cd").isNull() | ~F.col("channel_cd").isin(*channels)),
    ]


def validate_contact_history(contacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with ``reason``) of the contact history."""
    tagged = contacts.withColumn("reason", first_failure(contact_history_checks()))
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.filter(F.col("reason").isNotNull())
    return valid, quarantined


def requests_with_raw_dates(product_requests: DataFrame, deposit_requests: DataFrame) -> DataFrame:
    """Canonical requests of both sources, keeping deposit rows without a line and the raw start text."""
    parts = []
    for source, df in ((PRODUCT_REQUEST_SOURCE, product_requests), (DEPOSIT_REQUEST_SOURCE, deposit_requests)):
        m = source.columns
        parts.append(
            df.select(
                source.line().alias("crm_prod_nm"),
                F.col(m["product_nm"]).alias("product_nm"),
                F.col(m["client_id_in_response_table"]).alias("client_id_in_response_table"),
                F.col(m["request_id"]).alias("request_id"),
                F.col(m["request_dt"]).alias("request_dt"),
                F.col(m["issue_id"]).alias("issue_id"),
                F.col(m["issue_dt"]).alias("issue_dt"),
                F.col(m["start_dt"]).try_cast("timestamp_ntz").alias("start_dt"),
                F.col(m["issue_sum"]).alias("issue_sum"),
                F.col(m["start_dt"]).alias("_start_text"),
            )
        )
    return parts[0].unionByName(parts[1])


# A cast also takes a year or a month alone for a date.
FULL_DATE = r"^\s*[0-9]{4,}-[0-9]{1,2}-[0-9]{1,2}"


def request_checks() -> list[tuple[str, Column]]:
    """Checks of a canonical request row, in the order they are reported."""
    return [
        ("unknown_line", F.col("crm_prod_nm").isNull()),
        ("null_request_id", F.col("request_id").isNull()),
        ("null_customer", F.col("client_id_in_response_table").isNull()),
        ("null_request_dt", F.col("request_dt").isNull()),
        ("issue_before_request", F.col("issue_dt") < F.col("request_dt")),
        (
            "issue_without_id",
            F.col("issue_id").isNull() & (F.col("issue_dt").isNotNull() | F.col("issue_sum").isNotNull()),
        ),
        ("bad_start_dt", F.col("_start_text").isNotNull() & (F.col("start_dt").isNull() | ~F.col("_start_text").rlike(FULL_DATE))),
    ]


def validate_requests(product_requests: DataFrame, deposit_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid canonical rows, quarantined rows with ``reason``) of both request sources."""
    rows = requests_with_raw_dates(product_requests, deposit_requests)
    tagged = rows.withColumn("reason", first_failure(request_checks()))
    valid = tagged.filter(F.col("reason").isNull()).select(*CANONICAL_COLUMNS)
    quarantined = tagged.filter(F.col("reason").isNotNull()).select(*CANONICAL_COLUMNS, "reason")
    return valid, quarantined


def orphan_contact_offers(contact_offers: DataFrame, contacts: DataFrame) -> DataFrame:
    """Offer rows whose contact id is NULL or absent from the contact history."""
    known = contacts.select(F.col("contact_id").alias("_known")).filter(F.col("_known").isNotNull()).distinct()
    return contact_offers.join(known, contact_offers["contact_id"] == known["_known"], "left_anti")


def unknown_customer_contacts(
    contacts: DataFrame, customers: DataFrame, config: AttributionConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Eligible-channel contacts lost because their customer is NULL or not registered."""
    eligible = contacts.filter(F.col("channel_cd").isin(*config.contact_channels))
    known = customers.select(F.col("gold_customer_id").alias("_known")).filter(F.col("_known").isNotNull()).distinct()
    lost = eligible.join(known, eligible["customer_id"] == known["_known"], "left_anti")
    return lost.select("contact_id", "customer_id", "channel_cd", "contact_dttm")


def unknown_branch_customers(customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Register rows whose branch is NULL or missing from the branch dictionary."""
    known = branches.select(F.col("branch_id").alias("_known")).filter(F.col("_known").isNotNull()).distinct()
    missing = customers.join(known, customers["branch_entity_id"] == known["_known"], "left_anti")
    reason = F.when(F.col("branch_entity_id").isNull(), "null_branch").otherwise("unknown_branch")
    return missing.select("gold_customer_id", "branch_entity_id", reason.alias("reason"))


def offers_missing_product(contact_offers: DataFrame, offers: DataFrame, products: DataFrame) -> DataFrame:
    """Contacted offers with no catalogue row ('no_offer') or only unknown product codes ('no_product')."""
    used = contact_offers.filter(F.col("offer_id").isNotNull()).select("offer_id").distinct()
    codes = products.select(F.col("product_cd").alias("_code")).filter(F.col("_code").isNotNull()).distinct()
    cat = offers.filter(F.col("offer_id").isNotNull()).join(codes, offers["product_cd"] == codes["_code"], "left")
    per_offer = cat.groupBy(F.col("offer_id").alias("_o")).agg(F.max(F.col("_code").isNotNull()).alias("_known"))
    j = used.join(per_offer, used["offer_id"] == per_offer["_o"], "left")
    reason = F.when(F.col("_o").isNull(), "no_offer").when(~F.col("_known"), "no_product")
    return j.select("offer_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def reaction_conflicts(reactions: DataFrame) -> DataFrame:
    """(offer, customer) pairs with several reaction rows, and how many flag combinations they carry."""
    flags = F.struct("agree_resp", "think_resp", "delay_resp", "sounded_resp", "decline_resp")
    agg = reactions.groupBy("offer_id", "gold_customer_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct(flags).alias("n_variants")
    )
    return agg.filter(F.col("n_rows") >= 2)
