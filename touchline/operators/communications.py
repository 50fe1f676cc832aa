"""The communications table: every attributable contact and offer, plus app shows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import DEFAULT_CONFIG, AttributionConfig
from touchline.functions.classify import product_line
from touchline.operators.app_contacts import app_contacts
from touchline.operators.enrich import COMMUNICATION_COLUMNS, enriched_contacts


def build_communications(
    tables, config: AttributionConfig = DEFAULT_CONFIG, dictionary: DataFrame | None = None
) -> DataFrame:
    """Contacts enriched with branch, offers, reactions, product, campaign and line, plus app rows."""
    rows = enriched_contacts(tables, config, dictionary)
    if config.include_app_contacts:
        app = app_contacts(tables.app_offer_history, tables.client_register, tables.branch_dict, config)
        rows = rows.unionByName(app)
    return rows.select(*COMMUNICATION_COLUMNS)


def build_campaign_dictionary(contact_rows: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Classify every distinct (campaign_nm, product_cd) pair of the enriched contact rows.

    NULLs are kept as pairs; the classifier reads a NULL code as empty and
    gives NULL for a NULL name. The distinct pairs are few (campaigns times
    products), so the classifier runs once per pair, not per contact.
    """
    pairs = contact_rows.select("campaign_nm", "product_cd").distinct()
    return pairs.withColumn("crm_prod_nm", product_line("campaign_nm", "product_cd", config.classifier_rules))


def classify_campaign_names(campaigns: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Product line of every campaign of the catalogue judged by its name alone (empty code)."""
    pairs = campaigns.select("campaign_cd", "campaign_nm").distinct()
    return pairs.withColumn(
        "crm_prod_nm", product_line(F.col("campaign_nm"), F.lit(None).cast("string"), config.classifier_rules)
    )
