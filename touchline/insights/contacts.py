"""Contact-history profiles: volumes per day and channel, per customer, and heavy receivers.

All of these are single aggregations with map-side combine, so a customer
who gets a large share of all contacts costs no more than any other group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def channel_daily_contacts(contacts: DataFrame) -> DataFrame:
    """Rows, distinct contacts and distinct customers per calendar date and channel (as written)."""
    return contacts.groupBy(F.to_date("contact_dttm").alias("contact_date"), "channel_cd").agg(
        F.count(F.lit(1)).alias("contact_rows"),
        F.countDistinct("contact_id").alias("contacts"),
        F.countDistinct("customer_id").alias("customers"),
    )


def channel_mix_per_customer(contacts: DataFrame) -> DataFrame:
    """Distinct contacts and first/last contact time per customer and channel."""
    return (
        contacts.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "channel_cd")
        .agg(
            F.countDistinct("contact_id").alias("contacts"),
            F.min("contact_dttm").alias("first_dttm"),
            F.max("contact_dttm").alias("last_dttm"),
        )
    )


def contact_frequency_histogram(contacts: DataFrame) -> DataFrame:
    """How many customers received each number of distinct contacts."""
    per_customer = (
        contacts.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.countDistinct("contact_id").alias("n_contacts"))
    )
    return per_customer.groupBy("n_contacts").agg(F.count(F.lit(1)).alias("customers"))


def delivery_status_breakdown(contacts: DataFrame) -> DataFrame:
    """Share of each delivery status within each channel; shares of a channel sum to 1."""
    counts = contacts.groupBy("channel_cd", "delivery_status").agg(F.count(F.lit(1)).alias("contact_rows"))
    # The window runs over the aggregate: one row per (channel, status) pair.
    per_channel = Window.partitionBy("channel_cd")
    return counts.withColumn(
        "share", F.col("contact_rows").cast("double") / F.sum("contact_rows").over(per_channel).cast("double")
    )


def last_contact_per_customer(contacts: DataFrame) -> DataFrame:
    """Each customer's latest contact, ties broken by the larger contact id, then channel."""
    latest = F.max(F.struct("contact_dttm", "contact_id", "channel_cd")).alias("_last")
    agg = contacts.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(latest)
    return agg.select(
        "customer_id",
        F.col("_last.contact_id").alias("contact_id"),
        F.col("_last.contact_dttm").alias("contact_dttm"),
        F.col("_last.channel_cd").alias("channel_cd"),
    )


def heavy_customers(contacts: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Customers whose share of all contact rows is at least ``min_share``.

    The per-customer row counts are exact (a count with map-side combine is
    as cheap as a sketch here), so the listed shares are exact too; the
    default threshold sits between the 0.5% and 1% marks of a heavy receiver.
    """
    # The grand total is one number, computed by its own aggregate job.
    total = contacts.count()
    per_customer = contacts.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    share = F.col("_rows").cast("double") / F.lit(float(max(total, 1)))
    return per_customer.filter(share >= F.lit(min_share)).select(
        "customer_id", F.col("_rows").cast("double").alias("approx_rows"), share.alias("approx_share")
    )


def duplicate_contact_rows(contacts: DataFrame) -> DataFrame:
    """Contact rows that occur more than once, with their number of copies (NULLs equal)."""
    cols = contacts.columns
    return (
        contacts.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2).select(*cols, "copies")
    )
