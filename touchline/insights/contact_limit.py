"""What a limit on contacts per customer would cost, found by replaying the contact history.

Whether a contact is kept depends on the contacts kept before it, so each customer's contacts
are taken in order. Usual customers are replayed in one group each. A customer with very many
contacts never comes into one task: step by step, an aggregate over all contacts finds the next
one to keep. At most ``limit`` contacts are kept in ``days`` days, so the number of steps grows
with the length of the history and not with the number of contacts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.config import DEFAULT_CONFIG, AttributionConfig
from touchline.operators.attribution import WINNER_FIELDS, attributable_communications, attribute_last_touch
from touchline.session import materialize

CONTACT = ["customer_id", "contact_id", "contact_dttm"]
# Customers with more contacts than this are replayed by aggregates.
GROUP_CONTACTS = 200_000


def _fits(kept: Column, moment: Column, limit: int, days: int) -> Column:
    """Whether fewer than ``limit`` of the kept contacts are less than ``days`` days older."""
    oldest = F.try_element_at(kept, F.lit(-limit))["contact_dttm"]
    return F.coalesce(oldest <= moment["contact_dttm"] - F.make_dt_interval(F.lit(days)), F.lit(True))


def _replay_by_steps(contacts: DataFrame, limit: int, days: int) -> DataFrame:
    kept = contacts.groupBy("customer_id").agg(F.array(F.min("moment")).alias("kept"))
    kept = materialize(kept, "first-contacts")
    while True:
        later = contacts.join(kept, "customer_id").where(F.col("moment") > F.element_at("kept", -1))
        later = later.where(_fits(F.col("kept"), F.col("moment"), limit, days))
        found = materialize(later.groupBy("customer_id").agg(F.min("moment").alias("next")), "next-contacts")
        if found.isEmpty():
            return kept
        longer = F.when(F.col("next").isNull(), F.col("kept")).otherwise(F.concat("kept", F.array("next")))
        kept = materialize(kept.join(found, "customer_id", "left").select("customer_id", longer.alias("kept")), "kept-so-far")


def kept_contacts(contacts: DataFrame, limit: int = 2, days: int = 7) -> DataFrame:
    """The contacts that go out if no customer gets more than ``limit`` within ``days`` days.

    Contacts are taken by time, then by id, and a dropped one never counts against later ones.
    Repeated rows are one contact. Rows without a customer or a time are left out.
    """
    moment = F.struct("contact_dttm", F.col("contact_id").isNull().alias("no_id"), "contact_id")
    usable = contacts.where("customer_id IS NOT NULL AND contact_dttm IS NOT NULL")
    rows = materialize(usable.select("customer_id", moment.alias("moment")).distinct(), "contacts-in-order")
    busy = rows.groupBy("customer_id").count().where(F.col("count") > GROUP_CONTACTS).select("customer_id")
    busy = materialize(busy, "busy-customers")
    usual = rows.join(busy, "customer_id", "left_anti").groupBy("customer_id")
    usual = usual.agg(F.sort_array(F.collect_list("moment")).alias("moments"))
    keep = lambda kept, m: F.when(_fits(kept, m, limit, days), F.concat(kept, F.array(m))).otherwise(kept)
    kept = usual.select("customer_id", F.aggregate("moments", F.slice("moments", 1, 0), keep).alias("kept"))
    if not busy.isEmpty():
        kept = kept.unionByName(_replay_by_steps(rows.join(busy, "customer_id", "left_semi"), limit, days))
    return kept.select("customer_id", F.explode("kept").alias("moment")).select(
        "customer_id", F.col("moment.contact_id").alias("contact_id"), F.col("moment.contact_dttm").alias("contact_dttm")
    )


def contact_limit_impact(
    comms: DataFrame, requests: DataFrame, limit: int = 2, days: int = 7, config: AttributionConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Contacts and credited requests of each product line, with and without the limit.

    ``credited_kept`` requests still find a contact; ``moved`` counts those of them whose credit
    goes to another contact. App offers are no contacts here. Every product line has a row.
    """
    sent = comms.where(F.col("channel_cd").isin(*config.contact_channels))
    kept = kept_contacts(sent.select(*CONTACT), limit, days)
    kept = kept.select(*(F.col(c).alias(f"kept_{c}") for c in CONTACT), F.lit(1).alias("kept"))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"kept_{c}")) for c in CONTACT))
    touches = attributable_communications(sent, config).where("contact_dttm IS NOT NULL AND customer_id IS NOT NULL")
    touches = touches.select("crm_prod_nm", *WINNER_FIELDS).join(kept, same, "left")
    touches = materialize(touches.select("crm_prod_nm", *WINNER_FIELDS, "kept"), "limited-contacts")
    volume = touches.select("crm_prod_nm", *CONTACT, "kept").distinct().groupBy("crm_prod_nm")
    volume = volume.agg(F.count("*").alias("contacts"), F.count("kept").alias("kept_contacts"))

    won = lambda rows, name: attribute_last_touch(rows, requests, config).select(
        F.col("crm_prod_nm").alias(f"{name}_line"), F.col("request_id").alias(f"{name}_request"), F.struct(*CONTACT).alias(name)
    )
    before, after = won(touches, "before"), won(touches.where("kept = 1"), "after")
    same_request = (F.col("before_line") == F.col("after_line")) & F.col("before_request").eqNullSafe(F.col("after_request"))
    credit = before.join(after, same_request, "left").groupBy(F.col("before_line").alias("crm_prod_nm")).agg(
        F.count("*").alias("credited"),
        F.count("after").alias("credited_kept"),
        F.count_if(F.col("after").isNotNull() & (F.col("before") != F.col("after"))).alias("moved"),
    )
    lines = comms.sparkSession.createDataFrame([(line,) for line in config.product_lines], "crm_prod_nm string")
    return lines.join(volume, "crm_prod_nm", "left").join(credit, "crm_prod_nm", "left").fillna(0)
