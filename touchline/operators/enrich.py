"""Enrichment of outbound contacts into communications rows.

Each step is a plain DataFrame function, so the steps compose with
``DataFrame.transform`` and Catalyst sees one plan. All joins use plain
equality: NULL keys never match, and a repeated key on a lookup multiplies
rows on purpose (that is how the report counts).

Scale notes: the contact history is the largest input. Fixed dictionaries
(branches, products, campaigns) is broadcast by Spark's size threshold
(a checked size, with a sort-merge join beyond it). Growing
lookups (customer register, offers, reactions) are joined by shuffle; AQE
splits the partitions of very active customers (skew join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import DEFAULT_CONFIG, AttributionConfig
from touchline.functions.classify import product_line
from touchline.session import materialize

CONTACT_COLUMNS = [
    "channel_cd",
    "contact_history_status_cd",
    "contact_id",
    "ctrl_grp_flg",
    "customer_id",
    "delivery_status",
    "participant_id",
    "contact_dttm",
]
BRANCH_COLUMNS = ["branch_id", "branch_nm"]
OFFER_COLUMNS = ["offer_id", "campaign_cd"]
REACTION_COLUMNS = ["agree_resp", "think_resp", "delay_resp", "sounded_resp", "decline_resp"]
PRODUCT_COLUMNS = ["product_cd", "product_name"]
# Up to this many reactions of an offer travel with each of its rows.
FEW_REACTIONS = 3

COMMUNICATION_COLUMNS = (
    CONTACT_COLUMNS
    + BRANCH_COLUMNS
    + OFFER_COLUMNS
    + REACTION_COLUMNS
    + PRODUCT_COLUMNS
    + ["campaign_nm", "crm_prod_nm"]
)


def contacts_with_branch(
    contacts: DataFrame,
    customers: DataFrame,
    branches: DataFrame,
    config: AttributionConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Contacts of the attributable channels whose customer is registered, with the branch.

    The channel test is exact (case and spaces count). The customer join is
    inner, so contacts of unknown or NULL customers drop and a customer with
    two register rows gives two rows. The branch comes from the branch
    dictionary, NULL when the register's branch is unknown.
    """
    return attach_branches(registered_contacts(contacts, customers, config), branches)


def registered_contacts(contacts: DataFrame, customers: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Contacts of the attributable channels with the ``branch_entity_id`` of the customer's register row."""
    c = contacts.filter(F.col("channel_cd").isin(*config.contact_channels)).select(*CONTACT_COLUMNS)
    reg = customers.select(F.col("gold_customer_id").alias("_reg_customer"), "branch_entity_id")
    j = c.join(reg, c["customer_id"] == reg["_reg_customer"], "inner")
    return j.select(*CONTACT_COLUMNS, "branch_entity_id")


def attach_branches(rows: DataFrame, branches: DataFrame) -> DataFrame:
    """Replace the register's ``branch_entity_id`` by the branch's id and name, NULL when it is unknown."""
    br = branches.select(F.col("branch_id").alias("_br_id"), F.col("branch_nm").alias("_br_nm"))
    j = rows.join(br, rows["branch_entity_id"] == br["_br_id"], "left")
    kept = [c for c in rows.columns if c != "branch_entity_id"]
    return j.select(*kept, F.col("_br_id").alias("branch_id"), F.col("_br_nm").alias("branch_nm"))


def attach_offers(contacts: DataFrame, contact_offers: DataFrame) -> DataFrame:
    """One row per contact and offer made in it; a contact without offers keeps one NULL row.

    Adds every column of ``contact_offers`` but its contact id.
    """
    added = [c for c in contact_offers.columns if c != "contact_id"]
    co = contact_offers.select(F.col("contact_id").alias("_co_contact"), *added)
    j = contacts.join(co, contacts["contact_id"] == co["_co_contact"], "left")
    return j.select(*contacts.columns, *added)


def attach_reactions(rows: DataFrame, reactions: DataFrame) -> DataFrame:
    """Add the customer's five reaction flags to each contact and offer row.

    Matching is on offer and customer. Reactions are not deduplicated: k
    reaction rows of a pair give k rows; without one the flags are NULL.
    """
    r = reactions.select(
        F.col("offer_id").alias("_r_offer"),
        F.col("gold_customer_id").alias("_r_customer"),
        *[F.col(c).cast("int").alias(f"_r_{c}") for c in REACTION_COLUMNS],
    )
    j = rows.join(
        r, (rows["offer_id"] == r["_r_offer"]) & (rows["customer_id"] == r["_r_customer"]), "left"
    )
    return j.select(*rows.columns, *[F.col(f"_r_{c}").alias(c) for c in REACTION_COLUMNS])


def attach_offers_and_reactions(
    contacts: DataFrame, offered: DataFrame, reactions: DataFrame, few: int = FEW_REACTIONS
) -> DataFrame:
    """The rows of :func:`attach_offers` and then :func:`attach_reactions`, with the wide rows shuffled once.

    Offers are mostly personal, so most have few reactions. These join the narrow ``offered`` rows
    by offer, and the contact's customer picks theirs. Offers with more than ``few`` reactions are
    looked up first; theirs are joined by offer and customer.
    """
    flags = [F.col(c).cast("int").alias(c) for c in REACTION_COLUMNS]
    r = reactions.select(F.col("offer_id").alias("_r_offer"), F.col("gold_customer_id").alias("_r_customer"), *flags)
    r = r.filter(F.col("_r_offer").isNotNull() & F.col("_r_customer").isNotNull())
    sizes = r.groupBy("_r_offer").agg(F.count(F.lit(1)).alias("_size"))
    shared = materialize(sizes.filter(F.col("_size") > few).select("_r_offer"), "shared-offers")
    any_shared = not shared.isEmpty()

    personal = r.join(shared, "_r_offer", "left_anti") if any_shared else r
    personal = personal.groupBy("_r_offer").agg(F.collect_list(F.struct("_r_customer", *REACTION_COLUMNS)).alias("_reactions"))
    offered = offered.join(personal, offered["offer_id"] == personal["_r_offer"], "left").drop("_r_offer")
    rows = attach_offers(contacts, offered)
    kept = [c for c in rows.columns if c != "_reactions"]
    own = F.filter("_reactions", lambda x: x["_r_customer"] == F.col("customer_id"))
    rows = rows.select(*kept, F.explode_outer(own).alias("_own"))
    found = {c: F.col("_own")[c] for c in REACTION_COLUMNS}
    if any_shared:
        common = r.join(shared, "_r_offer", "left_semi")
        rows = rows.join(common, (rows["offer_id"] == common["_r_offer"]) & (rows["customer_id"] == common["_r_customer"]), "left")
        # An offer's reactions are all on one side, so the other one is NULL.
        found = {c: F.coalesce(flag, F.col(c)) for c, flag in found.items()}
    return rows.select(*kept, *[flag.alias(c) for c, flag in found.items()])


def offers_in_use(offers: DataFrame, used_offer_ids: DataFrame) -> DataFrame:
    """Offer catalogue rows whose offer_id some contact used (semi join; rows are not multiplied)."""
    used = used_offer_ids.select(F.col("offer_id").alias("_used_offer")).filter(F.col("_used_offer").isNotNull())
    return offers.join(used, offers["offer_id"] == used["_used_offer"], "left_semi")


def attach_product_codes(rows: DataFrame, offers: DataFrame, reduce_offers: bool = False) -> DataFrame:
    """Add each offer's product code from the offer catalogue.

    ``reduce_offers`` first shrinks the catalogue to the offers in ``rows``
    (a semi join); it never changes the result and pays off when the
    catalogue is much larger than the contacted offers.
    """
    cat = offers.select("offer_id", "product_cd")
    if reduce_offers:
        cat = offers_in_use(cat, rows.select("offer_id"))
    cat = cat.select(F.col("offer_id").alias("_o_offer"), F.col("product_cd").alias("_o_product"))
    j = rows.join(cat, rows["offer_id"] == cat["_o_offer"], "left")
    return j.select(*rows.columns, F.col("_o_product").alias("product_cd"))


def attach_products(
    rows: DataFrame, offers: DataFrame, products: DataFrame, reduce_offers: bool = False
) -> DataFrame:
    """Add each offer's product code and the product's name."""
    return attach_product_names(attach_product_codes(rows, offers, reduce_offers), products)


def attach_product_names(coded: DataFrame, products: DataFrame) -> DataFrame:
    """Add the name of each product code."""
    pd_ = products.select(F.col("product_cd").alias("_p_code"), F.col("product_name").alias("_p_name"))
    j = coded.join(pd_, coded["product_cd"] == pd_["_p_code"], "left")
    return j.select(*coded.columns, F.col("_p_name").alias("product_name"))


def distinct_campaigns(campaigns: DataFrame) -> DataFrame:
    """Distinct (campaign_cd, campaign_nm) pairs; a code with two names keeps both."""
    return campaigns.select("campaign_cd", "campaign_nm").distinct()


def attach_campaigns(rows: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add the campaign name, one row per distinct name of the campaign code."""
    cmp_ = distinct_campaigns(campaigns).select(
        F.col("campaign_cd").alias("_c_code"), F.col("campaign_nm").alias("_c_name")
    )
    j = rows.join(cmp_, rows["campaign_cd"] == cmp_["_c_code"], "left")
    return j.select(*rows.columns, F.col("_c_name").alias("campaign_nm"))


def assign_product_line(
    rows: DataFrame,
    dictionary: DataFrame | None = None,
    config: AttributionConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Add ``crm_prod_nm`` for each (campaign_nm, product_code) pair.

    Without a ``dictionary`` the classifier runs as a column expression on
    every row, which gives the same line as a lookup of the freshly built
    dictionary but without a shuffle. A pair with a NULL name or code gets
    NULL, as a lookup by plain equality would. With a stored ``dictionary``
    (campaign_nm, product_cd, crm_prod_nm) the distinct triples are joined.
    """
    if dictionary is None:
        line = product_line("campaign_nm", "product_cd", config.classifier_rules)
        line = F.when(F.col("campaign_nm").isNull() | F.col("product_cd").isNull(), F.lit(None).cast("string")).otherwise(
            line
        )
        return rows.withColumn("crm_prod_nm", line)
    d = dictionary.select(
        F.col("campaign_nm").alias("_d_name"),
        F.col("product_cd").alias("_d_code"),
        F.col("crm_prod_nm").alias("_d_line"),
    ).distinct()
    j = rows.join(d, (rows["campaign_nm"] == d["_d_name"]) & (rows["product_cd"] == d["_d_code"]), "left")
    return j.select(*rows.columns, F.col("_d_line").alias("crm_prod_nm"))


def contacts_with_offers(tables, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Eligible contacts with branch and their offers (steps 1-2 of communications)."""
    base = contacts_with_branch(tables.contact_history, tables.client_register, tables.branch_dict, config)
    return attach_offers(base, tables.contact_offer.select("contact_id", *OFFER_COLUMNS))


def campaign_pairs(tables, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """(campaign_nm, product_cd) of the enriched contact rows, without the joins that add no new pair."""
    contacts = tables.contact_history.filter(F.col("channel_cd").isin(*config.contact_channels))
    registered = tables.client_register.select(F.col("gold_customer_id").alias("customer_id"))
    contacts = contacts.select("contact_id", "customer_id").join(registered, "customer_id", "left_semi")
    offered = attach_product_codes(tables.contact_offer.select("contact_id", *OFFER_COLUMNS), tables.offer_dict)
    offered = offered.select("contact_id", "campaign_cd", "product_cd")
    codes = attach_offers(contacts.select("contact_id"), offered).select("campaign_cd", "product_cd").distinct()
    return attach_campaigns(codes, tables.campaign_dict).select("campaign_nm", "product_cd")


def enriched_contacts(tables, config: AttributionConfig = DEFAULT_CONFIG, dictionary: DataFrame | None = None) -> DataFrame:
    """Contact rows of communications: every enrichment step, app rows not included.

    Product codes and reactions are joined to the narrow offer rows first. So the wide contact rows are
    shuffled less, and contacts without an offer never meet on a NULL offer. Names come last,
    from the small dictionaries, so that only ids and codes are shuffled.
    """
    offered = attach_product_codes(tables.contact_offer.select("contact_id", *OFFER_COLUMNS), tables.offer_dict)
    rows = registered_contacts(tables.contact_history, tables.client_register, config)
    rows = attach_offers_and_reactions(rows, offered, tables.customer_reaction)
    rows = attach_branches(rows, tables.branch_dict)
    rows = attach_campaigns(attach_product_names(rows, tables.product_dict), tables.campaign_dict)
    rows = assign_product_line(rows, dictionary, config)
    return rows.select(*COMMUNICATION_COLUMNS)
