"""Campaign-level views: reach, overlap, name conflicts, reactions and response rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.config import DEFAULT_CONFIG, PRODUCT_LINES, AttributionConfig
from touchline.functions.classify import product_line
from touchline.operators.components import connected_components


def approx_reach_per_campaign(contact_offer_rows: DataFrame) -> DataFrame:
    """Distinct customers per campaign code.

    A HyperLogLog sketch misses by a customer or two on small campaigns (one
    register collision in ten customers is already a 10% error), so the
    count is exact: Spark deduplicates (campaign, customer) pairs map-side and
    counts them after one shuffle of the distinct pairs.
    """
    return (
        contact_offer_rows.filter(F.col("campaign_cd").isNotNull())
        .groupBy("campaign_cd")
        .agg(F.countDistinct("customer_id").cast("double").alias("approx_customers"))
    )


# Campaigns of one set are paired block by block, so that a row never holds more than two blocks.
PAIRED_BLOCK = 500


def _campaign_pairs(sets: DataFrame, block: int = PAIRED_BLOCK) -> DataFrame:
    """Each pair of campaigns of every sorted ``_set``, with its ``_customers``.

    The pairs of a large set are dealt out over many tasks.
    """
    starts = F.sequence(F.lit(1), F.size("_set"), F.lit(block))
    blocks = sets.select("_customers", F.transform(starts, lambda start: F.slice("_set", start, block)).alias("_blocks"))
    first = blocks.select("_customers", "_blocks", F.posexplode("_blocks").alias("_i", "_a"))
    # A block is paired with itself (NULL) and with each later one.
    later = F.slice("_blocks", F.col("_i") + 2, F.size("_blocks"))
    others = F.concat(F.array(F.lit(None).cast("array<string>")), later)
    both = first.select("_customers", "_a", F.explode(others).alias("_b"))
    dealt = both.repartition(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    a = dealt.select("_customers", "_a", "_b", F.posexplode("_a").alias("_ia", "campaign_a"))
    partners = F.coalesce("_b", F.slice("_a", F.col("_ia") + 2, F.size("_a")))
    return a.select("campaign_a", "_customers", F.explode(partners).alias("campaign_b"))


def campaign_overlap(contact_offer_rows: DataFrame) -> DataFrame:
    """Pairs of campaigns that reached the same customers, with shared and total customers.

    Customers are grouped by the exact set of campaigns they received (a set
    is bounded by the campaign catalogue), and the campaign pairs of each
    distinct set are emitted once, weighted by the number of customers who
    share it. Many customers receive the same campaigns, so this emits far
    fewer pairs than one per customer, and a very active customer adds one
    set, not one pair list per contact.
    """
    reach = (
        contact_offer_rows.filter(F.col("campaign_cd").isNotNull() & F.col("customer_id").isNotNull())
        .select("campaign_cd", "customer_id")
        .distinct()
    )
    sizes = reach.groupBy("campaign_cd").agg(F.count(F.lit(1)).alias("_size"))
    # At most one entry per catalogue campaign per customer.
    sets = reach.groupBy("customer_id").agg(F.array_sort(F.collect_list("campaign_cd")).alias("_set"))
    weighted = sets.groupBy("_set").agg(F.count(F.lit(1)).alias("_customers"))
    shared = _campaign_pairs(weighted).groupBy("campaign_a", "campaign_b").agg(F.sum("_customers").alias("shared_customers"))
    sa = sizes.select(F.col("campaign_cd").alias("_a"), F.col("_size").alias("customers_a"))
    sb = sizes.select(F.col("campaign_cd").alias("_b"), F.col("_size").alias("customers_b"))
    out = shared.join(sa, shared["campaign_a"] == sa["_a"]).join(sb, shared["campaign_b"] == sb["_b"])
    return out.select(
        "campaign_a", "campaign_b", F.col("shared_customers").cast("bigint").alias("shared_customers"), "customers_a", "customers_b"
    )


def campaign_code_conflicts(campaigns: DataFrame) -> DataFrame:
    """Campaign codes with two or more distinct names (NULL counts as one name)."""
    agg = campaigns.groupBy("campaign_cd").agg(
        (
            F.countDistinct("campaign_nm") + F.max(F.when(F.col("campaign_nm").isNull(), 1).otherwise(0))
        ).cast("bigint").alias("n_names"),
        F.array_sort(F.collect_set("campaign_nm")).alias("names"),
    )
    return agg.filter(F.col("n_names") >= 2)


def campaign_code_name_groups(campaigns: DataFrame) -> DataFrame:
    """Connected groups of campaign codes linked by a shared exact name, over any number of steps.

    Every code is linked to the smallest code of each of its names; the group is named after
    the smallest code that can be reached.
    """
    named = campaigns.where("campaign_cd IS NOT NULL AND campaign_nm IS NOT NULL").select("campaign_cd", "campaign_nm").distinct()
    firsts = named.groupBy("campaign_nm").agg(F.min("campaign_cd").alias("first_cd"))
    groups = connected_components(named.join(firsts, "campaign_nm").select("campaign_cd", "first_cd"))
    codes = campaigns.where("campaign_cd IS NOT NULL").select("campaign_cd").distinct()
    labels = codes.join(groups.withColumnRenamed("node", "campaign_cd"), "campaign_cd", "left").select(
        "campaign_cd", F.coalesce("component", "campaign_cd").alias("group_cd")
    )
    sizes = labels.groupBy("group_cd").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_cd").select("campaign_cd", "group_cd", "group_size")


def reaction_summary_by_campaign(reaction_rows: DataFrame) -> DataFrame:
    """Per campaign code: offer rows, rows with any reaction, and the total of each reaction flag."""
    flags = ["agree_resp", "think_resp", "delay_resp", "sounded_resp", "decline_resp"]
    names = ["agree", "think", "delay", "sounded", "decline"]
    any_flag = F.lit(False)
    for f in flags:
        any_flag = any_flag | F.col(f).isNotNull()
    return (
        reaction_rows.filter(F.col("offer_id").isNotNull())
        .groupBy("campaign_cd")
        .agg(
            F.count(F.lit(1)).alias("offer_rows"),
            F.count(F.when(any_flag, 1)).alias("with_reaction"),
            *[F.coalesce(F.sum(f), F.lit(0)).cast("bigint").alias(n) for f, n in zip(flags, names)],
        )
    )


def unclassified_campaigns(contact_rows: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """(campaign_nm, product_cd) pairs the classifier leaves without a line, with their row counts."""
    pairs = contact_rows.groupBy("campaign_nm", "product_cd").agg(F.count(F.lit(1)).alias("comm_rows"))
    line = product_line("campaign_nm", "product_cd", config.classifier_rules)
    return pairs.filter(line.isNull()).select("campaign_nm", "product_cd", "comm_rows")


def _sum_or_null(c: str, dtype: str | None = None):
    s = F.sum(c)
    return s.cast(dtype) if dtype else s


def campaign_response_rates(report: DataFrame) -> DataFrame:
    """Per (campaign code, name, line): rows, responding rows, requests, issues, amount and rate."""
    agg = report.groupBy("campaign_cd", "campaign_nm", "crm_prod_nm").agg(
        F.count(F.lit(1)).alias("comm_rows"),
        F.count(F.when(F.col("request_cnt") > 0, 1)).alias("responding_rows"),
        _sum_or_null("request_cnt", "bigint").alias("request_cnt"),
        _sum_or_null("issue_cnt", "bigint").alias("issue_cnt"),
        F.sum("issue_sum").cast("decimal(38,2)").alias("issue_sum"),
    )
    return agg.withColumn("response_rate", F.col("responding_rows").cast("double") / F.col("comm_rows").cast("double"))


def control_group_uplift(report: DataFrame, lines: tuple[str, ...] = PRODUCT_LINES) -> DataFrame:
    """Response rate of target (flag 0) versus control (flag 1) contacts, and their difference."""
    rows = report.filter(F.col("crm_prod_nm").isin(*lines) & F.col("ctrl_grp_flg").isin(0, 1))
    responded = F.col("request_cnt") > 0

    def distinct_contacts(flag: int, only_responders: bool):
        cond = F.col("ctrl_grp_flg") == flag
        if only_responders:
            cond = cond & responded
        return F.countDistinct(F.when(cond, F.col("contact_id")))

    agg = rows.groupBy("crm_prod_nm", "campaign_cd").agg(
        distinct_contacts(0, False).alias("contacts_target"),
        distinct_contacts(0, True).alias("responders_target"),
        distinct_contacts(1, False).alias("contacts_control"),
        distinct_contacts(1, True).alias("responders_control"),
    )

    def rate(num: str, den: str):
        return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den).cast("double"))

    agg = agg.withColumn("rate_target", rate("responders_target", "contacts_target"))
    agg = agg.withColumn("rate_control", rate("responders_control", "contacts_control"))
    return agg.withColumn("uplift", F.col("rate_target") - F.col("rate_control"))


def top_campaigns_by_issue_sum(report: DataFrame, top: int = 10, lines: tuple[str, ...] = PRODUCT_LINES) -> DataFrame:
    """The ``top`` campaign names by issued amount in each product line."""
    totals = (
        report.filter(F.col("crm_prod_nm").isin(*lines) & F.col("issue_sum").isNotNull())
        .groupBy("crm_prod_nm", "campaign_nm")
        .agg(F.sum("issue_sum").cast("decimal(38,2)").alias("issue_total"))
    )
    # Ranks run over the per-campaign totals of a line, a table bounded by the campaign catalogue.
    w = Window.partitionBy("crm_prod_nm").orderBy(F.col("issue_total").desc(), F.col("campaign_nm").asc_nulls_last())
    ranked = totals.withColumn("rank_no", F.row_number().over(w))
    return ranked.filter(F.col("rank_no") <= top).select("crm_prod_nm", "rank_no", "campaign_nm", "issue_total")


def campaign_dictionary_drift(
    stored: DataFrame, pairs: DataFrame, config: AttributionConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Pairs of campaign name and product code whose stored product line is not the one of today's rules.

    ``stored`` is a saved campaign dictionary. Pairs in use that it lacks count as stored
    without a line. NULLs compare as values.
    """
    keys = ["campaign_nm", "product_cd"]
    stored = stored.select(*keys, F.col("crm_prod_nm").alias("stored_prod_nm"), F.lit(True).alias("in_dictionary")).distinct()
    known = stored.select(F.col("campaign_nm").alias("_name"), F.col("product_cd").alias("_code"))
    used = pairs.select(*keys).distinct()
    same = used["campaign_nm"].eqNullSafe(known["_name"]) & used["product_cd"].eqNullSafe(known["_code"])
    absent = used.join(known, same, "left_anti").select(
        *keys, F.lit(None).cast("string").alias("stored_prod_nm"), F.lit(False).alias("in_dictionary")
    )
    rows = stored.unionByName(absent).withColumn("today_prod_nm", product_line(*keys, config.classifier_rules))
    return rows.filter(~F.col("stored_prod_nm").eqNullSafe(F.col("today_prod_nm"))).select(
        *keys, "stored_prod_nm", "today_prod_nm", "in_dictionary"
    )
