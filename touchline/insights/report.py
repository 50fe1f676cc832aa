"""Views over the report and the responses: branches, lines, customers and reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import PRODUCT_LINES

REACTIONS = [
    ("agree", "agree_resp"),
    ("think", "think_resp"),
    ("delay", "delay_resp"),
    ("sounded", "sounded_resp"),
    ("decline", "decline_resp"),
]


def _totals():
    return [
        F.sum("request_cnt").cast("bigint").alias("request_cnt"),
        F.sum("issue_cnt").cast("bigint").alias("issue_cnt"),
        F.sum("issue_sum").cast("decimal(38,2)").alias("issue_sum"),
    ]


def branch_issue_totals(report: DataFrame) -> DataFrame:
    """Rows, requests, issues and amount per customer branch (NULL branch is a group)."""
    return report.groupBy("branch_id", "branch_nm").agg(F.count(F.lit(1)).alias("comm_rows"), *_totals())


def report_line_channel_rollup(report: DataFrame) -> DataFrame:
    """Totals per (line, channel), per line and overall, told apart by ``level``."""
    agg = report.rollup("crm_prod_nm", "channel_cd").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("rows"), *_totals()
    )
    level = F.when(F.col("_gid") == 0, "pair").when(F.col("_gid") == 1, "line").otherwise("all")
    return agg.select(level.alias("level"), "crm_prod_nm", "channel_cd", "rows", "request_cnt", "issue_cnt", "issue_sum")


def report_reconciliation(
    comms: DataFrame, report: DataFrame, last_touch: DataFrame, responses: DataFrame
) -> DataFrame:
    """One row checking that the report keeps the communications rows and credited requests agree."""
    tag = F.col("_t")
    parts = [
        comms.select(F.lit("comm").alias("_t"), F.lit(False).alias("_null_metric")),
        report.select(F.lit("report").alias("_t"), F.col("request_cnt").isNull().alias("_null_metric")),
        last_touch.select(F.lit("credited").alias("_t"), F.lit(False).alias("_null_metric")),
        responses.filter(F.col("request_id").isNotNull()).select(
            F.lit("response").alias("_t"), F.lit(False).alias("_null_metric")
        ),
    ]
    u = reduce(DataFrame.unionByName, parts)
    agg = u.agg(
        F.count(F.when(tag == "comm", 1)).alias("communications_rows"),
        F.count(F.when(tag == "report", 1)).alias("report_rows"),
        F.count(F.when(tag == "credited", 1)).alias("credited_requests"),
        F.count(F.when(tag == "response", 1)).alias("response_request_rows"),
        F.count(F.when((tag == "report") & F.col("_null_metric"), 1)).alias("null_metric_rows"),
    )
    return agg.withColumn("rows_match", F.col("communications_rows") == F.col("report_rows"))


def reaction_vs_response(report: DataFrame) -> DataFrame:
    """Responding share of report rows per stated reaction ('none' when no flag is 1)."""
    rows = report.filter(F.col("request_cnt").isNotNull())
    labels = F.array_compact(F.array(*[F.when(F.col(c) == 1, F.lit(name)) for name, c in REACTIONS]))
    labels = F.when(F.size(labels) == 0, F.array(F.lit("none"))).otherwise(labels)
    exploded = rows.select(F.explode(labels).alias("reaction"), "request_cnt")
    agg = exploded.groupBy("reaction").agg(
        F.count(F.lit(1)).alias("comm_rows"), F.count(F.when(F.col("request_cnt") > 0, 1)).alias("responding_rows")
    )
    return agg.withColumn("rate", F.col("responding_rows").cast("double") / F.col("comm_rows").cast("double"))


def product_line_funnel(
    comms: DataFrame, requests: DataFrame, responses: DataFrame, lines: tuple[str, ...] = PRODUCT_LINES
) -> DataFrame:
    """Per product line: customers contacted, requests, credited, issued and issued amount."""
    spark = comms.sparkSession
    grid = spark.createDataFrame([(line,) for line in lines], "crm_prod_nm string")
    contacted = (
        comms.filter(F.col("crm_prod_nm").isin(*lines))
        .groupBy("crm_prod_nm")
        .agg(F.countDistinct("customer_id").alias("contacted_customers"))
    )
    reqs = requests.groupBy("crm_prod_nm").agg(F.countDistinct("request_id").alias("requests"))
    credited = (
        responses.filter(F.col("request_id").isNotNull())
        .groupBy("crm_prod_nm")
        .agg(F.countDistinct("request_id").alias("credited"), F.countDistinct("issue_id").alias("issued"))
    )
    amount = (
        responses.filter(F.col("issue_id").isNotNull())
        .groupBy("crm_prod_nm")
        .agg(F.sum("issue_sum").alias("issued_sum"))
    )
    out = grid
    for part in (contacted, reqs, credited, amount):
        out = out.join(part, "crm_prod_nm", "left")
    return out.select(
        "crm_prod_nm",
        F.coalesce("contacted_customers", F.lit(0)).cast("bigint").alias("contacted_customers"),
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce("credited", F.lit(0)).cast("bigint").alias("credited"),
        F.coalesce("issued", F.lit(0)).cast("bigint").alias("issued"),
        F.col("issued_sum").cast("decimal(35,2)").alias("issued_sum"),
    )


def batch_pressure_by_line(responses: DataFrame) -> DataFrame:
    """Bulk contacts between the winning contact and the request, summarised per line."""
    rows = responses.filter(F.col("request_id").isNotNull())
    agg = rows.groupBy("crm_prod_nm").agg(
        F.count(F.lit(1)).alias("response_rows"),
        F.sum("cnt_batch_contacts_after").cast("bigint").alias("total_batches"),
        F.max("cnt_batch_contacts_after").cast("bigint").alias("max_batches"),
        F.count(F.when(F.col("cnt_batch_contacts_after") > 0, 1)).alias("with_batches"),
    )
    agg = agg.withColumn("mean_batches", F.col("total_batches").cast("double") / F.col("response_rows").cast("double"))
    return agg.select("crm_prod_nm", "response_rows", "total_batches", "mean_batches", "max_batches", "with_batches")


def _credited_rows(responses: DataFrame) -> DataFrame:
    return responses.filter(F.col("request_id").isNotNull() & F.col("customer_id").isNotNull())


def customer_first_response(responses: DataFrame) -> DataFrame:
    """Each responding customer's first credited request, its line, and their credited totals."""
    rows = _credited_rows(responses)
    first = F.min(F.when(F.col("request_dt").isNotNull(), F.struct("request_dt", "crm_prod_nm"))).alias("_first")
    agg = rows.groupBy("customer_id").agg(
        first,
        F.countDistinct("crm_prod_nm", "request_id").alias("credited"),
        F.countDistinct("crm_prod_nm").alias("lines"),
    )
    return agg.select(
        "customer_id",
        F.col("_first.request_dt").alias("first_request_dt"),
        F.col("_first.crm_prod_nm").alias("first_line"),
        "credited",
        "lines",
    )


def cross_line_responders(responses: DataFrame) -> DataFrame:
    """Customers credited in two or more product lines."""
    agg = _credited_rows(responses).groupBy("customer_id").agg(
        F.countDistinct("crm_prod_nm").alias("n_lines"),
        # At most one entry per product line.
        F.array_sort(F.collect_set("crm_prod_nm")).alias("lines"),
        F.countDistinct("crm_prod_nm", "request_id").alias("credited"),
    )
    return agg.filter(F.col("n_lines") >= 2)


def customer_response_profile(comms: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per customer: contacts, offers, agreed offers, credited requests, issues and amount."""
    # One row per contact and one per offer, so that equal ones merge before they are shuffled.
    entry = lambda is_offer, id_, agreed: F.struct(is_offer.alias("_is_offer"), F.col(id_).alias("_id"), agreed.alias("_agreed"))
    agreed = F.col("agree_resp").eqNullSafe(1)
    ids = F.array(entry(F.lit(False), "contact_id", F.lit(False)), entry(F.lit(True), "offer_id", agreed))
    known = comms.filter(F.col("customer_id").isNotNull()).select("customer_id", F.inline(ids))
    known = known.groupBy("customer_id", "_is_offer", "_id").agg(F.max("_agreed").alias("_agreed"))
    contacts = known.groupBy("customer_id").agg(
        F.count(F.when(~F.col("_is_offer"), F.col("_id"))).alias("contacts"),
        F.count(F.when(F.col("_is_offer"), F.col("_id"))).alias("offers"),
        F.count(F.when(F.col("_agreed"), F.col("_id"))).alias("agreed"),
    )
    credited = (
        responses.filter(F.col("customer_id").isNotNull() & F.col("request_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.countDistinct("crm_prod_nm", "request_id").alias("credited"))
    )
    issued = (
        responses.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.countDistinct("issue_id").alias("issued"))
    )
    issues = (
        responses.filter(F.col("customer_id").isNotNull() & F.col("issue_id").isNotNull())
        .groupBy("customer_id", "crm_prod_nm", "request_id", "issue_id")
        .agg(F.max("issue_sum").alias("_amount"))
        .groupBy("customer_id")
        .agg(F.sum("_amount").cast("decimal(35,2)").alias("issue_sum"))
    )
    out = contacts.join(credited, "customer_id", "left").join(issued, "customer_id", "left")
    out = out.join(issues, "customer_id", "left")
    return out.select(
        "customer_id",
        "contacts",
        "offers",
        "agreed",
        F.coalesce("credited", F.lit(0)).cast("bigint").alias("credited"),
        F.coalesce("issued", F.lit(0)).cast("bigint").alias("issued"),
        "issue_sum",
    )
