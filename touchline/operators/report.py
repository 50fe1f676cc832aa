"""Response totals per communication and the final report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import DEFAULT_CONFIG, AttributionConfig
from touchline.operators.enrich import COMMUNICATION_COLUMNS
from touchline.session import materialize

SUMMARY_KEYS = ["customer_id", "offer_id", "contact_id"]
SUMMARY_METRICS = ["request_cnt", "issue_cnt", "request_dt", "issue_dt", "issue_sum", "cnt_batch_contacts_after"]
REPORT_COLUMNS = COMMUNICATION_COLUMNS + SUMMARY_METRICS
# Up to this many pairs of contact and offer are sent to every executor.
FEW_PAIRS = 1_000_000


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Totals per (customer, offer, contact) across product lines.

    Counts are of non-NULL ids (repeats included); dates are the earliest,
    each taken on its own; amounts and bulk-contact counts are summed.
    """
    return responses.groupBy(*SUMMARY_KEYS).agg(
        F.count("request_id").alias("request_cnt"),
        F.count("issue_id").alias("issue_cnt"),
        F.min("request_dt").alias("request_dt"),
        F.min("issue_dt").alias("issue_dt"),
        F.sum("issue_sum").alias("issue_sum"),
        F.sum("cnt_batch_contacts_after").cast("bigint").alias("cnt_batch_contacts_after"),
    )


def response_report(comms: DataFrame, summary: DataFrame) -> DataFrame:
    """Every communications row with the totals of its (customer, offer, contact).

    Plain-equality left join: rows with a NULL key part or no responses get
    NULL totals, never 0. The report keeps the communications row count.
    """
    s = summary.select(*[F.col(k).alias(f"_s_{k}") for k in SUMMARY_KEYS], *SUMMARY_METRICS)
    cond = None
    for k in SUMMARY_KEYS:
        c = comms[k] == s[f"_s_{k}"]
        cond = c if cond is None else cond & c
    j = comms.join(s, cond, "left")
    return j.select(*COMMUNICATION_COLUMNS, *SUMMARY_METRICS)


def whole_report(
    comms: DataFrame, responses: DataFrame, config: AttributionConfig = DEFAULT_CONFIG, few: int = FEW_PAIRS
) -> DataFrame:
    """The rows of :func:`response_report` with the totals of ``responses``, for a report that is stored with all columns.

    Responses belong to product lines. A row outside the lines has totals only if a response has
    its contact and offer, as with a second campaign name. Such pairs are looked up first, by their
    ids alone. If they are ``few``, the other rows outside the lines keep NULL totals where they
    are, and only the rest is shuffled. Both inputs are read several times and should be stored tables.
    """
    summary, pair = summarize_responses(responses), ["contact_id", "offer_id"]
    in_line = F.coalesce(F.col("crm_prod_nm").isin(*config.product_lines), F.lit(False))
    outside = comms.filter(~in_line)
    shared = outside.select(*pair).join(responses.select(*pair), pair, "left_semi").distinct()
    shared = materialize(shared, "shared-pairs")
    if shared.count() > few:
        return response_report(comms, summary)
    matched = comms.filter(in_line).unionByName(outside.join(F.broadcast(shared), pair, "left_semi"))
    alone = outside.join(F.broadcast(shared), pair, "left_anti")
    no_totals = [F.lit(None).cast(summary.schema[m].dataType).alias(m) for m in SUMMARY_METRICS]
    return response_report(matched, summary).unionByName(alone.select(*COMMUNICATION_COLUMNS, *no_totals))
