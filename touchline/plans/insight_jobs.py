"""Runnable analytic and data-quality jobs over a folder of CRM tables.

Each function takes a session and the input folder and returns a lazy
DataFrame. Jobs over responses or the report build and store communications
and responses in their own output folder first and join them into the
report lazily (see :mod:`touchline.plans.jobs`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import DEFAULT_CONFIG
from touchline.insights import app as app_views
from touchline.insights import campaigns as cv
from touchline.insights import contact_limit as cl
from touchline.insights import contacts as ch
from touchline.insights import journeys
from touchline.insights import report as rv
from touchline.insights import requests as rq
from touchline.operators import attribution as attr
from touchline.operators import enrich
from touchline.operators.report import response_report, summarize_responses
from touchline.plans.jobs import job_folder, load, report_inputs, response_inputs, stored_communications
from touchline.plans.pipeline import canonical_requests
from touchline.quality import checks
from touchline.sources.schemas import CAMPAIGN_PRODUCTS
from touchline.sources.sinks import write_table
from touchline.sources.tables import scan_table

# Contact history


def channel_daily_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily contact volume per channel."""
    return ch.channel_daily_contacts(load(spark, data_dir).contact_history)


def channel_mix_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts per customer and channel."""
    return ch.channel_mix_per_customer(load(spark, data_dir).contact_history)


def contact_frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per number of contacts received."""
    return ch.contact_frequency_histogram(load(spark, data_dir).contact_history)


def delivery_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each delivery status within each channel."""
    return ch.delivery_status_breakdown(load(spark, data_dir).contact_history)


def last_contact_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest contact of every customer."""
    return ch.last_contact_per_customer(load(spark, data_dir).contact_history)


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers receiving an outsized share of all contacts."""
    return ch.heavy_customers(load(spark, data_dir).contact_history)


def duplicate_contact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact history rows present more than once."""
    return ch.duplicate_contact_rows(load(spark, data_dir).contact_history)


# Campaigns


def approx_reach_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers reached per campaign."""
    return cv.approx_reach_per_campaign(enrich.contacts_with_offers(load(spark, data_dir)))


def campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign pairs sharing customers."""
    return cv.campaign_overlap(enrich.contacts_with_offers(load(spark, data_dir)))


def campaign_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign codes with several names."""
    return cv.campaign_code_conflicts(load(spark, data_dir).campaign_dict)


def campaign_code_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign codes grouped through shared names."""
    return cv.campaign_code_name_groups(load(spark, data_dir).campaign_dict)


def campaign_dictionary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored campaign dictionary rows that today's rules would classify otherwise."""
    stored = scan_table(spark, f"{data_dir}/campaign_product_dict.parquet", CAMPAIGN_PRODUCTS)
    return cv.campaign_dictionary_drift(stored, enrich.campaign_pairs(load(spark, data_dir)))


def reaction_summary_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reaction flag totals per campaign."""
    t = load(spark, data_dir)
    return cv.reaction_summary_by_campaign(enrich.attach_reactions(enrich.contacts_with_offers(t), t.customer_reaction))


def unclassified_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign and product pairs without a product line."""
    return cv.unclassified_campaigns(enrich.enriched_contacts(load(spark, data_dir)))


def campaign_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rates per campaign and line."""
    return cv.campaign_response_rates(report_inputs(spark, data_dir)[3])


def control_group_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target versus control response rates."""
    return cv.control_group_uplift(report_inputs(spark, data_dir)[3])


def top_campaigns_by_issue_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten campaigns by issued amount per line."""
    _, comms, responses = response_inputs(spark, data_dir)
    # Responses without an amount add nothing to a total, so they need not be summed up and shuffled.
    totals = summarize_responses(responses.filter(F.col("issue_sum").isNotNull()))
    return cv.top_campaigns_by_issue_sum(response_report(comms, totals))


# Requests


def monthly_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, issues and amounts per line and month."""
    return rq.monthly_line_totals(canonical_requests(load(spark, data_dir)))


def request_issue_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from request to issue per line."""
    return rq.request_issue_lag(canonical_requests(load(spark, data_dir)))


def open_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests not yet issued per line."""
    return rq.open_requests(canonical_requests(load(spark, data_dir)))


def request_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspicious request rows per line."""
    return rq.request_quality_issues(canonical_requests(load(spark, data_dir)))


def duplicate_request_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request ids repeated within a line."""
    return rq.duplicate_request_ids(canonical_requests(load(spark, data_dir)))


def _last_touch(spark: SparkSession, data_dir: str):
    t = load(spark, data_dir)
    comms = stored_communications(spark, t, creditable=True)
    reqs = canonical_requests(t)
    return t, comms, reqs, attr.attribute_last_touch(comms, reqs)


def unattributed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests no communication earned."""
    _, _, reqs, lt = _last_touch(spark, data_dir)
    return rq.unattributed_requests(reqs, lt)


def time_to_request_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from winning contact to request per line and channel."""
    _, _, reqs, lt = _last_touch(spark, data_dir)
    return rq.time_to_request_stats(rq.credited_request_hours(lt, reqs))


def contact_fatigue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rate by the number of contacts in the week before, per line."""
    t, comms, _, lt = _last_touch(spark, data_dir)
    return journeys.contact_fatigue_curve(comms, lt, t.contact_history, t.batch_contact)


def contact_limit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each line would lose if no customer got more than two contacts in seven days."""
    t = load(spark, data_dir)
    return cl.contact_limit_impact(stored_communications(spark, t, creditable=True), canonical_requests(t))


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successes of each line shared among all campaigns on the customers' way."""
    _, comms, _, lt = _last_touch(spark, data_dir)
    return journeys.multi_touch_attribution(comms, lt)


def response_window_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited requests by hours after the winning contact, per line and channel."""
    _, _, reqs, lt = _last_touch(spark, data_dir)
    return rq.response_window_by_hour(rq.credited_request_hours(lt, reqs))


def approx_time_to_request_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of hours to request per line."""
    _, _, reqs, lt = _last_touch(spark, data_dir)
    return rq.approx_time_to_request_quantiles(rq.credited_request_hours(lt, reqs))


def window_length_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited requests per line for window lengths of 1 to 14 days."""
    t = load(spark, data_dir)
    comms = stored_communications(spark, t, creditable=True)
    return rq.window_length_sensitivity(comms, canonical_requests(t))


# Report and responses


def branch_issue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals per branch."""
    return rv.branch_issue_totals(report_inputs(spark, data_dir)[3])


def report_line_channel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals per line and channel with subtotals."""
    return rv.report_line_channel_rollup(report_inputs(spark, data_dir)[3])


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row consistency check of the report."""
    t, comms, responses, report = report_inputs(spark, data_dir)
    lt = attr.attribute_last_touch(comms, canonical_requests(t))
    return rv.report_reconciliation(comms, report, lt, responses)


def reaction_vs_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responding share per stated reaction."""
    return rv.reaction_vs_response(report_inputs(spark, data_dir)[3])


def product_line_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacted customers, requests, credited and issued per line."""
    t, comms, responses = response_inputs(spark, data_dir)
    return rv.product_line_funnel(comms, canonical_requests(t), responses)


def batch_pressure_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk contacts before credited requests per line."""
    return rv.batch_pressure_by_line(response_inputs(spark, data_dir)[2])


def customer_first_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """First credited request per customer."""
    return rv.customer_first_response(response_inputs(spark, data_dir)[2])


def cross_line_responders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers credited in several lines."""
    return rv.cross_line_responders(response_inputs(spark, data_dir)[2])


def customer_response_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per customer."""
    _, comms, responses = response_inputs(spark, data_dir)
    return rv.customer_response_profile(comms, responses)


# App offers


def app_offer_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily app offer volume."""
    return app_views.app_offer_daily_volume(load(spark, data_dir).app_offer_history)


def duplicate_app_offer_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """App offers shown more than once to a customer."""
    return app_views.duplicate_app_offer_views(load(spark, data_dir).app_offer_history)


def app_offer_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What app offers would earn if they competed for requests, and which channels would lose it."""
    t = load(spark, data_dir)
    comms = stored_communications(spark, t)
    app_rows = comms.where(F.col("channel_cd") == DEFAULT_CONFIG.app_channel)
    return app_views.app_offer_credit(comms, canonical_requests(t), app_rows, t.campaign_dict)


# Data quality


def validate_contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid and quarantined contact rows; return the quarantined ones."""
    valid, bad = checks.validate_contact_history(load(spark, data_dir).contact_history)
    folder = job_folder(spark, "validate_contact_history").root
    write_table(valid, f"{folder}/contact_history_clean")
    return write_table(bad, f"{folder}/contact_history_quarantine")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid and quarantined request rows; return the quarantined ones."""
    t = load(spark, data_dir)
    valid, bad = checks.validate_requests(t.product_request, t.deposit_request)
    folder = job_folder(spark, "validate_requests").root
    write_table(valid, f"{folder}/requests_clean")
    return write_table(bad, f"{folder}/requests_quarantine")


def orphan_contact_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer rows pointing to no contact."""
    t = load(spark, data_dir)
    return checks.orphan_contact_offers(t.contact_offer, t.contact_history)


def unknown_customer_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible contacts of unregistered customers."""
    t = load(spark, data_dir)
    return checks.unknown_customer_contacts(t.contact_history, t.client_register)


def unknown_branch_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows with a missing or unknown branch."""
    t = load(spark, data_dir)
    return checks.unknown_branch_customers(t.client_register, t.branch_dict)


def offers_missing_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacted offers without a known product."""
    t = load(spark, data_dir)
    return checks.offers_missing_product(t.contact_offer, t.offer_dict, t.product_dict)


def reaction_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer and customer pairs with several reaction rows."""
    return checks.reaction_conflicts(load(spark, data_dir).customer_reaction)
