"""Analytic and quality views agree with their plain-SQL statements."""

from __future__ import annotations

import pytest

from compare import assert_same
from touchline.insights import sql
from touchline.plans import insight_jobs as ij

CASES = [
    (ij.channel_daily_contacts, sql.CHANNEL_DAILY_CONTACTS_SQL),
    (ij.channel_mix_per_customer, sql.CHANNEL_MIX_PER_CUSTOMER_SQL),
    (ij.contact_frequency_histogram, sql.CONTACT_FREQUENCY_HISTOGRAM_SQL),
    (ij.delivery_status_breakdown, sql.DELIVERY_STATUS_BREAKDOWN_SQL),
    (ij.last_contact_per_customer, sql.LAST_CONTACT_PER_CUSTOMER_SQL),
    (ij.duplicate_contact_rows, sql.DUPLICATE_CONTACT_ROWS_SQL),
    (ij.approx_heavy_customers, sql.HEAVY_CUSTOMERS_SQL),
    (ij.approx_reach_per_campaign, sql.CAMPAIGN_REACH_SQL),
    (ij.campaign_code_conflicts, sql.CAMPAIGN_CODE_CONFLICTS_SQL),
    (ij.campaign_code_name_groups, sql.CAMPAIGN_CODE_NAME_GROUPS_SQL),
    (ij.campaign_overlap, sql.CAMPAIGN_OVERLAP_SQL),
    (ij.reaction_summary_by_campaign, sql.REACTION_SUMMARY_BY_CAMPAIGN_SQL),
    (ij.unclassified_campaigns, sql.UNCLASSIFIED_CAMPAIGNS_SQL),
    (ij.campaign_response_rates, sql.CAMPAIGN_RESPONSE_RATES_SQL),
    (ij.control_group_uplift, sql.CONTROL_GROUP_UPLIFT_SQL),
    (ij.top_campaigns_by_issue_sum, sql.TOP_CAMPAIGNS_BY_ISSUE_SUM_SQL),
    (ij.monthly_line_totals, sql.MONTHLY_LINE_TOTALS_SQL),
    (ij.request_issue_lag, sql.REQUEST_ISSUE_LAG_SQL),
    (ij.open_requests, sql.OPEN_REQUESTS_SQL),
    (ij.request_quality_issues, sql.REQUEST_QUALITY_ISSUES_SQL),
    (ij.duplicate_request_ids, sql.DUPLICATE_REQUEST_IDS_SQL),
    (ij.unattributed_requests, sql.UNATTRIBUTED_REQUESTS_SQL),
    (ij.time_to_request_stats, sql.TIME_TO_REQUEST_STATS_SQL),
    (ij.response_window_by_hour, sql.RESPONSE_WINDOW_BY_HOUR_SQL),
    (ij.contact_fatigue_curve, sql.CONTACT_FATIGUE_CURVE_SQL),
    (ij.contact_limit_impact, sql.CONTACT_LIMIT_IMPACT_SQL),
    (ij.window_length_sensitivity, sql.WINDOW_LENGTH_SENSITIVITY_SQL),
    (ij.branch_issue_totals, sql.BRANCH_ISSUE_TOTALS_SQL),
    (ij.report_line_channel_rollup, sql.REPORT_LINE_CHANNEL_ROLLUP_SQL),
    (ij.report_reconciliation, sql.REPORT_RECONCILIATION_SQL),
    (ij.reaction_vs_response, sql.REACTION_VS_RESPONSE_SQL),
    (ij.product_line_funnel, sql.PRODUCT_LINE_FUNNEL_SQL),
    (ij.batch_pressure_by_line, sql.BATCH_PRESSURE_BY_LINE_SQL),
    (ij.customer_first_response, sql.CUSTOMER_FIRST_RESPONSE_SQL),
    (ij.cross_line_responders, sql.CROSS_LINE_RESPONDERS_SQL),
    (ij.customer_response_profile, sql.CUSTOMER_RESPONSE_PROFILE_SQL),
    (ij.app_offer_daily_volume, sql.APP_OFFER_DAILY_VOLUME_SQL),
    (ij.duplicate_app_offer_views, sql.DUPLICATE_APP_OFFER_VIEWS_SQL),
    (ij.app_offer_credit, sql.APP_OFFER_CREDIT_SQL),
    (ij.validate_contact_history, sql.VALIDATE_CONTACT_HISTORY_SQL),
    (ij.validate_requests, sql.VALIDATE_REQUESTS_SQL),
    (ij.orphan_contact_offers, sql.ORPHAN_CONTACT_OFFERS_SQL),
    (ij.unknown_customer_contacts, sql.UNKNOWN_CUSTOMER_CONTACTS_SQL),
    (ij.unknown_branch_customers, sql.UNKNOWN_BRANCH_CUSTOMERS_SQL),
    (ij.offers_missing_product, sql.OFFERS_MISSING_PRODUCT_SQL),
    (ij.reaction_conflicts, sql.REACTION_CONFLICTS_SQL),
]

IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,statement", CASES, ids=IDS)
def test_matches_sql_odd(spark, odd, duck_odd, job, statement):
    assert_same(job(spark, odd), duck_odd, statement)


@pytest.mark.parametrize("job,statement", CASES, ids=IDS)
def test_matches_sql_regular(spark, sf001, duck001, job, statement):
    assert_same(job(spark, sf001), duck001, statement)
