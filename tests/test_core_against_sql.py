"""The attribution steps agree with their plain-SQL statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from touchline.operators import sql
from touchline.plans import jobs

CASES = [
    (jobs.contacts_with_branch, sql.CONTACTS_WITH_BRANCH_SQL),
    (jobs.contacts_with_offers, sql.CONTACTS_WITH_OFFERS_SQL),
    (jobs.contacts_with_reactions, sql.CONTACTS_WITH_REACTIONS_SQL),
    (jobs.contacts_with_products, sql.CONTACTS_WITH_PRODUCTS_SQL),
    (jobs.contacts_with_campaigns, sql.CONTACTS_WITH_CAMPAIGNS_SQL),
    (jobs.build_campaign_dictionary, sql.CAMPAIGN_DICTIONARY_SQL),
    (jobs.classify_campaign_names, sql.CAMPAIGN_NAME_LINES_SQL),
    (jobs.offers_in_use, sql.OFFERS_IN_USE_SQL),
    (jobs.build_app_contacts, sql.APP_CONTACTS_SQL),
    (jobs.build_communications, sql.COMMUNICATIONS_SQL),
    (jobs.harmonize_requests, sql.HARMONIZED_REQUESTS_SQL),
    (jobs.filter_requests_by_name, sql.NAME_FILTERED_REQUESTS_SQL),
    (jobs.match_response_candidates, sql.RESPONSE_CANDIDATES_SQL),
    (jobs.attribute_last_touch, sql.LAST_TOUCH_SQL),
    (jobs.attach_responses, sql.ATTACHED_RESPONSES_SQL),
    (jobs.build_responses, sql.RESPONSES_SQL),
    (jobs.summarize_responses_job, sql.RESPONSE_SUMMARY_SQL),
    (jobs.build_response_report, sql.REPORT_SQL),
    (jobs.run_response_report, sql.REPORT_SQL),
    (jobs.report_with_stored_dictionary, sql.REPORT_SQL),
    (jobs.report_with_name_filters, sql.NAME_FILTERED_REPORT_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_regular(spark, sf001, duck001, job, statement):
    assert_same(job(spark, sf001), duck001, statement)


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd, duck_odd, job, statement):
    assert_same(job(spark, odd), duck_odd, statement)
