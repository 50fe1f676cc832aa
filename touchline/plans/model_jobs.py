"""Runnable model jobs over a folder of CRM tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.insights.report import customer_response_profile
from touchline.models.propensity import fit_and_score
from touchline.models.segments import segment_customers
from touchline.models.targeting import rank_customers
from touchline.plans.jobs import job_folder, load, report_inputs, response_inputs, stored_communications
from touchline.plans.pipeline import canonical_requests
from touchline.sources.sinks import write_table


def response_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every attributable communication by its learned chance of earning a request."""
    report = report_inputs(spark, data_dir)[3]
    return fit_and_score(report).scored


def next_campaign_targeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of each product line, ranked by what a contact is expected to change."""
    t = load(spark, data_dir)
    return rank_customers(stored_communications(spark, t, creditable=True), canonical_requests(t))[0]


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in eight groups that are contacted and respond alike; a description of the groups is stored."""
    _, comms, responses = response_inputs(spark, data_dir)
    segments, description = segment_customers(customer_response_profile(comms, responses))
    write_table(description, f"{job_folder(spark, 'customer_segments').root}/segments")
    return segments
