"""The staged response report: communications, responses, report.

Stage 0 writes communications, stage 1 responses (laid out by product line),
stage 2 the report. Every stage replaces its table, so a rerun or a resume
from any stage leaves exactly the tables of one clean run. A later start
reads the tables earlier stages stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from touchline.config import DEFAULT_CONFIG, AttributionConfig
from touchline.operators.attribution import RESPONSE_COLUMNS, build_responses
from touchline.operators.communications import build_campaign_dictionary, build_communications
from touchline.operators.enrich import COMMUNICATION_COLUMNS, enriched_contacts
from touchline.operators.report import REPORT_COLUMNS, whole_report
from touchline.sources import schemas
from touchline.sources.requests import filter_requests_by_name, harmonize_requests
from touchline.sources.sinks import read_table, write_table
from touchline.sources.tables import CrmTables

STAGES = ("communications", "responses", "report")


@dataclass(frozen=True)
class ReportTables:
    """Where the three result tables of a run live."""

    root: str

    @property
    def communications(self) -> str:
        return f"{self.root}/communications"

    @property
    def responses(self) -> str:
        return f"{self.root}/responses"

    @property
    def report(self) -> str:
        return f"{self.root}/report"

    @property
    def campaign_dictionary(self) -> str:
        return f"{self.root}/campaign_dictionary"


def canonical_requests(tables: CrmTables, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """All request sources in one schema, with the optional name filters of ``config``."""
    reqs = harmonize_requests(tables.product_request, tables.deposit_request)
    if config.request_name_filters:
        reqs = filter_requests_by_name(reqs, config.request_name_filters)
    return reqs


def write_communications(tables: CrmTables, out: ReportTables, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stage 0: build and store communications, laid out by product line."""
    stored = write_table(build_communications(tables, config), out.communications, partition_by=["crm_prod_nm"])
    return stored.select(*COMMUNICATION_COLUMNS)


def write_responses(
    tables: CrmTables, comms: DataFrame, out: ReportTables, config: AttributionConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Stage 1: credit requests and store responses, one folder per product line."""
    responses = build_responses(comms, canonical_requests(tables, config), tables.batch_contact, config)
    return write_table(responses, out.responses, partition_by=["crm_prod_nm"]).select(
        *RESPONSE_COLUMNS, "cnt_batch_contacts_after"
    )


def write_report(
    comms: DataFrame, responses: DataFrame, out: ReportTables, config: AttributionConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Stage 2: join communications to their response totals and store the report."""
    return write_table(whole_report(comms, responses, config), out.report)


def run_response_report(
    tables: CrmTables,
    out_root: str,
    start_stage: int = 0,
    config: AttributionConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build communications, responses and report in order, starting at ``start_stage``.

    Returns the stored report rows.
    """
    if start_stage not in (0, 1, 2):
        raise ValueError("start_stage must be 0, 1 or 2")
    out = ReportTables(out_root)
    spark = tables.contact_history.sparkSession
    if start_stage <= 0:
        comms = write_communications(tables, out, config)
    else:
        comms = read_table(spark, out.communications, COMMUNICATION_COLUMNS, schema=schemas.COMMUNICATIONS)
    if start_stage <= 1:
        responses = write_responses(tables, comms, out, config)
    else:
        responses = read_table(spark, out.responses, schemas.RESPONSES.names, schema=schemas.RESPONSES)
    write_report(comms, responses, out, config)
    return read_table(spark, out.report, REPORT_COLUMNS, schema=schemas.REPORT)
