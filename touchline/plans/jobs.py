"""Runnable jobs: each takes a session and the folder holding the CRM tables.

A job reads the inputs, runs one library operation and returns its rows as
a lazy DataFrame. Jobs that must store a table write it below
:func:`touchline.session.output_root`, one folder per job, and return the
stored rows. Communications and responses feed many jobs. They are stored once
for each state of the input files, and later jobs on the same files read them.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.config import DEFAULT_CONFIG, AttributionConfig
from touchline.operators import attribution as attr
from touchline.operators import enrich
from touchline.operators.app_contacts import app_contacts
from touchline.operators.communications import build_campaign_dictionary as classify_pairs
from touchline.operators.communications import build_communications as communications_rows
from touchline.operators.communications import classify_campaign_names as classify_names
from touchline.operators.report import REPORT_COLUMNS, response_report, summarize_responses, whole_report
from touchline.plans.pipeline import ReportTables, canonical_requests
from touchline.plans.pipeline import run_response_report as run_report
from touchline.sources.requests import filter_requests_by_name as name_filter
from touchline.sources.requests import harmonize_requests as harmonize
from touchline.sources.schemas import COMMUNICATIONS, RESPONSES
from touchline.sources.sinks import is_complete, read_table, write_table
from touchline.sources.tables import CrmTables
from touchline.session import output_root


def load(spark: SparkSession, data_dir: str) -> CrmTables:
    """The CRM input tables stored under ``data_dir``."""
    return CrmTables.load(spark, data_dir)


def job_folder(spark: SparkSession, job: str) -> ReportTables:
    """Output folders of one job."""
    return ReportTables(f"{output_root(spark)}/{job}")


def run_folder(spark: SparkSession, job: str) -> ReportTables:
    """Folders of one run's intermediate tables, so that no later run replaces them."""
    return job_folder(spark, f"{job}/{uuid.uuid4().hex}")


def _stage_path(spark: SparkSession, tables: CrmTables, name: str, config: AttributionConfig) -> str:
    """Where a table is stored that several jobs start from: one place for each state of the input files."""
    key = hashlib.sha256(f"{tables.version} {config!r}".encode()).hexdigest()[:20]
    return f"{output_root(spark)}/stages/{key}/{name}"


def _stage(
    spark: SparkSession, tables: CrmTables, name: str, config: AttributionConfig, schema: StructType, build: Callable[[], DataFrame]
) -> DataFrame:
    """The stored table ``name``. It is built only if no earlier job has built it from the same files."""
    if tables.version is None:
        return write_table(build(), run_folder(spark, name).root, ["crm_prod_nm"])
    path = _stage_path(spark, tables, name, config)
    if not is_complete(spark, path):
        write_table(build(), path, ["crm_prod_nm"])
    return read_table(spark, path, schema.names, schema=schema)


def stored_communications(
    spark: SparkSession, tables: CrmTables, config: AttributionConfig = DEFAULT_CONFIG, creditable: bool = False
) -> DataFrame:
    """The communications, stored by product line.

    The layout by product line lets the attribution steps read only the
    line folders (partition pruning) and skip app and unclassified rows.
    With ``creditable``, for jobs that only look at credited requests, app rows are not even
    built: they carry no product line that earns credit.
    """
    whole = tables.version and is_complete(spark, _stage_path(spark, tables, "communications", config))
    if creditable and not whole and "No product" not in config.product_lines:
        config = replace(config, include_app_contacts=False)
    return _stage(spark, tables, "communications", config, COMMUNICATIONS, lambda: communications_rows(tables, config))


def stored_responses(spark: SparkSession, tables: CrmTables) -> DataFrame:
    """The responses, stored by product line."""

    def build() -> DataFrame:
        comms = stored_communications(spark, tables, creditable=True)
        return attr.build_responses(comms, canonical_requests(tables), tables.batch_contact)

    return _stage(spark, tables, "responses", DEFAULT_CONFIG, RESPONSES, build)


# Enrichment steps


def contacts_with_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible contacts of registered customers with their branch."""
    t = load(spark, data_dir)
    return enrich.contacts_with_branch(t.contact_history, t.client_register, t.branch_dict)


def contacts_with_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible contacts with the offers made in them."""
    return enrich.contacts_with_offers(load(spark, data_dir))


def contacts_with_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact and offer rows with the customer's reaction flags."""
    t = load(spark, data_dir)
    return enrich.attach_reactions(enrich.contacts_with_offers(t), t.customer_reaction)


def contacts_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact rows with each offer's product code and name."""
    t = load(spark, data_dir)
    rows = enrich.attach_reactions(enrich.contacts_with_offers(t), t.customer_reaction)
    rows = enrich.attach_products(rows, t.offer_dict, t.product_dict)
    return rows.select(
        "contact_id", "customer_id", "channel_cd", "contact_dttm", "offer_id", "campaign_cd", "product_cd", "product_name"
    )


def contacts_with_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact rows with the campaign name, one row per distinct name of the code."""
    t = load(spark, data_dir)
    rows = enrich.attach_reactions(enrich.contacts_with_offers(t), t.customer_reaction)
    rows = enrich.attach_products(rows, t.offer_dict, t.product_dict)
    rows = enrich.attach_campaigns(rows, t.campaign_dict)
    return rows.select("contact_id", "customer_id", "offer_id", "campaign_cd", "product_cd", "campaign_nm")


def build_campaign_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every (campaign name, product code) pair of the enriched contacts; store the dictionary."""
    t = load(spark, data_dir)
    pairs = classify_pairs(enrich.campaign_pairs(t))
    return write_table(pairs, job_folder(spark, "build_campaign_dictionary").campaign_dictionary)


def classify_campaign_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product line of every catalogue campaign by its name alone."""
    return classify_names(load(spark, data_dir).campaign_dict)


def offers_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer catalogue rows that some contact made."""
    t = load(spark, data_dir)
    return enrich.offers_in_use(t.offer_dict, t.contact_offer)


def build_app_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mobile-app offer shows as contact rows with gapless synthetic ids."""
    t = load(spark, data_dir)
    return app_contacts(t.app_offer_history, t.client_register, t.branch_dict)


def build_communications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The communications table. It replaces what an earlier run stored."""
    rows = communications_rows(load(spark, data_dir))
    return write_table(rows, job_folder(spark, "build_communications").communications, ["crm_prod_nm"])


# Requests


def harmonize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both request sources in the canonical schema."""
    t = load(spark, data_dir)
    return harmonize(t.product_request, t.deposit_request)


def filter_requests_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical requests with the kids/adult product-name filters on."""
    t = load(spark, data_dir)
    return name_filter(harmonize(t.product_request, t.deposit_request))


# Attribution


def match_response_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every communication and request pair inside the channel window."""
    t = load(spark, data_dir)
    comms = stored_communications(spark, t, creditable=True)
    return attr.match_response_candidates(comms, canonical_requests(t))


def attribute_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contact that earned each request."""
    t = load(spark, data_dir)
    comms = stored_communications(spark, t, creditable=True)
    return attr.attribute_last_touch(comms, canonical_requests(t))


def attach_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-line communications with the requests they won, before bulk contacts are counted."""
    t = load(spark, data_dir)
    comms = stored_communications(spark, t, creditable=True)
    return attr.attach_responses(comms, canonical_requests(t))


def build_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The responses table by product line. It replaces what an earlier run stored."""
    t = load(spark, data_dir)
    rows = attr.build_responses(stored_communications(spark, t, creditable=True), canonical_requests(t), t.batch_contact)
    return write_table(rows, job_folder(spark, "build_responses").responses, ["crm_prod_nm"])


def summarize_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response totals per customer, offer and contact."""
    return summarize_responses(stored_responses(spark, load(spark, data_dir)))


def build_response_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report: every communications row with its response totals, stored."""
    t = load(spark, data_dir)
    out = job_folder(spark, "build_response_report")
    comms = stored_communications(spark, t)
    responses = stored_responses(spark, t)
    return write_table(whole_report(comms, responses), out.report).select(*REPORT_COLUMNS)


def run_response_report(spark: SparkSession, data_dir: str, start_stage: int = 0) -> DataFrame:
    """All three stages in order; a later ``start_stage`` reuses stored tables."""
    return run_report(load(spark, data_dir), job_folder(spark, "run_response_report").root, start_stage)


def report_with_stored_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with product lines looked up in a stored campaign dictionary.

    The dictionary is built from the enriched contacts and stored first; the
    communications then join it on (campaign_nm, product_cd), the way a team
    that curates the dictionary by hand would run the report.
    """
    t = load(spark, data_dir)
    folder = job_folder(spark, "report_with_stored_dictionary")
    dictionary = write_table(classify_pairs(enrich.campaign_pairs(t)), folder.campaign_dictionary)
    comms = write_table(communications_rows(t, dictionary=dictionary), folder.communications)
    responses = attr.build_responses(comms, canonical_requests(t), t.batch_contact)
    responses = write_table(responses, folder.responses, partition_by=["crm_prod_nm"])
    return write_table(whole_report(comms, responses), folder.report).select(*REPORT_COLUMNS)


def report_with_name_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with the kids/adult product-name filters on dolphin and casatka requests."""
    config = DEFAULT_CONFIG.with_name_filters()
    return run_report(load(spark, data_dir), job_folder(spark, "report_with_name_filters").root, 0, config)


def response_inputs(spark: SparkSession, data_dir: str) -> tuple[CrmTables, DataFrame, DataFrame]:
    """Tables, stored communications and stored responses of a folder."""
    t = load(spark, data_dir)
    comms = stored_communications(spark, t)
    return t, comms, stored_responses(spark, t)


def report_inputs(spark: SparkSession, data_dir: str) -> tuple[CrmTables, DataFrame, DataFrame, DataFrame]:
    """Tables, stored communications and responses, and the (lazy) report of a folder.

    The report is a join of stored tables; views that aggregate it read it
    without storing it first.
    """
    t, comms, responses = response_inputs(spark, data_dir)
    report = response_report(comms, summarize_responses(responses)).select(*REPORT_COLUMNS)
    return t, comms, responses, report

