"""Runnable streaming jobs over a folder of CRM tables.

The folder is read as a stream source: every Parquet file of a table that
lands there is picked up once. Each job keeps its result table and its
checkpoint together below the session's output folder, one pair per job and
source folder, so running a job again resumes it instead of starting over.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.jobs import load, stored_communications
from touchline.session import output_root
from touchline.streaming import streams
from touchline.streaming.live_report import stream_report


# Version of the result-table layout; a new layout never resumes an older checkpoint.
LAYOUT = "v5"


def stream_paths(spark: SparkSession, job: str, data_dir: str) -> tuple[str, str]:
    """(result table, checkpoint folder) of one streaming job reading ``data_dir``.

    The checkpoint sits beside its result table: progress and results must
    always travel together, or a restart would skip input whose rows the
    table does not hold.
    """
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    base = f"{output_root(spark)}/{job}/{LAYOUT}-{key}"
    return f"{base}/table", f"{base}/checkpoint"


def stream_contact_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct contact history row once, ingested as a stream."""
    table, checkpoint = stream_paths(spark, "stream_contact_ingest", data_dir)
    return streams.ingest_distinct_contacts(spark, data_dir, table, checkpoint)


def stream_batch_contact_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running bulk-contact counts per line and customer, maintained from a stream."""
    table, checkpoint = stream_paths(spark, "stream_batch_contact_counts", data_dir)
    return streams.running_batch_contact_counts(spark, data_dir, table, checkpoint)


def stream_request_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-touch credit of streamed requests against stored communications."""
    table, checkpoint = stream_paths(spark, "stream_request_attribution", data_dir)
    comms = stored_communications(spark, load(spark, data_dir), creditable=True)
    return streams.stream_last_touch(spark, data_dir, comms, table, checkpoint)


def stream_app_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """App offer shows turned into communications rows as they stream in."""
    table, checkpoint = stream_paths(spark, "stream_app_contacts", data_dir)
    t = load(spark, data_dir)
    return streams.stream_app_contacts(spark, data_dir, t.client_register, t.branch_dict, table, checkpoint)


def stream_response_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The response report, kept current from streamed requests and bulk contacts."""
    table, checkpoint = stream_paths(spark, "stream_response_report", data_dir)
    communications = lambda: stored_communications(spark, load(spark, data_dir))
    return stream_report(spark, data_dir, communications, table, checkpoint)
