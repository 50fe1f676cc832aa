"""The response report on a warehouse: named tables in, named tables out.

A :class:`Warehouse` says where the inputs are and how each request source names its
columns. A further request source or product line needs an entry there and no code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import DEFAULT_CONFIG, AttributionConfig
from touchline.operators.attribution import build_responses
from touchline.operators.communications import build_communications
from touchline.operators.report import REPORT_COLUMNS, whole_report
from touchline.session import materialize
from touchline.sources.requests import RequestSource, harmonize_sources
from touchline.sources.tables import CrmTables


@dataclass(frozen=True)
class Warehouse:
    """Full names (``database.table``) of the inputs and the database of the results.

    ``tables``: contacts, offers, reactions, catalogues and customers, by their usual names.
    ``requests``: one mapping per source system, whose ``table`` is a full name.
    ``bulk_contacts``: the table of each product line.
    """

    tables: Mapping[str, str]
    requests: Sequence[RequestSource]
    bulk_contacts: Mapping[str, str]
    results: str


def save_table(rows: DataFrame, name: str) -> DataFrame:
    """Replace the named table and return its stored rows."""
    rows.write.mode("overwrite").format("parquet").saveAsTable(name)
    return rows.sparkSession.table(name)


def save_by_line(rows: DataFrame, name: str, lines: Sequence[str]) -> DataFrame:
    """Replace the named table with the rows of the first product line and append the others.

    ``rows`` is read once per line and should be stored. Columns are matched by name.
    """
    for k, line in enumerate(lines):
        part = rows.where(F.col("crm_prod_nm") == line)
        part.write.mode("append" if k else "overwrite").format("parquet").saveAsTable(name)
    return rows.sparkSession.table(name)


def run_warehouse_report(spark: SparkSession, warehouse: Warehouse, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build and save ``communications``, ``responses`` and ``report`` in the results database.

    Earlier tables of these names are replaced, so a second run leaves what the first did.
    """
    tables = CrmTables.from_catalog(spark, warehouse.results, warehouse.tables)
    comms = save_table(build_communications(tables, config), f"{warehouse.results}.communications")
    requests = harmonize_sources((source, spark.table(source.table)) for source in warehouse.requests)
    bulk = [spark.table(name).withColumn("crm_prod_nm", F.lit(line)) for line, name in warehouse.bulk_contacts.items()]
    credited = materialize(build_responses(comms, requests, reduce(DataFrame.unionByName, bulk), config), "responses")
    responses = save_by_line(credited, f"{warehouse.results}.responses", config.product_lines)
    report = whole_report(comms, responses, config).select(*REPORT_COLUMNS)
    return save_table(report, f"{warehouse.results}.report")
