"""Bringing a stored report up to date after new input rows arrive.

A refresh never recomputes what cannot have changed:

* responses depend only on one product line's communications, requests and
  bulk contacts, so each line's inputs get a fingerprint (row count and two
  sums of a 64-bit row hash); only lines whose fingerprint moved are
  recomputed, and only their partitions of the responses table are
  replaced (dynamic partition overwrite);
* the report is laid out by product line as well; each partition's
  fingerprint is compared and only partitions whose rows changed are
  rewritten. If a partition lost its last row, the whole table is rewritten.

The input tables have fingerprints too. When none has moved, nothing is built or written.
Communications are rebuilt when any of their inputs changed: app contact ids are a gapless
numbering over all app rows, so a new app row can shift every app id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import DEFAULT_CONFIG, AttributionConfig
from touchline.operators.attribution import attributable_communications, build_responses
from touchline.operators.communications import build_communications
from touchline.operators.enrich import COMMUNICATION_COLUMNS
from touchline.operators.report import REPORT_COLUMNS, whole_report
from touchline.plans.pipeline import ReportTables, canonical_requests
from touchline.session import materialize
from touchline.sources import schemas
from touchline.sources.sinks import overwrite_partitions, read_table, table_exists, write_table
from touchline.sources.tables import TABLE_NAMES, CrmTables

_NULL_KEY = "<null>"
# Tables that communications are built from: all but requests and bulk contacts.
COMMUNICATION_INPUTS = [n for n in TABLE_NAMES if n not in ("product_request", "deposit_request", "batch_contact")]


def fingerprint(df: DataFrame, by: str | None = None) -> DataFrame:
    """Order-free fingerprint of ``df``'s rows, overall or per value of ``by``.

    Columns: ``part`` (the ``by`` value as text, or a constant), ``rows``,
    ``h_lo`` and ``h_hi`` (sums of the low and high 32 bits of a row hash).
    """
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    lo = F.col("_h").bitwiseAND(F.lit(0xFFFFFFFF))
    hi = F.shiftrightunsigned(F.col("_h"), 32)
    part: Column = F.coalesce(F.col(by).cast("string"), F.lit(_NULL_KEY)) if by else F.lit("all")
    return (
        df.select(part.alias("part"), h.alias("_h"))
        .groupBy("part")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(lo).alias("h_lo"), F.sum(hi).alias("h_hi"))
    )


def _as_dict(fp: DataFrame, source: str) -> dict[tuple[str, str], tuple[int, int, int]]:
    # A fingerprint has one row per product line (or report partition): a handful of rows.
    return {(source, r["part"]): (r["rows"], r["h_lo"], r["h_hi"]) for r in fp.collect()}


def _stored(spark: SparkSession, path: str) -> dict[tuple[str, str], tuple[int, int, int]]:
    if not table_exists(spark, path):
        return {}
    return {(r["source"], r["part"]): (r["rows"], r["h_lo"], r["h_hi"]) for r in spark.read.parquet(path).collect()}


def _save(spark: SparkSession, path: str, prints: dict[tuple[str, str], tuple[int, int, int]]) -> None:
    rows = [(s, p, v[0], v[1], v[2]) for (s, p), v in sorted(prints.items())]
    schema = "source string, part string, rows bigint, h_lo bigint, h_hi bigint"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)


def _changed(new: dict, old: dict, source: str) -> set[str]:
    parts = {p for (s, p) in list(new) + list(old) if s == source}
    return {p for p in parts if new.get((source, p)) != old.get((source, p))}


def _emptied(new: dict, old: dict, source: str) -> bool:
    """Whether a part lost all its rows: only a rewrite of the whole table removes its partition."""
    return any(s == source and (s, p) not in new for s, p in old)


def refresh_report(
    tables: CrmTables, root: str, config: AttributionConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Make the tables under ``root`` equal to a clean run over ``tables`` (all rows so far).

    The first call builds everything. Later calls recompute only changed product lines and
    rewrite only changed report partitions, and a call without new rows only reads its inputs.
    """
    spark = tables.contact_history.sparkSession
    out = ReportTables(root)
    prints_path = f"{root}/fingerprints"
    old = _stored(spark, prints_path)
    requests = canonical_requests(tables, config)
    new = {("config", repr(config)): (0, 0, 0)}
    for name in COMMUNICATION_INPUTS:
        new.update(_as_dict(fingerprint(getattr(tables, name)), name))
    new.update(_as_dict(fingerprint(requests, "crm_prod_nm"), "line_requests"))
    new.update(_as_dict(fingerprint(tables.batch_contact, "crm_prod_nm"), "line_batches"))
    if new == {k: v for k, v in old.items() if k[0] not in ("line_communications", "report")} and table_exists(spark, out.report):
        return read_table(spark, out.report, REPORT_COLUMNS, schema=schemas.REPORT)

    if any(_changed(new, old, name) for name in ("config", *COMMUNICATION_INPUTS)) or not table_exists(spark, out.communications):
        comms = write_table(build_communications(tables, config), out.communications, partition_by=["crm_prod_nm"])
    else:
        comms = read_table(spark, out.communications, COMMUNICATION_COLUMNS, schema=schemas.COMMUNICATIONS)

    new.update(_as_dict(fingerprint(attributable_communications(comms, config), "crm_prod_nm"), "line_communications"))
    sources = ("line_communications", "line_requests", "line_batches")
    lines = sorted(set().union(*(_changed(new, old, source) for source in sources)) & set(config.product_lines))
    if _emptied(new, old, "line_communications") or _changed(new, old, "config") or not table_exists(spark, out.responses):
        write_table(build_responses(comms, requests, tables.batch_contact, config), out.responses, partition_by=["crm_prod_nm"])
    elif lines:
        in_lines = F.col("crm_prod_nm").isin(*lines)
        fresh = build_responses(
            comms.filter(in_lines), requests.filter(in_lines), tables.batch_contact.filter(in_lines), config
        )
        overwrite_partitions(fresh, out.responses, ["crm_prod_nm"])

    responses = read_table(spark, out.responses, schema=schemas.RESPONSES)
    # Stored once, because the rows are read for their fingerprint and again to be written.
    report = materialize(whole_report(comms, responses, config).select(*REPORT_COLUMNS), "refreshed-report")
    new.update(_as_dict(fingerprint(report, "crm_prod_nm"), "report"))
    parts = _changed(new, old, "report")
    if _emptied(new, old, "report") or not table_exists(spark, out.report):
        write_table(report, out.report, partition_by=["crm_prod_nm"])
    elif parts:
        changed = F.coalesce(F.col("crm_prod_nm"), F.lit(_NULL_KEY)).isin(*parts)
        overwrite_partitions(report.filter(changed), out.report, ["crm_prod_nm"])
    _save(spark, prints_path, new)
    return read_table(spark, out.report, REPORT_COLUMNS, schema=schemas.REPORT)
