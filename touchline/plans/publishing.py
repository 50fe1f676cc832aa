"""Publishing the report in versions, with a list of what changed for systems that load only changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.report import SUMMARY_KEYS, SUMMARY_METRICS
from touchline.sources.versions import PART, VersionedTables, part_of

# Parts that a published report is stored in.
PARTS = 16


def changed_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """The old and new totals of communications (customer, offer and contact) whose totals differ.

    Both reports must have the same communications. Those with a NULL in their key never have
    totals and are left out; repeated ones give one row.
    """
    totals = lambda report, name: report.select(
        *SUMMARY_KEYS, *(F.col(m).alias(f"{name}_{m}") for m in SUMMARY_METRICS)
    ).dropna(subset=SUMMARY_KEYS).distinct()
    both = totals(before, "old").join(totals(after, "new"), SUMMARY_KEYS)
    same = [F.col(f"old_{m}").eqNullSafe(F.col(f"new_{m}")) for m in SUMMARY_METRICS]
    return both.where(~reduce(lambda a, b: a & b, same))


def publish_report(report: DataFrame, root: str) -> DataFrame:
    """Store ``report`` as the next version under ``root`` and return what changed since the version before.

    Report and list of changes appear together in one step, so a reader sees one whole version
    at any time: ``VersionedTables(spark, root).read("report")``. Earlier versions stay readable.
    The first version lists no change.
    """
    spark = report.sparkSession
    tables = VersionedTables(spark, root)
    change = tables.change()
    change.replace("report", report.withColumn(PART, part_of("customer_id", parts=PARTS)))
    after = change.read("report")
    before = tables.read("report") if "report" in tables else after
    changes = changed_totals(before, after)
    change.replace("changes", changes.withColumn(PART, F.lit(0)))
    return change.commit(tables.number + 1).read("changes")
