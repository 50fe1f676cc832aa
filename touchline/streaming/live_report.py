"""The response report, kept current while requests and bulk contacts arrive.

All arrivals come as one stream. A micro-batch finds the requests whose credit moves, and with
them the customers whose totals can change: those who lose a credit, those who gain one and
those with new bulk contacts. Only their totals are computed again, from all rows received so
far, and only the parts of the report that hold these customers are written. What was received
and what was credited is stored beside the report, and each micro-batch changes all of it in
one step. So a batch that is repeated after a stop changes nothing twice, and the order of
arrivals doesn't matter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import DEFAULT_CONFIG, AttributionConfig
from touchline.operators import attribution as attr
from touchline.operators.enrich import COMMUNICATION_COLUMNS
from touchline.operators.report import REPORT_COLUMNS, response_report, summarize_responses, whole_report
from touchline.session import materialize
from touchline.sources import schemas
from touchline.sources.requests import DEPOSIT_REQUEST_SOURCE, PRODUCT_REQUEST_SOURCE
from touchline.sources.versions import PART, VersionedTables, part_of
from touchline.streaming.streams import read_stream, run_available

# Parts of each stored table. Choose more for a large customer base, so that a part stays small.
PARTS = 16

_REQUEST = ["crm_prod_nm", "request_id"]
_PICK = [f"w_{f}" for f in attr.WINNER_FIELDS] + attr.REQUEST_FIELDS
_BULK = ["crm_prod_nm", "customer_id", "contact_dt"]


def _parts(rows: DataFrame) -> list[int]:
    return [r[PART] for r in rows.select(PART).distinct().collect()]


class LiveReport:
    """The stored report under ``root`` and all that it takes to keep it current.

    ``communications`` is called when nothing is stored there yet. From then on the stored
    communications are the ones that count.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        communications: Callable[[], DataFrame],
        config: AttributionConfig = DEFAULT_CONFIG,
        parts: int = PARTS,
    ) -> None:
        self.spark, self.root, self.config, self.parts = spark, root, config, parts
        if VersionedTables(spark, root).number < 0:
            self._create(communications().select(*COMMUNICATION_COLUMNS))

    def _placed(self, rows: DataFrame, *keys: str) -> DataFrame:
        return rows.withColumn(PART, part_of(*keys, parts=self.parts))

    def _nothing(self) -> tuple[DataFrame, DataFrame]:
        """No requests and no bulk contacts."""
        empty = lambda schema: self.spark.createDataFrame([], schema)
        return PRODUCT_REQUEST_SOURCE.canonical(empty(schemas.PRODUCT_REQUEST)), empty(schemas.BATCH_CONTACT).select(_BULK)

    def _create(self, comms: DataFrame) -> None:
        change = VersionedTables(self.spark, self.root).change()
        change.replace("communications", self._placed(comms, "customer_id"))
        comms = change.read("communications")
        change.replace("days", self._placed(attr.best_contact_per_day(comms, self.config), "_d_customer"))
        # Customers that share a contact id with another one can gain its credits.
        contacts = comms.select("contact_id", "customer_id").dropna()
        several = contacts.groupBy("contact_id").agg(F.min("customer_id").alias("a"), F.max("customer_id").alias("b")).where("a < b")
        change.replace("sharers", self._placed(contacts.join(several.select("contact_id"), "contact_id").distinct(), "contact_id"))
        requests, bulk = self._nothing()
        change.replace("winners", self._placed(attr.winners_from_days(requests, change.read("days"), self.config), *_REQUEST))
        change.replace("bulk", self._placed(bulk, "customer_id"))
        change.commit(0)

    def add(self, requests: DataFrame, bulk: DataFrame, number: int) -> None:
        """Take in more canonical requests and bulk contacts, as change ``number``.

        Numbers rise from 2 on. One that is stored already, or a lower one, changes nothing.
        """
        tables = VersionedTables(self.spark, self.root)
        if number <= tables.number:
            return
        change = tables.change()
        moved = self._credit(requests, change)
        bulk = materialize(self._placed(bulk.select(_BULK).dropna(), "customer_id"), "arrived-contacts")
        change.replace("bulk", self._placed(tables.read("bulk", _parts(bulk)), "customer_id").unionByName(bulk), _parts(bulk))

        parts, comms = None, tables.read("communications")
        if "report" in tables:
            sharers = tables.read("sharers").join(moved, "contact_id", "left_semi").select("customer_id")
            changed = moved.select("customer_id").unionByName(sharers).unionByName(bulk.select("customer_id"))
            changed = materialize(self._placed(changed.dropna().distinct(), "customer_id"), "changed-customers")
            parts, customers = _parts(changed), changed.select("customer_id")
            comms = tables.read("communications", parts).join(customers, "customer_id", "left_semi").select(*COMMUNICATION_COLUMNS)
        attached = attr.attach_responses(comms, requests, self.config, winners=change.read("winners"))
        counted = attr.count_intervening_contacts(materialize(attached, "attached-responses"), change.read("bulk", parts))
        if parts is None:
            report = whole_report(comms, materialize(counted, "responses"), self.config)
        else:
            report = response_report(comms, summarize_responses(counted))
            report = report.unionByName(tables.read("report", parts).join(customers, "customer_id", "left_anti"))
        change.replace("report", self._placed(report, "customer_id"), parts)
        change.commit(number)

    def _credit(self, requests: DataFrame, change) -> DataFrame:
        """Store who has the credit for each request now; return the contacts that lose or gain one."""
        arrived = attr.winners_from_days(requests, change.read("days"), self.config)
        arrived = materialize(self._placed(arrived, *_REQUEST), "arrived-winners")
        parts, pick = _parts(arrived), F.struct(*_PICK)
        known = self._placed(change.read("winners", parts), *_REQUEST).withColumn("known", F.lit(True))
        # A credit only ever moves to a later contact, so the latest of both is right in any order.
        merged = known.unionByName(arrived.withColumn("known", F.lit(False))).groupBy(*_REQUEST, PART)
        merged = merged.agg(F.max(pick).alias("now"), F.max(F.when(F.col("known"), pick)).alias("before"))
        merged = materialize(merged, "merged-winners")
        change.replace("winners", merged.select(*_REQUEST, PART, "now.*"), parts)
        moved = merged.where(~F.col("now").eqNullSafe(F.col("before")))
        side = lambda s: moved.select(F.col(f"{s}.w_contact_id").alias("contact_id"), F.col(f"{s}.w_customer_id").alias("customer_id"))
        return side("now").unionByName(side("before"))

    def read(self) -> DataFrame:
        """The report as of the latest change."""
        if "report" not in VersionedTables(self.spark, self.root):
            self.add(*self._nothing(), 1)
        return VersionedTables(self.spark, self.root).read("report").select(*REPORT_COLUMNS)


def arrivals(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests of both sources and bulk contacts as one stream; each row fills one of two structs."""
    read = lambda table, schema: read_stream(spark, folder, table, schema, max_files_per_trigger=max_files_per_trigger)
    requests = PRODUCT_REQUEST_SOURCE.canonical(read("product_request", schemas.PRODUCT_REQUEST)).unionByName(
        DEPOSIT_REQUEST_SOURCE.canonical(read("deposit_request", schemas.DEPOSIT_REQUEST))
    )
    bulk = read("batch_contact", schemas.BATCH_CONTACT).select(F.struct(*_BULK).alias("bulk"))
    return requests.select(F.struct("*").alias("request")).unionByName(bulk, allowMissingColumns=True)


def stream_report(
    spark: SparkSession,
    folder: str,
    communications: Callable[[], DataFrame],
    root: str,
    checkpoint: str,
    config: AttributionConfig = DEFAULT_CONFIG,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the report under ``root`` up to date with all requests and bulk contacts in ``folder``."""
    live = LiveReport(spark, root, communications, config)

    def write(batch: DataFrame, epoch: int) -> None:
        rows = materialize(batch, "arrivals")
        requests = rows.where("request IS NOT NULL").select("request.*")
        live.add(requests, rows.where("bulk IS NOT NULL").select("bulk.*"), epoch + 2)

    run_available(arrivals(spark, folder, max_files_per_trigger).writeStream.foreachBatch(write), checkpoint)
    return live.read()
