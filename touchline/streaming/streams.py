"""Structured Streaming versions of the ingest and attribution steps.

Every stream keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off without losing or doubling rows. Sources are
Parquet tables read with the declared schemas: ``<table>.parquet`` in the given folder,
a folder of files or a single file; ``file_glob`` takes only some files of it. Each function runs its
stream until the available input is processed (``availableNow``) and
returns the result table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.config import DEFAULT_CONFIG, AttributionConfig
from touchline.operators import attribution as attr
from touchline.operators.app_contacts import APP_KEY_COLUMNS, app_contacts
from touchline.sources import schemas
from touchline.sources.requests import DEPOSIT_REQUEST_SOURCE, PRODUCT_REQUEST_SOURCE
from touchline.sources.sinks import read_table, table_exists
from touchline.sources.versions import PART, VersionedTables
from touchline.session import materialize

# A log of changed keys is merged each time this many micro-batches have been written.
MERGE_EVERY = 50


def read_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The table ``<table>.parquet`` in ``folder`` as a stream with a declared schema."""
    name = f"{table}.parquet"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return (reader.option("pathGlobFilter", file_glob) if file_glob else reader).parquet(f"{folder}/{name}")
    # A single file can't be the path of a stream, but its folder can.
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_available(writer, checkpoint: str) -> None:
    """Process all input that is there, and stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_distinct_contacts(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append each distinct contact history row once to ``table``, however copies spread over batches.

    Deduplication keeps the seen rows in the checkpointed state store
    (NULLs compare equal); the Parquet sink commits each batch exactly once.
    """
    stream = read_stream(spark, folder, "contact_history", schemas.CONTACT_HISTORY, file_glob, max_files_per_trigger)
    distinct = stream.dropDuplicates(stream.columns)
    run_available(distinct.writeStream.format("parquet").outputMode("append").option("path", table), checkpoint)
    return _stored_or_empty(spark, table, schemas.CONTACT_HISTORY)


def _stored_or_empty(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The stored result table, or an empty one with ``schema`` when no batch has written yet."""
    cols = [f.name for f in schema.fields]
    if table_exists(spark, table):
        return read_table(spark, table, cols, schema=schema)
    return spark.createDataFrame([], schema).select(*cols)


class _ChangeLog:
    """Changed keys of a running result, one part per micro-batch, merged every MERGE_EVERY batches."""

    def __init__(self, spark: SparkSession, root: str, latest: Callable[[DataFrame], DataFrame]) -> None:
        self.spark, self.root, self.latest = spark, root, latest

    def write(self, batch: DataFrame, epoch: int) -> None:
        tables = VersionedTables(self.spark, self.root)
        if epoch <= tables.number:
            _pass_over(batch)
            return
        change = tables.change()
        change.replace("log", batch.withColumn(PART, F.lit(epoch)), [epoch] if "log" in tables else None)
        if epoch % MERGE_EVERY == MERGE_EVERY - 1:
            change.replace("log", self.latest(change.read("log")).withColumn(PART, F.lit(epoch)))
        change.commit(epoch)

    def read(self, schema: T.StructType) -> DataFrame:
        """The current value of each key."""
        tables = VersionedTables(self.spark, self.root)
        return self.latest(tables.read("log") if "log" in tables else self.spark.createDataFrame([], schema))


def _pass_over(batch: DataFrame) -> None:
    """Compute a batch whose rows are stored already: the stream's own state still needs it."""
    batch.write.format("noop").mode("overwrite").save()


def running_batch_contact_counts(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bulk contacts and the latest bulk contact time per (line, customer), kept up to date.

    The running aggregate lives in the checkpointed state. Each micro-batch
    stores only the keys it changed (update mode) in ``table``; counts and
    latest times only grow, so the current value of a key is its maximum in
    the table.
    """
    stream = read_stream(spark, folder, "batch_contact", schemas.BATCH_CONTACT, file_glob, max_files_per_trigger)
    counts = stream.groupBy("crm_prod_nm", "customer_id").agg(
        F.count(F.lit(1)).alias("contacts"), F.max("contact_dt").alias("last_contact_dt")
    )
    values = [F.max(name).alias(name) for name in ("contacts", "last_contact_dt")]
    log = _ChangeLog(spark, table, lambda rows: rows.groupBy("crm_prod_nm", "customer_id").agg(*values))
    run_available(counts.writeStream.outputMode("update").foreachBatch(log.write), checkpoint)
    return log.read(counts.schema)


def stream_last_touch(
    spark: SparkSession,
    folder: str,
    comms: DataFrame,
    table: str,
    checkpoint: str,
    config: AttributionConfig = DEFAULT_CONFIG,
    product_glob: str | None = None,
    deposit_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Credit streamed requests to their last-touch communication.

    ``comms`` is a fixed communications table. It is reduced once to the best
    contact per (line, customer, day, window) and joined to each micro-batch
    of requests; the winner per (line, request_id) is a running ``max`` in the
    state store. Each micro-batch stores only the requests whose winner
    changed (update mode); winners only ever move to a later contact, so the
    current winner of a request is the maximum of its stored rows, and a
    later row of the same request never adds a second result row.
    """
    days = materialize(attr.best_contact_per_day(comms, config), "best-contacts")
    products = read_stream(spark, folder, "product_request", schemas.PRODUCT_REQUEST, product_glob, max_files_per_trigger)
    deposits = read_stream(spark, folder, "deposit_request", schemas.DEPOSIT_REQUEST, deposit_glob, max_files_per_trigger)
    requests = PRODUCT_REQUEST_SOURCE.canonical(products).unionByName(DEPOSIT_REQUEST_SOURCE.canonical(deposits))
    winners = attr.winners_from_days(requests, days, config)
    pick = F.max(F.struct(*[f"w_{f}" for f in attr.WINNER_FIELDS], *attr.REQUEST_FIELDS)).alias("_w")
    request = ["crm_prod_nm", "request_id"]
    log = _ChangeLog(spark, table, lambda rows: rows.groupBy(*request).agg(pick).select(*request, "_w.*"))
    run_available(winners.writeStream.outputMode("update").foreachBatch(log.write), checkpoint)
    return attr.winners_as_last_touch(log.read(winners.schema))


def stream_app_contacts(
    spark: SparkSession,
    folder: str,
    customers: DataFrame,
    branches: DataFrame,
    table: str,
    checkpoint: str,
    config: AttributionConfig = DEFAULT_CONFIG,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Turn app offer shows into communications rows as they arrive.

    Shows are deduplicated in the stream's state store, so a show repeated
    in a later batch adds nothing. Each micro-batch numbers its new shows
    gaplessly after the last id handed out, in the same order as the batch
    job, so ids follow arrival order. The id of every committed batch is
    recorded with its last contact id in ``table/_batches``; a replayed batch
    is skipped, and no batch reads the rows written before it.
    """
    stream = read_stream(spark, folder, "app_offer_history", schemas.APP_OFFER_HISTORY, file_glob, max_files_per_trigger)
    shows = stream.select(*APP_KEY_COLUMNS).filter(
        F.col("product_cd").isNotNull() & ~F.col("product_cd").isin(*config.app_excluded_codes)
    )
    shows = shows.dropDuplicates(APP_KEY_COLUMNS)
    marks = f"{table}/_batches"

    def write(batch: DataFrame, epoch: int) -> None:
        offset = config.app_contact_id_offset
        if table_exists(spark, marks):
            done = spark.read.parquet(marks)
            if done.filter(F.col("batch_id") == epoch).limit(1).count() > 0:
                _pass_over(batch)
                return
            offset = done.agg(F.max("last_id")).first()[0] or offset
        rows = app_contacts(batch, customers, branches, config.with_app_id_offset(offset))
        # A batch that stopped before it was recorded comes again and replaces its own rows.
        rows.write.mode("overwrite").parquet(f"{table}/batch_id={epoch}")
        last = rows.agg(F.max("contact_id")).first()[0] or offset
        spark.createDataFrame([(epoch, last)], "batch_id bigint, last_id bigint").write.mode("append").parquet(marks)

    run_available(shows.writeStream.foreachBatch(write), checkpoint)
    if not table_exists(spark, table):
        return app_contacts(spark.createDataFrame([], schemas.APP_OFFER_HISTORY), customers, branches, config)
    return read_table(spark, table).drop("batch_id")
