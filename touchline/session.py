"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs are tuned for; a cluster passes its own on top.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "touchline") -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When a local session names none, one is set below the warehouse folder, and the
    session's checkpoint folder is set to it too. On a cluster that folder could be on each
    executor's own disk, so there the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/_checkpoints"
    sc.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Default folder for tables written by the jobs.

    ``touchline.output.dir`` wins when set; otherwise the tables go below the
    shared checkpoint folder, which every executor can reach.
    """
    configured = spark.conf.get("touchline.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark)}/touchline-tables"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Store ``df`` once as Parquet in the shared checkpoint folder and return the stored rows.

    Like ``DataFrame.checkpoint`` this cuts the lineage, so a lost executor
    re-reads the stored files instead of recomputing the plan; unlike it,
    the rows are computed once (not once to count and again to save) and kept
    as compressed columns.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/touchline-work/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
