"""Session helpers: UTC time, shared checkpoint and warehouse folders."""

from __future__ import annotations

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "cohortlake.warehouse.dir"


def use_utc(spark: SparkSession) -> None:
    """All instants are UTC; dates, weeks and hour windows are computed in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the cluster names it.

    Uses the SparkContext's checkpoint folder, else ``spark.checkpoint.dir``,
    else a ``_checkpoints`` folder under the session's warehouse (never a
    machine-local temporary folder).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        configured = warehouse_dir(spark) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the layer tables: ``cohortlake.warehouse.dir``, else Spark's warehouse."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cohortlake"
