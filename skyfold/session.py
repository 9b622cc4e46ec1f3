"""Session settings the jobs rely on, and where they keep their working files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes. Times are naive UTC wall clocks, so the session zone is pinned;
# AQE re-plans joins and coalesces shuffle partitions from runtime sizes, and splits skewed
# join partitions when one city dominates.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings in JOB_CONF to a running session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, stream checkpoints and published marts.

    It is ``spark.checkpoint.dir`` as the cluster configures it. Where that is unset, the
    checkpoint folder already set on the Spark context is used, and failing that a
    ``_skyfold`` folder below the warehouse, which is then set as checkpoint folder. A folder
    on a machine's own disk is refused unless all of Spark runs on that machine.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(folder)
        return folder.rstrip("/")
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_skyfold"
        if folder.startswith(("/", "file:")) and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}/run-{uuid.uuid4().hex[:12]}"
