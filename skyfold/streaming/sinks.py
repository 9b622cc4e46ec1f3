"""Exactly-once serving tables for micro-batch sinks.

A served table is a versioned table (see :mod:`skyfold.sources.storage`). Micro-batch
``b`` reads the newest complete version *older than* ``b``, merges its changes, and
writes version ``b`` with overwrite. If Spark replays batch ``b`` after a failure, the
replay reads the same base and rewrites the same version, so the result is unchanged;
``foreachBatch``'s at-least-once delivery becomes exactly-once in the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyfold.sources import storage


def base_version(spark: SparkSession, table_dir: str, batch_id: int, schema: StructType) -> DataFrame:
    """Newest complete version below ``batch_id``, or an empty table."""
    versions = [v for v in storage._versions(spark, table_dir) if v < batch_id]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_dir.rstrip('/')}/v={versions[-1]:012d}")


def upsert(
    changes: DataFrame,
    table_dir: str,
    keys: Sequence[str],
    batch_id: int,
) -> None:
    """Replace the rows of ``keys`` present in ``changes`` and write version ``batch_id``.

    Keys compare NULL-safely, so a NULL city is one key like any other. The changes are written
    once and read back, as both the keys and the rows are needed: reading a stateful micro-batch
    twice would update its state twice.
    """
    spark = changes.sparkSession
    own_copy = f"{table_dir.rstrip('/')}/_changes/{uuid.uuid4().hex}"
    changes = storage.materialize(changes, own_copy)
    base = base_version(spark, table_dir, batch_id, changes.schema)
    changed_keys = changes.select(*[F.col(k).alias(f"__c_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__c_{k}"))
        cond = c if cond is None else cond & c
    kept = base.join(changed_keys, cond, "left_anti")
    storage.publish(kept.unionByName(changes.select(*base.columns)), table_dir, version=batch_id)
    storage.remove_own_folder(spark, own_copy)


def replace(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write ``df`` as version ``batch_id`` in full."""
    storage.publish(df, table_dir, version=batch_id)


def read_served(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The newest complete version of a served table (empty if none was written)."""
    df = storage.read_latest(spark, table_dir, schema)
    return df if df is not None else spark.createDataFrame([], schema)
