"""Upsert marts from a batch of new raw rows instead of rebuilding them.

The latest-conditions table keeps the source row's ``id`` beside the mart columns, so a
later merge can break load-time ties exactly as a rebuild would. Each merge reads the
newest complete version of the table and writes the merged result as the next version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.functions import expressions as X
from skyfold.operators.latest import latest_per_key
from skyfold.operators.merge import merge_latest, merge_recomputed_groups, touched_groups
from skyfold.plans import marts as M
from skyfold.sources import storage

CURRENT_COLUMNS = ["city", "temperature", "humidity", "temp_feels_diff", "last_updated", "id"]
DAILY_COLUMNS = [
    "city", "weather_date", "avg_temperature", "max_temperature", "min_temperature",
    "total_precipitation", "observation_count", "first_observation", "last_observation",
]


def current_rows(raw: DataFrame) -> DataFrame:
    """Latest conditions per city from raw rows, with the row's id for later merges."""
    latest = latest_per_key(raw, ["city"], "inserted_at", "id")
    return latest.select(
        "city", "temperature", "humidity",
        X.difference("temperature", "feelslike").alias("temp_feels_diff"),
        F.col("inserted_at").alias("last_updated"), "id",
    )


def merge_current_weather(spark: SparkSession, table_dir: str, batch: DataFrame) -> str:
    """Upsert a batch of raw rows into the latest-conditions table; returns the new version.

    Only cities in the batch are compared; a city's row changes only if the batch holds a
    newer row for it.
    """
    existing = storage.read_latest(spark, table_dir)
    merged = merge_latest(existing.select(*CURRENT_COLUMNS), current_rows(batch), "city", "last_updated", "id")
    return storage.publish(merged, table_dir)


def daily_rows(raw: DataFrame) -> DataFrame:
    return M.daily_summary(raw).select(*DAILY_COLUMNS)


def merge_daily_summary(spark: SparkSession, table_dir: str, raw: DataFrame, batch: DataFrame) -> str:
    """Recompute every city-day the batch touches from all its raw rows, keep the others.

    ``raw`` is the raw table including the batch; only the touched city-days are read
    past a semi-join, so the cost follows the batch, not the table.
    """
    existing = storage.read_latest(spark, table_dir)
    keys = [F.col("city"), X.load_date("inserted_at")]
    touched = touched_groups(raw, batch, keys, ["city", "weather_date"])
    merged = merge_recomputed_groups(existing.select(*DAILY_COLUMNS), daily_rows(touched), ["city", "weather_date"])
    return storage.publish(merged, table_dir)
