"""Where the values of a mart row came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.plans import marts as M
from skyfold.plans.ingest import LEDGER_SCHEMA, RawStore
from skyfold.sources import storage


def trace_mart_rows(store: RawStore, load: str | None, responses: DataFrame) -> DataFrame:
    """Each row of ``current_weather`` and ``air_quality`` with its raw row and provider reply.

    ``load`` is the key of the load to trace to. The reply's columns are NULL where the raw row came
    from history or another load, and everywhere if ``load`` is None. The marts show each city's newest
    row, so the same choice gives its id; the load's ledger says which reply got that id.
    """
    staged = M.stage_observations(store.raw())
    shown = [
        (M.latest_observation(staged), "current_weather"),
        (M.latest_air_reading(staged), "air_quality"),
    ]
    current, air = (rows.select(F.lit(name).alias("table_name"), "city", F.col("id").alias("raw_id")) for rows, name in shown)
    traced = current.unionByName(air)
    if load is None:
        loaded = store.spark.createDataFrame([], LEDGER_SCHEMA)
    else:
        loaded = store.spark.read.schema(LEDGER_SCHEMA).parquet(storage.load_folder(store.ledger_dir, load))
    loaded = loaded.where("id is not null").select(F.col("id").alias("raw_id"), "response_id")
    replies = responses.select("response_id", "load_id", "location_id", "requested_at").dropDuplicates(["response_id"])
    found = traced.join(loaded, "raw_id", "left").join(replies, "response_id", "left")
    return found.select("table_name", "city", "raw_id", "response_id", "load_id", "location_id", "requested_at")
