"""One scheduled run: load new replies, then rebuild staging and the four marts.

The run is one Spark application. Loading appends to the raw table (see
:func:`skyfold.plans.ingest.ingest_responses`); every mart is then rebuilt in full from
the raw table after the append and published as a new version, so dashboards reading a
mart never see a half-written one. A bad reply is set aside and does not fail the run;
an infrastructure failure (storage, executors beyond retries) fails it, and running it
again with the same replies is safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.plans import marts as M
from skyfold.plans.ingest import RawStore, ingest_responses
from skyfold.sources import storage
from skyfold.sources.named import NamedTables

STAGING_VIEW = "stg_weather_data"

# The names under which dashboards read the marts.
PUBLISHED = {
    "current_weather": "mart_current_weather",
    "daily_summary": "mart_daily_summary",
    "weather_trends": "mart_weather_trends",
    "air_quality": "mart_air_quality",
}


def build_marts(raw: DataFrame) -> dict[str, DataFrame]:
    """Staging view and the four marts, from a raw DataFrame."""
    staged = M.stage_observations(raw)
    staged.createOrReplaceTempView(STAGING_VIEW)
    return {
        "current_weather": M.current_weather(staged),
        "daily_summary": M.daily_summary(staged),
        "weather_trends": M.weather_trends(staged),
        "air_quality": M.air_quality(staged),
    }


def publish_marts(named: NamedTables, marts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Replace the marts under their published names; returns each as written."""
    return {name: named.replace(PUBLISHED[name], df) for name, df in marts.items()}


def describe_marts(spark: SparkSession) -> DataFrame:
    """Rows and NULLs per column of every published mart, read by its name."""
    described = None
    for name in PUBLISHED.values():
        mart = spark.table(name)
        columns = F.array(*[
            F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("n_null"))
            for i, c in enumerate(mart.columns, start=1)
        ])
        rows = mart.agg(F.count(F.lit(1)).alias("n_rows"), columns.alias("columns")).select("n_rows", F.inline("columns"))
        part = rows.select(F.lit(name).alias("table_name"), "position", "column_name", "n_rows", "n_null")
        described = part if described is None else described.unionByName(part)
    return described


def refresh(store: RawStore, responses: DataFrame, load_time: dt.datetime) -> tuple[str | None, dict[str, DataFrame]]:
    """Run ingest, then rebuild and publish the marts; the load's key and the marts as written."""
    key, _ = ingest_responses(store, responses, load_time)
    return key, publish_marts(store.marts, build_marts(store.raw()))


def load_and_refresh(store: RawStore, responses: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Refresh the marts with new replies; one row per table with its row count.

    ``rejects`` counts this run's rejected replies. Counts are read back from what was
    written, so they describe the published tables rather than a recomputation.
    """
    key, published = refresh(store, responses, load_time)
    spark = store.spark
    rejects = 0 if key is None else spark.read.parquet(storage.load_folder(store.rejects_dir, key)).count()
    counts = [("raw_weather", store.raw().count()), ("rejects", rejects)]
    counts += [(name, mart.count()) for name, mart in published.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
