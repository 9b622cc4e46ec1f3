"""Alarms for places that stop reporting, while they are still silent.

Each micro-batch stores when each city was first and last heard on each day it touches. Two loads of one
day are never more than a day apart, so for limits of a day or more these few rows say all there is to know
about silences. They can be merged in any order and any number of times: late rows, restarts and
files delivered again need no special care. Alarms follow from the stored rows and the newest load time of all
cities, so one is raised without new data from its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skyfold.functions.text import folded_name
from skyfold.sources import storage
from skyfold.streaming.observations import _batch_key, _start, raw_stream

HEARD_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("first_at", T.TimestampNTZType()),
        T.StructField("last_at", T.TimestampNTZType()),
    ]
)


def _merged(heard: DataFrame, name: str = "city") -> DataFrame:
    return heard.groupBy(name, "day").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))


def start_feed_watch(
    spark: SparkSession, source: str, root: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, merge_every: int = 100,
) -> StreamingQuery:
    """Keep what :func:`read_feed_alarms` needs current; every ``merge_every`` micro-batches are merged into one table."""
    parts, merged = f"{root}/heard", f"{root}/heard_merged"

    def sink(batch: DataFrame, batch_id: int) -> None:
        times = batch.select("city", F.to_date("inserted_at").alias("day"), F.col("inserted_at").alias("first_at"), F.col("inserted_at").alias("last_at"))
        storage.write_load(_merged(times), parts, _batch_key(batch_id))
        if (batch_id + 1) % merge_every == 0:
            storage.publish(_merged(_heard(spark, root, batch_id)), merged, version=batch_id)

    stream = raw_stream(spark, source, max_files_per_trigger).where("inserted_at is not null").select("city", "inserted_at")
    return _start(stream, "feed_watch", root, sink, "append", trigger)


def _heard(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The newest merged table older than micro-batch ``before``, and all parts after it."""
    versions = [v for v in storage._versions(spark, f"{root}/heard_merged") if before is None or v < before]
    found = spark.createDataFrame([], HEARD_SCHEMA)
    if versions:
        found = spark.read.schema(HEARD_SCHEMA).parquet(f"{root}/heard_merged/v={versions[-1]:012d}")
    if storage.exists(spark, f"{root}/heard"):
        parts = storage.read_loads(spark, f"{root}/heard", HEARD_SCHEMA, keep_load=True)
        parts = parts.where(F.col("load") > _batch_key(versions[-1])) if versions else parts
        found = found.unionByName(parts.drop("load"))
    return found


def read_feed_alarms(spark: SparkSession, root: str, limit_hours: int = 24) -> DataFrame:
    """One row per silence of a place for more than ``limit_hours``, at least 24.

    A place is a city name without regard to case, surrounding white space and Unicode form.
    ``ended_at`` is NULL while the place is silent. The clock is the newest load time read so far.
    """
    if limit_hours < 24:
        raise ValueError("silences under a day can't be told from what is stored")
    heard = _merged(_heard(spark, root))
    clock = heard.agg(F.max("last_at").alias("clock"))
    days = _merged(heard.where("city is not null").withColumn("place", folded_name("city")), "place")
    following = F.lead("first_at").over(Window.partitionBy("place").orderBy("day"))
    silences = days.select("place", F.col("last_at").alias("last_seen_at"), following.alias("ended_at")).join(F.broadcast(clock))
    raised = F.timestamp_add("HOUR", F.lit(limit_hours), "last_seen_at")
    return silences.withColumn("raised_at", raised).where(F.coalesce("ended_at", "clock") > F.col("raised_at")).select(
        "place", "last_seen_at", "raised_at", "ended_at")
