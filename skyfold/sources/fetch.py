"""Request current conditions for many locations from the weather service, on executors.

The location list is split over tasks; each task calls the service for its locations one
by one with ``pause_seconds`` between calls (not after the last), so the partition count
sets the overall request rate. The transport is injectable: any callable taking a row of the
plan, with all its columns, and returning ``(http_status, body, error)``. Replies must be landed (written)
before anything else reads them, because Spark may recompute a partition and a
recomputation would call the service again.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfold import schemas

Transport = Callable[[dict], tuple]

FETCHED_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("query", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def http_transport(base_url: str, access_key: str, timeout_seconds: float = 10.0) -> Transport:
    """A transport that GETs ``base_url?access_key=...&query=...``.

    The query is URL-encoded, a timeout is always set, and the access key never appears in
    the recorded error text.
    """

    def call(place: dict) -> tuple:
        url = f"{base_url}?{urllib.parse.urlencode({'access_key': access_key, 'query': place['query']})}"
        try:
            with urllib.request.urlopen(url, timeout=timeout_seconds) as reply:
                return reply.status, reply.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace"), None
        except (urllib.error.URLError, OSError) as e:
            return None, None, str(e).replace(access_key, "***")

    return call


def fetch_observations(
    plan: DataFrame,
    transport: Transport,
    pause_seconds: float = 3.0,
    partitions: int | None = None,
) -> DataFrame:
    """One reply per row of ``plan`` (``location_id``, ``query``), with status and error."""
    if partitions:
        plan = plan.repartition(partitions)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = True
        for batch in batches:
            out = []
            for place in batch.to_dict("records"):
                if not first and pause_seconds > 0:
                    time.sleep(pause_seconds)
                first = False
                requested_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                status, body, error = transport(place)
                out.append((place["location_id"], place["query"], requested_at, status, body, error))
            yield pd.DataFrame(out, columns=FETCHED_SCHEMA.fieldNames())

    return plan.mapInPandas(run, FETCHED_SCHEMA)


def land_responses(fetched: DataFrame, folder: str, load_id: int) -> DataFrame:
    """Write fetched replies as a reply table and read them back with the declared schema.

    ``response_id`` is ``load_id * 10**9 + location_id`` (location ids stay below 10**9),
    unique across loads and the same on every retry of a load.
    """
    landed = fetched.select(
        (F.lit(load_id) * F.lit(10**9) + F.col("location_id")).cast("bigint").alias("response_id"),
        F.lit(load_id).cast("bigint").alias("load_id"),
        "location_id", "query", "requested_at", "http_status", "body", "error",
    )
    landed.write.mode("overwrite").parquet(folder)
    return fetched.sparkSession.read.schema(schemas.RESPONSES_SCHEMA).parquet(folder)
