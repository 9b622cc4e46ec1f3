"""Poll the weather service continuously, each location at its own interval.

A small streaming source tells the time: its offsets are instants, which Spark keeps in the stream's
checkpoint. Each micro-batch covers the time since the last one, works out from the location list which polls
fell due, and lands their replies in a folder of its own. A stream that was stopped goes on where it was. If it
was stopped after the replies were landed but before that was noted, they are kept and not asked for again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skyfold.plans.locations import poll_plan
from skyfold.sources import storage

DEFAULT_MINUTES = 5


class PollClock(DataSource):
    """A stream of time spans, one row (``since``, ``until``) per micro-batch, in whole minutes of UTC.

    It starts at the option ``start`` and stands still at the option ``stop``, if that is given.
    """

    @classmethod
    def name(cls) -> str:
        return "poll_clock"

    def schema(self) -> str:
        return "since timestamp_ntz, until timestamp_ntz"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _ClockReader(self.options["start"], self.options.get("stop"))


class _Span(InputPartition):
    def __init__(self, since: str, until: str) -> None:
        self.since, self.until = since, until


class _ClockReader(DataSourceStreamReader):
    def __init__(self, start: str, stop: str | None) -> None:
        self._start, self._stop = start, stop

    def initialOffset(self) -> dict:
        return {"at": self._start}

    def latestOffset(self) -> dict:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, second=0, microsecond=0).isoformat()
        return {"at": max(self._start, min(now, self._stop or now))}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [_Span(start["at"], end["at"])] if start["at"] < end["at"] else []

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        yield dt.datetime.fromisoformat(partition.since), dt.datetime.fromisoformat(partition.until)


def due_polls(plan: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """The polls of ``plan`` that fall due from ``since`` on and before ``until``, with their time ``due_at``.

    A location is due at midnight and every ``poll_minutes`` after that; without a valid interval, every five
    minutes.
    """
    minutes = F.when(F.col("poll_minutes") >= 1, F.col("poll_minutes")).otherwise(DEFAULT_MINUTES)
    days = F.sequence(F.lit(since.date()), F.lit((until - dt.timedelta(microseconds=1)).date()))
    midnight = F.col("day").cast("timestamp_ntz")
    first = F.greatest(F.timestamp_diff("MINUTE", midnight, F.lit(since.isoformat()).cast("timestamp_ntz")), F.lit(0))
    last = F.least(F.timestamp_diff("MINUTE", midnight, F.lit(until.isoformat()).cast("timestamp_ntz")), F.lit(1440)) - 1
    polls = plan.withColumn("every", minutes.cast("long")).withColumn("day", F.explode(days))
    polls = polls.withColumns({"first": F.ceil(first / F.col("every")) * F.col("every"), "last": last}).where("first <= last")
    polls = polls.withColumn("minute", F.explode(F.sequence("first", "last", "every")))
    return polls.withColumn("due_at", F.timestamp_add("MINUTE", "minute", midnight)).select(*plan.columns, "due_at")


def start_scheduled_polls(
    locations: Callable[[], DataFrame], ask: Callable[[DataFrame], DataFrame], root: str,
    start: dt.datetime, stop: dt.datetime | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Land the replies to all polls that fall due from ``start`` on, until ``stop`` if that is given.

    ``locations`` gives the location list and is read again by every micro-batch, so that changes count. ``ask``
    turns due polls into replies, for example with :func:`skyfold.sources.fetch.fetch_observations`. Both
    times are UTC and whole minutes.
    """
    spark = locations().sparkSession
    spark.dataSource.register(PollClock)
    clock = spark.readStream.format("poll_clock").option("start", start.isoformat())
    if stop:
        clock = clock.option("stop", stop.isoformat())

    def land(batch: DataFrame, batch_id: int) -> None:
        key = f"{batch_id:012d}"
        span = batch.first()
        if span and key not in storage.complete_loads(spark, f"{root}/replies"):
            due = due_polls(poll_plan(locations()), span["since"], span["until"])
            storage.write_load(ask(due), f"{root}/replies", key)

    writer = clock.load().writeStream.foreachBatch(land).option("checkpointLocation", f"{root}/_checkpoints/polls")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_replies(spark: SparkSession, root: str) -> DataFrame:
    """All landed replies."""
    return spark.read.parquet(f"{root}/replies").drop("load")
