"""Keep the marts current while raw observations stream in.

Every stream reads new raw files as they land (``readStream`` with the declared schema),
checkpoints its progress and state below ``<root>/_checkpoints/<name>``, and serves its
result as a versioned table below ``<root>/<name>`` (see :mod:`skyfold.streaming.sinks`).

* Latest conditions, daily statistics and daily air quality are Spark stateful
  aggregations in update mode; each micro-batch upserts the changed keys. An older row
  arriving late never displaces a newer one, because the state keeps the maximum by
  (inserted_at NULL-newest, id).
* Trends and pollution episodes depend on neighbouring rows, which a late row can
  change. Those streams keep a history table of the rows they have read and recompute,
  per micro-batch, only the affected part of each affected city.

No row is dropped as late unless a watermark is asked for; without one, state grows with
the number of keys (cities, or city-days), which is bounded by the places polled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skyfold import schemas
from skyfold.functions import expressions as X
from skyfold.operators.latest import latest_per_key
from skyfold.operators.sequence import with_nearest_present, with_previous
from skyfold.plans import dashboard as D
from skyfold.plans.marts import TREND_MEASURES, with_trend_columns
from skyfold.sources import storage
from skyfold.streaming import sinks


def raw_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New raw observation files under ``source`` (a folder or a glob), as a stream."""
    reader = spark.readStream.schema(schemas.RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).select(*schemas.RAW_COLUMNS)


def each_once(stream: DataFrame) -> DataFrame:
    """The stream without observations read before, so that a file may be delivered again under any name.

    The state keeps one id per observation.
    """
    return stream.dropDuplicates(["id"])


def _start(
    df: DataFrame,
    name: str,
    root: str,
    sink: Callable[[DataFrame, int], None],
    mode: str = "update",
    trigger: dict | None = None,
) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", f"{root}/_checkpoints/{name}")
        .queryName(f"{name}_{abs(hash(root)) % 10**8}")
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _newest_key() -> F.Column:
    """Order of 'newest': a NULL load time is newest, then greater time, then greater id."""
    return F.struct(
        F.col("inserted_at").isNull().alias("n"), F.col("inserted_at").alias("t"), F.col("id").alias("i")
    )


# ---------------------------------------------------------------- latest conditions

CURRENT_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("feelslike", T.DoubleType()),
        T.StructField("temp_feels_diff", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("pressure", T.IntegerType()),
        T.StructField("precip", T.DoubleType()),
        T.StructField("last_updated", T.TimestampNTZType()),
    ]
)


def current_weather_updates(raw: DataFrame) -> DataFrame:
    """Per city, the newest row seen so far (a stateful max-by aggregation)."""
    row = F.struct(
        "temperature", "feelslike", "humidity", "wind_speed", "pressure", "precip", "inserted_at"
    )
    return raw.groupBy("city").agg(F.max_by(row, _newest_key()).alias("r"))


def _current_rows(updates: DataFrame) -> DataFrame:
    return updates.select(
        "city", "r.temperature", "r.feelslike",
        (F.col("r.temperature") - F.col("r.feelslike")).alias("temp_feels_diff"),
        "r.humidity", "r.wind_speed", "r.pressure", "r.precip",
        F.col("r.inserted_at").alias("last_updated"),
    )


def start_current_weather(
    spark: SparkSession, source: str, root: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    table = f"{root}/current_weather"

    def sink(batch: DataFrame, batch_id: int) -> None:
        sinks.upsert(_current_rows(batch), table, ["city"], batch_id)

    updates = current_weather_updates(raw_stream(spark, source, max_files_per_trigger))
    return _start(updates, "current_weather", root, sink, "update", trigger)


def read_current_weather(spark: SparkSession, root: str) -> DataFrame:
    return sinks.read_served(spark, f"{root}/current_weather", CURRENT_STREAM_SCHEMA)


# ---------------------------------------------------------------- daily statistics

DAILY_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("weather_date", T.DateType()),
        T.StructField("avg_temperature", T.DoubleType()),
        T.StructField("max_temperature", T.DoubleType()),
        T.StructField("min_temperature", T.DoubleType()),
        T.StructField("temperature_range", T.DoubleType()),
        T.StructField("avg_humidity", T.DoubleType()),
        T.StructField("total_precipitation", T.DoubleType()),
        T.StructField("observation_count", T.LongType()),
        T.StructField("first_observation", T.TimestampNTZType()),
        T.StructField("last_observation", T.TimestampNTZType()),
    ]
)


def daily_summary_updates(raw: DataFrame, watermark: str | None = None) -> DataFrame:
    """Running daily statistics per city and load date.

    Without ``watermark`` no row is ever too late and the grouping is by calendar day. With
    one (for example ``"2 days"``), grouping is by one-day tumbling windows on the load time
    so Spark can drop finished days from state; rows later than the watermark are dropped.
    """
    if watermark is None:
        grouped = raw.groupBy("city", X.load_date("inserted_at").alias("weather_date"))
    else:
        timed = raw.withColumn("__event", F.col("inserted_at").cast("timestamp")).withWatermark("__event", watermark)
        grouped = timed.groupBy("city", F.window("__event", "1 day").alias("__w"))
    agg = grouped.agg(
        F.avg("temperature").alias("avg_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.sum("precip").alias("total_precipitation"),
        F.count(F.lit(1)).alias("observation_count"),
        F.min("inserted_at").alias("first_observation"),
        F.max("inserted_at").alias("last_observation"),
    )
    if watermark is not None:
        agg = agg.withColumn("weather_date", F.to_date(F.col("__w.start").cast("timestamp_ntz"))).drop("__w")
    return agg


def _daily_rows(updates: DataFrame) -> DataFrame:
    return updates.select(
        "city", "weather_date", "avg_temperature", "max_temperature", "min_temperature",
        (F.col("max_temperature") - F.col("min_temperature")).alias("temperature_range"),
        "avg_humidity", "total_precipitation", "observation_count", "first_observation", "last_observation",
    )


def start_daily_summary(
    spark: SparkSession, source: str, root: str, watermark: str | None = None,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    table = f"{root}/daily_summary"

    def sink(batch: DataFrame, batch_id: int) -> None:
        sinks.upsert(_daily_rows(batch), table, ["city", "weather_date"], batch_id)

    rows = raw_stream(spark, source, max_files_per_trigger).select("id", "city", "inserted_at", "temperature", "humidity", "precip")
    updates = daily_summary_updates(each_once(rows), watermark)
    return _start(updates, "daily_summary", root, sink, "update", trigger)


def read_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return sinks.read_served(spark, f"{root}/daily_summary", DAILY_STREAM_SCHEMA)


# ---------------------------------------------------------------- air quality

AIR_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("k", T.StructType([
            T.StructField("n", T.BooleanType()), T.StructField("t", T.TimestampNTZType()),
            T.StructField("i", T.LongType()),
        ])),
        T.StructField("latest_pm2_5", T.DoubleType()),
        T.StructField("latest_us_epa_index", T.IntegerType()),
        T.StructField("last_measurement_time", T.TimestampNTZType()),
        T.StructField("avg_pm2_5", T.DoubleType()),
        T.StructField("avg_co", T.DoubleType()),
    ]
)

AIR_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("latest_pm2_5", T.DoubleType()),
        T.StructField("latest_us_epa_index", T.IntegerType()),
        T.StructField("air_quality_status", T.StringType()),
        T.StructField("last_measurement_time", T.TimestampNTZType()),
        T.StructField("daily_avg_pm2_5", T.DoubleType()),
        T.StructField("daily_avg_co", T.DoubleType()),
    ]
)


def air_daily_updates(raw: DataFrame) -> DataFrame:
    """Per city and load date over pollutant readings: the day's means and newest reading."""
    readings = raw.where(X.any_not_null(schemas.POLLUTANTS))
    reading = F.struct("pm2_5", "us_epa_index", F.col("inserted_at").alias("ts"))
    return readings.groupBy("city", X.load_date("inserted_at").alias("day")).agg(
        F.max(_newest_key()).alias("k"),
        F.max_by(reading, _newest_key()).alias("r"),
        F.avg("pm2_5").alias("avg_pm2_5"),
        F.avg("co").alias("avg_co"),
    )


def _air_daily_rows(updates: DataFrame) -> DataFrame:
    return updates.select(
        "city", "day", "k", F.col("r.pm2_5").alias("latest_pm2_5"),
        F.col("r.us_epa_index").alias("latest_us_epa_index"),
        F.col("r.ts").alias("last_measurement_time"), "avg_pm2_5", "avg_co",
    )


def air_quality_from_daily(daily: DataFrame) -> DataFrame:
    """Each city's newest day; its means are blanked for a NULL city or NULL reading time."""
    newest = latest_per_key(daily, ["city"], "k", "k")
    matched = F.col("city").isNotNull() & F.col("last_measurement_time").isNotNull()
    return newest.select(
        "city", "latest_pm2_5", "latest_us_epa_index",
        X.epa_status("latest_us_epa_index").alias("air_quality_status"),
        "last_measurement_time",
        F.when(matched, F.col("avg_pm2_5")).alias("daily_avg_pm2_5"),
        F.when(matched, F.col("avg_co")).alias("daily_avg_co"),
    )


def start_air_quality(
    spark: SparkSession, source: str, root: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    daily_table, served = f"{root}/air_daily", f"{root}/air_quality"

    def sink(batch: DataFrame, batch_id: int) -> None:
        sinks.upsert(_air_daily_rows(batch), daily_table, ["city", "day"], batch_id)
        daily = spark.read.schema(AIR_DAILY_SCHEMA).parquet(storage.latest_version(spark, daily_table))
        sinks.replace(air_quality_from_daily(daily), served, batch_id)

    rows = raw_stream(spark, source, max_files_per_trigger).where(X.any_not_null(schemas.POLLUTANTS))
    rows = rows.select("id", "city", "inserted_at", "us_epa_index", *schemas.POLLUTANTS)
    updates = air_daily_updates(each_once(rows))
    return _start(updates, "air_quality", root, sink, "update", trigger)


def read_air_quality(spark: SparkSession, root: str) -> DataFrame:
    return sinks.read_served(spark, f"{root}/air_quality", AIR_STREAM_SCHEMA)


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The four dashboard numbers over the served current-conditions and air tables."""
    current, air = read_current_weather(spark, root), read_air_quality(spark, root)
    return spark.range(1).select(
        D.kpi_total_humidity(current).scalar().alias("total_humidity"),
        D.kpi_total_wind_speed(current).scalar().alias("total_wind_speed"),
        D.kpi_mean_epa_index(air).scalar().alias("mean_epa_index"),
        D.kpi_mean_pm2_5(air).scalar().alias("mean_pm2_5"),
    )


# ---------------------------------------------------------------- trends

TREND_INPUT = ["id", "city", "inserted_at"] + TREND_MEASURES
TREND_INPUT_SCHEMA = T.StructType([f for f in schemas.RAW_SCHEMA.fields if f.name in TREND_INPUT])
TREND_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("inserted_at", T.TimestampNTZType()),
        T.StructField("temperature_change", T.DecimalType(18, 2)),
        T.StructField("humidity_change", T.IntegerType()),
        T.StructField("wind_speed_change", T.DecimalType(18, 2)),
        T.StructField("pressure_change", T.IntegerType()),
        T.StructField("temperature_trend", T.StringType()),
    ]
)


def _batch_key(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _history_before(spark: SparkSession, folder: str, schema: T.StructType, batch_id: int) -> DataFrame:
    storage.ensure_table(spark, folder, schema)
    own = storage.read_loads(spark, folder, schema, keep_load=True)
    return own.where(F.col("load") < _batch_key(batch_id)).drop("load")


def _null_safe_semi(df: DataFrame, keys: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    k = keys.select(F.col(column).alias("__k")).distinct()
    return df.join(k, F.col(column).eqNullSafe(F.col("__k")), how).drop("__k")


def trends_for_batch(history: DataFrame, new: DataFrame) -> DataFrame:
    """Trend rows to (re)write for a micro-batch: each new row, and the row after it in its city.

    A late row changes its own change values and its successor's, and no others. Both are found
    from the city's earliest new row onwards, with the row just before it as context.
    """
    order = _newest_key()
    firsts = new.groupBy("city").agg(F.min(order).alias("__first"))
    old = history.join(
        firsts.withColumnRenamed("city", "__c"), F.col("city").eqNullSafe(F.col("__c")), "inner"
    ).drop("__c")
    before = old.where(order < F.col("__first"))
    context = before.groupBy("city").agg(F.max_by(F.struct(*TREND_INPUT), order).alias("__r")).select("__r.*")
    known = old.where(order >= F.col("__first")).select(*TREND_INPUT).unionByName(context)
    rows = known.withColumn("is_new", F.lit(False)).unionByName(new.select(*TREND_INPUT, F.lit(True).alias("is_new")))
    computed = with_previous(rows, ["city"], "inserted_at", "id", [*TREND_MEASURES, "is_new"])
    changed = computed.where(F.col("is_new") | F.coalesce("prev_is_new", F.lit(False)))
    return with_trend_columns(changed).select(*TREND_STREAM_SCHEMA.fieldNames())


_LAST_DAY = "9999-12-31"
DAY_KEYS_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("day_k", T.DateType()),
        T.StructField("k", T.StructType([
            T.StructField("n", T.BooleanType()), T.StructField("t", T.TimestampNTZType()),
            T.StructField("i", T.LongType()),
        ])),
    ]
)


def _day_key(ts: str = "inserted_at") -> F.Column:
    """Load day with NULL times sorted last, matching the series order."""
    return F.coalesce(F.to_date(ts), F.lit(_LAST_DAY).cast("date"))


def _first_day_needed(spark: SparkSession, day_keys: DataFrame, new: DataFrame) -> object:
    """Earliest load day a micro-batch must read: per affected city, the last day with data
    before its earliest new row (or that row's own day), minimised over cities."""
    firsts = new.groupBy("city").agg(F.min(_newest_key()).alias("__first")).select(
        "city", F.coalesce(F.to_date("__first.t"), F.lit(_LAST_DAY).cast("date")).alias("__fd")
    )
    joined = firsts.join(
        day_keys.withColumnRenamed("city", "__c"),
        F.col("city").eqNullSafe(F.col("__c")) & (F.col("day_k") < F.col("__fd")),
        "left",
    )
    per_city = joined.groupBy("city", "__fd").agg(F.max("day_k").alias("__prev"))
    return per_city.agg(F.min(F.coalesce("__prev", "__fd"))).first()[0]


def start_weather_trends(
    spark: SparkSession, source: str, root: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep per-observation changes current, rewriting the successors of late rows.

    The stream's history is written partitioned by load day, and a small table keeps each
    city's newest key per day. A micro-batch reads history only from the last day with data
    before its earliest new row, so in-order batches touch only recent days however long
    the history grows.
    """
    history_dir, trends_dir = f"{root}/trend_history", f"{root}/weather_trends"
    day_keys_dir = f"{root}/trend_day_keys"
    history_schema = T.StructType(list(TREND_INPUT_SCHEMA.fields) + [T.StructField("day_k", T.DateType())])

    def sink(batch: DataFrame, batch_id: int) -> None:
        key = _batch_key(batch_id)
        # Few files per day keep later reads cheap; AQE splits a day that is large.
        days = batch.withColumn("day_k", _day_key())
        days.hint("rebalance", "day_k").write.mode("overwrite").partitionBy("day_k").parquet(
            storage.load_folder(history_dir, key)
        )
        new = spark.read.schema(history_schema).parquet(storage.load_folder(history_dir, key))
        day_keys = sinks.base_version(spark, day_keys_dir, batch_id, DAY_KEYS_SCHEMA)
        if any(v < batch_id for v in storage._versions(spark, day_keys_dir)):
            start_day = _first_day_needed(spark, day_keys, new)
            with_load = T.StructType(list(history_schema.fields) + [T.StructField("load", T.StringType())])
            history = (
                spark.read.schema(with_load).option("basePath", history_dir).parquet(history_dir)
                .where((F.col("load") < key) & (F.col("day_k") >= F.lit(start_day)))
                .select(*TREND_INPUT)
            )
        else:
            # The first micro-batch has no history to read.
            history = spark.createDataFrame([], TREND_INPUT_SCHEMA)
        storage.write_load(trends_for_batch(history, new.select(*TREND_INPUT)), trends_dir, key)
        fresh = new.groupBy("city", "day_k").agg(F.max(_newest_key()).alias("k"))
        touched = day_keys.join(
            fresh.select(F.col("city").alias("__c"), F.col("day_k").alias("__d")),
            F.col("city").eqNullSafe(F.col("__c")) & (F.col("day_k") == F.col("__d")),
            "left_semi",
        )
        merged = fresh.unionByName(touched).groupBy("city", "day_k").agg(F.max("k").alias("k"))
        sinks.upsert(merged, day_keys_dir, ["city", "day_k"], batch_id)

    stream = each_once(raw_stream(spark, source, max_files_per_trigger).select(*TREND_INPUT))
    return _start(stream, "weather_trends", root, sink, "append", trigger)


def read_weather_trends(spark: SparkSession, root: str) -> DataFrame:
    """Served trends: for each id, the row written by the latest micro-batch."""
    folder = f"{root}/weather_trends"
    if not storage.exists(spark, folder):
        return spark.createDataFrame([], TREND_STREAM_SCHEMA)
    rows = storage.read_loads(spark, folder, TREND_STREAM_SCHEMA, keep_load=True)
    newest = rows.groupBy("id").agg(F.max_by(F.struct(*TREND_STREAM_SCHEMA.fieldNames()), "load").alias("r"))
    return newest.select("r.*")


# ---------------------------------------------------------------- pollution episodes

EPISODE_INPUT_SCHEMA = T.StructType([f for f in schemas.RAW_SCHEMA.fields if f.name in ("id", "city", "inserted_at", "us_epa_index")])
EPISODE_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("episode_start", T.TimestampNTZType()),
        T.StructField("episode_end", T.TimestampNTZType()),
        T.StructField("n_readings", T.LongType()),
        T.StructField("max_epa_index", T.IntegerType()),
    ]
)


def unhealthy_readings(raw: DataFrame, low: int = 4, high: int = 6) -> DataFrame:
    return raw.where(
        F.col("city").isNotNull() & F.col("inserted_at").isNotNull() & F.col("us_epa_index").between(low, high)
    ).select("id", "city", "inserted_at", "us_epa_index")


def sessionize(readings: DataFrame, gap_hours: float = 3.0) -> DataFrame:
    """Episodes: per city, readings sorted by time, a new episode after a gap over ``gap_hours``."""
    prev = with_previous(readings, ["city"], "inserted_at", "id", ["inserted_at"])
    gap_us = F.timestamp_diff("MICROSECOND", F.col("prev_inserted_at"), F.col("inserted_at"))
    starts = prev.withColumn(
        "__start", F.col("prev_inserted_at").isNull() | (gap_us > F.lit(int(gap_hours * 3600 * 1_000_000)))
    )
    ref = F.when(F.col("__start"), F.struct(F.col("inserted_at").alias("t")))
    located = with_nearest_present(starts, ["city"], "inserted_at", "id", ref, "__prior", "before")
    keyed = located.withColumn(
        "episode_start", F.when(F.col("__start"), F.col("inserted_at")).otherwise(F.col("__prior.t"))
    )
    return keyed.groupBy("city", "episode_start").agg(
        F.max("inserted_at").alias("episode_end"),
        F.count(F.lit(1)).alias("n_readings"),
        F.max("us_epa_index").alias("max_epa_index"),
    )


def start_pollution_episodes(
    spark: SparkSession, source: str, root: str, gap_hours: float = 3.0,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Sessionise each city's unhealthy readings as they arrive, in any order.

    New readings can only change episodes that end within ``gap_hours`` of a city's
    earliest new reading, or start after it. Each micro-batch therefore recomputes a city
    from the start of its earliest such episode (or its earliest new reading), reading the
    day-partitioned history only from that day on, and keeps the city's older episodes.
    """
    history_dir, served = f"{root}/episode_history", f"{root}/pollution_episodes"
    history_schema = T.StructType(list(EPISODE_INPUT_SCHEMA.fields) + [T.StructField("day_k", T.DateType())])
    gap_us = int(gap_hours * 3600 * 1_000_000)

    def sink(batch: DataFrame, batch_id: int) -> None:
        key = _batch_key(batch_id)
        days = batch.withColumn("day_k", F.to_date("inserted_at"))
        days.hint("rebalance", "day_k").write.mode("overwrite").partitionBy("day_k").parquet(
            storage.load_folder(history_dir, key)
        )
        new = spark.read.schema(history_schema).parquet(storage.load_folder(history_dir, key))
        base = sinks.base_version(spark, served, batch_id, EPISODE_SCHEMA)
        firsts = new.groupBy("city").agg(F.min("inserted_at").alias("__t0"))
        reach = F.timestamp_add("MICROSECOND", F.lit(-gap_us), F.col("__t0"))
        touching = (
            base.join(firsts, "city")
            .where(F.col("episode_end") >= reach)
            .groupBy("city").agg(F.min("episode_start").alias("__e"))
        )
        starts = firsts.join(touching, "city", "left").select(
            "city", F.least(F.col("__t0"), F.coalesce(F.col("__e"), F.col("__t0"))).alias("__s")
        )
        rows = new.select(*EPISODE_INPUT_SCHEMA.fieldNames())
        if any(v < batch_id for v in storage._versions(spark, served)):
            first_day = starts.agg(F.min(F.to_date("__s"))).first()[0]
            with_load = T.StructType(list(history_schema.fields) + [T.StructField("load", T.StringType())])
            old = (
                spark.read.schema(with_load).option("basePath", history_dir).parquet(history_dir)
                .where((F.col("load") < key) & (F.col("day_k") >= F.lit(first_day)))
                .join(starts, "city")
                .where(F.col("inserted_at") >= F.col("__s"))
                .select(*EPISODE_INPUT_SCHEMA.fieldNames())
            )
            rows = rows.unionByName(old)
        kept = base.join(starts, "city", "left").where(
            F.col("__s").isNull() | (F.col("episode_start") < F.col("__s"))
        ).select(*EPISODE_SCHEMA.fieldNames())
        recomputed = sessionize(rows, gap_hours).select(*EPISODE_SCHEMA.fieldNames())
        sinks.replace(kept.unionByName(recomputed), served, batch_id)

    stream = each_once(unhealthy_readings(raw_stream(spark, source, max_files_per_trigger)))
    return _start(stream, "pollution_episodes", root, sink, "append", trigger)


def read_pollution_episodes(spark: SparkSession, root: str) -> DataFrame:
    return sinks.read_served(spark, f"{root}/pollution_episodes", EPISODE_SCHEMA)


# ---------------------------------------------------------------- re-delivered observations

DEDUP_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("local_time", T.TimestampNTZType()),
        T.StructField("inserted_at", T.TimestampNTZType()),
    ]
)


def start_deduplicate_observations(
    spark: SparkSession, source: str, root: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> list[StreamingQuery]:
    """Two queries over one source: keyed rows keep their smallest id; NULL-key rows pass.

    The keyed side is a stateful min-by aggregation, so the result does not depend on
    arrival order within or across micro-batches.
    """
    raw = raw_stream(spark, source, max_files_per_trigger).select("id", "city", "local_time", "inserted_at")
    keyed = F.col("city").isNotNull() & F.col("local_time").isNotNull()
    firsts = raw.where(keyed).groupBy("city", "local_time").agg(
        F.min_by(F.struct("id", "inserted_at"), F.col("id")).alias("r")
    )
    table = f"{root}/dedup_keyed"

    def sink(batch: DataFrame, batch_id: int) -> None:
        # The kept table has a row per observation, so each micro-batch writes only the keys
        # it changed, in its own folder; readers keep each key's smallest id.
        rows = batch.select("r.id", "city", "local_time", "r.inserted_at")
        storage.write_load(rows, table, _batch_key(batch_id))

    q1 = _start(firsts, "dedup_keyed", root, sink, "update", trigger)
    passthrough = (
        each_once(raw.where(~keyed)).writeStream.format("parquet").outputMode("append")
        .option("path", f"{root}/dedup_unkeyed")
        .option("checkpointLocation", f"{root}/_checkpoints/dedup_unkeyed")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    return [q1, passthrough]


def read_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    folder = f"{root}/dedup_keyed"
    if storage.exists(spark, folder):
        deltas = storage.read_loads(spark, folder, DEDUP_SCHEMA)
        keyed = deltas.groupBy("city", "local_time").agg(
            F.min_by(F.struct("id", "inserted_at"), F.col("id")).alias("r")
        ).select("r.id", "city", "local_time", "r.inserted_at")
    else:
        keyed = spark.createDataFrame([], DEDUP_SCHEMA)
    unkeyed_dir = f"{root}/dedup_unkeyed"
    if storage.exists(spark, unkeyed_dir):
        keyed = keyed.unionByName(spark.read.schema(DEDUP_SCHEMA).parquet(unkeyed_dir))
    return keyed


# ---------------------------------------------------------------- hourly counts with a watermark

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("n_observations", T.LongType()),
    ]
)


def start_hourly_counts(
    spark: SparkSession, source: str, root: str, watermark: str = "2 hours",
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Observations per city and load hour; rows later than ``watermark`` are dropped.

    Append mode: an hour is written once, when the watermark passes its end, and its state
    is then discarded, so state stays bounded however long the stream runs.
    """
    raw = raw_stream(spark, source, max_files_per_trigger).select("id", "city", F.col("inserted_at").cast("timestamp").alias("__event"))
    timed = raw.withWatermark("__event", watermark).dropDuplicatesWithinWatermark(["id"])
    counts = timed.groupBy("city", F.window("__event", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_observations")
    )
    out = counts.select("city", F.col("w.start").cast("timestamp_ntz").alias("hour_start"), "n_observations")
    return (
        out.writeStream.format("parquet").outputMode("append")
        .option("path", f"{root}/hourly_counts")
        .option("checkpointLocation", f"{root}/_checkpoints/hourly_counts")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    folder = f"{root}/hourly_counts"
    if not storage.exists(spark, folder):
        return spark.createDataFrame([], HOURLY_SCHEMA)
    return spark.read.schema(HOURLY_SCHEMA).parquet(folder)
