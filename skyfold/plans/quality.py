"""Data-quality reports over the raw observation table.

These find what goes wrong in a polled feed: NULL-heavy columns, outages, stale places,
the same observation loaded twice, late loads, and one place written several ways.
Every report is a grouped aggregate or a per-series scan built on the skew-safe helpers
in :mod:`skyfold.operators.sequence`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold import schemas
from skyfold.functions import expressions as X
from skyfold.functions.text import folded_name
from skyfold.operators.latest import earliest_per_key
from skyfold.operators.sequence import with_previous

_HOUR_US = 3600 * 1_000_000


def raw_null_profile(raw: DataFrame) -> DataFrame:
    """NULL count of every raw column, from one scan (NaN is not NULL)."""
    counts = raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in schemas.RAW_COLUMNS],
    )
    return counts.unpivot("n_rows", schemas.RAW_COLUMNS, "column_name", "n_null").select(
        "column_name", "n_rows", F.col("n_null").cast("bigint")
    )


RAW_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS n_null FROM raw_weather"
    for c in schemas.RAW_COLUMNS
)


def observation_gaps(raw: DataFrame, threshold_hours: float = 6.0) -> DataFrame:
    """Gaps between a city's consecutive loads longer than ``threshold_hours``."""
    rows = raw.where(F.col("inserted_at").isNotNull()).select("id", "city", "inserted_at")
    prev = with_previous(rows, ["city"], "inserted_at", "id", ["inserted_at"])
    gap_us = F.timestamp_diff("MICROSECOND", F.col("prev_inserted_at"), F.col("inserted_at"))
    return prev.where(gap_us > F.lit(int(threshold_hours * _HOUR_US))).select(
        "city",
        F.col("prev_inserted_at").alias("gap_start"),
        F.col("inserted_at").alias("gap_end"),
        F.timestamp_diff("SECOND", F.col("prev_inserted_at"), F.col("inserted_at")).cast("bigint").alias("gap_seconds"),
    )


OBSERVATION_GAPS_SQL = """
WITH s AS (
  SELECT city, inserted_at, lag(inserted_at) OVER (PARTITION BY city ORDER BY inserted_at, id) AS prev
  FROM raw_weather WHERE inserted_at IS NOT NULL
)
SELECT city, prev AS gap_start, inserted_at AS gap_end,
       CAST(floor(epoch(inserted_at) - epoch(prev)) AS BIGINT) AS gap_seconds
FROM s WHERE inserted_at - prev > INTERVAL 6 HOUR
"""


def stale_cities(raw: DataFrame, age_hours: float = 24.0) -> DataFrame:
    """Cities whose newest load is older than the newest load overall minus ``age_hours``."""
    t_max = raw.agg(F.max("inserted_at")).scalar()
    per_city = raw.groupBy("city").agg(F.max("inserted_at").alias("last_loaded_at"))
    behind_us = F.timestamp_diff("MICROSECOND", F.col("last_loaded_at"), t_max)
    return per_city.where(
        F.col("last_loaded_at").isNull() | (behind_us > F.lit(int(age_hours * _HOUR_US)))
    ).select("city", "last_loaded_at", (behind_us / F.lit(float(_HOUR_US))).alias("hours_behind"))


STALE_CITIES_SQL = """
WITH c AS (SELECT city, max(inserted_at) AS last_loaded_at FROM raw_weather GROUP BY city),
m AS (SELECT max(inserted_at) AS t_max FROM raw_weather)
SELECT city, last_loaded_at, (epoch_us(t_max) - epoch_us(last_loaded_at)) / 3600000000.0 AS hours_behind
FROM c, m
WHERE last_loaded_at IS NULL OR last_loaded_at < t_max - INTERVAL 24 HOUR
"""


def repeated_observations(raw: DataFrame) -> DataFrame:
    """(city, local_time) pairs loaded two or more times."""
    keyed = raw.where(F.col("city").isNotNull() & F.col("local_time").isNotNull())
    return (
        keyed.groupBy("city", "local_time")
        .agg(F.count(F.lit(1)).alias("n_loads"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .where(F.col("n_loads") >= 2)
    )


REPEATED_OBSERVATIONS_SQL = """
SELECT city, local_time, CAST(count(*) AS BIGINT) AS n_loads, min(id) AS first_id, max(id) AS last_id
FROM raw_weather WHERE city IS NOT NULL AND local_time IS NOT NULL
GROUP BY city, local_time HAVING count(*) >= 2
"""


def deduplicate_observations(raw: DataFrame) -> DataFrame:
    """Keep the earliest load of each (city, local_time); rows with a NULL key part all pass.

    Earliest means smallest ``inserted_at`` (NULL last), then smallest ``id``. The top-1 per
    key runs with a partial group limit before the shuffle, so a re-delivered observation
    costs one shuffled row per map task at most.
    """
    keyed = F.col("city").isNotNull() & F.col("local_time").isNotNull()
    kept = earliest_per_key(raw.where(keyed), ["city", "local_time"], "inserted_at", "id")
    return kept.unionByName(raw.where(~keyed)).select(*schemas.RAW_COLUMNS)


DEDUPLICATE_OBSERVATIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY city, local_time ORDER BY inserted_at ASC NULLS LAST, id ASC) AS rn
  FROM raw_weather WHERE city IS NOT NULL AND local_time IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT * FROM raw_weather WHERE city IS NULL OR local_time IS NULL
"""


def normalize_time(raw: DataFrame) -> DataFrame:
    """Each observation's UTC instant (local clock minus its offset) and local calendar day."""
    return raw.select(
        "id", "city", "local_time", "utc_offset",
        X.utc_instant("local_time", "utc_offset").alias("observed_at_utc"),
        F.to_date("local_time").alias("local_date"),
    )


_OFFSET_SQL = "try_cast(utc_offset AS DOUBLE)"
NORMALIZE_TIME_SQL = f"""
SELECT id, city, local_time, utc_offset,
       CASE WHEN isfinite({_OFFSET_SQL}) AND abs({_OFFSET_SQL}) < 1e9
            THEN local_time - to_microseconds(CAST(round({_OFFSET_SQL} * 3600) AS BIGINT) * 1000000) END AS observed_at_utc,
       CAST(local_time AS DATE) AS local_date
FROM raw_weather
"""


def late_arrivals(raw: DataFrame, limit_hours: float = 2.0) -> DataFrame:
    """Observations loaded more than ``limit_hours`` after they were observed (UTC)."""
    timed = raw.select(
        "id", "city", "inserted_at", X.utc_instant("local_time", "utc_offset").alias("observed_at_utc")
    )
    lag_us = F.timestamp_diff("MICROSECOND", F.col("observed_at_utc"), F.col("inserted_at"))
    return timed.where(
        F.col("observed_at_utc").isNotNull() & F.col("inserted_at").isNotNull()
        & (lag_us > F.lit(int(limit_hours * _HOUR_US)))
    ).select(
        "id", "city", "observed_at_utc", "inserted_at",
        F.floor(lag_us / F.lit(60_000_000)).cast("bigint").alias("lag_minutes"),
    )


LATE_ARRIVALS_SQL = f"""
WITH t AS ({NORMALIZE_TIME_SQL}), r AS (SELECT id, inserted_at FROM raw_weather)
SELECT t.id, t.city, t.observed_at_utc, r.inserted_at,
       CAST(floor((epoch_us(r.inserted_at) - epoch_us(t.observed_at_utc)) / 60000000.0) AS BIGINT) AS lag_minutes
FROM t JOIN r USING (id)
WHERE t.observed_at_utc IS NOT NULL AND r.inserted_at IS NOT NULL
  AND r.inserted_at - t.observed_at_utc > INTERVAL 2 HOUR
"""


def city_name_variants(raw: DataFrame) -> DataFrame:
    """Names that differ only by case, surrounding white space or Unicode form.

    Rows are first reduced to one row per exact name (a partial aggregate); only those
    distinct names go through the Python folding function.
    """
    names = raw.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    folded = names.select(folded_name("city").alias("normalized"), "n")
    return (
        folded.groupBy("normalized")
        .agg(F.count(F.lit(1)).alias("n_variants"), F.sum("n").alias("n_rows"))
        .where(F.col("n_variants") >= 2)
    )


def wind_direction_counts(raw: DataFrame) -> DataFrame:
    """Wind rose: observations and mean wind speed per city and wind direction."""
    return raw.groupBy("city", "wind_dir").agg(
        F.count(F.lit(1)).alias("n_observations"), F.avg("wind_speed").alias("mean_wind_speed")
    )


WIND_DIRECTION_COUNTS_SQL = """
SELECT city, wind_dir, CAST(count(*) AS BIGINT) AS n_observations, avg(wind_speed) AS mean_wind_speed
FROM raw_weather GROUP BY city, wind_dir
"""


def daily_summary_local_day(raw: DataFrame) -> DataFrame:
    """Daily statistics per city by the observation's local calendar day."""
    return raw.groupBy("city", F.to_date("local_time").alias("local_date")).agg(
        F.avg("temperature").alias("avg_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.sum("precip").alias("total_precipitation"),
        F.count(F.lit(1)).alias("observation_count"),
    )


DAILY_SUMMARY_LOCAL_DAY_SQL = """
SELECT city, CAST(local_time AS DATE) AS local_date, avg(temperature) AS avg_temperature,
       max(temperature) AS max_temperature, min(temperature) AS min_temperature,
       avg(humidity) AS avg_humidity, sum(precip) AS total_precipitation,
       CAST(count(*) AS BIGINT) AS observation_count
FROM raw_weather GROUP BY city, CAST(local_time AS DATE)
"""


def air_quality_status_counts(staged: DataFrame) -> DataFrame:
    """Pollutant readings per load date and EPA status."""
    from skyfold.plans.marts import pollutant_readings

    readings = pollutant_readings(staged)
    return readings.groupBy(
        X.load_date("inserted_at").alias("measurement_date"),
        X.epa_status("us_epa_index").alias("air_quality_status"),
    ).agg(F.count(F.lit(1)).alias("n_readings"))


def _epa_case(column: str) -> str:
    arms = " ".join(f"WHEN {k} THEN '{v}'" for k, v in X.EPA_STATUS.items())
    return f"CASE {column} {arms} ELSE '{X.EPA_UNKNOWN}' END"


AIR_QUALITY_STATUS_COUNTS_SQL = f"""
SELECT CAST(inserted_at AS DATE) AS measurement_date, {_epa_case('us_epa_index')} AS air_quality_status,
       CAST(count(*) AS BIGINT) AS n_readings
FROM raw_weather WHERE {" OR ".join(f"{c} IS NOT NULL" for c in schemas.POLLUTANTS)}
GROUP BY 1, 2
"""


# Allowed values per column, bounds included.
RANGES = {
    "latitude": (-90, 90), "longitude": (-180, 180), "humidity": (0, 100), "cloudcover": (0, 100),
    "moon_illumination": (0, 100), "wind_degree": (0, 360), "us_epa_index": (1, 6),
}
NEVER_NEGATIVE = ["wind_speed", "precip", "visibility", "uv_index", *schemas.POLLUTANTS]
MOON_PHASES = [
    "New Moon", "Waxing Crescent", "First Quarter", "Waxing Gibbous",
    "Full Moon", "Waning Gibbous", "Last Quarter", "Waning Crescent",
]


def with_bad_columns(raw: DataFrame) -> DataFrame:
    """Add ``bad_columns``: names of the columns whose value is impossible, in column order.

    A row needs a city and a load time; any other column may be NULL.
    """
    names = []
    for name in schemas.RAW_COLUMNS:
        value, wrong = F.col(name), []
        if name in ("city", "inserted_at"):
            wrong.append(value.isNull())
        if schemas.RAW_SCHEMA[name].dataType.simpleString() == "double":
            wrong += [F.isnan(value), F.abs(value) == float("inf")]
        if name in RANGES:
            wrong.append(~value.between(*RANGES[name]))
        if name in NEVER_NEGATIVE:
            wrong.append(value < 0)
        if name == "moon_phase":
            wrong.append(~value.isin(MOON_PHASES))
        if wrong:
            names.append(F.when(F.array_contains(F.array(*wrong), True), name))
    return raw.withColumn("bad_columns", F.array_compact(F.array(*names)))
