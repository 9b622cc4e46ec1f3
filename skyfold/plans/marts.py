"""Staging and the four marts: current conditions, daily summary, trends and air quality.

Every mart is a pure function of the staged DataFrame, so the same code serves a batch
rebuild, a test on hand-made rows, and a micro-batch. The series key is the exact ``city``
text (NULL city is one group) and the time axis is the load time ``inserted_at``.

Each ``*_SQL`` constant states the same result in plain SQL over a table named
``raw_weather``; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold import schemas
from skyfold.functions import expressions as X
from skyfold.operators.latest import latest_per_key
from skyfold.operators.nearest import known_position, nearest_places
from skyfold.operators.sequence import with_previous

CITY = "city"
TS = "inserted_at"


def stage_observations(raw: DataFrame) -> DataFrame:
    """The 35 staged columns in raw order; no filter, rename or deduplication."""
    return raw.select(*schemas.STAGED_COLUMNS)


STAGE_OBSERVATIONS_SQL = "SELECT " + ", ".join(schemas.STAGED_COLUMNS) + " FROM raw_weather"


# ---------------------------------------------------------------- current conditions

CURRENT_WEATHER_COLUMNS = [
    "city", "country", "region", "latitude", "longitude", "temperature", "feelslike",
    "temp_feels_diff", "weather_descriptions", "humidity", "wind_speed", "wind_dir",
    "pressure", "visibility", "uv_index", "cloudcover", "precip", "last_updated",
]


def latest_observation(df: DataFrame) -> DataFrame:
    """The whole newest row of each city, NULL fields included."""
    return latest_per_key(df, [CITY], TS, "id")


def current_weather(staged: DataFrame) -> DataFrame:
    """Latest conditions per city, copied from its newest row."""
    latest = latest_observation(staged)
    return latest.select(
        *[
            (X.difference("temperature", "feelslike").alias(c) if c == "temp_feels_diff"
             else F.col(TS).alias(c) if c == "last_updated"
             else F.col(c))
            for c in CURRENT_WEATHER_COLUMNS
        ]
    )


_NEWEST_FIRST = "ORDER BY inserted_at DESC NULLS FIRST, id DESC"

LATEST_OBSERVATION_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY city {_NEWEST_FIRST}) AS rn FROM raw_weather
) WHERE rn = 1
"""

CURRENT_WEATHER_SQL = f"""
SELECT city, country, region, latitude, longitude, temperature, feelslike,
       temperature - feelslike AS temp_feels_diff, weather_descriptions, humidity, wind_speed,
       wind_dir, pressure, visibility, uv_index, cloudcover, precip, inserted_at AS last_updated
FROM ({LATEST_OBSERVATION_SQL})
"""


# ---------------------------------------------------------------- daily summary

def daily_summary(staged: DataFrame) -> DataFrame:
    """Daily statistics per city and load date (UTC calendar day of ``inserted_at``).

    One hash aggregation with map-side partial aggregation, so a hot city costs one
    partial row per map task and day, not a skewed shuffle.
    """
    agg = staged.groupBy(CITY, X.load_date(TS).alias("weather_date")).agg(
        F.avg("temperature").alias("avg_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.avg("feelslike").alias("avg_feelslike"),
        F.avg("humidity").alias("avg_humidity"),
        F.max("humidity").alias("max_humidity"),
        F.min("humidity").alias("min_humidity"),
        F.avg("wind_speed").alias("avg_wind_speed"),
        F.max("wind_speed").alias("max_wind_speed"),
        F.avg("pressure").alias("avg_pressure"),
        F.sum("precip").alias("total_precipitation"),
        F.avg("cloudcover").alias("avg_cloudcover"),
        F.avg("visibility").alias("avg_visibility"),
        F.avg("uv_index").alias("avg_uv_index"),
        F.count(F.lit(1)).alias("observation_count"),
        F.min(TS).alias("first_observation"),
        F.max(TS).alias("last_observation"),
    )
    return agg.select(
        CITY, "weather_date", "avg_temperature", "max_temperature", "min_temperature",
        (F.col("max_temperature") - F.col("min_temperature")).alias("temperature_range"),
        "avg_feelslike", "avg_humidity", "max_humidity", "min_humidity", "avg_wind_speed",
        "max_wind_speed", "avg_pressure", "total_precipitation", "avg_cloudcover",
        "avg_visibility", "avg_uv_index", "observation_count", "first_observation",
        "last_observation",
    )


def order_daily(daily: DataFrame) -> DataFrame:
    """Serving order: city ascending (NULL last), newest date first (NULL first)."""
    return daily.orderBy(F.col(CITY).asc_nulls_last(), F.col("weather_date").desc_nulls_first())


DAILY_SUMMARY_SQL = """
SELECT city, CAST(inserted_at AS DATE) AS weather_date,
       avg(temperature) AS avg_temperature, max(temperature) AS max_temperature,
       min(temperature) AS min_temperature, max(temperature) - min(temperature) AS temperature_range,
       avg(feelslike) AS avg_feelslike, avg(humidity) AS avg_humidity,
       max(humidity) AS max_humidity, min(humidity) AS min_humidity,
       avg(wind_speed) AS avg_wind_speed, max(wind_speed) AS max_wind_speed,
       avg(pressure) AS avg_pressure, sum(precip) AS total_precipitation,
       avg(cloudcover) AS avg_cloudcover, avg(visibility) AS avg_visibility,
       avg(uv_index) AS avg_uv_index, CAST(count(*) AS BIGINT) AS observation_count,
       min(inserted_at) AS first_observation, max(inserted_at) AS last_observation
FROM raw_weather
GROUP BY city, CAST(inserted_at AS DATE)
ORDER BY city ASC NULLS LAST, weather_date DESC NULLS FIRST
"""


# ---------------------------------------------------------------- trends

TREND_MEASURES = ["temperature", "humidity", "wind_speed", "pressure"]

WEATHER_TRENDS_COLUMNS = [
    "city", "temperature", "feelslike", "humidity", "wind_speed", "wind_dir", "pressure",
    "cloudcover", "precip", "visibility", "weather_descriptions", "inserted_at",
    "temperature_change", "humidity_change", "wind_speed_change", "pressure_change",
    "temperature_trend",
]


def with_trend_columns(df: DataFrame) -> DataFrame:
    """Change columns and the trend label from ``prev_*`` columns already on each row."""
    return df.select(
        "*",
        X.rounded_change("temperature", "prev_temperature").alias("temperature_change"),
        X.integer_change("humidity", "prev_humidity").alias("humidity_change"),
        X.rounded_change("wind_speed", "prev_wind_speed").alias("wind_speed_change"),
        X.integer_change("pressure", "prev_pressure").alias("pressure_change"),
        X.trend_label("temperature", "prev_temperature").alias("temperature_trend"),
    )


def weather_trends(staged: DataFrame, with_id: bool = False, bucket: str | None = None) -> DataFrame:
    """Change since each city's previous observation, one row per staged row.

    Previous means the row just before in (inserted_at NULL last, id) order, across days
    and gaps and whatever its values. The lag runs per (city, hour bucket) and patches each
    bucket's first row from the bucket before, so one busy city never lands in a single task.
    """
    prev = with_previous(staged, [CITY], TS, "id", TREND_MEASURES, bucket=bucket)
    out = with_trend_columns(prev)
    cols = (["id"] if with_id else []) + WEATHER_TRENDS_COLUMNS
    return out.select(*cols)


def order_trends(trends: DataFrame) -> DataFrame:
    """Serving order: city ascending (NULL last), newest observation first."""
    return trends.orderBy(F.col(CITY).asc_nulls_last(), F.col(TS).desc_nulls_first())


def _round2_sql(expr: str) -> str:
    return f"CAST(printf('%.15g', {expr}) AS DECIMAL(18,2))"


WEATHER_TRENDS_SQL = f"""
WITH w AS (
  SELECT *,
    lag(temperature) OVER s AS pt, lag(humidity) OVER s AS ph,
    lag(wind_speed) OVER s AS pw, lag(pressure) OVER s AS pp
  FROM raw_weather
  WINDOW s AS (PARTITION BY city ORDER BY inserted_at ASC NULLS LAST, id ASC)
)
SELECT city, temperature, feelslike, humidity, wind_speed, wind_dir, pressure, cloudcover,
       precip, visibility, weather_descriptions, inserted_at,
       CASE WHEN isfinite(temperature - pt) THEN {_round2_sql('temperature - pt')} END AS temperature_change,
       humidity - ph AS humidity_change,
       CASE WHEN isfinite(wind_speed - pw) THEN {_round2_sql('wind_speed - pw')} END AS wind_speed_change,
       pressure - pp AS pressure_change,
       CASE WHEN pt IS NULL THEN 'Unknown' WHEN temperature > pt THEN 'Rising'
            WHEN temperature < pt THEN 'Falling' ELSE 'Stable' END AS temperature_trend
FROM w
ORDER BY city ASC NULLS LAST, inserted_at DESC NULLS FIRST
"""


# ---------------------------------------------------------------- air quality

def pollutant_readings(staged: DataFrame) -> DataFrame:
    """Rows with at least one pollutant value (NaN counts; the two indices do not)."""
    return staged.where(X.any_not_null(schemas.POLLUTANTS))


def pollutant_readings_view(staged: DataFrame) -> DataFrame:
    """Pollutant readings with their id, city, air values, load time and load date."""
    return pollutant_readings(staged).select(
        "id", CITY, *schemas.AIR_COLUMNS, TS, X.load_date(TS).alias("measurement_date")
    )


LATEST_AIR_COLUMNS = ["latest_" + c for c in schemas.AIR_COLUMNS]


def latest_air_reading(staged: DataFrame) -> DataFrame:
    """Each city's newest pollutant reading; it may be older than its newest observation."""
    latest = latest_per_key(pollutant_readings(staged), [CITY], TS, "id")
    return latest.select(
        CITY, "id",
        *[F.col(c).alias("latest_" + c) for c in schemas.AIR_COLUMNS],
        F.col(TS).alias("last_measurement_time"),
    )


def daily_pollutant_averages(staged: DataFrame) -> DataFrame:
    """Means of the six pollutants and two indices per city and load date."""
    readings = pollutant_readings(staged)
    return readings.groupBy(CITY, X.load_date(TS).alias("measurement_date")).agg(
        *[F.avg(c).alias("avg_" + c) for c in schemas.AIR_COLUMNS]
    )


AIR_QUALITY_COLUMNS = (
    ["city"] + LATEST_AIR_COLUMNS + ["air_quality_status", "last_measurement_time"]
    + ["daily_avg_" + c for c in schemas.POLLUTANTS]
)


def air_quality(staged: DataFrame) -> DataFrame:
    """Latest pollutant reading per city, its EPA status, and that day's pollutant means.

    One aggregation per (city, load date) computes the day's means together with the day's
    newest reading; a top-1 per city over those daily rows then picks the newest day. That
    replaces a self-join of readings with their daily means. A NULL city or a NULL reading
    time has no day to match, so its means are NULL.
    """
    readings = pollutant_readings(staged)
    order = F.struct(F.col(TS).isNull().alias("n"), F.col(TS).alias("t"), F.col("id").alias("i"))
    reading = F.struct(*[F.col(c) for c in schemas.AIR_COLUMNS], F.col(TS).alias("ts"))
    daily = readings.groupBy(CITY, X.load_date(TS).alias("__day")).agg(
        F.max_by(reading, order).alias("__r"),
        F.max(order).alias("__k"),
        *[F.avg(c).alias("__avg_" + c) for c in schemas.POLLUTANTS],
    )
    newest_day = latest_per_key(daily, [CITY], "__k", "__k")
    matched = F.col(CITY).isNotNull() & F.col("__r.ts").isNotNull()
    return newest_day.select(
        CITY,
        *[F.col("__r." + c).alias("latest_" + c) for c in schemas.AIR_COLUMNS],
        X.epa_status(F.col("__r.us_epa_index")).alias("air_quality_status"),
        F.col("__r.ts").alias("last_measurement_time"),
        *[F.when(matched, F.col("__avg_" + c)).alias("daily_avg_" + c) for c in schemas.POLLUTANTS],
    )


_ANY_POLLUTANT = " OR ".join(f"{c} IS NOT NULL" for c in schemas.POLLUTANTS)

POLLUTANT_READINGS_SQL = f"""
SELECT id, city, {", ".join(schemas.AIR_COLUMNS)}, inserted_at,
       CAST(inserted_at AS DATE) AS measurement_date
FROM raw_weather WHERE {_ANY_POLLUTANT}
"""

LATEST_AIR_READING_SQL = f"""
SELECT city, id, {", ".join(f"{c} AS latest_{c}" for c in schemas.AIR_COLUMNS)},
       inserted_at AS last_measurement_time
FROM (SELECT *, row_number() OVER (PARTITION BY city {_NEWEST_FIRST}) AS rn
      FROM raw_weather WHERE {_ANY_POLLUTANT})
WHERE rn = 1
"""

DAILY_POLLUTANT_AVERAGES_SQL = f"""
SELECT city, CAST(inserted_at AS DATE) AS measurement_date,
       {", ".join(f"avg({c}) AS avg_{c}" for c in schemas.AIR_COLUMNS)}
FROM raw_weather WHERE {_ANY_POLLUTANT}
GROUP BY city, CAST(inserted_at AS DATE)
"""

_EPA_CASE = "CASE us_epa_index " + " ".join(f"WHEN {k} THEN '{v}'" for k, v in X.EPA_STATUS.items()) + " ELSE 'Unknown' END"

AIR_QUALITY_SQL = f"""
SELECT city, {", ".join(f"{c} AS latest_{c}" for c in schemas.AIR_COLUMNS)},
       {_EPA_CASE} AS air_quality_status, inserted_at AS last_measurement_time,
       {", ".join(f"CASE WHEN city IS NOT NULL AND inserted_at IS NOT NULL THEN avg({c}) OVER day END AS daily_avg_{c}"
                  for c in schemas.POLLUTANTS)}
FROM raw_weather WHERE {_ANY_POLLUTANT}
WINDOW day AS (PARTITION BY city, CAST(inserted_at AS DATE))
QUALIFY row_number() OVER (PARTITION BY city {_NEWEST_FIRST}) = 1
"""


# ---------------------------------------------------------------- air quality of the nearest place

def nearest_air_quality(current: DataFrame, air: DataFrame) -> DataFrame:
    """For each place of ``current`` without a row in ``air``, the reading of the nearest place with one.

    Places are cities by exact text, at their position in ``current``. All but ``city`` is NULL where a
    place's own position is unknown, or no place that reports air quality has a known one.
    """
    reading = ["latest_pm2_5", "latest_us_epa_index", "air_quality_status", "last_measurement_time"]
    places = current.where(F.col(CITY).isNotNull()).select(CITY, "latitude", "longitude")
    reporting = air.where(F.col(CITY).isNotNull()).select(F.col(CITY).alias("nearest"), *reading)
    asked = places.join(reporting, F.col(CITY) == F.col("nearest"), "left_anti")
    names = places.join(reporting, F.col(CITY) == F.col("nearest"), "left_semi").withColumnRenamed(CITY, "name")
    found = nearest_places(asked.where(known_position()), names.where(known_position())).join(reporting, "nearest")
    return asked.select(CITY).join(found, CITY, "left").select(CITY, F.col("nearest").alias("nearest_city"), "distance_km", *reading)
