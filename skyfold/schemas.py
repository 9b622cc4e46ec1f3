"""Column lists and explicit schemas for every table the engine reads or writes.

Schemas are always given explicitly when reading, so a scan never infers types and
a file written by another tool with a different physical type fails loudly instead of
silently changing a mart.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The raw observation table: one row per load, 39 payload columns plus id and inserted_at.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("city", T.StringType()),
    ("country", T.StringType()),
    ("region", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("timezone_id", T.StringType()),
    ("utc_offset", T.StringType()),
    ("local_time", T.TimestampNTZType()),
    ("localtime_epoch", T.LongType()),
    ("observation_time", T.StringType()),
    ("temperature", T.DoubleType()),
    ("weather_code", T.IntegerType()),
    ("weather_descriptions", T.StringType()),
    ("weather_icon_url", T.StringType()),
    ("is_day", T.StringType()),
    ("wind_speed", T.DoubleType()),
    ("wind_degree", T.IntegerType()),
    ("wind_dir", T.StringType()),
    ("pressure", T.IntegerType()),
    ("precip", T.DoubleType()),
    ("humidity", T.IntegerType()),
    ("cloudcover", T.IntegerType()),
    ("feelslike", T.DoubleType()),
    ("uv_index", T.IntegerType()),
    ("visibility", T.IntegerType()),
    ("sunrise", T.StringType()),
    ("sunset", T.StringType()),
    ("moonrise", T.StringType()),
    ("moonset", T.StringType()),
    ("moon_phase", T.StringType()),
    ("moon_illumination", T.IntegerType()),
    ("co", T.DoubleType()),
    ("no2", T.DoubleType()),
    ("o3", T.DoubleType()),
    ("so2", T.DoubleType()),
    ("pm2_5", T.DoubleType()),
    ("pm10", T.DoubleType()),
    ("us_epa_index", T.IntegerType()),
    ("gb_defra_index", T.IntegerType()),
    ("inserted_at", T.TimestampNTZType()),
]

RAW_COLUMNS = [name for name, _ in RAW_FIELDS]
RAW_TYPES = dict(RAW_FIELDS)
RAW_SCHEMA = T.StructType(
    [T.StructField(n, t, nullable=(n != "id")) for n, t in RAW_FIELDS]
)

# The 39 payload columns a reply document is flattened into (raw minus id and inserted_at).
PAYLOAD_COLUMNS = [c for c in RAW_COLUMNS if c not in ("id", "inserted_at")]

# Staging keeps 35 columns: raw without these six.
STAGING_DROPPED = ("utc_offset", "localtime_epoch", "is_day", "moonrise", "moonset", "moon_illumination")
STAGED_COLUMNS = [c for c in RAW_COLUMNS if c not in STAGING_DROPPED]

POLLUTANTS = ["co", "no2", "o3", "so2", "pm2_5", "pm10"]
AIR_INDICES = ["us_epa_index", "gb_defra_index"]
AIR_COLUMNS = POLLUTANTS + AIR_INDICES

RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("query", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

LOCATIONS_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("query", T.StringType()),
        T.StructField("query_type", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("poll_minutes", T.IntegerType()),
        T.StructField("added_at", T.TimestampNTZType()),
    ]
)

FILTER_TYPE = T.StructType(
    [
        T.StructField("column", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

CHART_SPECS_SCHEMA = T.StructType(
    [
        T.StructField("chart_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("viz_type", T.StringType()),
        T.StructField("metric_column", T.StringType()),
        T.StructField("aggregate", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("group_by", T.ArrayType(T.StringType())),
        T.StructField("filters", T.ArrayType(FILTER_TYPE)),
        T.StructField("row_limit", T.IntegerType()),
    ]
)

# Reply outcomes.
SUCCESS = "success"
API_ERROR = "api_error"
HTTP_FAILURE = "http_failure"
INVALID_PAYLOAD = "invalid_payload"
LOADED = "loaded"
