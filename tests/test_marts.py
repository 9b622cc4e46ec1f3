"""Marts and reports against reference SQL run in DuckDB, plus hand-worked golden rows."""

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from skyfold import jobs, schemas
from skyfold.functions import expressions as X
from skyfold.plans import analytics, dashboard, locations, marts, quality
from tests.helpers import assert_same_rows, data_dir, duck, duck_columns, rows_of_duck, rows_of_spark

ORACLES = {
    "stage_observations": marts.STAGE_OBSERVATIONS_SQL,
    "current_weather": marts.CURRENT_WEATHER_SQL,
    "daily_summary": marts.DAILY_SUMMARY_SQL,
    "weather_trends": marts.WEATHER_TRENDS_SQL,
    "air_quality": marts.AIR_QUALITY_SQL,
    "pollutant_readings": marts.POLLUTANT_READINGS_SQL,
    "latest_observation": marts.LATEST_OBSERVATION_SQL,
    "latest_air_reading": marts.LATEST_AIR_READING_SQL,
    "daily_pollutant_averages": marts.DAILY_POLLUTANT_AVERAGES_SQL,
    "kpi_total_humidity": dashboard.KPI_TOTAL_HUMIDITY_SQL,
    "kpi_total_wind_speed": dashboard.KPI_TOTAL_WIND_SPEED_SQL,
    "kpi_mean_epa_index": dashboard.KPI_MEAN_EPA_INDEX_SQL,
    "kpi_mean_pm2_5": dashboard.KPI_MEAN_PM2_5_SQL,
    "temperature_by_date": dashboard.TEMPERATURE_BY_DATE_SQL,
    "top_temperature_dates": dashboard.TOP_TEMPERATURE_DATES_SQL,
    "count_observations": dashboard.COUNT_OBSERVATIONS_SQL,
    "recent_observations": dashboard.RECENT_OBSERVATIONS_SQL,
    "country_conditions": dashboard.COUNTRY_CONDITIONS_SQL,
    "hottest_city_per_day": dashboard.HOTTEST_CITY_PER_DAY_SQL,
    "raw_null_profile": quality.RAW_NULL_PROFILE_SQL,
    "observation_gaps": quality.OBSERVATION_GAPS_SQL,
    "stale_cities": quality.STALE_CITIES_SQL,
    "repeated_observations": quality.REPEATED_OBSERVATIONS_SQL,
    "deduplicate_observations": quality.DEDUPLICATE_OBSERVATIONS_SQL,
    "normalize_time": quality.NORMALIZE_TIME_SQL,
    "late_arrivals": quality.LATE_ARRIVALS_SQL,
    "wind_direction_counts": quality.WIND_DIRECTION_COUNTS_SQL,
    "daily_summary_local_day": quality.DAILY_SUMMARY_LOCAL_DAY_SQL,
    "air_quality_status_counts": quality.AIR_QUALITY_STATUS_COUNTS_SQL,
    "temperature_outliers": analytics.TEMPERATURE_OUTLIERS_SQL,
    "pollution_episodes": analytics.POLLUTION_EPISODES_SQL,
    "fill_missing_temperature": analytics.FILL_MISSING_TEMPERATURE_SQL,
    "poll_plan": locations.POLL_PLAN_SQL,
}

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = data_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    con = duck(folder)
    sql = ORACLES[name]
    assert df.columns == duck_columns(con, sql)
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql))


def test_serving_order(spark):
    folder = data_dir("sf0.001")
    con = duck(folder)
    for name in ("daily_summary", "weather_trends"):
        got = [r[:2] for r in rows_of_spark(getattr(jobs, name)(spark, folder).select("city", ORDER_COLUMN[name]))]
        sql = ORACLES[name]
        want = [r[:2] for r in rows_of_duck(con, f"SELECT city, {ORDER_COLUMN[name]} FROM ({sql})")]
        assert got == want


ORDER_COLUMN = {"daily_summary": "weather_date", "weather_trends": "inserted_at"}


# ------------------------------------------------------------ hand-worked golden rows

def _ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M")


# id, city, inserted_at, temperature, feelslike, humidity, wind_speed, pressure, precip, pm2_5, us_epa_index
GOLDEN = [
    (1, "A", "2025-01-10 08:00", 10.0, 8.0, 80, 5.0, 1010, 0.5, 6.0, 1),
    (2, "A", "2025-01-10 12:00", 12.125, 11.0, 70, 7.5, 1008, None, 10.0, 2),
    (3, "A", "2025-01-11 00:00", 12.125, 12.0, None, 7.5, 1009, None, None, 5),
    (4, "A", "2025-01-11 06:00", None, 9.0, 60, 4.0, 1009, None, None, None),
    (5, "B", "2025-01-10 09:00", 20.0, 21.0, 50, 0.0, 1000, 0.0, 30.0, 3),
    (6, "B", "2025-01-10 09:00", 19.875, 19.0, 55, 2.0, 1001, 1.0, 40.0, 7),
    (7, None, "2025-01-10 10:00", 5.0, 5.0, 90, 1.0, 990, 2.0, 3.0, 1),
    (8, "C", "2025-01-10 10:00", -1.0, -4.0, 40, 3.0, 1020, 0.0, None, None),
]


@pytest.fixture(scope="module")
def golden(spark):
    fields = ["id", "city", "inserted_at", "temperature", "feelslike", "humidity", "wind_speed",
              "pressure", "precip", "pm2_5", "us_epa_index"]
    rows = []
    for g in GOLDEN:
        d = dict(zip(fields, g))
        d["inserted_at"] = _ts(d["inserted_at"])
        rows.append(tuple(d.get(c) if c in d else None for c in schemas.RAW_COLUMNS))
    return marts.stage_observations(spark.createDataFrame(rows, schemas.RAW_SCHEMA))


def test_golden_current_weather(golden):
    got = {r.city: (r.humidity, r.temp_feels_diff) for r in marts.current_weather(golden).collect()}
    assert got == {"A": (60, None), "B": (55, 0.875), "C": (40, 3.0), None: (90, 0.0)}


def test_golden_daily_summary(golden):
    got = [
        (r.city, r.weather_date.isoformat(), r.avg_temperature, r.temperature_range, r.avg_humidity,
         r.total_precipitation, r.observation_count)
        for r in marts.order_daily(marts.daily_summary(golden)).collect()
    ]
    assert got == [
        ("A", "2025-01-11", 12.125, 0.0, 60.0, None, 2),
        ("A", "2025-01-10", 11.0625, 2.125, 75.0, 0.5, 2),
        ("B", "2025-01-10", 19.9375, 0.125, 52.5, 1.0, 2),
        ("C", "2025-01-10", -1.0, 0.0, 40.0, 0.0, 1),
        (None, "2025-01-10", 5.0, 0.0, 90.0, 2.0, 1),
    ]


def test_golden_trends(golden):
    D = decimal.Decimal
    got = {
        r.id: (r.temperature_change, r.humidity_change, r.wind_speed_change, r.pressure_change, r.temperature_trend)
        for r in marts.weather_trends(golden, with_id=True).collect()
    }
    assert got == {
        1: (None, None, None, None, "Unknown"),
        2: (D("2.13"), -10, D("2.50"), -2, "Rising"),
        3: (D("0.00"), None, D("0.00"), 1, "Stable"),
        4: (None, None, D("-3.50"), 0, "Stable"),
        5: (None, None, None, None, "Unknown"),
        6: (D("-0.13"), 5, D("2.00"), 1, "Falling"),
        7: (None, None, None, None, "Unknown"),
        8: (None, None, None, None, "Unknown"),
    }


def test_golden_air_quality(golden):
    got = {r.city: (r.latest_pm2_5, r.air_quality_status, r.daily_avg_pm2_5) for r in marts.air_quality(golden).collect()}
    assert got == {"A": (10.0, "Moderate", 8.0), "B": (40.0, "Unknown", 35.0), None: (3.0, "Good", None)}


def test_golden_dashboard(golden):
    current, air = marts.current_weather(golden), marts.air_quality(golden)
    assert dashboard.kpi_total_humidity(current).first()[0] == 245
    assert dashboard.kpi_total_wind_speed(current).first()[0] == 10.0
    assert dashboard.kpi_mean_epa_index(air).first()[0] == pytest.approx(10 / 3)
    assert dashboard.kpi_mean_pm2_5(air).first()[0] == pytest.approx(53 / 3)
    by_date = {r.weather_date.isoformat(): r.avg_temperature
               for r in dashboard.temperature_by_date(marts.daily_summary(golden)).collect()}
    assert by_date == {"2025-01-11": 12.125, "2025-01-10": 8.75}


# 2.005 - 2.0 is 0.004999999999999893 in double precision, 0.00499999999999989 at 15 digits,
# so it rounds to 0.00; 1.015 - 1.0 reads back as 0.015 and rounds up.
@pytest.mark.parametrize("prev,cur,want", [(0.275, 0.3, "0.03"), (1.0, 1.015, "0.01"), (1.015, 1.0, "-0.01"),
                                            (2.0, 2.005, "0.00"), (0.0, 0.0, "0.00")])
def test_rounding_half_away_from_zero(spark, prev, cur, want):
    df = spark.createDataFrame([(cur, prev)], "cur double, prev double")
    assert df.select(X.rounded_change("cur", "prev")).first()[0] == decimal.Decimal(want)


def test_rounding_of_non_finite_is_null(spark):
    df = spark.createDataFrame([(float("nan"), 1.0), (None, 1.0)], "cur double, prev double")
    assert [r[0] for r in df.select(X.rounded_change("cur", "prev")).collect()] == [None, None]


def test_trends_keep_row_count_and_bucket_size_does_not_matter(spark):
    staged = marts.stage_observations(jobs._raw(spark, data_dir("odd")))
    by_day = marts.weather_trends(staged, with_id=True, bucket="day")
    by_hour = marts.weather_trends(staged, with_id=True, bucket="hour")
    by_minute = marts.weather_trends(staged, with_id=True, bucket="minute")
    assert by_day.count() == staged.count()
    assert by_day.exceptAll(by_hour).count() == 0
    assert by_minute.exceptAll(by_hour).count() == 0


def test_any_pollutant_counts_nan(spark):
    rows = [(1, float("nan")), (2, None)]
    df = spark.createDataFrame(rows, "id long, co double")
    for c in schemas.POLLUTANTS[1:]:
        df = df.withColumn(c, F.lit(None).cast("double"))
    assert [r.id for r in df.where(X.any_not_null(schemas.POLLUTANTS)).collect()] == [1]
