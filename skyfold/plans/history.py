"""How the dashboard's numbers developed over all refreshes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold import schemas
from skyfold.functions import expressions as X

_INFINITE = float("inf")
#: A shown value as numbers whose sums over cities can be kept up to date by adding and subtracting.
_PARTS = ("n", "total", "nan", "up", "down")


def _parts(value: Column) -> dict[str, Column]:
    """A value's share in each of the sums; magnitudes from 10^20 on count as infinite."""
    value = value.cast("double")
    finite = ~F.isnan(value) & (F.abs(value) < 1e20)
    return {
        "n": value.isNotNull().cast("long"),
        "total": F.when(finite, value).try_cast("decimal(38,15)"),
        "nan": F.isnan(value).cast("long"),
        "up": (~F.isnan(value) & (value >= 1e20)).cast("long"),
        "down": (value <= -1e20).cast("long"),
    }


def _sum(name: str) -> Column:
    """The sum over cities as a double, NULL over no values."""
    nan, up, down = (F.col(f"{name}_{part}") > 0 for part in ("nan", "up", "down"))
    value = F.when(nan | (up & down), float("nan")).when(up, _INFINITE).when(down, -_INFINITE).otherwise(F.col(f"{name}_total").cast("double"))
    return F.when(F.col(f"{name}_n") > 0, value)


def dashboard_history(staged: DataFrame, minutes: int = 5) -> DataFrame:
    """The four dashboard numbers at every refresh that had a new row to show.

    Refreshes happen at every full ``minutes``; rows without load time are left out. Rows are reduced to the
    newest of each city and refresh, before the shuffle already. What a city shows then changes the sums by
    its difference to what it showed before, so no refresh reads its whole past. A city has at most one row
    per refresh (about 105,000 a year) however many observations it has, and so does the last running sum.
    """
    step = minutes * 60_000_000
    micros = F.unix_micros(F.col("inserted_at").cast("timestamp"))
    refresh = micros + F.pmod(-micros, F.lit(step))
    order = F.struct("inserted_at", "id")
    air = F.when(X.any_not_null(schemas.POLLUTANTS), F.struct("us_epa_index", "pm2_5"))
    shown = staged.where(F.col("inserted_at").isNotNull()).groupBy("city", refresh.alias("refresh")).agg(
        F.max_by(F.struct("humidity", "wind_speed"), order).alias("weather"),
        F.max_by(air, F.when(air.isNotNull(), order)).alias("air"))
    before = Window.partitionBy("city").orderBy("refresh").rowsBetween(Window.unboundedPreceding, -1)
    shown = shown.withColumns({
        "old_weather": F.last("weather").over(before), "old_air": F.last("air", ignorenulls=True).over(before)})
    shown = shown.withColumn("air", F.coalesce("air", "old_air"))
    changes = []
    for group, name in (("weather", "humidity"), ("weather", "wind_speed"), ("air", "us_epa_index"), ("air", "pm2_5")):
        new, old = _parts(F.col(f"{group}.{name}")), _parts(F.col(f"old_{group}.{name}"))
        for part in _PARTS:
            change = F.coalesce(new[part], F.lit(0)) - F.coalesce(old[part], F.lit(0))
            changes.append(F.sum(change).alias(f"{name}_{part}"))
    changes = shown.groupBy("refresh").agg(*changes)
    upto = Window.orderBy("refresh").rowsBetween(Window.unboundedPreceding, 0)
    sums = changes.select("refresh", *[F.sum(c).over(upto).alias(c) for c in changes.columns if c != "refresh"])
    return sums.select(
        F.timestamp_micros("refresh").cast("timestamp_ntz").alias("refreshed_at"),
        F.when(F.col("humidity_n") > 0, F.col("humidity_total").cast("long")).alias("total_humidity"),
        _sum("wind_speed").alias("total_wind_speed"),
        (_sum("us_epa_index") / F.col("us_epa_index_n")).alias("mean_epa_index"),
        (_sum("pm2_5") / F.col("pm2_5_n")).alias("mean_pm2_5"))


def _exact_sum_sql(column: str) -> str:
    """A sum of decimal numbers, so that it doesn't depend on the order of its rows."""
    return f"""CASE WHEN bool_or(isnan({column})) THEN CAST('NaN' AS DOUBLE)
        ELSE CAST(sum(TRY_CAST({column} AS DECIMAL(38,15))) AS DOUBLE) END"""


DASHBOARD_HISTORY_SQL = f"""
WITH seen AS (
  SELECT *, coalesce(city, chr(1)) AS place,
         time_bucket(INTERVAL 5 MINUTE, inserted_at + INTERVAL 5 MINUTE - INTERVAL 1 MICROSECOND) AS refresh
  FROM raw_weather WHERE inserted_at IS NOT NULL
), refreshes AS (SELECT refresh, place FROM (SELECT DISTINCT refresh FROM seen), (SELECT DISTINCT place FROM seen)),
weather AS (
  SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY place, refresh ORDER BY inserted_at DESC, id DESC) = 1
), air AS (
  SELECT * FROM seen WHERE {" OR ".join(f"{c} IS NOT NULL" for c in schemas.POLLUTANTS)}
  QUALIFY row_number() OVER (PARTITION BY place, refresh ORDER BY inserted_at DESC, id DESC) = 1
), totals AS (
  SELECT r.refresh, CAST(sum(humidity) AS BIGINT) AS total_humidity, {_exact_sum_sql("wind_speed")} AS total_wind_speed
  FROM refreshes r ASOF JOIN weather w ON r.place = w.place AND r.refresh >= w.refresh GROUP BY r.refresh
), means AS (
  SELECT r.refresh, avg(us_epa_index) AS mean_epa_index, {_exact_sum_sql("pm2_5")} / count(pm2_5) AS mean_pm2_5
  FROM refreshes r ASOF JOIN air a ON r.place = a.place AND r.refresh >= a.refresh GROUP BY r.refresh
)
SELECT refresh AS refreshed_at, total_humidity, total_wind_speed, mean_epa_index, mean_pm2_5
FROM totals LEFT JOIN means USING (refresh)
"""
