"""Dashboard numbers and chart queries over the marts.

A chart is a dataset (one of the marts), one metric ``aggregate(metric_column)``, optional
group-by columns, optional filters and an optional row limit. :func:`metric_query` turns
one chart into an aggregate DataFrame; the four dashboard KPIs and the temperature bar
chart are fixed charts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfold.plans import marts as M

_AGGREGATES = {
    "SUM": F.sum,
    "AVG": F.avg,
    "MIN": F.min,
    "MAX": F.max,
    "COUNT": F.count,
}

_OPERATORS = {
    "=": lambda c, v: c == v,
    "==": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
    "<>": lambda c, v: c != v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
}


def filter_condition(df: DataFrame, column: str, op: str, value: str) -> Column:
    """``column op value``, the text value cast to the column's type; NULL never passes."""
    if op not in _OPERATORS:
        raise ValueError(f"unsupported filter operator {op!r}")
    dtype = df.schema[column].dataType
    literal = F.lit(value) if isinstance(dtype, T.StringType) else F.lit(value).try_cast(dtype)
    cond = _OPERATORS[op](F.col(column), literal)
    return F.coalesce(cond, F.lit(False))


def metric_query(
    df: DataFrame,
    aggregate: str,
    metric_column: str,
    group_by: Sequence[str] = (),
    filters: Sequence[tuple[str, str, str]] = (),
    row_limit: int | None = None,
    label: str | None = None,
) -> DataFrame:
    """One chart: ``label, group_values, value`` rows, as :func:`dashboard_metrics` gives them."""
    chart = {
        "chart_id": 0, "dataset": "", "aggregate": aggregate, "metric_column": metric_column, "group_by": group_by,
        "filters": [dict(zip(("column", "op", "value"), f, strict=True)) for f in filters], "row_limit": row_limit, "label": label}
    return dashboard_metrics([chart], {"": df}).drop("chart_id")


def _point(df: DataFrame, chart: Mapping) -> Column:
    """What a mart row adds to a chart, or NULL if one of the chart's filters leaves it out."""
    metric = F.col(chart["metric_column"])
    value = F.when(metric.isNotNull(), 1.0) if chart["aggregate"].upper() == "COUNT" else metric.cast("double")
    groups = [F.col(c).cast("string") for c in chart["group_by"] or []]
    groups = F.array(*groups) if groups else F.array().cast("array<string>")
    point = F.struct(F.lit(chart["chart_id"]).cast("bigint").alias("chart_id"), groups.alias("group_values"), value.alias("value"))
    passes = F.lit(True)
    for f in chart["filters"] or []:
        passes = passes & filter_condition(df, f["column"], f["op"], f["value"])
    return F.when(passes, point)


def dashboard_metrics(charts: Sequence[Mapping], datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Every chart's ``chart_id, label, group_values, value`` rows over its mart.

    Rows passing all filters are grouped by ``group_by`` (no columns: exactly one group, even over
    zero rows) and ``value`` is the aggregate as DOUBLE. With ``row_limit`` only the groups with the
    largest values are kept (NULL first, ties by group values).

    ``charts`` is the dashboard's configuration (tens of rows, read on the driver to build the plan).
    Each mart is read once: a row is dealt to all charts that count it, and one aggregation, partial
    before its shuffle, serves the whole dashboard.
    """
    if not charts:
        raise ValueError("no charts to evaluate")
    for chart in charts:
        if chart["aggregate"].upper() not in _AGGREGATES:
            raise ValueError(f"unsupported aggregate {chart['aggregate']!r}")
    spark = next(iter(datasets.values())).sparkSession
    # An ungrouped chart has its group over zero rows too; a NULL value changes no aggregate.
    single = [(chart["chart_id"], [], None) for chart in charts if not chart["group_by"]]
    points = spark.createDataFrame(single, "chart_id bigint, group_values array<string>, value double")
    for name in dict.fromkeys(chart["dataset"] for chart in charts):
        df = datasets[name]
        dealt = F.array_compact(F.array(*[_point(df, chart) for chart in charts if chart["dataset"] == name]))
        points = points.unionByName(df.select(F.inline(dealt)))
    results = points.groupBy("chart_id", "group_values").agg(*[f("value").cast("double").alias(a) for a, f in _AGGREGATES.items()])

    def of_chart(choose) -> Column:
        return F.coalesce(*[F.when(F.col("chart_id") == chart["chart_id"], choose(chart)) for chart in charts])

    out = results.select(
        "chart_id",
        of_chart(lambda c: F.lit(c["label"] if c["label"] is not None else f"{c['aggregate'].upper()}({c['metric_column']})")).alias("label"),
        "group_values",
        of_chart(lambda c: F.col(c["aggregate"].upper())).alias("value"))
    limits = [int(chart["row_limit"]) for chart in charts if chart["row_limit"] is not None]
    if not limits:
        return out
    # Groups of charts without a limit are ranked alone, so that none of those charts meets in one task.
    # The greatest limit lets Spark drop most groups of the others before the shuffle.
    limit = of_chart(lambda c: F.lit(c["row_limit"]).cast("int"))
    order = Window.partitionBy("chart_id", F.when(limit.isNull(), F.col("group_values"))).orderBy(
        F.col("value").desc_nulls_first(), F.col("group_values").asc())
    ranked = out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= max(1, *limits))
    return ranked.where(limit.isNull() | (F.col("rank") <= limit)).drop("rank")


def mart_datasets(staged: DataFrame) -> dict[str, DataFrame]:
    """The four marts by dataset name."""
    return {
        "current_weather": M.current_weather(staged),
        "daily_summary": M.daily_summary(staged),
        "weather_trends": M.weather_trends(staged),
        "air_quality": M.air_quality(staged),
    }


# ---------------------------------------------------------------- fixed dashboard numbers

def kpi_total_humidity(current: DataFrame) -> DataFrame:
    """Sum (not mean) of current humidity over all cities, as the dashboard defines it."""
    return current.agg(F.sum("humidity").cast("bigint").alias("total_humidity"))


def kpi_total_wind_speed(current: DataFrame) -> DataFrame:
    return current.agg(F.sum("wind_speed").alias("total_wind_speed"))


def kpi_mean_epa_index(air: DataFrame) -> DataFrame:
    """Mean latest US EPA index over cities, out-of-range values included."""
    return air.agg(F.avg("latest_us_epa_index").alias("mean_epa_index"))


def kpi_mean_pm2_5(air: DataFrame) -> DataFrame:
    return air.agg(F.avg("latest_pm2_5").alias("mean_pm2_5"))


def temperature_by_date(daily: DataFrame) -> DataFrame:
    """Unweighted mean of the cities' daily mean temperatures, per load date."""
    return daily.groupBy("weather_date").agg(F.avg("avg_temperature").alias("avg_temperature"))


def top_temperature_dates(by_date: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` dates with the highest mean temperature (NULL first), ranked 1..n.

    Means are compared at six decimals, so sums taken in a different order cannot swap
    two equal dates; ties go to the earlier date.
    """
    order = [F.round("avg_temperature", 6).desc_nulls_first(), F.col("weather_date").asc_nulls_last()]
    top = by_date.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "weather_date", "avg_temperature")


def count_observations(raw: DataFrame, city: str | None = None) -> DataFrame:
    """Row count, overall or for one exact city text (no trimming or case folding)."""
    if city is not None:
        raw = raw.where(F.col("city") == F.lit(city))
    return raw.agg(F.count(F.lit(1)).alias("n_observations"))


def recent_observations(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest raw rows overall: greatest ``inserted_at`` (NULL first), then ``id``."""
    return raw.orderBy(F.col("inserted_at").desc_nulls_first(), F.col("id").desc()).limit(n)


def country_conditions(current: DataFrame) -> DataFrame:
    """Current conditions rolled up per country."""
    return current.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_cities"),
        F.avg("temperature").alias("mean_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("humidity").alias("mean_humidity"),
    )


def hottest_city_per_day(daily: DataFrame) -> DataFrame:
    """Per load date, the city (ties: all cities) with the largest maximum temperature."""
    rows = daily.where(F.col("weather_date").isNotNull() & F.col("max_temperature").isNotNull())
    best = rows.groupBy("weather_date").agg(F.max("max_temperature").alias("__best"))
    return (
        rows.join(best, "weather_date")
        .where(F.col("max_temperature") == F.col("__best"))
        .select("weather_date", "city", "max_temperature")
    )


KPI_TOTAL_HUMIDITY_SQL = f"SELECT CAST(sum(humidity) AS BIGINT) AS total_humidity FROM ({M.CURRENT_WEATHER_SQL})"
KPI_TOTAL_WIND_SPEED_SQL = f"SELECT sum(wind_speed) AS total_wind_speed FROM ({M.CURRENT_WEATHER_SQL})"
KPI_MEAN_EPA_INDEX_SQL = f"SELECT avg(latest_us_epa_index) AS mean_epa_index FROM ({M.AIR_QUALITY_SQL})"
KPI_MEAN_PM2_5_SQL = f"SELECT avg(latest_pm2_5) AS mean_pm2_5 FROM ({M.AIR_QUALITY_SQL})"
TEMPERATURE_BY_DATE_SQL = (
    f"SELECT weather_date, avg(avg_temperature) AS avg_temperature FROM ({M.DAILY_SUMMARY_SQL}) GROUP BY weather_date"
)
TOP_TEMPERATURE_DATES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY round(avg_temperature, 6) DESC NULLS FIRST, weather_date ASC NULLS LAST) AS INT) AS rank,
       weather_date, avg_temperature
FROM ({TEMPERATURE_BY_DATE_SQL})
ORDER BY rank LIMIT 10
"""
COUNT_OBSERVATIONS_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_observations FROM raw_weather"
RECENT_OBSERVATIONS_SQL = "SELECT * FROM raw_weather ORDER BY inserted_at DESC NULLS FIRST, id DESC LIMIT 10"
COUNTRY_CONDITIONS_SQL = f"""
SELECT country, CAST(count(*) AS BIGINT) AS n_cities, avg(temperature) AS mean_temperature,
       max(temperature) AS max_temperature, avg(humidity) AS mean_humidity
FROM ({M.CURRENT_WEATHER_SQL}) GROUP BY country
"""
HOTTEST_CITY_PER_DAY_SQL = f"""
WITH d AS (SELECT * FROM ({M.DAILY_SUMMARY_SQL}) WHERE weather_date IS NOT NULL AND max_temperature IS NOT NULL)
SELECT weather_date, city, max_temperature FROM d
WHERE max_temperature = (SELECT max(max_temperature) FROM d d2 WHERE d2.weather_date = d.weather_date)
"""
