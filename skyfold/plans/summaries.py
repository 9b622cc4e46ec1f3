"""Statistics over any range of days, from small summaries stored per load date.

A summary holds sketches, which can be merged: one of pm2_5 values that gives quantiles, and one of
city names that counts distinct ones. Each load adds the summaries of its own rows, so a new load
reads no old rows and a range is answered without reading raw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfold.functions import expressions as X
from skyfold.sources import storage

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("load_date", T.DateType()),
        T.StructField("values", T.BinaryType()),
        T.StructField("n_values", T.LongType()),
        T.StructField("cities", T.BinaryType()),
    ]
)
# Ranks are within 0.5% and distinct counts within 2% of the exact ones, nearly always.
_QUANTILE_SIZE = 800
_DISTINCT_BITS = 14


def summarize_days(raw: DataFrame) -> DataFrame:
    """One summary per load date; rows without a load time are left out."""
    value = F.when(~F.isnan("pm2_5"), F.col("pm2_5"))
    return raw.where("inserted_at is not null").groupBy(X.load_date("inserted_at").alias("load_date")).agg(
        F.kll_sketch_agg_double(value, _QUANTILE_SIZE).alias("values"),
        F.count(value).alias("n_values"),
        F.hll_sketch_agg("city", _DISTINCT_BITS).alias("cities"),
    )


def add_summaries(raw: DataFrame, table_dir: str, load: str) -> None:
    """Store the summaries of one load's rows; a repeated load replaces its own summaries only."""
    storage.write_load(summarize_days(raw), table_dir, load)


def read_summaries(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stored summaries; a date has one per load with rows of that date."""
    return storage.read_loads(spark, table_dir, SUMMARY_SCHEMA)


def over_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Statistics over the days from ``first_date`` to ``last_date`` of each row of ``ranges``.

    Adds ``n_values`` (exact), ``p50`` and ``p95`` of pm2_5 and the estimated number ``n_cities``.
    Ranges must be distinct; a range without any summary has no row.
    """
    days = ranges.select("*", F.explode(F.sequence("first_date", "last_date")).alias("load_date"))
    filled = F.when(F.col("n_values") > 0, F.col("values"))
    merged = days.join(summaries, "load_date").groupBy(*ranges.columns).agg(
        F.sum("n_values").alias("n_values"),
        F.kll_merge_agg_double(filled).alias("values"),
        F.hll_union_agg("cities").alias("cities"),
    )
    quantile = lambda share: F.when(F.col("n_values") > 0, F.kll_sketch_get_quantile_double("values", F.lit(share)))
    return merged.select(
        *ranges.columns, "n_values", quantile(0.5).alias("p50"), quantile(0.95).alias("p95"),
        F.hll_sketch_estimate("cities").alias("n_cities"),
    )


def range_statistics(summaries: DataFrame, lengths: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """Statistics over the last 7, 30 and 90 days as of every load date."""
    dates = summaries.select(F.col("load_date").alias("last_date")).distinct()
    ranges = dates.select("last_date", F.explode(F.array(*map(F.lit, lengths))).alias("n_days"))
    ranges = ranges.withColumn("first_date", F.date_sub("last_date", F.col("n_days") - 1))
    return over_ranges(summaries, ranges).drop("first_date")
