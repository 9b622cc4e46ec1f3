"""Finding a row by its rank within a group without sorting the group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts: str, unit: str | None) -> Column:
    return F.date_trunc(unit, F.col(ts)) if unit else F.col(ts).cast("timestamp")


def nth_time(df: DataFrame, key: str, ts: str, n: int) -> DataFrame:
    """``key`` and the ``n``-th smallest ``ts`` (as ``nth``) of each group with so many rows.

    Rows are counted by hour first, then by second within the hour that holds the row, then by time
    within that second. So a group of any size is counted in parallel, and only its counts are sorted. Rows
    without a time don't count; equal times take one rank each.
    """
    times = df.where(F.col(ts).isNotNull()).groupBy(key, ts).agg(F.count(F.lit(1)).alias("rows"))
    left = None
    for outer, unit in ((None, "hour"), ("hour", "second"), ("second", None)):
        if left is None:
            level = times.withColumn("rank", F.lit(n).cast("long"))
        else:
            inside = times.withColumn("bucket", _bucket(ts, outer))
            level = inside.join(left, [key, "bucket"]).drop("bucket")
        counts = level.groupBy(key, "rank", _bucket(ts, unit).alias("bucket")).agg(F.sum("rows").alias("rows"))
        upto = F.sum("rows").over(Window.partitionBy(key).orderBy("bucket"))
        counts = counts.withColumn("upto", upto).where((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("rows") < F.col("rank")))
        left = counts.select(key, "bucket", (F.col("rank") - F.col("upto") + F.col("rows")).alias("rank"))
    return left.select(key, F.col("bucket").cast("timestamp_ntz").alias("nth"))
