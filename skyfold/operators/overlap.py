"""How many intervals hold at once, by a sweep over their starts and ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _borders(intervals: DataFrame, group: str, member: str) -> DataFrame:
    """How many members start and end to be covered at each instant, per group.

    Where two intervals of a member meet, it goes on being covered, so neither border counts.
    """
    start, end = F.col("start"), F.col("end")
    ends = F.struct(end.alias("at"), (start < end).alias("before"), F.lit(False).alias("after"))
    starts = F.struct(start.alias("at"), F.lit(False).alias("before"), (start < end).alias("after"))
    sides = intervals.select(group, member, F.explode(F.array(starts, ends)).alias("side")).select(group, member, "side.*")
    met = sides.groupBy(group, member, "at").agg(F.bool_or("before").alias("before"), F.bool_or("after").alias("after"))
    return met.where("not (before and after)").groupBy(group, "at").agg(
        F.count_if(~F.col("before")).alias("started"), F.count_if(~F.col("after")).alias("ended"))


def busiest_time(intervals: DataFrame, group: str, member: str) -> DataFrame:
    """Per group, the most members covered at one instant, and when that first was so.

    ``intervals`` has ``start`` and ``end``, both included; those of one member may meet but not overlap.
    Returns ``group``, ``most``, ``peak_start`` and ``peak_end``, the last instant up to which the number
    holds without a break. A NULL group is one group. Counts are summed by day first, so a large group
    is swept day by day in parallel.
    """
    borders = _borders(intervals, group, member).withColumn("day", F.to_date("at"))
    change = F.col("started") - F.col("ended")
    days = borders.groupBy(group, "day").agg(F.sum(change).alias("net"))
    earlier = F.sum("net").over(Window.partitionBy(group).orderBy("day")) - F.col("net")
    days = days.select(F.col(group).alias("__group"), F.col("day").alias("__day"), earlier.alias("earlier"))
    swept = borders.join(days, F.col(group).eqNullSafe(F.col("__group")) & (F.col("day") == F.col("__day")))
    within = F.sum(change).over(Window.partitionBy(group, "day").orderBy("at"))
    swept = swept.select(group, "at", "ended", (F.col("earlier") + within + F.col("ended")).alias("covered"))
    peaks = swept.groupBy(group).agg(F.max(F.struct("covered", (-F.unix_micros(F.col("at").cast("timestamp"))).alias("first"))).alias("peak"))
    peaks = peaks.select(F.col(group).alias("__group"), F.col("peak.covered").alias("most"), F.timestamp_micros(-F.col("peak.first")).cast("timestamp_ntz").alias("peak_start"))
    # Nothing can start while the greatest number holds, so it holds until the next end.
    after = borders.where("ended > 0").join(peaks, F.col(group).eqNullSafe(F.col("__group")) & (F.col("at") >= F.col("peak_start")))
    return after.groupBy(group, "most", "peak_start").agg(F.min("at").alias("peak_end"))
