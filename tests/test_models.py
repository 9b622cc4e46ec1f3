"""Learned models: held-out quality against simple baselines, and repeatability."""

import collections

from pyspark.sql import functions as F

from skyfold.operators.sequence import with_recent
from tests.helpers import data_dir


def test_recent_rows_cross_bucket_edges(spark):
    times = ["01:00", "01:10", "02:00", "05:00", "05:20", "05:30", "05:40"]
    rows = [(i, "a", f"2024-01-01 {t}:00", None if i == 2 else i) for i, t in enumerate(times)] + [(9, None, None, 9)]
    df = spark.createDataFrame(rows, "id long, city string, ts string, v int").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    got = {r.id: [x.v for x in r.recent] for r in with_recent(df, ["city"], "ts", "id", "v", 3, "recent").collect()}
    values = [row[3] for row in rows[:-1]]
    assert got == {i: values[max(0, i - 3) : i][::-1] for i in range(len(times))} | {9: []}
