"""Every numeric offset gives a UTC instant."""

from skyfold.functions.expressions import utc_instant


def test_large_offsets_are_kept(spark):
    rows = [("-4.0", "04:00"), ("72", "1999-12-29"), ("x", None), ("NaN", None), ("1e300", None)]
    table = spark.createDataFrame(rows, "utc_offset string, part string").selectExpr("*", "timestamp_ntz'2000-01-01 00:00:00' as local_time")
    for row in table.withColumn("instant", utc_instant()).collect():
        assert (row["part"] in str(row["instant"])) if row["part"] else row["instant"] is None


def test_only_plain_numbers_are_offsets(spark):
    table = spark.createDataFrame([(t,) for t in ("5.5d", "1F", "0x1p3", "5.5", " 1 ", "1e0")], "utc_offset string")
    rows = table.selectExpr("*", "timestamp_ntz'2000-01-01 12:00:00' as local_time").withColumn("instant", utc_instant()).collect()
    assert [r["utc_offset"] for r in rows if r["instant"] is not None] == ["5.5", " 1 ", "1e0"]
