"""Read the raw table from, and write marts to, a relational store over JDBC.

Reads are split into ``partitions`` parallel range queries on the numeric ``id`` key, so
a large table is not pulled through one connection; timestamps are read as
TIMESTAMP_NTZ because the store's columns have no zone. Writes replace a mart's rows
(truncate, then insert, keeping the table's definition), ``batchsize`` rows per round
trip. The JDBC driver for the store must be on Spark's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfold import schemas


def read_raw(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partitions: int = 64,
) -> DataFrame:
    """The raw observation table, read in ``partitions`` ranges of ``id``."""
    bounds = (
        spark.read.format("jdbc")
        .options(url=url, query=f"SELECT min(id) AS lo, max(id) AS hi FROM {table}", **properties)
        .load()
        .first()
    )
    lo, hi = (bounds[0], bounds[1]) if bounds and bounds[0] is not None else (0, 0)
    df = (
        spark.read.format("jdbc")
        .options(
            url=url,
            dbtable=table,
            partitionColumn="id",
            lowerBound=str(lo),
            upperBound=str(hi + 1),
            numPartitions=str(partitions),
            preferTimestampNTZ="true",
            **properties,
        )
        .load()
    )
    return df.select(*[df[c].cast(t) for c, t in schemas.RAW_FIELDS])


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str], batchsize: int = 10_000) -> None:
    """Replace ``table`` in the store with ``df`` (truncating rather than dropping it)."""
    (
        df.write.format("jdbc")
        .options(url=url, dbtable=table, truncate="true", batchsize=str(batchsize), **properties)
        .mode("overwrite")
        .save()
    )
