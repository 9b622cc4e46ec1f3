"""Scans of the landed tables, always with an explicit schema.

Each table is a Parquet file or folder. Reading with the declared schema lets Catalyst
prune columns and push filters into the scan without first inferring a schema from the
files; at a hundred terabytes inference alone would list and open many footers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfold import schemas


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The raw observation table (41 columns, in table order)."""
    return spark.read.schema(schemas.RAW_SCHEMA).parquet(path).select(*schemas.RAW_COLUMNS)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed provider replies, one row per request (copies included)."""
    return spark.read.schema(schemas.RESPONSES_SCHEMA).parquet(path)


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    """The configured location list."""
    return spark.read.schema(schemas.LOCATIONS_SCHEMA).parquet(path)


def read_chart_specs(spark: SparkSession, path: str) -> DataFrame:
    """Saved dashboard chart definitions."""
    return spark.read.schema(schemas.CHART_SPECS_SCHEMA).parquet(path)


def raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, table_path(data_dir, "raw_weather"))


def responses_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_responses(spark, table_path(data_dir, "api_responses"))


def locations_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_locations(spark, table_path(data_dir, "locations"))


def chart_specs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_chart_specs(spark, table_path(data_dir, "chart_specs"))
