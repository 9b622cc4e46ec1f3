"""Tables that readers know by a fixed name and that every refresh replaces in full."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfold.sources import storage


class NamedTables:
    """Writes tables below ``root`` and shows each under its name, as a view.

    A refresh writes a new copy and then points the name at it, so the name always shows one
    complete refresh. The copy before stays, for readers that began with it; older copies that
    this object wrote are removed. Copies from earlier applications are left to the storage's own
    retention rule.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._copies: dict[str, list[str]] = {}

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace table ``name`` by the rows of ``df``; returns the table as written."""
        copies = self._copies.setdefault(name, [])
        copies.append(storage.publish(df, self.folder(name)))
        self.spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{copies[-1]}`")
        while len(copies) > 2:
            storage.remove_own_folder(self.spark, copies.pop(0))
        return self.spark.table(f"`{name}`")
