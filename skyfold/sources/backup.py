"""Incremental backups of a load-partitioned table, and restoring the table as it stood at one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfold.sources import storage

_SUMS = T.StructType([
    T.StructField("load", T.StringType()), T.StructField("n_rows", T.LongType()), T.StructField("checksum", T.DecimalType(38, 0))])


def load_sums(rows: DataFrame) -> DataFrame:
    """Row count and checksum of each load, whatever the order of its rows.

    Each column is hashed by itself first, so that a NULL and a value that change places are noticed.
    """
    row = F.xxhash64(*[F.xxhash64(c) for c in rows.columns if c != "load"])
    return rows.groupBy("load").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(row.cast("decimal(20,0)")).cast("decimal(38,0)").alias("checksum"))


class Backups:
    """Numbered backups of one table below a folder of their own.

    A backup stores the rows of the loads that no finished backup before it holds, so every load is stored
    once. The table as of a backup is what it and the finished ones before it hold. A backup's list of
    loads, with their row counts and checksums, is written last: without it the backup doesn't count.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.schema = spark, schema
        self.rows_dir, self.lists_dir = f"{root.rstrip('/')}/rows", f"{root.rstrip('/')}/lists"

    def finished(self) -> list[int]:
        """Numbers of the backups that were written to their end."""
        names = storage.list_children(self.spark, self.lists_dir)
        return sorted(int(n) for n in names if storage.exists(self.spark, f"{self.lists_dir}/{n}/_SUCCESS"))

    def _lists(self, backups: list[int]) -> DataFrame:
        if not backups:
            return self.spark.createDataFrame([], _SUMS)
        return self.spark.read.schema(_SUMS).parquet(*[f"{self.lists_dir}/{n}" for n in backups])

    def _rows(self, backups: list[int]) -> DataFrame:
        parts = [
            self.spark.read.schema(T.StructType([*self.schema, T.StructField("load", T.StringType())])).parquet(f"{self.rows_dir}/{n}")
            for n in backups]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def take(self, table_dir: str) -> int:
        """Back up the table's finished loads that no backup holds yet; returns the backup's number.

        What was stored is compared with the table before the backup counts. Only the names of the loads
        pass through the driver.
        """
        started = [int(n) for n in storage.list_children(self.spark, self.rows_dir) if n.isdigit()]
        number = max(started, default=0) + 1
        held = {r["load"] for r in self._lists(self.finished()).select("load").distinct().collect()}
        new = sorted(storage.complete_loads(self.spark, table_dir) - held)
        rows = storage.read_loads(self.spark, table_dir, self.schema, keep_load=True).where(F.col("load").isin(new))
        rows.write.partitionBy("load").parquet(f"{self.rows_dir}/{number}")
        sums = storage.materialize(load_sums(rows), f"{self.rows_dir}/{number}/_sums")
        if not _same(sums, load_sums(self._rows([number]))):
            raise ValueError(f"backup {number} differs from the table")
        empty = self.spark.createDataFrame([(name,) for name in new], "load string").join(sums, "load", "left")
        listed = empty.select("load", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), "checksum")
        listed.write.parquet(f"{self.lists_dir}/{number}")
        return number

    def restore(self, number: int, table_dir: str) -> DataFrame:
        """Write the table as it stood at a backup to a new folder, load by load, and return its rows.

        Raises ValueError, with nothing written, if the backup is unfinished or if it or one before it was
        damaged. Files that can't be read at all raise Spark's own error, also before anything is written.
        """
        finished = self.finished()
        if number not in finished:
            raise ValueError(f"backup {number} doesn't exist or is unfinished")
        backups = [n for n in finished if n <= number]
        rows = self._rows(backups)
        if not _same(self._lists(backups).where("n_rows > 0"), load_sums(rows)):
            raise ValueError(f"backup {number} is damaged")
        rows.write.partitionBy("load").parquet(table_dir)
        return storage.read_loads(self.spark, table_dir, self.schema)


def _same(expected: DataFrame, found: DataFrame) -> bool:
    """Whether both hold the same loads with equal row counts and checksums."""
    columns = _SUMS.fieldNames()
    both = expected.select(*columns, F.lit(1).alias("side")).union(found.select(*columns, F.lit(2).alias("side")))
    return both.groupBy(*columns).agg(F.sum("side").alias("sides")).where("sides <> 3").isEmpty()
