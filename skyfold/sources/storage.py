"""Table layout on a shared file system (HDFS, object store or local disk).

Two layouts cover every table the jobs write:

* **Load-partitioned tables** (raw, rejects, the load ledger): one sub-folder
  ``load=<key>`` per load. A load writes its own folder and touches nothing outside it: the
  table stays append-only. Spark writes ``_SUCCESS`` last, which marks a load as complete.
* **Versioned tables** (the marts): each rebuild writes a new ``v=<n>`` folder. Spark's
  commit protocol writes ``_SUCCESS`` last, and readers only pick versions that have it,
  so a reader sees either the old or the new mart, never a half-written one.

File-system calls go through Hadoop's FileSystem API so the same code works on any
cluster storage Spark can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (never an input path)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` and read it back: a stable copy with a one-step lineage.

    Used where later steps read the same intermediate result several times, and inside
    micro-batch functions, where a written table is the dependable way to cut lineage.
    """
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# ------------------------------------------------------------ load-partitioned tables

def load_folder(table_dir: str, key: str) -> str:
    return f"{table_dir.rstrip('/')}/load={key}"


def ensure_table(spark: SparkSession, table_dir: str, schema: StructType) -> None:
    """Create an empty load-partitioned table if the folder does not exist yet."""
    if not exists(spark, table_dir):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(load_folder(table_dir, "0"))


def write_load(df: DataFrame, table_dir: str, key: str) -> None:
    """Write one load's rows; a rerun of the same load replaces exactly these rows."""
    df.write.mode("overwrite").parquet(load_folder(table_dir, key))


def all_loads(spark: SparkSession, table_dir: str) -> set[str]:
    """Keys of every load folder, finished or not."""
    return {name[5:] for name in list_children(spark, table_dir) if name.startswith("load=")}


def complete_loads(spark: SparkSession, table_dir: str) -> set[str]:
    """Keys of the loads whose folder was written to its end."""
    fs, marks = _fs(spark, f"{table_dir.rstrip('/')}/load=*/_SUCCESS")
    return {st.getPath().getParent().getName()[5:] for st in fs.globStatus(marks) or []}


def read_loads(spark: SparkSession, table_dir: str, schema: StructType, keep_load: bool = False) -> DataFrame:
    """All loads of a load-partitioned table, with the declared columns (plus ``load``)."""
    from pyspark.sql.types import StringType, StructField

    with_key = StructType(list(schema.fields) + [StructField("load", StringType())])
    df = spark.read.schema(with_key).parquet(table_dir)
    return df.select(*schema.fieldNames(), *(["load"] if keep_load else []))


# ------------------------------------------------------------ versioned tables

def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    out = []
    for name in list_children(spark, table_dir):
        if name.startswith("v=") and name[2:].isdigit():
            if exists(spark, f"{table_dir.rstrip('/')}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
    return sorted(out)


def publish(df: DataFrame, table_dir: str, version: int | None = None) -> str:
    """Write ``df`` as a new version of a table and return its folder.

    ``version`` makes the write idempotent (a replayed micro-batch rewrites the same
    version); without it the next free number is used.
    """
    spark = df.sparkSession
    if version is None:
        found = [int(n[2:]) for n in list_children(spark, table_dir) if n.startswith("v=") and n[2:].isdigit()]
        version = (max(found) + 1) if found else 0
    folder = f"{table_dir.rstrip('/')}/v={version:012d}"
    df.write.mode("overwrite").parquet(folder)
    return folder


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest complete version, or None if there is none."""
    versions = _versions(spark, table_dir)
    if not versions:
        return None
    return f"{table_dir.rstrip('/')}/v={versions[-1]:012d}"


def read_latest(spark: SparkSession, table_dir: str, schema: StructType | None = None) -> DataFrame | None:
    folder = latest_version(spark, table_dir)
    if folder is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(folder)
