"""What differs between two copies of a table, and how to bring the old copy up to date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOLERANCE = 1e-9


def _differs(name: str, kind: str) -> Column:
    """Whether a column differs; NULL equals NULL and NaN equals NaN, and doubles may differ a little."""
    old, new = F.col(f"old.{name}"), F.col(f"new.{name}")
    same = old.eqNullSafe(new)
    if kind == "double":
        near = F.abs(old - new) <= _TOLERANCE * F.greatest(F.lit(1.0), F.least(F.abs(old), F.abs(new)))
        finite = ~F.isnan(old) & ~F.isnan(new) & (F.abs(old) != F.lit(float("inf"))) & (F.abs(new) != F.lit(float("inf")))
        same = same | F.coalesce(finite & near, F.lit(False))
    return ~same


def _checksums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("bucket").agg(F.sum(F.xxhash64("row").cast("decimal(38,0)")).alias("sum"), F.count(F.lit(1)).alias("n"))


def _keyed(df: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    return df.select(F.pmod(F.xxhash64(*keys), F.lit(buckets)).alias("bucket"), F.struct(*df.columns).alias("row"))


def table_changes(old: DataFrame, new: DataFrame, keys: list[str], buckets: int = 4096) -> DataFrame:
    """Rows added, removed or changed between two copies with the same columns and unique ``keys``.

    Returns the keys, ``change`` (``added``, ``removed`` or ``changed``), ``changed_columns`` in table order (NULL
    unless ``changed``) and ``row``, the new values (NULL if ``removed``). NULL keys match each other. Rows
    are dealt to buckets by key, and buckets with equal checksums are skipped, so only those with a
    change are compared row by row.
    """
    before, after = _keyed(old, keys, buckets), _keyed(new.select(*old.columns), keys, buckets)
    sums = _checksums(before).join(_checksums(after).select("bucket", F.col("sum").alias("new_sum"), F.col("n").alias("new_n")), "bucket", "full")
    equal = F.col("sum").eqNullSafe(F.col("new_sum")) & F.col("n").eqNullSafe(F.col("new_n"))
    touched = sums.where(~equal).select("bucket")
    before, after = (rows.join(touched, "bucket", "left_semi") for rows in (before, after))
    a, b = before.select(F.col("row").alias("old")), after.select(F.col("row").alias("new"))
    match = reduce(Column.__and__, [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys])
    found = a.join(b, match, "full")
    differing = F.array_compact(F.array(*[F.when(_differs(f.name, f.dataType.simpleString()), F.lit(f.name)) for f in old.schema if f.name not in keys]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differing) > 0, "changed")
    found = found.select(
        *[F.when(F.col("new").isNull(), F.col(f"old.{k}")).otherwise(F.col(f"new.{k}")).alias(k) for k in keys],
        change.alias("change"), differing.alias("changed_columns"), F.col("new").alias("row"))
    return found.where("change is not null").withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns")))


def apply_changes(old: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """The new copy of a table, from its old copy and what :func:`table_changes` found."""
    marks = changes.select(*[F.col(k).alias(f"__{k}") for k in keys])
    match = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    return old.join(marks, match, "left_anti").unionByName(changes.where("row is not null").select("row.*"))
