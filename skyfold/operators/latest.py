"""Newest (or oldest) row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    ts: str = "inserted_at",
    tiebreak: str = "id",
) -> DataFrame:
    """The whole newest row of each key: greatest ``ts`` (NULL newest), then greatest ``tiebreak``.

    ``row_number() == 1`` lets Catalyst insert a partial WindowGroupLimit before the shuffle,
    so each map task forwards at most one row per key and a hot key costs no more shuffle
    than a cold one. NULL keys form one group, as in GROUP BY.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc_nulls_first(), F.col(tiebreak).desc())
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def earliest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    ts: str = "inserted_at",
    tiebreak: str = "id",
) -> DataFrame:
    """The whole oldest row of each key: smallest ``ts`` (NULL last), then smallest ``tiebreak``."""
    w = Window.partitionBy(*keys).orderBy(F.col(ts).asc_nulls_last(), F.col(tiebreak).asc())
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
