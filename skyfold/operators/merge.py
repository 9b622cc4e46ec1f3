"""Incremental upserts of marts from a batch of new raw rows, instead of full rebuilds.

Both merges touch only what the batch can change: the cities (or city-days) present in
it. Everything else in the existing table is carried over unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.operators.latest import latest_per_key


def _null_safe_anti(existing: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    k = keys_df.select(*[F.col(c).alias(f"__m_{c}") for c in keys]).distinct()
    cond = None
    for c in keys:
        e = F.col(c).eqNullSafe(F.col(f"__m_{c}"))
        cond = e if cond is None else cond & e
    return existing.join(k, cond, "left_anti")


def merge_latest(
    existing: DataFrame,
    candidates: DataFrame,
    key: str = "city",
    ts: str = "last_updated",
    tiebreak: str = "id",
) -> DataFrame:
    """Upsert newest-row-per-key tables: a key's row is replaced only by a newer row.

    ``existing`` and ``candidates`` share columns, including ``ts`` and ``tiebreak``.
    Newer means greater ``ts`` (NULL newest), then greater ``tiebreak``. Keys only in the
    batch are inserted; keys not in the batch are carried over untouched.
    """
    batch_keys = candidates.select(key).distinct()
    untouched = _null_safe_anti(existing, batch_keys, [key])
    contenders = _semi(existing, batch_keys, key).unionByName(candidates)
    return untouched.unionByName(latest_per_key(contenders, [key], ts, tiebreak))


def _semi(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    k = keys_df.select(F.col(key).alias("__m_k")).distinct()
    return df.join(k, F.col(key).eqNullSafe(F.col("__m_k")), "left_semi")


def merge_recomputed_groups(
    existing: DataFrame,
    recomputed: DataFrame,
    keys: list[str],
) -> DataFrame:
    """Replace every group of ``keys`` present in ``recomputed``; keep the others."""
    return _null_safe_anti(existing, recomputed, keys).unionByName(recomputed.select(*existing.columns))


def touched_groups(all_rows: DataFrame, batch: DataFrame, keys: list, names: list[str]) -> DataFrame:
    """Rows of ``all_rows`` whose group (``keys`` expressions named ``names``) occurs in ``batch``.

    Recomputing a touched group needs all its rows, old and new; untouched groups are not
    read past this semi-join.
    """
    marks = batch.select(*[k.alias(n) for k, n in zip(keys, names)]).distinct()
    rows = all_rows.select("*", *[k.alias(f"__g_{n}") for k, n in zip(keys, names)])
    cond = None
    for n in names:
        e = F.col(f"__g_{n}").eqNullSafe(marks[n])
        cond = e if cond is None else cond & e
    return rows.join(marks, cond, "left_semi").drop(*[f"__g_{n}" for n in names])
