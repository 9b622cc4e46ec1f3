"""Dividing series into stretches of steady level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cheapest_division(n: np.ndarray, total: np.ndarray, squares: np.ndarray, border_cost: float) -> list[int]:
    """First items of all stretches but the first in the cheapest division of a series.

    Items hold the number, sum and sum of squares of their values. A division costs each value's squared
    distance from its stretch's mean, and ``border_cost`` for every border.
    """
    n, total, squares = (np.r_[0, np.cumsum(x, dtype=float)] for x in (n, total, squares))
    best, start = np.zeros(len(n)), np.zeros(len(n), int)
    best[0] = -border_cost
    for end in range(1, len(n)):
        inside = squares[end] - squares[:end] - (total[end] - total[:end]) ** 2 / (n[end] - n[:end])
        costs = best[:end] + inside + border_cost
        start[end] = costs.argmin()
        best[end] = costs[start[end]]
    borders, end = [], int(start[-1])
    while end:
        borders.append(end)
        end = int(start[end])
    return borders[::-1]


def level_shifts(df: DataFrame, key: str, day: str, value: str, border_cost: float = 2000.0) -> DataFrame:
    """Days on which the level of a key's values shifts for good.

    Returns ``key``, ``shift_date`` (the first day after the shift) and the means of the stretches on either
    side, ``mean_before`` and ``mean_after``. Values are summed by key and day first, so that a task holds one
    row per day of a series. Rows with a NULL in one of the three columns are left out.
    """
    used = df.where(F.col(key).isNotNull() & F.col(day).isNotNull() & F.col(value).isNotNull())
    days = used.groupBy(key, day).agg(F.count(value).alias("n"), F.avg(value).alias("mean"), F.var_pop(value).alias("var"))

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(day)
        # Measured from the first day's mean, sums stay exact whatever the level.
        n, level = rows["n"].to_numpy(float), float(rows["mean"].iloc[0])
        mean = rows["mean"].to_numpy(float) - level
        borders = cheapest_division(n, n * mean, n * (rows["var"].to_numpy(float) + mean**2), border_cost)
        edges = [0, *borders, len(rows)]
        means = [np.average(mean[a:b], weights=n[a:b]) + level for a, b in zip(edges, edges[1:])]
        return pd.DataFrame({
            key: rows[key].iloc[0], "shift_date": rows[day].iloc[borders].to_numpy(),
            "mean_before": means[:-1], "mean_after": means[1:]})

    types = dict(df.dtypes)
    return days.groupBy(key).applyInPandas(divide, f"`{key}` {types[key]}, shift_date date, mean_before double, mean_after double")
