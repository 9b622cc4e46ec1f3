"""Scalar Column expressions used by the marts.

All of these are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them calls Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# US EPA index bands and their labels, index 1 to 6 in order.
EPA_STATUS = {
    1: "Good",
    2: "Moderate",
    3: "Unhealthy for Sensitive Groups",
    4: "Unhealthy",
    5: "Very Unhealthy",
    6: "Hazardous",
}
EPA_UNKNOWN = "Unknown"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epa_status(index: str | Column) -> Column:
    """Label of a US EPA index; anything outside 1..6, or NULL, is 'Unknown'."""
    idx = col_(index)
    expr = None
    for value, label in EPA_STATUS.items():
        expr = F.when(idx == value, label) if expr is None else expr.when(idx == value, label)
    return expr.otherwise(EPA_UNKNOWN)


def trend_label(current: str | Column, previous: str | Column) -> Column:
    """'Unknown' without a previous value, else Rising, Falling or Stable.

    A NULL current value after a known previous one compares neither greater nor less,
    so it is 'Stable'. The comparison uses unrounded values.
    """
    cur, prev = col_(current), col_(previous)
    return (
        F.when(prev.isNull(), "Unknown")
        .when(cur > prev, "Rising")
        .when(cur < prev, "Falling")
        .otherwise("Stable")
    )


def integer_change(current: str | Column, previous: str | Column) -> Column:
    """Integer difference; NULL when either side is NULL."""
    return col_(current) - col_(previous)


def difference(current: str | Column, previous: str | Column) -> Column:
    """Unrounded double difference; NULL when either side is NULL."""
    return col_(current) - col_(previous)


_D = "decimal(34,24)"


def rounded_change(current: str | Column, previous: str | Column) -> Column:
    """``current - previous`` to two decimals, as a relational store does it.

    The difference is computed in double precision, read back at 15 significant digits
    and rounded half away from zero. A plain ``round(x, 2)`` disagrees on values such as
    ``1.015 - 1.0`` because the double sits just below the half. Here the magnitude is split
    into a part with few binary digits and a remainder, both of which convert to decimal
    exactly, and half a unit of the 15th significant digit is added before the final
    half-up cast to two places. Non-finite values give NULL.
    """
    x = col_(current) - col_(previous)
    a = F.abs(x)
    head = F.floor(a * F.lit(1024.0)) / F.lit(1024.0)
    half_ulp15 = F.lit(5.0) * F.pow(
        F.lit(10.0), F.floor(F.log10(F.greatest(a, F.lit(1e-3)))) - F.lit(15.0)
    )
    exact = head.cast(_D) + (a - head).cast(_D) + half_ulp15.cast(_D)
    magnitude = exact.cast("decimal(18,2)")
    small = F.when(x < 0, -magnitude).otherwise(magnitude).cast("decimal(18,2)")
    # Beyond 1e10 the split no longer fits a decimal; the 15 digits are written out instead.
    large = F.format_string("%.14e", x).try_cast("decimal(38,10)").try_cast("decimal(18,2)")
    return (
        F.when(x.isNull() | F.isnan(x) | (a == F.lit(float("inf"))), F.lit(None).cast("decimal(18,2)"))
        .when(a < F.lit(1e10), small)
        .otherwise(large)
    )


def load_date(ts: str | Column = "inserted_at") -> Column:
    """Calendar day of a load time (UTC); NULL stays NULL."""
    return F.to_date(col_(ts))


def offset_seconds(utc_offset: str | Column = "utc_offset") -> Column:
    """Seconds east of UTC from decimal-hour text such as '-4.0', '5.5' or '5.75'.

    NULL when the text is NULL, not a number, or so large that no timestamp could hold the result.
    """
    hours = col_(utc_offset).try_cast("double")
    # A cast also reads Java literals such as 5.5d or 0x1p3.
    plain = ~col_(utc_offset).rlike("([0-9.][dDfF]|[xX].*)\\s*$")
    ok = plain & hours.isNotNull() & ~F.isnan(hours) & (F.abs(hours) < F.lit(1e9))
    return F.when(ok, F.round(hours * F.lit(3600.0)).cast("bigint"))


def utc_instant(local_time: str | Column = "local_time", utc_offset: str | Column = "utc_offset") -> Column:
    """The UTC wall clock of a local wall clock and its stored offset."""
    secs = offset_seconds(utc_offset)
    return F.when(
        secs.isNotNull(),
        F.timestamp_add("SECOND", -secs, col_(local_time)),
    )


def any_not_null(columns: list[str]) -> Column:
    """True when any of the columns is not NULL (NaN counts as present)."""
    expr = None
    for c in columns:
        expr = F.col(c).isNotNull() if expr is None else (expr | F.col(c).isNotNull())
    return expr
