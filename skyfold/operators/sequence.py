"""Ordered per-series operators that stay balanced when one series is huge.

A window partitioned by the series key alone sends every row of a series to one task;
when one city holds a third of all rows, that task holds a third of the data. These
helpers instead partition by (key, time bucket). Each row finds its neighbour inside its
bucket, and only the rows at a bucket's edge look further, through a per-bucket summary
that has one row per key and bucket. That summary grows with keys times buckets, not with
rows, so the second step is small.

Order within a series is ``ts`` ascending with NULL last, then ``tiebreak`` ascending. NULL
times form one bucket that sorts after every other.

The bucket unit is the session setting ``skyfold.series.bucket`` ("hour" when unset). With
hourly buckets even a polled feed's busiest city is spread over many tasks, and the
summary has at most one row per key and hour, however many rows the hour holds; "day"
gives a smaller summary where series are sparse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NULL_BUCKET = "9999-12-31 00:00:00"


BUCKET_SETTING = "skyfold.series.bucket"


def _unit(df: DataFrame, unit: str | None) -> str:
    return unit or df.sparkSession.conf.get(BUCKET_SETTING, "hour")


def _bucket(ts: str, unit: str) -> Column:
    return F.coalesce(
        F.date_trunc(unit, F.col(ts)).cast("timestamp_ntz"),
        F.lit(_NULL_BUCKET).cast("timestamp_ntz"),
    )


def _key_columns(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Replace nullable keys by (is_null, value-or-default) pairs usable as plain join keys."""
    names: list[str] = []
    for i, k in enumerate(keys):
        kn, kv = f"__kn{i}", f"__kv{i}"
        dtype = df.schema[k].dataType.simpleString()
        default = F.lit("") if dtype == "string" else F.lit(0).cast(dtype)
        df = df.withColumn(kn, F.col(k).isNull()).withColumn(kv, F.coalesce(F.col(k), default))
        names += [kn, kv]
    return df, names


def _order_key(ts: str, tiebreak: str) -> Column:
    return F.struct(F.col(ts).isNull().alias("n"), F.col(ts).alias("t"), F.col(tiebreak).alias("i"))


def _next_present(value: str, keys: Sequence[str], *reversed_order: Column) -> Column:
    """The nearest non-NULL ``value`` after each row.

    It is the last one before the row in reversed order: Spark extends a frame that starts at the
    first row, but evaluates one that ends at the last row anew for every row.
    """
    w = Window.partitionBy(*keys).orderBy(*reversed_order).rowsBetween(Window.unboundedPreceding, -1)
    return F.last(value, ignorenulls=True).over(w)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: str,
    columns: Sequence[str],
    prefix: str = "prev_",
    bucket: str | None = None,
) -> DataFrame:
    """Add ``prefix + c`` holding column ``c`` of the previous row of the same series.

    The previous row is the one just before in series order, whatever its values, across
    bucket boundaries and gaps. The first row of a series gets NULLs.
    """
    base, kcols = _key_columns(df, keys)
    base = base.withColumn("__b", _bucket(ts, _unit(df, bucket)))
    packed = F.struct(*[F.col(c).alias(c) for c in columns])
    w_in = Window.partitionBy(*kcols, "__b").orderBy(F.col(ts).asc_nulls_last(), F.col(tiebreak).asc())
    rows = base.withColumn("__prev", F.lag(packed).over(w_in)).withColumn(
        "__rn", F.row_number().over(w_in)
    )
    last_in_bucket = base.groupBy(*kcols, "__b").agg(
        F.max_by(packed, _order_key(ts, tiebreak)).alias("__last")
    )
    w_b = Window.partitionBy(*kcols).orderBy("__b")
    edge = last_in_bucket.select(*kcols, "__b", F.lag("__last").over(w_b).alias("__edge"))
    joined = rows.join(edge, on=[*kcols, "__b"], how="left")
    prev = F.when(F.col("__rn") == 1, F.col("__edge")).otherwise(F.col("__prev"))
    out = joined.withColumn("__p", prev)
    for c in columns:
        out = out.withColumn(prefix + c, F.col("__p").getField(c))
    return out.drop(*kcols, "__b", "__prev", "__rn", "__edge", "__p")


def with_recent(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: str,
    column: str,
    n: int,
    name: str,
    bucket: str | None = None,
) -> DataFrame:
    """Add ``name``: structs holding ``column`` of up to ``n`` rows before each row, nearest first.

    One window pass serves all ``n`` rows. A bucket's own last ``n`` rows are its summary, so at a
    bucket's start the summaries of ``n`` buckets before it are enough.
    """
    base, kcols = _key_columns(df, keys)
    base = base.withColumn("__b", _bucket(ts, _unit(df, bucket)))
    value = F.struct(F.col(column))
    w_in = Window.partitionBy(*kcols, "__b").orderBy(F.col(ts).asc_nulls_last(), F.col(tiebreak).asc())
    rows = base.withColumn("__in", F.collect_list(value).over(w_in.rowsBetween(-n, -1)))
    last = F.max_by(F.slice(F.reverse(F.concat("__in", F.array(value))), 1, n), _order_key(ts, tiebreak))
    w_b = Window.partitionBy(*kcols).orderBy(F.col("__b").asc())
    earlier = F.flatten(F.reverse(F.collect_list("__last").over(w_b.rowsBetween(-n, -1))))
    edge = rows.groupBy(*kcols, "__b").agg(last.alias("__last")).select(*kcols, "__b", earlier.alias("__edge"))
    joined = rows.join(edge, on=[*kcols, "__b"], how="left")
    return joined.withColumn(name, F.slice(F.concat(F.reverse("__in"), "__edge"), 1, n)).drop(*kcols, "__b", "__in", "__edge")


def with_nearest_present(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: str,
    value: Column,
    name: str,
    direction: str = "before",
    bucket: str | None = None,
) -> DataFrame:
    """Add ``name``: the nearest non-NULL ``value`` strictly before (or after) each row.

    ``value`` is any expression, typically a struct of a row's time and measure, that is
    NULL on rows that do not count.
    """
    if direction not in ("before", "after"):
        raise ValueError("direction must be 'before' or 'after'")
    base, kcols = _key_columns(df, keys)
    base = base.withColumn("__b", _bucket(ts, _unit(df, bucket))).withColumn("__v", value)
    w_in = Window.partitionBy(*kcols, "__b").orderBy(F.col(ts).asc_nulls_last(), F.col(tiebreak).asc())
    w_b = Window.partitionBy(*kcols).orderBy("__b")
    order = F.when(F.col("__v").isNotNull(), _order_key(ts, tiebreak))
    if direction == "before":
        inside = F.last("__v", ignorenulls=True).over(w_in.rowsBetween(Window.unboundedPreceding, -1))
        summary = base.groupBy(*kcols, "__b").agg(F.max_by("__v", order).alias("__s"))
        across = F.last("__s", ignorenulls=True).over(w_b.rowsBetween(Window.unboundedPreceding, -1))
    else:
        inside = _next_present("__v", [*kcols, "__b"], F.col(ts).desc_nulls_first(), F.col(tiebreak).desc())
        summary = base.groupBy(*kcols, "__b").agg(F.min_by("__v", order).alias("__s"))
        across = _next_present("__s", kcols, F.col("__b").desc())
    rows = base.withColumn("__in", inside)
    edge = summary.select(*kcols, "__b", across.alias("__edge"))
    joined = rows.join(edge, on=[*kcols, "__b"], how="left")
    return joined.withColumn(name, F.coalesce("__in", "__edge")).drop(
        *kcols, "__b", "__v", "__in", "__edge"
    )


def with_nearest_present_around(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: str,
    value: Column,
    before: str,
    after: str,
    bucket: str | None = None,
) -> DataFrame:
    """Both neighbours at once: the nearest non-NULL ``value`` strictly before each row
    (``before``) and strictly after it (``after``).

    One window pass, one per-bucket summary and one join serve both directions.
    """
    base, kcols = _key_columns(df, keys)
    base = base.withColumn("__b", _bucket(ts, _unit(df, bucket))).withColumn("__v", value)
    w_in = Window.partitionBy(*kcols, "__b").orderBy(F.col(ts).asc_nulls_last(), F.col(tiebreak).asc())
    w_b = Window.partitionBy(*kcols).orderBy("__b")
    order = F.when(F.col("__v").isNotNull(), _order_key(ts, tiebreak))
    summary = base.groupBy(*kcols, "__b").agg(
        F.max_by("__v", order).alias("__last"), F.min_by("__v", order).alias("__first")
    )
    edge = summary.select(
        *kcols, "__b",
        F.last("__last", ignorenulls=True).over(w_b.rowsBetween(Window.unboundedPreceding, -1)).alias("__eb"),
        _next_present("__first", kcols, F.col("__b").desc()).alias("__ea"),
    )
    rows = base.withColumn(
        "__ib", F.last("__v", ignorenulls=True).over(w_in.rowsBetween(Window.unboundedPreceding, -1))
    ).withColumn("__ia", _next_present("__v", [*kcols, "__b"], F.col(ts).desc_nulls_first(), F.col(tiebreak).desc()))
    joined = rows.join(edge, on=[*kcols, "__b"], how="left")
    return (
        joined.withColumn(before, F.coalesce("__ib", "__eb"))
        .withColumn(after, F.coalesce("__ia", "__ea"))
        .drop(*kcols, "__b", "__v", "__ib", "__ia", "__eb", "__ea")
    )
