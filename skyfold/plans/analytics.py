"""Statistics over the observation series: outliers, episodes, robust means, gap filling,
approximate summaries and reproducible samples.

Per-series work uses the bucketed helpers in :mod:`skyfold.operators.sequence`; grouped
statistics are partial aggregates joined back on (city, day), so a city holding a large
share of the rows is spread over its days rather than sent to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.functions import expressions as X
from skyfold.operators.overlap import busiest_time
from skyfold.operators.sequence import with_nearest_present, with_nearest_present_around, with_previous
from skyfold.session import shared_dir


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL (a NULL city is one group)."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


# ---------------------------------------------------------------- outliers

def temperature_outliers(raw: DataFrame, z: float = 3.0) -> DataFrame:
    """Readings more than ``z`` population deviations from their city's daily mean."""
    rows = raw.where(F.col("temperature").isNotNull() & F.col("inserted_at").isNotNull()).select(
        "id", "city", "inserted_at", "temperature", X.load_date("inserted_at").alias("__d")
    )
    stats = rows.groupBy("city", "__d").agg(
        F.avg("temperature").alias("day_mean"), F.stddev_pop("temperature").alias("day_stddev")
    )
    joined = join_on_keys(rows, stats, ["city", "__d"])
    dev = F.col("temperature") - F.col("day_mean")
    return joined.where(
        (F.col("day_stddev") > 0) & (F.abs(dev) > F.lit(z) * F.col("day_stddev"))
    ).select(
        "id", "city", "inserted_at", "temperature", "day_mean", "day_stddev",
        (dev / F.col("day_stddev")).alias("z"),
    )


TEMPERATURE_OUTLIERS_SQL = """
WITH r AS (SELECT id, city, inserted_at, temperature, CAST(inserted_at AS DATE) AS d FROM raw_weather
           WHERE temperature IS NOT NULL AND inserted_at IS NOT NULL),
s AS (SELECT city, d, avg(temperature) AS m, stddev_pop(temperature) AS sd FROM r GROUP BY city, d)
SELECT r.id, r.city, r.inserted_at, r.temperature, s.m AS day_mean, s.sd AS day_stddev,
       (r.temperature - s.m) / s.sd AS z
FROM r JOIN s ON r.city IS NOT DISTINCT FROM s.city AND r.d = s.d
WHERE s.sd > 0 AND abs(r.temperature - s.m) > 3 * s.sd
"""


# ---------------------------------------------------------------- pollution episodes

def pollution_episodes(staged: DataFrame, low: int = 4, high: int = 6) -> DataFrame:
    """Maximal runs of consecutive unhealthy readings (EPA index in [low, high]) per city.

    Gaps-and-islands: a run starts at an unhealthy reading whose predecessor is not
    unhealthy; every reading then takes the nearest start at or before it, and runs are
    aggregated by that start.
    """
    from skyfold.plans.marts import pollutant_readings

    readings = pollutant_readings(staged).where(F.col("inserted_at").isNotNull()).select(
        "id", "city", "inserted_at", "us_epa_index",
        F.coalesce(F.col("us_epa_index").between(low, high), F.lit(False)).alias("bad"),
    )
    prev = with_previous(readings, ["city"], "inserted_at", "id", ["bad"])
    marked = prev.withColumn("__start", F.col("bad") & ~F.coalesce(F.col("prev_bad"), F.lit(False)))
    start_ref = F.when(F.col("__start"), F.struct(F.col("id").alias("id")))
    located = with_nearest_present(marked, ["city"], "inserted_at", "id", start_ref, "__prior", "before")
    episodes = located.where("bad").withColumn(
        "start_id", F.when(F.col("__start"), F.col("id")).otherwise(F.col("__prior.id"))
    )
    order = F.struct(F.col("inserted_at"), F.col("id"))
    return episodes.groupBy("city", "start_id").agg(
        F.max_by("id", order).alias("end_id"),
        F.min("inserted_at").alias("episode_start"),
        F.max("inserted_at").alias("episode_end"),
        F.count(F.lit(1)).alias("n_readings"),
        F.max("us_epa_index").alias("max_epa_index"),
    ).select("city", "start_id", "end_id", "episode_start", "episode_end", "n_readings", "max_epa_index")


POLLUTION_EPISODES_SQL = """
WITH r AS (
  SELECT id, city, inserted_at, us_epa_index, coalesce(us_epa_index BETWEEN 4 AND 6, false) AS bad
  FROM raw_weather
  WHERE inserted_at IS NOT NULL AND (co IS NOT NULL OR no2 IS NOT NULL OR o3 IS NOT NULL
        OR so2 IS NOT NULL OR pm2_5 IS NOT NULL OR pm10 IS NOT NULL)
), g AS (
  SELECT *, sum(CASE WHEN bad THEN 0 ELSE 1 END) OVER (PARTITION BY city ORDER BY inserted_at, id
            ROWS UNBOUNDED PRECEDING) AS grp
  FROM r
)
SELECT city, arg_min(id, (inserted_at, id)) AS start_id, arg_max(id, (inserted_at, id)) AS end_id,
       min(inserted_at) AS episode_start, max(inserted_at) AS episode_end,
       CAST(count(*) AS BIGINT) AS n_readings, max(us_epa_index) AS max_epa_index
FROM g WHERE bad GROUP BY city, grp
"""


def concurrent_episodes(episodes: DataFrame, current: DataFrame) -> DataFrame:
    """Per country, the most places that had a pollution episode at the same time, and when.

    A place's country is that of its row in ``current``; NULL is a country of its own.
    """
    places = current.where("city is not null").select("city", "country")
    spans = episodes.select("city", F.col("episode_start").alias("start"), F.col("episode_end").alias("end")).join(places, "city")
    found = busiest_time(spans, "country", "city")
    return found.select("country", F.col("most").alias("max_places"), "peak_start", "peak_end")


# ---------------------------------------------------------------- approximate summaries

def approx_distinct_cities_per_day(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reporting cities per load date."""
    return raw.groupBy(X.load_date("inserted_at").alias("weather_date")).agg(
        F.approx_count_distinct("city", rsd).alias("n_cities")
    )


def approx_pm2_5_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of PM2.5 per city (exact value counts)."""
    values = raw.where(F.col("pm2_5").isNotNull() & ~F.isnan("pm2_5"))
    q = F.percentile_approx("pm2_5", [0.5, 0.95], accuracy)
    return values.groupBy("city").agg(q.alias("__q"), F.count(F.lit(1)).alias("n_values")).select(
        "city", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"), "n_values"
    )


def approx_top_cities(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with the most observations.

    The number of places polled is small next to the number of rows, so counts come from
    an exact partial aggregate (one row per city per map task) and only the top ``k`` are
    kept; the estimate is therefore exact.
    """
    counts = raw.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("n_estimate"))
    return counts.orderBy(F.col("n_estimate").desc(), F.col("city").asc()).limit(k)


def observation_sample(raw: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction``, the same rows per seed.

    The decision hashes the seed with the row id, so it does not depend on partitioning,
    file order or retries.
    """
    u = F.xxhash64(F.lit(seed), F.col("id")).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    return raw.where(u < F.lit(fraction)).select("id", "city", "inserted_at")


# ---------------------------------------------------------------- robust daily means

def sigma_clipped_daily_means(raw: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Mean temperature per city and load date after iterated 3-sigma clipping.

    Each pass computes every group's mean and population deviation with one partial
    aggregate, joins them back, and drops values beyond ``sigmas`` deviations. A group that
    drops nothing is settled; only the other groups' values go on to the next pass. Those are
    checkpointed to the shared folder, so lineage stays one pass long and a lost executor only
    repeats the current pass.
    """
    shared_dir(raw.sparkSession)
    keys = ["city", "weather_date"]
    rows = raw.where(F.col("temperature").isNotNull() & F.col("inserted_at").isNotNull()).select(
        "city", X.load_date("inserted_at").alias("weather_date"), F.col("temperature").alias("t")
    )
    outside = (F.col("s") > 0) & (F.abs(F.col("t") - F.col("m")) > F.lit(sigmas) * F.col("s"))
    passes: list[DataFrame] = []
    while True:
        stats = rows.groupBy(*keys).agg(
            F.avg("t").alias("m"), F.stddev_pop("t").alias("s"), F.count(F.lit(1)).alias("n")
        )
        marked = join_on_keys(rows, stats, keys).withColumn("outside", outside)
        dropping = marked.where("outside").groupBy(*keys).agg(F.count(F.lit(1)).alias("n_outside"))
        # One row per group that is still being clipped.
        groups = join_on_keys(stats, dropping, keys, "left").withColumn("rounds", F.lit(len(passes))).checkpoint()
        passes.append(groups)
        unsettled = groups.where("n_outside IS NOT NULL").select(*keys)
        if unsettled.isEmpty():
            break
        rows = join_on_keys(marked.where("NOT outside").select(*keys, "t"), unsettled, keys, "left_semi").checkpoint()
    settled = passes[0]
    for p in passes[1:]:
        settled = settled.unionByName(p)
    totals = passes[0].select(*keys, F.col("n").alias("n_total"))
    return join_on_keys(settled.where("n_outside IS NULL"), totals, keys).select(
        *keys,
        F.col("m").alias("clipped_mean"),
        F.col("n").alias("n_kept"),
        (F.col("n_total") - F.col("n")).alias("n_removed"),
        "rounds",
    )


# ---------------------------------------------------------------- gap filling

def fill_missing_temperature(raw: DataFrame) -> DataFrame:
    """Fill NULL temperatures by linear interpolation in load time within each city.

    Uses the nearest earlier and nearest later readings with a temperature (in
    ``inserted_at``, ``id`` order); equal neighbour times give their mean; a row missing
    either neighbour keeps NULL. Rows without a load time stay as they are and are no neighbours.
    """
    every = raw.select("id", "city", "inserted_at", "temperature")
    rows = every.where(F.col("inserted_at").isNotNull())
    point: Column = F.when(
        F.col("temperature").isNotNull(),
        F.struct(F.col("inserted_at").alias("ts"), F.col("temperature").alias("t")),
    )
    both = with_nearest_present_around(rows, ["city"], "inserted_at", "id", point, "__before", "__after")
    t0, t1 = F.col("__before.t"), F.col("__after.t")
    span = F.timestamp_diff("MICROSECOND", F.col("__before.ts"), F.col("__after.ts")).cast("double")
    part = F.timestamp_diff("MICROSECOND", F.col("__before.ts"), F.col("inserted_at")).cast("double")
    interpolated = F.when(span == 0, (t0 + t1) / 2).otherwise(t0 + (t1 - t0) * part / span)
    can_fill = F.col("temperature").isNull() & F.col("__before").isNotNull() & F.col("__after").isNotNull()
    filled = both.select(
        "id", "city", "inserted_at",
        F.when(can_fill, interpolated).otherwise(F.col("temperature")).alias("temperature"),
        can_fill.alias("was_filled"),
    )
    return filled.unionByName(every.where(F.col("inserted_at").isNull()).withColumn("was_filled", F.lit(False)))


_BEFORE = "OVER (PARTITION BY city ORDER BY inserted_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_AFTER = "OVER (PARTITION BY city ORDER BY inserted_at, id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"
FILL_MISSING_TEMPERATURE_SQL = f"""
WITH r AS (SELECT id, city, inserted_at, temperature FROM raw_weather WHERE inserted_at IS NOT NULL),
w AS (
  SELECT *,
    last_value(CASE WHEN temperature IS NOT NULL THEN inserted_at END IGNORE NULLS) {_BEFORE} AS s0,
    last_value(temperature IGNORE NULLS) {_BEFORE} AS t0,
    first_value(CASE WHEN temperature IS NOT NULL THEN inserted_at END IGNORE NULLS) {_AFTER} AS s1,
    first_value(temperature IGNORE NULLS) {_AFTER} AS t1
  FROM r
)
SELECT id, city, inserted_at,
  CASE WHEN temperature IS NULL AND t0 IS NOT NULL AND t1 IS NOT NULL THEN
    CASE WHEN s0 = s1 THEN (t0 + t1) / 2
         ELSE t0 + (t1 - t0) * CAST(epoch_us(inserted_at) - epoch_us(s0) AS DOUBLE)
                             / CAST(epoch_us(s1) - epoch_us(s0) AS DOUBLE) END
  ELSE temperature END AS temperature,
  (temperature IS NULL AND t0 IS NOT NULL AND t1 IS NOT NULL) AS was_filled
FROM w
UNION ALL
SELECT id, city, inserted_at, temperature, FALSE FROM raw_weather WHERE inserted_at IS NULL
"""
