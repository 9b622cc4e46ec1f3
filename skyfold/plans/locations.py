"""Location list and per-poll reports: what to request, and how the requests fared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold import schemas
from skyfold.functions.text import folded_name
from skyfold.operators.components import connected_components
from skyfold.operators.ranks import nth_time
from skyfold.operators.similar import similar_texts
from skyfold.session import new_run_dir
from skyfold.sources import storage


def poll_plan(locations: DataFrame) -> DataFrame:
    """One request per active location, query text exactly as stored."""
    return locations.where(F.col("active")).select("location_id", "query", "query_type", "poll_minutes")


POLL_PLAN_SQL = "SELECT location_id, query, query_type, poll_minutes FROM locations WHERE active"


def duplicate_locations(locations: DataFrame) -> DataFrame:
    """Queries configured under two or more ids, compared after case/space/Unicode folding."""
    folded = locations.select("location_id", folded_name("query").alias("normalized"))
    return (
        folded.groupBy("normalized")
        .agg(F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("location_id")).alias("location_ids"))
        .where(F.col("n_ids") >= 2)
    )


def misspelt_locations(locations: DataFrame) -> DataFrame:
    """Pairs of city queries that one or two letters set apart, after case/space/Unicode folding."""
    cities = locations.where(F.col("query_type") == "City").select("location_id", folded_name("query").alias("text"))
    ids = cities.groupBy("text").agg(F.array_sort(F.collect_list("location_id")).alias("ids"))
    pairs = similar_texts(ids.select("text"))
    for side in "ab":
        pairs = pairs.join(ids.select(F.col("text").alias(side), F.col("ids").alias(f"location_ids_{side}")), side)
    return pairs.select(
        F.col("a").alias("query_a"), F.col("b").alias("query_b"), "distance", "location_ids_a", "location_ids_b")


def place_register(locations: DataFrame, parsed: DataFrame, raw: DataFrame) -> DataFrame:
    """Each configured location with the place it belongs to, and that place's loaded history.

    Locations are one place if their replies share a name (city after case/space/Unicode folding, with its exact
    country) or if their folded queries are equal, also through other locations. ``place_id`` is the place's smallest
    ``location_id``. A raw row counts for the place that has its name. Names are folded once per distinct
    spelling, and each is linked to the smallest location that has it, so a common name makes no pairs.
    """
    complete = F.col("city").isNotNull() & F.col("country").isNotNull()
    replied = parsed.where((F.col("outcome") == schemas.LOADED) & complete).select("location_id", "city", "country").distinct()
    replied = replied.join(locations.select("location_id"), "location_id", "left_semi")
    named = replied.select("location_id", F.lit("city").alias("kind"), folded_name("city").alias("name"), "country")
    asked = locations.select("location_id", F.lit("query").alias("kind"), folded_name("query").alias("name"), F.lit("").alias("country"))
    key = ["kind", "name", "country"]
    held = storage.materialize(named.union(asked).distinct(), new_run_dir(locations.sparkSession, "place_names"))
    first = held.groupBy(*key).agg(F.min("location_id").alias("first_id"))
    groups = connected_components(held.join(first, key).select("location_id", "first_id"))
    places = locations.select("location_id").join(groups, F.col("location_id") == F.col("node"), "left")
    places = places.select("location_id", F.coalesce("component", "location_id").alias("place_id"))
    sizes = places.groupBy("place_id").agg(F.countDistinct("location_id").alias("n_locations"))

    spellings = raw.where(complete).groupBy("city", "country").agg(F.count(F.lit(1)).alias("n"), F.max("inserted_at").alias("last"))
    history = spellings.select(folded_name("city").alias("name"), "country", "n", "last")
    owners = first.where("kind = 'city'").join(places, F.col("first_id") == F.col("location_id")).select("name", "country", "place_id")
    history = history.join(owners, ["name", "country"]).groupBy("place_id").agg(F.sum("n").alias("n"), F.max("last").alias("last_loaded_at"))
    return places.join(sizes, "place_id").join(history, "place_id", "left").select(
        "location_id", "place_id", "n_locations", F.coalesce("n", F.lit(0)).cast("long").alias("n_observations"), "last_loaded_at")


def response_outcome_counts(parsed: DataFrame) -> DataFrame:
    """Replies per polling run and final outcome (loaded, api_error, http_failure, invalid_payload)."""
    return parsed.groupBy("load_id", "outcome").agg(F.count(F.lit(1)).alias("n_responses"))


def location_fetch_health(locations: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per configured location: requests, loaded and failed replies, and the last good load."""
    loaded = F.col("outcome") == schemas.LOADED
    per_location = parsed.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(loaded).alias("n_loaded"),
        F.max(F.when(loaded, F.col("requested_at"))).alias("last_loaded_at"),
    )
    joined = locations.select("location_id", "query", "active").join(per_location, "location_id", "left")
    n_requests = F.coalesce("n_requests", F.lit(0)).cast("bigint")
    n_loaded = F.coalesce("n_loaded", F.lit(0)).cast("bigint")
    return joined.select(
        "location_id", "query", "active",
        n_requests.alias("n_requests"), n_loaded.alias("n_loaded"),
        (n_requests - n_loaded).alias("n_failed"), "last_loaded_at",
    )


def monthly_quota_use(responses: DataFrame, quota: int = 1000) -> DataFrame:
    """Provider requests per calendar month, and when the month's quota was used up.

    Every request counts once, whatever came back and however often its reply was landed.
    ``used_up_at`` is the time of the request that used up the quota, NULL if none did.
    """
    requests = responses.groupBy("response_id").agg(F.min("requested_at").alias("requested_at"))
    requests = requests.select("requested_at", F.trunc("requested_at", "month").alias("month")).where("month is not null")
    counts = requests.groupBy("month").agg(F.count(F.lit(1)).alias("n_requests"))
    used_up = nth_time(requests, "month", "requested_at", quota)
    return counts.join(used_up, "month", "left").select(
        "month", "n_requests", F.col("nth").alias("used_up_at"),
        F.greatest(F.col("n_requests") - quota, F.lit(0)).cast("bigint").alias("n_over"),
    )


def location_name_mismatches(locations: DataFrame, parsed: DataFrame) -> DataFrame:
    """Loaded replies whose returned place name differs, as exact text, from the configured one."""
    loaded = parsed.where(F.col("outcome") == schemas.LOADED).select(
        "response_id", "location_id", F.col("city").alias("returned_city")
    )
    expected = locations.select("location_id", F.col("city").alias("expected_city"))
    return (
        loaded.join(expected, "location_id")
        .where(
            F.col("expected_city").isNotNull() & F.col("returned_city").isNotNull()
            & (F.col("expected_city") != F.col("returned_city"))
        )
        .select("response_id", "location_id", "expected_city", "returned_city")
    )


def poll_coverage(locations: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per location and request day: replies received and loaded against the polls its
    interval promises (1440 / poll_minutes per day).

    Shows places whose feed is thinner than configured, whether requests were never made
    (few requests) or replies were unusable (few loaded). An active location has a row for every
    day from its first (``added_at``) to the last day of the replies, with zeros where none came.
    Replies for unknown locations are ignored; coverage is NULL without a polling interval.
    """
    loaded = F.col("outcome") == schemas.LOADED
    per_day = parsed.groupBy("location_id", F.to_date("requested_at").alias("request_date")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(loaded).alias("n_loaded"),
    )
    first, last = parsed.agg(F.to_date(F.min("requested_at")), F.to_date(F.max("requested_at"))).first()
    start = F.greatest(F.to_date("added_at"), F.lit(first).cast("date"))
    due = locations.where(F.col("active") & (start <= F.lit(last).cast("date"))).select(
        "location_id", F.explode(F.sequence(start, F.lit(last).cast("date"))).alias("request_date")
    )
    config = locations.select("location_id", "poll_minutes")
    expected = F.when(F.col("poll_minutes") > 0, F.lit(1440.0) / F.col("poll_minutes"))
    counts = per_day.join(due, ["location_id", "request_date"], "full_outer").na.fill(0, ["n_requests", "n_loaded"])
    return counts.join(config, "location_id").select(
        "location_id", "request_date", "poll_minutes",
        expected.alias("expected_polls"), "n_requests", "n_loaded",
        (F.col("n_loaded") / expected).alias("coverage"),
    )
