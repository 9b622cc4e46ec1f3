"""Ready-to-run jobs over a folder of tables.

Each function takes a session and a folder holding ``locations``, ``api_responses``,
``raw_weather`` and ``chart_specs`` as ``<name>.parquet``, reads what it needs with the
declared schemas, and returns the result as a DataFrame. Jobs that write (loading,
publishing marts, streams) write below the shared folder named by
``spark.checkpoint.dir``, in a fresh folder per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.plans import analytics as A
from skyfold.plans import dashboard as D
from skyfold.plans import history as H
from skyfold.plans import ingest as I
from skyfold.plans import lineage as LN
from skyfold.plans import locations as L
from skyfold.plans import marts as M
from skyfold.plans import models as MD
from skyfold.plans import pipeline as PL
from skyfold.plans import quality as Q
from skyfold.plans import summaries as S
from skyfold.session import new_run_dir
from skyfold.sources import tables
from skyfold.sources.named import NamedTables
from skyfold.streaming import observations as SO
from skyfold.streaming import replies as SR
from skyfold.streaming import silence as SI


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.raw_table(spark, data_dir)


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.stage_observations(_raw(spark, data_dir))


def _replaced(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Replace the table that readers know as ``name``; returns what was written."""
    return NamedTables(spark, new_run_dir(spark, "tables")).replace(name, df)


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.parse_replies(tables.responses_table(spark, data_dir))


# ---------------------------------------------------------------- replies

def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.classify_responses(tables.responses_table(spark, data_dir))


def flatten_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.flatten_observations(_parsed(spark, data_dir))


def reject_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies that yield no observation, also readable as the table ``rejected_responses``."""
    return _replaced(spark, "rejected_responses", I.reject_responses(_parsed(spark, data_dir)))


def apply_fallback(spark: SparkSession, data_dir: str, fallback: str | None = I.STAND_IN) -> DataFrame:
    """Replies with a stand-in document for each failed one; None switches that off."""
    return I.apply_fallback(tables.responses_table(spark, data_dir), fallback)


def profile_payload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.profile_payload_keys(tables.responses_table(spark, data_dir))


def response_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.response_outcome_counts(_parsed(spark, data_dir))


def location_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.location_fetch_health(tables.locations_table(spark, data_dir), _parsed(spark, data_dir))


def location_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.location_name_mismatches(tables.locations_table(spark, data_dir), _parsed(spark, data_dir))


def poll_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.poll_plan(tables.locations_table(spark, data_dir))


def duplicate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.duplicate_locations(tables.locations_table(spark, data_dir))


def misspelt_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.misspelt_locations(tables.locations_table(spark, data_dir))


def place_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.place_register(tables.locations_table(spark, data_dir), _parsed(spark, data_dir), _raw(spark, data_dir))


def monthly_quota_use(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.monthly_quota_use(tables.responses_table(spark, data_dir))


def _load_time(responses: DataFrame) -> dt.datetime:
    """A load time for a batch of replies: the latest request time among them."""
    return responses.agg(F.max("requested_at")).first()[0] or dt.datetime(1970, 1, 1)


def ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the replies into a raw table that continues ``raw_weather``; the appended rows."""
    store = I.RawStore(spark, new_run_dir(spark, "ingest"), history=_raw(spark, data_dir))
    responses = tables.responses_table(spark, data_dir)
    _, appended = I.ingest_responses(store, responses, _load_time(responses))
    return appended


def load_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scheduled run over the replies, continuing ``raw_weather``; rows per table."""
    store = I.RawStore(spark, new_run_dir(spark, "pipeline"), history=_raw(spark, data_dir))
    responses = tables.responses_table(spark, data_dir)
    return PL.load_and_refresh(store, responses, _load_time(responses))


def trace_mart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scheduled run over the replies, then the raw row and reply behind each place's mart rows."""
    history = _raw(spark, data_dir)
    store = I.RawStore(spark, new_run_dir(spark, "lineage"), history=history)
    responses = tables.responses_table(spark, data_dir)
    newest = history.agg(F.max("inserted_at")).first()[0]
    load_time = max(_load_time(responses), newest or dt.datetime.min) + dt.timedelta(minutes=5)
    load, _ = PL.refresh(store, responses, load_time)
    return LN.trace_mart_rows(store, load, responses)


# ---------------------------------------------------------------- staging and marts

def stage_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged projection, published as the view ``stg_weather_data``."""
    _staged(spark, data_dir).createOrReplaceTempView(PL.STAGING_VIEW)
    return spark.table(PL.STAGING_VIEW)


def current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replaced(spark, PL.PUBLISHED["current_weather"], M.current_weather(_staged(spark, data_dir)))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = M.daily_summary(_staged(spark, data_dir))
    return M.order_daily(_replaced(spark, PL.PUBLISHED["daily_summary"], mart))


def weather_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = M.weather_trends(_staged(spark, data_dir))
    return M.order_trends(_replaced(spark, PL.PUBLISHED["weather_trends"], mart))


def air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replaced(spark, PL.PUBLISHED["air_quality"], M.air_quality(_staged(spark, data_dir)))


def nearest_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = _staged(spark, data_dir)
    return M.nearest_air_quality(M.current_weather(staged), M.air_quality(staged))


def pollutant_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.pollutant_readings_view(_staged(spark, data_dir))


def latest_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.latest_observation(_raw(spark, data_dir))


def latest_air_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.latest_air_reading(_staged(spark, data_dir))


def daily_pollutant_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.daily_pollutant_averages(_staged(spark, data_dir))


# ---------------------------------------------------------------- dashboard

def dashboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved chart over the marts, each of which is built once."""
    charts = [row.asDict(recursive=True) for row in tables.chart_specs_table(spark, data_dir).collect()]
    return D.dashboard_metrics(charts, D.mart_datasets(_staged(spark, data_dir)))


def dashboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.dashboard_history(_staged(spark, data_dir))


def kpi_total_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.kpi_total_humidity(M.current_weather(_staged(spark, data_dir)))


def kpi_total_wind_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.kpi_total_wind_speed(M.current_weather(_staged(spark, data_dir)))


def kpi_mean_epa_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.kpi_mean_epa_index(M.air_quality(_staged(spark, data_dir)))


def kpi_mean_pm2_5(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.kpi_mean_pm2_5(M.air_quality(_staged(spark, data_dir)))


def temperature_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.temperature_by_date(M.daily_summary(_staged(spark, data_dir)))


def top_temperature_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.top_temperature_dates(temperature_by_date(spark, data_dir))


def count_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.count_observations(_raw(spark, data_dir))


def recent_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.recent_observations(_raw(spark, data_dir))


def country_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.country_conditions(M.current_weather(_staged(spark, data_dir)))


def hottest_city_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.hottest_city_per_day(M.daily_summary(_staged(spark, data_dir)))


# ---------------------------------------------------------------- quality reports

def quarantine_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad rows go to ``quarantined_observations``, all others to ``checked_observations``."""
    judged = Q.with_bad_columns(_raw(spark, data_dir))
    _replaced(spark, "checked_observations", judged.where(F.size("bad_columns") == 0).drop("bad_columns"))
    bad = _replaced(spark, "quarantined_observations", judged.where(F.size("bad_columns") > 0))
    return bad.select("id", "bad_columns")


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.raw_null_profile(_raw(spark, data_dir))


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.observation_gaps(_raw(spark, data_dir))


def stale_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.stale_cities(_raw(spark, data_dir))


def repeated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.repeated_observations(_raw(spark, data_dir))


def deduplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.deduplicate_observations(_raw(spark, data_dir))


def normalize_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.normalize_time(_raw(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.late_arrivals(_raw(spark, data_dir))


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.city_name_variants(_raw(spark, data_dir))


def wind_direction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.wind_direction_counts(_raw(spark, data_dir))


def daily_summary_local_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.daily_summary_local_day(_raw(spark, data_dir))


def air_quality_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.air_quality_status_counts(_staged(spark, data_dir))


# ---------------------------------------------------------------- analytics

def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.temperature_outliers(_raw(spark, data_dir))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.pollution_episodes(_staged(spark, data_dir))


def concurrent_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = _staged(spark, data_dir)
    return A.concurrent_episodes(A.pollution_episodes(staged), M.current_weather(staged))


def range_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 and reporting cities over the last 7, 30 and 90 days of every date, from stored summaries."""
    folder = new_run_dir(spark, "day_summaries")
    S.add_summaries(_raw(spark, data_dir), folder, "0")
    return S.range_statistics(S.read_summaries(spark, folder))


def approx_distinct_cities_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_cities_per_day(_raw(spark, data_dir))


def approx_pm2_5_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_pm2_5_quantiles(_raw(spark, data_dir))


def approx_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_top_cities(_raw(spark, data_dir))


def observation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.observation_sample(_raw(spark, data_dir))


def sigma_clipped_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.sigma_clipped_daily_means(_raw(spark, data_dir))


def fill_missing_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.fill_missing_temperature(_raw(spark, data_dir))


# ---------------------------------------------------------------- streams
#
# Each stream job reads the table's files as a file stream, drains everything available
# (trigger availableNow) into a fresh run folder, and returns the served result.

def _files(data_dir: str, name: str) -> str:
    """Glob matching table ``name``'s file(s) in a folder, usable as a stream source."""
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def _drain(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    store = I.RawStore(spark, new_run_dir(spark, "stream_ingest"), history=_raw(spark, data_dir))
    _drain(SR.start_ingest(store, _files(data_dir, "api_responses")))
    return SR.appended_rows(store)


def stream_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream_rejects_by_reason")
    _drain(SR.start_rejects_by_reason(spark, _files(data_dir, "api_responses"), root))
    return SR.read_rejects_by_reason(spark, root)


def stream_current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream_current_weather")
    _drain(SO.start_current_weather(spark, _files(data_dir, "raw_weather"), root))
    return SO.read_current_weather(spark, root)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream_daily_summary")
    _drain(SO.start_daily_summary(spark, _files(data_dir, "raw_weather"), root))
    return SO.read_daily_summary(spark, root)


def stream_weather_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream_weather_trends")
    _drain(SO.start_weather_trends(spark, _files(data_dir, "raw_weather"), root))
    return SO.read_weather_trends(spark, root)


def stream_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream_air_quality")
    _drain(SO.start_air_quality(spark, _files(data_dir, "raw_weather"), root))
    return SO.read_air_quality(spark, root)


def stream_dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream_dashboard_kpis")
    source = _files(data_dir, "raw_weather")
    _drain(SO.start_current_weather(spark, source, root), SO.start_air_quality(spark, source, root))
    return SO.dashboard_kpis(spark, root)


def stream_deduplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream_deduplicate_observations")
    _drain(*SO.start_deduplicate_observations(spark, _files(data_dir, "raw_weather"), root))
    return SO.read_deduplicated(spark, root)


def stream_hourly_counts_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream_hourly_counts")
    _drain(SO.start_hourly_counts(spark, _files(data_dir, "raw_weather"), root))
    return SO.read_hourly_counts(spark, root)


def stream_feed_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream_feed_alarm")
    _drain(SI.start_feed_watch(spark, _files(data_dir, "raw_weather"), root))
    return SI.read_feed_alarms(spark, root)


def stream_pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream_pollution_episodes")
    _drain(SO.start_pollution_episodes(spark, _files(data_dir, "raw_weather"), root))
    return SO.read_pollution_episodes(spark, root)


# ---------------------------------------------------------------- models

def city_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return MD.city_climate_clusters(_raw(spark, data_dir))


def epa_index_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out readings with their true and predicted US EPA index."""
    return MD.epa_index_model(_raw(spark, data_dir))


def temperature_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    return MD.temperature_nowcast(_raw(spark, data_dir))


def poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.poll_coverage(tables.locations_table(spark, data_dir), _parsed(spark, data_dir))
