"""Loading replies into raw, retries and reruns, and a full scheduled run."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from skyfold import jobs, schemas
from skyfold.plans import ingest as I
from skyfold.plans import marts as M
from skyfold.plans import pipeline as PL
from skyfold.sources import storage, tables
from tests.helpers import data_dir

LOAD_TIME = dt.datetime(2025, 6, 1, 0, 5)


@pytest.fixture()
def folder():
    return data_dir("sf0.001")


@pytest.fixture()
def store(spark, folder):
    root = tempfile.mkdtemp(prefix="skyfold-store-")
    return I.RawStore(spark, root, history=tables.raw_table(spark, folder))


def test_ingest_appends_flattened_rows_with_new_ids(spark, folder, store):
    responses = tables.responses_table(spark, folder)
    key, appended = I.ingest_responses(store, responses, LOAD_TIME)
    assert key is not None
    flat = I.flatten_observations(I.parse_replies(responses))
    assert appended.count() == flat.count()
    assert appended.select("response_id", *schemas.PAYLOAD_COLUMNS).exceptAll(flat).count() == 0
    max_before = tables.raw_table(spark, folder).agg(F.max("id")).first()[0]
    ids = [r.id for r in appended.select("id").collect()]
    assert len(ids) == len(set(ids)) and min(ids) > max_before
    assert {r.inserted_at for r in appended.select("inserted_at").distinct().collect()} == {LOAD_TIME}
    rejects = store.rejects()
    assert rejects.count() == I.reject_responses(I.parse_replies(responses)).count()
    assert store.raw().count() == tables.raw_table(spark, folder).count() + flat.count()


def test_rerun_appends_nothing_and_keeps_ids(spark, folder, store):
    responses = tables.responses_table(spark, folder)
    _, first = I.ingest_responses(store, responses, LOAD_TIME)
    before = {(r.response_id, r.id) for r in first.select("response_id", "id").collect()}
    key, again = I.ingest_responses(store, responses, LOAD_TIME + dt.timedelta(minutes=5))
    assert key is None and again.count() == 0
    after = {(r.response_id, r.id) for r in I.RawStore(spark, store.root).ledger().where("id IS NOT NULL")
             .select("response_id", "id").collect()}
    assert after == before
    assert store.loaded().count() == len(before)


@pytest.mark.parametrize("share", [1.0, 0.5])
def test_retry_after_crash_appends_each_reply_once(spark, folder, store, share):
    """The retry may see more replies than the load that died."""
    responses = tables.responses_table(spark, folder)
    limit = responses.agg(F.percentile("response_id", share)).first()[0]
    key, _ = I.ingest_responses(store, responses.where(F.col("response_id") <= limit), LOAD_TIME)
    # Simulate a crash after raw and rejects were written but before the ledger was.
    storage.remove_own_folder(spark, storage.load_folder(store.ledger_dir, key))
    assert store.loaded().count() == 0 and store.rejects().count() == 0
    _, appended = I.ingest_responses(store, responses, LOAD_TIME)
    parsed = I.parse_replies(responses)
    expected = I.flatten_observations(parsed).count()
    assert appended.count() == expected
    assert store.loaded().count() == expected == store.loaded().select("id").distinct().count()
    assert store.rejects().count() == I.reject_responses(parsed).count()


def test_new_replies_get_ids_above_previous_load(spark, folder, store):
    responses = tables.responses_table(spark, folder)
    median = responses.agg(F.median("response_id")).first()[0]
    _, first = I.ingest_responses(store, responses.where(F.col("response_id") < median), LOAD_TIME)
    _, second = I.ingest_responses(store, responses, LOAD_TIME + dt.timedelta(minutes=5))
    assert second.agg(F.min("id")).first()[0] > first.agg(F.max("id")).first()[0]
    assert first.join(second, "response_id").count() == 0


def test_load_and_refresh_counts_and_publishes(spark, folder, store):
    responses = tables.responses_table(spark, folder)
    counts = {r.table_name: r.row_count for r in PL.load_and_refresh(store, responses, LOAD_TIME).collect()}
    parsed = I.parse_replies(responses)
    raw_before = tables.raw_table(spark, folder).count()
    assert counts["raw_weather"] == raw_before + I.flatten_observations(parsed).count()
    assert counts["rejects"] == I.reject_responses(parsed).count()
    staged = M.stage_observations(store.raw())
    assert counts["current_weather"] == M.current_weather(staged).count()
    assert counts["daily_summary"] == M.daily_summary(staged).count()
    assert counts["weather_trends"] == counts["raw_weather"]
    assert counts["air_quality"] == M.air_quality(staged).count()
    published = spark.table("mart_current_weather")
    assert published.exceptAll(M.current_weather(staged)).count() == 0
    assert spark.catalog.tableExists(PL.STAGING_VIEW)
    # A second run over the same replies appends nothing and republishes the same marts.
    again = {r.table_name: r.row_count for r in PL.load_and_refresh(store, responses, LOAD_TIME).collect()}
    assert again["raw_weather"] == counts["raw_weather"] and again["rejects"] == 0


def test_fallback_is_off_by_default_and_flags_substitutions(spark, folder):
    responses = tables.responses_table(spark, folder)
    off = I.apply_fallback(responses)
    assert off.where("is_fallback").count() == 0
    stand_in = '{"location": {}, "current": {}}'
    on = I.apply_fallback(responses, stand_in)
    failed = I.classify_responses(responses).where(F.col("outcome") != "success").count()
    assert on.where("is_fallback").count() == failed
    assert on.where("is_fallback AND body <> '" + stand_in + "'").count() == 0


def test_fallback_job_substitutes_unless_switched_off(spark, folder):
    outcome = {r.response_id: r.outcome for r in jobs.classify_responses(spark, folder).collect()}
    bodies = {r.response_id: r.body for r in tables.responses_table(spark, folder).collect()}
    failed = {i for i, o in outcome.items() if o in ("api_error", "http_failure")}
    stand_in = '{"location":{"name":"New York"},"current":{}}'
    want = {i: (i in failed, stand_in if i in failed else bodies[i]) for i in outcome}
    assert failed and {r.response_id: (r.is_fallback, r.body) for r in jobs.apply_fallback(spark, folder).collect()} == want
    off = {r.response_id: (r.is_fallback, r.body) for r in jobs.apply_fallback(spark, folder, None).collect()}
    assert off == {i: (False, bodies[i]) for i in outcome}
