"""Drained streams equal the batch results: one file per trigger, after a restart from the
checkpoint, after a replayed file, and with rows that arrive after newer ones."""

import collections
import datetime as dt
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from skyfold import schemas
from skyfold.plans import ingest as I
from skyfold.plans import marts as M
from skyfold.sources import tables
from skyfold.streaming import observations as SO
from skyfold.streaming import replies as SR
from tests.helpers import data_dir, rows_of_spark, assert_same_rows



def _split_to_files(spark, df, out_dir, parts=3):
    """Write ``df`` as ``parts`` parquet files, split by id so later files carry rows with
    older load times than earlier ones (late arrivals)."""
    os.makedirs(out_dir, exist_ok=True)
    bounds = df.approxQuantile("id", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    staging = tempfile.mkdtemp(prefix="skyfold-split-")
    names = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("id") >= edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("id") < edges[i + 1])
        part_dir = os.path.join(staging, f"p{i}")
        df.where(cond).coalesce(1).write.parquet(part_dir)
        names.append(glob.glob(os.path.join(part_dir, "*.parquet"))[0])
    return names


def _deliver(files, source_dir, which):
    os.makedirs(source_dir, exist_ok=True)
    for i in which:
        shutil.copy(files[i], os.path.join(source_dir, f"part-{i}.parquet"))


@pytest.fixture(scope="module")
def raw(spark):
    return tables.raw_table(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def files(spark, raw):
    return _split_to_files(spark, raw, tempfile.mkdtemp(prefix="skyfold-parts-"))


def _run(start, spark, source, root, **kw):
    q = start(spark, source, root, max_files_per_trigger=1, **kw)
    if isinstance(q, list):
        for x in q:
            x.awaitTermination()
    else:
        q.awaitTermination()


def _drain_with_restart_and_replay(spark, files, start):
    """Deliver file 0, drain; deliver 1 and 2, restart from the checkpoint and drain;
    re-deliver file 0 under its name and file 1 under another, and drain again."""
    base = tempfile.mkdtemp(prefix="skyfold-stream-")
    source, root = os.path.join(base, "in"), os.path.join(base, "out")
    _deliver(files, source, [0])
    _run(start, spark, source, root)
    _deliver(files, source, [1, 2])
    _run(start, spark, source, root)
    _deliver(files, source, [0])
    shutil.copy(files[1], os.path.join(source, "part-1-again.parquet"))
    _run(start, spark, source, root)
    return root


def _same(df, expected):
    assert_same_rows(rows_of_spark(df), rows_of_spark(expected))


def test_current_weather_stream(spark, raw, files):
    root = _drain_with_restart_and_replay(spark, files, SO.start_current_weather)
    batch = M.current_weather(M.stage_observations(raw)).select(*SO.CURRENT_STREAM_SCHEMA.fieldNames())
    _same(SO.read_current_weather(spark, root), batch)


def test_daily_summary_stream(spark, raw, files):
    root = _drain_with_restart_and_replay(spark, files, SO.start_daily_summary)
    batch = M.daily_summary(M.stage_observations(raw)).select(*SO.DAILY_STREAM_SCHEMA.fieldNames())
    _same(SO.read_daily_summary(spark, root), batch)


def test_air_quality_stream(spark, raw, files):
    root = _drain_with_restart_and_replay(spark, files, SO.start_air_quality)
    batch = M.air_quality(M.stage_observations(raw)).select(*SO.AIR_STREAM_SCHEMA.fieldNames())
    _same(SO.read_air_quality(spark, root), batch)


def test_weather_trends_stream(spark, raw, files):
    root = _drain_with_restart_and_replay(spark, files, SO.start_weather_trends)
    batch = M.weather_trends(M.stage_observations(raw), with_id=True).select(*SO.TREND_STREAM_SCHEMA.fieldNames())
    _same(SO.read_weather_trends(spark, root), batch)


def test_pollution_episode_stream_matches_brute_force(spark, raw, files):
    root = _drain_with_restart_and_replay(spark, files, SO.start_pollution_episodes)
    readings = collections.defaultdict(list)
    for r in SO.unhealthy_readings(raw).collect():
        readings[r.city].append((r.inserted_at, r.us_epa_index))
    want = []
    for city, rs in readings.items():
        rs.sort()
        start, last, n, top = rs[0][0], rs[0][0], 1, rs[0][1]
        for t, e in rs[1:]:
            if t - last > dt.timedelta(hours=3):
                want.append((city, start, last, n, top))
                start, n, top = t, 0, e
            last, n, top = t, n + 1, max(top, e)
        want.append((city, start, last, n, top))
    got = [tuple(r) for r in SO.read_pollution_episodes(spark, root).collect()]
    assert sorted(got) == sorted(want)


def test_deduplicate_stream(spark, raw, files):
    root = _drain_with_restart_and_replay(spark, files, SO.start_deduplicate_observations)
    keyed = F.col("city").isNotNull() & F.col("local_time").isNotNull()
    first = raw.where(keyed).groupBy("city", "local_time").agg(F.min("id").alias("id"))
    expected = raw.join(first, ["city", "local_time", "id"]).unionByName(raw.where(~keyed), allowMissingColumns=True)
    _same(SO.read_deduplicated(spark, root), expected.select("id", "city", "local_time", "inserted_at"))


def test_dashboard_kpis_from_streams(spark, raw, files):
    base = tempfile.mkdtemp(prefix="skyfold-kpi-")
    source, root = os.path.join(base, "in"), os.path.join(base, "out")
    _deliver(files, source, [0, 1, 2])
    _run(SO.start_current_weather, spark, source, root)
    _run(SO.start_air_quality, spark, source, root)
    staged = M.stage_observations(raw)
    current, air = M.current_weather(staged), M.air_quality(staged)
    got = SO.dashboard_kpis(spark, root).first()
    assert got.total_humidity == current.agg(F.sum("humidity")).first()[0]
    assert got.total_wind_speed == pytest.approx(current.agg(F.sum("wind_speed")).first()[0])
    assert got.mean_epa_index == pytest.approx(air.agg(F.avg("latest_us_epa_index")).first()[0])
    assert got.mean_pm2_5 == pytest.approx(air.agg(F.avg("latest_pm2_5")).first()[0])


def test_a_late_row_rewrites_itself_and_its_successor(spark, raw):
    city = raw.where("city is not null and inserted_at is not null").groupBy("city").count().orderBy(F.desc("count")).first().city
    rows = raw.where(F.col("city") == city).select(*SO.TREND_INPUT)
    ordered = [r.id for r in rows.orderBy(F.col("inserted_at").asc_nulls_last(), "id").collect()]
    late = ordered[len(ordered) // 2]
    written = SO.trends_for_batch(rows.where(F.col("id") != late), rows.where(F.col("id") == late))
    assert {r.id for r in written.collect()} == set(ordered[len(ordered) // 2 :][:2])


def test_hourly_counts_are_exact_for_closed_hours(spark, raw, files):
    base = tempfile.mkdtemp(prefix="skyfold-hourly-")
    source, root = os.path.join(base, "in"), os.path.join(base, "out")
    _deliver(files, source, [0, 1, 2])
    SO.start_hourly_counts(spark, source, root).awaitTermination()  # one micro-batch, so no row is late
    got = {(r.city, r.hour_start): r.n_observations for r in SO.read_hourly_counts(spark, root).collect()}
    exact = collections.Counter(
        (r.city, r.inserted_at.replace(minute=0, second=0, microsecond=0))
        for r in raw.select("city", "inserted_at").collect() if r.inserted_at is not None
    )
    closed = max(hour for _, hour in exact) - dt.timedelta(hours=3)
    assert got
    assert all(exact[key] == n for key, n in got.items())
    assert {key for key in exact if key[1] <= closed} <= set(got)


def test_stream_ingest_equals_batch_ingest(spark):
    folder = data_dir("sf0.001")
    responses = tables.responses_table(spark, folder)
    parts = _split_to_files(spark, responses.withColumnRenamed("response_id", "id"),
                            tempfile.mkdtemp(prefix="skyfold-rparts-"))
    base = tempfile.mkdtemp(prefix="skyfold-ingest-")
    source = os.path.join(base, "in")
    renamed = []
    for p in parts:
        df = spark.read.parquet(p).withColumnRenamed("id", "response_id").select(*schemas.RESPONSES_SCHEMA.fieldNames())
        out = p + ".renamed"
        df.coalesce(1).write.parquet(out)
        renamed.append(glob.glob(os.path.join(out, "*.parquet"))[0])
    store = I.RawStore(spark, os.path.join(base, "store"), history=tables.raw_table(spark, folder))
    _deliver(renamed, source, [0])
    SR.start_ingest(store, source, max_files_per_trigger=1).awaitTermination()
    _deliver(renamed, source, [1, 2])
    SR.start_ingest(store, source, max_files_per_trigger=1).awaitTermination()
    _deliver(renamed, source, [1])
    SR.start_ingest(store, source, max_files_per_trigger=1).awaitTermination()
    appended = SR.appended_rows(store)
    flat = I.flatten_observations(I.parse_replies(responses))
    assert appended.count() == flat.count()
    assert appended.select("response_id", *schemas.PAYLOAD_COLUMNS).exceptAll(flat).count() == 0
    ids = [r.id for r in appended.select("id").collect()]
    assert len(set(ids)) == len(ids)
    assert min(ids) > tables.raw_table(spark, folder).agg(F.max("id")).first()[0]
    assert store.rejects().count() == I.reject_responses(I.parse_replies(responses)).count()


def test_weather_trends_stream_in_time_order(spark, raw):
    # Files split by load time, so later micro-batches only need recent days of history.
    base = tempfile.mkdtemp(prefix="skyfold-trends-time-")
    staging = tempfile.mkdtemp(prefix="skyfold-split-time-")
    cuts = ["2025-03-20", "2025-04-20", "2025-05-10"]
    edges = [None] + cuts + [None]
    files = []
    for i in range(len(edges) - 1):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("inserted_at") >= F.lit(edges[i]).cast("timestamp_ntz"))
        if edges[i + 1] is not None:
            cond = cond & (F.col("inserted_at") < F.lit(edges[i + 1]).cast("timestamp_ntz"))
        if i == len(edges) - 2:
            cond = cond | F.col("inserted_at").isNull()
        part = os.path.join(staging, f"p{i}")
        raw.where(cond).coalesce(1).write.parquet(part)
        files.append(glob.glob(os.path.join(part, "*.parquet"))[0])
    source, root = os.path.join(base, "in"), os.path.join(base, "out")
    _deliver(files, source, range(len(files)))
    _run(SO.start_weather_trends, spark, source, root)
    batch = M.weather_trends(M.stage_observations(raw), with_id=True).select(*SO.TREND_STREAM_SCHEMA.fieldNames())
    _same(SO.read_weather_trends(spark, root), batch)


def test_rejects_by_reason_counts_each_reply_once(spark):
    folder = data_dir("sf0.001")
    responses = tables.responses_table(spark, folder)
    base = tempfile.mkdtemp(prefix="skyfold-rejects-")
    source, root = os.path.join(base, "in"), os.path.join(base, "out")
    staging = os.path.join(base, "parts")
    responses.coalesce(1).write.parquet(staging)
    part = glob.glob(os.path.join(staging, "*.parquet"))[0]
    os.makedirs(source)
    shutil.copy(part, os.path.join(source, "a.parquet"))
    SR.start_rejects_by_reason(spark, source, root, max_files_per_trigger=1).awaitTermination()
    # The same replies landed again under another file name.
    shutil.copy(part, os.path.join(source, "b.parquet"))
    SR.start_rejects_by_reason(spark, source, root, max_files_per_trigger=1).awaitTermination()
    got = {r.outcome: r.n_rejects for r in SR.read_rejects_by_reason(spark, root).collect()}
    want = {r.outcome: r["count"] for r in
            I.reject_responses(I.parse_replies(responses)).groupBy("outcome").count().collect()}
    assert got == want


def _split_by_time(raw, cuts):
    staging = tempfile.mkdtemp(prefix="skyfold-split-time-")
    edges = [None] + cuts + [None]
    files = []
    for i in range(len(edges) - 1):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("inserted_at") >= F.lit(edges[i]).cast("timestamp_ntz"))
        if edges[i + 1] is not None:
            cond = cond & (F.col("inserted_at") < F.lit(edges[i + 1]).cast("timestamp_ntz"))
        if i == len(edges) - 2:
            cond = cond | F.col("inserted_at").isNull()
        part = os.path.join(staging, f"p{i}")
        raw.where(cond).coalesce(1).write.parquet(part)
        files.append(glob.glob(os.path.join(part, "*.parquet"))[0])
    return files


def _episodes_brute_force(raw):
    readings = collections.defaultdict(list)
    for r in SO.unhealthy_readings(raw).collect():
        readings[r.city].append((r.inserted_at, r.us_epa_index))
    want = []
    for city, rs in readings.items():
        rs.sort()
        start, last, n, top = rs[0][0], rs[0][0], 1, rs[0][1]
        for t, e in rs[1:]:
            if t - last > dt.timedelta(hours=3):
                want.append((city, start, last, n, top))
                start, n, top = t, 0, e
            last, n, top = t, n + 1, max(top, e)
        want.append((city, start, last, n, top))
    return sorted(want)


def test_episode_stream_with_days_arriving_out_of_order(spark):
    raw = tables.raw_table(spark, data_dir("sf0.01"))
    files = _split_by_time(raw, ["2025-03-25", "2025-04-15", "2025-05-05"])
    base = tempfile.mkdtemp(prefix="skyfold-episodes-order-")
    source, root = os.path.join(base, "in"), os.path.join(base, "out")
    for i in (0, 2, 1, 3):
        _deliver(files, source, [i])
        _run(SO.start_pollution_episodes, spark, source, root)
    got = sorted(tuple(r) for r in SO.read_pollution_episodes(spark, root).collect())
    assert got == _episodes_brute_force(raw)
