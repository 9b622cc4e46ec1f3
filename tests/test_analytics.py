"""Queries without a SQL statement of their result, checked against brute-force versions,
exact counts within stated tolerances, or properties."""

import collections
import datetime as dt
import math
import unicodedata

import pytest
from pyspark.sql import functions as F

from skyfold import jobs, schemas
from skyfold.operators.sequence import with_nearest_present, with_nearest_present_around, with_previous
from skyfold.plans import analytics, dashboard, locations, marts
from skyfold.sources import tables
from tests import brute_loader
from tests.helpers import data_dir, duck


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="module")
def raw_rows(spark, odd):
    return tables.raw_table(spark, odd).collect()


def _fold(s):
    return unicodedata.normalize("NFC", s).strip().lower()


def test_city_name_variants_brute_force(spark, odd, raw_rows):
    variants = collections.defaultdict(set)
    rows = collections.Counter()
    for r in raw_rows:
        if r.city is not None:
            variants[_fold(r.city)].add(r.city)
            rows[_fold(r.city)] += 1
    want = {k: (len(v), rows[k]) for k, v in variants.items() if len(v) >= 2}
    got = {r.normalized: (r.n_variants, r.n_rows) for r in jobs.city_name_variants(spark, odd).collect()}
    assert got == want
    assert want, "the odd tables should contain name variants"


def test_duplicate_locations_brute_force(spark, odd):
    locs = tables.locations_table(spark, odd).collect()
    ids = collections.defaultdict(list)
    for r in locs:
        ids[_fold(r.query)].append(r.location_id)
    want = {k: (len(v), sorted(v)) for k, v in ids.items() if len(v) >= 2}
    got = {r.normalized: (r.n_ids, list(r.location_ids)) for r in jobs.duplicate_locations(spark, odd).collect()}
    assert got == want


def _clip(values):
    kept, rounds = list(values), 0
    while True:
        m = sum(kept) / len(kept)
        s = math.sqrt(sum((x - m) ** 2 for x in kept) / len(kept))
        if s == 0:
            return m, len(kept), rounds
        nxt = [x for x in kept if abs(x - m) <= 3 * s]
        if len(nxt) == len(kept):
            return m, len(kept), rounds
        kept, rounds = nxt, rounds + 1


def test_sigma_clipping_brute_force(spark, odd, raw_rows):
    groups = collections.defaultdict(list)
    for r in raw_rows:
        if r.temperature is not None and r.inserted_at is not None:
            groups[(r.city, r.inserted_at.date())].append(r.temperature)
    got = {(r.city, r.weather_date): r for r in jobs.sigma_clipped_daily_means(spark, odd).collect()}
    assert len(got) == len(groups)
    for key, values in groups.items():
        m, n_kept, rounds = _clip(values)
        r = got[key]
        assert r.clipped_mean == pytest.approx(m, rel=1e-9, abs=1e-9)
        assert (r.n_kept, r.n_removed, r.rounds) == (n_kept, len(values) - n_kept, rounds)


def test_clipping_removes_planted_outlier(spark):
    # Made-up readings: one city-day of steady temperatures with one wild value.
    rows = [(i, "X", f"2025-01-01 {i % 24:02d}:00:00", 10.0 + (i % 3) * 0.1) for i in range(1, 40)]
    rows.append((99, "X", "2025-01-01 12:30:00", 80.0))
    df = spark.createDataFrame(rows, "id long, city string, inserted_at string, temperature double").select(
        "id", "city", F.col("inserted_at").cast("timestamp_ntz").alias("inserted_at"), "temperature"
    )
    r = analytics.sigma_clipped_daily_means(df).first()
    assert (r.n_removed, r.rounds) == (1, 1)
    assert r.clipped_mean == pytest.approx(10.1, abs=0.01)


def test_approx_distinct_cities_within_five_percent(spark, odd, raw_rows):
    exact = collections.defaultdict(set)
    for r in raw_rows:
        d = r.inserted_at.date() if r.inserted_at is not None else None
        if r.city is not None:
            exact[d].add(r.city)
        else:
            exact.setdefault(d, set())
    got = {r.weather_date: r.n_cities for r in jobs.approx_distinct_cities_per_day(spark, odd).collect()}
    assert set(got) == set(exact)
    within = sum(1 for d, s in exact.items() if abs(got[d] - len(s)) <= 0.05 * max(len(s), 1))
    assert within >= 0.95 * len(exact)


def test_approx_quantiles_within_one_percent_of_rank(spark, odd, raw_rows):
    values = collections.defaultdict(list)
    for r in raw_rows:
        if r.pm2_5 is not None and not math.isnan(r.pm2_5):
            values[r.city].append(r.pm2_5)
    got = {r.city: r for r in jobs.approx_pm2_5_quantiles(spark, odd).collect()}
    assert set(got) == set(values)
    for city, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[city].n_values == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            v = got[city][col]
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (city, col)


def test_approx_top_cities_covers_heavy_hitters(spark, odd, raw_rows):
    counts = collections.Counter(r.city for r in raw_rows if r.city is not None)
    total = len(raw_rows)
    got = {r.city: r.n_estimate for r in jobs.approx_top_cities(spark, odd).collect()}
    assert len(got) <= 10
    heavy = [c for c, n in counts.items() if n > 0.01 * total]
    for c in sorted(heavy, key=lambda c: -counts[c])[:10]:
        assert c in got
        assert abs(got[c] - counts[c]) <= 0.01 * total


def test_observation_sample_is_reproducible_and_in_bounds(spark):
    folder = data_dir("sf0.01")
    a = jobs.observation_sample(spark, folder)
    b = jobs.observation_sample(spark, folder)
    assert sorted(r.id for r in a.collect()) == sorted(r.id for r in b.collect())
    per_city = collections.Counter(r.city for r in a.collect())
    sizes = collections.Counter(r.city for r in tables.raw_table(spark, folder).select("city").collect())
    f = 0.01
    for city, n in sizes.items():
        bound = n * f + 4 * math.sqrt(n * f * (1 - f)) + 1
        assert abs(per_city.get(city, 0) - n * f) <= bound - n * f + 1e-9 or per_city.get(city, 0) <= bound


def test_dashboard_metrics_against_sql(spark, odd):
    specs = [r.asDict(recursive=True) for r in tables.chart_specs_table(spark, odd).collect()]
    got = collections.defaultdict(list)
    for r in jobs.dashboard_metrics(spark, odd).collect():
        got[r.chart_id].append((r.label, tuple(r.group_values), r.value))
    con = duck(odd)
    views = {
        "current_weather": marts.CURRENT_WEATHER_SQL,
        "daily_summary": marts.DAILY_SUMMARY_SQL,
        "weather_trends": marts.WEATHER_TRENDS_SQL,
        "air_quality": marts.AIR_QUALITY_SQL,
    }
    for spec in specs:
        ds = views[spec["dataset"]]
        cols = con.sql(f"SELECT * FROM ({ds}) LIMIT 0").description
        types = {c[0]: str(c[1]) for c in cols}
        where = []
        for f in spec["filters"] or []:
            op = "=" if f["op"] == "==" else f["op"]
            where.append(f"{f['column']} {op} TRY_CAST('{f['value']}' AS {types[f['column']]})")
        group = spec["group_by"] or []
        agg = spec["aggregate"].upper()
        metric = f"CAST({agg}({spec['metric_column']}) AS DOUBLE)"
        keys = ", ".join(f"CAST({g} AS VARCHAR)" for g in group)
        sql = (f"SELECT {('[' + keys + ']') if group else '[]::VARCHAR[]'} AS gv, {metric} AS v FROM ({ds})"
               + (f" WHERE {' AND '.join(where)}" if where else "")
               + (f" GROUP BY {', '.join(group)}" if group else ""))
        rows = con.sql(sql).fetchall()
        rows.sort(key=lambda r: (r[1] is not None, -(r[1] or 0), [(x is not None, x) for x in r[0]]))
        if spec["row_limit"] is not None:
            rows = rows[: spec["row_limit"]]
        label = spec["label"] or f"{agg}({spec['metric_column']})"
        def order(row):
            return (row[0], [(x is not None, x or "") for x in row[1]])

        want = sorted(((label, tuple(r[0]), r[1]) for r in rows), key=order)
        mine = sorted(got[spec["chart_id"]], key=order)
        assert [(a[0], a[1]) for a in mine] == [(w[0], w[1]) for w in want], spec["chart_id"]
        for a, w in zip(mine, want):
            assert (a[2] is None and w[2] is None) or a[2] == pytest.approx(w[2], rel=1e-9)


def test_response_reports_match_brute_force(spark, odd):
    resp = tables.responses_table(spark, odd).collect()
    loaded = brute_loader.load((r.response_id, r.http_status, r.body) for r in resp)
    first = {}
    for r in resp:
        first.setdefault(r.response_id, r)
    want_counts = collections.Counter((first[rid].load_id, out) for rid, (out, _) in loaded.items())
    got_counts = {(r.load_id, r.outcome): r.n_responses for r in jobs.response_outcome_counts(spark, odd).collect()}
    assert got_counts == dict(want_counts)
    health = {r.location_id: r for r in jobs.location_fetch_health(spark, odd).collect()}
    for loc in tables.locations_table(spark, odd).collect():
        mine = [rid for rid, r in first.items() if r.location_id == loc.location_id]
        ok = [rid for rid in mine if loaded[rid][0] == "loaded"]
        h = health[loc.location_id]
        assert (h.n_requests, h.n_loaded, h.n_failed) == (len(mine), len(ok), len(mine) - len(ok))
        want_last = max((first[rid].requested_at for rid in ok), default=None)
        assert h.last_loaded_at == want_last
    expected_city = {r.location_id: r.city for r in tables.locations_table(spark, odd).collect()}
    want_mismatch = set()
    for rid, (out, values) in loaded.items():
        e = expected_city.get(first[rid].location_id)
        if out == "loaded" and e is not None and values["city"] is not None and e != values["city"]:
            want_mismatch.add(rid)
    assert {r.response_id for r in jobs.location_name_mismatches(spark, odd).collect()} == want_mismatch


def test_profile_payload_keys_brute_force(spark, odd):
    import json

    seen, counts = set(), collections.Counter()
    for r in tables.responses_table(spark, odd).collect():
        if r.response_id in seen:
            continue
        seen.add(r.response_id)
        try:
            doc = json.loads(r.body) if r.body is not None else None
        except ValueError:
            continue
        if isinstance(doc, dict):
            counts.update(doc.keys())
    counts.setdefault("forecast", 0)
    got = {r.key: r.n_payloads for r in jobs.profile_payload_keys(spark, odd).collect()}
    assert got == dict(counts)


# ------------------------------------------------------------ skew-safe sequence helpers

def _series(spark):
    # Made-up series: two cities, a NULL city, ties in time, NULL times, values with NULLs.
    rows = []
    for i in range(1, 120):
        city = ["P", "Q", None][i % 3]
        hour = (i * 7) % 50
        ts = None if i % 17 == 0 else f"2025-02-{1 + hour // 24:02d} {hour % 24:02d}:00:00"
        value = None if i % 5 == 0 else float(i)
        rows.append((i, city, ts, value))
    return spark.createDataFrame(rows, "id long, city string, ts string, v double").select(
        "id", "city", F.col("ts").cast("timestamp_ntz").alias("ts"), "v"
    )


def _python_order(rows):
    return sorted(rows, key=lambda r: (r.city is None, r.city or "", r.ts is None, r.ts or 0, r.id))


def test_with_previous_equals_plain_lag(spark):
    df = _series(spark)
    for bucket in ("hour", "day"):
        got = {r.id: r.prev_v for r in with_previous(df, ["city"], "ts", "id", ["v"], bucket=bucket).collect()}
        want, last = {}, {}
        for r in _python_order(df.collect()):
            key = r.city
            want[r.id] = last[key].v if key in last else None
            last[key] = r
        assert got == want


def test_with_nearest_present_before_and_after(spark):
    df = _series(spark)
    value = F.when(F.col("v").isNotNull(), F.struct(F.col("v").alias("v")))
    before = {r.id: (r.b.v if r.b else None) for r in
              with_nearest_present(df, ["city"], "ts", "id", value, "b", "before", bucket="hour").collect()}
    after = {r.id: (r.a.v if r.a else None) for r in
             with_nearest_present(df, ["city"], "ts", "id", value, "a", "after", bucket="hour").collect()}
    around = {r.id: ((r.b.v if r.b else None), (r.a.v if r.a else None)) for r in
              with_nearest_present_around(df, ["city"], "ts", "id", value, "b", "a", bucket="hour").collect()}
    assert around == {i: (before[i], after[i]) for i in before}
    ordered = _python_order(df.collect())
    by_city = collections.defaultdict(list)
    for r in ordered:
        by_city[r.city].append(r)
    for rows in by_city.values():
        for i, r in enumerate(rows):
            prior = [x.v for x in rows[:i] if x.v is not None]
            later = [x.v for x in rows[i + 1:] if x.v is not None]
            assert before[r.id] == (prior[-1] if prior else None)
            assert after[r.id] == (later[0] if later else None)


def test_pollution_episode_rows_partition_unhealthy_readings(spark, odd):
    staged = marts.stage_observations(tables.raw_table(spark, odd))
    episodes = analytics.pollution_episodes(staged)
    unhealthy = marts.pollutant_readings(staged).where(
        F.col("inserted_at").isNotNull() & F.col("us_epa_index").between(4, 6)
    )
    assert episodes.agg(F.sum("n_readings")).first()[0] == unhealthy.count()


def test_metric_query_empty_group_gives_one_row(spark):
    df = spark.createDataFrame([], "x double, g string")
    out = dashboard.metric_query(df, "SUM", "x").collect()
    assert len(out) == 1 and out[0].value is None and list(out[0].group_values) == []
    out = dashboard.metric_query(df, "COUNT", "x").collect()
    assert out[0].value == 0.0


def test_poll_plan_keeps_query_text_exactly(spark, odd):
    plan = {r.location_id: r.query for r in locations.poll_plan(tables.locations_table(spark, odd)).collect()}
    for r in tables.locations_table(spark, odd).collect():
        if r.active:
            assert plan[r.location_id] == r.query
        else:
            assert r.location_id not in plan


def test_interpolation_fills_between_neighbours(spark):
    # Made-up readings: a gap at 01:00 between 10.0 at 00:00 and 14.0 at 02:00.
    rows = [(1, "X", "2025-01-01 00:00:00", 10.0), (2, "X", "2025-01-01 01:00:00", None),
            (3, "X", "2025-01-01 02:00:00", 14.0), (4, "X", "2025-01-01 03:00:00", None),
            (5, "X", None, 99.0), (6, "X", None, None)]  # without a load time: kept, but no neighbours
    df = spark.createDataFrame(rows, "id long, city string, t string, temperature double").select(
        "id", "city", F.col("t").cast("timestamp_ntz").alias("inserted_at"), "temperature"
    )
    got = {r.id: (r.temperature, r.was_filled) for r in analytics.fill_missing_temperature(df).collect()}
    assert got == {1: (10.0, False), 2: (12.0, True), 3: (14.0, False), 4: (None, False), 5: (99.0, False), 6: (None, False)}


def test_schemas_have_expected_widths():
    assert len(schemas.RAW_COLUMNS) == 41
    assert len(schemas.STAGED_COLUMNS) == 35
    assert len(schemas.PAYLOAD_COLUMNS) == 39


def test_poll_coverage_brute_force(spark, odd):
    resp = tables.responses_table(spark, odd).collect()
    outcome = {rid: out for rid, (out, _) in brute_loader.load((r.response_id, r.http_status, r.body) for r in resp).items()}
    places = tables.locations_table(spark, odd).collect()
    minutes = {r.location_id: r.poll_minutes for r in places}
    first = {}
    for r in resp:
        first.setdefault(r.response_id, r)
    want = collections.defaultdict(lambda: [0, 0])
    for rid, r in first.items():
        if r.location_id in minutes:
            key = (r.location_id, r.requested_at.date())
            want[key][0] += 1
            want[key][1] += outcome[rid] == "loaded"
    days = sorted({r.requested_at.date() for r in resp})
    for p in places:
        day = max(days[0], p.added_at.date()) if p.added_at else days[0]
        while p.active and day <= days[-1]:
            want[p.location_id, day]  # a day without replies counts as zero
            day += dt.timedelta(days=1)
    got = {(r.location_id, r.request_date): r for r in jobs.poll_coverage(spark, odd).collect()}
    assert set(got) == set(want)
    for key, (n, ok) in want.items():
        r = got[key]
        assert (r.n_requests, r.n_loaded) == (n, ok)
        m = minutes[key[0]]
        if m:
            assert r.coverage == pytest.approx(ok / (1440.0 / m))
