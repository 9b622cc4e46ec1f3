"""Nearest places, quota use and lineage against hand-made rows and brute force."""

import datetime as dt
import math
import random
import tempfile
from collections import defaultdict

from skyfold import schemas
from skyfold.operators.nearest import nearest_places
from skyfold.plans import ingest as I
from skyfold.plans import lineage
from skyfold.plans import marts as M
from skyfold.plans import pipeline as PL
from skyfold.plans.locations import monthly_quota_use
from skyfold.sources import tables
from tests.helpers import data_dir, norm


def km(a, b):
    (lat1, lon1), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def check_nearest(spark, points, places):
    asked = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id int, latitude double, longitude double")
    held = spark.createDataFrame([(name, *p) for name, p in places.items()], "name string, latitude double, longitude double")
    found = {r["id"]: r for r in nearest_places(asked, held).collect()}
    assert len(found) == len(points)
    for i, point in enumerate(points):
        least = min(km(point, p) for p in places.values())
        tied = [name for name, p in places.items() if km(point, p) <= least + 1e-9]
        assert abs(found[i]["distance_km"] - least) < 1e-6, (point, found[i])
        assert found[i]["nearest"] == min(tied)
        assert (found[i]["latitude"], found[i]["longitude"]) == point


def test_nearest_places_equal_brute_force(spark):
    rng = random.Random(1)
    somewhere = lambda: (math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180))
    places = {f"p{i}": somewhere() for i in range(300)}
    places |= {f"q{i}": (51 + rng.random() / 100, 0.1 + rng.random() / 100) for i in range(200)}  # a dense town
    check_nearest(spark, [somewhere() for _ in range(300)] + [(51.005, 0.105), places["p7"]], places)


def test_nearest_place_is_found_however_far_and_across_the_180th_meridian(spark):
    places = {"b": (10.0, 179.5), "a": (10.0, 179.5), "c": (10.0, -180.0), "south": (-90.0, 12.0), "z": (0.0, 90.0), "y": (0.0, 92.0)}
    check_nearest(spark, [(10.0, -179.9), (10.0, 180.0), (10.0, 179.5), (-90.0, -50.0), (0.0, 91.0), (60.0, -90.0)], places)
    check_nearest(spark, [(10.0, 20.0), (-80.0, 1.0)], {"only": (-10.0, -160.0)})


def test_nearest_air_quality_of_places_with_and_without_a_position(spark):
    nan = float("nan")
    current = [("Ash", 1.0, 1.0), ("Birch", 1.0, 2.0), ("Cedar", 0.0, 0.0), ("Dale", nan, 1.0), ("Elm", 91.0, 1.0), (None, 5.0, 5.0), ("Fir", 1.0, 1.9)]
    air = [("Birch", 7.5, 2, "Moderate", dt.datetime(2025, 4, 1)), ("Cedar", 1.0, 1, "Good", None), (None, 2.0, 1, "Good", None)]
    current = spark.createDataFrame(current, "city string, latitude double, longitude double")
    air = spark.createDataFrame(air, "city string, latest_pm2_5 double, latest_us_epa_index int, air_quality_status string, last_measurement_time timestamp_ntz")
    found = {r["city"]: tuple(r)[1:] for r in M.nearest_air_quality(current, air).collect()}
    assert set(found) == {"Ash", "Dale", "Elm", "Fir"}
    for city, lon in (("Ash", 1.0), ("Fir", 1.9)):
        assert found[city][0] == "Birch" and abs(found[city][1] - km((1.0, lon), (1.0, 2.0))) < 1e-6
        assert found[city][2:] == (7.5, 2, "Moderate", dt.datetime(2025, 4, 1))
    assert found["Dale"] == found["Elm"] == (None,) * 6
    nowhere = M.nearest_air_quality(current, air.where("city = 'Cedar'"))
    assert {tuple(r)[1:] for r in nowhere.collect()} == {(None,) * 6}


def test_monthly_quota_counts_each_request_once(spark):
    start = dt.datetime(2025, 3, 30)
    rows = [(i, start + dt.timedelta(minutes=20 * (i // 3), microseconds=i % 2)) for i in range(600)]
    rows += [(1000 + i, dt.datetime(2025, 5, 2, 8, 0, 0, i // 5)) for i in range(100)]  # within a millisecond
    replies = spark.createDataFrame(rows + rows[::2], "response_id long, requested_at timestamp_ntz")
    months = defaultdict(list)
    for _, at in rows:
        months[at.date().replace(day=1)].append(at)
    for quota in (1, 7, 100, 101):
        expected = {m: (len(t), sorted(t)[quota - 1] if len(t) >= quota else None, max(0, len(t) - quota)) for m, t in months.items()}
        assert {r[0]: tuple(r)[1:] for r in monthly_quota_use(replies, quota).collect()} == expected


def test_mart_rows_are_traced_to_the_reply_with_their_values(spark):
    folder = data_dir("sf0.001")
    responses = tables.responses_table(spark, folder)
    store = I.RawStore(spark, tempfile.mkdtemp(prefix="skyfold-store-"), history=tables.raw_table(spark, folder))
    load, marts = PL.refresh(store, responses, dt.datetime(2025, 7, 1))
    traced = {(r["table_name"], r["city"]): r for r in lineage.trace_mart_rows(store, load, responses).collect()}
    flat = {r["response_id"]: r for r in I.flatten_observations(I.parse_replies(responses)).collect()}
    keys = {r["response_id"]: (r["load_id"], r["location_id"], r["requested_at"]) for r in responses.collect()}
    polluted = {r["city"] for r in flat.values() if any(r[c] is not None for c in schemas.POLLUTANTS)}
    unordered = {r["city"] for r in store.history.where("inserted_at is null").collect()}  # count as newest
    n = 0
    for table, cities, prefix, columns in (
        ("current_weather", {r["city"] for r in flat.values()}, "", ["temperature", "humidity", "wind_dir", "latitude"]),
        ("air_quality", polluted, "latest_", schemas.AIR_COLUMNS),
    ):
        for row in marts[table].collect():
            n += 1
            source = traced[table, row["city"]]
            if source["response_id"] is None:
                assert row["city"] not in cities or row["city"] in unordered
                continue
            reply = flat[source["response_id"]]
            assert reply["city"] == row["city"]
            assert [norm(row[prefix + c]) for c in columns] == [norm(reply[c]) for c in columns]
            assert (source["load_id"], source["location_id"], source["requested_at"]) == keys[source["response_id"]]
    assert len(traced) == n
    again = lineage.trace_mart_rows(store, None, responses)
    assert again.count() == n and again.where("response_id is not null").isEmpty()
