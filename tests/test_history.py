"""The dashboard's history and the register of places against SQL, brute force and hand-made rows."""

import datetime as dt
import random

from skyfold import jobs, schemas
from skyfold.operators.components import connected_components
from skyfold.plans import dashboard as D
from skyfold.plans import history as H
from skyfold.plans import marts as M
from skyfold.plans.locations import place_register
from tests.helpers import assert_same_rows, data_dir, duck, norm, rows_of_duck, rows_of_spark

START = dt.datetime(2025, 3, 1)


def test_dashboard_history_equals_its_sql(spark):
    folder = data_dir("sf0.001")
    assert_same_rows(rows_of_spark(jobs.dashboard_history(spark, folder)), rows_of_duck(duck(folder), H.DASHBOARD_HISTORY_SQL))


def test_every_refresh_shows_what_the_dashboard_showed_then(spark):
    rng, nan, inf = random.Random(4), float("nan"), float("inf")
    rows = []
    for i in range(60):
        at = None if i % 17 == 5 else START + dt.timedelta(seconds=rng.choice([0, 100, 300, 301, 599, 600, 900, 1500, 1800]))
        rows.append({
            "id": i, "city": rng.choice(["Ash", "ash", None]), "inserted_at": at, "latitude": 0.0, "longitude": 0.0,
            "humidity": rng.choice([None, 40, 70]), "wind_speed": rng.choice([None, 3.1, 0.2, nan, inf, -inf]),
            "us_epa_index": rng.choice([None, 1, 4]), "pm2_5": rng.choice([None, 7.7, 0.1, nan]), "co": rng.choice([None, 1.0])})
    table = [tuple(row.get(c) for c in schemas.RAW_COLUMNS) for row in rows]
    found = {r[0]: tuple(map(norm, r[1:])) for r in H.dashboard_history(spark.createDataFrame(table, schemas.RAW_SCHEMA)).collect()}
    step = dt.timedelta(minutes=5)
    timed = [r["inserted_at"] for r in rows if r["inserted_at"]]
    refreshes = [START + i * step for i in range(8)]
    assert set(found) == {at for at in refreshes if any(at - step < t <= at for t in timed)}
    for at, numbers in found.items():
        seen = [t for t, r in zip(table, rows, strict=True) if r["inserted_at"] and r["inserted_at"] <= at]
        raw = spark.createDataFrame(seen, schemas.RAW_SCHEMA)
        current, air = M.current_weather(raw), M.air_quality(raw)
        shown = [D.kpi_total_humidity(current), D.kpi_total_wind_speed(current), D.kpi_mean_epa_index(air), D.kpi_mean_pm2_5(air)]
        assert numbers == tuple(norm(df.first()[0]) for df in shown), at
    assert H.dashboard_history(spark.createDataFrame([], schemas.RAW_SCHEMA)).count() == 0


def test_places_are_linked_by_names_queries_and_through_others(spark):
    locations = [(1, "Elm"), (2, " elm "), (3, "10.0,20.0"), (4, "Elmtown"), (5, "Oak"), (6, "Éze"), (7, "éze"), (8, "nowhere")]
    loaded, failed = schemas.LOADED, schemas.API_ERROR
    replies = [
        (2, "Elm", "A", loaded), (3, "ELM ", "A", loaded), (3, "Elmtown", "A", loaded), (4, "elmtown", "A", loaded),
        (5, "Elm", "B", loaded),  # another country
        (8, "Elm", "A", failed), (8, None, "A", loaded), (8, "Elm", None, loaded), (99, "Oak", "B", loaded), (99, "Elm", "A", loaded)]
    at = [START + dt.timedelta(days=i) for i in range(4)]
    raw = [("elm", "A", at[0]), ("Elm", "A", at[2]), ("Elm", "A", at[2]), ("ELMTOWN", "A", None), ("Elm", "B", None), ("Elm", None, at[3]), ("Oak", "B", at[3])]
    found = place_register(
        spark.createDataFrame(locations, "location_id long, query string"),
        spark.createDataFrame(replies, "location_id long, city string, country string, outcome string"),
        spark.createDataFrame(raw, "city string, country string, inserted_at timestamp_ntz"))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        **{i: (1, 4, 4, at[2]) for i in (1, 2, 3, 4)}, 5: (5, 1, 1, None), 6: (6, 2, 0, None), 7: (6, 2, 0, None), 8: (8, 1, 0, None)}


def test_components_of_a_path_and_of_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(1000, 1001 + i) for i in range(50)] + [(7, 7), (500, 400)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {1000 + i: 1000 for i in range(51)} | {400: 400, 500: 400}
