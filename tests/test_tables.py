"""Tables replaced under a fixed name, and observations set aside for impossible values."""

import os

from skyfold import schemas
from skyfold.plans.quality import with_bad_columns
from skyfold.sources.named import NamedTables


def test_a_name_shows_the_newest_copy_and_readers_can_finish(spark, tmp_path):
    named = NamedTables(spark, str(tmp_path))
    first = named.replace("replaced_numbers", spark.range(3))
    second = named.replace("replaced_numbers", spark.range(5))
    assert (first.count(), second.count(), spark.table("replaced_numbers").count()) == (3, 5, 5)
    named.replace("replaced_numbers", spark.range(7))
    assert second.count() == 5 and spark.table("replaced_numbers").count() == 7
    assert len([n for n in os.listdir(tmp_path / "replaced_numbers") if n.startswith("v=")]) == 2


def test_bad_columns(spark):
    """Made-up readings: each changes one good reading."""
    good = {"id": 1, "city": "Xa", "latitude": 90.0, "longitude": -180.0, "humidity": 0, "wind_degree": 360}
    changes = [
        ({}, []), ({"city": None}, ["city"]), ({"latitude": 90.5, "humidity": 101}, ["latitude", "humidity"]),
        ({"co": float("nan")}, ["co"]), ({"temperature": float("-inf")}, ["temperature"]), ({"pm10": -0.1}, ["pm10"]),
        ({"us_epa_index": 7}, ["us_epa_index"]), ({"moon_phase": "full moon"}, ["moon_phase"]), ({"uv_index": -1}, ["uv_index"]),
    ]
    rows = [tuple((good | change | {"id": i}).get(c) for c in schemas.RAW_COLUMNS) for i, (change, _) in enumerate(changes)]
    raw = spark.createDataFrame(rows, schemas.RAW_SCHEMA)
    got = {r.id: r.bad_columns for r in with_bad_columns(raw).collect()}
    assert got == {i: [*bad, "inserted_at"] for i, (_, bad) in enumerate(changes)}
