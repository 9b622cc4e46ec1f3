"""Feed alarms and level shifts against brute force on hand-made rows."""

import datetime as dt
import os
import random
import shutil
import tempfile
from itertools import combinations, pairwise

import numpy as np

from skyfold import schemas
from skyfold.operators.segments import cheapest_division, level_shifts
from skyfold.streaming import silence

START = dt.datetime(2025, 3, 1)
DAY = dt.timedelta(days=1)


def write(spark, rows, path):
    """Raw rows with a city and a load time, as one file."""
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "id long, city string, inserted_at timestamp_ntz")
    missing = [f"cast(null as {f.dataType.simpleString()}) {f.name}" for f in schemas.RAW_SCHEMA if f.name not in table.columns]
    folder = tempfile.mkdtemp(prefix="skyfold-raw-")
    table.selectExpr("*", *missing).coalesce(1).write.mode("overwrite").parquet(folder)
    shutil.copy(next(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")), path)


def expected_alarms(rows):
    clock, times = max(at for _, at in rows if at), {}
    for city, at in rows:
        if city is not None and at:
            times.setdefault(city.strip().lower(), set()).add(at)
    found = set()
    for place, seen in times.items():
        for last, following in pairwise([*sorted(seen), None]):
            if (following or clock) - last > DAY:
                found.add((place, last, last + DAY, following))
    return found


def test_alarms_follow_from_the_rows_read_so_far(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["Ash", " ash", "Birch", "Cedar"]), START + dt.timedelta(hours=rng.randrange(24 * 50))) for _ in range(120)]
    rows += [("Dale", START), ("Dale", START + DAY), ("Dale", START + 2 * DAY + dt.timedelta(microseconds=1)), (None, START + 60 * DAY), ("Elm", None)]
    parts = [rows[i::4] for i in range(4)]
    base = tempfile.mkdtemp(prefix="skyfold-silence-")
    source, root = os.path.join(base, "in"), os.path.join(base, "out")
    os.makedirs(source)
    for i, part in enumerate(parts):  # later files bring late rows; each run restarts the stream
        write(spark, part, os.path.join(source, f"part-{i}.parquet"))
        if i:
            shutil.copy(os.path.join(source, "part-0.parquet"), os.path.join(source, f"again-{i}.parquet"))
        silence.start_feed_watch(spark, source, root, max_files_per_trigger=1, merge_every=3).awaitTermination()
        read = [row for p in parts[: i + 1] for row in p]
        assert {tuple(r) for r in silence.read_feed_alarms(spark, root).collect()} == expected_alarms(read)


def test_the_cheapest_division_is_found():
    rng = np.random.default_rng(5)

    def cost(values, borders, each):
        edges = [0, *borders, len(values)]
        return each * len(borders) + sum(((x := np.concatenate(values[a:b])) - x.mean()) @ (x - x.mean()) for a, b in pairwise(edges))

    for _ in range(30):
        values = [rng.normal(rng.choice([0, 3]), 1, rng.integers(1, 5)) for _ in range(8)]
        sums = [np.array([f(v) for v in values]) for f in (len, sum, lambda v: v @ v)]
        found = cheapest_division(*sums, 6.0)
        least = min(cost(values, borders, 6.0) for k in range(8) for borders in combinations(range(1, 8), k))
        assert abs(cost(values, found, 6.0) - least) < 1e-9


def test_a_lasting_shift_is_found_and_a_steady_series_left_alone(spark):
    rng = random.Random(6)
    rows = [(city, START.date() + day * DAY, 1000 + rng.randrange(-3, 4) + 12 * (city == "moved" and day >= 20)) for city in ("moved", "steady") for day in range(40) for _ in range(9)]
    rows += [(None, START.date(), 5), ("moved", None, 5), ("steady", START.date(), None), ("single", START.date(), 7)]
    for added in (0, 100_000):
        table = spark.createDataFrame(rows, "city string, day date, pressure int").selectExpr("city", "day", f"pressure + {added} pressure")
        (shift,) = level_shifts(table, "city", "day", "pressure").collect()
        assert (shift["city"], shift["shift_date"]) == ("moved", START.date() + 20 * DAY)
        assert abs(shift["mean_after"] - shift["mean_before"] - 12) < 1
