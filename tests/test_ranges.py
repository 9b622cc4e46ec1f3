"""Sketches over ranges, intervals at once, changes between copies and similar texts, by brute force."""

import datetime as dt
import random
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from skyfold import jobs
from skyfold.operators.changes import apply_changes, table_changes
from skyfold.operators.overlap import busiest_time
from skyfold.operators.similar import similar_texts
from skyfold.plans import summaries as S
from tests.helpers import assert_same_rows, data_dir, rows_of_spark

START = dt.datetime(2025, 3, 1)


def test_ranges_are_answered_from_the_summaries_of_two_loads(spark):
    rng = random.Random(1)
    rows = [(f"c{rng.randrange(900)}", rng.choice([None, float("nan"), rng.lognormvariate(2, 1)]), START + dt.timedelta(hours=rng.randrange(24 * 40))) for _ in range(20_000)]
    rows += [("x", 1.0, None), (None, None, START + dt.timedelta(days=60))]
    raw = spark.createDataFrame(rows, "city string, pm2_5 double, inserted_at timestamp_ntz")
    folder = tempfile.mkdtemp(prefix="skyfold-summaries-")
    for load, part in (("a", "city < 'c5'"), ("b", "not city < 'c5' or city is null"), ("b", "not city < 'c5' or city is null")):
        S.add_summaries(raw.where(part), folder, load)  # the last load is repeated
    found = S.range_statistics(S.read_summaries(spark, folder)).collect()
    dates = {at.date() for _, _, at in rows if at}
    assert {(r["last_date"], r["n_days"]) for r in found} == {(d, n) for d in dates for n in (7, 30, 90)}
    for r in found:
        inside = [row for row in rows if row[2] and r["last_date"] - dt.timedelta(days=r["n_days"]) < row[2].date() <= r["last_date"]]
        values = sorted(v for _, v, _ in inside if v is not None and v == v)
        assert r["n_values"] == len(values)
        for share, value in ((0.5, r["p50"]), (0.95, r["p95"])):
            if not values:
                assert value is None
            else:
                assert abs(sum(v <= value for v in values) - share * len(values)) <= max(1, 0.02 * len(values))
        cities = len({c for c, _, _ in inside if c is not None})
        assert abs(r["n_cities"] - cities) <= max(1, 0.05 * cities)


def test_busiest_time_equals_brute_force(spark):
    rng = random.Random(2)
    intervals = []
    for member in range(60):
        at = rng.randrange(20)
        for _ in range(rng.randrange(6)):
            end = at + rng.choice([0, 0, 1, 5, 30])
            intervals.append((("a", "b", None)[member % 3], member, at, end))
            at = end + rng.choice([0, 0, 1, 7])
    hours = lambda h: START + dt.timedelta(hours=h)
    table = spark.createDataFrame([(g, m, hours(a), hours(b)) for g, m, a, b in intervals], "country string, city int, start timestamp_ntz, end timestamp_ntz")
    expected = set()
    for group in ("a", "b", None):
        mine = [i[1:] for i in intervals if i[0] == group]
        last = max(b for _, _, b in mine)
        counts = [len({m for m, a, b in mine if a <= t / 2 <= b}) for t in range(2 * last + 2)]  # half hours lie between events
        first = counts.index(max(counts))
        end = next(t for t in range(first, len(counts)) if counts[t + 1] != counts[first])
        expected.add((group, counts[first], hours(first // 2), hours(end // 2)))
    assert {tuple(r) for r in busiest_time(table, "country", "city").collect()} == expected
    assert busiest_time(table.where("false"), "country", "city").isEmpty()


def test_changes_turn_the_old_copy_into_the_new_one(spark):
    nan, schema = float("nan"), "city string, day int, t double, n int"
    old = [(None, 1, 1.0, 1), ("a", 1, nan, 1), ("a", 2, 1e12, None), ("b", None, 0.1 + 0.2, 3), ("gone", 1, None, None), ("same", 1, None, 5)]
    new = [(None, 1, 2.0, 1), ("a", 1, nan, 2), ("a", 2, 1e12 + 1, None), ("b", None, 0.3, 3), ("new", None, None, None), ("same", 1, None, 5)]
    old, new = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    for buckets in (1, 4096):
        found = table_changes(old, new, ["city", "day"], buckets)
        assert {(r["city"], r["day"], r["change"], tuple(r["changed_columns"] or ())) for r in found.collect()} == {
            (None, 1, "changed", ("t",)), ("a", 1, "changed", ("n",)), ("gone", 1, "removed", ()), ("new", None, "added", ())}
    assert_same_rows(rows_of_spark(apply_changes(old, found, ["city", "day"])), rows_of_spark(new))
    back = table_changes(new, old, ["city", "day"])
    assert {r["city"]: r["change"] for r in back.where("changed_columns is null").collect()} == {"gone": "added", "new": "removed"}
    assert table_changes(old, old, ["city", "day"]).isEmpty()


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_similar_texts_equal_brute_force(spark):
    rng = random.Random(3)
    texts = {"".join(rng.choice("abé🙂") for _ in range(rng.randrange(9))) for _ in range(350)}
    texts |= {"Llanfairpwllgwyngyll" * 20, "Llanfairpwllgwyngyll" * 20 + "s", "aaaaaaaaaa", "aaaaaaaa", "aaaaaaa"}
    expected = {(a, b, d) for a in texts for b in texts if a.encode() < b.encode() and abs(len(a) - len(b)) < 3 and (d := edits(a, b)) < 3}
    found = similar_texts(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {tuple(r) for r in found.collect()} == expected


def test_concurrent_episodes_on_given_tables(spark):
    folder = data_dir("sf0.001")
    countries = {r["city"]: r["country"] for r in jobs.current_weather(spark, folder).collect()}
    spans = defaultdict(list)
    for r in jobs.pollution_episodes(spark, folder).where("city is not null").collect():
        spans[countries[r["city"]]].append((r["city"], r["episode_start"], r["episode_end"]))
    for r in jobs.concurrent_episodes(spark, folder).collect():
        mine = spans.pop(r["country"])
        held = {at: len({c for c, a, b in mine if a <= at <= b}) for _, at, _ in mine}
        most = max(held.values())
        assert (r["max_places"], r["peak_start"]) == (most, min(at for at, n in held.items() if n == most))
    assert not spans
