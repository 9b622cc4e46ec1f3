"""Scheduled polls: due times, and a stream that is stopped at awkward moments."""

import datetime as dt
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skyfold.streaming import polls

DAY = dt.datetime(2025, 5, 30)
PLACES = [(1, "Ash", "City", True, 60), (2, " birch", "City", True, None), (3, "Cedar", "City", True, 0), (4, "Dale", "City", False, 5), (5, "Elm", "City", True, 1000), (6, "Fir", "City", True, 7)]


@pytest.fixture()
def locations(spark):
    table = spark.createDataFrame(PLACES, "location_id long, query string, query_type string, active boolean, poll_minutes int")
    return lambda: table


def expected(since, until):
    found = set()
    for place, query, _, active, minutes in PLACES:
        for day in range(-1, 3):
            for minute in range(0, 1440, minutes or 5):
                at = DAY + dt.timedelta(days=day, minutes=minute)
                if active and since <= at < until:
                    found.add((place, query, at))
    return found


def rows(df):
    found = [tuple(r) for r in df.select("location_id", "query", "due_at").collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize(("first", "last"), [(0, 1440), (1, 8), (7, 8), (1439, 1441), (700, 3000)])
def test_due_polls(locations, first, last):
    since, until = (DAY + dt.timedelta(minutes=m) for m in (first, last))
    assert rows(polls.due_polls(polls.poll_plan(locations()), since, until)) == expected(since, until)


def test_a_stopped_stream_goes_on_without_gaps_or_repeats(spark, locations):
    root, asked = tempfile.mkdtemp(prefix="skyfold-polls-"), []

    def ask(due):
        asked.append(due.count())
        return due.withColumn("body", F.lit("{}"))

    def fail(due):
        return ask(due).withColumn("body", F.raise_error(F.lit("The service is gone")).cast("string"))

    def run(hours, answer=ask):
        polls.start_scheduled_polls(locations, answer, root, DAY, DAY + dt.timedelta(hours=hours)).awaitTermination()

    run(5)
    with pytest.raises(StreamingQueryException):
        run(11, fail)  # stopped while landing
    run(11)
    run(11)
    run(30)
    assert rows(polls.read_replies(spark, root)) == expected(DAY, DAY + dt.timedelta(hours=30))
    assert sum(asked) == len(expected(DAY, DAY + dt.timedelta(hours=30))) + asked[1]
