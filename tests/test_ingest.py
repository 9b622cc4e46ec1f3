"""Reply parsing, classification and rejection against a brute-force loader."""

import json
import os

import pytest

from skyfold import schemas
from skyfold.plans import ingest as I
from skyfold.sources.tables import responses_table
from tests import brute_loader
from tests.helpers import data_dir


def _check_against_brute(spark, folder):
    resp = responses_table(spark, folder)
    parsed = I.parse_replies(resp).collect()
    rows = [(r.response_id, r.http_status, r.body) for r in resp.select("response_id", "http_status", "body").collect()]
    expected = brute_loader.load(rows)
    assert len(parsed) == len(expected)
    mismatches = []
    for r in parsed:
        exp_outcome, exp_values = expected[r.response_id]
        if r.outcome != exp_outcome:
            mismatches.append((r.response_id, r.outcome, exp_outcome, r.reason))
            continue
        if exp_values is not None:
            for c in schemas.PAYLOAD_COLUMNS:
                if not brute_loader.same_value(r[c], exp_values[c]):
                    mismatches.append((r.response_id, c, r[c], exp_values[c]))
    assert not mismatches, mismatches[:20]


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_parse_matches_brute_force(spark, name):
    folder = data_dir(name)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} missing")
    _check_against_brute(spark, folder)


def _replies(spark, bodies, status=200):
    rows = [(i + 1, 1, 1, "q", None, status, b, None) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.RESPONSES_SCHEMA)


BASE = {
    "request": {"type": "City", "query": "X"},
    "location": {"name": "Xa", "country": "C", "lat": "1.5", "lon": "-2", "localtime": "2031-10-07 21:36",
                 "localtime_epoch": 1949175360, "utc_offset": "3.5"},
    "current": {"temperature": -7, "humidity": 31, "weather_descriptions": ["Hail", "Dust"],
                "air_quality": {"co": "77.125", "us-epa-index": "4"}},
}


def _with(path, value):
    doc = json.loads(json.dumps(BASE))
    node = doc
    for p in path[:-1]:
        node = node[p]
    if value is KeyError:
        node.pop(path[-1], None)
    else:
        node[path[-1]] = value
    return json.dumps(doc)


# (change, expected outcome, column, expected value); made-up replies for the test.
EDGE_CASES = [
    (("success",), False, "api_error", None, None),
    (("success",), 0, "loaded", None, None),
    (("success",), "false", "loaded", None, None),
    (("success",), None, "loaded", None, None),
    (("location",), {}, "loaded", "city", None),
    (("location",), None, "invalid_payload", None, None),
    (("current",), [], "invalid_payload", None, None),
    (("current", "astro"), None, "invalid_payload", None, None),
    (("location", "lat"), KeyError, "loaded", "latitude", 0.0),
    (("location", "lat"), None, "invalid_payload", None, None),
    (("location", "lat"), "", "invalid_payload", None, None),
    (("location", "lat"), "abc", "invalid_payload", None, None),
    (("location", "lat"), "40.7d", "invalid_payload", None, None),
    (("location", "lat"), " 4.07e1 ", "loaded", "latitude", 40.7),
    (("current", "temperature"), "0x1p3", "invalid_payload", None, None),
    (("current", "air_quality", "co"), "5f", "invalid_payload", None, None),
    (("current", "weather_descriptions"), [], "loaded", "weather_descriptions", None),
    (("current", "weather_descriptions"), "Rain", "loaded", "weather_descriptions", "R"),
    (("current", "weather_descriptions"), None, "loaded", "weather_descriptions", None),
    (("current", "air_quality", "co"), "0", "loaded", "co", 0.0),
    (("current", "air_quality", "co"), 0, "loaded", "co", None),
    (("current", "air_quality", "co"), 0.0, "loaded", "co", None),
    (("current", "air_quality", "co"), "", "loaded", "co", None),
    (("current", "air_quality", "co"), False, "loaded", "co", None),
    (("current", "air_quality", "co"), "n/a", "invalid_payload", None, None),
    (("current", "air_quality", "us-epa-index"), 2.5, "loaded", "us_epa_index", 2),
    (("current", "air_quality", "us-epa-index"), "2.5", "invalid_payload", None, None),
    (("current", "humidity"), 2.5, "loaded", "humidity", 3),
    (("current", "humidity"), "70", "loaded", "humidity", 70),
    (("current", "humidity"), "2.5", "invalid_payload", None, None),
    (("current", "humidity"), 2.4999999, "loaded", "humidity", 2),
    (("current", "humidity"), -2.5, "loaded", "humidity", -3),
    (("current", "air_quality", "us-epa-index"), 2.9999999, "loaded", "us_epa_index", 2),
    (("location", "localtime"), "", "invalid_payload", None, None),
    (("location", "localtime"), "2025-13-01 00:00", "invalid_payload", None, None),
    (("location", "localtime"), None, "loaded", "local_time", None),
]


def test_edge_cases(spark):
    bodies = [_with(path, value) for path, value, *_ in EDGE_CASES]
    bodies += ["[1, 2]", "<html>oops</html>", None]
    parsed = {r.response_id: r for r in I.parse_replies(_replies(spark, bodies)).collect()}
    for i, (path, value, outcome, column, expected) in enumerate(EDGE_CASES):
        r = parsed[i + 1]
        assert r.outcome == outcome, (path, value, r.outcome, r.reason)
        if column is not None:
            assert r[column] == expected, (path, value, r[column])
    n = len(EDGE_CASES)
    assert parsed[n + 1].outcome == "invalid_payload"
    assert parsed[n + 2].outcome == "http_failure"
    assert parsed[n + 3].outcome == "http_failure"


def test_whole_body_must_be_one_json_document(spark):
    good = json.dumps(BASE)
    bodies = [good + " trailing text", good + "," + good, good + "]", "", " " + good + "\n",
              good[:-1] + ', "request": 1, "request": 2}']
    got = {r.response_id: r.outcome for r in I.classify_responses(_replies(spark, bodies)).collect()}
    assert [got[i + 1] for i in range(len(bodies))] == ["http_failure"] * 4 + ["success"] * 2
    parsed = {r.response_id: r.outcome for r in I.parse_replies(_replies(spark, bodies)).collect()}
    assert [parsed[i + 1] for i in range(len(bodies))] == ["http_failure"] * 4 + ["loaded"] * 2


def test_error_document_wins_over_status(spark):
    body = json.dumps({"success": False, "error": {"code": 101}})
    for status in (200, 404, None):
        out = I.classify_responses(_replies(spark, [body], status)).first()
        assert out.outcome == "api_error"
    out = I.classify_responses(_replies(spark, [json.dumps(BASE)], 503)).first()
    assert out.outcome == "http_failure"


def test_loaded_and_rejected_partition_the_input(spark):
    resp = responses_table(spark, data_dir("sf0.001"))
    parsed = I.parse_replies(resp)
    loaded = I.flatten_observations(parsed).select("response_id")
    rejected = I.reject_responses(parsed).select("response_id")
    distinct = resp.select("response_id").distinct()
    assert loaded.count() + rejected.count() == distinct.count()
    assert loaded.intersect(rejected).count() == 0


@pytest.mark.parametrize("rest", [',"end"', ',"end"] trailing text', "] trailing text", ",1", "{}"])
def test_text_after_a_document_is_not_json(spark, rest):
    assert I.classify_responses(_replies(spark, ['{"a":1}' + rest])).first().outcome == "http_failure"
