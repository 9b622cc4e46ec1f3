"""The HTTP transport with a stand-in for the network."""

import io
import urllib.error
import urllib.parse
import urllib.request

import pytest

from skyfold.sources.fetch import http_transport

KEY = "made-up-key"  # not a real one


class Reply(io.BytesIO):
    status = 200


@pytest.fixture()
def call(monkeypatch):
    def with_answer(answer):
        asked = []

        def urlopen(url, timeout):
            asked.append((url, timeout))
            if isinstance(answer, Exception):
                raise answer
            return answer

        monkeypatch.setattr(urllib.request, "urlopen", urlopen)
        return http_transport("http://weather.invalid/current", KEY, 3.0)({"query": "São & Co"}), asked

    return with_answer


def test_a_reply_is_returned_with_its_status(call):
    reply, ((url, timeout),) = call(Reply("{\"ü\": 1}".encode()))
    assert reply == (200, "{\"ü\": 1}", None) and timeout == 3.0
    assert urllib.parse.parse_qs(urllib.parse.urlsplit(url).query) == {"access_key": [KEY], "query": ["São & Co"]}


def test_an_error_status_keeps_its_body(call):
    assert call(urllib.error.HTTPError("", 503, "busy", {}, io.BytesIO(b"later")))[0] == (503, "later", None)


def test_a_lost_connection_gives_an_error_without_the_key(call):
    (status, body, error), _ = call(urllib.error.URLError(f"no route to access_key={KEY}"))
    assert (status, body) == (None, None) and "no route" in error and KEY not in error
