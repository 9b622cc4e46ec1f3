"""A slow, obviously-correct loader used only to check the Spark one.

It applies the loading rules to one reply at a time with Python's json module.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import re

_MISSING = object()
_CLOCK = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


class Reject(Exception):
    pass


def outcome(status, body):
    doc, valid = None, False
    if body is not None:
        try:
            doc, valid = json.loads(body), True
        except ValueError:
            valid = False
    if valid and isinstance(doc, dict) and doc.get("success", _MISSING) is False:
        return "api_error", doc
    if status is None or status >= 400 or not valid:
        return "http_failure", doc
    return "success", doc


def _is_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _text(x):
    if x is _MISSING or x is None:
        return None
    if isinstance(x, str):
        return x
    if isinstance(x, bool):
        return "true" if x else "false"
    if _is_number(x):
        return str(x)
    raise Reject("text")


def _double(x):
    if x is _MISSING or x is None:
        return None
    if _is_number(x):
        return float(x)
    if isinstance(x, str):
        try:
            return float(x.strip())
        except ValueError:
            raise Reject("double")
    raise Reject("double")


def _round_half_away(x):
    d = decimal.Decimal(repr(x)) if isinstance(x, float) else decimal.Decimal(x)
    return int(d.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP))


def _integer(x, lo=INT_MIN, hi=INT_MAX):
    if x is _MISSING or x is None:
        return None
    if _is_number(x):
        v = _round_half_away(x)
    elif isinstance(x, str):
        try:
            v = int(x.strip())
        except ValueError:
            raise Reject("integer")
    else:
        raise Reject("integer")
    if not lo <= v <= hi:
        raise Reject("integer range")
    return v


def _air(x, index):
    if x is _MISSING or not x:
        return None
    if isinstance(x, bool) or isinstance(x, (list, dict)):
        raise Reject("air")
    try:
        if index:
            v = int(x) if _is_number(x) else int(x.strip())
            if not INT_MIN <= v <= INT_MAX:
                raise Reject("air range")
            return v
        return float(x)
    except ValueError:
        raise Reject("air")


def _coordinate(x):
    if x is _MISSING:
        return 0.0
    if x is None or isinstance(x, bool):
        raise Reject("coordinate")
    if _is_number(x):
        return float(x)
    if isinstance(x, str):
        try:
            return float(x.strip())
        except ValueError:
            raise Reject("coordinate")
    raise Reject("coordinate")


def _clock(x):
    if x is _MISSING or x is None:
        return None
    if not isinstance(x, str) or not _CLOCK.match(x):
        raise Reject("clock")
    try:
        return dt.datetime.strptime(x, "%Y-%m-%d %H:%M")
    except ValueError:
        raise Reject("clock")


def _first(x):
    if x is _MISSING or x is None:
        return None
    if isinstance(x, list):
        if not x:
            return None
        return _text(x[0])
    if isinstance(x, str):
        return x[0] if x else None
    if not x:
        return None
    raise Reject("first")


def flatten(doc) -> dict:
    if not isinstance(doc, dict):
        raise Reject("body")
    loc, cur = doc.get("location", _MISSING), doc.get("current", _MISSING)
    if not isinstance(loc, dict) or not isinstance(cur, dict):
        raise Reject("section")
    astro, air = cur.get("astro", _MISSING), cur.get("air_quality", _MISSING)
    if astro is not _MISSING and not isinstance(astro, dict):
        raise Reject("astro")
    if air is not _MISSING and not isinstance(air, dict):
        raise Reject("air")
    astro = {} if astro is _MISSING else astro
    air = {} if air is _MISSING else air

    def g(section, key):
        return section.get(key, _MISSING)

    return {
        "city": _text(g(loc, "name")),
        "country": _text(g(loc, "country")),
        "region": _text(g(loc, "region")),
        "latitude": _coordinate(g(loc, "lat")),
        "longitude": _coordinate(g(loc, "lon")),
        "timezone_id": _text(g(loc, "timezone_id")),
        "utc_offset": _text(g(loc, "utc_offset")),
        "local_time": _clock(g(loc, "localtime")),
        "localtime_epoch": _integer(g(loc, "localtime_epoch"), -(2**63), 2**63 - 1),
        "observation_time": _text(g(cur, "observation_time")),
        "temperature": _double(g(cur, "temperature")),
        "weather_code": _integer(g(cur, "weather_code")),
        "weather_descriptions": _first(g(cur, "weather_descriptions")),
        "weather_icon_url": _first(g(cur, "weather_icons")),
        "is_day": _text(g(cur, "is_day")),
        "wind_speed": _double(g(cur, "wind_speed")),
        "wind_degree": _integer(g(cur, "wind_degree")),
        "wind_dir": _text(g(cur, "wind_dir")),
        "pressure": _integer(g(cur, "pressure")),
        "precip": _double(g(cur, "precip")),
        "humidity": _integer(g(cur, "humidity")),
        "cloudcover": _integer(g(cur, "cloudcover")),
        "feelslike": _double(g(cur, "feelslike")),
        "uv_index": _integer(g(cur, "uv_index")),
        "visibility": _integer(g(cur, "visibility")),
        "sunrise": _text(g(astro, "sunrise")),
        "sunset": _text(g(astro, "sunset")),
        "moonrise": _text(g(astro, "moonrise")),
        "moonset": _text(g(astro, "moonset")),
        "moon_phase": _text(g(astro, "moon_phase")),
        "moon_illumination": _integer(g(astro, "moon_illumination")),
        "co": _air(g(air, "co"), False),
        "no2": _air(g(air, "no2"), False),
        "o3": _air(g(air, "o3"), False),
        "so2": _air(g(air, "so2"), False),
        "pm2_5": _air(g(air, "pm2_5"), False),
        "pm10": _air(g(air, "pm10"), False),
        "us_epa_index": _air(g(air, "us-epa-index"), True),
        "gb_defra_index": _air(g(air, "gb-defra-index"), True),
    }


def load(rows):
    """rows: iterable of (response_id, http_status, body). Returns {response_id: (outcome, values)}."""
    out = {}
    for rid, status, body in rows:
        if rid in out:
            continue
        first, doc = outcome(status, body)
        if first != "success":
            out[rid] = (first, None)
            continue
        try:
            out[rid] = ("loaded", flatten(doc))
        except Reject:
            out[rid] = ("invalid_payload", None)
    return out


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b
