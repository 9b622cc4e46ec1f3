"""Typed reads of fields in a parsed reply document.

Replies are parsed once with ``try_parse_json`` into VARIANT, which keeps the distinctions
that the loading rules need and that ``from_json`` loses: an absent member versus JSON
``null``, the number ``0`` versus the text ``"0"``, ``2.5`` versus ``"2.5"``.

Each member is then reduced to two plain values, extracted once: its JSON *kind* (a
two-letter code) and its *text* (a string as is, a number or boolean as written, a list
or object as JSON). Every rule below is a small SQL expression over that pair, written as SQL
text so that it can be applied to a whole list of members at once.

Every reader returns a :class:`Field`: the typed value and a boolean ``bad`` that is true
when the member is present but cannot be stored in its column. A bad field does not raise
(ANSI casts would fail the whole job); the reply is set aside with a reason instead.
"""

from __future__ import annotations

import uuid

from dataclasses import dataclass

# A member's kind is the first two letters of its variant type name (VOID for JSON null,
# STRING, BOOLEAN, ARRAY, OBJECT, or a numeric type), with AB for an absent member. One
# function call and a substring per member keeps the generated code small.
ABSENT, NULL, STRING, BOOLEAN, ARRAY, OBJECT = ("AB", "VO", "ST", "BO", "AR", "OB")
NUMBER = "NUMBER"
_NUMBER_CODES = ("BI", "IN", "TI", "SM", "DE", "DO", "FL")

_LOCALTIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"


# Placeholder for the typed value inside a check; callers substitute the value column's name
# so that a check reads the computed column instead of repeating its expression.
VALUE = "__VALUE__"


@dataclass
class Field:
    value: str
    bad: str


def _q(code: str) -> str:
    return f"'{code}'"


def _codes(codes: tuple[str, ...]) -> list[str]:
    out: list[str] = []
    for c in codes:
        out.extend(_NUMBER_CODES if c == NUMBER else (c,))
    return out


def _in(k: str, *codes: str) -> str:
    return f"{k} IN ({', '.join(_q(c) for c in _codes(codes))})"


def _is(k: str, code: str) -> str:
    return _in(k, code) if code == NUMBER else f"{k} = {_q(code)}"


DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"


# Where a reply's own document stands in what ``document`` parses.
ROOT = "$[0]"


# Ends every list that ``document`` parses. It is drawn anew in each process, so no reply can hold it.
_MARKER = uuid.uuid4().hex


def document(body: str) -> str:
    """A reply's text, parsed as the first item of a list that ends in a marker.

    Spark's parser stops after the first complete document. Inside the list, text after the reply's
    document either breaks the list or moves the marker, which ``is_whole`` checks. A repeated
    member is valid JSON and its last value counts, which needs DUPLICATE_KEYS.
    """
    return f"try_parse_json(concat('[', {body}, ',\"{_MARKER}\"]'))"


def is_whole(doc: str) -> str:
    """True when all of a reply's text was one valid JSON document."""
    return f"coalesce(try_variant_get({doc}, '$[1]', 'string') = '{_MARKER}', false)"


def member(doc: str, path: str) -> str:
    """The sub-document at a path such as ``$[0].current.astro``; SQL NULL when absent."""
    return f"variant_get({doc}, '{path}', 'variant')"


def kind(v: str) -> str:
    """Two-letter JSON kind code of a sub-document (see the codes above)."""
    return f"coalesce(substring(schema_of_variant({v}), 1, 2), {_q(ABSENT)})"


def body_is_object(doc: str, body: str) -> str:
    """Kind code of a whole reply: OBJECT when it parsed and its text starts with ``{``.

    Reading the first non-blank character of the text avoids walking the parsed document
    just to name its type.
    """
    return f"CASE WHEN {is_whole(doc)} AND {body} RLIKE '^\\\\s*[{{]' THEN {_q(OBJECT)} ELSE 'XX' END"


def text_of(v: str) -> str:
    """Text of a sub-document: strings as they are, anything else as JSON."""
    return f"try_variant_get({v}, '$', 'string')"


def description(v: str, with_item: bool = False) -> str:
    """A struct of a sub-document's ``kind`` and ``text``, and those of its first item if asked for."""
    parts = {"kind": kind(v), "text": text_of(v)}
    if with_item:
        item = member(v, "$[0]")
        parts |= {"item_kind": kind(item), "item_text": text_of(item)}
    return f"named_struct({', '.join(f"'{name}', {sql}" for name, sql in parts.items())})"


def text(k: str, t: str) -> Field:
    """Text columns copy strings; numbers and booleans are stored as their text."""
    return Field(f"CASE WHEN {_in(k, STRING, NUMBER, BOOLEAN)} THEN {t} END", _in(k, ARRAY, OBJECT))


def _number_text(k: str, t: str) -> str:
    """The text to parse as a number: a JSON number, or a string trimmed of spaces."""
    return f"CASE WHEN {_is(k, NUMBER)} THEN {t} WHEN {k} = {_q(STRING)} THEN trim({t}) END"


def _as_double(t: str) -> str:
    """Text as DOUBLE; a plain cast would also read Java literals such as ``40.7d`` or ``0x1p3``."""
    return f"CASE WHEN NOT {t} RLIKE '([0-9.][dDfF]|[xX].*)$' THEN try_cast({t} AS DOUBLE) END"


def double(k: str, t: str) -> Field:
    """DOUBLE columns accept JSON numbers or numeric text."""
    value = _as_double(_number_text(k, t))
    bad = f"({_in(k, BOOLEAN, ARRAY, OBJECT)} OR ({k} = {_q(STRING)} AND {VALUE} IS NULL))"
    return Field(value, bad)


def integer(k: str, t: str, type_: str = "INT") -> Field:
    """Integer columns round JSON numbers half away from zero and accept integer text."""
    value = (
        f"CASE WHEN {_is(k, NUMBER)} THEN try_cast(round(try_cast({t} AS DECIMAL(38,18)), 0) AS {type_}) "
        f"WHEN {k} = {_q(STRING)} THEN try_cast(trim({t}) AS {type_}) END"
    )
    bad = f"({_in(k, BOOLEAN, ARRAY, OBJECT)} OR ({_in(k, NUMBER, STRING)} AND {VALUE} IS NULL))"
    return Field(value, bad)


def falsy(k: str, t: str) -> str:
    """Python truthiness of a JSON value: null, 0, 0.0, '', false, [] and {} are false."""
    return (
        f"({_in(k, ABSENT, NULL)} OR ({_is(k, NUMBER)} AND try_cast({t} AS DOUBLE) = 0) "
        f"OR ({k} = {_q(STRING)} AND {t} = '') OR ({k} = {_q(BOOLEAN)} AND {t} = 'false') "
        f"OR ({k} = {_q(ARRAY)} AND {t} = '[]') OR ({k} = {_q(OBJECT)} AND {t} = '{{}}'))"
    )


def air_value(k: str, t: str, index: bool = False) -> Field:
    """Pollutants and indices: falsy values give NULL; numeric text is parsed.

    Index numbers truncate toward zero; index text must be an integer.
    """
    if index:
        number = f"try_cast(try_cast({t} AS DECIMAL(38,18)) AS INT)"
        from_text = f"try_cast(trim({t}) AS INT)"
    else:
        number = f"try_cast({t} AS DOUBLE)"
        from_text = _as_double(f"trim({t})")
    no_value = falsy(k, t)
    value = (
        f"CASE WHEN {no_value} THEN NULL WHEN {_is(k, NUMBER)} THEN {number} "
        f"WHEN {k} = {_q(STRING)} THEN {from_text} END"
    )
    bad = f"(NOT {no_value} AND ({_in(k, BOOLEAN, ARRAY, OBJECT)} OR {VALUE} IS NULL))"
    return Field(value, bad)


def coordinate(k: str, t: str) -> Field:
    """Latitude or longitude: 0.0 when absent; null or non-numeric values are refused."""
    value = f"CASE WHEN {k} = {_q(ABSENT)} THEN 0.0D ELSE {_as_double(_number_text(k, t))} END"
    return Field(value, f"({k} <> {_q(ABSENT)} AND {VALUE} IS NULL)")


def local_clock(k: str, t: str) -> Field:
    """``yyyy-MM-dd HH:mm`` text to TIMESTAMP_NTZ, independent of the session time zone."""
    parts = ", ".join(
        f"try_cast(substring({t}, {pos}, {n}) AS INT)" for pos, n in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2))
    )
    value = (
        f"CASE WHEN {k} = {_q(STRING)} AND {t} RLIKE '{_LOCALTIME_PATTERN}' "
        f"THEN try_make_timestamp_ntz({parts}, 0) END"
    )
    return Field(value, f"(NOT {_in(k, ABSENT, NULL)} AND {VALUE} IS NULL)")


def first_item(k: str, t: str, head_kind: str, head_text: str) -> Field:
    """First element of a list, or first character of a bare string; NULL when empty or absent.

    ``head_kind``/``head_text`` describe the member's element ``[0]``.
    """
    value = (
        f"CASE WHEN {k} = {_q(ARRAY)} THEN CASE WHEN {_in(head_kind, STRING, NUMBER, BOOLEAN)} THEN {head_text} END "
        f"WHEN {k} = {_q(STRING)} AND {t} <> '' THEN substring({t}, 1, 1) END"
    )
    bad = (
        f"(({k} = {_q(ARRAY)} AND {_in(head_kind, ARRAY, OBJECT)}) "
        f"OR (NOT {falsy(k, t)} AND {_in(k, NUMBER, BOOLEAN, OBJECT)}))"
    )
    return Field(value, bad)
