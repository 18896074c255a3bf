"""Splitting payloads into flat JSON objects and reading their fields.

A tick payload is one or more *flat* JSON objects (every value a string,
number, ``true``, ``false`` or ``null``) written back to back, one per line
or pretty-printed, with only JSON white space (space, tab, CR, LF) around
them.  Spark's JSON reader silently keeps only the first of several
back-to-back objects, so payloads are split here with a Java regular
expression that follows the JSON grammar for flat objects; braces, quotes
and escapes inside strings do not end an object.  Every quantifier is
possessive, so matching is linear and never backtracks.

Field values are taken as text from the first member with the key: strings
are decoded (``from_json`` resolves escapes, only where a backslash occurs)
and numbers keep their exact JSON text (``28000.50`` stays ``28000.50``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space, a string with its escapes, a number, and a flat object.
WS = r"[ \t\r\n]*+"
STRING = r'"(?:[^"\\\x00-\x1F]++|\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4}))*+"'
NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
VALUE = rf"(?:{STRING}|{NUMBER}|true|false|null)"
MEMBER = rf"{STRING}{WS}:{WS}{VALUE}"
FLAT_OBJECT = rf"\{{{WS}(?:{MEMBER}{WS}(?:,{WS}{MEMBER}{WS})*+)?+\}}"
# A whole payload: one or more flat objects with only white space around them.
OBJECT_SEQUENCE = rf"^{WS}(?:{FLAT_OBJECT}{WS})++\z"


def valid_text(data: Column) -> Column:
    """``data`` (BINARY) as a string, or null when it is not valid UTF-8."""
    text = data.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def split_objects(text: Column) -> Column:
    """The flat JSON objects of ``text`` as an array of their exact texts.

    Null when ``text`` is null, empty, or anything but a sequence of flat
    objects separated by white space (plain text, truncated, nested or
    single-quoted objects).
    """
    return F.when(
        text.rlike(OBJECT_SEQUENCE),
        F.regexp_extract_all(text, F.lit(FLAT_OBJECT), F.lit(0)),
    )


def _member_value(record: Column, name: str, value_pattern: str) -> Column:
    """Text of the first value of key ``name`` in a flat object matching ``value_pattern``.

    In a validated flat object a key is always preceded by ``{`` or ``,``
    and white space, and cannot be confused with text inside a string,
    since an unescaped quote always ends a string.
    """
    pattern = rf"[{{,]{WS}\"{name}\"{WS}:{WS}({value_pattern})"
    return F.regexp_extract(record, pattern, 1)


def _decode_string(token: Column) -> Column:
    """The text of a JSON string token; escapes are resolved only where present."""
    plain = token.substr(F.lit(2), F.length(token) - F.lit(2))
    escaped = F.from_json(F.concat(F.lit('{"v":'), token, F.lit("}")), "v STRING").getField("v")
    return F.when(token.contains("\\"), escaped).otherwise(plain)


def field_is_string(record: Column, name: str) -> Column:
    """True when key ``name`` of the flat object ``record`` holds a JSON string."""
    return _member_value(record, name, VALUE).startswith('"')


def field_text(record: Column, name: str) -> Column:
    """Value of key ``name`` in flat object ``record`` as text.

    Strings are decoded (escapes resolved), numbers keep their exact JSON
    text, ``true``/``false`` become those words, and a missing key or JSON
    ``null`` gives null.
    """
    token = _member_value(record, name, VALUE)
    return (
        F.when(token.startswith('"'), _decode_string(token))
        .when((token == F.lit("")) | (token == F.lit("null")), F.lit(None).cast("string"))
        .otherwise(token)
    )


def members(record: Column) -> Column:
    """The distinct ``(field, type)`` pairs of a flat object; types are string, number, boolean and null."""
    pattern = F.lit(rf"({STRING}){WS}:{WS}({VALUE})")
    kind = lambda token: (
        F.when(token.startswith('"'), "string").when(token == "null", "null").when(token.isin("true", "false"), "boolean").otherwise("number")
    )
    return F.array_distinct(F.zip_with(
        F.regexp_extract_all(record, pattern, F.lit(1)), F.regexp_extract_all(record, pattern, F.lit(2)),
        lambda name, value: F.struct(_decode_string(name).alias("field"), kind(value).alias("type")),
    ))
