"""Fallback JSON splitter that preserves raw value text, for the rare frames that Spark's parser rejects or rounds.

There is no limit on nesting depth or on the length of numbers, keys and strings. This code runs on executors.
"""

from __future__ import annotations

import json
import re
from collections.abc import Container

_TOKEN = re.compile(
    r"""[ \t\n\r]*+(?:(?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")"""
    r"""|(?P<scalar>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)|(?P<mark>[][{}:,]))"""
)
_VALUE = ("string", "scalar", "[", "{")


def split_json(text: str) -> list[str] | None:
    """Split JSON into raw array elements or alternating object keys and values; return ``None`` if not strict JSON."""
    parts, bracket_stack = [], []
    position = 0
    start = 0
    expected = _VALUE
    at_key = False
    while expected:
        token = _TOKEN.match(text, position)
        kind = token and (token["mark"] or token.lastgroup)
        if kind not in expected:
            return None
        position = token.end()
        if len(bracket_stack) == 1 and kind in _VALUE:
            start = token.start(token.lastgroup)
        if kind in ("[", "{", ",", ":"):
            bracket_stack += {"[": "]", "{": "}"}.get(kind, "")
            at_key = bracket_stack[-1] == "}" and kind != ":"
            expected = (("string",) if at_key else _VALUE) + (
                (bracket_stack[-1],) if kind in "[{" else ()
            )
            continue
        if kind in ("]", "}"):
            bracket_stack.pop()
            at_key = False
        if len(bracket_stack) == 1:
            parts.append(text[start:position])
        expected = (
            (":",) if at_key else (",", bracket_stack[-1]) if bracket_stack else ()
        )
    return None if text[position:].strip(" \t\n\r") else parts


def _parse_ticker(element: str, keys: Container[str]) -> dict | None:
    if not element.startswith("{"):
        return None
    members = split_json(element)
    raw_values = {
        key: value
        for key, value in zip(map(json.loads, members[::2]), members[1::2])
        if key in keys
    }
    quoted_values = {
        key: raw if raw.startswith('"') or raw == "null" else json.dumps(raw)
        for key, raw in raw_values.items()
    }
    fields = ",".join(f'"{key}":{text}' for key, text in quoted_values.items())
    return {
        "named": raw_values.get("s", "").startswith('"'),
        "fields": f"{{{fields}}}",
        "content": element,
    }


def split_frame(payload: bytes | None, keys: Container[str]) -> dict | None:
    """Split ``payload`` into ``tickers``, or return ``None`` if it is not strict JSON.

    ``tickers`` is ``None`` unless the payload is an array, and non-object elements become ``None``. Each object
    yields ``content`` (its raw text), ``named`` (whether its symbol is a string) and ``fields`` (a flat JSON object
    with the values of ``keys`` as text; the last value wins for duplicate keys).
    """
    text = (payload or b"").decode(errors="replace")
    if (elements := split_json(text)) is None:
        return None
    return {
        "tickers": (
            [_parse_ticker(element, keys) for element in elements]
            if text.lstrip().startswith("[")
            else None
        )
    }
