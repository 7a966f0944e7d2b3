"""Reading JSON text field by field without changing it."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from json.decoder import scanstring

_SPACE = re.compile(r"[ \t\n\r]*")
_STRING_OR_SPACE = re.compile(r'("(?:[^"\\]|\\.)*")|[ \t\n\r]+')


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_DECODER = json.JSONDecoder(parse_constant=_refuse, parse_int=str, parse_float=str)


def _skip(text: str, at: int, expected: str = "") -> int:
    """The place after white space and one of the ``expected`` characters."""
    at = _SPACE.match(text, at).end()
    if expected and text[at : at + 1] not in tuple(expected):
        raise ValueError(f"expected one of {expected} at {at}")
    return at + bool(expected)


def fields(text: str) -> Iterator[tuple[str, int, int, int]]:
    """Of every top-level field of a JSON object: its name, and where the name and the value start and the value ends.

    Raises ValueError if ``text`` is anything but one JSON object.
    """
    at = _skip(text, _skip(text, 0, "{"))
    if text[at : at + 1] != "}":
        while True:
            start = _skip(text, at)
            name, at = scanstring(text, _skip(text, start, '"'), True)
            value = _skip(text, _skip(text, at, ":"))
            _, end = _DECODER.raw_decode(text, value)
            yield name, start, value, end
            at = _skip(text, end, ",}")
            if text[at - 1] == "}":
                break
    else:
        at += 1
    if _skip(text, at) != len(text):
        raise ValueError("text after the object")


def compact(text: str) -> str:
    """JSON text without the white space between its parts."""
    return _STRING_OR_SPACE.sub(lambda found: found[1] or "", text)


def split_document(text: str | None, field: str = "key") -> tuple[bool, str | None, str | None]:
    """Whether ``text`` is a JSON object, its top-level ``field`` as text, and the text without that field.

    A repeated field is taken out everywhere, and its last value counts.
    """
    try:
        found = list(fields(text or ""))
    except (ValueError, RecursionError):
        return False, None, None
    kept = [text[start:end] for name, start, _, end in found if name != field]
    if len(kept) == len(found):
        return True, None, text
    value = next(text[start:end] for name, _, start, end in reversed(found) if name == field)
    key = json.loads(value) if value.startswith('"') else None if value == "null" else compact(value)
    if key is not None:
        key = key.encode("utf-8", "replace").decode()  # an escape can stand for half a character
    return True, key, "{" + ",".join(kept) + "}"
