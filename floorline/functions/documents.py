"""Plain helpers over one parsed JSON document, for use inside Spark tasks."""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal


class Pairs(list):
    """The members of a JSON object as (key, value) pairs, repeated keys included."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def type_name(value: object) -> str:
    """The JSON type of a value read by ``typed_values`` or ``differences``."""
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (Pairs, dict)):
        return "object"
    return {str: "string", list: "array"}.get(type(value), "number")


def typed_values(text: str | None) -> Iterator[tuple[str, str]]:
    """(path, type) of every value in a document, itself first; an unreadable one is a single value of type 'invalid'.

    A path adds '/' and the key for an object's member and '[]' for a list's element.
    '~', '/' and '[' in keys are written '~0', '~1' and '~2'.
    """
    try:
        left = [("", json.loads(text or "", object_pairs_hook=Pairs, parse_constant=_no_constant, parse_int=len, parse_float=len))]
    except (ValueError, RecursionError):
        yield "", "invalid"
        return
    while left:
        path, value = left.pop()
        yield path, type_name(value)
        if isinstance(value, Pairs):
            left += [(f"{path}/{_escaped(key).replace('[', '~2')}", member) for key, member in value]
        elif isinstance(value, list):
            left += [(f"{path}[]", element) for element in value]


def differences(sent: str, held: str) -> Iterator[tuple[str, str | None, str | None]]:
    """(path, sent, held) of every value in which two JSON texts differ, as JSON texts; null where one side lacks it.

    Objects are compared by key and lists by position, at any depth; numbers are equal when
    their values are. A path adds '/' and the key or position; '~' and '/' in keys are written '~0' and '~1'.
    """
    left = [("", *(json.loads(text, parse_int=Decimal, parse_float=Decimal) for text in (sent, held)))]
    while left:
        path, a, b = left.pop()
        kinds = {type_name(a), type_name(b)}
        if kinds == {"object"}:
            members = [(_escaped(key), a.get(key, _ABSENT), b.get(key, _ABSENT)) for key in {**a, **b}]
        elif kinds == {"array"}:
            members = [(i, a[i] if i < len(a) else _ABSENT, b[i] if i < len(b) else _ABSENT) for i in range(max(len(a), len(b)))]
        else:
            if len(kinds) > 1 or a != b:
                yield path, _text(a), _text(b)
            continue
        for step, x, y in members:
            if x is _ABSENT or y is _ABSENT:
                yield f"{path}/{step}", _text(x), _text(y)
            else:
                left.append((f"{path}/{step}", x, y))


_ABSENT = object()


def _escaped(key: str) -> str:
    # A lone half of a surrogate pair, which an escape can spell, has no UTF-8 form.
    return key.encode("utf-8", "replace").decode().replace("~", "~0").replace("/", "~1")


def _text(value: object) -> str | None:
    """A value as JSON text; numbers keep their digits."""
    if value is _ABSENT:
        return None
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(key)}:{_text(member)}" for key, member in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_text, value)) + "]"
    return str(value) if isinstance(value, Decimal) else json.dumps(value)
