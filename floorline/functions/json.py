"""Open JSON records as map<string, variant>: section filters and shallow patches.

Unit records carry fields the job never inspects, so they stay JSON text and are
parsed only to merge. Variant values keep nested JSON intact (key order and
number spelling may change, the parsed value does not).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_map(text: Column | str) -> Column:
    """Parse a JSON object into map<string, variant>; null when it is not an object."""
    return F.from_json(_col(text), "map<string,variant>")


def map_to_json(m: Column | str) -> Column:
    return F.to_json(_col(m))


def drop_sections(m: Column | str, drop: Iterable[str]) -> Column:
    """The map without the named top-level keys."""
    names = F.array(*[F.lit(s) for s in drop]) if drop else F.array().cast("array<string>")
    return F.map_filter(_col(m), lambda k, v: ~F.array_contains(names, k))


def non_null_fields(m: Column | str) -> Column:
    """Entries whose value is present and not JSON null: the fields a patch sets."""
    return F.map_filter(_col(m), lambda k, v: v.isNotNull() & ~F.is_variant_null(v))


def shallow_patch(base: Column | str, fields: Column | str) -> Column:
    """Set every non-null field of ``fields`` on ``base``, replacing top-level values whole."""
    setting = non_null_fields(F.coalesce(_col(fields), F.create_map().cast("map<string,variant>")))
    kept = F.map_filter(_col(base), lambda k, v: ~F.array_contains(F.map_keys(setting), k))
    return F.map_concat(kept, setting)


def json_list_length(text: Column | str, field: str) -> Column:
    """Length of a top-level JSON list field; null when absent or not a list."""
    return F.json_array_length(F.get_json_object(_col(text), f"$.{field}"))
