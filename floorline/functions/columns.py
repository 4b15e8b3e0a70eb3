"""Scalar column expressions, all built from Spark's own functions."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _non_ascii_decimal_digits() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit (category Nd) and its ASCII digit value.

    Built from the Unicode database so that a name number written in any script
    sorts by its value, as Python's ``int`` reads it.
    """
    digits, values = [], []
    for code in range(128, sys.maxunicode + 1):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            digits.append(ch)
            values.append(str(unicodedata.decimal(ch)))
    return "".join(digits), "".join(values)


_DIGITS_FROM, _DIGITS_TO = _non_ascii_decimal_digits()

# White space as Python's str.strip() sees it: the Unicode White_Space property plus
# the information separators U+001C to U+001F.
_SPACE_CLASS = r"\p{IsWhite_Space}\x{1C}-\x{1F}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _suffix_digits(name: Column | str) -> Column:
    """ASCII digits after the final underscore when the name ends in '_' and digits, else ''; one line feed at the end is ignored."""
    ascii_name = F.translate(_col(name), _DIGITS_FROM, _DIGITS_TO)
    return F.regexp_extract(ascii_name, r"_([0-9]+)\n?\z", 1)


def numeric_suffix(name: Column | str) -> Column:
    """The ordering number at the end of a unit name as decimal(38,0); 0 without one, null for null."""
    digits = _suffix_digits(name)
    value = F.when(digits == "", F.lit("0")).otherwise(digits).try_cast("decimal(38,0)")
    return F.when(_col(name).isNotNull(), value)


def suffix_order(name: Column | str) -> Column:
    """An exact sort key for the name number, valid beyond 38 digits: (digit count, digits)."""
    stripped = F.regexp_replace(_suffix_digits(name), r"^0+", "")
    return F.struct(F.length(stripped).alias("n_digits"), stripped.alias("digits"))


def format_cpm(cpm: Column | str) -> Column:
    """Two-decimal price text, rounding the exact binary value half to even (Python's '.2f')."""
    return F.call_function("format_number", _col(cpm), F.lit("0.00"))


def is_blank(country: Column | str) -> Column:
    """True when the country is null, empty or only white space."""
    c = _col(country)
    return c.isNull() | ~c.rlike(f"[^{_SPACE_CLASS}]")


def normalised_country(country: Column | str) -> Column:
    """The country trimmed of white space and lower-cased."""
    trimmed = F.regexp_replace(_col(country), f"^[{_SPACE_CLASS}]+|[{_SPACE_CLASS}]+$", "")
    return F.lower(trimmed)


def classify_key(object_key: Column | str, root_depth: int = 2) -> Column:
    """Split an artifact key into customer_id, app_id, folder, file_name and kind.

    Keys look like '<root>/<customer>/<app>/<folder>/<name>', where the root has
    ``root_depth`` segments. Ids are read
    only when all ASCII digits; kind is 'audit' for the uploads folder, else
    'percentile' for '.json' files, else 'other'.
    """
    parts = F.split(_col(object_key), "/", -1)
    n = F.size(parts)

    def seg(i: int) -> Column:
        return F.when(n >= root_depth + i, F.element_at(parts, root_depth + i))

    def as_id(s: Column) -> Column:
        return F.when(s.rlike(r"^[0-9]+$"), s.try_cast("bigint"))

    folder = seg(3)
    file_name = F.when(n >= root_depth + 4, F.array_join(F.slice(parts, root_depth + 4, 1 << 30), "/"))
    kind = (
        F.when(folder == "uploads", F.lit("audit"))
        .when(file_name.endswith(".json"), F.lit("percentile"))
        .otherwise(F.lit("other"))
    )
    return F.struct(
        as_id(seg(1)).alias("customer_id"),
        as_id(seg(2)).alias("app_id"),
        folder.alias("folder"),
        file_name.alias("file_name"),
        kind.alias("kind"),
    )
