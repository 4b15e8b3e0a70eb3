"""Column expressions shared by the operators: name numbers, price text, blank tests, JSON merging."""

from floorline.functions.columns import (
    classify_key,
    format_cpm,
    is_blank,
    normalised_country,
    numeric_suffix,
    suffix_order,
)
from floorline.functions.json import (
    drop_sections,
    json_list_length,
    json_map,
    map_to_json,
    non_null_fields,
    shallow_patch,
)

__all__ = [
    "classify_key",
    "drop_sections",
    "format_cpm",
    "is_blank",
    "json_list_length",
    "json_map",
    "map_to_json",
    "non_null_fields",
    "normalised_country",
    "numeric_suffix",
    "shallow_patch",
    "suffix_order",
]
