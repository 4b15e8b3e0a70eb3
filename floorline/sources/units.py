"""Ad-unit and experiment exports, with the optional sections a caller requests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorline.functions import drop_sections, json_map, map_to_json
from floorline.policy import FloorPolicy


def keep_sections(raw: str, requested: Iterable[str], policy: FloorPolicy = FloorPolicy()):
    """raw as JSON text without the optional sections that were not requested."""
    requested = set(requested)
    dropped = [s for s in policy.optional_sections if s not in requested]
    return map_to_json(drop_sections(json_map(raw), dropped))


def scan_ad_units(ad_units: DataFrame, policy: FloorPolicy = FloorPolicy(), sections: Iterable[str] | None = None) -> DataFrame:
    """Every listed unit with its position and its record restricted to the requested sections."""
    sections = policy.unit_sections if sections is None else tuple(sections)
    return ad_units.select(
        "customer_id",
        "source_pos",
        "id",
        "name",
        "ad_format",
        "package_name",
        keep_sections("raw", sections, policy).alias("record"),
    )


def first_listed_units(scanned: DataFrame) -> DataFrame:
    """One row per (customer_id, id): the record of its lowest source_pos."""
    return scanned.groupBy("customer_id", "id").agg(
        F.min_by("record", "source_pos").alias("record"), F.min("source_pos").alias("source_pos")
    )


def scan_ad_unit_experiments(
    experiments: DataFrame,
    ad_units: DataFrame,
    policy: FloorPolicy = FloorPolicy(),
    sections: Iterable[str] | None = None,
) -> DataFrame:
    """Experiments of units present in the export, with the requested sections (default all)."""
    sections = policy.optional_sections if sections is None else tuple(sections)
    known = ad_units.select("customer_id", F.col("id").alias("ad_unit_id")).distinct()
    return experiments.join(known, ["customer_id", "ad_unit_id"], "left_semi").select(
        "customer_id", "ad_unit_id", keep_sections("raw", sections, policy).alias("record")
    )
