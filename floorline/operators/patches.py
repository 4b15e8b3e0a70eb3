"""Change requests on ad-unit records: shallow patches, lookups and the whole change log.

A patch sets every field whose value is not null, replacing top-level values
whole; fields it does not name survive. Records stay JSON text and are parsed
into map<string, variant> only to merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorline.functions import json_map, map_to_json, non_null_fields, shallow_patch
from floorline.policy import FloorPolicy
from floorline.sources.units import first_listed_units, scan_ad_units


def distinct_requests(patches: DataFrame) -> DataFrame:
    """One row per patch_id; stored retries of a request are identical copies."""
    return patches.dropDuplicates(["patch_id"])


def lookup_ad_units(patches: DataFrame, ad_units: DataFrame, policy: FloorPolicy = FloorPolicy()) -> DataFrame:
    """Bulk lookup of the units named in change requests, with found=false for unknown ids."""
    wanted = patches.select("customer_id", "ad_unit_id").distinct()
    current = first_listed_units(scan_ad_units(ad_units, policy)).select(
        "customer_id", F.col("id").alias("ad_unit_id"), "record"
    )
    return wanted.join(current, ["customer_id", "ad_unit_id"], "left").select(
        "customer_id", "ad_unit_id", F.col("record").isNotNull().alias("found"), "record"
    )


def _has_base(base: str = "base"):
    m = json_map(base)
    return m.isNotNull() & (F.size(m) > 0)


def patch_ad_units(patches: DataFrame) -> DataFrame:
    """Requests that carry a non-empty base record, with their patched payload."""
    reqs = distinct_requests(patches).where(_has_base())
    return reqs.select(
        "patch_id",
        "customer_id",
        "ad_unit_id",
        map_to_json(shallow_patch(json_map("base"), json_map("fields"))).alias("payload"),
    )


def patch_with_lookup(patches: DataFrame, ad_units: DataFrame, policy: FloorPolicy = FloorPolicy()) -> DataFrame:
    """Every request patched: on its own base, or on the looked-up current record when it has none."""
    reqs = distinct_requests(patches).withColumn("used_lookup", ~_has_base())
    current = lookup_ad_units(patches, ad_units, policy).select("customer_id", "ad_unit_id", "record")
    joined = reqs.join(current, ["customer_id", "ad_unit_id"], "left")
    base = F.when(F.col("used_lookup"), json_map("record")).otherwise(json_map("base"))
    return joined.select(
        "patch_id",
        "customer_id",
        "ad_unit_id",
        "used_lookup",
        map_to_json(shallow_patch(base, json_map("fields"))).alias("payload"),
    )


def field_winners(patches: DataFrame) -> DataFrame:
    """Per (unit, field), the value of the last request that sets it, by (requested_at, patch_id).

    Applying shallow patches one after another leaves each top-level field with the
    value of the last request that set it, so the fold is an arg-max per field: an
    aggregate with map-side combining, which a unit with very many requests does
    not turn into one long task.
    """
    order = F.struct("requested_at", "patch_id")
    fields = distinct_requests(patches).select(
        "customer_id",
        "ad_unit_id",
        "requested_at",
        "patch_id",
        F.explode(non_null_fields(json_map("fields"))).alias("field", "_v"),
    )
    return fields.groupBy("customer_id", "ad_unit_id", "field").agg(
        F.max_by(F.to_json("_v"), order).alias("value"), F.max(order).alias("set_by")
    )


def request_counts(patches: DataFrame) -> DataFrame:
    """Per unit, the number of distinct requests and the last one applied."""
    order = F.struct("requested_at", "patch_id")
    return (
        distinct_requests(patches)
        .groupBy("customer_id", "ad_unit_id")
        .agg(F.count(F.lit(1)).alias("n_applied"), F.max_by("patch_id", order).alias("last_patch_id"))
    )


def merge_winners(records: DataFrame, winners: DataFrame) -> DataFrame:
    """records (customer_id, ad_unit_id, record) with each unit's winning field values set on it."""
    per_unit = winners.groupBy("customer_id", "ad_unit_id").agg(
        F.map_from_entries(F.collect_list(F.struct("field", F.parse_json("value")))).alias("_set")
    )
    joined = records.join(per_unit, ["customer_id", "ad_unit_id"], "left")
    merged = F.when(F.col("_set").isNull(), F.col("record")).otherwise(
        map_to_json(shallow_patch(json_map("record"), "_set"))
    )
    return joined.select("customer_id", "ad_unit_id", merged.alias("record"))


def apply_patch_log(patches: DataFrame, ad_units: DataFrame, policy: FloorPolicy = FloorPolicy()) -> DataFrame:
    """Each exported unit's state after all its requests, applied by (requested_at, patch_id).

    The starting state is the unit's scanned record at its lowest position; base
    records in requests are ignored; requests for unknown units are not applied.
    """
    units = first_listed_units(scan_ad_units(ad_units, policy)).select(
        "customer_id", F.col("id").alias("ad_unit_id"), "record"
    )
    known = units.select("customer_id", "ad_unit_id")
    applicable = patches.join(known, ["customer_id", "ad_unit_id"], "left_semi")
    merged = merge_winners(units, field_winners(applicable))
    counts = request_counts(applicable)
    return merged.join(counts, ["customer_id", "ad_unit_id"], "left").select(
        "customer_id",
        "ad_unit_id",
        F.coalesce("n_applied", F.lit(0)).cast("bigint").alias("n_applied"),
        "last_patch_id",
        "record",
    )
