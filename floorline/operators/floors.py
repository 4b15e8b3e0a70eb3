"""From ladders and unit slots to bid-floor entries and configurations.

``keys`` is the job key, optionally extended (for instance by object_key when
every percentile object of a scope is evaluated).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorline.functions import format_cpm
from floorline.policy import JOB, SCOPE
from floorline.sources.percentiles import spread_if_many

ENTRY_TYPE = (
    "struct<country_group_name:string,cpm:string,countries:struct<type:string,values:array<string>>>"
)


def assign_prices_by_slot(
    ladders: DataFrame, slots: DataFrame, extra: list[str] | None = None, n_objects: int = 0
) -> DataFrame:
    """Unit in slot i takes rung i of every ladder long enough to have one.

    An equi-join on (scope, slot) between the exploded ladders and the ranked units:
    short ladders drop out of later slots and spare rungs meet no unit. ``n_objects``
    tells from how many percentile objects the ladders come, if many.
    """
    extra = extra or []
    rungs = ladders.select(
        *SCOPE, *extra, "country", "country_pos", F.posexplode("prices").alias("slot", "cpm")
    )
    rungs = spread_if_many(rungs, n_objects, *SCOPE, "slot")
    units = slots.select(*JOB, "slot", "ad_unit_id", "ad_unit_name")
    return rungs.join(units, SCOPE + ["slot"]).select(
        *JOB, *extra, "slot", "ad_unit_id", "ad_unit_name", "country", "country_pos", "cpm"
    )


def group_countries_by_price(assigned: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Countries of a slot grouped by equal two-decimal price text, in country_pos order.

    entry_pos numbers a slot's groups by their smallest country_pos;
    country_group_name is the smallest country by code point, upper-cased.
    """
    keys = JOB + (extra or [])
    slot_keys = keys + ["slot", "ad_unit_id", "ad_unit_name"]
    grouped = (
        assigned.withColumn("cpm_text", format_cpm("cpm"))
        .groupBy(*slot_keys, "cpm_text")
        .agg(
            F.min("country_pos").alias("_first"),
            F.min("country").alias("_smallest"),
            F.array_sort(F.collect_list(F.struct("country_pos", "country"))).alias("_c"),
        )
    )
    w = Window.partitionBy(*keys, "slot").orderBy("_first")
    return grouped.select(
        *slot_keys,
        "cpm_text",
        (F.row_number().over(w) - 1).alias("entry_pos"),
        F.transform("_c", lambda x: x["country"]).alias("countries"),
        F.upper("_smallest").alias("country_group_name"),
    )


def floor_entries(groups: DataFrame) -> DataFrame:
    """One bid-floor entry per price group: countries sorted by code point, then lower-cased."""
    entry = F.struct(
        F.col("country_group_name"),
        F.col("cpm_text").alias("cpm"),
        F.struct(
            F.lit("INCLUDE").alias("type"),
            F.transform(F.array_sort("countries"), lambda c: F.lower(c)).alias("values"),
        ).alias("countries"),
    )
    return groups.withColumn("entry", entry)


def floor_configurations(entries: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Nest each slot's entries, by entry_pos, under its unit; slots without entries are absent."""
    keys = JOB + (extra or [])
    return (
        entries.groupBy(*keys, "slot", "ad_unit_id", "ad_unit_name")
        .agg(F.array_sort(F.collect_list(F.struct("entry_pos", "entry"))).alias("_e"))
        .select(
            *keys,
            "slot",
            "ad_unit_id",
            "ad_unit_name",
            F.transform("_e", lambda x: x["entry"]).cast(f"array<{ENTRY_TYPE}>").alias("bid_floors"),
        )
    )


def floor_entries_flat(entries: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One flat row per entry: price text, group name and comma-joined countries in stored order."""
    keys = JOB + (extra or [])
    return entries.select(
        *keys,
        "slot",
        "ad_unit_id",
        "ad_unit_name",
        "entry_pos",
        F.col("cpm_text").alias("cpm"),
        "country_group_name",
        F.array_join("entry.countries.values", ",").alias("countries"),
    )
