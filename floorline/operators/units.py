"""Managed ad units of each job and their slots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorline.functions import numeric_suffix, suffix_order
from floorline.policy import JOB, FloorPolicy


def managed_units(ad_units: DataFrame, policy: FloorPolicy = FloorPolicy(), keep: list[str] | None = None) -> DataFrame:
    """Units that some job may control: their format in lower case, plus the columns named in ``keep``."""
    return ad_units.where(
        F.col("name").isNotNull()
        & F.col("ad_format").isNotNull()
        & F.lower("name").contains(policy.marker.lower())
        & ~F.col("name").endswith(policy.exclude_suffix)
    ).select(
        "customer_id",
        "package_name",
        F.lower("ad_format").alias("format"),
        "source_pos",
        F.col("id").alias("ad_unit_id"),
        F.col("name").alias("ad_unit_name"),
        *(keep or []),
    )


def filter_managed_units(jobs: DataFrame, ad_units: DataFrame, policy: FloorPolicy = FloorPolicy()) -> DataFrame:
    """Units whose floors a job controls.

    Same customer and package (exact text), ad format equal to the job's ad type
    in any case, the marker in the name in any case, and a name not ending in the
    excluded suffix. Platform is not compared. A unit listed twice is selected twice.
    """
    keyed = jobs.withColumn("format", F.lower("ad_type"))
    return keyed.join(managed_units(ad_units, policy), ["customer_id", "package_name", "format"]).select(
        *JOB, "source_pos", "ad_unit_id", "ad_unit_name"
    )


def rank_unit_slots(selected: DataFrame, keys: list[str] | None = None, bucket_width: int = 1 << 20) -> DataFrame:
    """Number each job's units from 0 by name number, equal numbers in export order.

    The order is (name number, source_pos). One job may hold a large share of all
    units, so the job is not sorted as one window: rows are cut into ordered
    buckets of (name number, source_pos // bucket_width), each bucket is ranked on
    its own, and a bucket's offset is the count of the job's rows in earlier
    buckets (a window over the small per-bucket counts).
    """
    keys = keys or JOB
    order = suffix_order("ad_unit_name")
    rows = selected.select(
        *keys,
        "source_pos",
        "ad_unit_id",
        "ad_unit_name",
        numeric_suffix("ad_unit_name").alias("suffix"),
        F.struct(
            order["n_digits"].alias("n_digits"),
            order["digits"].alias("digits"),
            F.floor(F.col("source_pos") / F.lit(bucket_width)).alias("block"),
        ).alias("_bucket"),
    )
    counts = rows.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys, "_bucket").orderBy("source_pos")
    ranked = rows.join(offsets, [*keys, "_bucket"])
    return ranked.select(
        *keys,
        "source_pos",
        "ad_unit_id",
        "ad_unit_name",
        "suffix",
        (F.col("_offset") + F.row_number().over(within) - 1).cast("int").alias("slot"),
    )
