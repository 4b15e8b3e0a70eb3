"""The object listing: key parsing, per-scope candidates and the newest file of each scope."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorline.functions import classify_key
from floorline.policy import SCOPE, FloorPolicy


def scan_artifact_listing(listing: DataFrame, policy: FloorPolicy = FloorPolicy()) -> DataFrame:
    """One row per listed object with its key split into customer, app, folder, file name and kind."""
    parsed = listing.withColumn("_k", classify_key("object_key", policy.root_depth))
    return parsed.select(
        "object_key",
        "_k.customer_id",
        "_k.app_id",
        "_k.folder",
        "_k.file_name",
        "_k.kind",
        "last_modified",
        "size_bytes",
    )


def input_prefix(policy: FloorPolicy, customer_id: Column | str = "customer_id", app_id: Column | str = "app_id") -> Column:
    """'<root>/<customer_id>/<app_id>/': the folder holding a scope's percentile objects."""
    return F.concat_ws(
        "/",
        F.lit(policy.artifact_root),
        F.col(customer_id).cast("string") if isinstance(customer_id, str) else customer_id.cast("string"),
        F.col(app_id).cast("string") if isinstance(app_id, str) else app_id.cast("string"),
        F.lit(""),
    )


def artifact_paths(jobs: DataFrame, policy: FloorPolicy = FloorPolicy()) -> DataFrame:
    """Each scope's input prefix and the key of its audit copy."""
    prefix = input_prefix(policy)
    return (
        jobs.select(*SCOPE)
        .distinct()
        .select(
            *SCOPE,
            prefix.alias("input_prefix"),
            F.concat(
                prefix,
                F.lit("uploads/ad_unit_configurations_"),
                F.col("platform"),
                F.lit("_"),
                F.col("ad_type"),
                F.lit(".json"),
            ).alias("audit_key"),
        )
    )


def filter_artifact_keys(jobs: DataFrame, listing: DataFrame, policy: FloorPolicy = FloorPolicy()) -> DataFrame:
    """Every listed object that belongs to a scope: under its prefix, ending '<platform>_<ad_type>.json'.

    Audit copies under '/uploads/' are never inputs; the date folder is not checked.
    The join is an equi-join on the key prefix up to the app, so each app's keys only
    meet that app's few scopes.
    """
    scopes = jobs.select(*SCOPE).distinct().withColumn("_prefix", input_prefix(policy))
    keys = listing.select(
        "object_key",
        "last_modified",
        F.regexp_extract("object_key", f"^((?:[^/]*/){{{policy.root_depth + 2}}})", 1).alias("_prefix"),
    ).where(~F.col("object_key").contains("/uploads/"))
    suffix = F.concat(F.col("platform"), F.lit("_"), F.col("ad_type"), F.lit(".json"))
    return (
        scopes.join(keys, "_prefix")
        .where(F.col("object_key").endswith(suffix))
        .select(*SCOPE, "object_key", "last_modified")
    )


def newest_first(last_modified: Column | str = "last_modified", object_key: Column | str = "object_key") -> Column:
    """Order key that is smallest for the newest object; equal times go to the smallest key."""
    lm = F.col(last_modified) if isinstance(last_modified, str) else last_modified
    key = F.col(object_key) if isinstance(object_key, str) else object_key
    return F.struct((-F.unix_micros(lm)).alias("neg_micros"), key.alias("key"))


def latest_artifact(candidates: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The newest candidate per scope by modified time, ties to the smallest key.

    An aggregate (partial, then final) rather than a sort, so a scope with very
    many objects is reduced on the map side.
    """
    keys = keys or SCOPE
    best = F.min_by(F.struct("object_key", "last_modified"), newest_first())
    return candidates.groupBy(*keys).agg(best.alias("_b")).select(*keys, "_b.object_key", "_b.last_modified")
