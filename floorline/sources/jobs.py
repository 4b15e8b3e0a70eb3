"""Run requests to run scopes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorline.policy import JOB, FloorPolicy


def normalize_jobs(floor_jobs: DataFrame, policy: FloorPolicy = FloorPolicy()) -> DataFrame:
    """Distinct jobs with the default platform and ad type applied; other values verbatim."""
    return (
        floor_jobs.select(
            "customer_id",
            "app_id",
            F.coalesce("platform", F.lit(policy.default_platform)).alias("platform"),
            F.coalesce("ad_type", F.lit(policy.default_ad_type)).alias("ad_type"),
            "package_name",
        )
        .distinct()
        .select(*JOB)
    )
