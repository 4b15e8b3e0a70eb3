"""The input tables of a floor run, read from one folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FLOOR_JOBS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("app_id", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("ad_type", T.StringType()),
        T.StructField("package_name", T.StringType()),
    ]
)
ARTIFACT_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)
PERCENTILE_FILES_SCHEMA = T.StructType(
    [T.StructField("object_key", T.StringType()), T.StructField("body", T.StringType())]
)
AD_UNITS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ad_format", T.StringType()),
        T.StructField("package_name", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("source_pos", T.LongType()),
        T.StructField("raw", T.StringType()),
    ]
)
UNIT_EXPERIMENTS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("ad_unit_id", T.StringType()),
        T.StructField("raw", T.StringType()),
    ]
)
UNIT_PATCHES_SCHEMA = T.StructType(
    [
        T.StructField("patch_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("ad_unit_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("base", T.StringType()),
        T.StructField("fields", T.StringType()),
    ]
)

SCHEMAS = {
    "floor_jobs": FLOOR_JOBS_SCHEMA,
    "artifact_listing": ARTIFACT_LISTING_SCHEMA,
    "percentile_files": PERCENTILE_FILES_SCHEMA,
    "ad_units": AD_UNITS_SCHEMA,
    "unit_experiments": UNIT_EXPERIMENTS_SCHEMA,
    "unit_patches": UNIT_PATCHES_SCHEMA,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its explicit schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class FloorTables:
    """The six tables of the floor domain."""

    floor_jobs: DataFrame
    artifact_listing: DataFrame
    percentile_files: DataFrame
    ad_units: DataFrame
    unit_experiments: DataFrame
    unit_patches: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "FloorTables":
        return cls(**{name: read_table(spark, root, name) for name in SCHEMAS})
