"""Apply change requests to unit state as they arrive on a stream.

Retried copies are dropped by a streaming de-duplication on patch_id, whose
state survives restarts through the checkpoint. Each batch writes one row per unit that it
touches: how many requests there were, the last one, and for every field the value of the
last request that sets it. Reading the table puts the batches together, whatever
their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from floorline.operators.patches import merge_winners
from floorline.functions import json_map, non_null_fields
from floorline.policy import FloorPolicy
from floorline.sources.tables import UNIT_PATCHES_SCHEMA
from floorline.sources.units import first_listed_units, scan_ad_units
from floorline.streaming.changes import read_changes, write_changes

UNIT = ["customer_id", "ad_unit_id"]
ORDER = T.StructType([T.StructField("requested_at", T.TimestampType()), T.StructField("patch_id", T.LongType())])
CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("ad_unit_id", T.StringType()),
        T.StructField("n_applied", T.LongType()),
        T.StructField("last", ORDER),
        T.StructField(
            "fields",
            T.ArrayType(T.StructType([T.StructField("field", T.StringType()), T.StructField("value", T.StringType()), T.StructField("set_by", ORDER)])),
        ),
    ]
)


def patch_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Change requests arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(UNIT_PATCHES_SCHEMA).option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def unit_changes(requests: DataFrame) -> DataFrame:
    """One row per unit with what the requests change in it."""
    counts = requests.groupBy(*UNIT).agg(F.count("*").alias("n_applied"), F.max(F.struct("requested_at", "patch_id")).alias("last"))
    order = F.struct("requested_at", "patch_id").alias("set_by")
    fields = requests.select(*UNIT, order, F.explode(non_null_fields(json_map("fields"))).alias("field", "value"))
    fields = fields.groupBy(*UNIT, "field").agg(F.max_by(F.to_json("value"), "set_by").alias("value"), F.max("set_by").alias("set_by"))
    per_unit = fields.groupBy(*UNIT).agg(F.collect_list(F.struct("field", "value", "set_by")).alias("fields"))
    return counts.join(per_unit, UNIT, "left").select(*CHANGES_SCHEMA.names)


def start_patch_stream(patches: DataFrame, table_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the change-log stream; ``trigger`` defaults to processing what is available, then stopping."""
    requests = patches.dropDuplicates(["patch_id"]).writeStream.outputMode("append")
    return (
        requests.foreachBatch(lambda batch, batch_id: write_changes(unit_changes(batch), table_root, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def unit_state(ad_units: DataFrame, table_root: str, policy: FloorPolicy = FloorPolicy()) -> DataFrame:
    """Each exported unit's state as of the last applied batch."""
    changes = read_changes(ad_units.sparkSession, table_root, CHANGES_SCHEMA)
    counts = changes.groupBy(*UNIT).agg(F.sum("n_applied").alias("n_applied"), F.max("last").alias("last"))
    fields = changes.select(*UNIT, F.inline("fields")).groupBy(*UNIT, "field").agg(F.max_by("value", "set_by").alias("value"))
    start = first_listed_units(scan_ad_units(ad_units, policy)).withColumnRenamed("id", "ad_unit_id").drop("source_pos")
    return merge_winners(start, fields).join(counts, UNIT, "left").select(
        *UNIT, F.coalesce("n_applied", F.lit(0)).cast("long").alias("n_applied"), F.col("last.patch_id").alias("last_patch_id"), "record"
    )


def apply_patch_stream(
    patches: DataFrame,
    ad_units: DataFrame,
    table_root: str,
    checkpoint: str,
    policy: FloorPolicy = FloorPolicy(),
) -> DataFrame:
    """Run the change-log stream over what is available and return the unit table."""
    start_patch_stream(patches, table_root, checkpoint).awaitTermination()
    return unit_state(ad_units, table_root, policy)
