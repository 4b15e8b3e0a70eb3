"""The newest percentile object of each scope, tracked over a stream of listing rows.

The per-scope arg-max lives in Structured Streaming's state store (an update-mode
aggregation), so arrival order, batch split and late rows do not matter and the
state survives restarts through the checkpoint. Each batch writes the scopes it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from floorline.policy import SCOPE, FloorPolicy
from floorline.sources.listing import filter_artifact_keys, latest_artifact
from floorline.sources.tables import ARTIFACT_LISTING_SCHEMA
from floorline.streaming.changes import newest_rows, read_changes, write_changes

LATEST_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("app_id", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("ad_type", T.StringType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("last_modified", T.TimestampType()),
    ]
)


def listing_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Listing rows arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(ARTIFACT_LISTING_SCHEMA).option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def latest_per_scope(jobs: DataFrame, listing: DataFrame, policy: FloorPolicy = FloorPolicy()) -> DataFrame:
    """Streaming arg-max of each scope's candidates (stream-static join with the jobs)."""
    return latest_artifact(filter_artifact_keys(jobs, listing, policy))


def start_tracking_latest(
    jobs: DataFrame,
    listing: DataFrame,
    table_root: str,
    checkpoint: str,
    policy: FloorPolicy = FloorPolicy(),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the stream that keeps each scope's newest object in the table of changes at ``table_root``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process what is
    available, then stop).
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch.select(*LATEST_SCHEMA.names), table_root, batch_id)

    return (
        latest_per_scope(jobs, listing, policy)
        .writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def track_latest(
    jobs: DataFrame, listing: DataFrame, table_root: str, checkpoint: str, policy: FloorPolicy = FloorPolicy()
) -> DataFrame:
    """Run the stream over what is available, then return the tracked newest object per scope."""
    start_tracking_latest(jobs, listing, table_root, checkpoint, policy).awaitTermination()
    return newest_rows(read_changes(jobs.sparkSession, table_root, LATEST_SCHEMA), SCOPE)
