"""Keep published floors current as new percentile objects arrive.

The stream's state holds each scope's newest candidate (as in latest.py). After
every micro-batch, only the scopes whose newest object differs from the applied
one are recomputed. The batch writes one row per such scope: the applied object, its
floors, and whether the object's content is still awaited. Each batch starts from what the
batches before it wrote, so a restart resumes exactly.

An object can be listed before its content arrives. Its scope then has no floors, as
in a batch run over the same tables, and is tried again in every later micro-batch and
whenever the stream starts, also without new listing rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from floorline.operators.floors import floor_entries_flat
from floorline.plans.floor_run import FloorRun, entries_for
from floorline.policy import SCOPE
from floorline.session import shared_dir
from floorline.streaming.latest import LATEST_SCHEMA, latest_per_scope
from floorline.streaming.changes import BATCH, newest_rows, read_changes, write_changes

FLAT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("app_id", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("ad_type", T.StringType()),
        T.StructField("package_name", T.StringType()),
        T.StructField("slot", T.IntegerType()),
        T.StructField("ad_unit_id", T.StringType()),
        T.StructField("ad_unit_name", T.StringType()),
        T.StructField("entry_pos", T.IntegerType()),
        T.StructField("cpm", T.StringType()),
        T.StructField("country_group_name", T.StringType()),
        T.StructField("countries", T.StringType()),
    ]
)
FLOOR_SCHEMA = T.StructType([f for f in FLAT_SCHEMA.fields if f.name not in SCOPE])
PUBLISHED_SCHEMA = T.StructType(
    [
        *LATEST_SCHEMA.fields,
        T.StructField("awaited", T.BooleanType()),
        T.StructField("floors", T.ArrayType(FLOOR_SCHEMA)),
    ]
)


def _refreshed(run: FloorRun, published: DataFrame, newest: DataFrame | None) -> DataFrame:
    """New rows for scopes with another newest object, and for those whose awaited content is there."""
    shared_dir(run.tables.floor_jobs.sparkSession)
    stored = run.tables.percentile_files.select("object_key").distinct()
    due = published.where("awaited").select(*LATEST_SCHEMA.names).join(stored, "object_key", "left_semi")
    if newest is not None:
        changed = newest.select(*LATEST_SCHEMA.names).join(published, SCOPE + ["object_key"], "left_anti")
        due = changed.unionByName(due.join(changed, SCOPE, "left_anti"))
    due = due.checkpoint()
    part = FloorRun(run.tables, run.policy)
    part.__dict__["jobs"] = run.jobs.join(due, SCOPE, "left_semi")
    flat = floor_entries_flat(entries_for(part, due.select(*SCOPE, "object_key")))
    floors = flat.groupBy(*SCOPE).agg(F.collect_list(F.struct(*FLOOR_SCHEMA.names)).alias("floors"))
    rows = due.join(stored.withColumn("_stored", F.lit(True)), "object_key", "left").join(floors, SCOPE, "left")
    return rows.withColumn("awaited", F.col("_stored").isNull()).select(*PUBLISHED_SCHEMA.names)


def start_incremental_refresh(
    load: Callable[[], FloorRun], listing: DataFrame, table_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the refresh stream; ``trigger`` defaults to processing what is available, then stopping.

    ``load`` opens the tables of the run. It is called for every micro-batch, so a
    long-running stream sees percentile objects and units that were added meanwhile.
    """
    run = load()
    spark = run.tables.floor_jobs.sparkSession
    arrived, written = f"{table_root.rstrip('/')}/arrived", read_published(spark, table_root)
    last = written.agg(F.max(BATCH)).first()[0]
    if last is not None:
        # Content that arrived since the last batch; a scope gets such a row once, as it then awaits nothing.
        found = _refreshed(run, newest_rows(written, SCOPE), None)
        found.withColumn(BATCH, F.lit(last | 1).cast("long")).write.mode("append").parquet(arrived)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            before = read_published(spark, table_root).where(F.col(BATCH) < 2 * batch_id)
            write_changes(_refreshed(load(), newest_rows(before, SCOPE), batch), f"{table_root.rstrip('/')}/batches", batch_id)
        finally:
            batch.unpersist()

    return (
        latest_per_scope(run.jobs, listing, run.policy)
        .writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_published(spark: SparkSession, table_root: str) -> DataFrame:
    """All rows written so far. Those of batch b are numbered 2b, and those written at a start after it 2b + 1."""
    parts = [read_changes(spark, f"{table_root.rstrip('/')}/{name}", PUBLISHED_SCHEMA) for name in ("batches", "arrived")]
    return parts[0].withColumn(BATCH, 2 * F.col(BATCH)).unionByName(parts[1])


def published_floors(run: FloorRun, table_root: str) -> DataFrame:
    """The floors the refresh stream has published so far."""
    spark = run.tables.floor_jobs.sparkSession
    published = newest_rows(read_published(spark, table_root), SCOPE)
    return published.select(*SCOPE, F.explode("floors").alias("floor")).select(*SCOPE, "floor.*").select(*FLAT_SCHEMA.names)


def incremental_floor_refresh(load: Callable[[], FloorRun], listing: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    """Run the refresh stream over what is available and return the published floors."""
    start_incremental_refresh(load, listing, table_root, checkpoint).awaitTermination()
    return published_floors(load(), table_root)
