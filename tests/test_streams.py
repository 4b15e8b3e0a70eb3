"""Streams end equal to the batch results, whatever the batch split, arrival order or restarts."""

import os

from pyspark.sql import functions as F

import pytest

from builders import T0, body, key, tables, unit
from compare import spark_rows
from floorline import tasks
from floorline.operators.patches import apply_patch_log
from floorline.plans.floor_run import FloorRun
from floorline.sources.tables import SCHEMAS, FloorTables
from floorline.streaming.changes import newest_rows, read_changes, write_changes
from floorline.streaming.latest import listing_stream, track_latest
from floorline.streaming.patch_log import apply_patch_stream, patch_stream
from floorline.streaming.refresh import incremental_floor_refresh


def write_chunks(df, folder, n, seed, start=0):
    """Write df's rows in random order as n Parquet files, one per future micro-batch."""
    parts = df.orderBy(F.rand(seed)).randomSplit([1.0] * n, seed)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{folder}/chunk-{start + i:03d}")


def test_a_batch_that_runs_again_replaces_its_own_changes(spark, scratch):
    schema = SCHEMAS["percentile_files"]
    write = lambda rows, batch: write_changes(spark.createDataFrame(rows, schema), f"{scratch}/t", batch)
    assert newest_rows(read_changes(spark, f"{scratch}/t", schema), ["object_key"]).count() == 0
    write([("a", "1"), ("b", "1")], 0)
    write([("a", "half"), ("x", "half")], 1)  # a try at the batch that failed afterwards
    write([("a", "2"), ("c", None)], 1)
    assert {tuple(r) for r in newest_rows(read_changes(spark, f"{scratch}/t", schema), ["object_key"]).collect()} == {("a", "2"), ("b", "1"), ("c", None)}


def test_latest_stream_with_restart(spark, data_dir, scratch):
    t = FloorTables.load(spark, os.path.join(data_dir, "sf0.01"))
    run = FloorRun(t)
    first, second = t.artifact_listing.randomSplit([0.5, 0.5], 7)
    incoming = f"{scratch}/listing"
    write_chunks(first, incoming, 3, 1)
    table, ckpt = f"{scratch}/latest", f"{scratch}/ckpt"
    track_latest(run.jobs, listing_stream(spark, incoming, glob="*.parquet", files_per_batch=1), table, ckpt)
    write_chunks(second, incoming, 3, 2, start=3)
    got = track_latest(run.jobs, listing_stream(spark, incoming, glob="*.parquet", files_per_batch=1), table, ckpt)
    assert spark_rows(got.select(*run.latest.columns)) == spark_rows(run.latest)


def test_incremental_refresh_equals_batch(spark, data_dir, scratch):
    t = FloorTables.load(spark, os.path.join(data_dir, "sf0.01"))
    run = FloorRun(t)
    incoming = f"{scratch}/listing"
    write_chunks(t.artifact_listing, incoming, 4, 3)
    got = incremental_floor_refresh(
        lambda: run, listing_stream(spark, incoming, files_per_batch=1), f"{scratch}/table", f"{scratch}/ckpt"
    )
    assert spark_rows(got.select(*run.flat.columns)) == spark_rows(run.flat)


def test_refresh_publishes_floors_once_awaited_content_arrives(spark, scratch):
    """Content arrives after its listing row: with the next listing row, or only before a restart."""
    jobs = [(1, app, "android", "reward", "com.test.app") for app in (2, 3)]
    keys = {app: key("2026-02-01", app=app) for app in (2, 3)}
    units = [unit(1, "u2", "managed_2")]
    rows = [(k, T0, 10) for k in keys.values()]

    def refreshed(listed, stored):
        t = tables(spark, jobs=jobs, listing=rows[:listed], files=[(keys[a], body(("us", [a / 1000]))) for a in stored], units=units)
        if listed > refreshed.listed:
            spark.createDataFrame(rows[refreshed.listed : listed], SCHEMAS["artifact_listing"]).coalesce(1).write.mode("append").parquet(f"{scratch}/listing")
            refreshed.listed = listed
        run = FloorRun(t)
        got = incremental_floor_refresh(lambda: run, listing_stream(spark, f"{scratch}/listing"), f"{scratch}/table", f"{scratch}/ckpt")
        assert spark_rows(got) == spark_rows(run.flat.select(*got.columns))
        return sorted((r["app_id"], r["cpm"]) for r in got.collect())

    refreshed.listed = 0
    assert refreshed(1, []) == []
    assert refreshed(2, [2]) == [(2, "2.00")]
    assert refreshed(2, [2]) == [(2, "2.00")]
    assert refreshed(2, [2, 3]) == [(2, "2.00"), (3, "3.00")]


def test_patch_stream_with_retries_and_restart(spark, data_dir, scratch):
    t = FloorTables.load(spark, os.path.join(data_dir, "odd"))
    incoming = f"{scratch}/patches"
    doubled = t.unit_patches.unionByName(t.unit_patches.sample(0.3, seed=5))
    early, late = doubled.randomSplit([0.6, 0.4], 11)
    write_chunks(early, incoming, 2, 4)
    apply_patch_stream(patch_stream(spark, incoming, files_per_batch=1), t.ad_units, f"{scratch}/table", f"{scratch}/ckpt")
    write_chunks(late, incoming, 2, 6, start=2)
    got = apply_patch_stream(patch_stream(spark, incoming, files_per_batch=1), t.ad_units, f"{scratch}/table", f"{scratch}/ckpt")
    want = apply_patch_log(t.unit_patches, t.ad_units)
    assert spark_rows(got.select(*want.columns), ["record"]) == spark_rows(want, ["record"])


@pytest.mark.parametrize(
    "stream,batch",
    [
        (tasks.latest_file_stream, tasks.latest_artifact),
        (tasks.incremental_floor_refresh, tasks.floor_entries_flat),
        (tasks.patch_log_stream, tasks.apply_patch_log),
    ],
)
def test_streams_read_tables_stored_as_folders(spark, data_dir, scratch, stream, batch):
    source = os.path.join(data_dir, "sf0.001")
    for name in SCHEMAS:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    want = batch(spark, source)
    json_columns = ["record"] if "record" in want.columns else []
    for folder in (source, scratch):
        got = stream(spark, folder).select(*want.columns)
        assert want.count() > 0 and spark_rows(got, json_columns) == spark_rows(want, json_columns)
