"""Plan checks: the floor run stays in the JVM, has no Cartesian product and pushes work to the scans."""

import os

import pytest

from builders import body, key
from floorline import tasks
from floorline.sources.percentiles import read_percentile_files
from floorline.sources.tables import SCHEMAS

QUERIES = [
    "floor_entries_flat",
    "update_outbox",
    "scope_run_status",
    "floor_entries_by_file",
    "floor_change_since_previous_file",
    "floor_change_diff",
    "apply_patch_log",
    "identical_percentile_objects",
    "listing_anomalies",
    "shared_package_conflicts",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_or_cartesian(spark, data_dir, name):
    text = plan_text(getattr(tasks, name)(spark, os.path.join(data_dir, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in text, op


def test_scans_read_only_needed_columns(spark, data_dir):
    text = plan_text(tasks.filter_artifact_keys(spark, os.path.join(data_dir, "sf0.001")))
    assert "size_bytes" not in text
    assert "PushedFilters: [IsNotNull(object_key), Not(StringContains(object_key,/uploads/))" in text


def test_only_chosen_bodies_move(spark, data_dir):
    """With automatic broadcasts off, bodies meet the chosen keys before any shuffle."""
    folder = os.path.join(data_dir, "sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        chosen = tasks.scale_to_cpm(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = chosen.splitlines()
    shuffle = next(i for i, line in enumerate(lines) if "Repartition" in line)
    join = next(i for i, line in enumerate(lines) if "Join Inner" in line and "broadcast" in line)
    assert shuffle < join and not any("Repartition" in line for line in lines[join:])


def test_whole_histories_use_every_core_but_move_no_more_than_needed(spark, scratch):
    """One small file is spread over the cores; a table in many files is parsed where it is read."""
    rows = spark.createDataFrame([(key(f"d{i}"), body(("us", [0.001]))) for i in range(40)], SCHEMAS["percentile_files"])
    for n, exchanges in ((1, 1), (16, 0)):
        rows.repartition(n).write.option("maxRecordsPerFile", 40).parquet(f"{scratch}/{n}")
        spark.conf.set("spark.sql.files.openCostInBytes", "128m")
        try:
            plan = plan_text(read_percentile_files(spark.read.schema(SCHEMAS["percentile_files"]).parquet(f"{scratch}/{n}")))
        finally:
            spark.conf.unset("spark.sql.files.openCostInBytes")
        assert min(plan.count("Exchange"), 1) == exchanges
