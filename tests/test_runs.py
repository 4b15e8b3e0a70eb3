"""Written runs: outbox, statuses and audits; reruns replace an interrupted attempt; strict mode writes nothing."""

import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from builders import body, key, one_scope, unit
from compare import spark_rows
from floorline.plans import sinks
from floorline.plans.floor_run import FloorRun, configurations_as_of, floor_entries_by_file
from floorline.policy import JOB
from floorline.sources.tables import FloorTables


@pytest.fixture(scope="module")
def run(spark, data_dir):
    return FloorRun(FloorTables.load(spark, os.path.join(data_dir, "sf0.01")))


def audits_of(root):
    """Every file below the audit root: path and parsed JSON."""
    return {str(path.relative_to(root)): json.loads(path.read_text()) for path in Path(root).rglob("*") if path.is_file() and not path.name.endswith(".crc")}


def test_refresh_writes_outbox_status_and_audit(spark, run, scratch):
    out = sinks.RunOutputs(scratch)
    written = sinks.refresh_unit_floors(run, out, "r1")
    assert spark_rows(written, ["payload"]) == spark_rows(run.outbox, ["payload"])
    statuses = spark.read.parquet(out.status).where(F.col("run_id") == "r1")
    assert statuses.count() == run.jobs.count()
    quarantined = spark.read.parquet(out.quarantine).where(F.col("run_id") == "r1")
    bad = statuses.where(F.col("status").isin("malformed_file", "missing_columns"))
    assert quarantined.count() == bad.select("customer_id", "app_id", "platform", "ad_type").distinct().count() > 0
    # One object per successful scope, at its key, with the scope's units in slot order as they stand after the run.
    want = {}
    ok = {tuple(r) for r in run.status.where("status = 'ok'").select(*JOB).collect()}
    for r in sorted(run.after_update.collect(), key=lambda r: r.slot):
        if (r.customer_id, r.app_id, r.platform, r.ad_type, r.package_name) in ok:
            name = f"floors/pctl/{r.customer_id}/{r.app_id}/uploads/ad_unit_configurations_{r.platform}_{r.ad_type}.json"
            want.setdefault(name, []).append(json.loads(r.record))
    assert len(want) == len(ok) > 0 and audits_of(out.audit) == want


def small_run(spark, cpm, *units):
    """One scope with one country's price and the given units, all made up for the test."""
    return FloorRun(one_scope(spark, {key(): body(("us", [cpm / 1000] * 3))}, [unit(1, uid, f"managed_{i + 2}", pos=i) for i, uid in enumerate(units)]))


def floors_in(units):
    return {u["id"]: [f["cpm"] for f in u.get("bid_floors", [])] for u in units}


def test_interrupted_rerun_keeps_the_finished_run(spark, scratch, monkeypatch):
    out = sinks.RunOutputs(scratch)
    sinks.refresh_unit_floors(small_run(spark, 1, "a", "b"), out, "r2")

    def killed(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(sinks, "write_audits", killed)
        sinks.refresh_unit_floors(small_run(spark, 2, "a"), out, "r2")
    cpms = lambda rows: {r.ad_unit_id: json.loads(r.payload)["bid_floors"][0]["cpm"] for r in rows.collect()}
    assert cpms(sinks.read_run(spark, out, "r2")) == {"a": "1.00", "b": "1.00"}
    assert [floors_in(x) for x in audits_of(out.audit).values()] == [{"a": ["1.00"], "b": ["1.00"]}]
    assert cpms(sinks.rerun_unit_floors(small_run(spark, 2, "a"), out, "r2")) == {"a": "2.00"}
    assert [floors_in(x) for x in audits_of(out.audit).values()] == [{"a": ["2.00"]}]


def test_a_scope_that_no_longer_publishes_has_no_units_in_its_audit(spark, scratch):
    out = sinks.RunOutputs(scratch)
    sinks.refresh_unit_floors(small_run(spark, 1, "a"), out, "r4")
    assert sinks.rerun_unit_floors(small_run(spark, 1), out, "r4").count() == 0
    assert list(audits_of(out.audit).values()) == [[]]


def test_first_attempt_interrupted(spark, run, scratch):
    out = sinks.RunOutputs(scratch)
    # A customer that the finished run has no rows for is made up for the test.
    partial = run.outbox.limit(5).withColumn("payload", F.lit('{"stale": true}')).withColumn("customer_id", F.lit(-1).cast("long"))
    sinks.write_outbox(partial, out.outbox, "r2", "interrupted")
    assert sinks.read_run(spark, out, "r2").count() == 0
    got = sinks.rerun_unit_floors(run, out, "r2")
    assert spark_rows(got, ["payload"]) == spark_rows(run.outbox, ["payload"])


def test_strict_mode_writes_nothing(spark, run, scratch):
    out = sinks.RunOutputs(scratch)
    with pytest.raises(sinks.RunStopped):
        sinks.refresh_unit_floors(run, out, "r3", strict=True)
    assert not os.path.exists(out.outbox) and not os.path.exists(out.status)


def test_backfill_latest_rows_equal_flat(spark, run):
    by_file = floor_entries_by_file(run)
    latest = by_file.join(run.latest.select("customer_id", "app_id", "platform", "ad_type", "object_key"), ["customer_id", "app_id", "platform", "ad_type", "object_key"], "left_semi")
    assert spark_rows(latest.drop("object_key")) == spark_rows(run.flat)


def test_as_of_after_everything_equals_flat(spark, run):
    newest = run.tables.artifact_listing.agg(F.max("last_modified")).first()[0]
    assert spark_rows(configurations_as_of(run, newest)) == spark_rows(run.flat)
