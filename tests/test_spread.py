"""Long histories are dealt to tasks by their number of objects; all values are made up for the tests."""

import datetime as dt

import pytest

from builders import T0, body, key, one_scope, unit
from floorline.plans.floor_run import FloorRun, floor_entries_by_file
from floorline.plans.history import floor_price_history
from floorline.plans.run_log import RunLog, final_audit_copies, live_unit_floors, resume_stopped_runs, undo_latest_floors
from floorline.sources import percentiles

REQUESTS = "run_id bigint, requested_at timestamp, customer_id bigint, app_id bigint, platform string, ad_type string, package_name string"
REPLIES = "customer_id bigint, ad_unit_id string, status bigint, body string"
OBJECTS = 20


@pytest.fixture
def tables(spark, monkeypatch):
    """More objects than two for each core, where a task should get only two."""
    monkeypatch.setattr(percentiles, "OBJECTS_PER_TASK", 2)
    objects = {key(f"2026-03-{i + 1:02d}"): body(("us", [0.001 * (i + 1)])) for i in range(OBJECTS)}
    return one_scope(spark, objects, [unit(1, "a2", "managed_2")])


@pytest.fixture
def log(spark, tables):
    runs = [(i, T0 + dt.timedelta(days=i), 1, 2, None, None, "com.test.app") for i in range(OBJECTS)]
    return RunLog(spark.createDataFrame(runs, REQUESTS), tables)


def test_floors_of_every_run(log):
    assert log.entries.rdd.getNumPartitions() == OBJECTS // 2
    assert log.unit_floors.rdd.getNumPartitions() == OBJECTS // 2 and log.unit_floors.count() == OBJECTS


def test_price_history(tables):
    history = floor_price_history(FloorRun(tables))
    assert history.rdd.getNumPartitions() == OBJECTS // 2 and history.count() == OBJECTS


def test_prices_of_every_object(tables):
    entries = floor_entries_by_file(FloorRun(tables))
    assert entries.rdd.getNumPartitions() == OBJECTS // 2 and entries.count() == OBJECTS


def test_live_floors(log):
    assert [(r.run_id, r.bid_floors[0].cpm, r.n_runs) for r in live_unit_floors(log).collect()] == [(OBJECTS - 1, "20.00", OBJECTS)]


def test_last_audit_copy(log):
    assert [(r.run_id, '"20.00"' in r.body) for r in final_audit_copies(log).collect()] == [(OBJECTS - 1, True)]


def test_undo_of_the_last_run(log):
    undone = undo_latest_floors(log).collect()
    assert [(r.run_id, r.previous_run_id, '"19.00"' in r.payload) for r in undone] == [(OBJECTS - 1, OBJECTS - 2, True)]


def test_refused_updates_of_the_last_run(spark, log):
    replies = spark.createDataFrame([(1, "a2", 500, "{}")], REPLIES)
    assert [(r.run_id, r.state, '"20.00"' in r.payload) for r in resume_stopped_runs(log, replies).collect()] == [(OBJECTS - 1, "failed", True)]
