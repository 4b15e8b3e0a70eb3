"""Floors over a log of runs: each run sees the objects of its time, and later runs take units over."""

import datetime as dt
import json
import os

import pytest

from builders import T0, body, key, one_scope, unit
from compare import spark_rows
from floorline import tasks
from floorline.plans.floor_run import FloorRun, configurations_as_of
from floorline.plans.run_log import RunLog, final_audit_copies, floor_entries_flat_by_run, live_unit_floors, undo_latest_floors
from floorline.policy import JOB, SCOPE
from floorline.sources.tables import FloorTables, read_table

REQUESTS = "run_id bigint, requested_at timestamp, customer_id bigint, app_id bigint, platform string, ad_type string, package_name string"


def day(n):
    return T0 + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def log(spark):
    """Objects of day 0 (1.00) and day 2 (2.00); two packages share the scope. All values are made up for the test."""
    objects = {key("2026-03-01"): body(("us", [0.001])), key("2026-03-03"): body(("us", [0.002]))}
    own = {"bid_floors": None}
    units = [
        unit(1, "a2", "managed_2", pos=0, extra=own),
        unit(1, "b2", "managed_2", package="com.test.lite", pos=1, extra={"bid_floors": [{"cpm": "9.00"}]}),
    ]
    tables = one_scope(spark, objects, units, times={key("2026-03-01"): day(0), key("2026-03-03"): day(2)})
    runs = [
        (9, day(-1), 1, 2, None, None, "com.test.app"),  # before any object
        (3, day(0), 1, 2, None, None, "com.test.app"),
        (2, day(3), 1, 2, "android", "reward", "com.test.app"),
        (2, day(3), 1, 2, "android", "reward", "com.test.app"),  # logged twice
        (1, day(4), 1, 2, None, "reward", "com.test.lite"),
        (7, day(5), 1, 2, None, None, "com.test.none"),  # selects no units
    ]
    return RunLog(spark.createDataFrame(runs, REQUESTS), tables)


def test_each_run_uses_the_objects_of_its_time(log):
    got = floor_entries_flat_by_run(log).select("run_id", "ad_unit_id", "cpm", "audit_run_id").collect()
    assert sorted(map(tuple, got)) == [(1, "b2", "2.00", 1), (2, "a2", "2.00", 1), (3, "a2", "1.00", 1)]


def test_the_last_run_of_a_unit_is_live(log):
    got = live_unit_floors(log).collect()
    assert sorted((r["ad_unit_id"], r["run_id"], r["bid_floors"][0]["cpm"], r["n_runs"], r["n_scopes"]) for r in got) == [
        ("a2", 2, "2.00", 2, 1),
        ("b2", 1, "2.00", 1, 1),
    ]


def test_undo_restores_the_floors_before(log):
    got = {r["ad_unit_id"]: r for r in undo_latest_floors(log).collect()}
    assert (got["a2"]["run_id"], got["a2"]["previous_run_id"]) == (2, 3)
    assert [f["cpm"] for f in json.loads(got["a2"]["payload"])["bid_floors"]] == ["1.00"]
    assert (got["b2"]["run_id"], got["b2"]["previous_run_id"]) == (1, None)
    assert json.loads(got["b2"]["payload"])["bid_floors"] == [{"cpm": "9.00"}]


def test_runs_equal_floors_as_of_their_request(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    by_run = tasks.floor_entries_flat_by_run(spark, folder).drop("audit_key", "audit_run_id").cache()
    requests = read_table(spark, folder, "run_requests").dropDuplicates(["run_id"])
    busy = by_run.select("run_id").distinct().join(requests, "run_id").orderBy("run_id").collect()
    assert busy
    tables = FloorTables.load(spark, folder)
    for request in (busy[0], busy[-1]):
        tables.floor_jobs = requests.where(f"run_id = {request['run_id']}").select(*tables.floor_jobs.columns)
        want = configurations_as_of(FloorRun(tables), request["requested_at"])
        assert spark_rows(by_run.where(f"run_id = {request['run_id']}").drop("run_id")) == spark_rows(want)


def test_audit_holds_floors_as_of_its_run(spark):
    """Two apps share units; the second app's runs change units of the first app's audit before and after it is saved."""
    objects = {key(app=app): body(("us", [app / 1000] * 2)) for app in (2, 3)}
    units = [unit(1, uid, name, pos=i, extra=extra) for i, (uid, name, extra) in enumerate([("a", "managed_2", {}), ("b", "managed_3", {}), ("c", "managed_4", {"bid_floors": [{"cpm": "9.00"}]}), ("a", "managed_5", {"x": 1})])]
    units += [unit(1, uid, "managed_2", package=f"com.test.{uid}", pos=10 + i) for i, uid in enumerate("bc")]
    tables = one_scope(spark, objects, units, times={k: day(0) for k in objects})
    runs = [
        (4, day(1), 1, 3, None, None, "com.test.b"),  # b gets 3.00
        (3, day(2), 1, 2, None, None, "com.test.app"),  # a and b get 2.00 and the audit is saved
        (2, day(2), 1, 3, None, None, "com.test.c"),  # just before: equal time, smaller run id
        (5, day(3), 1, 3, None, None, "com.test.b"),  # too late for the audit of app 2
    ]
    got = {r.app_id: r for r in final_audit_copies(RunLog(spark.createDataFrame(runs, REQUESTS), tables)).collect()}
    assert (got[2].run_id, got[2].package_name, got[3].run_id, got[3].package_name) == (3, "com.test.app", 5, "com.test.b")
    saved = json.loads(got[2].body)
    assert [(u["id"], [f["cpm"] for f in u["bid_floors"]]) for u in saved] == [("a", ["2.00"]), ("b", ["2.00"]), ("c", ["3.00"]), ("a", ["2.00"])]
    assert [u["name"] for u in saved] == ["managed_2", "managed_3", "managed_4", "managed_2"]


def test_audits_equal_a_plain_replay_of_the_log(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    log = tasks._log(spark, folder)
    given, selected = {}, {}
    for r in log.configured.collect():
        given.setdefault((r.requested_at, r.run_id), []).append((r.slot, r.ad_unit_id, r.bid_floors, tuple(r[c] for c in JOB)))
    records = {(r.customer_id, r.source_pos): r.record for r in log.floor_run.units.collect()}
    for r in log.floor_run.slots.collect():
        selected.setdefault(tuple(r[c] for c in JOB), []).append((r.slot, r.ad_unit_id, records[r.customer_id, r.source_pos]))
    live, want = {}, {}
    for (_, run_id), updates in sorted(given.items()):
        job = updates[0][3]
        for _, uid, floors, _ in sorted(updates, key=lambda u: u[0]):
            live[job[0], uid] = [json.loads(json.dumps(f.asDict(recursive=True))) for f in floors]
        own, first, saved = {u[1] for u in updates}, {}, []
        for _, uid, record in sorted(selected[job]):
            first.setdefault(uid, record)
            fields = json.loads(first[uid] if uid in own else record)
            saved.append(fields | {"bid_floors": live[job[0], uid]} if (job[0], uid) in live else fields)
        want[job[:4]] = (run_id, job[4], saved)
    got = {tuple(r[c] for c in SCOPE): (r.run_id, r.package_name, json.loads(r.body)) for r in tasks.final_audit_copies(spark, folder).collect()}
    assert len(want) > 5 and got == want


def test_newest_object_within_and_across_days(spark):
    """Times lie on both sides of midnight; of two objects with one time the smaller key counts."""
    hours = {"a": 0, "b": 3, "c": 3, "d": 14, "e": 80}
    objects = {key(name): body(("us", [0.001])) for name in hours}
    tables = one_scope(spark, objects, [unit(1, "u", "managed_2")], times={key(n): day(0) + dt.timedelta(hours=h) for n, h in hours.items()})
    at = [-1, 0, 2, 3, 11, 13, 14, 30, 79, 80, 200]
    runs = [(i, day(0) + dt.timedelta(hours=h), 1, 2, None, None, "com.test.app") for i, h in enumerate(at)]
    got = {at[r.run_id]: r.object_key for r in RunLog(spark.createDataFrame(runs, REQUESTS), tables).chosen.collect()}
    newest = {0: "a", 2: "a", 3: "b", 11: "b", 13: "b", 14: "d", 30: "d", 79: "d", 80: "e", 200: "e"}
    assert got == {h: key(n) for h, n in newest.items()}
