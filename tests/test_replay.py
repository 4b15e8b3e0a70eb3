"""Change requests and floor runs replayed together. All ids, names and values are made up for the tests."""

import json
import os
import re
from collections import defaultdict

import pytest
from builders import T0, body, key, one_scope, unit
from floorline import tasks
from floorline.plans.replay import replay_unit_history, spans
from floorline.plans.run_log import RunLog
from floorline.sources.units import first_listed_units
from pyspark.sql import functions as F
from test_run_log import REQUESTS, day


def replayed(spark, units, objects, patches, runs):
    """Final rows by unit id; patches are (id, day, unit, fields) and runs (id, day, package)."""
    tables = one_scope(spark, objects, units, times={k: day(0) for k in objects})
    asked = [(i, 1, uid, None, json.dumps(fields), day(at)) for i, at, uid, fields in patches]
    requests = spark.createDataFrame(asked, "patch_id bigint, customer_id bigint, ad_unit_id string, base string, fields string, requested_at timestamp")
    log = RunLog(spark.createDataFrame([(i, day(at), 1, 2, None, None, package) for i, at, package in runs], REQUESTS), tables)
    return {r.ad_unit_id: r for r in replay_unit_history(log, requests).collect()}


def floors(row):
    return [f["cpm"] for f in json.loads(row.record).get("bid_floors") or []]


def test_runs_see_units_as_requests_left_them(spark):
    units = [unit(1, "a", "managed_2", pos=0), unit(1, "b", "managed_3", pos=1), unit(1, "c", "other_4", pos=2, extra={"bid_floors": [{"cpm": "9.00"}]})]
    objects = {key(): body(("us", [0.001, 0.002]))}
    patches = [
        (1, 2, "a", {"name": "managed_5", "note": "x"}),  # b comes first from now on
        (2, 4, "b", {"bid_floors": [{"cpm": "7.00"}]}),
        (3, 4, "b", {"name": None}),  # null leaves the name alone
        (4, 9, "zz", {"name": "managed_9"}),  # not in the export
    ]
    got = replayed(spark, units, objects, patches, [(1, 1, "com.test.app")])
    assert {u: (floors(r), r.n_requests, r.n_runs, r.floors_from, r.run_id) for u, r in got.items()} == {
        "a": (["1.00"], 1, 1, "run", 1),
        "b": (["7.00"], 2, 1, "request", None),
        "c": (["9.00"], 0, 0, "export", None),
    }
    # At equal times requests come first, so this run sees the new name and replaces the asked floors.
    got = replayed(spark, units, objects, patches, [(1, 1, "com.test.app"), (2, 2, "com.test.app"), (3, 4, "com.test.app")])
    assert (floors(got["a"]), floors(got["b"])) == (["2.00"], ["1.00"])
    assert (got["a"].n_runs, got["b"].run_id, json.loads(got["a"].record)["note"]) == (3, 3, "x")


def test_empty_logs(spark):
    got = replayed(spark, [unit(1, "a", "managed_2")], {key(): body(("us", [0.001]))}, [], [])
    assert (got["a"].floors_from, got["a"].n_requests, got["a"].n_runs) == ("export", 0, 0)


@pytest.mark.parametrize("since,until", [(0, 16), (0, 0), (3, 4), (1, 15), (5, 12), (8, 16), (7, 7)])
def test_spans_hold_every_number_once(spark, since, until):
    row = spark.range(1).select(spans(F.lit(since).cast("bigint"), F.lit(until).cast("bigint"), 4).alias("s")).first()
    assert [sum(n >> s.level == s.span for s in row.s) for n in range(17)] == [int(since <= n < until) for n in range(17)]


def test_equals_one_by_one_replay(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    log = tasks._log(spark, folder)
    given = {(r.customer_id, r.app_id, r.platform, r.ad_type, r.object_key, r.slot): json.loads(r.floors) for r in log.slot_floors.withColumn("floors", F.to_json("bid_floors")).collect()}
    positions, by_unit, records = {}, defaultdict(list), {}
    for r in log.tables.ad_units.collect():
        positions[r.customer_id, r.source_pos] = {"id": r.id, "name": r.name, "ad_format": r.ad_format, "package_name": r.package_name}
    for (customer, pos), fields in positions.items():
        by_unit[customer, fields["id"]].append(fields | {"pos": pos})
    for r in first_listed_units(log.floor_run.units).collect():
        records[r.customer_id, r.id] = json.loads(r.record)
    events = [((r.requested_at, 0, r.patch_id), r) for r in log.tables.unit_patches.dropDuplicates(["patch_id"]).collect()]
    events += [((r.requested_at, 1, r.run_id), r) for r in log.chosen.collect()]
    n_requests, n_runs, setter = defaultdict(int), defaultdict(set), {}
    for (_, is_run, _), e in sorted(events, key=lambda e: e[0]):
        if not is_run:
            unit_key = (e.customer_id, e.ad_unit_id)
            if unit_key in records:
                n_requests[unit_key] += 1
                fields = {k: v for k, v in json.loads(e.fields).items() if v is not None}
                records[unit_key].update(fields)
                if "bid_floors" in fields:
                    setter[unit_key] = ("request", None)
                for position in by_unit[unit_key]:
                    position.update({k: v for k, v in fields.items() if k in ("name", "ad_format", "package_name") and isinstance(v, str)})
            continue
        chosen = []
        for (customer, uid), listed in by_unit.items():
            for u in listed if customer == e.customer_id else []:
                named = u["name"] is not None and "managed" in u["name"].lower() and not u["name"].endswith("_1")
                if named and u["package_name"] == e.package_name and (u["ad_format"] or "").lower() == e.ad_type.lower():
                    number = re.search(r"_(\d+)$", u["name"])
                    chosen.append((int(number[1]) if number else 0, u["pos"], uid))
        for slot, (_, _, uid) in enumerate(sorted(chosen)):
            floors = given.get((e.customer_id, e.app_id, e.platform, e.ad_type, e.object_key, slot))
            if floors is not None:
                unit_key = (e.customer_id, uid)
                records[unit_key]["bid_floors"] = floors
                n_runs[unit_key].add(e.run_id)
                setter[unit_key] = ("run", e.run_id)
    want = {u: (n_requests[u], len(n_runs[u]), *setter.get(u, ("export", None)), record) for u, record in records.items()}
    rows = tasks.replay_unit_history(spark, folder).collect()
    got = {(r.customer_id, r.ad_unit_id): (r.n_requests, r.n_runs, r.floors_from, r.run_id, json.loads(r.record)) for r in rows}
    assert len(rows) == len(want) and {w[2] for w in want.values()} == {"run", "request", "export"}
    assert got == want
