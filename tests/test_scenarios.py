"""A whole run and a run without percentile objects, worked out by hand."""

import datetime as dt

import pytest

from builders import body, key, tables, unit
from floorline.plans import sinks
from floorline.plans.floor_run import FloorRun

# Ids, names, prices and dates are made up for the test.
PACKAGE = "org.example.marbles"


def test_run_with_newer_object_in_older_folder(spark):
    older = body(("nz", [0.09]))
    newer = body(("nz", [0.0012, 0.0345, 0.75]), ("pe", [0.0012, 0.002]), (" ", [0.3]))
    keys = [key("2026-06-20", customer=71, app=8), key("2026-05-02", customer=71, app=8)]
    times = [dt.datetime(2026, 6, 20, 4), dt.datetime(2026, 7, 3, 18)]
    names = ["managed_marbles_7", "managed_marbles_3", "managed_marbles_1", "managed_marbles_12", "managed_marbles_40"]
    inputs = tables(
        spark,
        jobs=[(71, 8, None, None, PACKAGE)],
        listing=[(k, t, len(b)) for k, t, b in zip(keys, times, (older, newer))],
        files=list(zip(keys, (older, newer))),
        units=[unit(71, f"m{i}", name, package=PACKAGE, pos=i) for i, name in enumerate(names)],
    )
    run = FloorRun(inputs)
    assert [r["object_key"] for r in run.latest.collect()] == [keys[1]]
    # Units 3, 7 and 12 take rungs 1 to 3; unit 1 is left out and unit 40 gets no rung.
    got = {
        r["ad_unit_id"]: [(e["country_group_name"], e["cpm"], e["countries"]["values"]) for e in r["bid_floors"]]
        for r in run.configurations.collect()
    }
    assert {unit_id: sorted(entries) for unit_id, entries in got.items()} == {
        "m1": [("NZ", "1.20", ["nz", "pe"])],
        "m0": [("NZ", "34.50", ["nz"]), ("PE", "2.00", ["pe"])],
        "m3": [("NZ", "400.00", ["nz"])],
    }
    assert [r["status"] for r in run.status.collect()] == ["ok"]


def test_strict_run_stops_without_percentiles(spark, scratch):
    run = FloorRun(tables(spark, jobs=[(71, 8, "ios", "banner", PACKAGE)], units=[unit(71, "m5", "managed_5", package=PACKAGE)]))
    assert [(r["status"], r["object_key"]) for r in run.status.collect()] == [("no_percentiles", None)]
    with pytest.raises(sinks.RunStopped):
        sinks.refresh_unit_floors(run, sinks.RunOutputs(scratch), "first", strict=True)
