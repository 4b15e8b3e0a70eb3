"""Object choice and validation: newest by modified time, audit copies ignored, unusable objects quarantined."""

import datetime as dt
import json

from builders import T0, body, key, tables
from floorline.plans.floor_run import FloorRun
from floorline.plans.reports import listing_anomalies
from floorline.policy import FloorPolicy
from floorline.sources.listing import scan_artifact_listing
from floorline.sources.percentiles import percentile_file_status, read_percentile_files


def test_reuploaded_old_folder_wins_and_ties_go_to_smallest_key(spark):
    old, new = key("2026-01-01"), key("2026-02-01")
    audit = "floors/pctl/1/2/uploads/ad_unit_configurations_android_reward.json"
    listing = [(old, T0 + dt.timedelta(days=40), 10), (new, T0, 10), (audit, T0 + dt.timedelta(days=90), 10)]
    t = tables(spark, jobs=[(1, 2, None, None, "p")], listing=listing)
    (row,) = FloorRun(t).latest.collect()
    assert row["object_key"] == old
    tied = [(old, T0, 10), (new, T0, 10)]
    (row,) = FloorRun(tables(spark, jobs=[(1, 2, "android", "reward", "p")], listing=tied)).latest.collect()
    assert row["object_key"] == old


def test_candidates_need_exact_suffix_and_prefix(spark):
    keys = [
        key(name="android_reward.json"),
        key(name="android_Reward.json"),
        key(name="android_reward.json.tmp"),
        key(name="android_reward.csv"),
        key(app=22),
        "floors/pctl/1/2/uploads/android_reward.json",
    ]
    t = tables(spark, jobs=[(1, 2, "android", "reward", "p")], listing=[(k, T0, 1) for k in keys])
    assert [r["object_key"] for r in FloorRun(t).candidates.collect()] == [keys[0]]


def test_key_classification(spark):
    keys = ["floors/pctl/1/2/2026-01-01/ios_inter.json", "floors/pctl/1/2/uploads/x.json", "floors/pctl/1/2/d/x.csv", "floors/pctl/x1/2/d/a.json", "floors/pctl/1/2"]
    t = tables(spark, listing=[(k, T0, 1) for k in keys])
    got = {r["object_key"]: (r["customer_id"], r["app_id"], r["folder"], r["file_name"], r["kind"]) for r in scan_artifact_listing(t.artifact_listing).collect()}
    assert got[keys[0]] == (1, 2, "2026-01-01", "ios_inter.json", "percentile")
    assert got[keys[1]][4] == "audit" and got[keys[2]][4] == "other"
    assert got[keys[3]][0] is None and got[keys[3]][4] == "percentile"
    assert got[keys[4]] == (1, 2, None, None, "other")


def test_file_status_reasons(spark):
    # Bodies below are deliberately broken JSON made up for the test.
    files = [
        (key("a"), body(("us", [0.1]))),
        (key("b"), "[]"),
        (key("c"), '[{"user.country": "us", "p10": 0.1'),
        (key("d"), ""),
        (key("e"), '[{"user.country": "us", "p10": 1, "p20": 2e-3, "p30": null, "p40": 1, "p50": 1, "p60": 1, "p70": 1, "p80": 1}]'),
        (key("f"), '{"user.country": "us"}'),
        (key("g"), "[1, 2]"),
    ]
    listing = [(k, T0, 1) for k, _ in files if not k.endswith("/g/android_reward.json")] + [(key("h"), T0, 0)]
    t = tables(spark, listing=listing, files=files)
    got = {r["object_key"].split("/")[4]: (r["status"], r["n_records"], r["missing"], r["listed"]) for r in percentile_file_status(t.artifact_listing, t.percentile_files).collect()}
    assert got["a"] == ("ok", 1, [], True)
    assert got["b"] == ("missing_columns", 0, ["user.country", "p10", "p20", "p30", "p40", "p50", "p60", "p70", "p80", "p90"], True)
    assert got["c"][0] == "malformed" and got["c"][1] is None and got["c"][2] is None
    assert got["d"][0] == "malformed"
    assert got["e"] == ("missing_columns", 1, ["p90"], True)
    assert got["f"][0] == "malformed" and got["g"] == ("malformed", None, None, False)
    assert got["h"] == ("missing_body", None, None, True)


def test_records_keep_position_and_number_forms(spark):
    text = '[{"user.country": "gb", "p10": 1, "p20": 2.5e-3, "segment": "x", "p30": null}, {"p10": 0.5, "user.country": null}]'
    text = text.replace("}, {", ', "p40": 1, "p50": 1, "p60": 1, "p70": 1, "p80": 1, "p90": 1}, {')
    t = tables(spark, files=[(key(), text)])
    rows = sorted(read_percentile_files(t.percentile_files).collect(), key=lambda r: r["record_pos"])
    assert [(r["record_pos"], r["country"], r["p10"], r["p20"], r["p30"]) for r in rows] == [(0, "gb", 1.0, 0.0025, None), (1, None, 0.5, None, None)]


def test_scope_statuses(spark):
    units = [
        (1, "u1", "managed_2", "REWARD", "p", "android", 0, "{}"),
        (1, "u9", "managed_1", "REWARD", "q", "android", 1, "{}"),
    ]
    jobs = [
        (1, 2, "android", "reward", "p"),  # ok
        (1, 2, "android", "reward", "q"),  # only a _1 unit
        (1, 3, "android", "reward", "p"),  # no files
        (1, 4, "android", "reward", "p"),  # malformed latest
        (1, 5, "android", "reward", "p"),  # missing column
        (1, 6, "android", "reward", "p"),  # only blank countries
    ]
    files = {
        key(app=2): body(("us", [0.001])),
        key(app=4): "[{",
        key(app=5): "[]",
        key(app=6): body((" ", [0.001]), (None, [0.002])),
    }
    older = key(folder="2025-01-01", app=4)
    listing = [(k, T0, 5) for k in files] + [(older, T0 - dt.timedelta(days=3), 5)]
    t = tables(spark, jobs=jobs, listing=listing, files=list(files.items()) + [(older, body(("us", [0.001])))], units=units)
    got = {(r["app_id"], r["package_name"]): (r["status"], r["n_units"], r["n_configurations"]) for r in FloorRun(t).status.collect()}
    assert got == {
        (2, "p"): ("ok", 1, 1),
        (2, "q"): ("no_units", 0, 0),
        (3, "p"): ("no_percentiles", 0, 0),
        (4, "p"): ("malformed_file", 0, 0),
        (5, "p"): ("missing_columns", 0, 0),
        (6, "p"): ("no_configurations", 1, 0),
    }


def test_only_arrays_of_objects_are_usable(spark):
    # Damaged bodies are made up for the test.
    good = body(("us", [0.001] * 9))
    bodies = {
        "good": good,
        "spaced": f"\n {good} \n",
        "trailing": good + " x",
        "two": good + good,
        "listed": f"{good},{good}",
        "quotes": good.replace('"', "'"),
        "strings": json.dumps([good[1:-1]]),
        "null": "[null]",
        "open": good[:-1],
        "nothing": "",
    }
    t = tables(spark, files=[(key(name=f"{name}.json"), text) for name, text in bodies.items()])
    got = {r["object_key"].split("/")[-1][:-5]: r["status"] for r in percentile_file_status(t.artifact_listing, t.percentile_files).collect()}
    assert got == {name: "ok" if name in ("good", "spaced") else "malformed" for name in bodies}


def test_artifact_roots_of_any_depth(spark):
    for root in ("pctl", "a/b/c"):
        policy = FloorPolicy(artifact_root=root)
        name = key().replace("floors/pctl", root)
        t = tables(spark, jobs=[(1, 2, "android", "reward", "p")], listing=[(name, T0, 10)], files=[(name, body(("us", [0.001] * 9)))])
        run = FloorRun(t, policy)
        assert [r["object_key"] for r in run.latest.collect()] == [name]
        assert run.records.count() == 1


def test_reuploads_are_told_by_hours_not_by_local_days(spark):
    # New York's clocks went forward on 2026-03-08: two local days after its folder date began are 47 hours.
    start = dt.datetime(2026, 3, 7, tzinfo=dt.timezone.utc)
    listing = [(key("2026-03-07", f"{hours}.json"), start + dt.timedelta(hours=hours), 10) for hours in (-0.5, 1, 47.5, 48)]
    t = tables(spark, listing=listing)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {r["object_key"].split("/")[-1]: r["problem"] for r in listing_anomalies(t.artifact_listing).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {"-0.5.json": "early", "48.json": "reuploaded"}
