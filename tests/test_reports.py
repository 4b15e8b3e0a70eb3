"""Reports on one small set of inputs, worked out by hand. All values are made up for the test."""

import datetime as dt

import pytest

from builders import T0, body, key, tables, unit
from floorline.plans import reports
from floorline.plans.floor_run import FloorRun
from floorline.sources.percentiles import read_or_quarantine


def day(n):
    return T0 + dt.timedelta(days=n)


OBJECTS = {
    key("2026-03-01"): (day(0), body(("fr", [0.001]))),
    # us has two records, so four rungs; 600 and 700 are above the cap, 500 is at it. " US " is a spelling of its own.
    key("2026-03-02"): (day(1), body(("us", [0.001, 0.6]), (" US ", [0.001]), (None, [0.7]), ("us", [0.5, 0.5]))),
    key("2026-03-01", "ios_reward.json"): (day(40), "[]"),
    key("2026-03-03", "ios_inter.json"): (day(2), '[{"user.country": "us", "p10": 1}]'),
}


@pytest.fixture(scope="module")
def run(spark):
    jobs = [(1, 2, "android", "reward", "com.test.app"), (1, 2, "ios", "reward", "com.test.app"), (1, 9, "ios", "reward", "com.test.app")]
    units = [unit(1, uid, name, pos=i, extra=extra) for i, (uid, name, extra) in enumerate([
        ("a", "managed_2", {}), ("b", "managed_02", {}), ("c", "managed_3", {}), ("d", "managed_4", {}), ("e", "managed_5", {"bid_floors": [{"cpm": "1.00"}]}), ("f", "managed_6", {"bid_floors": []}),
    ])]
    listing = [(k, at, len(text)) for k, (at, text) in OBJECTS.items()] + [(key("2026-01-01", "android_inter.json"), day(0), 5)]
    return FloorRun(tables(spark, jobs=jobs, listing=listing, files=[(k, text) for k, (_, text) in OBJECTS.items()], units=units))


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_scope_inventory(run):
    columns = ["app_id", "platform", "n_candidates", "latest_key", "n_records", "n_countries", "max_ladder", "n_units"]
    got = {row[:2]: row[2:] for row in rows(reports.scope_inventory(run), *columns)}
    # The record without a country counts no more.
    assert got[2, "android"] == (2, key("2026-03-02"), 3, 2, 4, 6)
    assert got[2, "ios"][:2] == (1, key("2026-03-01", "ios_reward.json")) and got[2, "ios"][5] == 6
    assert got[9, "ios"][:2] == (0, None)


def test_slot_ties(run):
    got = rows(reports.slot_ties(run.slots).where("platform = 'android'"), "suffix", "n_units", "ad_unit_ids", "first_slot")
    assert [(int(n), *rest) for n, *rest in got] == [(2, 2, ["a", "b"], 0)]


def test_units_without_floors(run):
    got = rows(reports.units_without_floors(run).where("platform = 'android'"), "slot", "ad_unit_id", "had_floors")
    assert got == [(4, "e", True), (5, "f", False)]


def test_duplicate_country_entries(run):
    got = rows(reports.duplicate_country_entries(run.configurations), "slot", "country", "n_occurrences", "n_entries")
    assert got == [(0, "us", 2, 1)]


def test_cap_hits(run):
    assert rows(reports.cap_hits_by_scope(run.scaled), "platform", "n_values", "n_capped", "n_at_cap", "max_cpm") == [("android", 6, 2, 2, 700.0)]


def test_stale_percentiles(run):
    got = rows(reports.stale_percentiles(run, day(41), 30.0), "platform", "latest_modified", "age_hours", "stale")
    # The third scope has no object at all.
    assert got == [("android", day(1), 960.0, True), ("ios", None, None, True), ("ios", day(40), 24.0, False)]


def test_unusable_objects_are_set_aside(spark, run, scratch):
    t = run.tables
    records = read_or_quarantine(t.artifact_listing, t.percentile_files, f"{scratch}/quarantine")
    assert rows(records.groupBy("object_key").count(), "object_key", "count") == [(key("2026-03-01"), 1), (key("2026-03-02"), 4)]
    got = {r.object_key: (r.reason, r.missing, r.listed) for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert {k: v[0] for k, v in got.items()} == {
        key("2026-03-01", "ios_reward.json"): "missing_columns",
        key("2026-03-03", "ios_inter.json"): "missing_columns",
        key("2026-01-01", "android_inter.json"): "missing_body",
    }
    assert got[key("2026-03-03", "ios_inter.json")][1:] == ([f"p{i}0" for i in range(2, 10)], True)
