"""Shallow patches, lookups and the change log, checked against a plain Python fold."""

import datetime as dt
import json
import os

from builders import T0, tables, unit
from floorline.operators.patches import apply_patch_log, lookup_ad_units, patch_ad_units, patch_with_lookup
from floorline.sources.tables import FloorTables

OPTIONAL = {
    "ad_network_settings", "disabled_ad_network_settings", "frequency_capping_settings", "bid_floors",
    "segments", "banner_refresh_settings", "mrec_refresh_settings",
}
REQUESTED = {"ad_network_settings", "frequency_capping_settings", "bid_floors"}


def patch(record, fields):
    out = dict(record)
    for k, v in fields.items():
        if v is not None:
            out[k] = v
    return out


def scanned(raw):
    return {k: v for k, v in json.loads(raw).items() if k not in OPTIONAL or k in REQUESTED}


def test_patch_is_shallow_and_skips_null(spark):
    # Records below are made up for the test.
    base = {"id": "u1", "name": "managed_2", "extra": {"a": 1}, "bid_floors": [{"cpm": "1.00"}], "disabled": True}
    fields = {"name": None, "disabled": False, "bid_floors": [], "segments": {"x": [1]}}
    rows = [(1, 1, "u1", T0, json.dumps(base), json.dumps(fields)), (1, 1, "u1", T0, json.dumps(base), json.dumps(fields))]
    t = tables(spark, patches=rows)
    (row,) = patch_ad_units(t.unit_patches).collect()
    assert json.loads(row["payload"]) == patch(base, fields)


def test_empty_base_uses_lookup(spark):
    raw = {"id": "u1", "name": "managed_2", "segments": [1], "bid_floors": []}
    units = [(7, "u1", "managed_2", "REWARD", "p", "android", 3, json.dumps(raw))]
    patches = [
        (1, 7, "u1", T0, "{}", json.dumps({"disabled": True})),
        (2, 7, "u1", T0, None, json.dumps({"name": "renamed"})),
        (3, 7, "missing", T0, None, json.dumps({"name": "x"})),
        (4, 7, "u1", T0, json.dumps({"id": "u1"}), json.dumps({"name": "y"})),
    ]
    t = tables(spark, units=units, patches=patches)
    got = {r["patch_id"]: (r["used_lookup"], r["payload"] and json.loads(r["payload"])) for r in patch_with_lookup(t.unit_patches, t.ad_units).collect()}
    base = scanned(json.dumps(raw))
    assert got[1] == (True, patch(base, {"disabled": True}))
    assert got[2] == (True, patch(base, {"name": "renamed"}))
    assert got[3] == (True, None)
    assert got[4] == (False, {"id": "u1", "name": "y"})
    found = {r["ad_unit_id"]: r["found"] for r in lookup_ad_units(t.unit_patches, t.ad_units).collect()}
    assert found == {"u1": True, "missing": False}


def fold(units_rows, patch_rows):
    """The change log applied one request at a time, in (requested_at, patch_id) order."""
    state, counts = {}, {}
    for r in sorted(units_rows, key=lambda r: r["source_pos"]):
        state.setdefault((r["customer_id"], r["id"]), scanned(r["raw"]))
    seen = {}
    for p in patch_rows:
        seen.setdefault(p["patch_id"], p)
    for p in sorted(seen.values(), key=lambda p: (p["requested_at"], p["patch_id"])):
        k = (p["customer_id"], p["ad_unit_id"])
        if k not in state:
            continue
        state[k] = patch(state[k], json.loads(p["fields"]))
        n, _ = counts.get(k, (0, None))
        counts[k] = (n + 1, p["patch_id"])
    return {k: (counts.get(k, (0, None)), v) for k, v in state.items()}


def test_change_log_equals_sequential_fold(spark, data_dir):
    t = FloorTables.load(spark, os.path.join(data_dir, "odd"))
    want = fold(t.ad_units.collect(), t.unit_patches.collect())
    got = {
        (r["customer_id"], r["ad_unit_id"]): ((r["n_applied"], r["last_patch_id"]), json.loads(r["record"]))
        for r in apply_patch_log(t.unit_patches, t.ad_units).collect()
    }
    assert got == want


def test_change_log_ties_and_retries(spark):
    units = [unit(1, "u1", "managed_2", pos=0)]
    when = T0 + dt.timedelta(hours=1)
    patches = [
        (5, 1, "u1", when, None, json.dumps({"name": "b", "disabled": True})),
        (4, 1, "u1", when, None, json.dumps({"name": "a", "segments": [1]})),
        (5, 1, "u1", when, None, json.dumps({"name": "b", "disabled": True})),
        (9, 1, "u1", T0, None, json.dumps({"name": "early", "x": 1})),
        (3, 1, "zz", when, None, json.dumps({"name": "unknown"})),
    ]
    t = tables(spark, units=units, patches=patches)
    (row,) = apply_patch_log(t.unit_patches, t.ad_units).collect()
    assert (row["n_applied"], row["last_patch_id"]) == (3, 5)
    assert json.loads(row["record"])["name"] == "b" and json.loads(row["record"])["x"] == 1
