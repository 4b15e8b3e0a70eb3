"""Slots before and after the change log, against plain Python; names and requests are made up for the test."""

import datetime as dt
import json
import random

from builders import T0, tables, unit
from floorline.plans.slot_shifts import patched_units, slot_shifts

JOBS = [(1, 2, "android", "reward", "com.test.app"), (1, 3, "ios", "Inter", "com.test.app")]


def rows_of(df):
    return {(r.app_id, r.source_pos): (r.ad_unit_id, r.slot_before, r.slot_after, r.shift, r.came_ahead, r.left_ahead) for r in df.collect()}


def request(i, uid, fields, hour=0):
    return (i, 1, uid, T0 + dt.timedelta(hours=hour), None, json.dumps(fields))


def test_which_units_cause_a_shift(spark):
    units = [unit(1, uid, f"managed_{n}", pos=pos) for pos, (uid, n) in enumerate([("a", 2), ("b", 3), ("c", 4), ("d", 5), ("b", 6)])]
    patches = [
        request(1, "a", {"name": "managed_9"}),  # goes behind all
        request(2, "d", {"ad_format": "INTER"}),  # leaves for the other job
        request(3, "c", {"name": 7, "package_name": None}),  # not texts: no change
        request(4, "a", {"name": "managed_8"}, hour=-1),  # an older request that arrived late
    ]
    t = tables(spark, jobs=JOBS, units=units, patches=patches + patches[:1])
    assert rows_of(slot_shifts(t.floor_jobs, t.unit_patches, t.ad_units)) == {
        (2, 0): ("a", 0, 3, 3, ["b", "c", "b"], []),
        (2, 1): ("b", 1, 0, -1, [], ["a"]),
        (2, 2): ("c", 2, 1, -1, [], ["a"]),
        (2, 3): ("d", 3, None, None, None, None),
        (2, 4): ("b", 4, 2, -2, [], ["a", "d"]),
        (3, 3): ("d", None, 0, None, None, None),
    }


def test_matches_all_pairs(spark):
    rng = random.Random(5)
    units = [unit(1, f"u{i % 25}", f"managed_{rng.randint(2, 9)}", fmt=rng.choice(["REWARD", "inter"]), pos=i * 3) for i in range(40)]
    fields = lambda: rng.choice([{"name": f"managed_{rng.randint(1, 9)}"}, {"name": "house"}, {"ad_format": "reward"}, {"package_name": "x"}, {"name": None}])
    patches = [request(i, f"u{rng.randint(0, 30)}", fields(), rng.randint(0, 3)) for i in range(20)]
    t = tables(spark, jobs=JOBS, units=units, patches=patches)
    after = {r.source_pos: (r.name, r.ad_format, r.package_name) for r in patched_units(t.unit_patches, t.ad_units).collect()}

    def order(values, job):
        """Selected positions in slot order."""
        chosen = [(int(name.rpartition("_")[2]) if name[-1].isdigit() else 0, pos) for pos, (name, fmt, package) in values.items() if "managed" in name and not name.endswith("_1") and fmt.lower() == job[3].lower() and package == job[4]]
        return [pos for _, pos in sorted(chosen)]

    ids, want = {u[7 - 1]: u[1] for u in units}, {}
    for job in JOBS:
        old, new = order({u[6]: (u[2], u[3], u[4]) for u in units}, job), order(after, job)
        for pos in {*old, *new}:
            b, a = (x.index(pos) if pos in x else None for x in (old, new))
            if a is None or b is None:
                want[job[1], pos] = (ids[pos], b, a, None, None, None)
            else:
                came, left = (sorted({*x[:i]} - {*y[:j]}) for x, i, y, j in ((new, a, old, b), (old, b, new, a)))
                want[job[1], pos] = (ids[pos], b, a, a - b, [ids[p] for p in came], [ids[p] for p in left])
    got = rows_of(slot_shifts(t.floor_jobs, t.unit_patches, t.ad_units))
    assert got == want and sum(bool(v[3]) for v in want.values()) > 5
