"""Small input tables built in the tests. All ids, names and values here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from floorline.sources.tables import SCHEMAS, FloorTables

PCTS = ["p10", "p20", "p30", "p40", "p50", "p60", "p70", "p80", "p90"]
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def body(*records) -> str:
    """A percentile object: each record is (country, [values...]) with values in revenue units."""
    out = []
    for country, values in records:
        rec = {"user.country": country}
        for name, v in zip(PCTS, list(values) + [None] * (9 - len(values))):
            rec[name] = v
        out.append(rec)
    return json.dumps(out)


def unit(customer_id, uid, name, fmt="REWARD", package="com.test.app", pos=0, extra=None):
    raw = {"id": uid, "name": name, "ad_format": fmt, "package_name": package, "platform": "android"}
    raw.update(extra or {})
    return (customer_id, uid, name, fmt, package, "android", pos, json.dumps(raw))


def tables(spark, jobs=(), listing=(), files=(), units=(), experiments=(), patches=()) -> FloorTables:
    def df(name, rows):
        return spark.createDataFrame(list(rows), SCHEMAS[name])

    return FloorTables(
        floor_jobs=df("floor_jobs", jobs),
        artifact_listing=df("artifact_listing", listing),
        percentile_files=df("percentile_files", files),
        ad_units=df("ad_units", units),
        unit_experiments=df("unit_experiments", experiments),
        unit_patches=df("unit_patches", patches),
    )


def one_scope(spark, bodies_by_key, units, package="com.test.app", times=None):
    """One job (customer 1, app 2, android, reward) with the given objects and units."""
    jobs = [(1, 2, "android", "reward", package)]
    listing, files = [], []
    for i, (key, text) in enumerate(bodies_by_key.items()):
        when = (times or {}).get(key, T0 + dt.timedelta(days=i))
        listing.append((key, when, len(text)))
        files.append((key, text))
    return tables(spark, jobs=jobs, listing=listing, files=files, units=units)


def key(folder="2026-03-01", name="android_reward.json", customer=1, app=2):
    return f"floors/pctl/{customer}/{app}/{folder}/{name}"
