"""Properties: price text equals Python's, a scope's floors do not depend on other scopes, patches are idempotent."""

import json
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import T0, body, key, tables, unit
from compare import spark_rows
from floorline.functions import format_cpm
from floorline.operators.patches import patch_ad_units
from floorline.plans.floor_run import FloorRun
from floorline.sources.tables import FloorTables

prices = st.one_of(
    st.floats(min_value=0, max_value=1000, allow_nan=False),
    st.integers(min_value=0, max_value=100000).map(lambda i: i / 1000 + 0.005),
    st.integers(min_value=0, max_value=100000).map(lambda i: i / 200),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(prices, min_size=50, max_size=400))
def test_price_text_equals_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r["t"] for r in df.select(format_cpm("v").alias("t")).collect()]
    assert got == [f"{v:.2f}" for v in values]


def two_scopes(spark, second_body):
    jobs = [(1, 2, "android", "reward", "com.test.app"), (1, 3, "android", "reward", "com.test.app3")]
    listing = [(key(app=2), T0, 1), (key(app=3), T0, 1)]
    files = [(key(app=2), body(("us", [0.001, 0.002]), ("gb", [0.0015]))), (key(app=3), second_body)]
    units = [unit(1, "a", "managed_2"), unit(1, "b", "managed_3", pos=1), unit(1, "c", "managed_2", package="com.test.app3", pos=2)]
    return tables(spark, jobs=jobs, listing=listing, files=files, units=units)


def test_other_scopes_do_not_change_a_scope(spark):
    alone = FloorRun(two_scopes(spark, "[{"))
    other = FloorRun(two_scopes(spark, body(("fr", [0.004]), ("us", [0.009]))))
    assert spark_rows(alone.flat.where(F.col("app_id") == 2)) == spark_rows(other.flat.where(F.col("app_id") == 2))
    assert other.flat.where(F.col("app_id") == 3).count() == 2


@settings(max_examples=5, deadline=None)
@given(
    st.dictionaries(st.sampled_from(["name", "disabled", "bid_floors", "x"]), st.one_of(st.none(), st.booleans(), st.integers(), st.lists(st.integers(), max_size=2)), max_size=4)
)
def test_patching_twice_equals_once(spark, fields):
    base = {"id": "u1", "name": "managed_2", "x": {"a": 1}}
    once = patch_ad_units(tables(spark, patches=[(1, 1, "u1", T0, json.dumps(base), json.dumps(fields))]).unit_patches).first()["payload"]
    twice = patch_ad_units(tables(spark, patches=[(1, 1, "u1", T0, once, json.dumps(fields))]).unit_patches).first()["payload"]
    assert json.loads(once) == json.loads(twice)
    want = dict(base)
    want.update({k: v for k, v in fields.items() if v is not None})
    assert json.loads(once) == want


def test_partitioning_changes_nothing(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = spark_rows(FloorRun(FloorTables.load(spark, root)).flat)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(FloorRun(FloorTables.load(spark, root)).flat)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


values = st.one_of(st.none(), st.sampled_from([0.0, 0.0001, 0.0002, 0.00045, 0.0005, 0.00051, 0.7]))
records = st.lists(st.tuples(st.sampled_from(["us", "gb", "US", " us"]), st.lists(values, min_size=9, max_size=9)), min_size=1, max_size=25)


def python_ladders(recs):
    """Per country: records sorted by (p10..p90) with nulls last, ties in file order, then flattened."""
    out = {}
    for pos, (country, vals) in enumerate(recs):
        scaled = [None if v is None else (400.0 if v * 1000.0 > 500 else v * 1000.0) for v in vals]
        out.setdefault(country, []).append((pos, scaled))
    ladders = {}
    for country, rows in out.items():
        rows.sort(key=lambda r: ([(v is None, v or 0.0) for v in r[1]], r[0]))
        ladders[country] = [v for _, vals in rows for v in vals if v is not None]
    return ladders


@settings(max_examples=6, deadline=None)
@given(records)
def test_ladders_equal_python(spark, recs):
    run = FloorRun(tables(spark, jobs=[(1, 2, "android", "reward", "p")], listing=[(key(), T0, 1)], files=[(key(), body(*recs))]))
    got = {r["country"]: [round(x, 9) for x in r["prices"]] for r in run.ladders.collect()}
    want = {c: [round(x, 9) for x in v] for c, v in python_ladders(recs).items()}
    assert got == want
