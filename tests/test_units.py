"""Unit selection and slots: literal '_1' exclusion, numeric suffix order, export order on ties."""

from builders import tables, unit
from floorline.functions import numeric_suffix
from floorline.plans.floor_run import FloorRun


def test_suffix_values(spark):
    # Names below are made up for the test; U+0663 is ARABIC-INDIC DIGIT THREE.
    names = ["m_10", "m_01", "m", "m_", "m_2 ", "m_٣", "x_" + "9" * 30, None, "m_1a", "x_3\n", "x_3\n\n", "x_3\r\n", "x\n_3"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r["s"] for r in df.select(numeric_suffix("name").alias("s")).collect()]
    assert [None if g is None else int(g) for g in got] == [10, 1, 0, 0, 0, 3, int("9" * 30), None, 0, 3, 0, 0, 3]


def test_slots_follow_suffix_then_export_order(spark):
    names = ["m_10", "m_2", "m_1", "m_11", "m_01", "m", "House_3", "mb_2", "ma_2"]
    units = [unit(1, f"id{i}", n.replace("m", "managed", 1) if n.startswith("m") else n, pos=i) for i, n in enumerate(names)]
    t = tables(spark, jobs=[(1, 2, "android", "reward", "com.test.app")], units=units)
    slots = sorted(FloorRun(t).slots.collect(), key=lambda r: r["slot"])
    assert [r["ad_unit_name"] for r in slots] == [
        "managed", "managed_01", "managed_2", "managedb_2", "manageda_2", "managed_10", "managed_11",
    ]


def test_a_line_feed_after_the_number_keeps_the_slot(spark):
    units = [unit(1, f"u{i}", name, pos=i) for i, name in enumerate(["managed_3\n", "managed_2", "managed_9\n\n"])]
    t = tables(spark, jobs=[(1, 2, "android", "reward", "com.test.app")], units=units)
    assert {r["ad_unit_id"]: r["slot"] for r in FloorRun(t).slots.collect()} == {"u2": 0, "u1": 1, "u0": 2}


def test_selection_rules(spark):
    units = [
        unit(1, "a", "MANAGED_3", fmt="reward", pos=0),
        unit(1, "b", "managed_3", fmt="BANNER", pos=1),
        unit(1, "c", "managed_3", fmt="REWARD", package="other", pos=2),
        unit(2, "d", "managed_3", fmt="REWARD", pos=3),
        unit(1, "e", "managed_21", pos=4),
        unit(1, "f", "managed_1", pos=5),
        unit(1, "a", "MANAGED_3", fmt="reward", pos=6),
        (1, "g", None, "REWARD", "com.test.app", "android", 7, "{}"),
        (1, "h", "managed_4", None, "com.test.app", "android", 8, "{}"),
    ]
    t = tables(spark, jobs=[(1, 2, "ios", "Reward", "com.test.app")], units=units)
    got = sorted((r["ad_unit_id"], r["source_pos"]) for r in FloorRun(t).selected_units.collect())
    assert got == [("a", 0), ("a", 6), ("e", 4)]


def test_bucketed_slots_equal_one_sort_per_job(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from floorline.functions import suffix_order
    from floorline.operators.units import rank_unit_slots
    from floorline.policy import JOB

    rng = random.Random(9)
    # One hot job with many units sharing name numbers, plus a small job; names are made up for the test.
    rows = [(1, 2, "android", "reward", "hot", pos, f"id{pos}", f"managed_{rng.choice(['1x', '2', '03', '3', '10'])}") for pos in range(400)]
    rows += [(1, 3, "ios", "inter", "small", 7, "a", "managed"), (1, 3, "ios", "inter", "small", 2, "b", "managed_0")]
    selected = spark.createDataFrame(rows, "customer_id bigint, app_id bigint, platform string, ad_type string, package_name string, source_pos bigint, ad_unit_id string, ad_unit_name string")
    got = {(r["package_name"], r["source_pos"]): r["slot"] for r in rank_unit_slots(selected, bucket_width=7).collect()}
    w = Window.partitionBy(*JOB).orderBy(suffix_order("ad_unit_name"), "source_pos")
    want = {(r["package_name"], r["source_pos"]): r["slot"] for r in selected.select("package_name", "source_pos", (F.row_number().over(w) - 1).alias("slot")).collect()}
    assert got == want
