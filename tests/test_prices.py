"""Ladder semantics: the cap is not a clamp, rows are sorted not prices, nulls shift rungs, countries are verbatim."""

import pytest

from builders import body, key, one_scope, unit
from floorline.plans.floor_run import FloorRun


def ladders(spark, *records):
    run = FloorRun(one_scope(spark, {key(): body(*records)}, [unit(1, "u1", "managed_2")]))
    return {r["country"]: [round(x, 9) for x in r["prices"]] for r in run.ladders.collect()}


def test_cap_replaces_only_values_above_it(spark):
    got = ladders(spark, ("us", [0.0001, 0.0002, 0.0003, 0.00045, 0.0005, 0.000501, 0.0006, 0.0007, 0.0009]))
    assert got == {"us": [0.1, 0.2, 0.3, 0.45, 0.5, 0.501, 0.6, 0.7, 0.9]}
    got = ladders(spark, ("us", [0.1, 0.2, 0.3, 0.45, 0.5, 0.501, 0.6, 0.7, 0.9]))
    assert got == {"us": [100, 200, 300, 450, 500, 400, 400, 400, 400]}


def test_repeated_country_sorts_rows_then_flattens(spark):
    got = ladders(spark, ("us", [0.002, 0.003]), ("us", [0.001, 0.009]), ("us", [None, 0.0005]))
    assert got == {"us": [1, 9, 2, 3, 0.5]}


def test_identical_rows_interleave(spark):
    assert ladders(spark, ("us", [0.001, 0.002]), ("us", [0.001, 0.002])) == {"us": [1, 2, 1, 2]}


def test_null_shifts_later_rungs_and_all_null_is_empty(spark):
    assert ladders(spark, ("us", [0.001, None, 0.003]), ("gb", [None] * 9)) == {"us": [1, 3], "gb": []}


def test_blank_countries_dropped_others_verbatim(spark):
    # Countries below are made up for the test, including odd white space.
    recs = [(c, [0.001]) for c in [None, "", "   ", "\t", " ", " ", "\x1c", " us", "NA", "US", "us"]]
    assert sorted(ladders(spark, *recs)) == sorted([" us", "NA", "US", "us"])


def test_short_ladders_leave_later_slots(spark):
    units = [unit(1, "u1", "managed_1x_2", pos=0), unit(1, "u2", "managed_3", pos=1), unit(1, "u3", "managed_4", pos=2)]
    run = FloorRun(one_scope(spark, {key(): body(("us", [0.001, 0.002]), ("gb", [0.001]))}, units))
    got = {(r["slot"], r["cpm"]): r["countries"] for r in run.flat.collect()}
    assert got == {(0, "1.00"): "gb,us", (1, "2.00"): "us"}


def test_rounding_and_merge_by_text(spark):
    values = {"us": 0.001001, "gb": 0.001004, "fr": 0.000125, "de": 0.002675, "it": 0.001005}
    run = FloorRun(one_scope(spark, {key(): body(*[(c, [v]) for c, v in values.items()])}, [unit(1, "u1", "managed_2")]))
    rows = {r["cpm"]: (r["country_group_name"], r["countries"]) for r in run.flat.collect()}
    expected = {}
    for c, v in values.items():
        expected.setdefault(f"{v * 1000.0:.2f}", []).append(c)
    assert sorted(rows) == sorted(expected)
    assert rows["1.00"] == ("GB", "gb,us")
    for text, countries in expected.items():
        assert rows[text][1] == ",".join(sorted(countries))


@pytest.mark.parametrize(
    "value,text",
    [(0.125, "0.12"), (0.375, "0.38"), (2.675, "2.67"), (1.005, "1.00"), (0.005, "0.01"), (400.0, "400.00"), (1234.5, "1234.50")],
)
def test_price_text_rounds_binary_value_half_even(spark, value, text):
    from pyspark.sql import functions as F

    from floorline.functions import format_cpm

    got = spark.range(1).select(format_cpm(F.lit(value)).alias("t")).first()["t"]
    assert got == text == f"{value:.2f}"


def test_mixed_case_group_name_and_values(spark):
    run = FloorRun(one_scope(spark, {key(): body(("us", [0.001]), ("gb", [0.001]), ("US", [0.001]))}, [unit(1, "u1", "managed_2")]))
    (row,) = run.flat.collect()
    assert row["country_group_name"] == "US" and row["countries"] == "us,gb,us"
