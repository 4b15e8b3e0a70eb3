"""Paths, types and counts of JSON documents made up for the test."""

from floorline.plans.field_profile import json_field_profile


def test_counts_every_path_and_type(spark):
    texts = ['{"a": [1, 2.5, {"b": null}], "x/y": "t"}', '{"a": true, "a": [], "n~[0]": {}}', "[]", "", "<html>", None, '{"a": 1', '{"a": NaN}', '"\\ud800"', '{"\\ud800": 1}', "12" * 4000]
    more = spark.createDataFrame([("[[1]]",)] * 3, "body string")
    got = json_field_profile({"one": spark.createDataFrame([(t,) for t in texts], "raw string").repartition(3), "two": more})
    assert sorted(map(tuple, got.collect())) == sorted([
        ("one", "", "array", 1, 1),
        ("one", "", "invalid", 5, 5),
        ("one", "", "number", 1, 1),
        ("one", "", "object", 3, 3),
        ("one", "", "string", 1, 1),
        ("one", "/?", "number", 1, 1),
        ("one", "/a", "array", 2, 2),
        ("one", "/a", "boolean", 1, 1),
        ("one", "/a[]", "number", 2, 1),
        ("one", "/a[]", "object", 1, 1),
        ("one", "/a[]/b", "null", 1, 1),
        ("one", "/n~0~20]", "object", 1, 1),
        ("one", "/x~1y", "string", 1, 1),
        ("two", "", "array", 3, 3),
        ("two", "[]", "array", 3, 3),
        ("two", "[][]", "number", 3, 3),
    ])
