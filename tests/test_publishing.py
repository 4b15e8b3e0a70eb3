"""Replies to updates: every kind of reply, the records units hold afterwards, their differences, and stopped runs."""

import datetime as dt
import json

import pytest

from builders import T0, body, key, one_scope, unit
from floorline.functions.documents import differences
from floorline.plans.floor_run import FloorRun
from floorline.plans.publishing import accepted_update_diff, publish_outbox
from floorline.plans.run_log import RunLog, live_unit_floors, resume_stopped_runs

REPLIES = "customer_id bigint, ad_unit_id string, status bigint, body string"
RUNS = "run_id bigint, requested_at timestamp, customer_id bigint, app_id bigint, platform string, ad_type string, package_name string"

# Replies made up for the test, each with the outcome it stands for.
CASES = {
    "as_sent": (200, '{"revision": 7}', "accepted", None),
    "null_field": (200, '{"name": null, "revision": 7}', "accepted", None),
    "dropped": (200, '{"bid_floors": []}', "accepted", None),
    "cut_off": (200, '{"id": "x", "bid', "unreadable", None),
    "two_objects": (200, '{"a": 1}{"b": 2}', "unreadable", None),
    "a_list": (200, '[{"a": 1}]', "unreadable", None),
    "no_text": (200, None, "unreadable", None),
    "says_why": (409, '{"code": 409, "message": "update refused"}', "refused", "update refused"),
    "html": (503, "<html>later</html>", "refused", "<html>later</html>"),
    "empty": (500, "", "refused", None),
    "null_body": (400, None, "refused", None),
    "silent": (None, None, "no_reply", None),
}


@pytest.fixture(scope="module")
def run_and_replies(spark):
    units = [unit(1, uid, f"managed_{i + 2}", pos=i, extra={"bid_floors": [{"cpm": "9.00"}], "n": 1.50}) for i, uid in enumerate(CASES)]
    values = [0.001 * (i + 1) for i in range(9)]
    tables = one_scope(spark, {key(): body(("us", values), ("us", [v + 0.1 for v in values]))}, units)
    rows = [(1, uid, status, text) for uid, (status, text, *_) in CASES.items() if status]
    return FloorRun(tables), spark.createDataFrame(rows + rows[:3] + [(2, "as_sent", 500, None)], REPLIES)


def test_every_reply_has_its_outcome(run_and_replies):
    rows = {r.ad_unit_id: r for r in publish_outbox(*run_and_replies).collect()}
    assert {uid: (r.http_status, r.outcome, r.message) for uid, r in rows.items()} == {u: (s, o, m) for u, (s, _, o, m) in CASES.items()}
    records = {uid: r.record and json.loads(r.record) for uid, r in rows.items()}
    assert [uid for uid, record in records.items() if record is None] == [u for u in rows if CASES[u][2] in ("unreadable", "no_reply")]
    assert records["as_sent"]["bid_floors"][0]["cpm"] == "1.00" and records["as_sent"]["revision"] == 7
    assert records["null_field"]["name"] == "managed_3"
    assert records["dropped"]["bid_floors"] == []
    assert records["html"]["bid_floors"] == [{"cpm": "9.00"}]


def test_differences_of_the_held_record(run_and_replies):
    rows = {}
    for r in accepted_update_diff(*run_and_replies).collect():
        rows.setdefault(r.ad_unit_id, {})[r.path] = (r.sent, r.accepted)
    assert rows["as_sent"] == rows["null_field"] == {"/revision": (None, "7")}
    assert rows["dropped"].keys() == {"/bid_floors/0"} and rows["dropped"]["/bid_floors/0"][1] is None
    assert rows["empty"]["/bid_floors/0/cpm"][1] == '"9.00"' and "/n" not in rows["empty"]
    assert set(rows) == {uid for uid, case in CASES.items() if case[2] in ("accepted", "refused")}


def test_difference_paths():
    sent = '{"a/b": {"~": [1, 2.50, {"x": null}]}, "n": 1, "t": true, "s": "1.0", "o": {}, "big": 12345678901234567890.0}'
    held = '{"n": 1.0, "a/b": {"~": [1, 2.5, {}, [3]]}, "t": 1, "s": "1.00", "o": [], "big": 12345678901234567891}'
    assert sorted(differences(sent, held)) == [
        ("/a~1b/~0/2/x", "null", None),
        ("/a~1b/~0/3", None, "[3]"),
        ("/big", "12345678901234567890.0", "12345678901234567891"),
        ("/o", "{}", "[]"),
        ("/s", '"1.0"', '"1.00"'),
        ("/t", "true", "1"),
    ]
    assert list(differences("[1]", "[1.0]")) == [] and list(differences("1", "2")) == [("", "1", "2")]


def test_stopped_runs_leave_updates_to_be_sent(spark):
    # u3's update is refused, so both runs stop there; "twice" is listed at two positions. The second run has u1 and u3 only.
    units = [unit(1, uid, f"managed_{n}", pos=pos) for pos, (uid, n) in enumerate([("twice", 2), ("u1", 3), ("u3", 4), ("u4", 5), ("twice", 6)])]
    units += [unit(1, uid, f"managed_{n}", package="com.test.pro", pos=pos) for pos, (uid, n) in enumerate([("u1", 2), ("u3", 3)], 10)]
    tables = one_scope(spark, {key(): body(("us", [0.001, 0.002, 0.003, 0.004, 0.005]))}, units)
    runs = [(i, T0 + dt.timedelta(hours=i), 1, 2, None, None, package) for i, package in [(1, "com.test.app"), (2, "com.test.pro"), (2, "com.test.pro")]]
    log = RunLog(spark.createDataFrame(runs, RUNS), tables)
    replies = spark.createDataFrame([(1, uid, 500 if uid == "u3" else 200, "{}") for uid in ("twice", "u1", "u3", "u4")], REPLIES)
    rows = {r.ad_unit_id: r for r in resume_stopped_runs(log, replies).collect()}
    assert {u: (r.run_id, r.slot, r.state, r.stopped_by) for u, r in rows.items()} == {
        "u3": (2, 1, "failed", "u3"),
        "u4": (1, 3, "not_sent", "u3"),
        "twice": (1, 4, "not_sent", "u3"),
    }
    live = {r.ad_unit_id: r for r in live_unit_floors(log).collect()}
    for uid, r in rows.items():
        assert (r.run_id, r.slot) == (live[uid].run_id, live[uid].slot)
        assert json.loads(r.payload)["bid_floors"] == [json.loads(json.dumps(f.asDict(recursive=True))) for f in live[uid].bid_floors]
        assert json.loads(r.payload)["id"] == uid
