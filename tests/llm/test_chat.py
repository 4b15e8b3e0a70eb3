import hashlib
import random

import pytest
from pyspark.sql import functions as F

from floorline.llm import chat
from floorline.llm.chat import ASSISTANT_TEMPLATE, ChatTemplate, format_turns, formatted_conversations

# All turns here are made up for the tests.
SCHEMA = "conv_id bigint, turn bigint, role string, text string, position string, stretch string, state string"
PIECES = ["\\", "#", "##", "### User: ", "### Assistant: ", "### Role ", ": </role>", "</turn>\n", "</turn>", "</tur", "<", "n>", "\n", " ", "é𝄞", "ok", "\\\\", "/turn>\n"]


def table(spark, rows):
    """Rows with extra columns named like those the operator uses."""
    return spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA).repartition(5)


def conversations(seed=4, n=120):
    rng = random.Random(seed)
    rows = []
    for conv in range(n):
        for turn in range(rng.randint(1, 9)):
            role = rng.choice([["user", "assistant"][turn % 2]] * 6 + ["system", "tool", "a: </role>b\\", None])
            rows.append((conv, turn, role, "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12)))))
    rows += [(500, t, ["user", "assistant"][t % 2], "x" * t) for t in range(60)]
    return rows + [(None, 0, "user", "no id"), (501, None, "assistant", None), (501, 2, "user", "b"), (501, 2, "user", "a"), (501, 2, "user", "a"), (502, 0, "assistant", "long </turn>\n" * 40_000)]


def in_order(rows):
    out = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] or "")):
        out.setdefault(row[0], []).append((row[2], row[3] or ""))
    return out


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_reads_back_what_was_said(spark, monkeypatch):
    monkeypatch.setattr(chat, "STRETCH", 7)
    rows = conversations()
    got = {r.conv_id: r for r in formatted_conversations(table(spark, rows)).collect()}
    want = in_order(rows)
    assert got.keys() == want.keys()
    for conv, turns in want.items():
        learnt = "".join(text for role, text in turns if role == "assistant")
        row = got[conv]
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == sha("".join(f"{role or ''}\n{text}\n" for role, text in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), sha(learnt))


def test_control_strings_never_occur_in_texts(spark):
    rows = [(i, 0, "user", a + b + c) for i, (a, b, c) in enumerate((a, b, c) for a in PIECES for b in PIECES for c in PIECES)]
    texts = [r.text for r in format_turns(table(spark, rows)).select(F.col("segments")[1]["text"].alias("text")).collect()]
    assert not [t for t in texts if any(mark in t for mark in ASSISTANT_TEMPLATE.controls)]


def test_written_form_and_order(spark, monkeypatch):
    monkeypatch.setattr(chat, "STRETCH", 2)
    roles = ["system", "user", "assistant", "assistant", "user", "tool", "user", None, "user"]
    rows = format_turns(table(spark, [(1, i, role, f"t{i}") for i, role in enumerate(roles)])).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(9))
    assert [r.in_order for r in rows] == [True, True, True, False, True, False, False, False, False]
    assert [r.may_end for r in rows] == [role == "assistant" for role in roles]
    assert [[tuple(s) for s in r.segments] for r in rows[1:3]] == [
        [("### User: ", False), ("t1", False), ("</turn>\n", False)],
        [("### Assistant: ", False), ("t2", True), ("</turn>\n", False)],
    ]
    assert "".join(s.text for s in rows[5].segments) == "### Role tool: </role>t5</turn>\n"


def test_no_conversations(spark):
    assert formatted_conversations(table(spark, [])).count() == 0


@pytest.mark.parametrize("openings, end", [({"user": "\\u "}, "</t>"), ({"user": "<u>"}, "<e<"), ({"user": "#"}, "</t>"), ({"user": "<u>", "bot": "<u>x"}, "</t>")])
def test_templates_that_cannot_be_reversed(openings, end):
    with pytest.raises(ValueError):
        ChatTemplate(openings, "<other>", "|name", end, {"": ("user",)}, ("user",), ())
