"""Chat formatting: a declarative template turns conversations into marked-up segments with loss flags, and back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorline.llm.common import stored

#: The state before the first turn, and the one after a turn without a role.
START, UNNAMED = "", "?"
#: Turns of a conversation that are put in order together; longer conversations are spread over tasks.
STRETCH = 1_000


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written and which may follow each other.

    ``openings`` has the text that opens a turn of each role; other roles open with
    ``other`` and have their name written up to ``name_end``. Every turn ends with ``end``.
    The roles are the states of a machine: ``follows`` lists, for each state, the roles
    that may come next, and ``last`` those that may end a conversation. Only the texts of
    ``loss_roles`` count towards the loss.

    Openings, ``name_end`` and ``end`` are control strings. Inside texts and role names a
    backslash is written before every backslash and after the first character of every control
    string, so none of them can occur there. For this to be reversible, control strings have two
    characters or more and no backslash, and the first character of ``name_end`` and ``end`` occurs
    in them only once.
    """

    openings: dict[str, str]
    other: str
    name_end: str
    end: str
    follows: dict[str, tuple[str, ...]]
    last: tuple[str, ...]
    loss_roles: tuple[str, ...]

    def __post_init__(self):
        for mark in self.controls:
            if len(mark) < 2 or "\\" in mark:
                raise ValueError(f"control strings need two characters and no backslash: {mark!r}")
        for mark in (self.name_end, self.end):
            if mark[0] in mark[1:]:
                raise ValueError(f"the first character of {mark!r} occurs in it again")
        if len(set(self.controls)) < len(self.controls) or any(a != b and a.startswith(b) for a in self.controls for b in self.controls):
            raise ValueError("no control string may begin with another")

    @property
    def controls(self) -> list[str]:
        return [*self.openings.values(), self.other, self.name_end, self.end]

    def escaped(self, text: Column) -> Column:
        """The text with its control strings broken up."""
        inside = "|".join(f"(?<=\\Q{mark[0]}\\E)(?=\\Q{mark[1:]}\\E)" for mark in self.controls)
        return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(inside), F.lit("\\\\"))

    def segments(self, role: Column, text: Column) -> Column:
        """One turn as an array of (text, loss): its opening, its text and its end."""
        known = F.create_map(*[F.lit(x) for pair in self.openings.items() for x in pair])
        named = F.concat(F.lit(self.other), self.escaped(F.coalesce(role, F.lit(""))), F.lit(self.name_end))
        segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            segment(F.coalesce(F.try_element_at(known, F.coalesce(role, F.lit(""))), named), F.lit(False)),
            segment(self.escaped(F.coalesce(text, F.lit(""))), F.coalesce(role.isin(*self.loss_roles), F.lit(False))),
            segment(F.lit(self.end), F.lit(False)),
        )

    def in_order(self, before: Column, role: Column) -> Column:
        """Whether the machine has a step from the state ``before`` to ``role``."""
        steps = [f"{state}\n{following}" for state, roles in self.follows.items() for following in roles]
        return F.concat_ws("\n", before, F.coalesce(role, F.lit(UNNAMED))).isin(steps)

    def parser(self) -> re.Pattern:
        """Finds the turns in formatted text: groups are opening, name (of other roles) and text."""
        openings = "|".join(map(re.escape, self.openings.values()))
        return re.compile(f"(?:({openings})|{re.escape(self.other)}(.*?){re.escape(self.name_end)})(.*?){re.escape(self.end)}", re.DOTALL)


def unescaped(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


#: A line names each role; system and user prompts are context, and the assistant answers them.
ASSISTANT_TEMPLATE = ChatTemplate(
    openings={"system": "### System: ", "user": "### User: ", "assistant": "### Assistant: "},
    other="### Role ",
    name_end=": </role>",
    end="</turn>\n",
    follows={START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    last=("assistant",),
    loss_roles=("assistant",),
)


def format_turns(conversations: DataFrame, template: ChatTemplate = ASSISTANT_TEMPLATE) -> DataFrame:
    """One row per turn: conv_id, position (from 0), role, in_order, may_end and segments, an array of (text, loss).

    ``conversations`` has conv_id, turn, role and text; other columns are left out. The formatted
    conversation is its segments joined by position. Turns stand in order of turn (null first), ties by role, then
    text; repeated rows are turns of their own. in_order says whether the template lets the
    role follow the turn before (or start), may_end whether a conversation can stop there. Turns out of order are
    formatted all the same, and the machine goes on from them. A null text is empty; a null
    role is an unnamed one. Rows without a conv_id form one conversation.

    A conversation is put in order in stretches of turn numbers. Each stretch then takes
    the state and the position that the one before it ends with, so a very long
    conversation doesn't become one task.
    """
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("stretch", F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(1 << 62))))
    role = F.coalesce("role", F.lit(UNNAMED))
    ends = rows.groupBy("conv_id", "stretch").agg(F.count(F.lit(1)).alias("size"), F.max(F.struct("turn", "role")).getField("role").alias("role"))
    earlier = Window.partitionBy("conv_id").orderBy("stretch")
    entries = ends.select(
        F.col("conv_id").alias("conv"),
        F.col("stretch").alias("part"),
        (F.sum("size").over(earlier) - F.col("size")).alias("offset"),
        F.lag(role).over(earlier).alias("state"),
    )
    within = Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "text")
    placed = rows.withColumns({"place": F.row_number().over(within) - 1, "before": F.lag(role).over(within)})
    placed = placed.join(entries, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("stretch") == F.col("part")))
    return placed.select(
        "conv_id",
        (F.col("offset") + F.col("place")).alias("position"),
        "role",
        template.in_order(F.coalesce("before", "state", F.lit(START)), F.col("role")).alias("in_order"),
        role.isin(*template.last).alias("may_end"),
        template.segments(F.col("role"), F.col("text")).alias("segments"),
    )


def read_back(formatted: DataFrame, template: ChatTemplate = ASSISTANT_TEMPLATE) -> DataFrame:
    """One row per conversation with what its formatted text holds, found by parsing that text.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line break for every turn),
    loss_chars and loss_sha256 (code points and digest of the text under the loss flags, without
    escapes) and formatted_chars. A conversation is read as a stream of turns in order, so
    only one turn is in memory at a time.
    """
    roles = {opening: role for role, opening in template.openings.items()}
    turn = template.parser()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, turns, loss, counts, done = None, hashlib.sha256(), hashlib.sha256(), [0, 0, 0], []

        def finish() -> None:
            if current is not None:
                done.append((current[0], counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]))

        for batch in batches:
            for conv_id, segments in zip(batch.column("conv_id").to_pylist(), batch.column("segments").to_pylist()):
                if current != (conv_id,):
                    finish()
                    current, turns, loss, counts = (conv_id,), hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                text = "".join(segment["text"] for segment in segments)
                learnt = unescaped("".join(segment["text"] for segment in segments if segment["loss"]))
                for opening, name, said in turn.findall(text):
                    turns.update(f"{roles[opening] if opening else unescaped(name)}\n{unescaped(said)}\n".encode())
                    counts[0] += 1
                loss.update(learnt.encode())
                counts[1] += len(learnt)
                counts[2] += len(text)
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], schema)
            done.clear()
        finish()
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], schema)

    schema = pa.schema([(name, pa.string() if name.endswith("sha256") else pa.int64()) for name in names])
    kinds = ", ".join(f"{name} {'string' if name.endswith('sha256') else 'bigint'}" for name in names)
    in_order = formatted.select("conv_id", "position", "segments").repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return in_order.select("conv_id", "segments").mapInArrow(read, kinds)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format all conversations for training, write them, and report what each one's formatted text holds."""
    return read_back(stored(format_turns(conversations), "formatted-chat"))
