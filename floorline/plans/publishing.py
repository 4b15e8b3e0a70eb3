"""What became of a run's updates: each payload with the mediation service's reply to it.

Replies come as a table (customer_id, ad_unit_id, status, body): whatever is sent for a
unit gets the unit's reply. A reply that is logged twice counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorline.functions import json_map, map_to_json, shallow_patch
from floorline.functions.documents import differences
from floorline.plans.floor_run import FloorRun
from floorline.policy import JOB

UNIT = ["customer_id", "ad_unit_id"]


def reported_fields(body: Column) -> Column:
    """The fields of a reply that is one JSON object and nothing else, as map<string, variant>; else null."""
    # Inside an array, text before or after the object doesn't parse or adds an element.
    enclosed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    alone = F.size(F.try_variant_get(enclosed, "$", "array<variant>")) == 1
    return F.when(alone, F.try_variant_get(enclosed, "$[0]", "map<string,variant>"))


def judged_replies(replies: DataFrame) -> DataFrame:
    """One row per unit with a reply: customer_id, ad_unit_id, status, outcome, message and reported (JSON).

    outcome is 'refused' (any status but 2xx), 'accepted' (a JSON object) or 'unreadable'
    (a 2xx reply whose body isn't one, for instance because it was cut off). message is what
    a refusal says: its JSON message, or else its text.
    """
    said = F.try_variant_get(F.try_parse_json("body"), "$.message", "string")
    outcome = F.when(~F.col("status").between(200, 299), "refused").when(F.col("reported").isNotNull(), "accepted").otherwise("unreadable")
    return (
        replies.groupBy(*UNIT)
        .agg(F.min(F.struct("status", "body")).alias("reply"))
        .select(*UNIT, "reply.*")
        .withColumn("reported", map_to_json(reported_fields(F.col("body"))))
        .select(*UNIT, "status", outcome.alias("outcome"), F.when(outcome == "refused", F.coalesce(said, F.nullif("body", F.lit("")))).alias("message"), "reported")
    )


def sent_updates(run: FloorRun, replies: DataFrame) -> DataFrame:
    """Every payload of a run with its reply's outcome and the record that the unit holds afterwards."""
    sent = run.outbox.join(run.first_records, JOB + ["ad_unit_id"]).join(judged_replies(replies), UNIT, "left")
    outcome = F.coalesce("outcome", F.lit("no_reply"))
    held = F.when(outcome == "accepted", map_to_json(shallow_patch(json_map("payload"), json_map("reported")))).when(outcome == "refused", F.col("record"))
    return sent.select(*JOB, "slot", "ad_unit_id", outcome.alias("outcome"), F.col("status").alias("http_status"), "message", "payload", held.alias("record"))


def publish_outbox(run: FloorRun, replies: DataFrame) -> DataFrame:
    """One row per payload of the outbox: whether the service took it, and the record that the unit holds since.

    outcome is 'accepted', 'refused', 'unreadable' or 'no_reply' (timed out); http_status and message are the
    reply's. After an accepted update the unit holds what was sent, with every field that the
    reply reports in its place; a field reported as null, or not at all, is as sent. After a
    refused one it holds what it held before. In the other two cases nobody knows, and record is null.
    """
    return sent_updates(run, replies).drop("payload")


def accepted_update_diff(run: FloorRun, replies: DataFrame) -> DataFrame:
    """Every value in which the record that a unit holds differs from the payload that was sent for it.

    One row per differing path (see ``differences``) of each update whose record is known, refused ones included.
    """
    known = sent_updates(run, replies).where("record is not null").select(*JOB, "slot", "ad_unit_id", "payload", "record")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *change) for row, pair in enumerate(zip(*(batch.column(c).to_pylist() for c in ("payload", "record")))) for change in differences(*pair)]
            rows, *changes = zip(*found) if found else ((), (), (), ())
            kept = batch.select([*JOB, "slot", "ad_unit_id"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, *(pa.array(column, pa.string()) for column in changes)], [*kept.schema.names, "path", "sent", "accepted"])

    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in known.schema.fields[:-2])
    return known.mapInArrow(compare, f"{kinds}, path string, sent string, accepted string")
