"""Floors over a whole log of runs: what each run set, what is live now, and how to undo it.

A run uses the percentile objects that were there when it was requested, and today's
ad units. Runs take place by request time, then run id. A run replaces the floors of
each unit it configures and leaves other units alone; a unit is known by its customer
and unit id, whichever scope or package a run had.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorline.functions import json_map, map_to_json
from floorline.operators.floors import floor_configurations, floor_entries, floor_entries_flat, group_countries_by_price
from floorline.plans.floor_run import FloorRun, entries_for, ladders_from_records, parse_chosen, scope_records
from floorline.plans.publishing import UNIT, judged_replies
from floorline.policy import JOB, SCOPE, FloorPolicy
from floorline.session import shared_dir
from floorline.sources.listing import artifact_paths, latest_artifact
from floorline.sources.percentiles import spread_if_many
from floorline.sources.tables import FloorTables
from floorline.sources.units import first_listed_units, scan_ad_units


class RunLog:
    """The floors of every logged run; rows that repeat a run id are copies of one run."""

    def __init__(self, requests: DataFrame, tables: FloorTables, policy: FloorPolicy = FloorPolicy()):
        self.tables = tables
        self.policy = policy
        self.runs = requests.dropDuplicates(["run_id"]).select(
            "run_id",
            "requested_at",
            "customer_id",
            "app_id",
            F.coalesce("platform", F.lit(policy.default_platform)).alias("platform"),
            F.coalesce("ad_type", F.lit(policy.default_ad_type)).alias("ad_type"),
            "package_name",
        )
        self.floor_run = FloorRun(tables, policy)
        self.floor_run.__dict__["jobs"] = self.runs.select(*JOB).distinct()

    @cached_property
    def chosen(self) -> DataFrame:
        """Each run with the newest object of its scope at the time of the request; runs without one are left out.

        Objects and runs of a scope are read once in time order, so a scope with many of both never pairs them.
        Each day of a scope is read on its own; what came before it is found from one object a day.
        """
        day = F.expr("unix_micros(at) div 86400000000")
        objects = self.floor_run.candidates.select(*SCOPE, F.col("last_modified").alias("at"), "object_key").withColumn("day", day)
        runs = self.runs.withColumn("at", F.col("requested_at")).withColumn("day", day)
        # Of objects with one time the smallest key counts, so it comes last; runs follow objects of their own time.
        order = Window.partitionBy(*SCOPE, "day").orderBy("at", F.col("run_id").isNotNull(), F.col("object_key").desc())
        newest = F.last("object_key", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
        events = objects.unionByName(runs, allowMissingColumns=True).withColumn("object_key", newest).where("run_id is not null")

        last_of_day = latest_artifact(objects.withColumnRenamed("at", "last_modified"), [*SCOPE, "day"])
        days = last_of_day.select(*SCOPE, "day", F.col("object_key").alias("earlier")).unionByName(
            runs.select(*SCOPE, "day").distinct(), allowMissingColumns=True
        )
        days = days.groupBy(*SCOPE, "day").agg(F.max("earlier").alias("earlier"))
        before = Window.partitionBy(*SCOPE).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        days = days.withColumn("earlier", F.last("earlier", ignorenulls=True).over(before))
        chosen = events.join(days, [*SCOPE, "day"]).withColumn("object_key", F.coalesce("object_key", "earlier"))
        shared_dir(chosen.sparkSession)
        return chosen.where("object_key is not null").drop("at", "day", "earlier").checkpoint()

    @cached_property
    def entries(self) -> DataFrame:
        """Floor entries per job and chosen object; runs that used the same object share them."""
        objects = self.chosen.select(*SCOPE, "object_key").distinct()
        return entries_for(self.floor_run, objects, ["object_key"]).checkpoint()

    @cached_property
    def n_chosen(self) -> int:
        """Runs that have an object."""
        return self.chosen.count()

    @cached_property
    def entries_by_object(self) -> DataFrame:
        """The entries, dealt so that grouping them and joining the runs of their object needs no further shuffle."""
        return spread_if_many(self.entries, self.n_chosen, *JOB, "object_key")

    @cached_property
    def configured(self) -> DataFrame:
        """One row per run and slot it configured: the unit and its floors."""
        return floor_configurations(self.entries_by_object, ["object_key"]).join(self.chosen, JOB + ["object_key"])

    @cached_property
    def unit_floors(self) -> DataFrame:
        """One row per run and unit it configured: the floors of the unit's highest slot."""
        best = F.max_by(F.struct(*SCOPE[1:], "package_name", "slot", "bid_floors"), "slot").alias("given")
        configured = spread_if_many(self.configured, self.n_chosen, *UNIT)
        return configured.groupBy(*UNIT, "run_id", "requested_at").agg(best)

    @cached_property
    def slot_floors(self) -> DataFrame:
        """The floors that each chosen object gives to each slot, whichever unit stands there: SCOPE, object_key, slot, bid_floors."""
        objects = self.chosen.select(*SCOPE, "object_key").distinct()
        parsed = parse_chosen(objects, self.tables.percentile_files, self.policy, ["object_key"])
        ladders = ladders_from_records(scope_records(parsed, self.policy, ["object_key"]), self.policy, ["object_key"])
        no_unit = [F.lit("").alias(name) for name in ("package_name", "ad_unit_id", "ad_unit_name")]
        rungs = ladders.select(*SCOPE, *no_unit, "object_key", "country", "country_pos", F.posexplode("prices").alias("slot", "cpm"))
        entries = floor_entries(group_countries_by_price(rungs, ["object_key"]))
        return floor_configurations(entries, ["object_key"]).select(*SCOPE, "object_key", "slot", "bid_floors")

    @cached_property
    def audited(self) -> DataFrame:
        """Per scope, the run whose audit copy remains: the last one with at least one floor entry."""
        saving = self.entries.select(*JOB, "object_key").distinct().join(self.chosen, JOB + ["object_key"])
        last = F.max_by(F.struct("run_id", "requested_at", "package_name"), F.struct("requested_at", "run_id")).alias("last")
        keys = artifact_paths(self.floor_run.jobs, self.policy).select(*SCOPE, "audit_key")
        return saving.groupBy(*SCOPE).agg(last).select(*SCOPE, "last.*").join(keys, SCOPE)


def floor_entries_flat_by_run(log: RunLog) -> DataFrame:
    """Flat floors of every run, and the run whose audit copy remains under the scope's audit key.

    Each run with at least one entry saves its copy over the one before.
    """
    last = log.audited.select(*SCOPE, F.col("run_id").alias("audit_run_id"), "audit_key")
    runs = log.chosen.join(last, SCOPE)
    flat = floor_entries_flat(log.entries_by_object, ["object_key"]).join(runs, JOB + ["object_key"])
    columns = ["slot", "ad_unit_id", "ad_unit_name", "entry_pos", "cpm", "country_group_name", "countries"]
    return flat.select("run_id", *JOB, *columns, "audit_key", "audit_run_id")


def final_audit_copies(log: RunLog) -> DataFrame:
    """Per scope, the audit copy that remains after the whole log: its units as its last saving run left them.

    body is a JSON array of the run's selected units in slot order. A unit carries the
    floors of the last run up to then that configured it, of whatever scope, or its own.

    What a unit held at the time of a run is found by reading the unit's updates and the
    audits that need it once in time order, so runs are never paired.
    """
    slots = log.floor_run.slots.join(log.audited, JOB).select(*JOB, "run_id", "requested_at", "slot", "source_pos", "ad_unit_id")
    updates = log.unit_floors.select(*UNIT, "requested_at", "run_id", F.col("run_id").alias("set_by"))
    needs = slots.select(*UNIT, "requested_at", "run_id").distinct()
    until_then = Window.partitionBy(*UNIT).orderBy("requested_at", "run_id", F.col("set_by").isNull())
    held = updates.unionByName(needs.withColumn("needed", F.lit(True)), allowMissingColumns=True)
    held = held.withColumn("set_by", F.last("set_by", ignorenulls=True).over(until_then)).where("needed and set_by is not null")
    floors = log.unit_floors.select(*UNIT, F.col("run_id").alias("set_by"), "given.bid_floors")
    held = held.join(floors, [*UNIT, "set_by"]).select(*UNIT, "run_id", "set_by", "bid_floors")

    records = log.floor_run.units.select("customer_id", "source_pos", "record")
    units = slots.join(records, ["customer_id", "source_pos"]).join(held, [*UNIT, "run_id"], "left")
    # An update is built on the unit's record at its lowest slot, also where the unit is listed again.
    first = F.first("record").over(Window.partitionBy(*JOB, "ad_unit_id").orderBy("slot"))
    base = json_map(F.when(F.col("set_by") == F.col("run_id"), F.col("first")).otherwise(F.col("record")))
    updated = with_floors(base, F.parse_json(F.to_json("bid_floors")))
    after = F.when(F.col("bid_floors").isNull(), F.col("record")).otherwise(map_to_json(updated))
    body = F.transform(F.array_sort(F.collect_list(F.struct("slot", after.alias("after")))), lambda unit: unit["after"])
    bodies = units.withColumn("first", first).groupBy(*SCOPE).agg(F.concat(F.lit("["), F.array_join(body, ","), F.lit("]")).alias("body"))
    return log.audited.join(bodies, SCOPE).select(*SCOPE, "audit_key", "run_id", "package_name", "body")


def with_floors(fields: Column, floors: Column) -> Column:
    """A record's fields with its bid_floors replaced whole."""
    return F.map_concat(F.map_filter(fields, lambda name, _: name != "bid_floors"), F.create_map(F.lit("bid_floors"), floors))


def live_unit_floors(log: RunLog) -> DataFrame:
    """Per unit, the run whose floors are live, those floors, and how many runs and scopes set the unit's floors."""
    live = log.unit_floors.groupBy(*UNIT).agg(
        F.max_by(F.struct("run_id", "given"), F.struct("requested_at", "run_id")).alias("live"),
        F.count("*").alias("n_runs"),
        F.size(F.collect_set(F.struct("given.app_id", "given.platform", "given.ad_type"))).cast("long").alias("n_scopes"),
    )
    return live.select(*UNIT, "live.run_id", "live.given.*", "n_runs", "n_scopes")


def resume_stopped_runs(log: RunLog, replies: DataFrame) -> DataFrame:
    """Per unit whose last update failed or was never sent, the payload still to be sent.

    A run sends its updates in slot order and stops at the first that the service doesn't
    accept. A unit's last update is that of the last run that configured it, at its
    highest slot, so what is sent again never undoes a later run. state is 'failed' or 'not_sent'; stopped_by is
    the unit whose update stopped the run.
    """
    accepted = judged_replies(replies).where("outcome = 'accepted'").select(*UNIT)
    failed = log.configured.join(accepted, UNIT, "left_anti")
    stops = failed.groupBy("run_id").agg(F.min(F.struct("slot", "ad_unit_id")).alias("stop"))
    last = log.unit_floors.groupBy(*UNIT).agg(F.max_by(F.struct("run_id", "given.slot", "given.bid_floors"), F.struct("requested_at", "run_id")).alias("last"))
    open_updates = last.select(*UNIT, "last.*").join(stops, "run_id").where("slot >= stop.slot")
    state = F.when(F.col("slot") == F.col("stop.slot"), "failed").otherwise("not_sent")
    payload = map_to_json(with_floors(json_map("record"), F.parse_json(F.to_json("bid_floors"))))
    return open_updates.join(first_records_of(log, open_updates), UNIT).select(
        *UNIT, "run_id", "slot", state.alias("state"), F.col("stop.ad_unit_id").alias("stopped_by"), payload.alias("payload")
    )


def first_records_of(log: RunLog, wanted: DataFrame) -> DataFrame:
    """The scanned record of each wanted unit at its lowest position: customer_id, ad_unit_id, record."""
    ids = wanted.select("customer_id", F.col("ad_unit_id").alias("id"))
    listed = log.tables.ad_units.join(ids, ["customer_id", "id"], "left_semi")
    return first_listed_units(scan_ad_units(listed, log.policy)).withColumnRenamed("id", "ad_unit_id").drop("source_pos")


def undo_latest_floors(log: RunLog) -> DataFrame:
    """Per unit with live floors, the payload that puts back the floors of the run before.

    Without a run before, the record keeps its own floors, or gets an empty list if it
    has none, which clears the update.
    """
    newest_first = Window.partitionBy(*UNIT).orderBy(F.desc("requested_at"), F.desc("run_id"))
    two = log.unit_floors.withColumn("place", F.row_number().over(newest_first)).where("place <= 2")
    undone = two.groupBy(*UNIT).agg(
        F.max(F.when(F.col("place") == 1, F.col("run_id"))).alias("run_id"),
        F.max(F.when(F.col("place") == 2, F.col("run_id"))).alias("previous_run_id"),
        F.max_by("given.bid_floors", "place").alias("floors"),
    )
    records = first_records_of(log, undone)
    fields = json_map("record")
    own = F.element_at(fields, "bid_floors")
    before = F.when(F.col("previous_run_id").isNotNull(), F.parse_json(F.to_json("floors"))).otherwise(
        F.when(own.isNotNull() & ~F.is_variant_null(own), own).otherwise(F.parse_json(F.lit("[]")))
    )
    payload = map_to_json(with_floors(fields, before))
    return undone.join(records, UNIT).select(*UNIT, "run_id", "previous_run_id", payload.alias("payload"))
