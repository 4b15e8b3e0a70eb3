"""The floor run for every requested scope, as one lazily built plan.

``FloorRun`` wires the sources and operators together. Each property is a
DataFrame. Only the choice of percentile objects runs while a plan is built, because
its size decides how their bodies are found; the rest waits for an action or a write.
Every step is keyed by the scope or the job, so the work spreads over scopes and never
loops on the driver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorline.functions import format_cpm, json_map, map_to_json
from floorline.operators.floors import (
    assign_prices_by_slot,
    floor_configurations,
    floor_entries,
    floor_entries_flat,
    group_countries_by_price,
)
from floorline.operators.prices import (
    filter_valid_country,
    price_ladders,
    replace_above_cap,
    scale_to_cpm,
)
from floorline.operators.units import filter_managed_units, rank_unit_slots
from floorline.policy import JOB, SCOPE, FloorPolicy
from floorline.sources.jobs import normalize_jobs
from floorline.sources.listing import filter_artifact_keys, latest_artifact
from floorline.sources.percentiles import (
    parse_percentile_objects,
    percentile_file_status,
    percentile_objects,
    records_of,
    tasks_for,
)
from floorline.session import shared_dir
from floorline.sources.objects import list_objects, read_objects
from floorline.sources.tables import SCHEMAS, FloorTables
from floorline.sources.units import scan_ad_units


#: Chosen keys are broadcast to the stored bodies up to this size, at so many bytes a row.
CHOSEN_BYTES, CHOSEN_ROW_BYTES = 64 << 20, 200


def parse_chosen(chosen: DataFrame, files: DataFrame, policy: FloorPolicy, extra: list[str] | None = None) -> DataFrame:
    """Validation and records of the chosen objects only, keyed by scope (plus ``extra``).

    ``chosen`` holds SCOPE + extra + object_key. The files are joined to it before
    any JSON work, so a run parses one body per scope rather than the whole
    history, and the scope columns ride along with each body. The keys are computed
    and counted first: if they fit a broadcast, bodies that are not chosen never leave
    the task that reads them; otherwise both sides are shuffled by key.
    """
    keys = list(dict.fromkeys([*SCOPE, *(extra or [])]))
    shared_dir(chosen.sparkSession)
    chosen = chosen.select(*dict.fromkeys([*keys, "object_key"])).checkpoint()
    n_chosen = chosen.count()
    if n_chosen * CHOSEN_ROW_BYTES <= CHOSEN_BYTES:
        chosen = F.broadcast(chosen)
    bodies = percentile_objects(files, policy).join(chosen, "object_key")
    return parse_percentile_objects(bodies, policy, keep=keys, spread_by=keys, tasks=tasks_for(chosen.sparkSession, n_chosen))


def scope_records(parsed: DataFrame, policy: FloorPolicy, extra: list[str] | None = None) -> DataFrame:
    """Typed records of parsed chosen objects: SCOPE + extra, record_pos, country, p10..p90."""
    keys = list(dict.fromkeys([*SCOPE, *(extra or [])]))
    return records_of(parsed, policy, keep=keys).select(*keys, "record_pos", "country", *policy.percentile_columns)


def ladders_from_records(records: DataFrame, policy: FloorPolicy, extra: list[str] | None = None) -> DataFrame:
    """Scale, cap, drop blank countries and build ladders."""
    clean = filter_valid_country(replace_above_cap(scale_to_cpm(records, policy), policy))
    return price_ladders(clean, SCOPE + (extra or []), policy)


def entries_from_records(
    records: DataFrame, slots: DataFrame, policy: FloorPolicy, extra: list[str] | None = None, n_objects: int = 0
) -> DataFrame:
    """Build ladders, assign by slot, group and build entries of ``n_objects`` percentile objects."""
    assigned = assign_prices_by_slot(ladders_from_records(records, policy, extra), slots, extra, n_objects)
    return floor_entries(group_countries_by_price(assigned, extra))


def payloads(configurations: DataFrame, first_records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Each configuration's unit record with bid_floors replaced whole; other fields kept.

    ``first_records`` holds, per job and unit id, the record of the unit at its
    lowest slot; it comes from the slots, so the configurations are read once.
    """
    keys = JOB + (extra or [])
    floors = F.parse_json(F.to_json("bid_floors"))
    merged = F.map_concat(
        F.map_filter(json_map("record"), lambda k, v: k != F.lit("bid_floors")),
        F.create_map(F.lit("bid_floors"), floors),
    )
    return configurations.join(first_records, JOB + ["ad_unit_id"]).select(
        *keys, "slot", "ad_unit_id", map_to_json(merged).alias("payload")
    )


class FloorRun:
    """All intermediate tables of one floor run over the given inputs."""

    def __init__(self, tables: FloorTables, policy: FloorPolicy = FloorPolicy()):
        self.tables = tables
        self.policy = policy

    def materialized(self) -> "FloorRun":
        """A run whose parsed objects, unit slots and configurations are checkpointed to the shared folder.

        A written run reads parsed objects for its configurations, statuses and quarantine,
        and configurations for its statuses, payloads and audits. Checkpointing them once
        cuts the lineage, so bodies are parsed once, the ladders, joins and groupings
        run once, and a lost executor does not recompute the whole chain.
        """
        shared_dir(self.tables.floor_jobs.sparkSession)
        copy = FloorRun(self.tables, self.policy)
        copy.__dict__["latest_parsed"] = self.latest_parsed.checkpoint(eager=True)
        copy.__dict__["slots"] = self.slots.checkpoint(eager=True)
        # Built on the checkpointed slots, so the unit ranking is not recomputed.
        copy.__dict__["configurations"] = copy.configurations.checkpoint(eager=True)
        return copy

    # Inputs -----------------------------------------------------------------------------

    @cached_property
    def jobs(self) -> DataFrame:
        return normalize_jobs(self.tables.floor_jobs, self.policy)

    @cached_property
    def candidates(self) -> DataFrame:
        return filter_artifact_keys(self.jobs, self.tables.artifact_listing, self.policy)

    @cached_property
    def latest(self) -> DataFrame:
        return latest_artifact(self.candidates)

    @cached_property
    def file_status(self) -> DataFrame:
        return percentile_file_status(self.tables.artifact_listing, self.tables.percentile_files, self.policy)

    @cached_property
    def latest_parsed(self) -> DataFrame:
        return parse_chosen(self.latest, self.tables.percentile_files, self.policy)

    @cached_property
    def records(self) -> DataFrame:
        """Unscaled records of each scope's latest object (none when it is unusable)."""
        return scope_records(self.latest_parsed, self.policy)

    @cached_property
    def scaled(self) -> DataFrame:
        return scale_to_cpm(self.records, self.policy)

    @cached_property
    def capped(self) -> DataFrame:
        return replace_above_cap(self.scaled, self.policy)

    @cached_property
    def clean(self) -> DataFrame:
        return filter_valid_country(self.capped)

    @cached_property
    def ladders(self) -> DataFrame:
        return price_ladders(self.clean, SCOPE, self.policy)

    # Units ------------------------------------------------------------------------------

    @cached_property
    def units(self) -> DataFrame:
        """The export with records restricted to the requested sections."""
        return scan_ad_units(self.tables.ad_units, self.policy)

    @cached_property
    def selected_units(self) -> DataFrame:
        return filter_managed_units(self.jobs, self.tables.ad_units, self.policy)

    @cached_property
    def slots(self) -> DataFrame:
        return rank_unit_slots(self.selected_units)

    # Floors -----------------------------------------------------------------------------

    @cached_property
    def assigned(self) -> DataFrame:
        return assign_prices_by_slot(self.ladders, self.slots)

    @cached_property
    def groups(self) -> DataFrame:
        return group_countries_by_price(self.assigned)

    @cached_property
    def entries(self) -> DataFrame:
        return floor_entries(self.groups)

    @cached_property
    def configurations(self) -> DataFrame:
        return floor_configurations(self.entries)

    @cached_property
    def flat(self) -> DataFrame:
        return floor_entries_flat(self.entries)

    # Payloads ---------------------------------------------------------------------------

    @cached_property
    def first_records(self) -> DataFrame:
        """Per job and unit id, the scanned record of the unit at its lowest slot."""
        slotted = self.slots.join(
            self.units.select("customer_id", "source_pos", "record"), ["customer_id", "source_pos"]
        )
        return slotted.groupBy(*JOB, "ad_unit_id").agg(F.min_by("record", "slot").alias("record"))

    @cached_property
    def originals(self) -> DataFrame:
        """Per configuration, the record of the job's unit with that id at its lowest slot."""
        return self.configurations.select(*JOB, "slot", "ad_unit_id").join(self.first_records, JOB + ["ad_unit_id"])

    @cached_property
    def outbox(self) -> DataFrame:
        return payloads(self.configurations, self.first_records)

    @cached_property
    def after_update(self) -> DataFrame:
        """Each selected unit as it stands once its job's updates are applied."""
        last = self.outbox.groupBy(*JOB, "ad_unit_id").agg(F.max_by("payload", "slot").alias("_payload"))
        base = self.slots.join(self.units.select("customer_id", "source_pos", "record"), ["customer_id", "source_pos"])
        return base.join(last, JOB + ["ad_unit_id"], "left").select(
            *JOB,
            "slot",
            "source_pos",
            "ad_unit_id",
            F.col("_payload").isNotNull().alias("updated"),
            F.coalesce("_payload", "record").alias("record"),
        )

    # Status -----------------------------------------------------------------------------

    @cached_property
    def status(self) -> DataFrame:
        """Per job, whether it can publish or which guard stops it."""
        parsed = self.latest_parsed.select(*SCOPE, "object_key", F.col("status").alias("_file"))
        latest = self.latest.select(*SCOPE, "object_key").join(parsed, SCOPE + ["object_key"], "left")
        n_units = self.slots.groupBy(*JOB).agg(F.count(F.lit(1)).alias("_units"))
        n_conf = self.configurations.groupBy(*JOB).agg(F.count(F.lit(1)).alias("_conf"))
        joined = (
            self.jobs.join(latest, SCOPE, "left")
            .join(n_units, JOB, "left")
            .join(n_conf, JOB, "left")
        )
        units = F.coalesce("_units", F.lit(0))
        conf = F.coalesce("_conf", F.lit(0))
        status = (
            F.when(F.col("object_key").isNull(), F.lit("no_percentiles"))
            .when(F.col("_file").isNull() | (F.col("_file") == "malformed"), F.lit("malformed_file"))
            .when(F.col("_file") == "missing_columns", F.lit("missing_columns"))
            .when(units == 0, F.lit("no_units"))
            .when(conf == 0, F.lit("no_configurations"))
            .otherwise(F.lit("ok"))
        )
        reached_units = status.isin("no_units", "no_configurations", "ok")
        return joined.select(
            *JOB,
            status.alias("status"),
            "object_key",
            F.when(reached_units, units).otherwise(F.lit(0)).cast("bigint").alias("n_units"),
            F.when(status == "ok", conf).otherwise(F.lit(0)).cast("bigint").alias("n_configurations"),
        )


# Variants over other choices of percentile object --------------------------------------


def entries_for(run: FloorRun, chosen: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Floor entries the chosen objects (SCOPE + extra + object_key) would produce with today's units."""
    chosen, n_objects = counted(chosen)
    parsed = parse_chosen(chosen, run.tables.percentile_files, run.policy, extra)
    records = scope_records(parsed, run.policy, extra)
    return entries_from_records(records, run.slots, run.policy, extra, n_objects)


def counted(chosen: DataFrame) -> tuple[DataFrame, int]:
    """The chosen objects, computed once, and their number."""
    shared_dir(chosen.sparkSession)
    chosen = chosen.checkpoint()
    return chosen, chosen.count()


def floors_from_object_store(store: str, floor_jobs: DataFrame, ad_units: DataFrame, policy: FloorPolicy = FloorPolicy()) -> DataFrame:
    """The flat floors of a run whose percentile objects are files below ``<store>/<artifact root>``.

    The store is listed, and only each scope's newest object is read. An empty object
    counts as the newest, so its scope has no rows. object_key names the object used.
    """
    spark = floor_jobs.sparkSession
    shared_dir(spark)
    listing = list_objects(spark, store, policy).checkpoint()
    nothing = {name: spark.createDataFrame([], SCHEMAS[name]) for name in SCHEMAS}
    run = FloorRun(FloorTables(**nothing | {"floor_jobs": floor_jobs, "ad_units": ad_units, "artifact_listing": listing}), policy)
    chosen = run.latest.select(*SCOPE, "object_key").checkpoint()
    run.tables.percentile_files = read_objects(chosen, store)
    return floor_entries_flat(entries_for(run, chosen, ["object_key"]), ["object_key"])


def floor_entries_by_file(run: FloorRun) -> DataFrame:
    """Backfill: the flat floors every candidate object of a scope would produce if it were the latest.

    Unusable objects parse to no records and so give no rows.
    """
    chosen = run.candidates.select(*SCOPE, "object_key")
    return floor_entries_flat(entries_for(run, chosen, ["object_key"]), ["object_key"])


def configurations_as_of(run: FloorRun, as_of) -> DataFrame:
    """The flat floors a run would have produced when only objects modified by ``as_of`` were listed."""
    visible = run.candidates.where(F.col("last_modified") <= F.lit(as_of).cast("timestamp"))
    return floor_entries_flat(entries_for(run, latest_artifact(visible)))


def floor_change_since_previous_file(run: FloorRun) -> DataFrame:
    """Per job, slot and country: price text from the newest usable object against the one before it."""
    candidates = run.candidates.select(*SCOPE, "object_key", "last_modified")
    parsed = parse_chosen(candidates, run.tables.percentile_files, run.policy, ["last_modified"])
    # Parsed once into the shared checkpoint folder: the records feed the choice of
    # objects and the ladders of both chosen objects.
    shared_dir(run.tables.floor_jobs.sparkSession)
    records = records_of(parsed, run.policy, keep=[*SCOPE]).checkpoint(eager=True)
    usable = records.select(*SCOPE, "object_key").distinct().join(candidates, SCOPE + ["object_key"])
    first = latest_artifact(usable)
    second = latest_artifact(usable.join(first.select(*SCOPE, "object_key"), SCOPE + ["object_key"], "left_anti"))
    both = second.select(*SCOPE).distinct()
    chosen = (
        first.join(both, SCOPE, "left_semi")
        .withColumn("which", F.lit("latest"))
        .unionByName(second.withColumn("which", F.lit("previous")))
        .select(*SCOPE, "which", "object_key")
    )
    scoped = chosen.join(records, SCOPE + ["object_key"]).select(
        *SCOPE, "which", "record_pos", "country", *run.policy.percentile_columns
    )
    clean = filter_valid_country(replace_above_cap(scale_to_cpm(scoped, run.policy), run.policy))
    ladders = price_ladders(clean, SCOPE + ["which"], run.policy)
    assigned = assign_prices_by_slot(ladders, run.slots, ["which"]).withColumn("cpm_text", format_cpm("cpm"))
    keys = JOB + ["slot", "country"]
    latest = assigned.where(F.col("which") == "latest").select(*keys, F.col("cpm_text").alias("latest_cpm"))
    previous = assigned.where(F.col("which") == "previous").select(*keys, F.col("cpm_text").alias("previous_cpm"))
    joined = latest.join(previous, keys, "full_outer")
    change = (
        F.when(F.col("previous_cpm").isNull(), F.lit("added"))
        .when(F.col("latest_cpm").isNull(), F.lit("removed"))
        .when(F.col("previous_cpm") != F.col("latest_cpm"), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return joined.select(*keys, "latest_cpm", "previous_cpm", change.alias("change"))
