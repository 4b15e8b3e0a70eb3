"""Runnable jobs over a folder of input tables.

Every function here takes a SparkSession and the folder holding the Parquet
tables (floor_jobs, artifact_listing, percentile_files, ad_units,
unit_experiments, unit_patches) and returns the DataFrame of one report or
step of the floor run, over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorline.functions import numeric_suffix as _numeric_suffix
from floorline.operators import patches as _patches
from floorline.operators.prices import distinct_countries as _distinct_countries
from floorline.operators.prices import ladder_rungs
from floorline.operators.prices import unpivot_percentiles as _unpivot
from floorline.plans import floor_run as _fr
from floorline.plans import field_profile as _profile
from floorline.plans import history as _history
from floorline.plans import publishing as _publishing
from floorline.plans import reports as _reports
from floorline.plans import replay as _replay
from floorline.plans import run_log as _run_log
from floorline.plans import sinks as _sinks
from floorline.plans import slot_shifts as _slot_shifts
from floorline.plans.floor_run import FloorRun
from floorline.policy import JOB, SCOPE, FloorPolicy
from floorline.session import new_output_dir
from floorline.sources import listing as _listing
from floorline.sources import percentiles as _percentiles
from floorline.sources import units as _units
from floorline.sources.tables import FloorTables, read_table
from floorline.streaming import latest as _latest_stream
from floorline.streaming import patch_log as _patch_stream
from floorline.streaming import refresh as _refresh_stream

POLICY = FloorPolicy()


def _run(spark: SparkSession, root: str) -> FloorRun:
    return FloorRun(FloorTables.load(spark, root), POLICY)


# Run requests and the listing ---------------------------------------------------------


def normalize_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct run scopes with the default platform and ad type applied."""
    return _run(spark, root).jobs


def scan_artifact_listing(spark: SparkSession, root: str) -> DataFrame:
    """The object listing with each key split into customer, app, folder, file name and kind."""
    return _listing.scan_artifact_listing(FloorTables.load(spark, root).artifact_listing)


def filter_artifact_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per run scope, the percentile objects that belong to it."""
    return _run(spark, root).candidates


def latest_artifact(spark: SparkSession, root: str) -> DataFrame:
    """Each run scope's newest percentile file by modified time."""
    return _run(spark, root).latest


def artifact_paths(spark: SparkSession, root: str) -> DataFrame:
    """Each run scope's input prefix and audit key."""
    run = _run(spark, root)
    return _listing.artifact_paths(run.jobs, POLICY)


# Percentile objects -------------------------------------------------------------------


def read_percentile_files(spark: SparkSession, root: str) -> DataFrame:
    """Typed, positioned records of every usable percentile object; the others are set aside in a table with their reason."""
    t = FloorTables.load(spark, root)
    return _percentiles.read_or_quarantine(t.artifact_listing, t.percentile_files, new_output_dir(spark, "quarantine"), POLICY)


def percentile_file_status(spark: SparkSession, root: str) -> DataFrame:
    """Why each percentile object can or cannot be used."""
    return _run(spark, root).file_status


# Prices ------------------------------------------------------------------------------


def scale_to_cpm(spark: SparkSession, root: str) -> DataFrame:
    """Each scope's latest percentile records converted to CPM."""
    return _run(spark, root).scaled


def replace_above_cap(spark: SparkSession, root: str) -> DataFrame:
    """CPM records with values above the cap replaced by the fallback price."""
    return _run(spark, root).capped


def filter_valid_country(spark: SparkSession, root: str) -> DataFrame:
    """Capped CPM records without missing or blank countries."""
    return _run(spark, root).clean


def distinct_countries(spark: SparkSession, root: str) -> DataFrame:
    """Each scope's countries in first-seen order."""
    return _distinct_countries(_run(spark, root).clean, SCOPE, POLICY)


def unpivot_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Each clean record's non-null prices as a numbered list."""
    return _unpivot(_run(spark, root).clean, SCOPE, POLICY)


def price_ladders(spark: SparkSession, root: str) -> DataFrame:
    """Each country's ordered ladder of floor prices per scope."""
    return _run(spark, root).ladders


def format_cpm(spark: SparkSession, root: str) -> DataFrame:
    """Every ladder price with the two-decimal text that decides grouping."""
    return ladder_rungs(_run(spark, root).ladders, SCOPE).select(*SCOPE, "country", "rung", "cpm", "cpm_text")


# Units -------------------------------------------------------------------------------


def numeric_suffix(spark: SparkSession, root: str) -> DataFrame:
    """The ordering number at the end of every ad unit's name."""
    units = FloorTables.load(spark, root).ad_units
    return units.select("customer_id", "source_pos", "id", "name", _numeric_suffix("name").alias("suffix"))


def filter_managed_units(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the managed ad units whose floors it controls."""
    return _run(spark, root).selected_units


def rank_unit_slots(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the selected units in slot order."""
    return _run(spark, root).slots


def scan_ad_units(spark: SparkSession, root: str) -> DataFrame:
    """The unit export with the three requested sections, keeping positions."""
    return _run(spark, root).units


def scan_ad_unit_experiments(spark: SparkSession, root: str) -> DataFrame:
    """Experiments of known units with all optional sections."""
    t = FloorTables.load(spark, root)
    return _units.scan_ad_unit_experiments(t.unit_experiments, t.ad_units, POLICY)


# Floors ------------------------------------------------------------------------------


def assign_prices_by_slot(spark: SparkSession, root: str) -> DataFrame:
    """The unit in slot i with the i-th rung of every country's ladder."""
    return _run(spark, root).assigned.select(*JOB, "slot", "ad_unit_id", "country", "country_pos", "cpm")


def group_countries_by_price(spark: SparkSession, root: str) -> DataFrame:
    """Per unit slot, countries sharing a two-decimal price."""
    return _run(spark, root).groups.select(*JOB, "slot", "cpm_text", "entry_pos", "countries")


def name_country_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each price group's name: its smallest country, upper-cased."""
    return _run(spark, root).groups.select(*JOB, "slot", "cpm_text", "country_group_name")


def floor_entries(spark: SparkSession, root: str) -> DataFrame:
    """One bid-floor entry per price group of a unit slot."""
    return _run(spark, root).entries.select(*JOB, "slot", "cpm_text", "entry_pos", "entry")


def floor_configurations(spark: SparkSession, root: str) -> DataFrame:
    """Each configured unit's nested bid-floor entries."""
    return _run(spark, root).configurations


def floor_entries_flat(spark: SparkSession, root: str) -> DataFrame:
    """Which countries get which floor on each managed unit, for every run, as flat rows."""
    return _run(spark, root).flat


def attach_original_unit(spark: SparkSession, root: str) -> DataFrame:
    """The full unit record each configuration will patch."""
    return _run(spark, root).originals.select(*JOB, "slot", "ad_unit_id", "record")


def update_outbox(spark: SparkSession, root: str) -> DataFrame:
    """The full update payload for every configured unit, written as a table by run and customer."""
    path = new_output_dir(spark, "update_outbox")
    _sinks.write_outbox(_run(spark, root).outbox, path, run_id="run", attempt="only")
    return _sinks.read_outbox(spark, path, run_id="run", attempt="only")


def units_after_update(spark: SparkSession, root: str) -> DataFrame:
    """Each run's selected units as they stand once its updates are applied."""
    return _run(spark, root).after_update


def scope_run_status(spark: SparkSession, root: str) -> DataFrame:
    """Per run, whether it can publish floors or which guard stops it."""
    return _run(spark, root).status


# Variants of the run ---------------------------------------------------------------------


def floor_entries_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Backfill: the floors every usable percentile object of a scope would have produced."""
    return _fr.floor_entries_by_file(_run(spark, root))


def _listing_midpoint(listing: DataFrame):
    """Halfway between the oldest and newest modified time of a listing (one scalar)."""
    row = listing.agg(
        ((F.unix_micros(F.min("last_modified")) + F.unix_micros(F.max("last_modified"))) / 2).cast("long").alias("m")
    ).first()
    return F.timestamp_micros(F.lit(row["m"]))


def configurations_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The floors runs would have produced halfway through the listing's time span."""
    run = _run(spark, root)
    return _fr.configurations_as_of(run, _listing_midpoint(run.tables.artifact_listing))


def floor_change_since_previous_file(spark: SparkSession, root: str) -> DataFrame:
    """Per slot and country, price text from the latest usable object against the previous one."""
    return _fr.floor_change_since_previous_file(_run(spark, root))


# Reports --------------------------------------------------------------------------------


def cap_hits_by_scope(spark: SparkSession, root: str) -> DataFrame:
    """Per scope, the values in its latest file that the cap replaces."""
    return _reports.cap_hits_by_scope(_run(spark, root).scaled, POLICY)


def country_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Per object, country spellings that are dropped or only kept because they are not normalised."""
    return _reports.country_value_report(read_percentile_files(spark, root))


def percentile_order_violations(spark: SparkSession, root: str) -> DataFrame:
    """Records whose percentile values go down."""
    return _reports.percentile_order_violations(read_percentile_files(spark, root), POLICY)


def listing_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Listing entries that can mislead file choice."""
    return _reports.listing_anomalies(FloorTables.load(spark, root).artifact_listing)


def identical_percentile_objects(spark: SparkSession, root: str) -> DataFrame:
    """Re-uploads: percentile objects of one app and file name with identical bodies."""
    return _reports.identical_percentile_objects(FloorTables.load(spark, root).percentile_files)


def slot_ties(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose selected units share a name number."""
    return _reports.slot_ties(_run(spark, root).slots)


def floor_coverage_by_unit(spark: SparkSession, root: str) -> DataFrame:
    """Per configured unit, entries, countries and price range."""
    return _reports.floor_coverage_by_unit(_run(spark, root).configurations)


def duplicate_country_entries(spark: SparkSession, root: str) -> DataFrame:
    """Configured units listing one country more than once, ignoring case and padding."""
    return _reports.duplicate_country_entries(_run(spark, root).configurations)


def floor_change_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per configured unit and country, current floors against the ones the run would publish."""
    return _reports.floor_change_diff(_run(spark, root))


def units_without_floors(spark: SparkSession, root: str) -> DataFrame:
    """Selected units that receive no price and keep their old floors."""
    return _reports.units_without_floors(_run(spark, root))


def shared_package_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Jobs on different platforms that share a package and so select the same units."""
    return _reports.shared_package_conflicts(_run(spark, root))


def stale_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Scopes whose newest object is more than 30 days older than the newest listed object."""
    run = _run(spark, root)
    newest = run.tables.artifact_listing.agg(F.max("last_modified").alias("t")).first()["t"]
    return _reports.stale_percentiles(run, newest, 30.0)


def scope_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the inputs it sees."""
    return _reports.scope_inventory(_run(spark, root))


def unknown_unit_references(spark: SparkSession, root: str) -> DataFrame:
    """Change requests and experiments naming units missing from the export."""
    t = FloorTables.load(spark, root)
    return _reports.unknown_unit_references(t.unit_patches, t.unit_experiments, t.ad_units)


def experiment_sections(spark: SparkSession, root: str) -> DataFrame:
    """Which optional sections each known unit's experiment carries."""
    return _reports.experiment_sections(scan_ad_unit_experiments(spark, root), POLICY)


# History of percentile objects ----------------------------------------------------------


def floor_price_history(spark: SparkSession, root: str) -> DataFrame:
    """From when to when each country's price held in each unit slot."""
    return _history.floor_price_history(_run(spark, root))


def floor_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How much of the next object's revenue reached the floors of each slot."""
    return _history.floor_backtest(_run(spark, root))


# Replies of the mediation service --------------------------------------------------------


def publish_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Every payload with the service's reply to it and the record that the unit holds since."""
    return _publishing.publish_outbox(_run(spark, root), read_table(spark, root, "update_replies"))


def accepted_update_diff(spark: SparkSession, root: str) -> DataFrame:
    """Where the records that units hold after a run differ from what the run sent."""
    return _publishing.accepted_update_diff(_run(spark, root), read_table(spark, root, "update_replies"))


# Change requests -----------------------------------------------------------------------


def lookup_ad_units(spark: SparkSession, root: str) -> DataFrame:
    """Bulk lookup of the units named in change requests."""
    t = FloorTables.load(spark, root)
    return _patches.lookup_ad_units(t.unit_patches, t.ad_units, POLICY)


def patch_ad_units(spark: SparkSession, root: str) -> DataFrame:
    """Requested changes applied to the records supplied with them."""
    return _patches.patch_ad_units(FloorTables.load(spark, root).unit_patches)


def patch_with_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Requested changes applied to the supplied or the current record."""
    t = FloorTables.load(spark, root)
    return _patches.patch_with_lookup(t.unit_patches, t.ad_units, POLICY)


def apply_patch_log(spark: SparkSession, root: str) -> DataFrame:
    """Each unit's state after the whole change log, written as the merged unit table."""
    t = FloorTables.load(spark, root)
    path = new_output_dir(spark, "merged_units")
    _patches.apply_patch_log(t.unit_patches, t.ad_units, POLICY).write.parquet(path)
    return spark.read.parquet(path)


def slot_shifts(spark: SparkSession, root: str) -> DataFrame:
    """How the change log moves units to other slots, and which units cause each move."""
    run = _run(spark, root)
    return _slot_shifts.slot_shifts(run.jobs, run.tables.unit_patches, run.tables.ad_units, POLICY)


def json_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every field, with its types and counts, of the JSON that the service and the upstream writer deliver."""
    t, replies = FloorTables.load(spark, root), read_table(spark, root, "update_replies")
    return _profile.json_field_profile(
        {
            "ad_units": t.ad_units.select("raw"),
            "unit_experiments": t.unit_experiments.select("raw"),
            "update_replies": replies.distinct().select("body"),
            "percentile_files": t.percentile_files.select("body"),
        }
    )


# The log of runs ------------------------------------------------------------------------


def _log(spark: SparkSession, root: str) -> _run_log.RunLog:
    return _run_log.RunLog(read_table(spark, root, "run_requests"), FloorTables.load(spark, root), POLICY)


def floor_entries_flat_by_run(spark: SparkSession, root: str) -> DataFrame:
    """The floors each logged run set, and the run whose audit copy remains."""
    return _run_log.floor_entries_flat_by_run(_log(spark, root))


def live_unit_floors(spark: SparkSession, root: str) -> DataFrame:
    """Per ad unit, the floors that are live after the whole run log and the run that set them."""
    return _run_log.live_unit_floors(_log(spark, root))


def undo_latest_floors(spark: SparkSession, root: str) -> DataFrame:
    """Per ad unit, the payload that puts back the floors it had before its latest update."""
    return _run_log.undo_latest_floors(_log(spark, root))


def replay_unit_history(spark: SparkSession, root: str) -> DataFrame:
    """Every unit's record after all change requests and logged runs in time order, written as the final unit table."""
    log, path = _log(spark, root), new_output_dir(spark, "final_units")
    _replay.replay_unit_history(log, log.tables.unit_patches).write.parquet(path)
    return spark.read.parquet(path)


def final_audit_copies(spark: SparkSession, root: str) -> DataFrame:
    """Each scope's audit copy after the whole run log, written as one object at its key and read back."""
    store = new_output_dir(spark, "audit-copies")
    copies = _run_log.final_audit_copies(_log(spark, root)).checkpoint()
    _sinks.write_audits(copies, store)
    return _sinks.read_audits(copies.drop("body"), store)


def resume_stopped_runs(spark: SparkSession, root: str) -> DataFrame:
    """The updates that stopped runs left unsent and that no later run has replaced."""
    return _run_log.resume_stopped_runs(_log(spark, root), read_table(spark, root, "update_replies"))


# Writing runs --------------------------------------------------------------------------


def refresh_unit_floors(spark: SparkSession, root: str) -> DataFrame:
    """The whole floor run for every requested scope, written to a fresh output folder."""
    outputs = _sinks.RunOutputs(new_output_dir(spark, "floor_run"))
    return _sinks.refresh_unit_floors(_run(spark, root), outputs, run_id="run")


def audit_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per successful run, the JSON array of its units after the update, read from the written audit copies."""
    run = _run(spark, root)
    outputs = _sinks.RunOutputs(new_output_dir(spark, "floor_run"))
    _sinks.refresh_unit_floors(run, outputs, run_id="run")
    published = spark.read.parquet(outputs.status).where("status = 'ok'").select(*JOB)
    return _sinks.read_audits(published.join(_listing.artifact_paths(run.jobs, POLICY), SCOPE).select(*JOB, "audit_key"), outputs.audit)


def rerun_unit_floors(spark: SparkSession, root: str) -> DataFrame:
    """Run the floor job twice into one output folder; the second attempt's outbox is the run's content."""
    run = _run(spark, root)
    outputs = _sinks.RunOutputs(new_output_dir(spark, "floor_run"))
    _sinks.refresh_unit_floors(run, outputs, run_id="run")
    return _sinks.rerun_unit_floors(run, outputs, run_id="run")


# Streams -------------------------------------------------------------------------------


def latest_file_stream(spark: SparkSession, root: str) -> DataFrame:
    """The newest percentile object per scope, tracked over the listing read as a stream."""
    base = new_output_dir(spark, "latest_file_stream")
    listing = _latest_stream.listing_stream(spark, f"{root}/artifact_listing.parquet")
    return _latest_stream.track_latest(_run(spark, root).jobs, listing, f"{base}/table", f"{base}/checkpoint", POLICY)


def incremental_floor_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Published floors kept current from the listing read as a stream."""
    base = new_output_dir(spark, "incremental_floor_refresh")
    listing = _latest_stream.listing_stream(spark, f"{root}/artifact_listing.parquet")
    return _refresh_stream.incremental_floor_refresh(
        lambda: _run(spark, root), listing, f"{base}/table", f"{base}/checkpoint"
    )


def patch_log_stream(spark: SparkSession, root: str) -> DataFrame:
    """Unit state after the change log read as a stream."""
    base = new_output_dir(spark, "patch_log_stream")
    patches = _patch_stream.patch_stream(spark, f"{root}/unit_patches.parquet")
    units = FloorTables.load(spark, root).ad_units
    return _patch_stream.apply_patch_stream(patches, units, f"{base}/table", f"{base}/checkpoint", POLICY)
