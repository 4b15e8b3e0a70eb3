"""Floors over a scope's whole history of percentile objects: how long each price held, and how it did afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorline.functions import format_cpm
from floorline.operators.floors import assign_prices_by_slot
from floorline.operators.prices import filter_valid_country, price_ladders, replace_above_cap, scale_to_cpm
from floorline.plans.floor_run import FloorRun, counted, ladders_from_records, parse_chosen, scope_records
from floorline.policy import JOB, SCOPE


def _usable(run: FloorRun, objects: DataFrame) -> DataFrame:
    """The parsed objects (SCOPE, object_key, last_modified, records) that can be used, parsed once."""
    parsed = parse_chosen(objects, run.tables.percentile_files, run.policy, ["last_modified"])
    return parsed.checkpoint().where("status = 'ok'")


def _ladders(run: FloorRun, usable: DataFrame) -> DataFrame:
    """Each object's price ladders: SCOPE, object_key, country, country_pos, prices."""
    records = scope_records(usable, run.policy, ["object_key"])
    clean = filter_valid_country(replace_above_cap(scale_to_cpm(records, run.policy), run.policy))
    return price_ladders(clean, SCOPE + ["object_key"], run.policy)


def floor_price_history(run: FloorRun) -> DataFrame:
    """Per job, slot and country, every unbroken period with one price text, had a run followed each upload.

    Of objects uploaded at one time only the smallest key counts; unusable ones change
    nothing. An object that prices a slot replaces all of the slot's prices, so a country it
    leaves out has no floor there until it returns; a slot that it doesn't price keeps its own. Units are today's.
    valid_to is null while a price still holds.
    """
    uploads = run.candidates.groupBy(*SCOPE, "last_modified").agg(F.min("object_key").alias("object_key"))
    uploads, n_objects = counted(uploads)
    parsed = parse_chosen(uploads, run.tables.percentile_files, run.policy, ["last_modified"])
    ladders = ladders_from_records(scope_records(parsed, run.policy, ["last_modified"]), run.policy, ["last_modified"])
    prices = assign_prices_by_slot(ladders, run.slots, ["last_modified"], n_objects).select(
        *JOB, "slot", "country", "last_modified", "ad_unit_id", format_cpm("cpm").alias("cpm")
    )
    # All windows are within a scope's slot, as the prices are dealt already, so none moves them again.
    slot = Window.partitionBy(*JOB, "slot")
    later = slot.orderBy(F.unix_micros("last_modified").desc()).rangeBetween(Window.unboundedPreceding, -1)
    changes = prices.withColumns({"until": F.min("last_modified").over(later), "change": F.dense_rank().over(slot.orderBy("last_modified"))})
    of_country = Window.partitionBy(*JOB, "slot", "country").orderBy("change")
    goes_on = (F.lag("change").over(of_country) == F.col("change") - 1) & (F.lag("cpm").over(of_country) == F.col("cpm"))
    periods = changes.withColumn("begins", F.when(goes_on, 0).otherwise(1)).withColumn("period", F.sum("begins").over(of_country))
    return periods.groupBy(*JOB, "slot", "country", "period", "ad_unit_id", "cpm").agg(
        F.min("last_modified").alias("valid_from"), F.max_by("until", "change").alias("valid_to")
    ).select(*JOB, "slot", "country", "valid_from", "valid_to", "ad_unit_id", "cpm")


def floor_backtest(run: FloorRun) -> DataFrame:
    """Per job and slot, how much of the revenue in the next object reached the floors of each object.

    Usable objects follow each other by upload time, equal times by falling key. The floors
    that an object gives are held against all values of the same country in the next one.
    n_floors counts floors, n_unmatched those whose country has no value there, n_values
    the comparisons and n_reached those with a value at or above the floor.

    Floors and values of a country are put in order together, and each floor takes the number of
    values before it, so no row is made for a comparison.
    """
    usable = _usable(run, run.candidates)
    following = Window.partitionBy(*SCOPE).orderBy("last_modified", F.desc("object_key"))
    tests = usable.select(*SCOPE, "object_key", F.lead("object_key").over(following).alias("tested_on")).where("tested_on is not null")
    ladders = _ladders(run, usable).checkpoint()
    floors = ladders.join(tests, SCOPE + ["object_key"]).select(
        *SCOPE, "tested_on", "country", F.posexplode("prices").alias("slot", "cpm"), F.lit(0).alias("is_value")
    )
    values = ladders.select(*SCOPE, F.col("object_key").alias("tested_on"), "country", F.explode("prices").alias("cpm"), F.lit(1).alias("is_value"))
    country = Window.partitionBy(*SCOPE, "tested_on", "country")
    falling = country.orderBy(F.desc("cpm"), F.desc("is_value")).rowsBetween(Window.unboundedPreceding, 0)
    ranked = floors.unionByName(values, allowMissingColumns=True).withColumns(
        {"reached": F.sum("is_value").over(falling), "values": F.sum("is_value").over(country)}
    )
    counts = ranked.where("slot is not null").groupBy(*SCOPE, "slot").agg(
        F.count("*").alias("n_floors"),
        F.count_if(F.col("values") == 0).alias("n_unmatched"),
        F.sum("values").alias("n_values"),
        F.sum("reached").alias("n_reached"),
    )
    share = F.try_divide("n_reached", "n_values").alias("share_reached")
    return run.slots.select(*JOB, "slot").join(counts, SCOPE + ["slot"]).select(*JOB, "slot", "n_floors", "n_unmatched", "n_values", "n_reached", share)
