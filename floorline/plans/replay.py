"""Replay of change requests and floor runs together, in time order.

Runs and requests are never carried out one by one. Requests decide which units a run
selects; runs never do. So each position of the export is cut into versions, the times
over which its name, format and package stay the same, and each run reads the versions
of its own time. What a unit ends with then follows from the last writer of each field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorline.functions import suffix_order
from floorline.operators.patches import field_winners, merge_winners, request_counts
from floorline.operators.units import managed_units
from floorline.plans.publishing import UNIT
from floorline.plans.run_log import RunLog
from floorline.plans.slot_shifts import DECIDING, deciding_changes
from floorline.policy import SCOPE
from floorline.session import shared_dir
from floorline.sources.units import first_listed_units, scan_ad_units

#: What a run selects units by.
GROUP = ["customer_id", "package_name", "format"]


def unit_versions(patches: DataFrame, ad_units: DataFrame) -> DataFrame:
    """Every position of the export over time: the columns of ``ad_units`` that decide slots, since and until.

    The first version has no since and the last no until. A version holds at since and no longer at until.
    """
    at = Window.partitionBy("customer_id", "id").orderBy("requested_at", "patch_id")
    asked = deciding_changes(patches).where(" or ".join(f"new_{name} is not null" for name in DECIDING))
    changes = asked.withColumns({f"new_{name}": F.last(f"new_{name}", ignorenulls=True).over(at) for name in DECIDING})
    changes = changes.withColumn("until", F.lead("requested_at").over(at)).withColumnRenamed("requested_at", "since")
    # Of requests made at one time only the last leaves a version.
    changes = changes.where("until is null or since < until")
    first = asked.groupBy("customer_id", "id").agg(F.min("requested_at").alias("until"))
    units = ad_units.select("customer_id", "id", "source_pos", *DECIDING)
    before = units.join(first, ["customer_id", "id"], "left").withColumn("since", F.lit(None).cast("timestamp"))
    after = units.join(changes, ["customer_id", "id"]).withColumns({name: F.coalesce(f"new_{name}", name) for name in DECIDING})
    columns = [*units.columns, "since", "until"]
    return before.select(*columns).unionByName(after.select(*columns))


def spans(since: Column, until: Column, levels: int) -> Column:
    """[since, until) as the fewest aligned spans: an array of (level, span), where a span covers 2^level numbers.

    Any number n lies in span n >> level of each level, and in at most one of the array's spans.
    """

    def ends(level: Column) -> Column:
        # The first span that starts in time, and the first that doesn't end in time.
        low = -F.call_function("shiftright", -since, level)
        high = F.call_function("shiftright", until, level)
        left, right = F.struct(level.alias("level"), low.alias("span")), F.struct(level.alias("level"), (high - 1).alias("span"))
        found = F.array(F.when((low < high) & (low % 2 == 1), left), F.when((low < high) & (high % 2 == 1), right))
        return F.filter(found, lambda span: span.isNotNull())

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), ends))


def slots_at(runs: DataFrame, versions: DataFrame, n_slots: int) -> DataFrame:
    """The first ``n_slots`` units of every run as they stood at its time: run_id, slot, ad_unit_id.

    ``runs`` has run_id, requested_at and GROUP; ``versions`` has GROUP, since, until,
    source_pos, ad_unit_id and ad_unit_name.

    A run isn't paired with all versions of its group. Each version is put under the few
    aligned spans of time that make it up, only the first units of a span are kept, and a
    run looks into the one span of each length that holds its time.
    """
    first, last = runs.agg(F.min(F.unix_micros("requested_at")), F.max(F.unix_micros("requested_at"))).first()
    if first is None:
        return runs.select("run_id", F.lit(0).alias("slot"), F.lit("").alias("ad_unit_id")).limit(0)
    levels = (last - first + 1).bit_length()
    top = F.lit(1 << levels).cast("bigint")
    within = lambda time: F.greatest(F.lit(0).cast("bigint"), F.least(top, F.unix_micros(time) - first))
    since = F.when(F.col("since").isNull(), 0).otherwise(within("since")).cast("bigint")
    until = F.when(F.col("until").isNull(), top).otherwise(within("until"))
    order = [suffix_order("ad_unit_name"), "source_pos"]
    cover = F.explode(spans(since, until, levels))
    shown = versions.select(*GROUP, "source_pos", "ad_unit_id", "ad_unit_name", cover.alias("at")).select("*", "at.*").drop("at")
    best = Window.partitionBy(*GROUP, "level", "span").orderBy(*order)
    shown = shown.withColumn("place", F.row_number().over(best)).where(F.col("place") <= n_slots).drop("place")
    level = F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level")
    looks = runs.select("run_id", *GROUP, (F.unix_micros("requested_at") - first).alias("time"), level)
    looks = looks.withColumn("span", F.expr("shiftright(time, level)")).drop("time")
    place = F.row_number().over(Window.partitionBy("run_id").orderBy(*order))
    seen = looks.join(shown, [*GROUP, "level", "span"]).withColumn("place", place).where(F.col("place") <= n_slots)
    return seen.select("run_id", (F.col("place") - 1).alias("slot"), "ad_unit_id")


def replay_unit_history(log: RunLog, patches: DataFrame) -> DataFrame:
    """Every exported unit's record after all change requests and all runs of ``log``, carried out by time.

    At equal times requests come before runs. A run selects units by what requests have made
    of their names, formats and packages so far, and replaces the bid_floors of those it
    configures; a later request can replace them again. floors_from says who set them last: 'run',
    'request' or 'export'; run_id is that run. Requests and runs leave unknown units alone.
    """
    tables, policy = log.tables, log.policy
    shared_dir(patches.sparkSession)
    floors = log.slot_floors.checkpoint()
    n_slots = (floors.agg(F.max("slot")).first()[0] or 0) + 1
    versions = managed_units(unit_versions(patches, tables.ad_units), policy, keep=["since", "until"])
    runs = log.chosen.withColumn("format", F.lower("ad_type"))
    given = slots_at(runs.select("run_id", "requested_at", *GROUP), versions, n_slots).join(log.chosen, "run_id")
    given = given.join(floors.select(*SCOPE, "object_key", "slot"), [*SCOPE, "object_key", "slot"], "left_semi")
    # The highest slot counts where a run configures a unit twice.
    per_run = given.groupBy(*UNIT, "run_id", "requested_at").agg(F.max_by(F.struct(*SCOPE[1:], "object_key", "slot"), "slot").alias("given"))
    live = per_run.groupBy(*UNIT).agg(
        F.count("*").alias("n_runs"), F.max_by(F.struct("requested_at", "run_id", "given"), F.struct("requested_at", "run_id")).alias("last")
    ).checkpoint()

    units = first_listed_units(scan_ad_units(tables.ad_units, policy)).select("customer_id", F.col("id").alias("ad_unit_id"), "record")
    applicable = patches.join(units, UNIT, "left_semi")
    winners = field_winners(applicable).checkpoint()
    asked = winners.where("field = 'bid_floors'").select(*UNIT, F.col("set_by.requested_at").alias("asked_at"))
    writers = asked.join(live, UNIT, "full_outer").withColumn("by_run", F.expr("last is not null and (asked_at is null or last.requested_at >= asked_at)"))
    by_run = writers.where("by_run").select(*UNIT, "last.given.*")
    set_by_run = by_run.join(floors, [*SCOPE, "object_key", "slot"]).select(*UNIT, F.lit("bid_floors").alias("field"), F.to_json("bid_floors").alias("value"))
    replaced = set_by_run.select(*UNIT, "field")
    kept = winners.join(replaced, [*UNIT, "field"], "left_anti").select(*UNIT, "field", "value")
    final = merge_winners(units, kept.unionByName(set_by_run))
    return (
        final.join(request_counts(applicable), UNIT, "left")
        .join(writers, UNIT, "left")
        .select(
            *UNIT,
            F.coalesce("n_applied", F.lit(0)).cast("bigint").alias("n_requests"),
            F.coalesce("n_runs", F.lit(0)).cast("bigint").alias("n_runs"),
            F.when(F.col("by_run"), "run").when(F.col("asked_at").isNotNull(), "request").otherwise("export").alias("floors_from"),
            F.when(F.col("by_run"), F.col("last.run_id")).alias("run_id"),
            "record",
        )
    )
