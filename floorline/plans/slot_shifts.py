"""How the change log moves ad units to other slots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorline.functions import json_map
from floorline.operators.patches import distinct_requests
from floorline.operators.units import filter_managed_units, rank_unit_slots
from floorline.policy import JOB, FloorPolicy
from floorline.session import shared_dir

#: The fields of a unit that decide which jobs select it and where it stands.
DECIDING = ("name", "ad_format", "package_name")


def deciding_changes(patches: DataFrame) -> DataFrame:
    """Every distinct request with the texts it gives to the deciding fields: new_name and so on, null where it gives none."""
    fields = json_map("fields")
    text = lambda name: F.when(F.schema_of_variant(fields[name]) == "STRING", F.try_variant_get(fields[name], "$", "string"))
    return distinct_requests(patches).select(
        "customer_id", F.col("ad_unit_id").alias("id"), "requested_at", "patch_id", *[text(name).alias(f"new_{name}") for name in DECIDING]
    )


def patched_units(patches: DataFrame, ad_units: DataFrame) -> DataFrame:
    """The export with each unit's name, format and package as the last request that sets them to a text leaves them.

    They change at every position of the unit. Null and other values leave a field alone.
    """
    requests = deciding_changes(patches).withColumn("order", F.struct("requested_at", "patch_id"))
    last = lambda name: F.max(F.when(F.col(f"new_{name}").isNotNull(), F.struct("order", f"new_{name}")))[f"new_{name}"]
    changes = requests.groupBy("customer_id", "id").agg(*[last(name).alias(f"new_{name}") for name in DECIDING])
    changed = ad_units.join(changes, ["customer_id", "id"], "left")
    return changed.withColumns({name: F.coalesce(f"new_{name}", name) for name in DECIDING}).select(*ad_units.columns)


def slot_shifts(jobs: DataFrame, patches: DataFrame, ad_units: DataFrame, policy: FloorPolicy = FloorPolicy()) -> DataFrame:
    """Per job and position of the export, the unit's slot before and after the change log, and what moved it.

    A slot is null where the job doesn't select the position. came_ahead lists the units that stand
    ahead of this one only after the requests, left_ahead those that did only before, both by
    position; shift is the difference of their numbers. All three are null unless both slots exist.

    Two units change places only if a request renamed, added or removed one of them. So each
    position is compared with the changed ones, and only changed ones with the rest.
    """
    slots = lambda units, when: rank_unit_slots(filter_managed_units(jobs, units, policy)).select(
        *JOB, "source_pos", "ad_unit_id", F.col("slot").alias(f"slot_{when}"), F.col("ad_unit_name").alias(f"name_{when}")
    )
    both = slots(ad_units, "before").join(slots(patched_units(patches, ad_units), "after"), [*JOB, "source_pos", "ad_unit_id"], "full_outer")
    both = both.withColumn("same", F.coalesce(F.col("name_before") == F.col("name_after"), F.lit(False))).drop("name_before", "name_after")
    shared_dir(jobs.sparkSession)
    both = both.checkpoint()
    moved = both.where("slot_before is not null and slot_after is not null")
    other = both.select(
        *JOB, F.col("source_pos").alias("other_pos"), F.col("ad_unit_id").alias("other_id"), F.col("slot_before").alias("other_before"), F.col("slot_after").alias("other_after"), F.col("same").alias("other_same")
    )
    ahead_before = F.coalesce(F.col("other_before") < F.col("slot_before"), F.lit(False))
    ahead_after = F.coalesce(F.col("other_after") < F.col("slot_after"), F.lit(False))

    def passed(these: DataFrame, those: DataFrame) -> DataFrame:
        """Pairs of units of one job that change places."""
        pairs = these.alias("these").join(those.alias("those"), [F.col(f"these.{c}").eqNullSafe(F.col(f"those.{c}")) for c in JOB] + [ahead_before != ahead_after])
        return pairs.select(*[f"these.{c}" for c in JOB], "source_pos", ahead_after.alias("came"), F.struct("other_pos", "other_id").alias("other"))

    causes = passed(moved, other.where("not other_same")).unionByName(passed(moved.where("not same"), other.where("other_same")))
    units = lambda came: F.transform(F.array_sort(F.collect_list(F.when(F.col("came") == came, F.col("other")))), lambda x: x["other_id"])
    causes = causes.groupBy(*JOB, "source_pos").agg(units(True).alias("came_ahead"), units(False).alias("left_ahead"))
    shift = F.col("slot_after") - F.col("slot_before")
    listed = lambda name: F.when(shift.isNotNull(), F.coalesce(name, F.array().cast("array<string>"))).alias(name)
    return both.join(causes, [*JOB, "source_pos"], "left").select(
        *JOB, "source_pos", "ad_unit_id", "slot_before", "slot_after", shift.alias("shift"), listed("came_ahead"), listed("left_ahead")
    )
