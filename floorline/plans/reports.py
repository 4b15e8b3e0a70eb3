"""Checks and summaries around a floor run: what each run sees, what may mislead it, what it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorline.functions import classify_key, is_blank, json_list_length, json_map, non_null_fields, normalised_country
from floorline.operators.floors import ENTRY_TYPE
from floorline.plans.floor_run import FloorRun
from floorline.policy import JOB, SCOPE, FloorPolicy
from floorline.sources.listing import scan_artifact_listing


def _values(policy: FloorPolicy):
    return F.array(*[F.col(c) for c in policy.percentile_columns])


def cap_hits_by_scope(scaled: DataFrame, policy: FloorPolicy = FloorPolicy()) -> DataFrame:
    """Per scope, how many CPM values the cap will replace (counted before the cap)."""
    vals = F.array_compact(_values(policy))
    return scaled.groupBy(*SCOPE).agg(
        F.sum(F.size(vals)).cast("bigint").alias("n_values"),
        F.sum(F.size(F.filter(vals, lambda x: x > F.lit(policy.cap)))).cast("bigint").alias("n_capped"),
        F.sum(F.size(F.filter(vals, lambda x: x == F.lit(policy.cap)))).cast("bigint").alias("n_at_cap"),
        F.max(F.array_max(vals)).alias("max_cpm"),
    )


def country_value_report(records: DataFrame) -> DataFrame:
    """Per object, country spellings that are dropped (null, blank) or kept only because they are not normalised."""
    kind = (
        F.when(F.col("country").isNull(), F.lit("null"))
        .when(is_blank("country"), F.lit("blank"))
        .when(F.col("country") != normalised_country("country"), F.lit("variant"))
    )
    return (
        records.select("object_key", "country", kind.alias("kind"))
        .where(F.col("kind").isNotNull())
        .groupBy("object_key", "country", "kind")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def percentile_order_violations(records: DataFrame, policy: FloorPolicy = FloorPolicy()) -> DataFrame:
    """Records whose values go down from one percentile to a later one, skipping nulls."""
    named = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("v")) for c in policy.percentile_columns])
    start = F.struct(F.lit(None).cast("double").alias("top"), F.lit(None).cast("string").alias("drop"))

    def step(acc, x):
        first_drop = F.when(
            acc["drop"].isNull() & x["v"].isNotNull() & acc["top"].isNotNull() & (x["v"] < acc["top"]), x["name"]
        ).otherwise(acc["drop"])
        top = F.when(x["v"].isNull(), acc["top"]).otherwise(F.greatest(acc["top"], x["v"]))
        return F.struct(top.alias("top"), first_drop.alias("drop"))

    scanned = records.select("object_key", "record_pos", "country", F.aggregate(named, start, step)["drop"].alias("first_drop"))
    return scanned.where(F.col("first_drop").isNotNull())


def listing_anomalies(listing: DataFrame) -> DataFrame:
    """Listing entries that can mislead file choice: empty, partial, re-uploaded, early or tied."""
    scanned = scan_artifact_listing(listing)
    folder_date = F.when(
        F.col("folder").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.to_date(F.try_to_timestamp("folder", F.lit("yyyy-MM-dd"))),
    )
    with_date = scanned.withColumn("folder_date", folder_date)
    ties = (
        with_date.where(F.col("kind") == "percentile")
        .groupBy("customer_id", "app_id", "file_name", "last_modified")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .withColumn("_tied", F.lit(True))
        .drop("_n")
    )
    joined = with_date.join(ties, ["customer_id", "app_id", "file_name", "last_modified"], "left")
    # Midnights in UTC by counting seconds, independent of the session time zone and its clock changes.
    day_start, two_days_on = (F.timestamp_seconds((F.unix_date("folder_date").cast("bigint") + days) * 86400) for days in (0, 2))
    problem = (
        F.when(F.col("size_bytes") == 0, F.lit("empty"))
        .when(F.col("object_key").endswith(".tmp"), F.lit("partial"))
        .when(F.col("last_modified") >= two_days_on, F.lit("reuploaded"))
        .when(F.col("last_modified") < day_start, F.lit("early"))
        .when((F.col("kind") == "percentile") & F.col("_tied").isNotNull(), F.lit("tied"))
    )
    return joined.select("object_key", "last_modified", "folder_date", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def identical_percentile_objects(files: DataFrame) -> DataFrame:
    """Groups of two or more percentile objects of one app and file name with byte-identical bodies.

    Objects are grouped by the length and SHA-256 digest of the body, so only digests
    and keys are shuffled; no two different texts with one digest are known.
    """
    group = ["customer_id", "app_id", "file_name"]
    digests = (
        files.withColumn("_k", classify_key("object_key"))
        .where(F.col("_k.kind") == "percentile")
        .select(
            "object_key",
            *[F.col(f"_k.{c}").alias(c) for c in group],
            F.octet_length("body").cast("bigint").alias("n_bytes"),
            F.sha2("body", 256).alias("_digest"),
        )
    )
    same = digests.groupBy(*group, "n_bytes", "_digest").agg(F.array_sort(F.collect_list("object_key")).alias("keys"))
    return same.where(F.size("keys") > 1).select(
        F.element_at("keys", 1).alias("first_key"), *group, "keys", F.size("keys").cast("bigint").alias("n_objects"), "n_bytes"
    )


def slot_ties(slots: DataFrame) -> DataFrame:
    """Per job, name numbers held by two or more selected units, so export order decides their slots."""
    return (
        slots.groupBy(*JOB, "suffix")
        .agg(
            F.count(F.lit(1)).alias("n_units"),
            F.array_sort(F.collect_list(F.struct("source_pos", "ad_unit_id"))).alias("_u"),
            F.min("slot").alias("first_slot"),
        )
        .where(F.col("n_units") > 1)
        .select(*JOB, "suffix", "n_units", F.transform("_u", lambda u: u["ad_unit_id"]).alias("ad_unit_ids"), "first_slot")
    )


def floor_coverage_by_unit(configurations: DataFrame) -> DataFrame:
    """Per configured unit: entries, countries (duplicates included) and price range."""
    cpms = F.transform("bid_floors", lambda e: e["cpm"].cast("double"))
    return configurations.select(
        *JOB,
        "slot",
        "ad_unit_id",
        F.size("bid_floors").cast("bigint").alias("n_entries"),
        F.aggregate("bid_floors", F.lit(0).cast("bigint"), lambda acc, e: acc + F.size(e["countries"]["values"])).alias(
            "n_countries"
        ),
        F.array_min(cpms).alias("min_cpm"),
        F.array_max(cpms).alias("max_cpm"),
    )


def duplicate_country_entries(configurations: DataFrame) -> DataFrame:
    """Configured slots where one country, ignoring case and padding, is listed more than once."""
    entries = configurations.select(*JOB, "slot", F.posexplode("bid_floors").alias("_entry_pos", "_e"))
    values = entries.select(*JOB, "slot", "_entry_pos", F.explode("_e.countries.values").alias("_v"))
    return (
        values.withColumn("country", normalised_country("_v"))
        .groupBy(*JOB, "slot", "country")
        .agg(F.count(F.lit(1)).alias("n_occurrences"), F.countDistinct("_entry_pos").alias("n_entries"))
        .where(F.col("n_occurrences") > 1)
    )


def country_prices(frame: DataFrame, floors: str, keys: list[str]) -> DataFrame:
    """Map every listed country value of a bid-floor list to its price text; first entry wins on repeats."""
    entries = frame.select(*keys, F.posexplode(floors).alias("_epos", "_e"))
    values = entries.select(
        *keys, "_epos", F.col("_e.cpm").alias("_cpm"), F.posexplode("_e.countries.values").alias("_vpos", "country")
    )
    return values.groupBy(*keys, "country").agg(
        F.min_by("_cpm", F.struct("_epos", "_vpos")).alias("cpm")
    )


def _change(old: str, new: str):
    return (
        F.when(F.col(old).isNull(), F.lit("added"))
        .when(F.col(new).isNull(), F.lit("removed"))
        .when(F.col(old) != F.col(new), F.lit("changed"))
        .otherwise(F.lit("same"))
    )


def floor_change_diff(run: FloorRun) -> DataFrame:
    """Per configured unit, country by country: the floors it has now against those the run would publish."""
    keys = JOB + ["slot", "ad_unit_id"]
    raw = run.slots.join(run.tables.ad_units.select("customer_id", "source_pos", "raw"), ["customer_id", "source_pos"])
    current = run.configurations.select(*keys).join(raw.select(*JOB, "slot", "raw"), JOB + ["slot"]).select(
        *keys, F.from_json(F.get_json_object("raw", "$.bid_floors"), f"array<{ENTRY_TYPE}>").alias("_old")
    )
    old = country_prices(current, "_old", keys).withColumnRenamed("cpm", "old_cpm")
    new = country_prices(run.configurations, "bid_floors", keys).withColumnRenamed("cpm", "new_cpm")
    both = old.join(new, keys + ["country"], "full_outer")
    return both.select(*keys, "country", "old_cpm", "new_cpm", _change("old_cpm", "new_cpm").alias("change"))


def units_without_floors(run: FloorRun) -> DataFrame:
    """Selected units whose slot gets no price, so they keep their old floors."""
    configured = run.configurations.select(*JOB, "slot")
    missing = run.slots.join(configured, JOB + ["slot"], "left_anti")
    raw = run.tables.ad_units.select("customer_id", "source_pos", "raw")
    return missing.join(raw, ["customer_id", "source_pos"]).select(
        *JOB,
        "slot",
        "ad_unit_id",
        "ad_unit_name",
        F.coalesce(json_list_length("raw", "bid_floors") > 0, F.lit(False)).alias("had_floors"),
    )


def shared_package_conflicts(run: FloorRun) -> DataFrame:
    """Pairs of jobs on different platforms that share customer, app, ad type and package.

    Such jobs select the same units. A group holds one job per platform spelling,
    so the pairs per group are bounded by the handful of platform values.
    """
    group = ["customer_id", "app_id", "ad_type", "package_name"]
    a = run.jobs.select(*group, F.col("platform").alias("platform_a"))
    b = run.jobs.select(*group, F.col("platform").alias("platform_b"))
    pairs = a.join(b, group).where(F.col("platform_a") < F.col("platform_b"))
    shared = (
        run.selected_units.select("customer_id", "app_id", "ad_type", "package_name", "ad_unit_id")
        .distinct()
        .groupBy(*group)
        .agg(F.count(F.lit(1)).alias("n_shared"))
    )
    return pairs.join(shared, group, "left").select(
        *group, "platform_a", "platform_b", F.coalesce("n_shared", F.lit(0)).cast("bigint").alias("n_shared")
    )


def stale_percentiles(run: FloorRun, as_of, max_age_days: float) -> DataFrame:
    """Per scope, the age of its newest percentile object and whether it exceeds the limit."""
    t = F.lit(as_of).cast("timestamp")
    scopes = run.jobs.select(*SCOPE).distinct()
    latest = scopes.join(run.latest.select(*SCOPE, F.col("last_modified").alias("latest_modified")), SCOPE, "left")
    age = (F.unix_micros(t) - F.unix_micros("latest_modified")) / F.lit(3.6e9)
    return latest.select(
        *SCOPE,
        "latest_modified",
        age.alias("age_hours"),
        (F.col("latest_modified").isNull() | (age > F.lit(24.0 * max_age_days))).alias("stale"),
    )


def scope_inventory(run: FloorRun) -> DataFrame:
    """Per job, the inputs it sees: candidate files, latest key, records, ladders and units."""
    cand = run.candidates.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("n_candidates"))
    latest = run.latest.select(*SCOPE, F.col("object_key").alias("latest_key"))
    recs = run.clean.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("n_records"))
    ladders = run.ladders.groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("n_countries"), F.max(F.size("prices")).alias("max_ladder")
    )
    units = run.slots.groupBy(*JOB).agg(F.count(F.lit(1)).alias("n_units"))
    joined = (
        run.jobs.join(cand, SCOPE, "left")
        .join(latest, SCOPE, "left")
        .join(recs, SCOPE, "left")
        .join(ladders, SCOPE, "left")
        .join(units, JOB, "left")
    )
    zero = F.lit(0).cast("bigint")
    return joined.select(
        *JOB,
        F.coalesce("n_candidates", zero).alias("n_candidates"),
        "latest_key",
        F.coalesce("n_records", zero).alias("n_records"),
        F.coalesce("n_countries", zero).alias("n_countries"),
        F.coalesce("max_ladder", F.lit(0)).cast("int").alias("max_ladder"),
        F.coalesce("n_units", zero).alias("n_units"),
    )


def unknown_unit_references(patches: DataFrame, experiments: DataFrame, ad_units: DataFrame) -> DataFrame:
    """Change requests and experiments naming units missing from the export."""
    known = ad_units.select("customer_id", F.col("id").alias("ad_unit_id")).distinct()
    from_patches = patches.dropDuplicates(["patch_id"]).select(
        F.lit("patch").alias("source"), "customer_id", "ad_unit_id"
    )
    from_experiments = experiments.select(F.lit("experiment").alias("source"), "customer_id", "ad_unit_id")
    refs = from_patches.unionByName(from_experiments)
    return (
        refs.join(known, ["customer_id", "ad_unit_id"], "left_anti")
        .groupBy("source", "customer_id", "ad_unit_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def experiment_sections(scanned_experiments: DataFrame, policy: FloorPolicy = FloorPolicy()) -> DataFrame:
    """Which optional sections each known unit's experiment carries, and whether it has floors."""
    present = F.map_keys(non_null_fields(json_map("record")))
    optional = F.array(*[F.lit(s) for s in policy.optional_sections])
    return scanned_experiments.select(
        "customer_id",
        "ad_unit_id",
        F.array_sort(F.array_intersect(present, optional)).alias("sections"),
        F.coalesce(json_list_length("record", "bid_floors") > 0, F.lit(False)).alias("has_floors"),
    )
