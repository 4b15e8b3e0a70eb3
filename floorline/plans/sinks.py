"""Writing a floor run: statuses, the update outbox and per-scope audit copies.

Each attempt at a run writes its tables to folders of its own, and it counts only once it is
recorded in the run log after all its writes. Until then readers find the attempt that
finished before it, and what an interrupted attempt left is never read back. Audit copies
are single objects at their keys, each replaced whole.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floorline.plans.floor_run import FloorRun
from floorline.policy import JOB, SCOPE
from floorline.sources.listing import artifact_paths
from floorline.sources.objects import read_objects, write_objects

OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("app_id", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("ad_type", T.StringType()),
        T.StructField("package_name", T.StringType()),
        T.StructField("slot", T.IntegerType()),
        T.StructField("ad_unit_id", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("customer_id", T.LongType()),
    ]
)


class RunStopped(RuntimeError):
    """A strict run found jobs that cannot publish; nothing was written."""


@dataclass(frozen=True)
class RunOutputs:
    """Where one floor run writes; all three live under one output root apart from the inputs."""

    root: str

    @property
    def status(self) -> str:
        return f"{self.root.rstrip('/')}/scope_run_status"

    @property
    def outbox(self) -> str:
        return f"{self.root.rstrip('/')}/update_outbox"

    @property
    def audit(self) -> str:
        return f"{self.root.rstrip('/')}/audit_snapshot"

    @property
    def quarantine(self) -> str:
        return f"{self.root.rstrip('/')}/quarantine"

    @property
    def runs(self) -> str:
        return f"{self.root.rstrip('/')}/_runs"


RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("completed_at", T.TimestampType()),
    ]
)


def record_attempt(spark: SparkSession, outputs: RunOutputs, run_id: str, attempt: str) -> None:
    """Mark an attempt complete; appended only after all of its writes succeeded."""
    row = (run_id, attempt, dt.datetime.now(dt.timezone.utc))
    spark.createDataFrame([row], RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(outputs.runs)


def completed_attempt(spark: SparkSession, outputs: RunOutputs, run_id: str) -> str | None:
    """The attempt whose rows make up a run: the last one recorded for it."""
    try:
        log = spark.read.schema(RUNS_SCHEMA).parquet(outputs.runs)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    last = log.where(F.col("run_id") == run_id).orderBy(F.col("completed_at").desc()).limit(1).collect()
    return last[0]["attempt"] if last else None


def _write_attempt(rows: DataFrame, path: str, run_id: str, attempt: str, *by: str) -> None:
    """Add an attempt's rows in a folder of its own; no other attempt's rows change."""
    marked = rows.withColumns({"run_id": F.lit(run_id), "attempt": F.lit(attempt)})
    marked.write.mode("append").partitionBy("run_id", "attempt", *by).parquet(path)


def quarantined_objects(run: FloorRun, status: DataFrame) -> DataFrame:
    """The chosen objects a run could not use, with the reason and the keys they lack."""
    bad = status.where(F.col("status").isin("malformed_file", "missing_columns")).select(*SCOPE, "object_key", "status")
    detail = run.latest_parsed.select(*SCOPE, "object_key", F.col("status").alias("file_status"), "missing")
    return (
        bad.dropDuplicates(SCOPE + ["object_key"])
        .join(detail, SCOPE + ["object_key"], "left")
        .select(
            *SCOPE,
            "object_key",
            F.coalesce("file_status", F.lit("missing_body")).alias("reason"),
            "missing",
        )
    )


def write_outbox(outbox: DataFrame, path: str, run_id: str, attempt: str) -> None:
    """Add an attempt's payloads, partitioned by run, attempt and customer."""
    # Spread by scope, not by customer: a large customer's folder gets one file per task
    # holding its scopes instead of one task writing the whole customer.
    _write_attempt(outbox.select(*JOB, "slot", "ad_unit_id", "payload").repartition(*SCOPE), path, run_id, attempt, "customer_id")


def read_outbox(spark: SparkSession, path: str, run_id: str, attempt: str) -> DataFrame:
    """The payloads one attempt of a run wrote."""
    return (
        spark.read.schema(OUTBOX_SCHEMA)
        .parquet(path)
        .where((F.col("run_id") == run_id) & (F.col("attempt") == attempt))
        .select(*JOB, "slot", "ad_unit_id", "payload")
    )


def read_run(spark: SparkSession, outputs: RunOutputs, run_id: str) -> DataFrame:
    """The outbox of a run's completed attempt (empty when none completed)."""
    attempt = completed_attempt(spark, outputs, run_id)
    if attempt is None:
        return spark.createDataFrame([], OUTBOX_SCHEMA).select(*JOB, "slot", "ad_unit_id", "payload")
    return read_outbox(spark, outputs.outbox, run_id, attempt)


def units_after_update(run: FloorRun, outbox: DataFrame) -> DataFrame:
    """Each selected unit as it stands once the given payloads are applied (last slot wins)."""
    last = outbox.groupBy(*JOB, "ad_unit_id").agg(F.max_by("payload", "slot").alias("_payload"))
    base = run.slots.join(run.units.select("customer_id", "source_pos", "record"), ["customer_id", "source_pos"])
    return base.join(last, JOB + ["ad_unit_id"], "left").select(
        *JOB,
        "slot",
        "source_pos",
        "ad_unit_id",
        F.col("_payload").isNotNull().alias("updated"),
        F.coalesce("_payload", "record").alias("record"),
    )


def audit_snapshot(run: FloorRun, after_update: DataFrame, status: DataFrame) -> DataFrame:
    """Per successful job, a JSON array of its selected units after the update, in slot order."""
    ok = status.where(F.col("status") == "ok").select(*JOB)
    bodies = (
        after_update.join(ok, JOB, "left_semi")
        .groupBy(*JOB)
        .agg(F.array_sort(F.collect_list(F.struct("slot", "record"))).alias("_u"))
        .select(
            *JOB,
            F.concat(F.lit("["), F.array_join(F.transform("_u", lambda u: u["record"]), ","), F.lit("]")).alias("body"),
        )
    )
    keys = artifact_paths(run.jobs, run.policy).select(*SCOPE, "audit_key")
    return bodies.join(keys, SCOPE).select(*JOB, "audit_key", "body")


def write_audits(audits: DataFrame, root: str) -> None:
    """One object per scope at its audit key, holding one JSON array; each replaces the scope's previous one.

    Of several packages requested for one scope, the last by name leaves its copy.
    """
    kept = audits.groupBy("audit_key").agg(F.max_by("body", "package_name").alias("body"))
    write_objects(kept.select(F.col("audit_key").alias("object_key"), "body"), root)


def read_audits(keys: DataFrame, root: str) -> DataFrame:
    """``keys`` with the audit copy that is stored at each audit_key as its body."""
    stored = read_objects(keys.select(F.col("audit_key").alias("object_key")), root)
    return keys.join(stored.withColumnRenamed("object_key", "audit_key"), "audit_key").select(*keys.columns, "body")


def withdrawn_audits(run: FloorRun, outputs: RunOutputs, run_id: str, attempt: str) -> DataFrame:
    """Empty arrays for the scopes that an earlier attempt at the run audited and this one can't publish."""
    status = run.jobs.sparkSession.read.parquet(outputs.status).where((F.col("run_id") == run_id) & (F.col("status") == "ok"))
    now = status.where(F.col("attempt") == attempt).select(*SCOPE).distinct()
    before = status.where(F.col("attempt") != attempt).select(*JOB).distinct().join(now, SCOPE, "left_anti")
    return before.join(artifact_paths(before, run.policy), SCOPE).select(*JOB, "audit_key", F.lit("[]").alias("body"))


def refresh_unit_floors(run: FloorRun, outputs: RunOutputs, run_id: str, strict: bool = False) -> DataFrame:
    """The whole floor run: statuses, quarantined objects, the outbox, then audits from the written outbox.

    In strict mode any job that cannot publish stops the run before anything is
    written. Returns the written outbox of this run.
    """
    spark = run.tables.floor_jobs.sparkSession
    run = run.materialized()
    status = run.status
    if strict:
        stopped = status.where(F.col("status") != "ok").select(*JOB, "status")
        if n_stopped := stopped.count():
            examples = [r.asDict() for r in stopped.take(5)]
            raise RunStopped(f"{n_stopped} jobs cannot publish (see scope_run_status), e.g. {examples}")
    attempt = uuid.uuid4().hex
    _write_attempt(status, outputs.status, run_id, attempt)
    written_status = (
        spark.read.parquet(outputs.status)
        .where((F.col("run_id") == run_id) & (F.col("attempt") == attempt))
        .drop("run_id", "attempt")
    )
    _write_attempt(quarantined_objects(run, written_status), outputs.quarantine, run_id, attempt)
    write_outbox(run.outbox, outputs.outbox, run_id, attempt)
    written = read_outbox(spark, outputs.outbox, run_id, attempt)
    audits = audit_snapshot(run, units_after_update(run, written), written_status)
    write_audits(audits.unionByName(withdrawn_audits(run, outputs, run_id, attempt)), outputs.audit)
    record_attempt(spark, outputs, run_id, attempt)
    return read_run(spark, outputs, run_id)


def rerun_unit_floors(run: FloorRun, outputs: RunOutputs, run_id: str, strict: bool = False) -> DataFrame:
    """Restart a run after a stop or a finished attempt: the new attempt takes its place once it has finished.

    Audit copies already in the listing are never inputs (they sit under
    '/uploads/'), so the rerun computes the same rows and its outbox holds each
    (job, slot) exactly once.
    """
    return refresh_unit_floors(run, outputs, run_id, strict)
