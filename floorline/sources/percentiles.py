"""Percentile objects: validation and parsing into typed, positioned records.

A usable object is a JSON array of objects in which each of the ten keys
('user.country', p10..p90) appears in at least one element. Records keep their
0-based position in the array because record order decides ties in a ladder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floorline.functions import classify_key
from floorline.policy import COUNTRY_FIELD, FloorPolicy
from floorline.session import shared_dir


def record_schema(policy: FloorPolicy = FloorPolicy()) -> T.StructType:
    """Explicit schema of one percentile record: the country text and nine doubles."""
    return T.StructType(
        [T.StructField(COUNTRY_FIELD, T.StringType())]
        + [T.StructField(c, T.DoubleType()) for c in policy.percentile_columns]
    )


def percentile_objects(files: DataFrame, policy: FloorPolicy = FloorPolicy()) -> DataFrame:
    """percentile_files rows whose key is of kind 'percentile', listed or not."""
    return files.where(classify_key("object_key", policy.root_depth)["kind"] == "percentile")


#: Percentile objects whose records, or the prices made from them, one task should sort at most.
OBJECTS_PER_TASK = 500


def tasks_for(spark: SparkSession, n_objects: int) -> int:
    """Tasks for the records of so many objects: the shuffle partitions, or more if a task would get too many objects."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_objects // OBJECTS_PER_TASK))


def spread_if_many(rows: DataFrame, n_objects: int, *by: str) -> DataFrame:
    """Rows made from so many objects, dealt by key to enough tasks; few are left to adaptive execution.

    It joins small partitions by their compressed size, down to one for each core. Prices
    compress so well that the sorts of one task would get very many objects.
    """
    spark = rows.sparkSession
    few = n_objects <= OBJECTS_PER_TASK * spark.sparkContext.defaultParallelism
    return rows if few else rows.repartition(tasks_for(spark, n_objects), *by)


def spread_for_parsing(files: DataFrame, by: list[str], tasks: int | None = None) -> DataFrame:
    """Hash-spread bodies over the shuffle partitions before the CPU-heavy JSON work.

    A small table of large bodies often sits in one file split; an explicit
    partition count keeps the parse parallel (adaptive execution would otherwise
    coalesce it back into one task). Callers that group the chosen objects' records by
    scope spread by the scope, so the ladder aggregation and its window need no further
    shuffle. ``tasks`` is the partition count if there are many objects (``tasks_for``).
    """
    return files.repartition(tasks or tasks_for(files.sparkSession, 0), *by)


def spread_if_few(files: DataFrame) -> DataFrame:
    """Whole histories are parsed where they are read, unless that is in fewer tasks than there are cores."""
    cores = files.sparkSession.sparkContext.defaultParallelism
    return files if files.rdd.getNumPartitions() >= cores else files.repartition(cores)


def parse_percentile_objects(
    files: DataFrame,
    policy: FloorPolicy = FloorPolicy(),
    keep: list[str] | None = None,
    spread_by: list[str] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Validate each object: status 'malformed', 'missing_columns' or 'ok' with its records.

    Columns: object_key, status, n_records, missing (absent keys in required order),
    records (array of typed records; null unless the object is usable). Each body is
    parsed once for its elements' keys and once into element texts, each element once
    for its typed values. Text around the array, a second array, single quotes and
    elements that are not objects make a body malformed. ``keep`` names extra columns of ``files`` carried through.
    ``spread_by`` and ``tasks`` are those of ``spread_for_parsing``.
    """
    keep = [c for c in (keep or []) if c != "object_key"]
    schema = record_schema(policy)
    required = F.array(*[F.lit(k) for k in policy.required_keys])
    # As one of two elements of an outer array, a body with anything before or after its array does not parse to two.
    enclosed = F.from_json(F.concat(F.lit("["), "body", F.lit(",[]]")), "array<array<map<string,string>>>", {"allowSingleQuotes": "false"})
    split = (spread_for_parsing(files, spread_by, tasks) if spread_by else spread_if_few(files)).select(
        *keep, "object_key", F.from_json("body", "array<string>").alias("_e"), enclosed.alias("_o")
    )
    elements = split.select(
        *keep,
        "object_key",
        F.when(F.size("_o") == 2, F.transform(F.get("_o", F.lit(0)), lambda o: F.map_keys(o))).alias("_k"),
        F.transform("_e", lambda e: F.from_json(e, schema)).alias("_p"),
    )
    usable_shape = F.coalesce(F.col("_p").isNotNull() & F.forall("_k", lambda keys: keys.isNotNull()), F.lit(False))
    present = F.array_distinct(F.flatten("_k"))
    missing = F.filter(required, lambda k: ~F.array_contains(present, k))
    checked = elements.select(
        *keep, "object_key", "_p", usable_shape.alias("_shape"), F.when(usable_shape, missing).alias("missing")
    )
    usable = F.col("_shape") & (F.size("missing") == 0)
    return checked.select(
        *keep,
        "object_key",
        F.when(~F.col("_shape"), F.lit("malformed"))
        .when(~usable, F.lit("missing_columns"))
        .otherwise(F.lit("ok"))
        .alias("status"),
        F.when(F.col("_shape"), F.size("_p").cast("bigint")).alias("n_records"),
        "missing",
        F.when(usable, F.col("_p")).alias("records"),
    )


def records_of(parsed: DataFrame, policy: FloorPolicy = FloorPolicy(), keep: list[str] | None = None) -> DataFrame:
    """Explode the records of usable objects with their 0-based record_pos.

    ``records`` is null unless the object is usable. The outer explode plus a filter
    on its output keeps the optimizer from pushing a predicate on the parsed
    columns below the repartition, which would re-run the parse in one task.
    ``keep`` names extra columns of ``parsed`` carried onto every record.
    """
    keep = [c for c in (keep or []) if c != "object_key"]
    exploded = parsed.select(
        *keep, "object_key", F.posexplode_outer("records").alias("record_pos", "_r")
    ).where(F.col("record_pos").isNotNull())
    values = [
        F.nanvl(F.col("_r")[c], F.lit(None).cast("double")).alias(c) for c in policy.percentile_columns
    ]
    return exploded.select(
        *keep,
        "object_key",
        F.col("record_pos").cast("bigint").alias("record_pos"),
        F.col("_r")[COUNTRY_FIELD].alias("country"),
        *values,
    )


def read_percentile_files(files: DataFrame, policy: FloorPolicy = FloorPolicy()) -> DataFrame:
    """Typed records of every usable percentile object: object_key, record_pos, country, p10..p90."""
    return records_of(parse_percentile_objects(percentile_objects(files, policy), policy), policy)


def percentile_file_status(listing: DataFrame, files: DataFrame, policy: FloorPolicy = FloorPolicy()) -> DataFrame:
    """Why each percentile object can or cannot be used.

    One row per percentile-kind key found in the listing, in the files, or both:
    status 'missing_body', 'malformed', 'missing_columns' or 'ok'.
    """
    return _status_of(listing, parse_percentile_objects(percentile_objects(files, policy), policy), policy)


def _status_of(listing: DataFrame, parsed: DataFrame, policy: FloorPolicy) -> DataFrame:
    listed = (
        listing.select("object_key")
        .where(classify_key("object_key", policy.root_depth)["kind"] == "percentile")
        .distinct()
        .withColumn("_listed", F.lit(True))
    )
    joined = listed.join(parsed.drop("records"), "object_key", "full_outer")
    return joined.select(
        "object_key",
        F.coalesce("status", F.lit("missing_body")).alias("status"),
        "n_records",
        "missing",
        F.coalesce("_listed", F.lit(False)).alias("listed"),
    )


def read_or_quarantine(listing: DataFrame, files: DataFrame, path: str, policy: FloorPolicy = FloorPolicy()) -> DataFrame:
    """The records of usable percentile objects; the others are written to ``path`` with their reason.

    The written table has object_key, reason (as in ``percentile_file_status``), missing (keys
    that no record has) and listed. Each body is parsed once for both.
    """
    shared_dir(files.sparkSession)
    parsed = parse_percentile_objects(percentile_objects(files, policy), policy).checkpoint()
    unusable = _status_of(listing, parsed, policy).where("status != 'ok'")
    unusable.select("object_key", F.col("status").alias("reason"), "missing", "listed").write.parquet(path)
    return records_of(parsed, policy)
