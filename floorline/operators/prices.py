"""From percentile records to per-country price ladders.

Records carry ``keys`` (the scope, optionally plus e.g. object_key), record_pos,
country and the nine percentile columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorline.functions import format_cpm, is_blank
from floorline.policy import FloorPolicy


def scale_to_cpm(records: DataFrame, policy: FloorPolicy = FloorPolicy(), columns: list[str] | None = None) -> DataFrame:
    """Multiply the named columns (default p10..p90) by the multiplier; nulls stay null."""
    columns = list(policy.percentile_columns) if columns is None else columns
    return records.withColumns({c: F.col(c) * F.lit(policy.multiplier) for c in columns})


def replace_above_cap(records: DataFrame, policy: FloorPolicy = FloorPolicy()) -> DataFrame:
    """Values above the cap become the replacement price; the cap itself and below stay.

    Not a clamp: 450, 500, 500.1 gives 450, 500, 400.
    """
    cap, repl = F.lit(policy.cap), F.lit(policy.replacement)
    return records.withColumns(
        {c: F.when(F.col(c) > cap, repl).otherwise(F.col(c)) for c in policy.percentile_columns}
    )


def filter_valid_country(records: DataFrame) -> DataFrame:
    """Drop records whose country is null, empty or white space only; keep the rest verbatim."""
    return records.where(~is_blank("country"))


def _values(policy: FloorPolicy):
    return F.array(*[F.col(c) for c in policy.percentile_columns])


def unpivot_percentiles(records: DataFrame, keys: list[str], policy: FloorPolicy = FloorPolicy()) -> DataFrame:
    """One row per non-null value; rung_pos renumbers what remains from 0 in column order."""
    return records.select(
        *keys,
        "record_pos",
        "country",
        F.posexplode(F.array_compact(_values(policy))).alias("rung_pos", "cpm"),
    )


def _country_groups(records: DataFrame, keys: list[str], policy: FloorPolicy) -> DataFrame:
    """Per (keys, country): first_pos, n_records and the ladder, with country_pos by first_pos.

    A country's records are sorted by (p10, ..., p90) left to right with nulls after
    numbers and ties in record order; the ladder concatenates each record's non-null
    values in column order, so it is not sorted by price.
    """
    order_fields = []
    for c in policy.percentile_columns:
        order_fields += [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]
    row = F.struct(
        F.struct(*order_fields, F.col("record_pos")).alias("order"),
        F.array_compact(_values(policy)).alias("values"),
    )
    grouped = records.groupBy(*keys, "country").agg(
        F.min("record_pos").alias("first_pos"),
        F.count(F.lit(1)).alias("n_records"),
        F.array_sort(F.collect_list(row)).alias("_rows"),
    )
    w = Window.partitionBy(*keys).orderBy("first_pos")
    return grouped.select(
        *keys,
        "country",
        "first_pos",
        (F.row_number().over(w) - 1).alias("country_pos"),
        "n_records",
        F.flatten(F.transform("_rows", lambda r: r["values"])).alias("prices"),
    )


def distinct_countries(records: DataFrame, keys: list[str], policy: FloorPolicy = FloorPolicy()) -> DataFrame:
    """Each scope's countries (exact text) in first-seen order with their record counts."""
    return _country_groups(records, keys, policy).select(*keys, "country", "first_pos", "country_pos", "n_records")


def price_ladders(records: DataFrame, keys: list[str], policy: FloorPolicy = FloorPolicy()) -> DataFrame:
    """Each country's ordered ladder of prices, empty ladders included."""
    return _country_groups(records, keys, policy).select(*keys, "country", "country_pos", "prices")


def ladder_rungs(ladders: DataFrame, keys: list[str]) -> DataFrame:
    """Long form of the ladders: one row per rung with its price text."""
    return ladders.select(
        *keys, "country", "country_pos", F.posexplode("prices").alias("rung", "cpm")
    ).withColumn("cpm_text", format_cpm("cpm"))
