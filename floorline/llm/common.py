"""Helpers shared by the corpus operators: row identity, stored intermediates and size-checked joins."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorline.session import new_output_dir

#: A side is broadcast only when its counted rows times its row width stay below this.
BROADCAST_BYTES = 32 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def row_identity() -> Column:
    """Identity of a document: its id and a hash of its text (null counts as empty)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"))


def identified(docs: DataFrame) -> DataFrame:
    """``doc`` (identity), ``doc_id`` and ``text`` (null becomes empty) of every row; other columns are left out.

    The identity holds the id and a hash of the text, so rows that repeat an id with
    another text, or have no id, keep results of their own.
    """
    return docs.select(
        row_identity().alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text")
    )


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table in the cluster's shared folder, read back without its lineage."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checked_broadcast(table: DataFrame, row_bytes: int | Column) -> DataFrame:
    """Mark a stored table for broadcast if its size, summed over its rows, allows; otherwise Spark shuffles the join."""
    size = table.agg(F.sum(row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if a column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def string_sha256(text: Column) -> Column:
    """Lower-case hex SHA-256 of a string's UTF-8 bytes."""
    return F.sha2(text, 256)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> Iterator[tuple[int, str]]:
    """(label, text) of a random sample of about ``per_class`` documents of each class, 0 and 1.

    The sample is chosen by a hash of doc_id before any text is read, so only sampled
    texts reach the driver, one partition at a time. Labels that are null or belong
    to no document are left out.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    known = known.where("label in (0, 1) and doc_id is not null")
    sizes = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    share = F.when(F.col("label") == 1, per_class / sizes.get(1, 1)).otherwise(per_class / sizes.get(0, 1))
    chosen = known.where(place < share)
    sample = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    for row in sample.select("label", "text").toLocalIterator():
        yield row["label"], row["text"]
