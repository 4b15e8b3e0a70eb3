"""Prepare a training corpus: from raw documents to files of token ids.

Each stage takes the documents that the stage before it kept, with all their columns,
and its result is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorline.llm import decontamination, mixing, quality, simhash, token_files
from floorline.llm.common import checked_broadcast, free_name, read_table, row_identity, stored


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` except those whose identity (id and text) is a ``doc`` of ``dropped``."""
    name = free_name(docs, "dropped_doc")
    gone = stored(dropped.select(F.col("doc").alias(name)).distinct(), "dropped-documents")
    return docs.join(checked_broadcast(gone, row_bytes=60), row_identity().eqNullSafe(F.col(name)), "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(spark, model, docs["text"]) >= 0.5)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-copies, once.

    Documents without an id, or with a shared one, are told apart by their texts.
    """
    groups = simhash.near_duplicates(docs)
    kept = _without(docs, groups.where("not doc <=> component_doc"))
    name = free_name(docs, "kept_doc")
    return kept.withColumn(name, row_identity()).dropDuplicates([name]).drop(name)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark items make up 5 % of the words or more."""
    found = decontamination.contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.where("contaminated"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order that holds the sources' target shares throughout."""
    return mixing.mix_sources(docs).orderBy("slot", "place").select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in the order of the mixture and describe each document's place in them."""
    stored_at = docs.metadataColumn("_metadata")
    placed = docs.select("doc_id", "text", stored_at["file_name"].alias("file"), stored_at["row_index"].alias("row"))
    return token_files.tokenize_to_files(placed, order=["file", "row"])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", keep_one_near_copy),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_to_weights),
    ("token-ID output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns each kept document's place in the token files."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
