"""Line deduplication: drop lines that many documents share, keeping each in one document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorline.llm.common import checked_broadcast, identified, read_table, stored, string_sha256

ASCII_SPACE = " \t\n\x0b\x0c\r"


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line whose key has at least ``min_chars`` code points: document, position, 128-bit key hash.

    The key is the line stripped of ASCII white space with A-Z lower-cased. ``first``
    marks a key's first line in its document, so that counting it counts documents.
    """

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, digests, firsts = [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                seen = set()
                for place, line in enumerate(text.split("\n")):
                    key = line.strip(ASCII_SPACE)
                    if len(key) >= min_chars:
                        digest = xxhash.xxh3_128_digest(key.encode().lower())
                        rows.append(row)
                        places.append(place)
                        digests.append(digest)
                        firsts.append(digest not in seen)
                        seen.add(digest)
            halves = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc").take(pa.array(rows, pa.int64())),
                    pa.array(places, pa.int32()),
                    pa.array(halves[:, 0]),
                    pa.array(halves[:, 1]),
                    pa.array(firsts, pa.bool_()),
                ],
                ["doc", "place", "hash_a", "hash_b", "first"],
            )

    return identified(docs).select("doc", "text").mapInArrow(
        explode, "doc struct<doc_id: bigint, text_hash: bigint>, place int, hash_a bigint, hash_b bigint, first boolean"
    )


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Remove lines found in at least ``min_docs`` documents, except in the largest doc_id that holds them.

    Returns doc_id, text (kept lines joined by a line break), n_lines and n_dropped
    for every row. A null or empty text is one empty line. Each row counts as a
    document; rows without an id come before all ids, so they lose shared lines
    unless no row with an id holds them. Lines below ``min_chars`` always stay.
    Only hashes and positions are shuffled; a line that a third of all documents
    share is combined before the shuffle.
    """
    lines = stored(line_hashes(docs, min_chars), "line-hashes")
    common = (
        lines.groupBy("hash_a", "hash_b")
        .agg(F.count_if("first").alias("n_docs"), F.max("doc.doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
        .drop("n_docs")
    )
    # One row per shared line: with a broadcast, the lines of a very common one stay where they are.
    common = checked_broadcast(stored(common, "common-lines"), row_bytes=60)
    losing = F.coalesce(F.col("doc.doc_id") < F.col("keeper"), F.col("keeper").isNotNull())
    dropped = stored(
        lines.join(common, ["hash_a", "hash_b"]).where(losing).groupBy("doc").agg(F.collect_set("place").alias("places")),
        "dropped-lines",
    )
    split = (
        identified(docs)
        .join(checked_broadcast(dropped, row_bytes=60 + 4 * F.size("places")), "doc", "left")
        .select("doc_id", F.split("text", "\n", -1).alias("lines"), F.coalesce("places", F.array().cast("array<int>")).alias("places"))
    )
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "places")
    kept = F.when(F.size("places") == 0, F.col("lines")).otherwise(F.transform(places, lambda i: F.get("lines", i)))
    return split.select(
        "doc_id",
        F.array_join(kept, "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("places").cast("long").alias("n_dropped"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of 40 characters or more that 5 or more documents share, dropped from all but one: a digest per document."""
    kept = drop_common_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", string_sha256(F.col("text")).alias("kept_sha256"))
