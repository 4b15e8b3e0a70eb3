"""Near-duplicate documents by SimHash fingerprints, compared bit plane by bit plane."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorline.llm.common import checked_broadcast, identified, read_table, stored
from floorline.session import shared_dir

SEED = 42
#: Fingerprints compared together; buckets above this are dealt out in pairs of tiles.
TILE = 512
#: Shingle hashes whose bits are counted together.
COUNTED = 100_000


def simhash(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles; no words give zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest = xxhash.xxh64_digest
    n = len(words) - shingle + 1
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[shingle - 1 :].tolist())])
    octets = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    counts = sum(np.unpackbits(octets[i : i + COUNTED], axis=1).sum(axis=0, dtype=np.int64) for i in range(0, n, COUNTED))
    return int(np.packbits(2 * counts > n).view(">i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash column: a bit is set if it is set in over half of the shingles' XXH64 values.

    Words are split at ASCII white space with A-Z lower-cased; a text with fewer
    words than ``shingle`` is one shingle; null counts as empty.
    """

    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return hashed(text)


class BitPlanes:
    """Fingerprints stored vertically: word j of plane b holds bit b of fingerprints 64 j to 64 j + 63."""

    def __init__(self, fingerprints: np.ndarray):
        self.size = len(fingerprints)
        bits = np.unpackbits(fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        padded = np.zeros((64, -(-self.size // 64) * 64), np.uint8)
        padded[:, : self.size] = bits.T
        self.planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")

    def within(self, queries: np.ndarray, radius: int, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(query, fingerprint) index pairs at ``radius`` or fewer differing bits.

        Distances are counted for 64 fingerprints at once in saturating carry-save
        counters. A query's block of fingerprints is abandoned as soon as every distance in
        it has passed the radius, and no further bit plane is read for it. ``own`` has each
        query's index among the fingerprints, if it is one; it isn't compared with itself.
        """
        full = np.uint64(0xFFFFFFFFFFFFFFFF)
        # A carry out of the top counter means a distance of more than the radius.
        start = (1 << radius.bit_length()) - 1 - radius
        shape = (len(queries), self.planes.shape[1])
        counters = [np.full(shape, full if start >> i & 1 else 0, np.uint64) for i in range(radius.bit_length())]
        beyond = np.zeros(shape, np.uint64)
        beyond[:, -1] = full << np.uint64(self.size % 64) if self.size % 64 else 0
        if own is not None:
            beyond[np.arange(len(own)), own // 64] |= np.uint64(1) << (own % 64).astype(np.uint64)
        left = np.arange(len(queries))
        for bit in range(64):
            flip = np.where(queries >> np.uint64(bit) & np.uint64(1), full, np.uint64(0))
            carry = self.planes[bit] ^ flip[:, None]
            for i, counter in enumerate(counters):
                counters[i], carry = counter ^ carry, counter & carry
            beyond |= carry
            if bit % 8 == 7:
                near = (beyond != full).any(axis=1)
                left, queries, beyond, counters = left[near], queries[near], beyond[near], [c[near] for c in counters]
                if not len(left):
                    break
        query, fingerprint = np.nonzero(np.unpackbits((~beyond).view(np.uint8), axis=1, bitorder="little"))
        return left[query], fingerprint


def _lowest_linked(values: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the index of its group's first member when linked within ``values``."""
    a, b = BitPlanes(values).within(values, radius, own=np.arange(len(values)))
    label = np.arange(len(values))
    while True:
        lower = label.copy()
        np.minimum.at(lower, a, label[b])
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def fingerprint_links(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints at ``radius`` or fewer differing bits.

    ``fingerprints`` has one row per distinct value. The 64 bits are cut into pieces;
    two values within the radius agree on all pieces but ``radius``, so comparing
    those that share such a choice of pieces finds every link. More pieces are used
    for more rows, which keeps buckets small. A bucket larger than a tile is cut in the same
    way by the bits that it doesn't share: of one piece more than the radius, two values within it agree on
    one. What is larger still is compared as pairs of tiles, each in a group of its own. Within a group only
    links to one representative are returned, never all pairs.
    """
    count = fingerprints.count()
    pieces = next(p for p in range(max(radius, 1), 65) if count <= TILE << (64 // p * (p - radius)) or p >= radius + 4)
    edges = [round(i * 64 / pieces) for i in range(pieces + 1)]

    def as_long(mask: int) -> Column:
        return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")

    def kept_mask(kept: tuple[int, ...]) -> int:
        return sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in kept)

    def finer_masks(kept: tuple[int, ...]) -> Column:
        """The bits outside ``kept`` in one piece more than the radius."""
        free = [bit for bit in range(64) if not kept_mask(kept) >> bit & 1]
        return F.array(*[as_long(sum(1 << bit for bit in free[i :: radius + 1])) for i in range(radius + 1)])

    choices = list(combinations(range(pieces), pieces - radius))
    keys = fingerprints.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(as_long(kept_mask(c))) for c in choices])).alias("choice", "bits"))

    def with_tiles(keys: DataFrame, by: list[str]) -> DataFrame:
        """``keys`` with the number of tiles that their bucket fills, 1 for most."""
        crowded = keys.groupBy(*by).count().where(F.col("count") > TILE).select(*by, F.ceil(F.col("count") / TILE).cast("int").alias("tiles"))
        crowded = checked_broadcast(stored(crowded, "crowded-buckets"), row_bytes=50)
        return keys.join(crowded, by, "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))

    finer = F.get(F.array(*[finer_masks(c) for c in choices]), F.col("choice"))
    whole = F.array(F.lit(0).cast("long"))
    pieces_of = with_tiles(keys, ["choice", "bits"]).select(
        "choice", "bits", "fingerprint", F.posexplode(F.when(F.col("tiles") > 1, finer).otherwise(whole)).alias("piece", "mask")
    )
    buckets = ["choice", "bits", "piece", "more_bits"]
    tiled = with_tiles(pieces_of.withColumn("more_bits", F.col("fingerprint").bitwiseAND(F.col("mask"))).drop("mask"), buckets)
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    tiled = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        *buckets, F.least(own, "other").alias("low"), F.greatest(own, "other").alias("high"), "fingerprint"
    )

    groups = [*buckets, "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = np.zeros((len(groups) + 1, 0), np.int64)
        for batch in batches:
            rows = np.stack([column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch.columns])
            carried = np.concatenate([carried, rows], axis=1)
            starts = np.flatnonzero((np.diff(carried[:-1], axis=1, prepend=~carried[:-1, :1]) != 0).any(axis=0))
            if len(starts) > 1:
                yield from _linked(carried[-1, : starts[-1]], starts[:-1], radius)
                carried = carried[:, starts[-1] :]
        if carried.size:
            yield from _linked(carried[-1], np.array([0]), radius)

    return tiled.repartition(*groups).sortWithinPartitions(*groups).mapInArrow(link, "a bigint, b bigint")


def _linked(values: np.ndarray, starts: np.ndarray, radius: int) -> Iterator[pa.RecordBatch]:
    """Links inside runs of ``values``; short neighbouring runs are compared together, which finds true links only."""
    first = 0
    ends = [*starts[1:].tolist(), len(values)]
    for i, end in enumerate(ends):
        if i + 1 < len(ends) and ends[i + 1] - first <= TILE:
            continue
        run = values[first:end]
        first = end
        lowest = _lowest_linked(run.view(np.uint64), radius)
        moved = run[lowest] != run
        if moved.any():
            yield pa.RecordBatch.from_arrays([pa.array(run[moved]), pa.array(run[lowest[moved]])], ["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours are
    linked to its smallest neighbour, then its smaller ones are. Both are grouped
    minimums joined back, so a node with very many links is combined before the
    shuffle. Each round is checkpointed.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high != low").distinct()
    edges = edges.checkpoint()
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        smallest = smallest.select("node", F.least("node", "least").alias("least"))
        large = edges.join(smallest, F.col("low") == F.col("node")).select("high", F.col("least").alias("low"))
        large = large.where("high != low").distinct()
        smallest = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        small = large.join(smallest, F.col("high") == F.col("node"))
        small = small.select(F.col("low").alias("high"), F.col("least").alias("low")).where("high != low")
        edges = small.unionAll(smallest.select(F.col("node").alias("high"), F.col("least").alias("low"))).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """doc, doc_id, fingerprint (bigint), component_id and component_doc of every row of ``docs``.

    Documents are linked when their fingerprints differ in ``radius`` or fewer bits;
    component_id is the smallest doc_id reachable over links. Null and empty texts
    have fingerprint zero and are linked like others. A row without an id joins its
    group but never names it (a group of such rows has a null component_id).
    ``doc`` is the row's identity by id and text, and ``component_doc`` that of one
    document with the group's component_id.
    """
    prints = stored(identified(docs).select("doc", fingerprint(F.col("text"), shingle).alias("fingerprint")), "simhashes")
    first = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(first).alias("first")), "distinct-simhashes")
    components = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    grouped = distinct.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    named = grouped.join(grouped.groupBy("component").agg(F.min("first").alias("lowest")), "component")
    return prints.join(named.select("fingerprint", F.col("lowest.doc").alias("component_doc")), "fingerprint").select(
        "doc", "doc.doc_id", "fingerprint", F.col("component_doc.doc_id").alias("component_id"), "component_doc"
    )


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-copies in the whole corpus: three-word shingles, up to three differing bits."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
