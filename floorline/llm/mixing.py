"""Interleave sources to target weights by deadline scheduling, with less than one block of deviation."""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import islice
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floorline.llm.common import checked_broadcast, read_table, stored
from floorline.session import new_output_dir

#: Documents in a block, the unit that is scheduled.
BLOCK_DOCUMENTS = 16
#: Share of a source without a weight, as a part of all given weights.
UNNAMED_SHARE = 1 / 200
#: Documents ranked together by one window.
RANKED_TOGETHER = 20_000
#: Slots whose sources are held in memory before they are written.
SLOTS_TOGETHER = 2_000_000
#: Times closer than this to a whole slot count as that slot, against rounding errors.
_CLOSE = 1e-6


class TargetTimes:
    """When each source is due to have had a number of blocks, if all were served steadily by weight.

    A source that runs out leaves its part to the others in proportion from that
    moment on. ``ends`` holds the blocks per unit of weight at which a source runs
    out; between two of them time passes evenly.
    """

    def __init__(self, blocks: list[int], weights: list[float]):
        order = sorted(range(len(blocks)), key=lambda i: blocks[i] / weights[i])
        self.ends = [0.0, *(blocks[i] / weights[i] for i in order)]
        # Summed from the last source on, so that the smallest weights keep their precision.
        self.rates = np.cumsum([0.0, *(weights[i] for i in reversed(order))])[::-1].tolist()
        self.times = [0.0]
        done = 0
        for i, end, rate in zip(order, self.ends[1:], self.rates[1:]):
            done += blocks[i]
            self.times.append(done + end * rate)

    def at(self, blocks: int, weight: float) -> float:
        level = blocks / weight
        phase = bisect_right(self.ends, level) - 1
        return self.times[phase] + (level - self.ends[phase]) * self.rates[phase]


def schedule_blocks(blocks: list[int], weights: list[float]) -> Iterator[int]:
    """The source of every slot, by earliest deadline first.

    A source's block d is released in the slot in which its target passes d, and due
    by the end of the slot in which it reaches d + 1. Some order always meets all
    deadlines, since steady service does, and this rule finds it: each source stays
    less than one block from its target after every slot.
    """
    target = TargetTimes(blocks, weights)
    done = [0] * len(blocks)
    waiting = [(0, i) for i, n in enumerate(blocks) if n]
    heapify(waiting)
    ready: list[tuple[int, int]] = []
    for slot in range(sum(blocks)):
        while waiting and (waiting[0][0] <= slot or not ready):
            _, i = heappop(waiting)
            heappush(ready, (ceil(target.at(done[i] + 1, weights[i]) - _CLOSE), i))
        _, i = heappop(ready)
        yield i
        done[i] += 1
        if done[i] < blocks[i]:
            heappush(waiting, (floor(target.at(done[i], weights[i]) + _CLOSE), i))


def schedule_sources(sources: DataFrame) -> DataFrame:
    """source, block and slot of every block; ``sources`` has one row per source: source, blocks, weight.

    Which source comes next depends on all slots before, so the order is worked out
    in one pass over the blocks (not the documents) and written in pieces.
    """
    spark = sources.sparkSession
    rows = sorted(sources.collect(), key=lambda r: (r.source is not None, r.source))
    schema = T.StructType([sources.schema["source"], T.StructField("block", T.LongType()), T.StructField("slot", T.LongType())])
    path = new_output_dir(spark, "source-schedule")
    spark.createDataFrame([], schema).write.parquet(path)
    names = pa.array([r.source for r in rows])
    done = np.zeros(len(rows), np.int64)
    first, total = 0, sum(r.blocks for r in rows)
    picks = schedule_blocks([r.blocks for r in rows], [r.weight for r in rows])
    while first < total:
        some = np.array(array("i", islice(picks, SLOTS_TOGETHER)))
        order = np.argsort(some, kind="stable")
        counts = np.bincount(some, minlength=len(rows))
        block = np.arange(len(some)) + np.repeat(done - np.cumsum(counts) + counts, counts)
        table = pa.table({"source": names.take(pa.array(some[order])), "block": block, "slot": order + first})
        spark.createDataFrame(table, schema).write.mode("append").parquet(path)
        done += counts
        first += len(some)
    return spark.read.schema(schema).parquet(path)


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block: int = BLOCK_DOCUMENTS) -> DataFrame:
    """All rows of ``docs`` with their place in the mixture: columns row (the whole input row), source, block, slot, place.

    Ordering by (slot, place) interleaves the sources so that after any number of
    slots each has had its target share of blocks, give or take less than one block.
    ``weights`` gives target shares; without it a source's share follows the square
    root of its size, which tempers large sources. When a source runs out the others
    share its place in proportion, so every row appears once. Sources without a
    positive weight get ``UNNAMED_SHARE`` of the others' sum each. Within a source rows are shuffled by a hash
    of doc_id. A null source is a source of its own; rows may repeat or lack an id.

    A large source is ranked in many groups of bounded size.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("source"), F.xxhash64("doc_id").alias("hash"))
    total = docs.count()
    groups = total // RANKED_TOGETHER + 1
    rows = rows.withColumn("group", F.floor((F.shiftrightunsigned("hash", 11) / float(1 << 53)) * groups).cast("long"))
    sizes = stored(rows.groupBy("source", "group").count(), "source-sizes")
    before = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    ahead = sizes.select("source", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead"))
    sources = sizes.groupBy("source").agg(F.sum("count").alias("n"))
    if weights is None:
        share = F.sqrt("n")
    else:
        named = [x for name, weight in weights.items() for x in (F.lit(name), F.lit(float(weight)))]
        share = F.coalesce(F.create_map(*named)[F.coalesce("source", F.lit(""))], F.lit(0.0)) if named else F.lit(0.0)
    sources = stored(sources.select("source", F.ceil(F.col("n") / block).cast("long").alias("blocks"), share.alias("weight")), "source-weights")
    named_share = sources.where("weight > 0").agg(F.sum("weight")).first()[0] or 1.0
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(named_share * UNNAMED_SHARE)
    plan = schedule_sources(sources.withColumn("weight", weight))
    offsets = stored(ahead.withColumnsRenamed({"source": "s", "group": "g"}), "source-offsets")
    order = Window.partitionBy("source", "group").orderBy("hash")
    ranked = rows.withColumn("n", F.row_number().over(order)).join(
        checked_broadcast(offsets, row_bytes=100), F.col("source").eqNullSafe(F.col("s")) & (F.col("group") == F.col("g"))
    )
    ranked = ranked.selectExpr("row", "source", f"(ahead + n - 1) div {block} as block", f"(ahead + n - 1) % {block} as place")
    plan = checked_broadcast(plan.withColumnsRenamed({"source": "s", "block": "b"}), row_bytes=100)
    placed = ranked.join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
    return placed.select("row", "source", "block", "slot", "place")


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a mixture whose source shares follow the square root of their sizes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source")
    return mix_sources(docs).select("row.doc_id", "source", "block", "slot", "place")
