"""Hard-negative mining: each anchor's best rows of other labels below its positives, by branch-and-bound scans."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorline.llm.common import stored
from floorline.llm.vectors import as_matrix, finite_vectors, fixed_point

#: Rows and anchors that one task compares at most; small tables are cut finer to occupy all cores.
TILE_ROWS, LEAST_TILE_ROWS, TILE_ANCHORS = 65_536, 1_024, 8_192
#: Dimensions read between two looks at which candidates remain.
STEP = 8

#: From the lowest and highest score that each candidate can still reach to the candidates that stay.
Bounds = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Columns:
    """Vectors stored by dimension, with each dimension's smallest and largest value."""

    def __init__(self, vectors: np.ndarray):
        exact = np.abs(vectors, dtype=float).max(initial=0) ** 2 * vectors.shape[1] < 1 << 53
        self.values = np.ascontiguousarray(vectors.T, dtype=float if exact else np.int64)
        self.least, self.most = self.values.min(axis=1), self.values.max(axis=1)

    def scan(self, anchor: np.ndarray, candidates: np.ndarray, stay: Bounds) -> tuple[np.ndarray, np.ndarray]:
        """The candidates that ``stay`` never rules out, with their exact inner products.

        Dimensions are read in falling order of the anchor's magnitude. What the dimensions
        left can add at least and at most bounds every score, so candidates go early.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(np.stack([anchor * self.least, anchor * self.most]), axis=0)[:, order]
        left = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1), ends.dtype)], axis=1)
        scores = np.zeros(len(candidates), self.values.dtype)
        for start in range(0, len(order), STEP):
            read = order[start : start + STEP]
            scores = scores + anchor[read] @ self.values[read[:, None], candidates]
            low, high = left[:, min(start + STEP, len(order))]
            keep = stay(scores + low, scores + high)
            candidates, scores = candidates[keep], scores[keep]
        return candidates, scores.astype(np.int64)


def best(count: int) -> Bounds:
    """Candidates that can still be among the ``count`` highest, ties included."""

    def stay(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return high >= np.partition(low, -count)[-count] if len(low) > count else np.ones(len(low), bool)

    return stay


def best_in_windows(windows: list[tuple[int, int]], count: int) -> Bounds:
    """Candidates that can still be among the ``count`` highest of some window of scores, ends and ties included."""

    def stay(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        wanted = np.zeros(len(low), bool)
        for bottom, top in windows:
            inside = (high >= bottom) & (low <= top)
            sure = low[(low >= bottom) & (high <= top)]
            wanted |= inside & (high >= np.partition(sure, -count)[-count]) if len(sure) > count else inside
        return wanted

    return stay


def in_tiles(rows: DataFrame, anchors: DataFrame, keys: list[str]):
    """Rows and anchors that agree in ``keys``, cogrouped in tiles of bounded size.

    A key that holds most rows is cut into parts by a hash of the id; every part of the
    rows meets every part of the anchors once.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).join(anchors.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_anchors")), keys)
    finer = F.least(F.ceil(F.col("n_rows") / LEAST_TILE_ROWS), F.lit(4 * cores))
    parts = sizes.select(
        *keys,
        F.greatest(F.ceil(F.col("n_rows") / TILE_ROWS), finer).alias("row_parts"),
        F.ceil(F.col("n_anchors") / TILE_ANCHORS).alias("anchor_parts"),
    )

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_parts") - 1))
        own_part = F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_parts"))
        # Rows and anchors come from one table, so the columns of each side are named anew.
        columns = [F.col(name).alias(name) for name in table.columns]
        return table.join(parts, keys).select(*columns, own_part.alias(f"{own}_part"), every.alias(f"{other}_part"))

    tile = [*keys, "row_part", "anchor_part"]
    return dealt(rows, "row", "anchor").groupBy(*tile).cogroup(dealt(anchors, "anchor", "row").groupBy(*tile))


def _highest(found: DataFrame, by: list[str], score: str, vec_id: str, count: int) -> DataFrame:
    """The first ``count`` rows of each group, higher scores first, ties by smaller id; ``rank`` counts from 1."""
    window = Window.partitionBy(*by).orderBy(F.desc(score), vec_id)
    return found.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= count)


def nearest_positives(rows: DataFrame, anchors: DataFrame, count: int) -> DataFrame:
    """Each anchor's ``count`` highest-scoring other rows of its label: anchor_id, positive_id, positive_score."""

    def scan(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = [(), (), ()]
        if rows.num_rows and anchors.num_rows:
            columns, ids = Columns(as_matrix(rows["vector"])), rows["vec_id"].to_numpy()
            parts = []
            for anchor_id, anchor in zip(anchors["vec_id"].to_numpy(), as_matrix(anchors["vector"])):
                at, scores = columns.scan(anchor, np.flatnonzero(ids != anchor_id), best(count))
                first = np.lexsort((ids[at], -scores))[:count]
                parts.append((np.full(len(first), anchor_id), ids[at[first]], scores[first]))
            found = [np.concatenate(column) for column in zip(*parts)]
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(("anchor_id", "positive_id", "positive_score"), found)})

    tiles = in_tiles(rows, anchors, ["length", "label"])
    return _highest(tiles.applyInArrow(scan, "anchor_id bigint, positive_id bigint, positive_score bigint"), ["anchor_id"], "positive_score", "positive_id", count)


def negatives_below(rows: DataFrame, anchors: DataFrame, count: int, least_percent: int) -> DataFrame:
    """For each anchor and positive, the ``count`` highest-scoring rows of other labels inside the positive's window.

    ``anchors`` carries ``positives``, an array of (positive_id, positive_score).
    """
    names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")

    def scan(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        parts: list[list[tuple]] = []
        if rows.num_rows and anchors.num_rows:
            columns, ids, labels = Columns(as_matrix(rows["vector"])), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            details = zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), anchors["positives"].to_pylist(), as_matrix(anchors["vector"]))
            for anchor_id, label, positives, anchor in details:
                windows = [(-(-least_percent * p["positive_score"] // 100), p["positive_score"]) for p in positives]
                at, scores = columns.scan(anchor, np.flatnonzero(labels != label), best_in_windows(windows, count))
                order = np.lexsort((ids[at], -scores))
                at, scores = at[order], scores[order]
                for positive, (bottom, top) in zip(positives, windows):
                    inside = np.flatnonzero((scores >= bottom) & (scores <= top))[:count]
                    parts.append([(anchor_id, positive["positive_id"], top, int(ids[at[i]]), int(scores[i])) for i in inside])
        found = [row for part in parts for row in part]
        return pa.table({name: pa.array([row[i] for row in found], pa.int64()) for i, name in enumerate(names)})

    tiles = in_tiles(rows, anchors, ["length"])
    found = tiles.applyInArrow(scan, ", ".join(f"{name} bigint" for name in names))
    return _highest(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", count)


def hard_negatives(
    embeddings: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """Rows of other labels that score nearly as high for an anchor as rows of its own label.

    ``embeddings`` has vec_id, label and embedding; ``anchor`` says which rows are anchors.
    Scores are inner products of the vectors in fixed point (``scale``), so they are exact.
    For each anchor and each of its first ``positives`` rows of the same label, returns the
    first ``negatives`` rows of other labels whose score is between ``least_percent`` per
    cent of the positive's and the positive's own: anchor_id, positive_id, rank (from 1),
    negative_id, positive_score, negative_score. Higher scores come first, ties by smaller id.

    Rows without an id, label or finite vector take no part. Where an id is repeated, the
    row with the smallest label, then vector, stands for it. Vectors of different lengths
    aren't compared. A positive with a negative score has no window, and an empty table gives no rows.

    All rows are compared with the anchors in tiles of bounded size; only each tile's best
    rows are shuffled again.
    """
    usable = finite_vectors(embeddings).where("label is not null")
    rows = usable.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), fixed_point(F.col("embedding"), scale).alias("vector")).alias("row")
    )
    rows = rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector", F.size("row.vector").alias("length"))
    rows = stored(rows, "fixed-point-vectors")
    anchors = rows.where(anchor)
    near = nearest_positives(rows, anchors, positives)
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    windowed = stored(anchors.join(windows, "vec_id"), "anchors-with-positives")
    return negatives_below(rows, windowed, negatives, least_percent).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
