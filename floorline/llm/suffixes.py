"""Repeated passages by suffix buckets that are refined from the buckets of later offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorline.llm.common import checked_broadcast, identified, read_table, stored

#: Bytes of the initial buckets' grams, as a share of the repeat length: two doublings short of it.
HALVINGS = 2
#: Ranges refined together in one group.
RANGES_TOGETHER = 4000
#: An anchor with more different surroundings than this is refined string by string.
CROWD = 2000

DOC = "doc struct<doc_id: bigint, text_hash: bigint>"

_MIX = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The bucket of a string from the buckets of its first part and of the part at a later offset."""
    mixed = (left ^ (right * _MIX[0] + _MIX[1])) * _MIX[0]
    return (mixed ^ (mixed >> np.uint64(32))) * _MIX[1]


def buckets(data: np.ndarray, length: int) -> np.ndarray:
    """Bucket identifier of the ``length``-byte string at every offset.

    Buckets are named by a hash, so equal strings share a name in every document
    without a global sort. Names of strings twice as long come from two names of the
    shorter ones, reused from step to step.
    """
    known, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < length:
        step = min(size, length - size)
        known, size = _pair(known[: len(known) - step], known[step:]), size + step
    return known


def _anchors(names: np.ndarray, window: int) -> np.ndarray:
    """For every run of ``window`` names, the offset of its smallest (the first of equals)."""
    blocks = -(-len(names) // window)
    padded = np.full(blocks * window, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(names)] = names
    blocked = padded.reshape(blocks, window)
    ahead = np.minimum.accumulate(blocked, axis=1).ravel()
    behind = np.minimum.accumulate(blocked[:, ::-1], axis=1)[:, ::-1].ravel()
    runs = len(names) - window + 1
    lowest = np.minimum(behind[:runs], ahead[window - 1 : window - 1 + runs])
    # The smallest name's first place within the run: the next place at or after the run's start that holds it.
    change = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
    place = np.empty(runs, np.int64)
    for begin, end in zip(change.tolist(), [*change[1:].tolist(), runs]):
        equal = begin + np.flatnonzero(names[begin : end + window - 1] == lowest[begin])
        place[begin:end] = equal[0] if len(equal) == 1 else equal[np.searchsorted(equal, np.arange(begin, end))]
    return place


def _ranges(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Ranges of offsets whose ``length``-byte strings share an anchor.

    Returns first and last offset, the anchor's bucket, and a name for everything the
    range's strings cover together with where the anchor lies in it.
    """
    gram = length >> HALVINGS
    names = buckets(data, gram)
    place = _anchors(names, length - gram + 1)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    last = np.append(first[1:], len(place)) - 1
    return first, last, names[place[first]], place[first]


def suffix_ranges(docs: DataFrame, length: int) -> DataFrame:
    """One row per range of offsets with a common anchor: doc, first, last, anchor bucket and a 128-bit name of its bytes."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, firsts, lasts, anchors, names = [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                content = text.as_py().encode()
                if len(content) < length:
                    continue
                first, last, anchor, place = _ranges(np.frombuffer(content, np.uint8), length)
                rows.append(np.full(len(first), row))
                firsts.append(first)
                lasts.append(last)
                anchors.append(anchor)
                covered = zip(first.tolist(), (last + length).tolist(), (place - first).tolist())
                names += [xxhash.xxh3_128_digest(content[a:b], seed=c) for a, b, c in covered]
            if rows:
                name = np.frombuffer(b"".join(names), np.int64).reshape(-1, 2)
                columns = [np.concatenate(firsts), np.concatenate(lasts), np.concatenate(anchors).view(np.int64), name[:, 0], name[:, 1]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(np.concatenate(rows))), *map(pa.array, columns)],
                    ["doc", "first", "last", "anchor", "name_a", "name_b"],
                )

    schema = f"{DOC}, first bigint, last bigint, anchor bigint, name_a bigint, name_b bigint"
    return identified(docs).select("doc", "text").mapInArrow(find, schema)


def _with_strings(docs: DataFrame, ranges: DataFrame, length: int) -> DataFrame:
    """``ranges`` (doc, first, last, anchor) with ``covered``, the bytes of their ``length``-byte strings."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out = [], []
            for row, (text, wanted) in enumerate(zip(batch.column("text"), batch.column("ranges").to_pylist())):
                content = text.as_py().encode()
                rows += [row] * len(wanted)
                out += [(r["first"], r["last"], r["anchor"], content[r["first"] : r["last"] + length]) for r in wanted]
            columns = [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            if out:
                doc = batch.column("doc").take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([doc, *columns], ["doc", "first", "last", "anchor", "covered"])

    wanted = stored(ranges.groupBy("doc").agg(F.collect_list(F.struct("first", "last", "anchor")).alias("ranges")), "contested-ranges")
    joined = identified(docs).join(wanted, "doc").select("doc", "text", "ranges")
    return joined.mapInArrow(cut, f"{DOC}, first bigint, last bigint, anchor bigint, covered binary")


def _names_of_rows(table: pa.Table | pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, offset and fully refined bucket of every string that the rows cover."""
    covered = table["covered"].to_pylist()
    sizes = np.array([len(c) for c in covered])
    names = buckets(np.frombuffer(b"".join(covered), np.uint8), length)
    counts = sizes - length + 1
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(np.arange(len(covered)), counts), within, names[np.repeat(np.cumsum(sizes) - sizes, counts) + within]


def _runs(table: pa.Table | pa.RecordBatch, row: np.ndarray, within: np.ndarray) -> pa.Table:
    """Consecutive offsets as runs: doc, first, last."""
    at = table["first"].to_numpy()[row] + within
    new = np.append(True, (np.diff(row) != 0) | (np.diff(at) != 1)) if len(at) else np.zeros(0, bool)
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(at))[: len(begin)] - 1
    doc = table["doc"].take(pa.array(row[begin], pa.int64()))
    return pa.table({"doc": doc, "first": pa.array(at[begin], pa.int64()), "last": pa.array(at[end], pa.int64())})


def _repeated_in_groups(ranges: DataFrame, length: int) -> DataFrame:
    """Runs of repeated strings among ranges whose anchors are all in one group."""

    def refine(table: pa.Table) -> pa.Table:
        row, within, names = _names_of_rows(table, length)
        _, place, count = np.unique(names, return_inverse=True, return_counts=True)
        repeated = count[place] > 1
        return _runs(table, row[repeated], within[repeated])

    groups = ranges.count() // RANGES_TOGETHER + 1
    return ranges.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups))).applyInArrow(refine, f"{DOC}, first bigint, last bigint")


def _repeated_in_crowds(ranges: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many different surroundings: one row per string, counted before the shuffle."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some = batch.slice(start, 1000)
                row, within, names = _names_of_rows(some, length)
                at = pa.array(some["first"].to_numpy()[row] + within)
                columns = [some["doc"].take(pa.array(row)), at, some["anchor"].take(pa.array(row)), pa.array(names.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "first", "anchor", "bucket"])

    strings = ranges.mapInArrow(explode, f"{DOC}, first bigint, anchor bigint, bucket bigint")
    repeated = strings.groupBy("anchor", "bucket").count().where("count > 1").drop("count")
    return strings.join(repeated, ["anchor", "bucket"], "left_semi").select("doc", "first", F.col("first").alias("last"))


def repeated_starts(docs: DataFrame, length: int) -> DataFrame:
    """doc, first, last: runs of offsets whose ``length``-byte string also starts elsewhere, in the same text or another.

    Every string holds an anchor that its content alone decides, so equal strings
    have equal anchors at equal places. Ranges of strings are first sorted into
    buckets by their anchor's short gram; a bucket of one is done. Ranges that agree
    in all they cover are repeated as a whole. Only one copy of each remaining range
    is refined to buckets of the full length.
    """
    ranges = stored(suffix_ranges(docs, length), "suffix-ranges")
    anchors = ranges.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    shared = stored(ranges.join(checked_broadcast(stored(anchors, "shared-anchors"), row_bytes=40), "anchor"), "shared-ranges")
    name = ["anchor", "name_a", "name_b"]
    one = F.struct("doc", "first", "last")
    names = stored(shared.groupBy(*name).agg(F.count("*").alias("n"), F.min(one).alias("one")), "range-names")
    copies = names.where("n > 1").select(*name)
    whole = shared.join(checked_broadcast(copies, row_bytes=60), name, "left_semi").select("doc", "first", "last")
    variants = names.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
    contested = names.join(checked_broadcast(stored(variants, "contested-anchors"), row_bytes=50), "anchor")
    contested = stored(contested.select("one.*", "anchor", "variants"), "contested")
    calm = _with_strings(docs, contested.where(F.col("variants") <= CROWD), length)
    found = whole.unionAll(_repeated_in_groups(stored(calm, "contested-strings"), length))
    crowded = contested.where(F.col("variants") > CROWD)
    if not crowded.isEmpty():
        found = found.unionAll(_repeated_in_crowds(stored(_with_strings(docs, crowded, length), "crowded-strings"), length))
    return found


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts anywhere else.

    Returns doc_id, kept (the remaining UTF-8 bytes), n_bytes, n_removed and n_spans
    (runs removed) for every row; null counts as empty. Repeats are judged on the
    input, so all copies lose them, repeated rows included. Matches never cross rows.
    """
    starts = repeated_starts(docs, length).groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("starts"))
    starts = stored(starts, "repeated-starts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text"), batch.column("starts").to_pylist()):
                content = text.as_py().encode()
                kept, end, removed, spans = [], 0, 0, 0
                for first, last in sorted((r["first"], r["last"]) for r in found or ()):
                    if first > end or not spans:
                        kept.append(content[end:first])
                        spans, removed, end = spans + 1, removed + last + length - first, last + length
                    elif last + length > end:
                        removed, end = removed + last + length - end, last + length
                rows.append((b"".join([*kept, content[end:]]), len(content), removed, spans))
            columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64(), pa.int64()))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    joined = identified(docs).join(starts, "doc", "left").select("doc_id", "text", "starts")
    return joined.mapInArrow(cut, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes or more that occur more than once in the corpus."""
    cut = remove_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
