"""Benchmark decontamination with a positional inverted index of the training documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorline.llm.common import identified, read_table, stored, string_sha256

#: Bytes that are part of a word once A-Z is lower-cased: digits, a-z and all of UTF-8's multi-byte sequences.
WORD_BYTES = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20 for c in range(256)
)
#: Words in one index segment, unless a single document is longer.
SEGMENT_WORDS = 4_000_000
#: Unused positions between two documents of a segment; matches cannot reach across.
DOCUMENT_GAP = 64
#: Benchmark text searched in one pass; a larger benchmark is searched block by block.
BLOCK_BYTES = 4 << 20
#: Size up to which the benchmark's distinct words are sent to all tasks; beyond it every word is indexed.
VOCABULARY_BYTES = 64 << 20
#: Match candidates looked at together.
CANDIDATES = 2_000_000


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class TestPhrases:
    """The windows of a block of benchmark items, as term numbers."""

    __test__ = False

    def __init__(self, items: list[tuple[str | None, str | None]], size: int):
        self.terms: dict[bytes, int] = {}
        self.items = [item for item, _ in items]
        rows, lengths, owners = [], [], []
        for owner, (_, text) in enumerate(items):
            numbers = [self.terms.setdefault(w, len(self.terms)) for w in words(text)]
            for start in range(max(1, len(numbers) - size + 1) if numbers else 0):
                window = numbers[start : start + size]
                rows.append(window + [-1] * (size - len(window)))
                lengths.append(len(window))
                owners.append(owner)
        self.windows = np.array(rows, np.int32).reshape(-1, size)
        self.lengths, self.owners = np.array(lengths, np.int64), np.array(owners, np.int64)

    def order_by_rarity(self, frequency: dict[bytes, int]) -> None:
        """Sort each window's offsets from its rarest term in the corpus to its most frequent."""
        counts = np.array([frequency.get(t, 0) for t in self.terms] + [np.iinfo(np.int64).max], np.int64)
        self.offsets = np.argsort(counts[self.windows], axis=1, kind="stable").astype(np.int16)


def vocabulary_of(texts: DataFrame) -> list[bytes] | None:
    """The distinct words of a column of texts; None if they are too many to be sent to every task."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = {term for text in batch.column(0) for term in words(text.as_py())}
            yield pa.RecordBatch.from_arrays([pa.array(list(terms), pa.binary())], ["term"])

    terms = stored(texts.mapInArrow(split, "term binary").distinct(), "benchmark-words")
    size = terms.agg(F.sum(F.octet_length("term") + 100)).first()[0] or 0
    return [bytes(row.term) for row in terms.toLocalIterator()] if size <= VOCABULARY_BYTES else None


def build_index(docs: DataFrame, terms: list[bytes] | None) -> DataFrame:
    """Positional postings of ``terms`` (None: of all words) in every document, stored as a table.

    A row holds one term's ascending positions in one segment, as 32-bit gaps; the
    row without a term lists the segment's documents with their first position and
    length. Terms that no test item has cannot be part of a match and get no postings.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(terms)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, number = _numbering(vocabulary.value)
        part, segment = TaskContext.get().partitionId(), 0
        listed, found, size = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text")):
                tokens = words(text.as_py())
                listed.append({"doc": doc, "start": size, "n_words": len(tokens)})
                known = np.fromiter(number(tokens), np.int32, len(tokens))
                places = np.flatnonzero(known >= 0)
                found.append((known[places], places + size))
                size += len(tokens) + DOCUMENT_GAP
                if size >= SEGMENT_WORDS:
                    yield _segment(part << 32 | segment, listed, found, list(numbers))
                    listed, found, size, segment = [], [], 0, segment + 1
                    numbers, number = _numbering(vocabulary.value)
        if listed:
            yield _segment(part << 32 | segment, listed, found, list(numbers))

    return stored(identified(docs).select("doc", "text").mapInArrow(index, INDEX_SCHEMA), "positional-index")


def _numbering(terms: list[bytes] | None) -> tuple[dict[bytes, int], Callable[[list[bytes]], Iterator[int]]]:
    """Numbers of the given terms, -1 for others; or of all terms, each numbered when it first occurs."""
    if terms is None:
        numbers: dict[bytes, int] = defaultdict(lambda: len(numbers))
        return numbers, lambda tokens: map(numbers.__getitem__, tokens)
    known = {term: i for i, term in enumerate(terms)}
    return known, lambda tokens: map(known.get, tokens, repeat(-1))


DOC_TYPE = pa.struct([("doc_id", pa.int64()), ("text_hash", pa.int64())])
INDEX_SCHEMA = (
    "segment bigint, term binary, n bigint, gaps binary, "
    "documents array<struct<doc: struct<doc_id: bigint, text_hash: bigint>, start: bigint, n_words: bigint>>"
)


def _segment(segment: int, listed: list[dict], found: list[tuple], vocabulary: list[bytes]) -> pa.RecordBatch:
    terms, places = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
    order = np.argsort(terms, kind="stable")
    terms, places = terms[order], places[order]
    starts = np.flatnonzero(np.diff(terms, prepend=-1))
    ends = np.append(starts[1:], len(terms))
    gaps = [np.diff(places[a:b], prepend=0).astype("<u4").tobytes() for a, b in zip(starts, ends)]
    documents = pa.list_(pa.struct([("doc", DOC_TYPE), ("start", pa.int64()), ("n_words", pa.int64())]))
    return pa.RecordBatch.from_arrays(
        [
            pa.array([segment] * (len(gaps) + 1), pa.int64()),
            pa.array([vocabulary[terms[a]] for a in starts] + [None], pa.binary()),
            pa.array([*(ends - starts).tolist(), None], pa.int64()),
            pa.array([*gaps, None], pa.binary()),
            pa.array([None] * len(gaps) + [listed], documents),
        ],
        ["segment", "term", "n", "gaps", "documents"],
    )


class SegmentPostings:
    """One segment's postings as a single ascending list of (term, position) keys."""

    def __init__(self, table: pa.Table, phrases: TestPhrases):
        named = table.filter(pc.is_valid(table["term"]))
        numbers = [phrases.terms.get(t, -1) for t in named["term"].to_pylist()]
        lists = sorted((n, np.cumsum(np.frombuffer(g, "<u4"), dtype=np.int64)) for n, g in zip(numbers, named["gaps"].to_pylist()) if n >= 0)
        self.counts = np.zeros(len(phrases.terms) + 1, np.int64)
        for number, places in lists:
            self.counts[number] = len(places)
        self.begins = np.cumsum(self.counts) - self.counts
        self.places = np.concatenate([p for _, p in lists]) if lists else np.zeros(0, np.int64)
        self.keys = np.concatenate([(n << 40) + p for n, p in lists]) if lists else np.zeros(0, np.int64)

    def near(self, terms: np.ndarray, places: np.ndarray, slop: int) -> np.ndarray:
        """Whether each term occurs at most ``slop`` positions from its place."""
        at = np.searchsorted(self.keys, (terms << 40) + np.maximum(places - slop, 0))
        found = at < len(self.keys)
        found[found] = self.keys[at[found]] <= ((terms << 40) + places + slop)[found]
        return found

    def matches(self, phrases: TestPhrases, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Windows that occur and where they start: offset-adjusted lists intersected from the rarest term on."""
        rarest = phrases.windows[np.arange(len(phrases.windows)), phrases.offsets[:, 0]]
        counts = self.counts[rarest]
        alive = np.flatnonzero(counts)
        batches = np.cumsum(counts[alive]) // CANDIDATES
        windows, starts = [], []
        for some in np.split(alive, np.flatnonzero(np.diff(batches)) + 1):
            n = counts[some]
            window = np.repeat(some, n)
            within = np.arange(len(window)) - np.repeat(np.cumsum(n) - n, n)
            start = self.places[np.repeat(self.begins[rarest[some]], n) + within] - phrases.offsets[window, 0]
            for k in range(1, phrases.windows.shape[1]):
                offset = phrases.offsets[window, k]
                term = phrases.windows[window, offset].astype(np.int64)
                kept = (term < 0) | self.near(term, start + offset, slop)
                window, start = window[kept], start[kept]
            windows.append(window)
            starts.append(start)
        return np.concatenate([np.zeros(0, np.int64), *windows]), np.concatenate([np.zeros(0, np.int64), *starts])


MATCH_SCHEMA = (
    "doc struct<doc_id: bigint, text_hash: bigint>, segment bigint, start bigint, n_words bigint, "
    "items array<string>, near_items array<string>, "
    "spans array<struct<start: bigint, end: bigint>>"
)


def _segment_search(spark: SparkSession, phrases: TestPhrases, slop: int) -> Callable[[pa.Table], pa.Table]:
    sent = spark.sparkContext.broadcast(phrases)

    def search(table: pa.Table) -> pa.Table:
        return _search_segment(table, sent.value, slop)

    return search


def _search_segment(table: pa.Table, phrases: TestPhrases, slop: int) -> pa.Table:
    postings = SegmentPostings(table, phrases)
    listed = next(d for d in table["documents"].to_pylist() if d is not None)
    firsts = np.array([d["start"] for d in listed])
    window, start = postings.matches(phrases, 0)
    size = listed[-1]["start"] + listed[-1]["n_words"] + 1
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, start, 1)
    np.add.at(change, start + phrases.lengths[window], -1)
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
    spans: dict[int, list] = {}
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        at = int(np.searchsorted(firsts, a, "right")) - 1
        first = listed[at]["start"]
        spans.setdefault(at, []).append({"start": a - first, "end": b - first})
    exact = _items_by_document(phrases, window, start, firsts)
    near = _items_by_document(phrases, *postings.matches(phrases, slop), firsts) if slop else exact
    rows = [
        {
            "doc": d["doc"],
            "segment": table["segment"][0].as_py(),
            "start": d["start"],
            "n_words": d["n_words"],
            "items": sorted(exact.get(at, ())),
            "near_items": sorted(near.get(at, set()) - exact.get(at, set())),
            "spans": spans.get(at, []),
        }
        for at, d in enumerate(listed)
    ]
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    ints, names = [("doc", DOC_TYPE), *((n, pa.int64()) for n in ("segment", "start", "n_words"))], pa.list_(pa.string())
    return pa.Table.from_pylist(rows, pa.schema([*ints, ("items", names), ("near_items", names), ("spans", spans_type)]))


def _items_by_document(phrases: TestPhrases, window: np.ndarray, start: np.ndarray, firsts: np.ndarray) -> dict[int, set[str]]:
    documents = np.searchsorted(firsts, start + phrases.offsets[window, 0], "right") - 1
    pairs = np.unique(np.stack([documents, phrases.owners[window]]), axis=1)
    found: dict[int, set[str]] = {}
    for at, owner in pairs.T.tolist():
        if phrases.items[owner] is not None:
            found.setdefault(at, set()).add(phrases.items[owner])
    return found


def find_test_phrases(docs: DataFrame, benchmark: DataFrame, window: int = 13, slop: int = 2) -> DataFrame:
    """Benchmark items whose wording occurs in each training document.

    An item's windows are its runs of ``window`` consecutive words (a shorter item is
    one window). Returns for every row of ``docs``: doc (its identity by id and text), doc_id, n_words, items (ids with a
    window that occurs word for word), near_items (ids with a window whose words all
    occur at most ``slop`` places from their own, but none word for word), and spans
    (merged word ranges covered by exact windows, end exclusive).

    A null or empty text has no words and no matches; an item without an id is
    matched and shown in spans only. An empty benchmark matches nothing. The index is
    built and stored once per call, in segments of bounded size; a very large benchmark is
    searched in blocks of bounded size against it.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    index = build_index(docs, vocabulary_of(items.select("text")))
    counts = stored(index.where("term is not null").groupBy("term").agg(F.sum("n").alias("n")), "word-counts")
    results = None
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        phrases = TestPhrases([(r.item, r.text) for r in some.toLocalIterator()], window)
        phrases.order_by_rarity({term: r.n for r in counts.toLocalIterator() if (term := bytes(r.term)) in phrases.terms})
        found = index.groupBy("segment").applyInArrow(_segment_search(spark, phrases, slop), MATCH_SCHEMA)
        results = found if results is None else results.unionAll(found)
    if blocks > 1:
        results = results.groupBy("doc", "segment", "start", "n_words").agg(
            *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("items", "near_items", "spans")]
        )
    return results.select("doc", "doc.doc_id", "n_words", "items", F.array_except("near_items", "items").alias("near_items"), "spans")


def hit_words(spans: str = "spans"):
    """Distinct words covered by a list of spans that may overlap."""
    ordered = F.array_sort(spans)
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))

    def add(state, span):
        new = F.greatest(span["end"] - F.greatest(state["end"], span["start"]), F.lit(0).cast("long"))
        return F.struct((state["n"] + new).alias("n"), F.greatest(state["end"], span["end"]).alias("end"))

    return F.aggregate(ordered, start, add, lambda state: state["n"])


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``find_test_phrases`` with n_hit (words inside exact windows) and contaminated: at least 5 % of a document's words."""
    found = find_test_phrases(docs, benchmark).withColumn("n_hit", hit_words())
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document's wording comes from benchmark items, and from which."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        string_sha256(F.array_join("items", ",")).alias("items_sha256"),
        "contaminated",
        "near_items",
    )
