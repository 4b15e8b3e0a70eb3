import hashlib
import re

import pytest
from corpus import frame, texts
from floorline.llm import decontamination
from floorline.llm.decontamination import benchmark_decontamination, contamination, find_test_phrases


def words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain(docs, items, size=13):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = {}
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if items := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= items
        out[doc_id] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    return out


def got(df):
    return {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"]), r.contaminated) for r in df.collect()}


@pytest.fixture
def items():
    values = [t for t in texts() if t]
    return [(1, values[5]), (20, values[6][:80]), (3, "one"), (4, ""), (5, None), (6, "never seen words here"), (7, values[5][10:90].upper())]


@pytest.mark.parametrize("block_bytes,segment_words", [(8 << 20, 4_000_000), (200, 300)])
def test_matches_plain_search(spark, items, monkeypatch, block_bytes, segment_words):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "SEGMENT_WORDS", segment_words)
    values = texts()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = plain(list(zip(range(0, 3 * len(values), 3), values)), items)
    assert got(contamination(frame(spark, values), benchmark)) == want


def test_proximity_and_spans(spark):
    item = "alpha beta gamma delta epsilon"
    docs = frame(spark, ["x " + item, "alpha beta so gamma delta epsilon", "epsilon delta gamma beta alpha", None])
    benchmark = spark.createDataFrame([("q", item)], "item_id string, text string")
    found = {r.doc_id: r for r in find_test_phrases(docs, benchmark, slop=1).collect()}
    assert [(s.start, s.end) for s in found[0].spans] == [(1, 6)]
    assert (found[0]["items"], found[3].near_items, found[6].near_items) == (["q"], ["q"], [])


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert got(contamination(frame(spark, ["a b"]), none)) == {0: (2, 0, [], False)}
    one = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "item_id long, text string")
    rows = contamination(frame(spark, ["a b c", "a b c", "c"], [1, 1, None]), one).collect()
    assert sorted((r.doc_id or 0, r.n_hit, r["items"]) for r in rows) == [(0, 1, []), (1, 3, ["1"]), (1, 3, ["1"])]
    assert contamination(frame(spark, []), one).count() == 0


def test_whole_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs, items = ([tuple(r)[:2] for r in spark.read.parquet(f"{folder}/{t}.parquet").collect()] for t in ("documents", "benchmark"))
    want = {
        i: (n, h, len(f), hashlib.sha256(",".join(f).encode()).hexdigest(), c) for i, (n, h, f, c) in plain(docs, items).items()
    }
    rows = benchmark_decontamination(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in rows} == want
    assert sum(c for *_, c in want.values()) > 0
