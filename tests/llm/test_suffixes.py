import hashlib

import pytest
from corpus import frame, texts
from floorline.llm import suffixes
from floorline.llm.suffixes import remove_repeats, repeated_passages


def plain(docs, length):
    seen = {}
    for row, (_, text) in enumerate(docs):
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            seen.setdefault(data[i : i + length], []).append((row, i))
    gone = [set() for _ in docs]
    for places in seen.values():
        if len(places) > 1:
            for row, i in places:
                gone[row].update(range(i, i + length))
    out = []
    for (doc_id, text), g in zip(docs, gone):
        data = (text or "").encode()
        kept = bytes(b for i, b in enumerate(data) if i not in g)
        out.append((doc_id, kept, len(data), len(g), sum(i - 1 not in g for i in g)))
    return out


def rows(df):
    return sorted((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in df.collect())


@pytest.mark.parametrize("length,crowd,together", [(40, 2000, 4000), (40, 1, 3), (7, 2, 10)])
def test_matches_plain_search(spark, monkeypatch, length, crowd, together):
    monkeypatch.setattr(suffixes, "CROWD", crowd)
    monkeypatch.setattr(suffixes, "RANGES_TOGETHER", together)
    values = texts(n=30) + ["ab" * 60, "ab" * 25 + "c", "x" * 90]
    ids = [3 * i for i in range(len(values))]
    assert rows(remove_repeats(frame(spark, values, ids), length)) == sorted(plain(list(zip(ids, values)), length))


def test_repeated_rows_and_empty_table(spark):
    got = remove_repeats(frame(spark, ["a longer text", "a longer text", "other", "a longer text"], [1, 1, 1, None]), 10).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept)) for r in got) == [(0, b""), (1, b""), (1, b""), (1, b"other")]
    assert remove_repeats(frame(spark, []), 10).count() == 0


def test_whole_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    want = {(i, n, g, s, hashlib.sha256(k).hexdigest()) for i, k, n, g, s in plain(docs, 400)}
    assert {tuple(r) for r in repeated_passages(spark, folder).collect()} == want
