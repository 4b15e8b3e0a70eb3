import random

import numpy as np
import pytest
import xxhash
from corpus import frame, texts
from floorline.llm import simhash as module
from floorline.llm.simhash import BitPlanes, connected_components, fingerprint_links, near_duplicates, simhash, simhash_near_dedup


def plain_fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(docs, radius=3):
    prints = {i: plain_fingerprint(t) for i, t in docs}
    label = dict.fromkeys(prints)
    for i in sorted(prints):
        if label[i] is None:
            label[i], todo = i, [i]
            while todo:
                a = todo.pop()
                for b in prints:
                    if label[b] is None and (prints[a] ^ prints[b]).bit_count() <= radius:
                        label[b] = i
                        todo.append(b)
    return {i: (format(prints[i], "016x"), label[i]) for i in prints}


def test_fingerprint():
    for text in texts():
        assert simhash(text, 3) & (1 << 64) - 1 == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_planes(radius):
    rng = np.random.default_rng(1)
    near = rng.integers(0, 1 << 63, 1, np.uint64) ^ (np.uint64(1) << rng.integers(0, 64, (130, 4), np.uint64)).sum(axis=1, dtype=np.uint64)
    a, b = BitPlanes(near).within(near[:70], radius)
    want = {(i, j) for i in range(70) for j in range(130) if int(near[i] ^ near[j]).bit_count() <= radius}
    assert set(zip(a.tolist(), b.tolist())) == want


def test_blocks_are_abandoned_once_all_distances_exceed_the_radius():
    far = np.random.default_rng(3).integers(0, 1 << 64, 60, np.uint64)
    block = BitPlanes(far)
    block.planes = block.planes[:32]  # reading any further plane would fail
    assert all(len(found) == 0 for found in block.within(far, 3, own=np.arange(60)))
    with pytest.raises(IndexError):
        block.within(far, 3)


@pytest.mark.parametrize("tile", [512, 8])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, tile):
    monkeypatch.setattr(module, "TILE", tile)
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(60)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for c in centres for _ in range(12)} | {0, (1 << 64) - 1}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long").repartition(4))
    pairs = [tuple(r) for r in links.collect()]
    assert groups(pairs) == groups([(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3])


def groups(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    found = {}
    for x in list(parent):
        found.setdefault(find(x), set()).add(x)
    return {frozenset(g) for g in found.values()}


def test_components_of_long_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    rows = connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()
    assert {(r.node, r.component) for r in rows} == {(i, 0) for i in range(1, 41)} | {(i, 100) for i in range(101, 160)}


def test_near_duplicates(spark):
    values = texts()
    want = plain_components(list(zip(range(0, 3 * len(values), 3), values)))
    got = {r.doc_id: (format(r.fingerprint & (1 << 64) - 1, "016x"), r.component_id) for r in near_duplicates(frame(spark, values)).collect()}
    assert got == want


def test_missing_ids_and_empty_table(spark):
    rows = near_duplicates(frame(spark, ["a b c d", "a b c d", "q r s t u", None], [None, 4, None, 1])).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in rows) == [("1", "1"), ("4", "4"), ("None", "4"), ("None", "None")]
    assert near_duplicates(frame(spark, [])).count() == 0


def test_whole_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_near_dedup(spark, folder).collect()} == plain_components(docs)
