import math
from fractions import Fraction

import pytest
from corpus import frame
from floorline.llm import mixing
from floorline.llm.mixing import mix_sources


def placed(df):
    return sorted(((r.slot, r.place, r.source, r.block, r.row.doc_id) for r in df.collect()), key=lambda r: r[:2])


@pytest.mark.parametrize("ranked", [20_000, 50])
def test_less_than_one_block_of_deviation(spark, monkeypatch, ranked):
    monkeypatch.setattr(mixing, "RANKED_TOGETHER", ranked)
    monkeypatch.setattr(mixing, "UNNAMED_SHARE", 1 / 20)
    sources = ["a"] * 600 + ["b"] * 150 + ["c"] * 90 + [None] * 7
    rows = placed(mix_sources(frame(spark, ["t"] * len(sources), sources=sources), {"a": 0.5, "b": 0.3, "c": 0.2}, block=3))
    assert sorted(r[4] for r in rows) == [3 * i for i in range(len(sources))]
    slots = {}
    for slot, place, source, block, _ in rows:
        assert slots.setdefault(slot, (source, block)) == (source, block)
    assert sorted(slots) == list(range(len(slots)))
    assert len(slots) == 200 + 50 + 30 + 3
    quota = {"a": 10, "b": 6, "c": 4, None: 1}
    done = dict.fromkeys(quota, 0)
    for slot in range(3 * 21):
        done[slots[slot][0]] += 1
        for source, share in quota.items():
            assert abs(done[source] - (slot + 1) * share / 21) < 1
    assert all(block == sum(s == source for s, _ in [slots[i] for i in range(slot)]) for slot, (source, block) in slots.items())


def test_rest_goes_on_when_a_source_ends(spark):
    rows = placed(mix_sources(frame(spark, ["t"] * 50, sources=["a"] * 40 + ["b"] * 10), {"a": 1, "b": 1}, block=1))
    first = [r[2] for r in rows[:20]]
    assert first.count("b") == 10 and all(abs(first[:n].count("b") - n / 2) < 1 for n in range(20))


def targets(sizes, weights):
    """Each source's exact target after every slot, served steadily until it runs out."""
    had, left = [Fraction(0)] * len(sizes), Fraction(1)
    while True:
        active = [i for i, n in enumerate(sizes) if had[i] < n]
        if not active:
            return
        total = sum(weights[i] for i in active)
        rate = {i: weights[i] / total for i in active}
        step = min(left, *((sizes[i] - had[i]) / rate[i] for i in active))
        for i in active:
            had[i] += rate[i] * step
        left -= step
        if not left:
            yield list(had)
            left = Fraction(1)


@pytest.mark.parametrize(
    "sizes,weights",
    [
        ([2000, 1000], [Fraction(2, 3), Fraction(1, 3)]),
        ([3000, 5, 400], [Fraction(899, 1000), Fraction(1, 1000), Fraction(1, 10)]),
        ([25, 700, 90], [Fraction(1, 4), Fraction(1, 4), Fraction(1, 2)]),
        ([3, 9, 4], [Fraction(1, 10), Fraction(3, 10), Fraction(6, 10)]),
        ([4 + i % 3 for i in range(40)], [Fraction(100 + i % 7) for i in range(40)]),
    ],
)
def test_deviation_from_the_given_weights(spark, monkeypatch, sizes, weights):
    monkeypatch.setattr(mixing, "SLOTS_TOGETHER", 1000)
    names = [f"s{i:03d}" for i in range(len(sizes))]
    sources = [name for name, n in zip(names, sizes) for _ in range(n)]
    rows = placed(mix_sources(frame(spark, ["t"] * len(sources), sources=sources), dict(zip(names, map(float, weights))), block=1))
    assert [r[0] for r in rows] == list(range(len(sources)))
    done = dict.fromkeys(names, 0)
    for (_, _, source, block, _), target in zip(rows, targets(sizes, weights), strict=True):
        assert block == done[source]
        done[source] += 1
        assert all(abs(n - t) < 1 for n, t in zip(done.values(), target))


def test_repeated_and_missing_ids_and_empty_table(spark):
    rows = placed(mix_sources(frame(spark, ["t"] * 5, [None, None, 1, 1, 2], sources=["a", "a", None, None, "b"])))
    assert len(rows) == 5 and math.isfinite(rows[-1][0])
    assert mix_sources(frame(spark, [])).count() == 0
