import numpy as np
import pytest
from pyspark.sql import functions as F

from floorline.llm.hard_negatives import Columns, best, hard_negatives
from floorline.llm.vectors import finite_vectors, fixed_point
from floorline.llm.whitening import spectral_components, squared_deviations, whitened_components

SCHEMA = "vec_id bigint, embedding array<float>, label int, length string, row string, vector string"


def table(spark, rows):
    """Rows with extra columns named like those the operators use."""
    return spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA).repartition(4)


def sample(n=400, length=12, seed=1):
    """Vectors around four labels' centres, with repeated vectors and unusable rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.2, (4, length))
    labels = np.where(rng.random(n) < 0.4, 0, rng.integers(0, 4, n))
    vectors = (centres[labels] + rng.normal(0, 0.3, (n, length))).astype(np.float32)
    vectors[1::40] = vectors[0]
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, labels))]
    nan, inf = float("nan"), float("inf")
    odd = [(None, [1.0] * length, 1), (900, None, 1), (901, [None] + [1.0] * (length - 1), 1), (902, [nan] * length, 1), (903, [inf] * length, 2), (904, [], 1)]
    return rows, odd


def test_eigenvectors_match_numpy():
    rng = np.random.default_rng(0)
    for values in (np.arange(1.0, 30), 2.0 ** -np.arange(40), np.repeat([5.0, 2.0], 6), np.zeros(3), np.array([4.0]), np.r_[rng.random(9), np.zeros(5)]):
        q, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
        a = q * values @ q.T
        found, vectors = spectral_components((a + a.T) / 2)
        assert np.allclose(found, np.sort(values)[::-1], atol=1e-13 * 30)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
        assert np.allclose(a @ vectors, vectors * found, atol=1e-12)


def test_whitening_far_from_the_origin(spark):
    rows, odd = sample()
    vectors = finite_vectors(table(spark, rows + odd + [(7, [1.0], 1)]))
    moved = vectors.select("vec_id", F.transform(fixed_point(F.col("embedding"), 64), lambda x: x + 10**9).alias("vector"))
    got = whitened_components(moved, components=5).toPandas()
    x = np.floor(np.array([v for _, v, _ in rows]).astype(np.float32).astype(float) * 64).astype(int)
    n, centred = len(x), x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    projected = got.pivot(index="vec_id", columns="component", values="whitened").sort_index().to_numpy()
    assert projected.shape == (n, 5)
    signs = np.sign((projected * want).sum(axis=0))
    assert np.allclose(projected, want * signs, atol=1e-9)
    deviations = got[got.component == 1].sort_values("vec_id").deviation.to_numpy()
    assert (deviations == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)).all()
    assert np.allclose(got[got.vec_id == 3].sort_values("component").explained, values[::-1][:5] / values.sum())
    assert (got.n == n).all() and got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9


def test_whitening_without_variance_or_rows(spark):
    flat = spark.createDataFrame([(1, [3, 5]), (2, [3, 7]), (2, [3, 7])], "vec_id bigint, vector array<bigint>")
    rows = sorted((r.vec_id, r.component, r.n, r.deviation, r.whitened is None) for r in whitened_components(flat).collect())
    assert rows == [(1, 1, 3, 16, False), (1, 2, 3, 16, True)] + [(2, 1, 3, 4, False)] * 2 + [(2, 2, 3, 4, True)] * 2
    assert {r.whitened for r in whitened_components(flat.limit(1)).collect()} == {None}
    assert whitened_components(flat.limit(0)).count() == 0


def test_deviations_beyond_a_long():
    assert squared_deviations(10**6, np.array([[3000], [10**6]]), np.array([0])).to_pylist() == [9 * 10**18, None]


def test_scan_reads_less_but_keeps_the_best():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-200, 200, (3000, 32))
    anchor = vectors[5] * (rng.random(32) < 0.4)
    scores = vectors @ anchor
    at, exact = Columns(vectors).scan(anchor, np.arange(3000), best(5))
    assert len(at) < 50 and (exact == scores[at]).all()
    assert set(np.flatnonzero(scores >= np.sort(scores)[-5])) <= set(at.tolist())


def plain_negatives(rows, every, count=5, least=80):
    kept = {i: (label, np.floor(np.array(v, np.float32).astype(float) * 256).astype(int)) for i, v, label in rows}
    out = set()
    for anchor in (i for i in kept if i % every == 0):
        label, vector = kept[anchor]
        scored = sorted(((-int(v @ vector), i, k) for i, (k, v) in kept.items() if i != anchor))
        for p, positive, _ in [s for s in scored if s[2] == label][:count]:
            inside = [s for s in scored if s[2] != label and least * -p <= 100 * -s[0] <= 100 * -p]
            out |= {(anchor, positive, rank + 1, i, -p, -s) for rank, (s, i, _) in enumerate(inside[:count])}
    return out


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    rows, odd = sample()
    want = plain_negatives(rows, 10)
    assert len(want) > 300
    data = table(spark, rows + odd + [(905, rows[0][1], None), (400, [5.0], 1)])
    assert {tuple(r) for r in hard_negatives(data, F.col("vec_id") % 10 == 0).collect()} == want
    # Many small tiles give the same rows.
    monkeypatch.setattr("floorline.llm.hard_negatives.TILE_ROWS", 30)
    monkeypatch.setattr("floorline.llm.hard_negatives.TILE_ANCHORS", 7)
    assert {tuple(r) for r in hard_negatives(data, F.col("vec_id") % 10 == 0).collect()} == want


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0], 1)], [(0, None, 1)]])
def test_hard_negatives_without_pairs(spark, rows):
    assert hard_negatives(table(spark, rows), F.col("vec_id") == 0).count() == 0


def test_repeated_ids_count_once(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.9, 0.0], 2), (2, [0.9, 0.0], 2), (3, [0.5, 0.0], 2)]
    found = hard_negatives(table(spark, rows), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 230 * 256)]
