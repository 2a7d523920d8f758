"""Whitening against numpy's eigenvectors of the whole covariance."""

import numpy as np
import pytest

from seaward.llm.whitening import fit_whitening, identity_error, whiten


def made_up_vectors(n, scales, offset, seed=0):
    draw = np.random.default_rng(seed)
    turned = np.linalg.qr(draw.normal(size=(len(scales), len(scales))))[0]
    return draw.normal(size=(n, len(scales))) * scales @ turned + offset


@pytest.mark.parametrize("whole", [True, False])
def test_components_match_the_covariance(spark, whole):
    x = made_up_vectors(3000, [900, 500, 300, 299, 40, 9, 3, 2, 1, 1], 100_000)
    x = np.floor(x).astype(int) if whole else x
    rows = [(i, v.tolist(), b"own") for i, v in enumerate(x)]
    kind = "long" if whole else "double"
    bad = [] if whole else [(9001, [float("nan")] * 10, b""), (9002, [float("inf")] + [0.0] * 9, b"")]
    bad += [(9003, None, b""), (9004, [None, *x[0].tolist()[1:]], b""), (9005, [], b"")]
    vectors = spark.createDataFrame(rows + bad, f"vec_id long, embedding array<{kind}>, whitened binary").repartition(5)
    fit = fit_whitening(vectors)
    values, sides = np.linalg.eigh(np.cov(x.T, bias=True))
    assert fit.n == 3000
    assert np.allclose(fit.variances, values[::-1][:8], rtol=1e-9)
    assert np.allclose(fit.total, values.sum(), rtol=1e-12)
    wanted = sides.T[::-1][:8]
    assert np.allclose(np.abs((fit.components * wanted).sum(axis=1)), 1, atol=1e-9)
    found = {r.vec_id: r.whitened for r in whiten(vectors, fit).collect()}
    assert found.keys() == set(range(3000))
    table = np.array([found[i] for i in range(3000)])
    assert np.abs(np.cov(table.T, bias=True) - np.eye(8)).max() < 1e-9
    assert identity_error(vectors, fit) < 1e-9
    assert np.allclose(table, (x - x.mean(axis=0)) @ (fit.components / np.sqrt(fit.variances)[:, None]).T, atol=1e-6)


def test_directions_without_variance_have_no_component(spark):
    base = made_up_vectors(200, [5, 1], 7, seed=1)
    x = np.column_stack([base, base.sum(axis=1), np.full(200, 3.0), base[:, 0]])
    rows = [(i % 150, v.tolist()) for i, v in enumerate(x)] + [(None, x[0].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    fit = fit_whitening(vectors)
    assert (fit.n, len(fit.variances)) == (201, 2)
    assert identity_error(vectors, fit) < 1e-9
    assert whiten(vectors, fit).count() == 201

    single = vectors.limit(1)
    fit = fit_whitening(single)
    assert len(fit.variances) == 0 and identity_error(single, fit) == 0
    assert [r.whitened for r in whiten(single, fit).collect()] == [[]]
    assert fit_whitening(vectors.limit(0)) is None
