"""Whitening against a plain eigenvalue decomposition. All vectors are made up for the tests."""

import numpy as np
import pytest

from fiscal_lens.llm.whitening import fit_whitening, identity_error, orthogonal_columns, pivoted_cholesky, whiten, whitening_report

SCHEMA = "vec_id long, embedding array<float>, whitened string, i int"


@pytest.mark.parametrize("d,rank", [(1, 1), (5, 5), (33, 33), (40, 7)])
def test_factor_and_rotation(d, rank):
    draw = np.random.default_rng(d)
    a = draw.normal(size=(d, rank)) * draw.lognormal(0, 2, rank)
    matrix = a @ a.T
    factor = pivoted_cholesky(matrix)
    assert factor.shape == (d, rank) and np.allclose(factor @ factor.T, matrix, atol=1e-12 * matrix.max())
    rotated = orthogonal_columns(factor)
    values = np.sort(np.square(rotated).sum(0))
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[-rank:], atol=1e-12 * matrix.max())


def vectors():
    draw = np.random.default_rng(4)
    return (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) + draw.normal(size=6)).astype(np.float32).tolist()


def test_report_equals_plain_computation(spark):
    good = vectors()
    odd = [None, [], [1.0, None] + [0.0] * 4, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    rows = [(i, v, "x", 1) for i, v in enumerate(good + [good[0]] * 40)] + [(None, v, None, None) for v in odd]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    report = whitening_report(df).toPandas()

    x = np.floor(64 * np.array(good + [good[0]] * 40, np.float32).astype(float)) + 1_000_000
    centred = x - x.mean(0)
    values, components = np.linalg.eigh(centred.T @ centred / len(x))
    values, components = values[::-1], components[:, ::-1]
    wide = report.pivot(index="vec_id", columns="component", values="whitened")
    assert wide.shape == (340, 6) and (report["n"] == 340).all()
    assert np.allclose(abs(wide.to_numpy()), abs(centred @ components / np.sqrt(values)), atol=1e-9)
    exact = [int(d) for d in np.square(340 * x.astype(np.int64) - x.sum(0).astype(np.int64)).sum(1)]
    assert report[report.component == 1].sort_values("vec_id").deviation.tolist() == exact
    assert np.allclose(report.groupby("component").explained.first(), values / values.sum(), rtol=1e-9)
    assert report.identity_error.max() < 1e-9
    assert whiten(df, fit_whitening(df)).columns == ["vec_id", "embedding", "i", "whitened", "whitened_deviation"]


def test_dependent_dimensions_and_no_vectors(spark):
    rows = [(i, [*v, v[0], 3.0], None, None) for i, v in enumerate(vectors())]
    df = spark.createDataFrame(rows, SCHEMA)
    fitted = fit_whitening(df, components=32)
    assert len(fitted.eigenvalues) == 6 and identity_error(df, fitted) < 1e-9
    assert len(fit_whitening(df, components=2).eigenvalues) == 2
    assert whitening_report(df.limit(0)).isEmpty() and whitening_report(df.limit(1)).isEmpty()
    far = spark.createDataFrame([(i, [1e9 * (i % 2)], None, None) for i in range(4)], SCHEMA)
    assert [r.deviation for r in whitening_report(far).collect()] == [None] * 4
