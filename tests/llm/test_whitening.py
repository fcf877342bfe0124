"""Whitening against a direct decomposition of the covariance, on made-up vectors."""

import math

import numpy as np
import pytest

from pitwall.llm.spectrum import Spectrum
from pitwall.llm.whitening import fit_whitening, identity_error, whitened

SCHEMA = "vec_id long, vector array<double>, whitened int"  # the last one clashes with a result column
RANDOM = np.random.default_rng(7)


@pytest.mark.parametrize(
    "rows",
    [
        RANDOM.normal(size=(300, 12)) * np.linspace(1, 90, 12) + 1e5,
        np.repeat(RANDOM.normal(size=(5, 12)), 30, axis=0),
        RANDOM.integers(0, 2, (90, 12)) * 1.0,
        np.ones((40, 3)),
        RANDOM.normal(size=(1, 4)),
    ],
    ids=["varied", "repeated", "few values", "constant", "single"],
)
def test_spectrum_equals_direct_decomposition(rows):
    one, other = Spectrum(rows.shape[1]), Spectrum(rows.shape[1])
    for at in range(0, len(rows), 7):
        (one if at % 2 else other).add(rows[at : at + 7])
    one.merge(other)
    centred = rows - rows.mean(axis=0)
    scatter = centred.T @ centred
    assert one.n == len(rows)
    assert np.allclose(one.vectors * one.values @ one.vectors.T, scatter, atol=1e-9 * max(1, abs(scatter).max()))
    assert np.allclose(one.vectors.T @ one.vectors, np.eye(len(scatter)), atol=1e-9)


def test_whitening(spark):
    good = np.floor(RANDOM.normal(size=(400, 6)) @ RANDOM.normal(size=(6, 6)) * 50)
    good[:40] = good[0]
    odd = [None, [], [1.0], [math.nan] * 6, [None, *[1.0] * 5], [math.inf, *[1.0] * 5]]
    made = [(n, row, 0) for n, row in enumerate([*good.tolist(), *odd])]
    vectors = spark.createDataFrame(made, SCHEMA).repartition(5)
    model = fit_whitening(vectors, components=4)
    values, directions = np.linalg.eigh(np.cov(good.T, bias=True))
    assert model.n == 400 and model.sums.tolist() == good.sum(axis=0).tolist()
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-12) and np.isclose(model.total, values.sum())
    found = {row["row"].vec_id: row.whitened for row in whitened(vectors, model).collect()}
    expected = (good - good.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs([found[n] for n in range(400)]), np.abs(expected), atol=1e-9) and len(found) == 400
    assert identity_error(vectors, model) < 1e-10


def test_without_variation_or_rows(spark):
    same = spark.createDataFrame([(n, [1.0, 2.0], 0) for n in range(9)], SCHEMA)
    for vectors, count in ((same, 9), (same.limit(0), 0)):
        model = fit_whitening(vectors, components=4)
        assert [row.whitened for row in whitened(vectors, model).collect()] == [[]] * count
        assert identity_error(vectors, model) == 0
