"""Whitening against the eigenvectors of the covariance matrix. All vectors are made up."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from storeledger.llm import whitening

ROWS = "vec_id long, embedding array<float>, component string, x string"


def expected(rows, components=4):
    steps = {i: [math.floor(256 * float(np.float32(c))) for c in v] for i, v in rows}
    fit = np.array(sorted({tuple(v) for v in steps.values()}))
    sums = [int(s) for s in fit.sum(axis=0)]
    centred = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    far = {i: sum((len(fit) * c - s) ** 2 for c, s in zip(v, sums)) for i, v in steps.items()}
    mean = np.array([float(Fraction(s, len(fit))) for s in sums])
    return len(fit), far, {i: (np.array(v) - mean) @ vectors / np.sqrt(values) for i, v in steps.items()}, values


def made_rows(size=7, n=300):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0.1 * d, 1 / (d + 1)) for d in range(size)]) for i in range(n)]
    return rows + [(n + i, rows[3][1]) for i in range(n)]


def test_matches_eigenvectors(spark):
    rows = made_rows()
    broken = [(-1, None), (-2, [None] * 7), (-3, [math.nan] + [0.0] * 6), (-4, [math.inf] + [0.0] * 6)]
    table = spark.createDataFrame([(i, v, "clash", "clash") for i, v in rows + broken], ROWS).repartition(3)
    vectors = whitening.in_steps(table)
    fitted, error = whitening.fit_whitening(vectors)
    count, far, white, values = expected(rows)
    assert fitted.count == count == 300 and error < 1e-9
    assert np.allclose(fitted.variances, values, rtol=1e-10)
    found = whitening.whiten(vectors, fitted).collect()
    assert len(found) == 4 * len(rows)
    signs = {}
    for r in found:
        wanted = white[r["vec_id"]][r["component"] - 1]
        signs.setdefault(r["component"], math.copysign(1, wanted * r["whitened"]))
        assert r["deviation"] == far[r["vec_id"]]
        assert r["whitened"] * signs[r["component"]] == pytest.approx(wanted, abs=1e-9)


def test_equal_deviations_and_flat_dimensions(spark):
    rows = [(i, [s if d == at else 0.0 for d in range(6)]) for i, (at, s) in enumerate((d, s) for d in range(3) for s in (-1.0, 1.0))]
    fitted, error = whitening.fit_whitening(whitening.in_steps(spark.createDataFrame([(*r, "", "") for r in rows], ROWS)))
    assert len(fitted.variances) == 3 and error < 1e-9
    assert np.allclose(fitted.variances, 256**2 / 3)


def test_long_and_short_vectors_and_large_sums(spark):
    rows = [(1, [3e9, 1.0]), (2, [-3e9]), (None, [1.0, 2.0])]
    vectors = whitening.in_steps(spark.createDataFrame([(*r, "", "") for r in rows], ROWS))
    fitted, _ = whitening.fit_whitening(vectors)
    far = expected([(i, v + [0.0] * (2 - len(v))) for i, v in rows])[1]
    assert {r["vec_id"]: int(r["deviation"]) for r in whitening.whiten(vectors, fitted).collect()} == far


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])], [(1, [0.5, 0.5]), (2, [0.5, 0.5])]])
def test_nothing_to_whiten(spark, rows):
    assert whitening.fit_whitening(whitening.in_steps(spark.createDataFrame([(*r, "", "") for r in rows], ROWS)))[0] is None
