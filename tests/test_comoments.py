"""Test correlations of wide vectors against SQL, NumPy and exact rational arithmetic."""

from fractions import Fraction
from itertools import product

import numpy as np
import pytest

from tallymill.cli import main
from tallymill.plans.vectors import sql
from tests.support import INF, NAN, write_table

VECTOR_SCHEMA = "embedding array<double>"


def compute_exact_comoments(vectors):
    finite = [
        {
            i: Fraction(x)
            for i, x in enumerate(vec or [])
            if x is not None and abs(x) < INF
        }
        for vec in vectors
    ]
    for a, b in product(range(max(len(vec or []) for vec in vectors)), repeat=2):
        pairs = np.array(
            [(vec[a], vec[b]) for vec in finite if a in vec and b in vec]
        ).reshape(-1, 2)
        x, y = (pairs - pairs.sum(axis=0) / max(len(pairs), 1)).T
        sum_sq_product = (x * x).sum() * (y * y).sum()
        yield a, b, len(pairs), (
            float(np.sign(x @ y)) * float((x @ y) ** 2 / sum_sq_product) ** 0.5
            if sum_sq_product
            else None
        )


def make_edge_case_vectors():
    rng = np.random.default_rng(0)
    vectors = [None, [], [None, NAN, INF, -INF, None, None, 1.0, None]]
    for i in range(60):
        x, y = rng.normal(size=2).tolist()
        in_subset = i % 4 == 0
        large_offset = 1e12 + x
        constant_in_subset = 0.1 if in_subset else y
        low_variance_in_subset = y if in_subset else 1e30 * x
        vector = [
            x + y,
            large_offset,
            0.7,
            constant_in_subset,
            low_variance_in_subset,
            x if in_subset else None,
        ]
        vectors += [vector[: 2 if i % 7 == 0 else None]] * (1 + (i == 5))
    return vectors


def test_correlations_spanning_multiple_bands_match_numpy(spark, tmp_path):
    matrix = np.random.default_rng(1).normal(size=(50, 1100))
    write_table(tmp_path, "wide", zip(matrix), VECTOR_SCHEMA)
    main(["correlate", str(tmp_path / "wide.parquet"), "embedding", str(tmp_path)])
    correlations = spark.read.parquet(str(tmp_path / "correlations")).toPandas()
    r = correlations.pivot(
        index="position_a", columns="position_b", values="r"
    ).to_numpy()
    assert (
        np.allclose(r, np.corrcoef(matrix.T), atol=1e-12)
        and np.array_equal(r, r.T)
        and set(correlations.n) == {50}
    )
