import numpy as np
import pytest

from tallymill.llm import queries
from tallymill.llm.symmetric_eigen import leading_eigenpairs, tridiagonalize
from tallymill.llm.whitening import WhiteningModel, deduplicate_vectors
from tallymill.runtime import arrays
from tallymill.runtime.sizes import ResultTooLargeError
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents_df,
    read_sample_rows,
)
from tests.support import INF, NAN, assert_same_rows, write_table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INVALID_ROWS = [(901, None), (902, [1.0, None]), (903, [NAN, 1.0]), (904, [1.0, -INF])]
SPECTRA = {
    "spread out": np.linspace(-3, 9, 40),
    "tied": [7, 7, 7, 7, 3, 3, 1, 1, 1, 0, 0],
    "nearly tied": 1 + 1e-13 * np.arange(30),
    "steeply falling": 10.0 ** -np.arange(25),
    "huge": [3e150, 2e150, 1e150],
    "zero": [0, 0, 0],
    "single": [5],
}


def make_matrix_with_spectrum(eigenvalues, rotated):
    n = len(eigenvalues)
    basis = (
        np.linalg.qr(np.random.default_rng(0).normal(size=(n, n)))[0]
        if rotated
        else np.eye(n)
    )
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


def reference_whitening(rows):
    """Yield the expected whitening query rows, using exact integer arithmetic and NumPy's eigendecomposition."""
    valid_rows = [
        (vec_id, vec)
        for vec_id, vec in rows
        if vec is not None and None not in vec and np.isfinite(vec).all()
    ]
    n_dims = max(len(vec) for _, vec in valid_rows)
    quantized = np.floor(
        256 * np.array([vec + [0] * (n_dims - len(vec)) for _, vec in valid_rows])
    ).astype(np.int64)
    distinct = np.unique(quantized, axis=0)
    n = len(distinct)
    totals = distinct.astype(object).sum(axis=0)
    eigvals, eigvecs = np.linalg.eigh(np.cov(distinct.T, bias=True))
    for component, (eigval, eigvec) in enumerate(
        zip(eigvals[:-5:-1], eigvecs.T[:-5:-1], strict=True), 1
    ):
        direction = eigvec * np.sign(eigvec[np.abs(eigvec).argmax()]) / np.sqrt(eigval)
        for (vec_id, _), vec in zip(valid_rows, quantized, strict=True):
            scaled = n * vec.astype(object) - totals
            yield vec_id, component, n, (scaled**2).sum(), scaled.astype(
                float
            ) / n @ direction, eigval / eigvals.sum(), 0.0


@pytest.mark.parametrize("rotated", [True, False])
@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_to_double_precision(name, rotated):
    matrix = make_matrix_with_spectrum(SPECTRA[name], rotated)
    eigvals, eigvecs = leading_eigenpairs(matrix, 100)
    tolerance = 1e-13 * np.abs(SPECTRA[name]).max()
    assert np.abs(eigvals - np.sort(SPECTRA[name])[::-1]).max() <= tolerance
    assert np.abs(matrix @ eigvecs - eigvecs * eigvals).max() <= tolerance
    assert np.abs(eigvecs.T @ eigvecs - np.eye(len(eigvals))).max() < 1e-12


def test_sturm_sequence_counts_eigenvalues_below_each_bound():
    tridiagonal, _ = tridiagonalize(
        make_matrix_with_spectrum([1, 2, 2, 5, 8], rotated=True)
    )
    assert list(tridiagonal.count_below(np.array([0, 1.5, 2.1, 7, 9]))) == [
        0,
        1,
        3,
        4,
        5,
    ]


def test_whitened_embeddings_match_full_eigendecomposition(spark, small_dir):
    expected = reference_whitening(
        read_sample_rows(small_dir, "embeddings", "vec_id", "embedding")
    )
    assert_same_rows(queries.whitened_embeddings(spark, small_dir), expected)


def test_handles_large_mean_with_duplicate_short_and_invalid_vectors(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(40, 6)) * [5, 4, 3, 2, 1, 0] + [1e5, 0, 0, 0, 0, 0]
    ).tolist()
    rows = [
        *enumerate(vectors),
        *[(7, vectors[7])] * 20,
        (None, vectors[3]),
        (50, vectors[0][:2]),
        *INVALID_ROWS,
    ]
    write_table(tmp_path, "embeddings", rows, VECTOR_SCHEMA)
    assert_same_rows(
        queries.whitened_embeddings(spark, str(tmp_path)), reference_whitening(rows)
    )


def test_deviation_is_null_on_long_overflow_and_zero_variance_components_are_dropped(
    spark, tmp_path
):
    write_table(
        tmp_path,
        "embeddings",
        [(1, [1e30, 1.0, 0.0]), (2, [-1e30, 1.0, 0.0])],
        VECTOR_SCHEMA,
    )
    expected = [(1, 1, 2, None, 1.0, 1.0, 0.0), (2, 1, 2, None, -1.0, 1.0, 0.0)]
    assert_same_rows(queries.whitened_embeddings(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "rows", [[], INVALID_ROWS, [(1, [])], [(1, [0.1, 0.7]), (2, [0.1, 0.7])]]
)
def test_fewer_than_two_distinct_vectors_yield_no_components(spark, tmp_path, rows):
    write_table(tmp_path, "embeddings", rows, VECTOR_SCHEMA)
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_rounding_error_in_mean_of_identical_vectors_is_not_treated_as_variance(spark):
    assert (
        WhiteningModel.fit(
            make_documents_df(spark, [(1, [0.1, 0.7])] * 777, VECTOR_SCHEMA), 2
        ).explained
        == []
    )


def test_whitens_tied_components_and_saved_model_transforms_new_rows(spark, results):
    unit_rows = [(1, (sign * axis).tolist()) for sign in (1, -1) for axis in np.eye(3)]
    vectors_df = make_documents_df(
        spark, [*unit_rows, *unit_rows[:2], *INVALID_ROWS], VECTOR_SCHEMA
    )
    WhiteningModel.fit(deduplicate_vectors(vectors_df), 5).save(results)
    model = WhiteningModel.load(results)
    assert model.n == 6 and np.allclose(model.explained, [1 / 3] * 3)
    assert (
        model.identity_error(deduplicate_vectors(vectors_df))
        < 1e-12
        < 0.1
        < model.identity_error(vectors_df)
    )

    rows = model.transform(
        make_documents_df(
            spark, [(1, [1.0]), (2, [0.0, 1.0, 0.0, 9.0]), *INVALID_ROWS], VECTOR_SCHEMA
        )
    ).collect()
    assert_extra_columns_preserved(rows)
    norms = [
        (row.vec_id, row.whitened and float(np.linalg.norm(row.whitened)))
        for row in rows
    ]
    assert_same_rows(
        norms,
        [(1, 3**0.5), (2, 3**0.5), *((vec_id, None) for vec_id, _ in INVALID_ROWS)],
    )


def test_shuffle_aggregated_covariance_matches_numpy_eigenvalues(spark, monkeypatch):
    matrix = np.random.default_rng(2).normal(size=(300, 150)) * np.linspace(1, 3, 150)
    vectors_df = make_documents_df(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    monkeypatch.setattr(arrays, "_MAX_COLLECTED_NUMBERS", 0)
    assert np.allclose(
        WhiteningModel.fit(vectors_df, 9).variances,
        np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[:-10:-1],
    )
    with pytest.raises(ResultTooLargeError):
        WhiteningModel.fit(vectors_df, 9, max_dimensions=149)
