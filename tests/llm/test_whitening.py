import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citelake.llm import queries
from citelake.llm.spectrum import TridiagonalEigensolver, leading_eigenpairs
from citelake.llm.whitening import Whitening, quantize_embeddings
from tests.llm.texts import with_dirty_records
from tests.support import (
    as_dicts,
    as_mapping,
    as_tuples,
    assert_same_rows,
    make_df,
    read_rows,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
EIGENVALUES = st.lists(
    st.sampled_from([0, 0, 1e-9, 1, 1, 1 + 1e-13, 1 + 1e-7, 2, 3, 50]),
    min_size=1,
    max_size=30,
)


def reference_whitening(vectors: dict, num_components: int = 4) -> list[dict]:
    valid_vectors = {
        i: v
        for i, v in vectors.items()
        if v is not None and all(c is not None and math.isfinite(c) for c in v)
    }
    dim = max(map(len, valid_vectors.values()))
    points = {
        i: (*(math.floor(256 * c) for c in v), *[0] * (dim - len(v)))
        for i, v in valid_vectors.items()
    }
    distinct_points = np.array(sorted(set(points.values())))
    covariance = np.cov(distinct_points.T, bias=True)
    eigenvalues, axes = np.linalg.eigh(covariance)
    axes = [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T]
    return [
        {
            "vec_id": vec_id,
            "component": component,
            "n": len(distinct_points),
            "deviation": int(
                (
                    (
                        len(distinct_points) * np.array(point)
                        - distinct_points.sum(axis=0)
                    )
                    ** 2
                ).sum()
            ),
            "whitened": float(
                (point - distinct_points.mean(axis=0))
                @ axes[-component]
                / math.sqrt(eigenvalues[-component])
            ),
            "explained": float(eigenvalues[-component] / covariance.trace()),
            "identity_error": 0.0,
        }
        for vec_id, point in points.items()
        for component in range(1, min(num_components, dim) + 1)
    ]


def run_query(spark, input_dir, vectors: dict) -> list[dict]:
    with_dirty_records(
        make_df(spark, EMBEDDINGS_SCHEMA, vectors.items())
    ).write.parquet(str(input_dir / "embeddings.parquet"))
    return as_dicts(queries.whitened_embeddings(spark, str(input_dir)))


@settings(deadline=None, max_examples=300)
@given(
    EIGENVALUES, st.booleans(), st.sampled_from([1e-20, 1, 1e30]), st.integers(0, 2**32)
)
def test_finds_eigenpairs_in_order_with_clustered_or_repeated_eigenvalues(
    true_eigenvalues, rotated, scale, seed
):
    dim = len(true_eigenvalues)
    basis = (
        np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))[0]
        if rotated
        else np.eye(dim)
    )
    matrix = basis * true_eigenvalues @ basis.T
    tolerance = 1e-11 * max(true_eigenvalues)
    eigenvalues, eigenvectors = leading_eigenpairs(matrix * scale, dim)
    assert np.allclose(
        eigenvalues / scale,
        sorted(true_eigenvalues, reverse=True),
        rtol=0,
        atol=tolerance,
    )
    assert np.allclose(
        matrix @ eigenvectors,
        eigenvectors * eigenvalues / scale,
        rtol=0,
        atol=tolerance,
    )
    assert np.allclose(eigenvectors.T @ eigenvectors, np.eye(dim), rtol=0, atol=1e-12)


def test_eigenvalue_counts_verify_index_and_solver_converges_quickly(monkeypatch):
    covariance = np.cov(np.random.default_rng(0).standard_normal((64, 500))) / 10
    solver = TridiagonalEigensolver(covariance)
    eigenvalues = np.linalg.eigvalsh(covariance)[::-1]
    assert [
        solver.count_above(shift) for shift in (eigenvalues[:-1] + eigenvalues[1:]) / 2
    ] == list(range(1, 64))
    assert [k for k in range(1, 65) if solver.is_number(eigenvalues[2], k)] == [3]
    low, high = solver.isolate(3)
    assert eigenvalues[3] <= low < eigenvalues[2] <= high < eigenvalues[1]

    solve_calls, original_solve = [], np.linalg.solve
    monkeypatch.setattr(
        np.linalg, "solve", lambda *args: solve_calls.append(1) or original_solve(*args)
    )
    assert np.allclose(
        leading_eigenpairs(covariance, 16)[0], eigenvalues[:16], rtol=1e-13
    )
    assert len(solve_calls) <= 6 * 16


def test_handles_edge_case_rows_duplicates_and_large_mean(spark, tmp_path):
    samples = np.random.default_rng(1).standard_normal((60, 6)) * [9, 7, 5, 3, 2, 1] + [
        30_000,
        0,
        0,
        0,
        0,
        0,
    ]
    vectors = dict(enumerate(samples.astype(np.float32).tolist()))
    vectors |= dict.fromkeys(range(100, 200), vectors[0]) | {
        -(2**63): [30_000.0, -0.0],
        2**63 - 1: [30_001.5],
    }
    vectors |= {
        -1: None,
        -2: [1.0, None],
        -3: [math.nan],
        -4: [math.inf, 1.0],
        -5: [-math.inf] * 9,
    }
    assert_same_rows(run_query(spark, tmp_path, vectors), reference_whitening(vectors))


def test_query_matches_dense_eigendecomposition(spark, dirty_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(dirty_dir, "embeddings")
    }
    assert_same_rows(
        queries.whitened_embeddings(spark, dirty_dir), reference_whitening(vectors)
    )


@pytest.mark.parametrize(
    "vectors, expected",
    [
        ({}, []),
        ({1: None, 2: []}, []),
        (
            {1: [0.5], 2: [0.501]},
            [(1, 1, 1, 0, 0.0, 0.0, 0.0), (2, 1, 1, 0, 0.0, 0.0, 0.0)],
        ),
        (
            {1: [3e38], 2: [-3e38]},
            [(1, 1, 2, None, 1.0, 1.0, 0.0), (2, 1, 2, None, -1.0, 1.0, 0.0)],
        ),
    ],
)
def test_handles_empty_input_zero_variance_and_extreme_values(
    spark, tmp_path, vectors, expected
):
    assert as_tuples(run_query(spark, tmp_path, vectors)) == expected


def test_fitted_model_transforms_unseen_points(spark):
    model = Whitening.fit(
        quantize_embeddings(
            make_df(spark, EMBEDDINGS_SCHEMA, [(1, [0.0, 5.0]), (2, [2.0, 5.0])])
        )
    )
    unseen_df = quantize_embeddings(
        make_df(spark, EMBEDDINGS_SCHEMA, [(3, [4.0, 9.0, 7.0]), (4, [])])
    )
    whitened = as_mapping(model.transform(unseen_df), "vec_id", "whitened")
    assert whitened == {3: pytest.approx([3, 0]), 4: pytest.approx([-1, 0])}
