import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from knotwork.llm import jobs
from knotwork.llm.eigenpairs import largest_eigenpairs, minres
from knotwork.llm.whitening import WhiteningModel
from tests.llm.corpus import write_tables
from tests.support.tables import create_df, records, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
SPECTRA = {
    "nearly flat": np.linspace(1, 0.9, 400),
    "steep": 0.5 ** np.arange(120),
    "repeated": np.repeat([5.0, 3.0, 1.0], [3, 40, 157]),
    "of low rank": np.append([4.0, 2.0, 1.0], np.zeros(97)),
    "with an outlier": np.append(1e6, np.linspace(2, 1, 299)),
    "tiny": np.array([2.0, 1.0]),
}


def make_symmetric_matrix(eigenvalues: np.ndarray) -> np.ndarray:
    rotation = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigenvalues), len(eigenvalues)))
    )[0]
    return rotation * eigenvalues @ rotation.T


def test_minres_solves_batched_indefinite_systems():
    matrix = make_symmetric_matrix(np.arange(1.0, 13))
    shifts = np.array([0.0, 4.5, 20.0])
    rhs = np.random.default_rng(2).standard_normal((12, 3)) * [1, 1, 0]
    solutions = minres(
        lambda columns: matrix @ columns - shifts * columns, rhs, 30, 1e-13
    )
    assert matrix @ solutions - shifts * solutions == pytest.approx(rhs, abs=1e-11)


@pytest.mark.parametrize("spectrum", SPECTRA.values(), ids=SPECTRA)
def test_largest_eigenpairs_reach_double_precision_with_small_block_size(spectrum):
    matrix = make_symmetric_matrix(spectrum)
    block_sizes = []

    def matmul(columns: np.ndarray) -> np.ndarray:
        block_sizes.append(columns.shape[1])
        return matrix @ columns

    values, vectors = largest_eigenpairs(matmul, len(spectrum), 8)
    assert values == pytest.approx(spectrum[:8], rel=0, abs=1e-13 * spectrum[0])
    assert (
        np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max()
        < 2e-13 * spectrum[0]
    )
    assert vectors.T @ vectors == pytest.approx(np.eye(len(values)), abs=1e-13)
    assert max(block_sizes) <= 12 and len(block_sizes) < 200


def test_whitening_matches_dense_decomposition_with_large_mean(spark):
    rng = np.random.default_rng(3)
    samples = np.round(
        rng.standard_normal((300, 40)) @ rng.standard_normal((40, 40)) * 8
    )
    valid_rows = list(enumerate((samples + 10**12).tolist()))
    duplicates = [(1000 + i, valid_rows[0][1]) for i in range(150)] + [
        valid_rows[1],
        (None, valid_rows[2][1]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [math.nan] * 40,
        [math.inf] + [0.0] * 39,
        [None] * 40,
    ]
    df = create_df(
        spark,
        VECTORS_SCHEMA,
        *valid_rows,
        *duplicates,
        *[(-1, vector) for vector in invalid_vectors]
    ).repartition(3)
    df = df.withColumns(
        {
            name: F.lit("mine")
            for name in ("whitened", "row", "size", "count", "odd.name")
        }
    )
    model = WhiteningModel.fit(df, 5)

    centred = samples - samples.mean(axis=0)
    variances, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / 300)
    )
    signs = np.sign(np.einsum("ij,ij->j", eigenvectors[:, :5], model.components))
    expected = centred @ eigenvectors[:, :5] * signs / np.sqrt(variances[:5])
    assert (model.row_count, model.totals.tolist()) == (
        300,
        (samples + 10**12).sum(axis=0).tolist(),
    )
    assert model.explained == pytest.approx(variances[:5] / variances.sum(), rel=1e-12)
    assert 0 < model.identity_error < 1e-12

    whitened = records(model.transform(df))
    assert len(whitened) == 458 and {row["odd.name"] for row in whitened} == {"mine"}
    for row in whitened:
        sample_idx = (
            2
            if row["vec_id"] is None
            else 0 if row["vec_id"] >= 1000 else row["vec_id"]
        )
        assert row["whitened"] == (
            None if sample_idx < 0 else pytest.approx(expected[sample_idx], abs=1e-10)
        )


def test_fit_can_count_duplicates_and_drops_zero_variance_components(spark):
    collinear_df = create_df(
        spark, VECTORS_SCHEMA, *[(1, [0.0, 0.0, 7.0])] * 3, (2, [3.0, 4.0, 7.0])
    )
    model = WhiteningModel.fit(collinear_df, distinct=False)
    assert model.variances == pytest.approx([25 * 3 / 16]) and model.components.T[
        0
    ] == pytest.approx([0.6, 0.8, 0])


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, None)], [(1, None)]), ([(1, [2.0, 3.0])], [(1, [])])],
)
def test_job_handles_zero_variance_input(spark, tmp_path, rows, expected):
    input_dir = write_tables(
        tmp_path, embeddings=create_df(spark, VECTORS_SCHEMA, *rows)
    )
    assert collect_sorted_tuples(jobs.whitened_embeddings(spark, input_dir)) == expected
