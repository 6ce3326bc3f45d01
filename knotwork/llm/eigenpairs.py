"""Matrix-free block Jacobi-Davidson solver for the largest eigenpairs of a symmetric matrix.

Each iteration extracts Ritz pairs from the search subspace (Rayleigh-Ritz) and locks those that have converged. The
rest expand the subspace with approximate solutions of their correction equations (Sleijpen and van der Vorst, 1996).
Each matrix product costs a pass over the data, so the equations are batched, one per column, to share products.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

LinearOperator = Callable[[np.ndarray], np.ndarray]
MAX_STEPS = 500
_TOLERANCE_FACTOR = 16
_MIN_SPARE_VECTORS = 4
_MAX_BLOCKS, _BLOCKS_AFTER_RESTART = 6, 3
_INNER_STEPS, _INNER_REDUCTION = 4, 0.01


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, with their unit eigenvectors as columns."""

    values: np.ndarray
    vectors: np.ndarray


def largest_eigenpairs(
    matmat: LinearOperator, dim: int, count: int, seed: int = 0
) -> Eigenpairs:
    """Compute the `count` largest eigenpairs of a positive semidefinite matrix, with residuals near machine precision.

    `matmat` multiplies the matrix by a block of column vectors.
    """
    rng = np.random.default_rng(seed)
    count = min(count, dim)
    block_size = min(dim, count + max(_MIN_SPARE_VECTORS, count // 2))
    locked_values = np.empty(0)
    locked_vectors = np.empty((dim, 0))
    basis = locked_vectors
    basis_products = locked_vectors
    corrections = locked_vectors
    for _ in range(MAX_STEPS):
        full_basis = np.hstack([locked_vectors, basis])
        num_new = min(
            max(block_size - len(locked_values), _MIN_SPARE_VECTORS),
            dim - full_basis.shape[1],
        )
        new_vectors = _expand_basis(corrections, full_basis, num_new, rng)
        ritz_values, basis, basis_products = _rayleigh_ritz(
            np.hstack([basis, new_vectors]),
            np.hstack([basis_products, matmat(new_vectors)]),
        )
        residuals = _project_out(
            basis_products - basis * ritz_values, np.hstack([locked_vectors, basis])
        )
        residual_norms = np.linalg.norm(residuals, axis=0)

        tolerance = (
            _TOLERANCE_FACTOR
            * np.sqrt(dim)
            * np.spacing(np.max(locked_values, initial=abs(ritz_values[0])))
        )
        num_converged = np.cumprod(residual_norms <= tolerance).sum()
        locked_values = np.append(locked_values, ritz_values[:num_converged])
        locked_vectors = np.hstack([locked_vectors, basis[:, :num_converged]])
        top_indices = np.argsort(-locked_values, kind="stable")[:count]
        # A pair can converge before a larger one is found, so check that no unconverged value exceeds those returned.
        if (
            len(top_indices) == count
            and ritz_values[num_converged:].max(initial=-np.inf)
            <= locked_values[top_indices[-1]] + tolerance
        ):
            return Eigenpairs(
                locked_values[top_indices], locked_vectors[:, top_indices]
            )

        active = slice(
            num_converged,
            num_converged + max(block_size - len(locked_values), _MIN_SPARE_VECTORS),
        )
        # Shift each Ritz value up by its residual norm so early iterations do not target a closer but smaller eigenvalue.
        shifts = (ritz_values + residual_norms)[active]
        deflation_basis = np.hstack([locked_vectors, basis[:, active]])
        corrections = _solve_correction_equation(
            matmat, residuals[:, active], shifts, deflation_basis
        )
        needs_restart = len(ritz_values) - num_converged >= _MAX_BLOCKS * block_size
        retained = slice(
            num_converged,
            (
                num_converged + _BLOCKS_AFTER_RESTART * block_size
                if needs_restart
                else None
            ),
        )
        basis = basis[:, retained]
        basis_products = basis_products[:, retained]
    raise ArithmeticError(f"The eigenpairs have not converged in {MAX_STEPS} steps")


def minres(
    matmat: LinearOperator, rhs: np.ndarray, max_steps: int, rtol: float
) -> np.ndarray:
    """Solve one symmetric system per column, for `max_steps` iterations or until all relative residuals reach `rtol`."""
    signed_residual_norms = initial_norms = np.linalg.norm(rhs, axis=0)
    vector = _safe_divide(rhs, initial_norms)
    solution = prev_vector = direction = prev_direction = np.zeros_like(rhs)
    off_diagonal = 0.0
    cosine = 1.0
    prev_cosine = 1.0
    sine = 0.0
    prev_sine = 0.0
    for _ in range(max_steps):
        if np.all(np.abs(signed_residual_norms) <= rtol * initial_norms):
            break
        product = matmat(vector)
        diagonal = np.einsum("ij,ij->j", vector, product)
        product = product - diagonal * vector - off_diagonal * prev_vector
        next_off_diagonal = np.linalg.norm(product, axis=0)

        # Givens rotations keep the Lanczos matrix triangular, so the solution is updated without storing a basis.
        rotated = cosine * diagonal - prev_cosine * sine * off_diagonal
        pivot = np.hypot(rotated, next_off_diagonal)
        superdiagonal = sine * diagonal + prev_cosine * cosine * off_diagonal
        next_direction = _safe_divide(
            vector
            - superdiagonal * direction
            - prev_sine * off_diagonal * prev_direction,
            pivot,
        )
        prev_cosine = cosine
        prev_sine = sine
        cosine = _safe_divide(rotated, pivot)
        sine = _safe_divide(next_off_diagonal, pivot)
        solution = solution + cosine * signed_residual_norms * next_direction
        signed_residual_norms = -sine * signed_residual_norms
        prev_direction = direction
        direction = next_direction
        prev_vector = vector
        vector = _safe_divide(product, next_off_diagonal)
        off_diagonal = next_off_diagonal
    return solution


def _solve_correction_equation(
    matmat: LinearOperator,
    residuals: np.ndarray,
    shifts: np.ndarray,
    deflation_basis: np.ndarray,
) -> np.ndarray:
    """Approximately solve P (A - shift) P t = -residual, where P projects out `deflation_basis`."""

    def apply_projected_operator(vectors: np.ndarray) -> np.ndarray:
        vectors = _project_out(vectors, deflation_basis)
        return _project_out(matmat(vectors) - shifts * vectors, deflation_basis)

    return minres(apply_projected_operator, -residuals, _INNER_STEPS, _INNER_REDUCTION)


def _rayleigh_ritz(
    basis: np.ndarray, basis_products: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    projection = basis.T @ basis_products
    ritz_values, rotation = np.linalg.eigh((projection + projection.T) / 2)
    return (
        ritz_values[::-1],
        basis @ rotation[:, ::-1],
        basis_products @ rotation[:, ::-1],
    )


def _expand_basis(
    candidates: np.ndarray, basis: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Return `count` orthonormal columns orthogonal to `basis`, built from `candidates` padded with random vectors."""
    vectors = np.hstack([candidates, rng.standard_normal((len(basis), count))])[
        :, :count
    ]
    # Householder QR yields orthogonal columns even when the candidates are linearly dependent on earlier columns.
    return np.linalg.qr(np.hstack([basis, vectors]))[0][:, basis.shape[1] :]


def _project_out(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    return numerators / np.where(denominators > 0, denominators, np.inf)
