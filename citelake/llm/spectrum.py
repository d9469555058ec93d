"""Leading eigenpairs of a covariance matrix, computed by spectrum slicing (Parlett, 1998).

By Sylvester's law of inertia, the number of positive pivots in the LDL^T factorization of a shifted matrix
equals the number of eigenvalues above the shift. Bisection on that count isolates one eigenvalue, Rayleigh
quotient iteration converges to it cubically, and two more counts verify that it has the requested rank.

The matrix is first reduced to tridiagonal form. This preserves the counts, and the factorization then
runs in linear time and is stable without pivoting.
"""

from contextlib import suppress

import numpy as np

_EPSILON = np.finfo(float).eps
_MAX_ITERATIONS = 200


def leading_eigenpairs(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues in descending order, and their unit eigenvectors as columns.

    Each vector's largest-magnitude entry is positive. Repeated eigenvalues get an orthonormal basis of
    their eigenspace, and eigenvalues within rounding error of zero are returned as zero.
    """
    scale = np.abs(covariance).sum(axis=1).max(initial=0) or 1.0
    solver = TridiagonalEigensolver(covariance / scale)
    values, vectors = np.zeros(k), np.zeros((len(covariance), k))
    for i in range(k):
        values[i], vectors[:, i] = solver.eigenpair(i + 1, vectors[:, :i])
    vectors = solver.basis @ vectors
    signs = [np.sign(vector[np.abs(vector).argmax()]) for vector in vectors.T]
    return np.where(values > solver.resolution, values * scale, 0.0), vectors * signs


class TridiagonalEigensolver:
    """Eigensolver for a symmetric matrix with eigenvalues between -1 and 1.

    Works in the orthonormal ``basis`` that makes the matrix tridiagonal. Eigenvalues closer than
    ``resolution`` are treated as equal.
    """

    def __init__(self, matrix: np.ndarray):
        self._matrix, self.basis = _tridiagonalize(matrix)
        self._rows = list(
            zip(
                np.diag(self._matrix).tolist(),
                [0.0, *(np.diag(self._matrix, 1) ** 2).tolist()],
            )
        )
        self._tolerance = _EPSILON * np.sqrt(len(matrix))
        self.resolution = 2 * _MAX_ITERATIONS * self._tolerance

    def count_above(self, shift: float) -> int:
        """Count the eigenvalues above ``shift``: the positive entries of D in ``matrix - shift * I = L D L^T``."""
        n_positive, pivot = 0, 1.0
        for diagonal, off_diagonal_squared in self._rows:
            pivot = (diagonal - shift - off_diagonal_squared / pivot) or -(_EPSILON**2)
            n_positive += pivot > 0
        return n_positive

    def is_number(self, value: float, rank: int) -> bool:
        """Check that ``value`` is the ``rank``-th largest eigenvalue (1-based), using the counts on either side."""
        return (
            self.count_above(value + self.resolution)
            < rank
            <= self.count_above(value - self.resolution)
        )

    def isolate(self, rank: int) -> tuple[float, float]:
        """Return an interval containing only the ``rank``-th largest eigenvalue and any that are equal to it."""
        low, high = -2.0, 2.0
        while (
            self.count_above(low) - self.count_above(high) > 1
            and high - low > self._tolerance
        ):
            low, high = self._halve(low, high, rank)
        return low, high

    def eigenpair(
        self, rank: int, prev_vectors: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the ``rank``-th largest eigenvalue and a unit eigenvector orthogonal to ``prev_vectors``' columns.

        A Rayleigh quotient outside the interval is converging to another eigenvalue, so the iteration then
        restarts from the midpoint. The interval is bisected at every step, which guarantees convergence.
        """
        (low, high), rng = self.isolate(rank), np.random.default_rng(rank)
        identity = np.eye(len(self._matrix))
        in_bounds = False

        def deflate(direction: np.ndarray) -> np.ndarray:
            return direction - prev_vectors @ (prev_vectors.T @ direction)

        for step in range(1, _MAX_ITERATIONS):
            if not in_bounds:
                value = (low + high) / 2
                vector = deflate(rng.standard_normal(len(identity)))
            # Shifting by an exact eigenvalue makes the system singular, so perturb by about one rounding error.
            with suppress(np.linalg.LinAlgError):
                vector = np.linalg.solve(
                    self._matrix - (value + _EPSILON * rng.uniform(1, 4)) * identity,
                    vector,
                )
            vector = deflate(deflate(vector))
            vector /= np.linalg.norm(vector)
            value = float(vector @ self._matrix @ vector)
            residual = np.linalg.norm(deflate(self._matrix @ vector - value * vector))
            # If eigenvalues differ only by rounding, previous vectors may contain a component of the target vector.
            tolerance = step * self._tolerance
            in_bounds = low - tolerance <= value <= high + tolerance
            if in_bounds and residual <= tolerance and self.is_number(value, rank):
                return value, vector
            low, high = self._halve(low, high, rank)
        raise ArithmeticError(f"eigenvalue {rank} could not be certified")

    def _halve(self, low: float, high: float, rank: int) -> tuple[float, float]:
        midpoint = (low + high) / 2
        return (
            (midpoint, high) if self.count_above(midpoint) >= rank else (low, midpoint)
        )


def _tridiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return tridiagonal ``T`` and orthogonal ``Q`` with ``matrix = Q T Q^T``, using Householder reflections."""
    reduced = matrix.astype(float)
    basis = np.eye(len(matrix))
    for start in range(1, len(matrix) - 1):
        reflector = reduced[start:, start - 1].copy()
        if (norm := np.linalg.norm(reflector)) > _EPSILON**2:
            reflector[0] += np.copysign(norm, reflector[0])
            reflector /= np.linalg.norm(reflector)
            for submatrix in (
                reduced[start:, start - 1 :],
                reduced.T[start:, start - 1 :],
                basis.T[start:],
            ):
                submatrix -= 2 * np.outer(reflector, reflector @ submatrix)
    subdiagonal = np.triu(np.tril(reduced, -1), -1)
    return np.diag(np.diag(reduced)) + subdiagonal + subdiagonal.T, basis
