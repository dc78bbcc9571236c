"""FEAST contour-integration eigensolver for symmetric matrices (Polizzi, 2009).

Sylvester's law of inertia gives the number of eigenvalues above a shift without computing them. It is used to
split the top of the spectrum, at wide gaps, into intervals with known eigenvalue counts. For each interval,
quadrature of the resolvent around it projects a block of vectors onto its eigenspace, and Rayleigh-Ritz
extracts the eigenpairs. Intervals are independent, so each can run as a separate task.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BISECTION_STEPS = 56
_MAX_REFINEMENTS = 50
_PANEL_SIZE = 48
# Relative to the largest eigenvalue. Closer eigenvalues stay in one interval, and smaller ones are treated as zero.
_MIN_EIGENVALUE_GAP = 1e-12
_RESIDUAL_TOLERANCE = 1e-14


class SpectralInterval(NamedTuple):
    """An interval containing ``size`` eigenvalues; ``above`` is the number of eigenvalues greater than ``high``."""

    low: float
    high: float
    above: int
    size: int


class InertiaCounter:
    """Counts eigenvalues from the pivot signs of a shifted LDL factorization."""

    def __init__(self, matrix: np.ndarray) -> None:
        # Householder tridiagonalization preserves the inertia and lets each count run in linear time.
        submatrix = matrix.astype(float)
        self._diagonal = []
        self._couplings = [0.0]
        while len(submatrix):
            submatrix = self._reduce_panel(submatrix)

    def above(self, shifts: np.ndarray) -> np.ndarray:
        """Return the number of eigenvalues greater than each shift."""
        pivots = np.ones(len(shifts))
        num_positive = np.zeros(len(shifts), dtype=int)
        with np.errstate(over="ignore"):
            for diagonal, off_diagonal in zip(self._diagonal, self._couplings):
                pivots = diagonal - shifts - off_diagonal * (off_diagonal / pivots)
                pivots[pivots == 0] = -np.finfo(float).tiny
                num_positive += pivots > 0
        return num_positive

    def _reduce_panel(self, submatrix: np.ndarray) -> np.ndarray:
        """Tridiagonalize the leading columns and return the trailing submatrix, updated with one matrix product."""
        steps = min(_PANEL_SIZE, len(submatrix))
        reflectors, updates = np.zeros((2, steps, len(submatrix)))
        for step in range(steps):
            reflector = (
                submatrix[step]
                - reflectors[:, step] @ updates
                - updates[:, step] @ reflectors
            )
            self._diagonal.append(reflector[step])
            reflector[: step + 1] = 0
            self._couplings.append(norm := np.linalg.norm(reflector))
            if norm:
                reflector[step + 1] += np.copysign(norm, reflector[step + 1])
                reflector /= np.linalg.norm(reflector)
                product = (
                    submatrix @ reflector
                    - (updates @ reflector) @ reflectors
                    - (reflectors @ reflector) @ updates
                )
                reflectors[step], updates[step] = reflector, 2 * (
                    product - (reflector @ product) * reflector
                )
        trailing_update = reflectors[:, steps:].T @ updates[:, steps:]
        return submatrix[steps:, steps:] - (trailing_update + trailing_update.T)


def find_top_intervals(
    matrix: np.ndarray, num_eigenvalues: int, per_interval: int
) -> list[SpectralInterval]:
    """Return adjacent intervals, highest first, covering at least the top ``num_eigenvalues`` nonzero eigenvalues.

    ``matrix`` must be positive semi-definite. Each interval holds about ``per_interval`` eigenvalues, or a whole cluster.
    """
    if not (trace := float(np.trace(matrix))) > 0:
        return []
    inertia = InertiaCounter(matrix)
    ranks = np.arange(len(matrix))
    lower_bounds = np.zeros(len(matrix))
    width = 2 * trace
    for _ in range(_BISECTION_STEPS):
        width /= 2
        lower_bounds += width * (inertia.above(lower_bounds + width) > ranks)
    gaps = lower_bounds - np.append(lower_bounds[1:], 0)
    split_indices = np.flatnonzero(gaps > _MIN_EIGENVALUE_GAP * lower_bounds[0])

    boundaries = [lower_bounds[0] + gaps[split_indices[0]] / 2]
    num_covered = 0
    while num_covered < num_eigenvalues and len(
        split_indices := split_indices[split_indices >= num_covered]
    ):
        candidates = split_indices[split_indices < num_covered + per_interval][
            -max(per_interval // 2, 1) :
        ]
        split = (
            candidates[gaps[candidates].argmax()]
            if len(candidates)
            else split_indices[0]
        )
        boundaries.append(lower_bounds[split] - gaps[split] / 2)
        num_covered = split + 1
    num_above = inertia.above(np.array(boundaries)).tolist()
    return [
        SpectralInterval(
            boundaries[i + 1],
            boundaries[i],
            num_above[i],
            num_above[i + 1] - num_above[i],
        )
        for i in range(len(boundaries) - 1)
    ]


def compute_eigenpairs(
    matrix: np.ndarray, interval: SpectralInterval, nodes: int = 8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interval's eigenvalues, descending, and unit eigenvectors as rows with the largest-magnitude entry positive.

    Raises ``ArithmeticError`` unless the number of converged eigenpairs matches the inertia count.
    """
    low, high, num_above, size = interval
    rng = np.random.default_rng(num_above)
    scale = np.linalg.norm(matrix)
    basis = rng.standard_normal((len(matrix), min(len(matrix), 2 * size + 4)))
    for _ in range(_MAX_REFINEMENTS):
        basis = np.linalg.qr(contour_projection(matrix, low, high, basis, nodes)).Q
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ rotation
        residuals = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        converged = (
            (low < values)
            & (values < high)
            & (residuals <= _RESIDUAL_TOLERANCE * scale)
        )
        if converged.sum() == size:
            vectors = basis.T[converged][::-1]
            signs = np.sign(vectors[np.arange(size), np.abs(vectors).argmax(axis=1)])
            return values[converged][::-1], vectors * signs[:, None]
        # Grow the subspace: a cluster just outside the contour slows convergence until the basis can span it.
        num_extra_vectors = min(len(matrix) - basis.shape[1], basis.shape[1] // 4)
        basis = np.c_[basis, rng.standard_normal((len(matrix), num_extra_vectors))]
    raise ArithmeticError(
        f"Found {converged.sum()} of the {size} eigenvalues between {low} and {high}"
    )


def contour_projection(
    matrix: np.ndarray, low: float, high: float, block: np.ndarray, nodes: int
) -> np.ndarray:
    """Approximate the projection of ``block`` onto the eigenspace of the interval from ``low`` to ``high``.

    Uses Gauss-Legendre quadrature on the upper half of the circle through the interval's endpoints; the lower
    half is its complex conjugate.
    """
    centre = (low + high) / 2
    radius = (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(nodes)
    offsets = radius * np.exp(0.5j * np.pi * (1 + points))
    identity = np.eye(len(matrix))
    solutions = (
        np.linalg.solve((centre + offset) * identity - matrix, block)
        for offset in offsets
    )
    return sum(
        weight / 2 * (offset * solution).real
        for weight, offset, solution in zip(weights, offsets, solutions)
    )
