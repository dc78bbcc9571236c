"""Gibbs sampling of seating arrangements in the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the table count of each dish, so arrangements with
equal counts are marginalised out, which gives generalised Stirling numbers. Given one auxiliary gamma variable
per restaurant (its *openness*), the dishes are conditionally independent and can be sampled on any executor.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Stirling numbers are computed by recurrence up to this many customers per dish, and by contour integration above it.
# Both methods sample from the same exact distribution.
MAX_TABULATED_CUSTOMERS = 512

# Trapezoidal rule parameters for a hyperbolic contour through the saddle point, in units of the saddle width.
_STEP, _BEND, _NEGLIGIBLE = 0.1, 0.4, 1e-14
# Tangents are approximated by secants over a small fraction of the standard deviation, then shifted up by more
# than the curve can exceed the secant, so they remain upper bounds.
_SPREAD_PER_BASE, _LIFT = 10, 0.01


@dataclass(frozen=True)
class RestaurantParams:
    """Pitman-Yor parameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength above 0"
            )

    def draw_openness(self, tables: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample each restaurant's auxiliary weight for new tables, with mean ``strength + discount * tables``."""
        return self.discount * rng.gamma(self.strength / self.discount + tables)

    def draw_tables(
        self,
        customers: np.ndarray,
        new_table_weight: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample the table count of each dish, reseating all of its ``customers`` in one step.

        ``new_table_weight`` is the restaurant's openness times the parent's probability of the dish. The
        probability of ``t`` tables is proportional to ``S(customers, t) * new_table_weight ** t``.
        """
        tables = np.ones(len(customers), dtype=np.int64)
        log_weight = np.broadcast_to(
            np.log(np.maximum(new_table_weight, np.finfo(float).tiny)), customers.shape
        )
        stirling = self._stirling_table(
            min(int(customers.max(initial=1)), MAX_TABULATED_CUSTOMERS)
        )
        for bucket_max in 2 ** np.arange(1, MAX_TABULATED_CUSTOMERS.bit_length()):
            dishes = np.flatnonzero(
                (customers > bucket_max // 2) & (customers <= bucket_max)
            )
            weights = stirling[1 : bucket_max + 1].take(customers[dishes], axis=1)
            weights += np.arange(len(weights))[:, None] * log_weight[dishes]
            weights = np.exp(weights - weights.max(axis=0)).cumsum(axis=0)
            tables[dishes] += (weights < rng.random(len(dishes)) * weights[-1]).sum(
                axis=0
            )
        is_large = customers > MAX_TABULATED_CUSTOMERS
        tables[is_large] = self._draw_many(
            customers[is_large], log_weight[is_large], rng
        )
        return tables

    def draw_mass(
        self,
        discounted_counts: np.ndarray,
        new_table_weight: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample each dish's unnormalised probability mass in the restaurant's own distribution.

        ``discounted_counts`` is the dish's customer count minus the discount for each table. The mass of
        unoccupied tables is approximated by a gamma variable with the same mean and variance.
        """
        one_minus_discount = 1 - self.discount
        return rng.gamma(discounted_counts) + one_minus_discount * rng.gamma(
            new_table_weight / one_minus_discount, size=np.shape(discounted_counts)
        )

    def _stirling_table(self, max_customers: int) -> np.ndarray:
        """Return a lookup table of log generalised Stirling numbers, indexed by ``[tables, customers]``."""
        log_weights = np.full((max_customers + 1, max_customers + 1), -np.inf)
        log_weights[1, 1] = 0
        for n in range(1, max_customers):
            previous = log_weights[1 : n + 1, n]
            log_weights[1 : n + 1, n + 1] = previous + np.log(
                n - self.discount * np.arange(1, n + 1)
            )
            log_weights[2 : n + 2, n + 1] = np.logaddexp(
                log_weights[2 : n + 2, n + 1], previous
            )
        return log_weights

    def log_stirling(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Compute ``log(S(customers, tables) / (customers - 1)!)`` for any counts using Cauchy's integral formula.

        With ``g = (1 - (1 - z) ** d) / d``, the ratio is the coefficient of ``z ** (customers - 1)`` in
        ``g' * g ** (tables - 1)``, divided by ``(tables - 1)!``.
        """
        d = self.discount
        one_minus_d = 1 - self.discount
        shape = tables.shape
        customers, tables = np.broadcast_to(customers, shape).ravel(), tables.ravel()

        def dlog_g(log_1mz: np.ndarray) -> np.ndarray:
            return -d * np.exp(-one_minus_d * log_1mz) / np.expm1(d * log_1mz)

        def saddle_equation(log_z: np.ndarray, log_1mz: np.ndarray) -> np.ndarray:
            return (
                customers * np.exp(-log_z)
                - one_minus_d * np.exp(-log_1mz)
                - (tables - 1) * dlog_g(log_1mz)
            )

        def log_integrand(
            offset: np.ndarray, idx: np.ndarray | slice = slice(None)
        ) -> np.ndarray:
            shifted_log_z = log_z[idx] + _complex_log1p(offset / z[idx])
            shifted_log_1mz = log_1mz[idx] + _complex_log1p(-offset / one_minus_z[idx])
            return (
                (tables[idx] - 1) * np.log(-np.expm1(d * shifted_log_1mz) / d)
                - one_minus_d * shifted_log_1mz
                - customers[idx] * shifted_log_z
            )

        log_z, log_1mz = _find_decreasing_root(saddle_equation, len(tables))
        z, one_minus_z = np.exp(log_z), np.exp(log_1mz)
        curvature = (
            (tables - 1)
            * dlog_g(log_1mz)
            * (one_minus_d / one_minus_z - dlog_g(log_1mz))
        )
        width = (
            np.maximum(curvature + customers / z**2 + 1 / one_minus_z**2, 1 / z**2)
            ** -0.5
        )
        # Bend the contour towards the side where the integrand grows faster, as the steepest descent path does.
        bend = np.copysign(
            _BEND, (log_integrand(width / 2) - log_integrand(-width / 2)).real
        )
        log_peak = log_integrand(0 * z).real
        integral = np.zeros(len(z))
        active = np.arange(len(z))
        node = _STEP / 2
        while len(active):
            offset = width[active] * (
                1j * np.sinh(node) + bend[active] * (np.cosh(node) - 1)
            )
            terms = np.exp(log_integrand(offset, active) - log_peak[active]) * (
                1j * np.cosh(node) + bend[active] * np.sinh(node)
            )
            integral[active] += terms.imag
            active = active[np.abs(terms) > _NEGLIGIBLE]
            node = node + _STEP
        log_factorials = np.fromiter(map(math.lgamma, tables), float)
        return (
            log_peak + np.log(integral * width * _STEP / np.pi) - log_factorials
        ).reshape(shape)

    def _draw_many(
        self, customers: np.ndarray, log_weight: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts for dishes with many customers by rejection sampling.

        The distribution is log-concave, so one tangent on each side of the mean forms an upper envelope.
        """
        one_minus_discount = 1 - self.discount
        log_ratio = np.log(customers) - log_weight
        log_z, log_1mz = _find_decreasing_root(
            lambda log_z, log_1mz: log_ratio - log_z + one_minus_discount * log_1mz,
            len(customers),
        )
        mean = -np.exp(log_weight) * np.expm1(self.discount * log_1mz) / self.discount
        stddev = np.sqrt(
            np.maximum(
                mean - customers / (1 + one_minus_discount * np.exp(log_z - log_1mz)), 0
            )
        )
        secant_step = 1 + stddev // _SPREAD_PER_BASE
        left, middle, right = np.floor(
            mean + np.exp(log_z) + np.outer([-1, 0, 1], stddev)
        ).clip(1, customers - secant_step)

        tangent_points = np.stack([left, right])
        heights, slopes = self.log_stirling(
            customers, np.stack([tangent_points, tangent_points + secant_step])
        )
        heights, slopes = (
            heights + tangent_points * log_weight + _LIFT,
            (slopes - heights) / secant_step + log_weight,
        )
        segment_starts = np.stack([np.ones_like(middle), middle + 1])
        segment_ends = np.stack([middle, customers])
        # Each envelope segment is a truncated geometric distribution that decays from its higher end.
        modes = np.where(slopes > 0, segment_ends, segment_starts)
        decay = -np.maximum(np.abs(slopes), np.finfo(float).eps)
        truncation_factor = np.expm1(decay * (segment_ends - segment_starts + 1))
        log_masses = (
            heights
            + slopes * (modes - tangent_points)
            + np.log(truncation_factor / np.expm1(decay))
        )
        right_prob = np.exp(log_masses[1] - np.logaddexp(*log_masses))

        tables = np.zeros(len(customers))
        pending = np.arange(len(customers))
        while len(pending):
            segment = (rng.random(len(pending)) < right_prob[pending]).astype(
                int
            ), pending
            steps = np.floor(
                np.log1p(rng.random(len(pending)) * truncation_factor[segment])
                / decay[segment]
            )
            tables[pending] = proposal = modes[segment] + np.where(
                slopes[segment] > 0, -steps, steps
            )
            log_prob = (
                self.log_stirling(customers[pending], proposal)
                + proposal * log_weight[pending]
            )
            envelope_gap = (
                heights[segment]
                + slopes[segment] * (proposal - tangent_points[segment])
                - log_prob
            )
            pending = pending[rng.exponential(size=len(pending)) < envelope_gap]
        return tables


def _find_decreasing_root(
    func: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Return ``log(z)`` and ``log(1 - z)`` at the root of ``func``, which takes both and is decreasing in ``z``."""
    log_odds = np.full(size, 64.0)
    for step in 2.0 ** np.arange(6, -26, -1):
        log_odds += step * np.sign(func(*-np.logaddexp(0, [-log_odds, log_odds])))
    return -np.logaddexp(0, [-log_odds, log_odds])


def _complex_log1p(x: np.ndarray) -> np.ndarray:
    """Compute ``log(1 + x)`` for complex ``x``; ``np.log1p`` loses precision on small complex numbers."""
    return np.log1p(x.real * (2 + x.real) + x.imag**2) / 2 + 1j * np.arctan2(
        x.imag, 1 + x.real
    )
