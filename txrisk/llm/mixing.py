"""Resample a corpus to target weights under soft domain membership, using only built-in Spark functions.

A classifier fitted on a labelled table gives each text a posterior over the domains. When sampled at ``rate``,
a document contributes ``rate * tokens * posterior`` expected tokens to each domain and, if sources also have
targets, all its sampled tokens to its source. Projected gradient descent finds the rates, between 0 and a
maximum, that minimize the squared error between these totals and the targets.

The projection is lazy: gradients are accumulated as one value per target, and a document's rate is the initial
rate minus the membership-weighted sum of those values, clipped to the bounds. The memberships are therefore
materialized only once, and each step is a single aggregation.

Texts are tokenized on ASCII whitespace.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    element_at,
    expr,
    floor,
    lit,
    octet_length,
)

from txrisk.functions.numbers import total
from txrisk.functions.structs import with_pushdown_barrier
from txrisk.llm.domains import DomainClassifier, array_literal, index_of
from txrisk.llm.rows import ROW_KEY_COLUMNS, uniform, apply_copy_counts
from txrisk.session import as_table, bind_to_session, create_iteration_session

log = logging.getLogger(__name__)

# Weights and gradients are lists with one entry per target, so a corpus with more sources than this is rejected.
MAX_TARGETS = 100_000

# The fit has converged when another step would change each total by less than this fraction of its tolerance.
_CONVERGENCE_TOLERANCE = 0.1


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``budget`` tokens that samples no document more than ``max_rate`` times on average.

    The budget defaults to the token count of the whole corpus. A domain with too little data for its target
    saturates at ``max_rate``; the mix shrinks by the shortfall, which is logged. Fitting stops when every total
    is within the relative ``tolerance`` of its target or its attainable maximum, or when the projected gradient
    vanishes. An error is raised if neither happens within ``max_steps``.
    """

    budget: float | None = None
    max_rate: float = 4.0
    tolerance: float = 1e-3
    max_steps: int = 1000
    seed: int = 42


def compute_tempered_weights(
    docs: DataFrame, column: str = "source", exponent: float = 0.5
) -> dict[str, float]:
    """Return target weights that flatten the distribution: text bytes per ``column`` value, raised to ``exponent``.

    Null values and values without any text are excluded.
    """
    sizes = docs.groupBy(col(column).cast("string").alias("name")).agg(
        total(octet_length("text")).alias("size")
    )
    sizes = (
        sizes.where("name IS NOT NULL AND size > 0")
        .orderBy("name")
        .take(MAX_TARGETS + 1)
    )
    if len(sizes) > MAX_TARGETS:
        raise ValueError(
            f"{column} has over {MAX_TARGETS} values; group them before mixing"
        )
    return {name: size**exponent for name, size in sizes}


def fit_sampling_rates(
    memberships: DataFrame,
    weights: Sequence[float],
    settings: MixSettings = MixSettings(),
    source_weights: Sequence[float] = (),
    target_names: Sequence[str] = (),
) -> DataFrame:
    """Add the per-row sampling ``rate`` for each row key, and the ``copies`` sampled deterministically at that rate.

    ``weights`` follow the order of the posterior. ``source_weights`` are indexed by the ``source_number`` column,
    where -1 means no source. Neither has to sum to 1. Each target's squared error is normalized by its token
    count in the corpus. A corpus without tokens is not resampled. Missed targets are logged using
    ``target_names`` (domains first, then sources), or by index if no names are given.
    """
    weight_groups = [weights, source_weights] if source_weights else [weights]
    if any(min(group) < 0 or not sum(group) > 0 for group in weight_groups):
        raise ValueError("Weights must not be negative, and one must be positive")
    materialized = as_table(memberships)
    problem = _LeastSquaresProblem(
        materialized, len(weights), len(source_weights), settings
    )
    rate = lit(1.0)
    if problem.tokens:
        budgets = [
            problem.budget,
            problem.budget * sum(problem.supplies[len(weights) :]) / problem.tokens,
        ]
        targets = [
            budget * weight / sum(group)
            for group, budget in zip(weight_groups, budgets)
            for weight in group
        ]
        grad_sums, totals = problem.solve(targets)
        _warn_on_missed_targets(
            target_names or range(len(targets)),
            totals,
            targets,
            problem.margins(targets),
        )
        rate = expr(problem.rate(grad_sums))
    with_rates = materialized.withColumn("rate", with_pushdown_barrier(rate))
    return with_rates.withColumn(
        "copies",
        floor(col("rate") * col("rows") + uniform(settings.seed, *ROW_KEY_COLUMNS)),
    )


def plan_mix(
    docs: DataFrame,
    labelled: DataFrame,
    weights: Mapping[str, float],
    source_weights: Mapping[str, float] | None = None,
    source: str = "source",
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Classify ``docs`` with a model trained on ``labelled`` and fit sampling rates to the domain ``weights``.

    If ``source_weights`` is given, the rates are jointly fitted to those targets for the ``source`` column.
    Returns ``doc_id``, ``text_hash``, ``rows``, ``n_tokens``, ``posterior`` (in the order of ``weights``),
    ``rate``, ``copies`` and the most likely ``domain``, with ties going to the first. Duplicate rows collapse
    into one output row but all count, attributed to whichever of their sources is listed last. A null text has
    no tokens, and cost is linear in text length. Other columns are dropped, and empty input gives empty output.
    If ``weights`` is empty, a single unnamed domain is used.
    """
    weights = weights or {"": 1.0}
    source_weights = source_weights or {}
    source_index = index_of(list(source_weights), source) if source_weights else lit(-1)
    memberships = DomainClassifier.fit(labelled, weights).memberships(
        docs, source_number=source_index
    )
    target_names = [*weights, *source_weights]
    plan = fit_sampling_rates(
        memberships,
        list(weights.values()),
        settings,
        list(source_weights.values()),
        target_names,
    )
    argmax_position = array_position("posterior", array_max("posterior")).cast("int")
    return plan.withColumn(
        "domain", element_at(array_literal(weights, "string"), argmax_position)
    ).drop("source_number")


def plan_source_mix(
    docs: DataFrame,
    source: str = "source",
    domain: str | None = None,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Run :func:`plan_mix` with :func:`compute_tempered_weights`, using the corpus itself as training data.

    The classifier is trained on the ``domain`` column, such as a language or topic, wherever it is not null,
    and both domains and sources are rebalanced. Without ``domain``, the sources are used as the domains, and
    a document counts towards the sources that its text resembles.
    """
    labelled = docs.select("text", col(domain or source).alias("domain"))
    source_weights = compute_tempered_weights(docs, source) if domain else None
    return plan_mix(
        docs,
        labelled,
        compute_tempered_weights(docs, domain or source),
        source_weights,
        source,
        settings,
    )


def mix_sources(
    docs: DataFrame,
    source: str = "source",
    domain: str | None = None,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Downsample or upsample the rows of ``docs`` according to :func:`plan_source_mix`, preserving all columns."""
    return apply_copy_counts(docs, plan_source_mix(docs, source, domain, settings))


class _LeastSquaresProblem:
    """Least-squares fit over materialized memberships. Targets are indexed with domains first, then sources.

    Rates are built as SQL strings so that each step passes them to Spark in a single call.
    """

    def __init__(
        self, memberships: DataFrame, domains: int, sources: int, settings: MixSettings
    ) -> None:
        self.domains = domains
        self.sources = sources
        self.settings = settings
        # Each step shuffles only one row per target and task, so use a session with few shuffle partitions.
        self.rows = bind_to_session(
            create_iteration_session(memberships.sparkSession, domains + sources),
            memberships,
        )
        [self.supplies] = self._totals("1D")
        self.tokens = sum(self.supplies[:domains])
        self.budget = self.tokens if settings.budget is None else settings.budget

    def margins(self, targets: list[float]) -> list[float]:
        return [self.settings.tolerance * (target or self.budget) for target in targets]

    def rate(self, grad_sums: list[float]) -> str:
        """Return the SQL expression for a document's sampling rate, given the accumulated gradients."""
        initial_rate = min(self.budget / self.tokens, self.settings.max_rate)
        return self._projected(f"{initial_rate}D - {self._share_of(grad_sums)}")

    def solve(self, targets: list[float]) -> tuple[list[float], list[float]]:
        """Return the accumulated gradients and token totals at the optimum, using Nesterov's method with restarts.

        Each document's gradient is normalized by its token count. This bounds the curvature at 1 for the domains
        and 1 for the sources, which determines the step size.
        """
        step_size = 0.5 if self.sources else 1.0
        margins = self.margins(targets)
        attainable = [
            min(target, self.settings.max_rate * available)
            for target, available in zip(targets, self.supplies)
        ]
        grad_sums = lookahead = [0.0] * len(targets)
        prev_result, prev_delta_expr, momentum_steps = None, "0D", 0
        for _ in range(self.settings.max_steps):
            # An iterate's projected gradient depends on its totals, so it is evaluated in the next iterate's pass.
            totals, deltas = self._totals(rate := self.rate(lookahead), prev_delta_expr)
            if all(
                abs(actual - goal) <= margin
                for actual, goal, margin in zip(totals, attainable, margins)
            ):
                return lookahead, totals
            if prev_result and all(
                delta <= _CONVERGENCE_TOLERANCE * margin
                for delta, margin in zip(deltas, margins)
            ):
                return prev_result
            errors = [actual - target for actual, target in zip(totals, targets)]
            gradient = [
                available and error / available
                for error, available in zip(errors, self.supplies)
            ]
            updated_rate = self._projected(f"{rate} - {self._share_of(gradient)}")
            prev_result = (lookahead, totals)
            prev_delta_expr = f"abs({rate} - {updated_rate})"

            prev_sums, grad_sums = grad_sums, [
                value + step_size * grad for value, grad in zip(lookahead, gradient)
            ]
            should_restart = (
                sum(
                    error * (new - old)
                    for error, new, old in zip(errors, grad_sums, prev_sums)
                )
                < 0
            )
            momentum_steps = 0 if should_restart else momentum_steps + 1
            lookahead = [
                new + max(momentum_steps - 1, 0) / (momentum_steps + 2) * (new - old)
                for new, old in zip(grad_sums, prev_sums)
            ]
        raise RuntimeError(
            f"The rates have not converged in {self.settings.max_steps} steps"
        )

    def _projected(self, rate: str) -> str:
        return f"greatest(0D, least({rate}, {self.settings.max_rate}D))"

    def _share_of(self, values: list[float]) -> str:
        """Return the SQL expression for the sum of per-target ``values``, weighted by the document's memberships."""
        domain_values, source_values = (
            f"from_json('{json.dumps(part)}', 'array<double>')"
            for part in (values[: self.domains], values[self.domains :])
        )
        domain_terms = (
            f"zip_with(posterior, {domain_values}, (share, value) -> share * value)"
        )
        source_term = (
            f"coalesce(get({source_values}, source_number), 0D)"
            if self.sources
            else "0D"
        )
        return (
            f"aggregate({domain_terms}, {source_term}, (so_far, term) -> so_far + term)"
        )

    def _totals(self, *rates: str) -> list[list[float]]:
        """Compute the expected tokens per target for each rate expression in a single pass."""
        target_expr, shares_expr = "place", "posterior"
        if self.sources:
            shares_expr = (
                "if(source_number >= 0, array_append(posterior, 1F), posterior)"
            )
            target_expr = (
                f"if(place < {self.domains}, place, {self.domains} + source_number)"
            )
        token_exprs = ", ".join(f"{rate} * rows * n_tokens" for rate in rates)
        sum_exprs = ", ".join(
            f"sum(drawn[{index}] * share)" for index in range(len(rates))
        )
        exploded = self.rows.selectExpr(
            "*", f"explode(array(array({token_exprs}))) AS drawn"
        )
        exploded = exploded.selectExpr(
            "*", f"posexplode({shares_expr}) AS (place, share)"
        )
        collected = dict(
            exploded.groupBy(expr(target_expr))
            .agg(expr(f"array({sum_exprs})"))
            .collect()
        )
        by_target = [
            collected.get(index, [0.0] * len(rates))
            for index in range(self.domains + self.sources)
        ]
        return [list(totals) for totals in zip(*by_target)]


def _warn_on_missed_targets(
    names: Iterable, totals: list[float], targets: list[float], margins: list[float]
) -> None:
    misses = [
        f"{name!r} expects {actual:.0f} of {target:.0f} tokens ({actual - target:+.0f})"
        for name, actual, target, margin in zip(names, totals, targets, margins)
        if abs(actual - target) > margin
    ]
    if misses:
        log.warning("The mix misses its targets: %s", "; ".join(misses))
