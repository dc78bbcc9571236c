"""Helpers for turning structs into rows and columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer, inline, struct


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword name, for use in ``select``, ``agg`` and ``struct``."""
    return [column.alias(name) for name, column in columns.items()]


def explode_variants(variants: Iterable[dict[str, Column]]) -> Column:
    """Emit one row per variant, so that multiple projections of a row need only a single scan."""
    return inline(array(*[struct(*alias_columns(**variant)) for variant in variants]))


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown.

    The optimizer pushes filters through projections by inlining their expressions, which would rerun a
    parser for every field that a filter references. It does not push them through a generator.
    """
    return explode_outer(array(value))
