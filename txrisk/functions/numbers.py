"""Strict number parsing, safe division and currency formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    format_number,
    lit,
    try_divide,
    when,
)

_DECIMAL_PATTERN = r"\A *+[+-]?([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def is_finite(number: Column) -> Column:
    """Return false for positive or negative infinity and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept ``NaN``, ``1d`` and hex floats."""
    number = text.try_cast("double")
    return when(is_finite(number) & text.rlike(_DECIMAL_PATTERN), number)


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed digit string as a 32-bit integer, or return null."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(numerator: Column, denominator: Column) -> Column:
    return safe_divide(numerator * 100.0, denominator)


def total(number: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(number), lit(0))


def round_to_cents(amount: Column | str) -> Column:
    return F.round(amount, 2)


def format_money(amount: Column | str, half_even: bool = True) -> Column:
    """Format an amount like ``$1,234.50``, rounding half to even, or half up if ``half_even`` is false."""
    rounded = bround(amount, 2) if half_even else F.round(amount, 2)
    return concat(lit("$"), format_number(rounded, 2))
