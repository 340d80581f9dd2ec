"""Numeric SQL expressions that handle NaN, division by zero and floating-point error."""

from ebbline.functions.sql import quote

_DIGITS_PER_STEP = 12
_DIVISION_STEPS = 5


def as_measurement(column: str) -> str:
    """Return SQL that casts the named column to double and replaces NaN with null."""
    return f"nanvl(double({quote(column)}), NULL)"


def ratio(numerator: str, denominator: str) -> str:
    """Return SQL for floating-point division that yields null if the denominator is zero."""
    return f"try_divide(double({numerator}), double({denominator}))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return SQL for floating-point division that yields 0 if the denominator is zero."""
    return f"coalesce({ratio(numerator, denominator)}, 0D)"


def population_stddev(expr: str) -> str:
    """Return a SQL aggregate for the population standard deviation that is exactly 0 when all values are equal.

    Merging partial moments can leave a tiny rounding error instead of 0, which is unsafe to divide by.
    """
    return f"if(min({expr}) = max({expr}), 0D, stddev_pop({expr}))"


def mean(expr: str) -> str:
    """Return a SQL aggregate for the mean that is exact when all values are equal."""
    return f"if(min({expr}) = max({expr}), min({expr}), avg({expr}))"


def fraction_sort_key(numerator: str, denominator: str) -> str:
    """Return SQL for an exact sort key for fractions in [0, 1]. The key is null if the denominator is zero.

    With large counts, rounding to double can make equal fractions differ and unequal ones tie. The key holds the
    first 60 decimal places, computed by long division, which distinguish any two fractions of 25-digit integers.
    """
    divisor = f"CAST({denominator} AS DECIMAL(25,0))"
    remainder, digit_groups = numerator, []
    for _ in range(_DIVISION_STEPS):
        dividend = f"(CAST({remainder} AS DECIMAL(25,0)) * {10**_DIGITS_PER_STEP})"
        digit_groups.append(f"{dividend} DIV {divisor}")
        remainder = f"{dividend} % {divisor}"
    return f"if({divisor} = 0, NULL, array({', '.join(digit_groups)}))"
