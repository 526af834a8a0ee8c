"""Numeric parsing, cleaning and rescaling."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, rint, try_divide, when

# Bounds of the published score range.
LOWEST_SCORE, HIGHEST_SCORE = 0.5, 5.0

# Sort keys are rounded to this many decimals, so that summation order cannot break a tie.
RANKING_DECIMALS = 9

# Computed values with a magnitude below this tolerance are treated as 0.
ZERO_TOLERANCE = 1e-10

_DECIMAL_NUMBER = r"\A\s*[-+]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][-+]?[0-9]++)?\s*\z"


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null, since NaN propagates through aggregates and sorts above all values."""
    return nanvl(number, lit(None).cast("double"))


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite number in decimal notation, or return null.

    A cast alone would also accept ``NaN``, ``inf``, ``4d`` and ``0x1p3``.
    """
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def parse_count(text: Column) -> Column:
    """Parse ``text`` as an integer, accepting forms such as ``5.0``, or return null."""
    number = parse_number(text)
    exact_integer = when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("long"))
    return exact_integer.when(number == rint(number), number.try_cast("long"))


def zero_if_negligible(number: Column) -> Column:
    """Replace floating-point noise smaller in magnitude than ``ZERO_TOLERANCE`` with 0."""
    return when(F.abs(number) < ZERO_TOLERANCE, 0.0).otherwise(number)


def ranking_key(number: Column | str) -> Column:
    """Round ``number`` for use as a sort key in rankings."""
    return F.round(number, RANKING_DECIMALS)


def rescale(value: Column, min_value: Column, max_value: Column) -> Column:
    """Min-max scale ``value`` to the score range; return null if the bounds are equal."""
    normalized = try_divide(value - min_value, max_value - min_value)
    return LOWEST_SCORE + normalized * (HIGHEST_SCORE - LOWEST_SCORE)


def double_sql(number: float | None) -> str:
    """Format a double as a SQL literal that round-trips exactly."""
    return "CAST(NULL AS DOUBLE)" if number is None else f"({float(number)!r}D)"


def double_array_sql(numbers: Iterable[float]) -> str:
    """Format doubles as a SQL array literal that round-trips exactly."""
    return f"CAST(array({', '.join(map(double_sql, numbers))}) AS ARRAY<DOUBLE>)"
