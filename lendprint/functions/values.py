"""SQL expressions for null handling, numeric parsing and row-wise arithmetic. Invalid input yields null, not an error."""

from __future__ import annotations

from collections.abc import Iterable

from lendprint.functions.sql import is_one_of, matches

DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
# Type for products of counts, which overflow 64 bits at about three billion events on a single device.
WIDE_COUNT_TYPE = "decimal(38,0)"


def blank_to_null(text: str, *sentinels: str) -> str:
    """Replace empty strings and missing-value ``sentinels`` with null. Whitespace is not trimmed."""
    return f"IF({is_one_of(text, ('', *sentinels))}, NULL, {text})"


def finite(number: str) -> str:
    """Replace infinities and NaN with null. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs({number}) < double('Infinity'), {number}, NULL)"


def round_to_six_decimals(number: str) -> str:
    """Round a double for comparison. Whole numbers (most features) skip the slow decimal arithmetic."""
    return f"IF({number} = rint({number}), {number}, round({number}, 6))"


def parse_number(text: str) -> str:
    """Parse decimal or scientific notation as a finite double. Leading and trailing spaces are allowed."""
    is_numeric = matches(text, rf" *{DECIMAL_PATTERN}(?:[eE][+-]?[0-9]+)? *")
    return f"IF({is_numeric}, {finite(f'try_cast({text} AS double)')}, NULL)"


def parse_integer(text: str) -> str:
    """Parse an integer string as a bigint, or null on overflow. Leading and trailing spaces are allowed."""
    return f"IF({matches(text, ' *[+-]?[0-9]+ *')}, try_cast({text} AS bigint), NULL)"


def percentage(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return f"try_divide(100 * {numerator}, {denominator})"


def row_total(values: Iterable[str]) -> str:
    """Sum the expressions row-wise, treating nulls as 0."""
    return "(" + " + ".join(f"coalesce({value}, 0)" for value in values) + ")"


def weighted_sum(weight: str, count: str) -> str:
    """Aggregate the exact sum of ``weight * count`` as ``WIDE_COUNT_TYPE``. Both inputs are integer counts."""
    return f"sum(CAST({weight} AS decimal(19, 0)) * CAST({count} AS decimal(19, 0)))"


def sorted_median(values: str) -> str:
    """Return the median of a sorted, null-free array, averaging the middle two for even sizes. Null if empty."""
    return f"(get({values}, int((size({values}) - 1) / 2)) / 2 + get({values}, int(size({values}) / 2)) / 2)"
