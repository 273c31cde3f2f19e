"""Expressions for coordinates quantized to an integer grid.

``e4`` values are ten-thousandths of a degree (about 11 m) and identify an address. ``e3`` values are thousandths
(about 111 m) and identify a place. Integers make exact join and grouping keys.
"""

from __future__ import annotations

from lendprint.functions.sql import matches
from lendprint.functions.values import DECIMAL_PATTERN

PLACE_UNITS_PER_DEGREE = 1000


def to_e4(degrees: str) -> str:
    """Scale degrees to e4 as a double and round half to even. Return null unless finite and within bigint range."""
    return f"try_cast(rint({degrees} * 1e4) AS bigint)"


def to_e3(degrees: str) -> str:
    """Round as in ``to_e4``, then again to e3 in double precision: 25.00149 degrees becomes 250015, then 25002."""
    return f"try_cast(rint(rint({degrees} * 1e4) / 1e4 * 1e3) AS bigint)"


def overflows_e4(degrees: str) -> str:
    """Check whether a coordinate is finite but overflows ``to_e4``, in a form that allows Parquet predicate pushdown."""
    limit = f"{2**63 / 1e4!r}D"
    infinity = "double('Infinity')"
    return f"({degrees} > {limit} AND {degrees} < {infinity} OR {degrees} < -{limit} AND {degrees} > -{infinity})"


def parse_lat_long(text: str) -> tuple[str, str]:
    """Parse '<lat>,<lon>' into e4 latitude and longitude, returning nulls if it is malformed."""
    well_formed = matches(text, f" *{DECIMAL_PATTERN} *, *{DECIMAL_PATTERN} *")
    latitude, longitude = (
        to_e4(f"try_cast(substring_index({text}, ',', {index}) AS double)")
        for index in (1, -1)
    )
    return (
        f"IF({well_formed}, {latitude}, NULL)",
        f"IF({well_formed}, {longitude}, NULL)",
    )


def format_lat_long(lat_e4: str, lon_e4: str) -> str:
    """Format e4 coordinates as '<lat>,<lon>' in degrees, with exactly four decimal places."""
    latitude, longitude = (
        f"string(CAST({value} AS decimal(19, 0)) * 0.0001BD)"
        for value in (lat_e4, lon_e4)
    )
    return f"concat({latitude}, ',', {longitude})"


def squared_distance(x: str, y: str, other_x: str, other_y: str) -> str:
    """Return the squared Euclidean distance, computed in doubles to avoid integer overflow."""
    dx = f"(double({x}) - {other_x})"
    dy = f"(double({y}) - {other_y})"
    return f"({dx} * {dx} + {dy} * {dy})"
