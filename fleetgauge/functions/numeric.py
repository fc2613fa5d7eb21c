"""Numeric SQL expressions shared by the operators."""

from fleetgauge.sensors import VALID_RANGE

# Differences smaller than this are treated as floating-point error.
TOLERANCE = 1e-9

# Magnus coefficients for saturation vapour pressure over water; the second is in degrees Celsius.
_MAGNUS_SLOPE = 17.62
_MAGNUS_OFFSET = 243.12

MAX_BIGINT = 2**63 - 1


def literal(value: float) -> str:
    """Format a Python number as a full-precision SQL double. Spark would parse a bare ``0.1`` as a decimal."""
    return f"double('{float(value)!r}')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"if(abs({value}) < double('Infinity'), {value}, NULL)"


def nan_to_null(value: str) -> str:
    return f"nanvl({value}, NULL)"


def snap_to_zero(value: str) -> str:
    """Replace values within ``TOLERANCE`` of zero with exactly zero."""
    return f"if(abs({value}) < {TOLERANCE}, 0D, {value})"


def in_range(quantity: str, value: str | None = None) -> str:
    """Check that a value is in the valid physical range for ``quantity``. Defaults to the column of that name."""
    lower, upper = VALID_RANGE[quantity]
    return f"({value or quantity} >= {lower}D AND {value or quantity} <= {upper}D)"


def is_outside_bounds(value: str, lower: str, upper: str) -> str:
    """Check whether the value is out of bounds by more than ``TOLERANCE``. Null comparisons count as false."""
    return f"coalesce({value} < {lower} - {TOLERANCE} OR {value} > {upper} + {TOLERANCE}, false)"


def total(count: str) -> str:
    """Sum the counts, returning 0 if there are none.

    The sum is capped at ``MAX_BIGINT`` because a single corrupt sequence number can imply 2**63 lost packets.
    """
    return f"bigint(least(coalesce(sum(CAST({count} AS DECIMAL(20, 0))), 0), {MAX_BIGINT}))"


def loss_percent(stored_count: str, lost_count: str) -> str:
    """Compute lost packets as a percentage of all packets sent."""
    return f"100D * {lost_count} / greatest(double({stored_count}) + {lost_count}, 1D)"


def sorted_quartile(values: str, quartile: int) -> str:
    """Compute quartile 1, 2 or 3 of a sorted, non-empty array without nulls, using linear interpolation."""
    position = f"({quartile / 4}D * (size({values}) - 1))"
    lower = f"get({values}, int({position}))"
    upper = f"get({values}, int({position} + 0.75D))"
    return f"({lower} + ({upper} - {lower}) * ({position} - int({position})))"


def dew_point(temperature: str, humidity: str) -> str:
    """Compute the dew point in degrees Celsius. Humidity is clamped to at least 1% to keep the logarithm finite."""
    saturation_term = f"try_divide({_MAGNUS_SLOPE}D * {temperature}, {_MAGNUS_OFFSET}D + {temperature})"
    gamma = f"(ln(if({humidity} < 1, 1D, {humidity}) / 100) + {saturation_term})"
    return f"try_divide({_MAGNUS_OFFSET}D * {gamma}, {_MAGNUS_SLOPE}D - {gamma})"
