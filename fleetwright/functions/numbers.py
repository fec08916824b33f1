"""Column expressions for null-safe sums, size conversions and display formatting."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwright.functions.text import concat_strings

MEGABYTES_TYPE = "decimal(20,2)"

# Display units in descending order of size, and the assumed transfer rate.
_UNITS = {"GB": 1024**3, "MB": 1024**2, "KB": 1024}
_TRANSFER_MB_PER_SECOND = 5


def or_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def sum_or_zero(number: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return or_zero(F.sum(number))


def _bytes_to_unit(size: Column, unit: str) -> Column:
    # Use decimals so that ties round consistently at any magnitude. A power of two has an exact reciprocal, and
    # multiplying by it is much cheaper than decimal division.
    return size.cast("decimal(19,0)") * F.lit(1 / Decimal(_UNITS[unit]))


def size_mb(size: Column) -> Column:
    """Convert bytes to megabytes, rounded half up to two decimal places."""
    return F.round(_bytes_to_unit(size, "MB"), 2).cast(MEGABYTES_TYPE)


def human_bytes(size: Column) -> Column:
    """Format bytes in the largest applicable unit, such as ``512 B`` or ``1.50 MB``, rounding half to even."""
    formatted_sizes = [
        F.when(
            size >= unit_bytes,
            concat_strings(
                F.bround(_bytes_to_unit(size, unit), 2).cast("string"), f" {unit}"
            ),
        )
        for unit, unit_bytes in _UNITS.items()
    ]
    return F.coalesce(*formatted_sizes, concat_strings(size.cast("string"), " B"))


def thousands(number: Column) -> Column:
    """Format a number as an integer with commas as thousands separators."""
    return F.format_number(number, 0)


def shorten(text: Column, width: int = 35) -> Column:
    """Truncate ``text`` to ``width`` characters, ending in ``...`` if truncated."""
    return F.when(
        F.length(text) > width, concat_strings(F.substring(text, 1, width - 3), "...")
    ).otherwise(text)


def transfer_seconds(megabytes: Column) -> Column:
    """Estimate the transfer time in seconds, rounded down."""
    return F.floor(megabytes / _TRANSFER_MB_PER_SECOND).cast("long")
