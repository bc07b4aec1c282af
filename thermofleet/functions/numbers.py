"""Cleaning and rounding of measurements. Missing values are always represented as null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermofleet.functions.expressions import ColumnOrName, as_column

# Stricter than a cast, which would also accept "nan", "1d" and hexadecimal.
DECIMAL_NUMBER = (
    r"^[\s\p{Z}]*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)[\s\p{Z}]*+$"
)

# Absolute tolerance for floating-point comparisons.
TOLERANCE = 1e-9


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, ignoring surrounding whitespace; return null if invalid."""
    number_str = F.nullif(F.regexp_extract(text, DECIMAL_NUMBER, 1), F.lit(""))
    return finite_or_null(number_str.try_cast("double"))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is null, empty or only whitespace."""
    return F.coalesce(~as_column(text).rlike(r"[^\s\p{Z}]"), F.lit(True))


def round_to_hundredths(value: Column) -> Column:
    """Round to two decimals (half to even), normalising negative zero to zero."""
    return F.rint(value * 100) / 100 + 0.0
