"""Exponential smoothing of a short series stored in an array column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermofleet.functions.expressions import ColumnOrName
from thermofleet.functions.numbers import round_to_hundredths


def ewma(errors: ColumnOrName, alpha: Column | float) -> Column:
    """Return the exponentially weighted moving average of `errors`, or null if empty.

    Errors must be ordered oldest first. The average is seeded with the oldest error in the array.
    """
    return F.aggregate(
        errors,
        F.lit(None).cast("double"),
        lambda acc, error: F.coalesce(error * alpha + acc * (1 - alpha), error),
    )


def compute_bias(errors: ColumnOrName, alpha: float) -> Column:
    """Compute the bias as the EWMA of `errors` rounded to two decimals, or 0 if there are none."""
    return F.coalesce(round_to_hundredths(ewma(errors, alpha)), F.lit(0.0))
