"""Cyclical (sine/cosine) encoding of hour of day and day of year for the model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_FEATURES = ("hour_sin", "hour_cos")
DAY_FEATURES = ("doy_sin", "doy_cos")
FEATURES = HOUR_FEATURES + DAY_FEATURES

HOURS_PER_DAY = 24
# Also used in leap years, so day 366 has the same encoding as day 1.
DAYS_PER_YEAR = 365


def angle_sql(position: str, period: int) -> str:
    """Return a SQL expression converting a position within a period to an angle in radians."""
    return f"(2 * pi() * {position} / {period})"


def time_features(ts: str) -> dict[str, Column]:
    """Return `hour`, `doy` and the four cyclical features of a timestamp for `withColumns`."""
    hour, doy = f"hour({ts})", f"dayofyear({ts})"
    angles = (angle_sql(hour, HOURS_PER_DAY), angle_sql(doy, DAYS_PER_YEAR))
    feature_exprs = [f"{func}({angle})" for angle in angles for func in ("sin", "cos")]
    return dict(
        zip(("hour", "doy", *FEATURES), map(F.expr, (hour, doy, *feature_exprs)))
    )
