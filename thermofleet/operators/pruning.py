"""Derive date ranges from a time-based join, for predicate pushdown and file skipping."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.times import DateRanges

# Above this limit, ranges are merged across the shortest gaps, which only widens the filter.
MAX_RANGES = 16


def covering_date_ranges(
    timestamps: DataFrame, margin: timedelta = timedelta()
) -> DateRanges:
    """Return a few ranges covering all dates within `margin` of the single-column `timestamps`.

    In tables that grow over time each file covers a short period, so literal bounds let a scan
    skip irrelevant files. Only one row per calendar date is collected to the driver.
    """
    ts = F.col(timestamps.columns[0])
    daily_bounds = (
        timestamps.where(ts.isNotNull())
        .groupBy(F.to_date(ts))
        .agg(
            F.unix_date(F.to_date(F.min(ts) - margin)),
            F.unix_date(F.to_date(F.max(ts) + margin)),
        )
        .collect()
    )
    days = sorted(
        {day for _, start, end in daily_bounds for day in range(start, end + 1)}
    )
    return _split_into_ranges(days) if days else []


def _split_into_ranges(days: list[int]) -> list[tuple[int, int]]:
    """Split the sorted `days` at their longest gaps into inclusive (start, end) ranges."""
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in zip(days, days[1:])
        if next_day - prev_day > 1
    ]
    longest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    starts = [days[0], *(next_day for _, next_day in longest_gaps)]
    ends = [*(prev_day for prev_day, _ in longest_gaps), days[-1]]
    return list(zip(starts, ends))
