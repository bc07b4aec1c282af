"""Hourly aggregates per sensor, used wherever the model does not need individual readings.

A partial aggregate covers a subset of one hour's readings. Partial aggregates of disjoint readings
can be merged, so summaries can be updated incrementally without a full recompute.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.times import tumbling_hour

SENSOR_HOUR = ["device_id", "hour_start"]
SCHEMA = (
    "device_id string, hour_start timestamp_ntz, n_readings bigint, n_temps bigint, temp double, "
    "first_ts timestamp_ntz, first_temp double, latest_ts timestamp_ntz, latest_temp double"
)
TOTALS_SCHEMA = (
    "device_id string, n_readings bigint, latest_ts timestamp_ntz, latest_temp double"
)


def to_partial_aggregates(readings: DataFrame) -> DataFrame:
    """Convert each cleaned reading to a single-reading partial aggregate."""
    return readings.withColumn("hour_start", tumbling_hour("ts")).selectExpr(
        *SENSOR_HOUR,
        "1L AS n_readings",
        "IF(temp IS NULL, 0L, 1L) AS n_temps",
        "temp",
        "ts AS first_ts",
        "temp AS first_temp",
        "ts AS latest_ts",
        "temp AS latest_temp",
    )


def merge(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates into counts, mean, and first and latest readings per sensor-hour."""
    return parts.groupBy(*SENSOR_HOUR).agg(
        F.expr("sum(n_temps) AS n_temps"),
        F.expr("try_divide(sum(temp * n_temps), sum(n_temps)) AS temp"),
        F.expr("min(first_ts) AS first_ts"),
        F.expr("min_by(first_temp, first_ts) AS first_temp"),
        *count_and_latest_aggs(),
    )


def summarise(readings: DataFrame) -> DataFrame:
    """Aggregate cleaned readings by sensor and hour, including hours with only null temperatures."""
    return merge(to_partial_aggregates(readings))


def edges(parts: DataFrame) -> DataFrame:
    """Return the first and latest reading of each partial aggregate.

    Only these readings can be the nearest match for a timestamp outside the aggregate's time range.
    """
    return parts.selectExpr(
        "device_id",
        "stack(2, first_ts, first_temp, latest_ts, latest_temp) AS (ts, temp)",
    )


def per_sensor(parts: DataFrame) -> DataFrame:
    """Roll up partial aggregates to `n_readings`, `latest_ts` and `latest_temp` per sensor."""
    return parts.groupBy("device_id").agg(*count_and_latest_aggs())


def count_and_latest_aggs() -> list[Column]:
    """Return expressions that roll up the count and latest reading to any coarser grain."""
    return [
        F.expr("sum(n_readings) AS n_readings"),
        F.expr("max(latest_ts) AS latest_ts"),
        F.expr("max_by(latest_temp, latest_ts) AS latest_temp"),
    ]
