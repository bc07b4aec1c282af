"""Nearest-neighbour search for histories too large to clean and aggregate in full.

Neighbour selection depends on which hours have a temperature, not on its value. The search therefore
runs on an hourly index of the raw rows, which shuffles one row per hour instead of one per reading.
Only the selected hours are then cleaned and averaged, with the scan pruned to their dates.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.numbers import finite_or_null
from thermofleet.functions.times import in_date_ranges, tumbling_hour
from thermofleet.operators import forecast, hours, neighbours, readings, training
from thermofleet.operators.hours import SENSOR_HOUR
from thermofleet.operators.pruning import covering_date_ranges
from thermofleet.session import materialize_lookup, materialize
from thermofleet.settings import DEFAULTS, Settings


def list_neighbours(
    history: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per target hour and neighbour, computed from raw readings.

    The output has the same format as `neighbours.list_neighbours`.
    """
    history = readings.until(history, as_of).withColumn(
        "hour_start", tumbling_hour("ts")
    )
    placeholder_cols = dict.fromkeys(
        ("temp", "n_readings", "latest_ts", "latest_temp"), F.lit(0.0)
    )
    hour_index = _training_hours(history).withColumns(placeholder_cols)
    target_neighbours = forecast.find_horizon_neighbours(
        training.build_training_days(hour_index), as_of, settings
    )
    target_neighbours = materialize(neighbours.list_neighbours(target_neighbours))
    selected_hours = target_neighbours.selectExpr(
        "device_id", "neighbour_hour AS hour_start"
    ).distinct()
    means = _hourly_means(history, selected_hours).toDF(
        "device_id", "neighbour_hour", "neighbour_temp"
    )
    return (
        target_neighbours.drop("neighbour_temp")
        .join(means, means.columns[:2])
        .select(target_neighbours.columns)
    )


def _training_hours(history: DataFrame) -> DataFrame:
    """Return the sensor-hours that still have a valid temperature after keep-last deduplication."""
    has_temp = finite_or_null("temp").isNotNull()

    def has_valid_after_missing(column: str) -> Column:
        max_valid, max_missing = (
            F.max(F.when(condition, F.col(column)))
            for condition in (has_temp, ~has_temp)
        )
        return max_missing.isNull() | (max_valid > max_missing)

    is_certain = (has_valid_after_missing("seq") | has_valid_after_missing("ts")).alias(
        "certain"
    )
    candidate_hours = history.groupBy(*SENSOR_HOUR).agg(
        F.bool_or(has_temp).alias("likely"), is_certain
    )
    candidate_hours = materialize(candidate_hours.where("likely"))
    ambiguous_hours = candidate_hours.where("NOT certain").select(SENSOR_HOUR)
    confirmed_hours = _hourly_means(history, ambiguous_hours).select(SENSOR_HOUR)
    return candidate_hours.where("certain").select(SENSOR_HOUR).union(confirmed_hours)


def _hourly_means(history: DataFrame, selected_hours: DataFrame) -> DataFrame:
    selected_hours = materialize_lookup(selected_hours)
    pruned_history = history.where(
        in_date_ranges("ts", covering_date_ranges(selected_hours.select("hour_start")))
    )
    selected_readings = pruned_history.join(selected_hours, SENSOR_HOUR, "left_semi")
    summary = hours.summarise(readings.keep_last(selected_readings, by_hour=False))
    return summary.where("temp IS NOT NULL").select(*SENSOR_HOUR, "temp")
