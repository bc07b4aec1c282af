"""Queries for the k-nearest-neighbour model: features, search, prediction and validation."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from thermofleet.operators import (
    forecast,
    hours,
    long_history,
    neighbours,
    observations,
    readings,
    training,
    validation,
)
from thermofleet.plans.moments import BACKTEST_ORIGINS, HISTORY_END, HOLD_OUT_START
from thermofleet.plans.opening import open_inputs


def training_features(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Build the training table of hourly temperatures with raw and standardised time features."""
    return training.build_training_table(_days(spark, data_dir, as_of))


def feature_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Compute the mean and scale of each time feature over each sensor's training hours."""
    return training.feature_stats(_days(spark, data_dir, as_of))


def future_timeline(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Build each sensor's 48 target hours, with features scaled by its training statistics."""
    return forecast.build_timeline(_days(spark, data_dir, as_of), as_of)


def knn_join(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Find the five nearest neighbours of each target hour among the training hours."""
    matches = forecast.find_horizon_neighbours(_days(spark, data_dir, as_of), as_of)
    return neighbours.list_neighbours(matches)


def knn_join_approx(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Run the kNN join for long histories, cleaning and averaging only the selected hours."""
    return long_history.list_neighbours(open_inputs(spark, data_dir)["readings"], as_of)


def knn_regress(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return the uncalibrated 48-hour prediction with the neighbours' temperature range."""
    return neighbours.regress(
        forecast.find_horizon_neighbours(_days(spark, data_dir, as_of), as_of)
    )


def knn_k_tuning(
    spark: SparkSession, data_dir: str, as_of: datetime = HOLD_OUT_START
) -> DataFrame:
    """Tune the number of neighbours per sensor on the two-day holdout after `as_of`."""
    clean = readings.keep_last(
        readings.select_temperatures(open_inputs(spark, data_dir)["readings"])
    )
    return validation.tune_neighbours(clean, as_of)


def knn_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run leave-one-day-out cross-validation and return the error per sensor and day."""
    clean = readings.keep_last(
        readings.select_temperatures(open_inputs(spark, data_dir)["readings"])
    )
    return validation.cross_validate(clean)


def forecast_backtest(
    spark: SparkSession, data_dir: str, origins: Sequence[datetime] = BACKTEST_ORIGINS
) -> DataFrame:
    """Backtest the full forecast from each origin, without look-ahead, and return its scores."""
    inputs = open_inputs(spark, data_dir)
    minute_observations = observations.first_per_minute(inputs["observations"])
    clean = readings.keep_last(readings.select_temperatures(inputs["readings"]))
    return validation.backtest(inputs["sites"], minute_observations, clean, origins)


def _days(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    history = readings.select_temperatures(open_inputs(spark, data_dir)["readings"])
    return training.build_training_days(
        hours.summarise(readings.keep_last(readings.until(history, as_of)))
    )
