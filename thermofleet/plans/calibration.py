"""Calibration queries: sensor error, bias and drift relative to official stations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from thermofleet.functions.times import MINUTE_FORMAT, format_time
from thermofleet.jobs import calibration as calibration_jobs
from thermofleet.jobs import installations
from thermofleet.operators import (
    bias_history,
    calibration,
    comparison,
    observations,
    readings,
)
from thermofleet.plans.moments import BIAS_EXPLAINED_AT, HISTORY_END
from thermofleet.plans.opening import create_deployment, open_inputs
from thermofleet.streaming.calibration import follow_bias, follow_errors


def calibrate(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Run a calibration cycle: log each site's latest error once and return every sensor's bias."""
    return calibration_jobs.calibrate(create_deployment(spark, data_dir), as_of)


def ewma_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's EWMA bias from the stored log only, as in an official feed outage."""
    inputs = open_inputs(spark, data_dir)
    logs = calibration.add_missing_logs(
        calibration.build_logs_by_arrival(inputs["bias_log"]), inputs["sites"]
    )
    return calibration.with_bias(logs).drop("entries")


def stream_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the matched errors into each sensor's bounded log, and return the resulting biases."""
    return follow_bias(create_deployment(spark, data_dir))


def bias_log_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each sensor's trimmed error log to a JSON file, and return the entries read back."""
    entries = installations.export_error_logs(create_deployment(spark, data_dir))
    date_text = format_time("obs_minute", MINUTE_FORMAT).alias("date_text")
    return entries.select(
        "device_id", "pos", date_text, "error", "local_temp", "ref_temp"
    )


def rolling_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling bias after each log entry."""
    return bias_history.rolling_bias(open_inputs(spark, data_dir)["bias_log"])


def bias_contributions(
    spark: SparkSession, data_dir: str, as_of: datetime = BIAS_EXPLAINED_AT
) -> DataFrame:
    """Return the errors and weights that make up the bias at `as_of`, to explain a correction."""
    return bias_history.contributions(open_inputs(spark, data_dir)["bias_log"], as_of)


def bias_alpha_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each sensor's smoothing factor by how well its bias predicts the next error."""
    return bias_history.tune_alpha(open_inputs(spark, data_dir)["bias_log"])


def nearest_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observation to the nearest reading from every sensor paired with its station."""
    inputs = open_inputs(spark, data_dir)
    deduplicated = readings.keep_last(readings.select_temperatures(inputs["readings"]))
    return comparison.join_nearest_readings(
        inputs["sites"], inputs["observations"], deduplicated
    )


def stream_error_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streaming readings and observations to produce the errors used for calibration."""
    return follow_errors(create_deployment(spark, data_dir))


def same_minute_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's error from readings in the same minute as an observation."""
    return comparison.same_minute_errors(*_load_comparison_inputs(spark, data_dir))


def bias_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the error history from all usable observations, and return the new entries."""
    return calibration_jobs.backfill_errors(create_deployment(spark, data_dir))


def bias_fifteen_days(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return each site's full error series, smoothed over 15 days rather than 15 entries."""
    return comparison.bias_over_days(
        *_load_comparison_inputs(spark, data_dir), as_of, days=15
    )


def bias_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily drift in each sensor's error relative to its station."""
    return comparison.daily_drift(
        comparison.match_observations(*_load_comparison_inputs(spark, data_dir))
    )


def linear_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a gain and an offset for each sensor, to show where a constant bias is insufficient."""
    tables = _load_comparison_inputs(spark, data_dir)
    return comparison.fit_linear_calibration(
        comparison.match_observations(*tables, within=comparison.MATCH_TOLERANCE)
    )


def _load_comparison_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    inputs = open_inputs(spark, data_dir)
    minute_observations = observations.first_per_minute(inputs["observations"])
    return (
        inputs["sites"],
        minute_observations,
        readings.keep_last(readings.select_temperatures(inputs["readings"])),
    )
