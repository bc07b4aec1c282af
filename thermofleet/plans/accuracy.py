"""Accuracy queries that compare archived forecasts with later measurements."""

from pyspark.sql import DataFrame, SparkSession

from thermofleet.operators import accuracy, readings
from thermofleet.operators.comparison import MATCH_TOLERANCE
from thermofleet.plans.opening import create_deployment, open_inputs
from thermofleet.sources.inputs import Inputs
from thermofleet.streaming.readings import follow_scores


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each archived prediction to the sensor's reading at the exact target time."""
    inputs = open_inputs(spark, data_dir)
    return accuracy.pairs(inputs["forecast_archive"], _load_actuals(inputs))


def forecast_vs_nearest_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join predictions to the nearest reading within five minutes, to handle unaligned timestamps."""
    inputs = open_inputs(spark, data_dir)
    deduplicated = readings.keep_last(readings.select_temperatures(inputs["readings"]))
    return accuracy.join_nearest_readings(
        inputs["forecast_archive"], deduplicated, MATCH_TOLERANCE
    )


def monthly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's monthly mean absolute error; values below 1.5 degrees pass."""
    return accuracy.monthly_error_metrics(forecast_vs_actual(spark, data_dir))


def sampled_accuracy(
    spark: SparkSession,
    data_dir: str,
    sample_fraction: float = 0.2,
    precision: float = 0.02,
) -> DataFrame:
    """Estimate fleet-wide monthly error, sampling snapshots where that is precise enough."""
    inputs = open_inputs(spark, data_dir)
    archive = inputs["forecast_archive"]
    return accuracy.estimate_monthly_error(
        archive, _load_actuals(inputs), sample_fraction, precision
    )


def accuracy_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide error metrics by forecast lead time."""
    return accuracy.error_metrics_by_lead(forecast_vs_actual(spark, data_dir))


def error_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate fleet-wide error quantiles by forecast lead time."""
    return accuracy.error_quantiles_by_lead(forecast_vs_actual(spark, data_dir))


def skill_vs_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast skill against a persistence baseline (the latest reading at issue time)."""
    inputs = open_inputs(spark, data_dir)
    scored = forecast_vs_actual(spark, data_dir)
    deduplicated = readings.keep_last(readings.select_temperatures(inputs["readings"]))
    return accuracy.skill(inputs["forecast_archive"], scored, deduplicated)


def correction_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's forecast error against its station with and without bias correction."""
    inputs = open_inputs(spark, data_dir)
    return accuracy.correction_gain(
        inputs["forecast_archive"], inputs["sites"], inputs["observations"]
    )


def stream_forecast_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score archived forecasts against streaming readings, tracking daily error per sensor."""
    return follow_scores(create_deployment(spark, data_dir))


def _load_actuals(inputs: Inputs) -> DataFrame:
    candidates = accuracy.filter_to_target_times(
        inputs["readings"], inputs["forecast_archive"]
    )
    return readings.keep_last(candidates, by_hour=False)
