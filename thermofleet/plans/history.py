"""Queries that compact, export and summarise the reading history and check its data quality."""

from pyspark.sql import DataFrame, SparkSession

from thermofleet.jobs import readings as reading_jobs
from thermofleet.operators import quality, readings
from thermofleet.plans.opening import create_deployment, open_inputs
from thermofleet.streaming.readings import follow_hourly_means, follow_latest_readings


def readings_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw history into the clean store and return the stored rows."""
    store = reading_jobs.compact_store(create_deployment(spark, data_dir))
    return store.select("device_id", "ts", "row_no", "seq", *readings.MEASURES)


def readings_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each sensor's clean history as CSV and return summary statistics for the files."""
    return reading_jobs.export_readings(create_deployment(spark, data_dir))


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's row counts, time range, latest reading and whether it is configured."""
    inputs = open_inputs(spark, data_dir)
    return quality.store_summary(inputs["readings"], inputs["sites"])


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full row of each sensor's latest reading, even if its temperature is null."""
    return readings.latest(open_inputs(spark, data_dir)["readings"])


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings into a table of the latest reading per sensor."""
    return follow_latest_readings(create_deployment(spark, data_dir))


def hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly mean of every measure for hours with at least one temperature."""
    history = open_inputs(spark, data_dir)["readings"]
    return readings.hourly_means(readings.keep_last(history, by_hour=False))


def stream_hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings, with late rows and corrections, into hourly mean temperatures."""
    return follow_hourly_means(create_deployment(spark, data_dir))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each sensor's history: consecutive hours with no temperature to train on."""
    return quality.find_gaps(_load_clean_readings(spark, data_dir))


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late rows and corrections per sensor that an incremental load would discard."""
    return quality.count_by_arrival_status(open_inputs(spark, data_dir)["readings"])


def active_sensors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many sensors reported temperatures per day and per trailing 15-day window."""
    return quality.estimate_active_sensors(open_inputs(spark, data_dir)["readings"])


def daily_temp_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's daily low, median and high, robust to isolated fault codes."""
    return quality.daily_quantiles(_load_clean_readings(spark, data_dir))


def _load_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.keep_last(
        readings.select_temperatures(open_inputs(spark, data_dir)["readings"])
    )
