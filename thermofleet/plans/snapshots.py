"""Queries that publish, archive, export, audit and re-correct forecast snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermofleet.functions.features import FEATURES
from thermofleet.functions.times import moment
from thermofleet.jobs import forecasting
from thermofleet.operators import archive, calibration, forecast, readings
from thermofleet.plans.moments import ARCHIVE_LOOKUP_AT, HISTORY_END, LAST_PUBLISHED_AT
from thermofleet.plans.opening import create_deployment, open_inputs


def forecast_publish(
    spark: SparkSession, data_dir: str, since: datetime = LAST_PUBLISHED_AT
) -> DataFrame:
    """Publish forecasts issued before `since`, refresh with newer ones, and return the result."""
    deployment = create_deployment(spark, data_dir, without=["forecast_archive"])
    snapshots = _load_archive(spark, data_dir)
    refreshed = F.col("issued_at") >= moment(since)
    forecasting.publish_if_newer(deployment, snapshots.where(~refreshed))
    return forecasting.publish_if_newer(deployment, snapshots.where(refreshed)).select(
        "device_id",
        "target_ts",
        "issued_at",
        *archive.VALUE_COLUMNS,
        refreshed.alias("refreshed")
    )


def archive_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Archive each sensor's current forecast with issue time `as_of`, and list all snapshots."""
    return forecasting.take_snapshot(create_deployment(spark, data_dir), as_of)


def forecast_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each current forecast as JSON for downstream consumers, and read it back."""
    records = forecasting.export_forecasts(create_deployment(spark, data_dir))
    return records.drop(*FEATURES)


def archive_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each sensor's snapshots as CSV to compare with its readings, and read them back."""
    return forecasting.export_snapshots(create_deployment(spark, data_dir))


def forecast_head(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return the first three hours of each current forecast, flagging expired hours."""
    return archive.head(archive.current(_load_archive(spark, data_dir)), as_of)


def gap_decay_blend(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Reapply the correction to current forecasts using the logged bias and latest reading."""
    inputs = open_inputs(spark, data_dir)
    return forecast.reapply_correction(
        archive.current(inputs["forecast_archive"]),
        calibration.with_bias(calibration.build_logs_by_arrival(inputs["bias_log"])),
        readings.latest(readings.until(inputs["readings"], as_of)),
    )


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each snapshot for completeness, duplicates and the gap since the previous one."""
    return archive.audit_snapshots(_load_archive(spark, data_dir))


def snapshot_lookup(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_LOOKUP_AT
) -> DataFrame:
    """Return the latest prediction issued at or before `as_of` for each target hour."""
    return archive.latest_predictions_as_of(_load_archive(spark, data_dir), as_of)


def snapshot_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.2
) -> DataFrame:
    """Return a reproducible random sample of whole snapshots."""
    return archive.sample(_load_archive(spark, data_dir), fraction)


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how the prediction for each target hour changed across snapshots."""
    return archive.summarise_revisions(_load_archive(spark, data_dir))


def _load_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_inputs(spark, data_dir)["forecast_archive"]
