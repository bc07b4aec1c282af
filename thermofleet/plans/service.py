"""Queries that run the forecast service end to end and build its dashboard views."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermofleet.deployment import Deployment
from thermofleet.jobs import (
    calibration,
    display,
    forecasting,
    health,
    installations,
    review,
    service,
    stations,
)
from thermofleet.plans.moments import (
    FEEDS_END,
    FEEDS_MIDWAY,
    HISTORY_END,
    RECALIBRATED_AT,
)
from thermofleet.plans.opening import create_deployment
from thermofleet.streaming.runner import Pace
from thermofleet.streaming.service import catch_up_and_forecast, serve

_TEMP_COLUMNS = ("knn_temp", "bias", "corrected_temp")


def calibrated_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Run the main job, which forecasts each sensor's next 48 hours.

    The forecast is bias-corrected and blended with the sensor's latest reading.
    """
    published = forecasting.forecast(_create_service_deployment(spark, data_dir), as_of)
    return published.select("device_id", "target_ts", "lead_hours", *_TEMP_COLUMNS)


def forecast_from_files(
    spark: SparkSession, data_dir: str, as_of: datetime = FEEDS_END
) -> DataFrame:
    """Write a forecast CSV for each standalone installation from its CSV store and JSON log."""
    forecasts = installations.forecast_installations(
        create_deployment(spark, data_dir), as_of
    )
    return forecasts.select(
        "device_id", "target_ts", "hour", "doy", "knn_temp", "corrected_temp"
    )


def refresh_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = FEEDS_END
) -> DataFrame:
    """Run one service cycle from the raw feeds for the sensors with new readings."""
    archived = service.refresh(_create_service_deployment(spark, data_dir), as_of)
    return archived.select(
        "device_id", "target_ts", "issued_at", "lead_hours", *_TEMP_COLUMNS
    )


def force_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = FEEDS_END
) -> DataFrame:
    """Refresh every site, with or without new readings, and return its updated metrics."""
    return service.force_refresh(_create_service_deployment(spark, data_dir), as_of)


def service_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the archive by replaying each cycle with only the data available at that time."""
    forecasts = service.replay_payloads(_create_service_deployment(spark, data_dir))
    return forecasts.select(
        "payload_id",
        "lead_hours",
        "device_id",
        "issued_at",
        "target_ts",
        *_TEMP_COLUMNS
    )


def stream_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming service over the payloads and return the final published forecasts."""
    deployment = _create_service_deployment(spark, data_dir)
    published = serve(deployment)
    snapshots = deployment.table("archive").read().where("lead_hours = 1")
    snapshot_counts = snapshots.groupBy("device_id").agg(
        F.count("*").alias("n_snapshots")
    )
    return published.join(snapshot_counts, "device_id").select(
        "device_id",
        "target_ts",
        "issued_at",
        "n_snapshots",
        "lead_hours",
        *_TEMP_COLUMNS
    )


def stream_cycle_journal(
    spark: SparkSession, data_dir: str, retries: int = 3
) -> DataFrame:
    """Run the streaming service, retrying failed cycles, and return each payload's outcome."""
    deployment = _create_service_deployment(spark, data_dir)
    serve(deployment, Pace(retries=retries))
    return deployment.table("journal").read()


def stream_live_tables_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Stream the history up to `as_of` into the live tables, and forecast from those alone."""
    deployment = _with_input_cutoffs(
        _create_service_deployment(spark, data_dir), ts=as_of, obs_ts=as_of
    )
    published = catch_up_and_forecast(deployment, as_of)
    entry_counts = (
        deployment.table("matched_bias").read().select("device_id", "n_entries")
    )
    return (
        published.join(entry_counts, "device_id", "left")
        .fillna(0, ["n_entries"])
        .select(
            "device_id",
            "target_ts",
            "lead_hours",
            _TEMP_COLUMNS[0],
            "n_entries",
            *_TEMP_COLUMNS[1:]
        )
    )


def service_accuracy_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the service, then score the archived forecasts against the stored readings."""
    deployment = create_deployment(spark, data_dir)
    service.replay_payloads(deployment)
    return review.review_accuracy(deployment)


def deployment_session(
    spark: SparkSession,
    data_dir: str,
    first_refresh_at: datetime = FEEDS_MIDWAY,
    second_refresh_at: datetime = FEEDS_END,
    recalibrate_at: datetime = RECALIBRATED_AT,
) -> DataFrame:
    """Refresh a single deployment twice, recalibrate it and return every site's state."""
    deployment = create_deployment(spark, data_dir)
    service.refresh(
        _with_input_cutoffs(deployment, fetched_at=first_refresh_at), first_refresh_at
    )
    service.refresh(deployment, second_refresh_at)
    calibration.calibrate(
        deployment, recalibrate_at, stations.look_up_stations(deployment)
    )
    return display.site_states(deployment)


def current_files_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = FEEDS_END
) -> DataFrame:
    """Return the state of each sensor's exported forecast and log files after a refresh."""
    deployment = create_deployment(spark, data_dir)
    installations.export_current_files(deployment)
    service.refresh(deployment, as_of)
    return installations.export_current_files(deployment)


def health_checks(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Check whether each site has readings, a computable bias and a forecast."""
    return health.check_health(create_deployment(spark, data_dir), as_of)


def status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's latest reading, reference observation, bias and next-hour forecast.

    Fallbacks are used for missing values.
    """
    return display.status_board(create_deployment(spark, data_dir))


def forecast_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's chart data: its current forecast and latest reading."""
    return display.forecast_curve(create_deployment(spark, data_dir))


def _create_service_deployment(spark: SparkSession, data_dir: str) -> Deployment:
    return create_deployment(spark, data_dir, without=["forecast_archive"])


def _with_input_cutoffs(deployment: Deployment, **cutoffs: datetime) -> Deployment:
    return replace(deployment, inputs=deployment.inputs.until(**cutoffs))
