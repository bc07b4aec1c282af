"""Generate, publish, archive and export forecasts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.deployment import Deployment, job
from thermofleet.functions.features import time_features
from thermofleet.jobs.calibration import calibrate
from thermofleet.jobs.history import History
from thermofleet.operators import archive, calibration, training
from thermofleet.operators.forecast import apply_correction, predict_sensors
from thermofleet.session import materialize, run_concurrently
from thermofleet.sources import forecast_files


@job
def forecast(deployment: Deployment, as_of: datetime) -> DataFrame:
    """Calibrate, then forecast every sensor with enough history, and publish the result."""
    training_days = training.build_training_days(History(deployment).hourly(as_of))
    _, published = calibrate_and_publish(deployment, as_of, training_days)
    return published


@job
def forecast_from_live_tables(deployment: Deployment, as_of: datetime) -> DataFrame:
    """Forecast and publish from the streaming tables, without reading the raw history.

    The model is trained on the hourly means. Each sensor's log and bias are computed from its
    latest matched errors, and its latest reading is the starting point for blending.
    """
    settings = deployment.settings
    errors = deployment.table("live_errors").read().where("error IS NOT NULL")
    logs = calibration.with_bias(
        calibration.build_logs_by_event_time(errors, settings), settings
    )
    live_readings = deployment.table("live_readings").read()
    hourly = (
        deployment.table("live_hours")
        .read()
        .withColumn("n_readings", F.col("n_temps"))
        .join(
            live_readings.selectExpr(
                "device_id", "ts AS latest_ts", "temp AS latest_temp"
            ),
            "device_id",
        )
    )
    biases, predictions = run_concurrently(
        deployment.spark,
        lambda: deployment.table("matched_bias").replace(logs),
        lambda: materialize(
            predict_sensors(training.build_training_days(hourly), as_of, settings)
        ),
    )
    return publish(deployment, apply_correction(predictions, biases, settings))


def calibrate_and_publish(
    deployment: Deployment,
    as_of: datetime,
    training_days: DataFrame,
    observed: DataFrame | None = None,
    label: str | None = None,
    sensors: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Calibrate and predict concurrently, then publish. Return the biases and the forecasts."""
    biases, predictions = run_concurrently(
        deployment.spark,
        lambda: calibrate(deployment, as_of, observed, label, sensors),
        lambda: materialize(predict_sensors(training_days, as_of, deployment.settings)),
    )
    return biases, publish(
        deployment, apply_correction(predictions, biases, deployment.settings), label
    )


def publish(
    deployment: Deployment, forecasts: DataFrame, label: str | None = None
) -> DataFrame:
    """Overwrite each given sensor's entire published forecast, leaving other sensors unchanged."""
    return deployment.adopt("published").add(_with_features(forecasts), label)


def publish_if_newer(deployment: Deployment, snapshots: DataFrame) -> DataFrame:
    """Publish each sensor's latest snapshot if newer than its forecast, and return the table."""
    published = deployment.adopt("published")
    newer_forecasts = archive.filter_newer_forecasts(
        archive.current(snapshots), published.read()
    )
    published.add_if_any(_with_features(newer_forecasts))
    return published.read()


def take_snapshot(deployment: Deployment, as_of: datetime) -> DataFrame:
    """Idempotently archive the current forecasts with timestamp `as_of` and list all snapshots."""
    table = deployment.adopt("archive")
    table.add_if_any(
        archive.create_snapshots(deployment.current("published"), table.read(), as_of)
    )
    return archive.list_snapshots(table.read(), as_of)


def export_forecasts(deployment: Deployment) -> DataFrame:
    """Write each sensor's current forecast as a JSON document, and return the records read back."""
    files = deployment.files("forecast_documents")
    files.write(forecast_files.serialize_json(deployment.current("published")))
    return forecast_files.parse_json(files.read())


def export_snapshots(deployment: Deployment) -> DataFrame:
    """Write each sensor's archived forecasts as CSV, and return the records read back."""
    snapshots = archive.deduplicate_snapshots(deployment.current("archive"))
    return forecast_files.write_snapshots(
        snapshots, deployment.location("snapshot_exports")
    )


def _with_features(forecasts: DataFrame) -> DataFrame:
    return forecasts.withColumns(time_features("target_ts"))
