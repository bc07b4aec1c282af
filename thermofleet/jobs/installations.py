"""Jobs for standalone installations, each of which has a CSV store and a JSON error log."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.deployment import Deployment, job
from thermofleet.jobs.stations import look_up_stations
from thermofleet.operators import calibration, csv_append, hours, readings, training
from thermofleet.operators.forecast import apply_correction, predict_sensors
from thermofleet.session import materialize, run_concurrently
from thermofleet.sources import bias_files, csv_stores, forecast_files


def extend_csv_stores(deployment: Deployment) -> DataFrame:
    """Append new payload items to their CSV stores, and return the appended values."""
    files = deployment.installation_files("reading_files")
    items = materialize(
        csv_append.filter_items_after_watermark(
            files, deployment.inputs["sensor_payloads"]
        )
    )
    appended = materialize(csv_append.align_to_header(items))
    if not appended.isEmpty():
        # Materialize the new contents first so a retried task never reads a file it overwrote.
        updated_files = materialize(csv_append.render_updated_stores(files, appended))
        deployment.files("reading_files").write(updated_files)
    return csv_append.values(appended)


def forecast_installations(deployment: Deployment, as_of: datetime) -> DataFrame:
    """Calibrate and forecast from installation files, then write and read back the forecasts."""
    settings = deployment.settings
    csv_rows = csv_stores.scan(deployment.installation_files("reading_files"))
    deduplicated = materialize(
        readings.keep_last(readings.until(csv_rows, as_of), by_hour=False)
    )

    def calibrate() -> DataFrame:
        entries = bias_files.scan(deployment.installation_files("bias_files"))
        logs = calibration.build_logs_by_arrival(
            entries.withColumnRenamed("pos", "entry_id"), settings
        )
        observed = look_up_stations(deployment).where("usable")
        candidates = calibration.measure_errors(observed, deduplicated, as_of)
        logs = calibration.add_missing_logs(logs, deployment.sites())
        return materialize(calibration.append_if_absent(logs, candidates, settings))

    def predict() -> DataFrame:
        training_days = training.build_training_days(hours.summarise(deduplicated))
        return materialize(predict_sensors(training_days, as_of, settings))

    logs, predictions = run_concurrently(deployment.spark, calibrate, predict)
    forecasts = apply_correction(
        predictions, calibration.with_bias(logs, settings), settings
    )
    _write_files(deployment, forecasts, logs.where("appended"))
    return forecast_files.parse_csv(deployment.files("forecast_files"))


def export_error_logs(deployment: Deployment) -> DataFrame:
    """Write each sensor's current error log to its JSON file, and return the entries read back."""
    files = deployment.files("bias_files")
    files.write(bias_files.render(deployment.current("error_logs")))
    return bias_files.scan(files.read())


@job
def export_current_files(deployment: Deployment) -> DataFrame:
    """Update each sensor's forecast CSV and JSON error log, and return their records."""
    _write_files(
        deployment, deployment.current("published"), deployment.current("error_logs")
    )
    position = (
        F.row_number().over(Window.partitionBy("device_id").orderBy("target_ts")) - 1
    )
    forecasts = forecast_files.parse_csv(deployment.files("forecast_files")).select(
        "device_id",
        F.lit("forecast"),
        position,
        "target_ts",
        "knn_temp",
        "corrected_temp",
    )
    logs = bias_files.scan(deployment.files("bias_files").read()).select(
        "device_id", F.lit("log"), "pos", "obs_minute", "local_temp", "error"
    )
    columns = ("device_id", "file_kind", "pos", "record_ts", "raw_temp", "value")
    return forecasts.union(logs).toDF(*columns)


def _write_files(deployment: Deployment, forecasts: DataFrame, logs: DataFrame) -> None:
    run_concurrently(
        deployment.spark,
        lambda: deployment.files("forecast_files").write(
            forecast_files.serialize_csv(forecasts)
        ),
        lambda: deployment.files("bias_files").write(bias_files.render(logs)),
    )
