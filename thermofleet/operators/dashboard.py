"""Dashboard datasets: status cards, chart series and site health metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.times import DISPLAY_TIME_FORMAT, SECOND_FORMAT, format_time
from thermofleet.settings import DEFAULTS, Settings

# Display labels for the two chart series and for missing station data.
FORECAST_SERIES = "KNN Forecast"
LIVE_SERIES = "Live Sensor"
NO_OBSERVATION = "Offline"
NO_TEMPERATURE = "N/A"


def build_status_board(
    observations: DataFrame,
    latest_readings: DataFrame,
    biases: DataFrame,
    forecasts: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the sensor, station, bias and next-hour cards for each site in `observations`."""
    zone_suffix = F.lit(f" ({settings.zone_label})")
    official_label = F.concat(format_time("obs_ts", SECOND_FORMAT), zone_suffix)
    official_text = F.when(F.isnull("ref_temp"), NO_TEMPERATURE).otherwise(
        F.format_string("%.1f°C", "ref_temp")
    )
    return (
        observations.join(latest_readings, "device_id", "left")
        .join(biases, "device_id", "left")
        .join(_next_hour_forecast(forecasts), "device_id", "left")
        .fillna(0.0, ["latest_error", "bias"])
        .select(
            "device_id",
            F.col("ts").alias("sensor_ts"),
            F.col("temp").alias("sensor_temp"),
            F.col("obs_ts").alias("official_ts"),
            F.col("ref_temp").alias("official_temp"),
            "latest_error",
            "bias",
            "next_hour_temp",
            F.concat(format_time("ts", DISPLAY_TIME_FORMAT), zone_suffix).alias(
                "sensor_label"
            ),
            F.coalesce(official_label, F.lit(NO_OBSERVATION)).alias("official_label"),
            official_text.alias("official_text"),
            F.expr("ts IS NOT NULL AND next_hour_ts IS NOT NULL AS ready"),
        )
    )


def build_site_states(
    sites: DataFrame,
    new_readings: DataFrame,
    latest_readings: DataFrame,
    biases: DataFrame,
    forecasts: DataFrame,
    archive: DataFrame,
) -> DataFrame:
    """Summarise each site's new and latest readings, error log, forecast and snapshot count."""
    forecast_summary = forecasts.groupBy("device_id").agg(
        F.max("issued_at").alias("issued_at"),
        F.min_by("corrected_temp", "target_ts").alias("next_hour_temp"),
    )
    added_counts = new_readings.groupBy("device_id").agg(
        F.count("*").alias("rows_added")
    )
    snapshot_counts = archive.groupBy("device_id").agg(
        F.count_distinct("issued_at").alias("n_snapshots")
    )
    for metrics in (
        added_counts,
        latest_readings,
        biases,
        forecast_summary,
        snapshot_counts,
    ):
        sites = sites.join(metrics, "device_id", "left")
    return sites.fillna(
        0, ["rows_added", "latest_error", "bias", "n_snapshots"]
    ).selectExpr(
        "device_id",
        "rows_added",
        "ts AS sensor_ts",
        "temp AS sensor_temp",
        "last_minute",
        "latest_error",
        "bias",
        "issued_at",
        "next_hour_temp",
        "n_snapshots",
        "ts IS NOT NULL AND issued_at IS NOT NULL AS ready",
    )


def build_refreshed_board(
    observations: DataFrame,
    new_readings: DataFrame,
    coverage: DataFrame,
    biases: DataFrame,
    forecasts: DataFrame,
) -> DataFrame:
    """Build post-refresh cards for each site in `observations`, with its count of new readings."""
    added_counts = new_readings.groupBy("device_id").agg(
        F.count("*").alias("rows_added")
    )
    return (
        observations.join(added_counts, "device_id", "left")
        .join(coverage, "device_id", "left")
        .join(biases, "device_id", "left")
        .join(_next_hour_forecast(forecasts), "device_id", "left")
        .selectExpr(
            "device_id",
            "coalesce(rows_added, 0) AS rows_added",
            "latest_ts AS sensor_ts",
            "latest_temp AS sensor_temp",
            "ref_temp AS official_temp",
            "latest_error",
            "bias",
            "next_hour_temp",
            "next_hour_temp IS NOT NULL AS ready",
        )
    )


def curve(forecasts: DataFrame, latest_readings: DataFrame) -> DataFrame:
    """Return chart points for the forecast and latest reading of each sensor that has both."""
    forecast_points = forecasts.groupBy("device_id").agg(
        F.expr(f"""collect_list(struct('{FORECAST_SERIES}' AS series, target_ts AS ts,
                                    corrected_temp AS temp)) AS line""")
    )
    return forecast_points.join(latest_readings, "device_id").selectExpr(
        "device_id",
        f"inline(array_append(line, struct('{LIVE_SERIES}' AS series, ts, temp)))",
    )


def health(
    sites: DataFrame, coverage: DataFrame, biases: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Report whether each site has readings, a bias and a forecast, with sample values of each."""
    forecast_summary = forecasts.groupBy("device_id").agg(
        F.count("*").cast("int").alias("forecast_rows"),
        *(
            F.expr(
                f"max(corrected_temp) FILTER (WHERE lead_hours = {lead}) AS temp_{lead}h"
            )
            for lead in (1, 2, 3)
        ),
    )
    return (
        sites.join(coverage, "device_id", "left")
        .join(biases, "device_id", "left")
        .join(forecast_summary, "device_id", "left")
        .fillna(0, ["n_readings", "training_hours", "forecast_rows"])
        .selectExpr(
            "device_id",
            "n_readings",
            "n_readings > 0 AS has_readings",
            "latest_ts",
            "latest_temp",
            "bias",
            "appended AS bias_updated",
            "training_hours",
            "forecast_rows",
            "forecast_rows > 0 AS has_forecast",
            "temp_1h",
            "temp_2h",
            "temp_3h",
        )
    )


def _next_hour_forecast(forecasts: DataFrame) -> DataFrame:
    return forecasts.groupBy("device_id").agg(
        F.min("target_ts").alias("next_hour_ts"),
        F.min_by("corrected_temp", "target_ts").alias("next_hour_temp"),
    )
