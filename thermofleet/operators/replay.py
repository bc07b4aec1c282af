"""Replay service cycles in one batch, each using only the data that had arrived when it ran.

A *cycle* is a payload that added readings. Every cycle only appends readings later than the
previous cycle's, so its snapshot of the store is the final store up to a `cutoff`. Matching and
forecasting therefore run for all cycles in parallel; only the error log is updated sequentially.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.smoothing import compute_bias
from thermofleet.functions.times import floor_minute
from thermofleet.operators import calibration, forecast, observations
from thermofleet.operators.nearest_time import (
    prune_boundary_readings,
    pick_nearest_reading,
    with_adjacent_readings,
)
from thermofleet.settings import DEFAULTS, Settings

_CYCLE_KEY = ("payload_id", "device_id")


def build_cycles(new_readings: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return one row per payload that added readings, with its run time and data cutoff."""
    return (
        new_readings.groupBy("payload_id")
        .agg(F.max("ts").alias("mark"))
        .join(payloads, "payload_id")
        .selectExpr(
            "device_id",
            "payload_id",
            "fetched_at AS issued_at",
            "least(mark, fetched_at) AS cutoff",
        )
    )


def join_cycle_observations(
    cycles: DataFrame, sites: DataFrame, reports: DataFrame
) -> DataFrame:
    """As-of join cycles to the station feed, keeping those with a usable observation.

    `probe_ts` is the lookup time for the matching reading: `obs_ts`, capped at the cutoff.
    """
    with_station = cycles.join(sites.select("device_id", "station_id"), "device_id")
    cycle_obs = observations.usable(
        observations.join_reports_as_of(with_station, reports, "issued_at")
    )
    return cycle_obs.selectExpr(
        *_CYCLE_KEY, "cutoff", "obs_ts", "ref_temp", "least(obs_ts, cutoff) AS probe_ts"
    )


def build_candidate_entries(
    cycles: DataFrame, cycle_obs: DataFrame, readings: DataFrame, edges: DataFrame
) -> DataFrame:
    """Build each cycle's candidate error log entry; `error` is null if the cycle has none."""
    edges = prune_boundary_readings(edges, cycle_obs.select("probe_ts"))
    entries = (
        with_adjacent_readings(cycle_obs, readings, "probe_ts", edges=edges)
        .withColumn(
            "local_temp", pick_nearest_reading("obs_ts", known_until="cutoff").temp
        )
        .withColumns(
            {"obs_minute": floor_minute("obs_ts"), "error": calibration.sensor_error()}
        )
        .select("payload_id", *calibration.ENTRY_FIELDS)
    )
    return cycles.join(entries, "payload_id", "left").withColumnRenamed(
        "payload_id", "entry_id"
    )


def predict_cycles(
    cycles: DataFrame,
    hours: DataFrame,
    readings: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the uncorrected forecast for every cycle."""
    return forecast.predict_fits(cycles, _CYCLE_KEY, hours, readings, settings)


def corrected(
    predictions: DataFrame, decisions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Bias-correct each cycle's forecast using the error log's `decisions` on candidate entries."""
    biases = decisions.where("offered").withColumns(
        {
            "payload_id": F.col("entry_id"),
            "bias": compute_bias("errors", settings.alpha),
        }
    )
    return forecast.apply_correction(predictions, biases, settings, _CYCLE_KEY)


def latest_forecast_per_sensor(forecasts: DataFrame) -> DataFrame:
    """Return the forecast from each sensor's latest cycle."""
    latest_cycles = forecasts.groupBy("device_id").agg(
        F.max("payload_id").alias("payload_id")
    )
    return forecasts.join(latest_cycles, "payload_id", "left_semi")


def journal(
    fetches: DataFrame,
    rejects: DataFrame,
    new_readings: DataFrame,
    decisions: DataFrame,
    archived: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build an audit record per fetch with its outcome and what it stored, logged and archived."""
    calibration_results = decisions.where("offered").select(
        F.col("entry_id").alias("payload_id"),
        "appended",
        compute_bias("errors", settings.alpha).alias("bias"),
    )
    for metrics in (
        rejects.where("pos IS NULL").select("payload_id", "fault"),
        new_readings.groupBy("payload_id").agg(F.count("*").alias("rows_added")),
        archived.groupBy("payload_id").agg(F.count("*").alias("rows_archived")),
        calibration_results,
    ):
        fetches = fetches.join(metrics, "payload_id", "left")
    outcome = """CASE WHEN rows_archived > 0 THEN 'published'
                      WHEN rows_added > 0 THEN 'short_history'
                      WHEN fault IS NOT NULL THEN 'fetch_failed'
                      ELSE 'nothing_new' END"""
    fill_values = {"rows_added": 0, "appended": False, "rows_archived": 0}
    return fetches.withColumn("outcome", F.expr(outcome)).fillna(fill_values)
