"""Streaming calibration: match observations to readings and aggregate the errors into a bias."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.deployment import Deployment
from thermofleet.functions.times import floor_hour
from thermofleet.operators import calibration, log_queue, observations, readings
from thermofleet.operators.comparison import MATCH_TOLERANCE
from thermofleet.operators.nearest_time import (
    hours_within_tolerance,
    with_nearest_reading,
)
from thermofleet.streaming.readings import read_temperature_stream
from thermofleet.streaming.runner import UNTIL_DONE, Pace, recall, run

# A new reading triggers a rematch of every hour within the match tolerance, and observations in
# those hours can match readings up to one more tolerance away.
_REMATCH_WINDOW = timedelta(hours=1) + 2 * MATCH_TOLERANCE


def follow_errors(deployment: Deployment, pace: Pace = UNTIL_DONE) -> DataFrame:
    """Match each observation to its sites' nearest readings, regardless of arrival order.

    A late reading may be closer than the current match, so each micro-batch rematches the
    observations around its readings and upserts the results.
    """
    output_table = deployment.table("live_errors")
    readings_state = deployment.table("streams/errors/readings")
    obs_state = deployment.table("streams/errors/observations")

    def process_batch(batch: DataFrame, label: str) -> None:
        event_times = batch.select(F.coalesce("ts", "obs_ts").alias("at"))
        prior_readings = recall(readings_state, label, event_times, _REMATCH_WINDOW)
        prior_obs = recall(obs_state, label, event_times, MATCH_TOLERANCE)

        deduped = readings.keep_first(batch).join(
            prior_readings, ["device_id", "ts"], "left_anti"
        )
        new_readings = readings_state.add(deduped, label)
        deduped = observations.first_per_minute(batch)
        new_obs = obs_state.add(
            deduped.join(prior_obs, ["station_id", "obs_minute"], "left_anti"), label
        )

        sites = deployment.sites()
        obs_to_match = observations.join_to_sites(new_obs, sites).unionByName(
            _get_observations_to_rematch(prior_obs, sites, new_readings)
        )
        candidates = new_readings.unionByName(prior_readings)
        matched = with_nearest_reading(
            obs_to_match, candidates, "obs_ts", MATCH_TOLERANCE
        )
        matched = matched.where("reading_ts IS NOT NULL")
        output_table.add(matched.withColumn("error", calibration.sensor_error()), label)

    combined_stream = read_temperature_stream(deployment).unionByName(
        deployment.inputs.stream("observations"), allowMissingColumns=True
    )
    run(deployment, "errors", combined_stream, process_batch, pace, ["seq", "obs_id"])
    return output_table.read().where("local_temp IS NOT NULL")


def follow_bias(deployment: Deployment, pace: Pace = UNTIL_DONE) -> DataFrame:
    """Update each sensor's bounded error log and bias as matched errors arrive."""
    output_table = deployment.table("live_bias")
    settings = deployment.settings

    def process_batch(batch: DataFrame, label: str) -> None:
        new_entries = calibration.clean_entries(batch).where("error IS NOT NULL")
        device_ids = new_entries.select("device_id").distinct()
        logs = output_table.read(before=label).join(
            device_ids, "device_id", "left_semi"
        )
        decisions = log_queue.append_sequentially(logs, new_entries, settings)
        accepted_counts = (
            decisions.where("offered AND appended")
            .selectExpr("device_id", "1L AS n_accepted")
            .unionByName(logs.select("device_id", "n_accepted"))
            .groupBy("device_id")
            .agg(F.sum("n_accepted").alias("n_accepted"))
        )
        biases = calibration.with_bias(
            log_queue.build_logs_from_decisions(decisions, settings), settings
        )
        output_table.add(biases.join(accepted_counts, "device_id"), label)

    run(
        deployment,
        "bias",
        deployment.inputs.stream("bias_log"),
        process_batch,
        pace,
        ["entry_id"],
    )
    return output_table.read().drop("entries")


def _get_observations_to_rematch(
    prior_obs: DataFrame, sites: DataFrame, new_readings: DataFrame
) -> DataFrame:
    """Return prior observations for sites with a new reading in or near the observation's hour."""
    affected_hours = new_readings.select(
        "device_id",
        F.explode(hours_within_tolerance("ts", MATCH_TOLERANCE)).alias("hour_start"),
    ).distinct()
    return (
        affected_hours.join(sites.select("device_id", "station_id"), "device_id")
        .join(
            prior_obs.withColumn("hour_start", floor_hour("obs_ts")),
            ["station_id", "hour_start"],
        )
        .drop("hour_start")
    )
