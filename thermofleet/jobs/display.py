"""Read-only dashboard jobs that report a deployment's current state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.deployment import Deployment, job
from thermofleet.jobs.history import History
from thermofleet.jobs.stations import known_observations
from thermofleet.operators import calibration, dashboard
from thermofleet.operators.ordering import top_n_per_key

_STREAMED_LOGS = ("live_bias", "matched_bias")


@job
def status_board(deployment: Deployment) -> DataFrame:
    """Return each site's live reading, official reading, bias and next-hour forecast."""
    return dashboard.build_status_board(
        known_observations(deployment),
        _live_readings(deployment),
        _biases(deployment),
        deployment.current("published"),
        deployment.settings,
    )


@job
def site_states(deployment: Deployment) -> DataFrame:
    """Return each site's stored state: readings, error log, forecast and snapshots."""
    return dashboard.build_site_states(
        deployment.sites(),
        deployment.table("reading_store").read().where("payload_id IS NOT NULL"),
        _live_readings(deployment),
        _biases(deployment),
        deployment.current("published"),
        deployment.current("archive"),
    )


@job
def forecast_curve(deployment: Deployment) -> DataFrame:
    """Return each sensor's current forecast and live reading as chart series."""
    return dashboard.curve(deployment.current("published"), _live_readings(deployment))


def _live_readings(deployment: Deployment) -> DataFrame:
    """Return each sensor's latest reading across the reading store and the live table."""
    stored = History(deployment).latest()
    live_table = deployment.table("live_readings")
    if not live_table.writes():
        return stored
    combined = stored.unionByName(live_table.read(), allowMissingColumns=True)
    return top_n_per_key(combined, ["device_id"], [F.desc("ts"), F.desc("seq")])


def _biases(deployment: Deployment) -> DataFrame:
    """Return each sensor's bias from the batch log, or from a streaming log if more recent."""
    logs = deployment.current("error_logs").select(
        "device_id", "entries", F.lit(0).alias("origin")
    )
    streaming_tables = [
        table for table in map(deployment.table, _STREAMED_LOGS) if table.writes()
    ]
    for origin, table in enumerate(streaming_tables, 1):
        logs = logs.union(table.read().select("device_id", "entries", F.lit(origin)))
    biases = calibration.with_bias(logs, deployment.settings)
    if not streaming_tables:
        return biases
    return top_n_per_key(biases, ["device_id"], [F.desc("last_minute"), "origin"])
