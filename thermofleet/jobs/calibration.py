"""Update the per-sensor error logs and the full error history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.deployment import Deployment, job
from thermofleet.functions.times import moment
from thermofleet.jobs.history import History
from thermofleet.jobs.stations import ingest_reports, known_observations
from thermofleet.operators import calibration, comparison, observations
from thermofleet.operators.ordering import assign_sequence_numbers
from thermofleet.session import materialize_lookup, materialize, run_concurrently


@job
def calibrate(
    deployment: Deployment,
    as_of: datetime,
    observed: DataFrame | None = None,
    label: str | None = None,
    sensors: DataFrame | None = None,
) -> DataFrame:
    """Idempotently log each site's error against its latest observation and return sensor biases.

    If `sensors` is given, only those sensors are read, written and returned.
    """
    if observed is None and deployment.table("station_reports").writes():
        ingest_reports(deployment)
    table = (
        deployment.table("error_logs")
        if sensors is None
        else deployment.adopt("error_logs")
    )
    logs, _ = run_concurrently(
        deployment.spark,
        lambda: materialize(updated_logs(deployment, as_of, observed, sensors)),
        lambda: deployment.adopt("error_history"),
    )
    entries = logs.where("appended").selectExpr(
        "device_id", "inline(slice(entries, -1, 1))"
    )
    # Derive the default label from the log version so a retry does not duplicate the entries.
    version = max((commit.number for commit in table.writes()), default=0)
    append_error_history(
        deployment, entries, ["device_id"], label or f"after-logs-{version}"
    )
    written = table.replace(logs, label) if sensors is None else table.add(logs, label)
    return calibration.with_bias(written, deployment.settings).select(
        "device_id", "appended", "n_entries", "latest_error", "bias"
    )


def updated_logs(
    deployment: Deployment,
    as_of: datetime,
    observed: DataFrame | None = None,
    sensors: DataFrame | None = None,
) -> DataFrame:
    """Compute the updated error logs for `sensors` (default: all) without writing them.

    `observed` holds each site's observation and defaults to `known_observations`.
    """
    observed = known_observations(deployment, as_of) if observed is None else observed
    logs, sites = deployment.current("error_logs"), deployment.sites()
    if sensors is not None:
        observed, logs, sites = (
            df.join(sensors, "device_id", "left_semi") for df in (observed, logs, sites)
        )
    usable = materialize_lookup(
        observed.where("usable").select("device_id", "obs_ts", "ref_temp")
    )
    nearby_readings = History(deployment, sensors).around(
        usable, F.least("obs_ts", moment(as_of))
    )
    candidates = calibration.measure_errors(usable, nearby_readings, as_of)
    return calibration.append_if_absent(
        calibration.add_missing_logs(logs, sites), candidates, deployment.settings
    )


def append_error_history(
    deployment: Deployment,
    entries: DataFrame,
    order_by: list[str],
    label: str | None = None,
) -> None:
    """Append materialized entries to the error history, assigning IDs in `order_by` order."""
    history = deployment.adopt("error_history")
    if not entries.isEmpty():
        last_batch = history.read_writes(history.writes()[-1:])
        history.add(
            assign_sequence_numbers(entries, order_by, last_batch, "entry_id"), label
        )


@job
def backfill_errors(deployment: Deployment) -> DataFrame:
    """Backfill observed minutes missing from the error history and return the new entries.

    Each affected sensor's log is rebuilt from its latest minutes so its bias reflects the backfill.
    """
    existing_entries = deployment.adopt("error_history").read()
    matched = comparison.match_observations(
        deployment.sites(),
        observations.first_per_minute(deployment.current("observation_store")),
        deployment.current("reading_store"),
    )
    new_entries = materialize(
        comparison.find_unlogged_entries(matched, existing_entries)
    )
    affected_entries = existing_entries.join(
        new_entries.select("device_id").distinct(), "device_id", "left_semi"
    )
    affected_entries = affected_entries.unionByName(
        new_entries, allowMissingColumns=True
    )
    logs = calibration.build_logs_by_event_time(affected_entries, deployment.settings)
    deployment.adopt("error_logs").add_if_any(logs)
    append_error_history(deployment, new_entries, ["device_id", "obs_minute"])
    return new_entries
