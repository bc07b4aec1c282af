"""End-to-end service cycles, from the raw feeds to published and archived forecasts.

All commits in a cycle share a label. A label that is present in the cycle's first table but
missing from its last marks an interrupted cycle. The next run resumes with that label and
performs only the missing writes.
"""

import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from thermofleet.deployment import Deployment, job
from thermofleet.jobs import intake
from thermofleet.jobs.calibration import append_error_history
from thermofleet.jobs.forecasting import calibrate_and_publish, publish
from thermofleet.jobs.history import History
from thermofleet.jobs.readings import load_in_turn, load_payloads
from thermofleet.jobs.stations import ingest_reports, look_up_stations
from thermofleet.operators import dashboard, log_queue, replay, training
from thermofleet.operators.pruning import covering_date_ranges
from thermofleet.session import materialize_lookup, materialize, run_concurrently

# Tables a cycle updates after the reading store. A new deployment seeds them during ingestion.
_CARRYOVER_TABLES = ("error_logs", "error_history", "published", "archive")


@job
def refresh(deployment: Deployment, as_of: datetime) -> DataFrame:
    """Ingest, then calibrate, forecast, publish and archive for sensors with new readings."""
    archive = deployment.table("archive")
    label = _resume_or_start_cycle(
        deployment, "cycle", first="reading_store", last="archive"
    )
    new_readings, observed = _load_feeds(deployment, label, _CARRYOVER_TABLES)
    if not deployment.table("reading_store").has(label):
        return archive.read_writes([])
    updated_sensors, training_days = _training_days(deployment, as_of, new_readings)
    _, published = calibrate_and_publish(
        deployment, as_of, training_days, observed, label, updated_sensors
    )
    return archive.add(published, label)


@job
def force_refresh(deployment: Deployment, as_of: datetime) -> DataFrame:
    """Ingest, then calibrate and forecast every site without archiving. Return per-site metrics."""
    new_readings, observed = _load_feeds(deployment)
    training_days = materialize(
        _training_days(deployment, as_of, deployment.sites())[1]
    )
    biases, published = calibrate_and_publish(
        deployment, as_of, training_days, observed
    )
    return dashboard.build_refreshed_board(
        observed,
        new_readings,
        training.summarise_coverage(training_days),
        biases,
        published,
    )


@job
def replay_payloads(deployment: Deployment) -> DataFrame:
    """Run one cycle per landed payload not yet in the journal, and return all their forecasts."""
    landed = deployment.inputs["sensor_payloads"]
    receipts = deployment.table("replay_receipts")
    label = _resume_or_start_cycle(
        deployment, "replay", first="replay_receipts", last="journal"
    )
    ids = receipts.add_if_any(
        intake.find_unseen_ids(landed, deployment.table("journal").read()), label
    )
    if (payloads := intake.filter_by_ids(landed, ids)) is None:
        return deployment.table("archive").read_writes([])
    return run_cycles(deployment, payloads, label)


@job
def run_cycles(deployment: Deployment, payloads: DataFrame, label: str) -> DataFrame:
    """Run and journal one cycle per payload, as of its fetch time, and return all the forecasts."""
    spark = deployment.spark
    settings = deployment.settings
    new_readings, reports, fetches, *_ = run_concurrently(
        spark,
        lambda: load_in_turn(deployment, payloads, label),
        lambda: ingest_reports(deployment),
        lambda: materialize(payloads.drop("body")),
        *(partial(deployment.adopt, name) for name in _CARRYOVER_TABLES),
    )
    cycles = materialize(replay.build_cycles(new_readings, fetches))
    observed, sensors, _ = run_concurrently(
        spark,
        lambda: materialize(
            replay.join_cycle_observations(cycles, deployment.sites(), reports)
        ),
        lambda: materialize_lookup(cycles.select("device_id").distinct()),
        History(deployment).roll_up,
    )
    history = History(deployment, sensors)

    def compute_log_decisions() -> DataFrame:
        same_hour_readings = history.in_hours_of(observed, "probe_ts")
        candidates = replay.build_candidate_entries(
            cycles, observed, same_hour_readings, history.edges()
        )
        logs = deployment.current("error_logs", before=label)
        return log_queue.append_sequentially(logs, materialize(candidates), settings)

    def predict() -> DataFrame:
        cutoff_hour_readings = history.in_hours_of(cycles, "cutoff")
        return materialize(
            replay.predict_cycles(
                cycles, history.hourly(), cutoff_hour_readings, settings
            )
        )

    decisions, predictions = run_concurrently(spark, compute_log_decisions, predict)
    archive = deployment.table("archive")
    if deployment.table("reading_store").has(label):
        forecasts = materialize(replay.corrected(predictions, decisions, settings))
        logs = log_queue.build_logs_from_decisions(decisions, settings)
        entries = decisions.where("offered AND appended")
        run_concurrently(
            spark,
            lambda: deployment.table("error_logs").add(logs, label),
            lambda: append_error_history(deployment, entries, ["turn"], label),
            lambda: publish(
                deployment, replay.latest_forecast_per_sensor(forecasts), label
            ),
            lambda: archive.add(forecasts, label),
        )
    archived = archive.read_labelled(label)
    journal = deployment.table("journal")
    if journal.writes(before=label):
        already_journaled = journal.read(
            before=label, dates=covering_date_ranges(fetches.select("fetched_at"))
        )
        fetches = fetches.join(already_journaled, "payload_id", "left_anti")
    rejects = deployment.table("sensor_rejects").read()
    journal.add(
        replay.journal(fetches, rejects, new_readings, decisions, archived, settings),
        label,
    )
    return archived


def _load_feeds(
    deployment: Deployment,
    label: str | None = None,
    tables_to_seed: tuple[str, ...] = (),
) -> list[DataFrame]:
    """Ingest both feeds and return the newly stored readings and each site's observation."""
    return run_concurrently(
        deployment.spark,
        lambda: load_payloads(deployment, label),
        lambda: materialize(look_up_stations(deployment)),
        *(partial(deployment.adopt, name) for name in tables_to_seed),
    )[:2]


def _training_days(
    deployment: Deployment, as_of: datetime, df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct sensors in `df` and their training days."""
    sensors, _ = run_concurrently(
        deployment.spark,
        lambda: materialize_lookup(df.select("device_id").distinct()),
        History(deployment).roll_up,
    )
    return sensors, training.build_training_days(
        History(deployment, sensors).hourly(as_of)
    )


def _resume_or_start_cycle(
    deployment: Deployment, prefix: str, first: str, last: str
) -> str:
    """Return the latest label with this prefix if its cycle is incomplete, or else a new label."""
    started_labels = [
        c.label
        for c in deployment.table(first).writes()
        if c.label.startswith(f"{prefix}-")
    ]
    if started_labels and not deployment.table(last).has(started_labels[-1]):
        return started_labels[-1]
    return f"{prefix}-{uuid.uuid4().hex}"
