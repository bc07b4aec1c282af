"""Maintain the observation history, the station directory and the site-to-station mapping."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.deployment import Deployment
from thermofleet.functions.times import moment
from thermofleet.jobs import intake
from thermofleet.operators import observations, stations
from thermofleet.operators.ordering import assign_sequence_numbers
from thermofleet.session import materialize
from thermofleet.sources import station_feed


def ingest_reports(deployment: Deployment) -> DataFrame:
    """Incrementally ingest new station payloads and return all reports ingested so far."""
    table = deployment.table("station_reports")
    receipts = deployment.table("station_receipts")
    landed = deployment.inputs["station_payloads"]
    ids = intake.find_unseen_ids(landed, receipts.read())
    if (payloads := intake.filter_by_ids(landed, ids)) is not None:
        # A failure before the receipts are written duplicates these reports on retry, which does
        # not affect any station's latest report.
        table.add(
            station_feed.parse_reports(
                _parse_station_records(deployment, payloads), deployment.settings
            )
        )
        receipts.add(ids)
    return table.read()


def known_observations(
    deployment: Deployment, as_of: datetime | None = None
) -> DataFrame:
    """Return each site's official observation, as used by all jobs in the deployment.

    Uses each station's latest stored report fetched by `as_of`. Stations without one fall back to
    their latest observation at `as_of` in the observation history or the live table.
    """
    stored = deployment.current("observation_store")
    live = (
        deployment.table("live_observations")
        .read()
        .withColumnRenamed("payload_id", "obs_id")
    )
    latest_observations = observations.latest(
        stored.unionByName(live.select(stored.columns)), as_of
    )
    reports = deployment.table("station_reports").read()
    if as_of:
        reports = reports.where(F.col("fetched_at") <= moment(as_of))
    latest_reports = observations.get_latest_reports(reports).select(
        latest_observations.columns
    )
    current = latest_observations.join(
        latest_reports, "station_id", "left_anti"
    ).unionByName(latest_reports)
    return observations.current_per_site(deployment.sites(), current)


def look_up_stations(deployment: Deployment) -> DataFrame:
    """Return each site's official observation from the latest payload that lists its station."""
    latest_reports = observations.get_latest_reports(ingest_reports(deployment))
    return observations.current_per_site(deployment.sites(), latest_reports)


def merge_observations(deployment: Deployment) -> DataFrame:
    """Append the feed's new observations to the history, and return them."""
    store = deployment.adopt("observation_store")
    stored = store.read()
    station_records = _parse_station_records(
        deployment, deployment.inputs["station_payloads"]
    )
    reports = station_feed.parse_reports(station_records, deployment.settings)
    new_reports = materialize(observations.find_new_reports(reports, stored))
    if not new_reports.isEmpty():
        store.add(
            assign_sequence_numbers(
                new_reports, ["payload_id", "station_id"], stored, "obs_id"
            )
        )
    return new_reports


def update_directory(deployment: Deployment) -> DataFrame:
    """Upsert new, moved and renamed stations from the feed, and return the action for each."""
    directory = deployment.adopt("station_directory")
    station_records = _parse_station_records(
        deployment, deployment.inputs["station_payloads"]
    )
    reconciled = materialize(
        stations.reconcile_directory(directory.read(), station_records)
    )
    directory.add_if_any(reconciled.where("action IN ('inserted', 'updated')"))
    return reconciled


def pair_sites(deployment: Deployment) -> DataFrame:
    """Pair each site with its nearest station for future calibration, and report the changes."""
    directory = deployment.inputs["stations"]
    directory_table = deployment.table("station_directory")
    if directory_table.writes():
        # The updated directory has no download order, so break distance ties by station ID.
        directory = directory_table.read().withColumn("pos", F.col("station_id"))
    pairs = materialize(stations.pair_with_nearest(deployment.sites(), directory))
    deployment.table("paired_sites").replace(pairs)
    return pairs.select(
        "device_id",
        "old_station_id",
        "old_distance_km",
        "station_id",
        "distance_km",
        "changed",
    )


def _parse_station_records(deployment: Deployment, payloads: DataFrame) -> DataFrame:
    """Parse payloads into station records, writing malformed payloads to the rejects table."""
    parsed = materialize(station_feed.parse(payloads))
    intake.record_rejects(
        deployment.table("station_rejects"), parsed.where("fault IS NOT NULL")
    )
    return station_feed.listings(parsed)
