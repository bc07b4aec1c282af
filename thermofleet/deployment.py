"""Locations and layouts of a fleet's input tables and job-managed tables."""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from thermofleet.functions.features import time_features
from thermofleet.functions.times import DateRanges, in_date_ranges
from thermofleet.operators import archive, calibration, hours, readings, stations
from thermofleet.operators.calibration import ENTRY_SCHEMA
from thermofleet.settings import DEFAULTS, Settings
from thermofleet.sources.device_files import DeviceFileStore
from thermofleet.sources.inputs import SCHEMAS, Inputs
from thermofleet.sources.storage import Table, Commit

# Growing tables compact their changes after one day of five-minute cycles.
CYCLES_PER_DAY = 288

_MEASUREMENT_SCHEMA = "temp double, humidity double, pressure double"
_ENTRIES_SCHEMA = f"entries array<struct<{ENTRY_SCHEMA}>>"
_BIAS_SCHEMA = f"n_entries int, last_minute timestamp_ntz, latest_error double, bias double, {_ENTRIES_SCHEMA}"
_FORECAST_SCHEMA = f"{SCHEMAS['forecast_archive']}, bias double"
_TEMPERATURE_SCHEMA = "seq bigint, device_id string, ts timestamp_ntz, temp double"
_OBSERVATION_SCHEMA = (
    "station_id string, obs_ts timestamp_ntz, ref_temp double, humidity double"
)


class TableLayout(NamedTuple):
    """Storage configuration for a managed table; see `Table`."""

    schema: str
    key: Sequence[str] = ()
    dated_by: str | None = None
    max_changes: int | None = CYCLES_PER_DAY


def _state_table_layout(schema: str, key: str) -> TableLayout:
    """Return the layout for a frequently read, fleet-sized state table that most cycles rewrite."""
    return TableLayout(schema, key=[key], max_changes=12)


TABLES = {
    # `History` compacts these three tables and keeps them in sync.
    "reading_store": TableLayout(
        f"device_id string, ts timestamp_ntz, seq bigint, payload_id bigint, {_MEASUREMENT_SCHEMA}",
        dated_by="ts",
        max_changes=None,
    ),
    "reading_hours": TableLayout(hours.SCHEMA, max_changes=None),
    "reading_totals": TableLayout(hours.TOTALS_SCHEMA, max_changes=None),
    # IDs of payloads already processed by batch jobs.
    "sensor_receipts": TableLayout("payload_id bigint"),
    "station_receipts": TableLayout("payload_id bigint"),
    "replay_receipts": TableLayout("payload_id bigint"),
    "sensor_rejects": TableLayout(
        "payload_id bigint, device_id string, pos int, raw_time string, fault string"
    ),
    "station_rejects": TableLayout("payload_id bigint, fault string"),
    "journal": TableLayout(
        "payload_id bigint, device_id string, fetched_at timestamp_ntz, outcome string, "
        "rows_added bigint, appended boolean, bias double, rows_archived bigint",
        dated_by="fetched_at",
    ),
    "station_reports": TableLayout(
        f"{_OBSERVATION_SCHEMA}, payload_id bigint, fetched_at timestamp_ntz",
        dated_by="fetched_at",
    ),
    "observation_store": TableLayout(SCHEMAS["observations"], dated_by="obs_ts"),
    "station_directory": TableLayout(
        "station_id string, name string, latitude string, longitude string",
        key=["station_id"],
    ),
    "paired_sites": TableLayout(SCHEMAS["sites"]),
    "error_history": TableLayout(SCHEMAS["bias_log"], dated_by="obs_minute"),
    "error_logs": _state_table_layout(
        f"device_id string, appended boolean, {_ENTRIES_SCHEMA}", "device_id"
    ),
    "published": _state_table_layout(
        f"{_FORECAST_SCHEMA}, hour int, doy int, hour_sin double, hour_cos double, doy_sin double, "
        "doy_cos double",
        key="device_id",
    ),
    "archive": TableLayout(
        f"{_FORECAST_SCHEMA}, payload_id bigint", dated_by="target_ts"
    ),
    "live_readings": _state_table_layout(
        f"device_id string, seq bigint, ts timestamp_ntz, {_MEASUREMENT_SCHEMA}",
        key="device_id",
    ),
    "live_bias": _state_table_layout(
        f"device_id string, n_accepted bigint, {_BIAS_SCHEMA}", key="device_id"
    ),
    "matched_bias": TableLayout(f"device_id string, {_BIAS_SCHEMA}"),
    "live_observations": _state_table_layout(
        f"{_OBSERVATION_SCHEMA}, payload_id bigint, n_observations bigint",
        key="station_id",
    ),
    "live_hours": TableLayout(
        "device_id string, hour_start timestamp_ntz, n_temps bigint, temp double",
        key=["device_id", "hour_start"],
        dated_by="hour_start",
    ),
    "live_errors": TableLayout(
        "device_id string, obs_minute timestamp_ntz, reading_ts timestamp_ntz, local_temp double, "
        "ref_temp double, error double",
        key=["device_id", "obs_minute"],
        dated_by="obs_minute",
    ),
    "live_scores": TableLayout(
        "device_id string, target_date date, n_pairs bigint, mae double, worst_error double",
        key=["device_id", "target_date"],
        dated_by="target_date",
    ),
    # State that streams persist across batches, in addition to their checkpoints.
    "streams/hourly_means/readings": TableLayout(_TEMPERATURE_SCHEMA, dated_by="ts"),
    "streams/scores/actuals": TableLayout(_TEMPERATURE_SCHEMA, dated_by="ts"),
    "streams/errors/readings": TableLayout(_TEMPERATURE_SCHEMA, dated_by="ts"),
    "streams/errors/observations": TableLayout(
        "station_id string, obs_minute timestamp_ntz, obs_ts timestamp_ntz, ref_temp double",
        dated_by="obs_ts",
    ),
    "streams/station_feed/observations": TableLayout(
        f"{_OBSERVATION_SCHEMA}, payload_id bigint, n_observations bigint",
        dated_by="obs_ts",
    ),
}
# Order-sensitive streams also store the last sequence number of each backlog chunk (`cuts`), each
# batch's high-water mark (`marks`), and sequence numbers that arrived after a higher one had been
# processed (`late_arrivals`).
TABLES |= {
    f"streams/{stream}/{name}": TableLayout(schema)
    for stream in ("ingest", "service", "station_feed", "errors", "bias", "scores")
    for name, schema in {
        "cuts": "last bigint",
        "marks": "numbered_by string, after bigint",
        "late_arrivals": "numbered_by string, number bigint, after bigint",
    }.items()
}

# Format of each per-sensor file type.
FILE_FORMATS = {
    "forecast_files": "csv",
    "forecast_documents": "json",
    "bias_files": "json",
    "reading_files": "csv",
}


@dataclass(frozen=True)
class Deployment:
    """The inputs, settings and managed tables of one fleet.

    Managed tables are stored at `<state_dir>/<name>` unless overridden in `locations`. Some are
    seeded with a cleaned copy of an input table and are read in its place from then on.
    """

    inputs: Inputs
    state_dir: str
    settings: Settings = DEFAULTS
    locations: Mapping[str, str] = field(default_factory=dict)
    listings: dict[str, list[Commit]] | None = field(default=None, repr=False)

    @property
    def spark(self) -> SparkSession:
        return self.inputs.spark

    def location(self, name: str) -> str:
        """Return the path of a managed table, export or stream checkpoint."""
        return self.locations.get(name, f"{str(self.state_dir).rstrip('/')}/{name}")

    def table(self, name: str) -> Table:
        """Return a managed table, whether or not it has been written yet."""
        layout = TABLES[name]._asdict()
        return Table(self.spark, self.location(name), listings=self.listings, **layout)

    def files(self, name: str) -> DeviceFileStore:
        """Return the store for a per-sensor file type."""
        return DeviceFileStore(self.spark, self.location(name), FILE_FORMATS[name])

    def adopt(self, name: str) -> Table:
        """Return a table ready for writes, seeding it from its input if it has no commits."""
        source, prepare = self._continued(name)
        table = self.table(name)
        if not table.writes() and source in self.inputs:
            table.replace(prepare(self.inputs[source]), "adopted")
        return table

    def current(
        self, name: str, before: str | None = None, dates: DateRanges | None = None
    ) -> DataFrame:
        """Read a table without seeding it, falling back to its input if it has no commits."""
        source, prepare = self._continued(name)
        table = self.table(name)
        if table.writes(before):
            return table.read(before, dates)
        source_df = self.inputs[source]
        return prepare(
            source_df
            if dates is None
            else source_df.where(in_date_ranges(table.dated_by, dates))
        )

    def sites(self) -> DataFrame:
        """Return the configured sites, using the paired station unless a site has since moved."""
        sites_df = self.inputs["sites"]
        pairings = self.table("paired_sites")
        if not pairings.writes():
            return sites_df
        join_keys = ["device_id", "lat", "lon"]
        return sites_df.join(
            pairings.read().withColumnRenamed("station_id", "paired"), join_keys, "left"
        ).selectExpr(*join_keys, "coalesce(paired, station_id) AS station_id")

    def installation_files(self, name: str) -> DataFrame:
        """Return `reading_files` or `bias_files` per device, preferring written files to inputs."""
        written_df = self.files(name).read()
        return (
            self.inputs[name]
            .join(written_df, "device_id", "left_anti")
            .unionByName(written_df)
        )

    def _continued(self, name: str) -> tuple[str, Callable[[DataFrame], DataFrame]]:
        return {
            "reading_store": ("readings", readings.keep_last),
            "observation_store": ("observations", lambda df: df),
            "station_directory": ("stations", stations.entries),
            "error_history": ("bias_log", lambda df: df),
            "error_logs": (
                "bias_log",
                lambda df: calibration.build_logs_by_arrival(df, self.settings),
            ),
            "archive": ("forecast_archive", lambda df: df),
            "published": (
                "forecast_archive",
                lambda df: archive.current(df).withColumns(time_features("target_ts")),
            ),
        }[name]


def job(function: Callable) -> Callable:
    """Cache table listings for a job, so it lists each table once and then sees only its own writes."""

    @functools.wraps(function)
    def wrapper(deployment: Deployment, *args, **kwargs):
        if deployment.listings is None:
            deployment = replace(deployment, listings={})
        return function(deployment, *args, **kwargs)

    return wrapper
