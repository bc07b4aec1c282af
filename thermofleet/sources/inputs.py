"""Read-only access to the external Parquet input tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermofleet.functions.times import moment
from thermofleet.sources import storage

SCHEMAS = {
    "sites": "device_id string, lat double, lon double, station_id string",
    "readings": (
        "seq bigint, device_id string, ts timestamp_ntz, temp double, humidity double, "
        "pressure double"
    ),
    "sensor_payloads": "payload_id bigint, device_id string, fetched_at timestamp_ntz, body string",
    "reading_files": "device_id string, body string",
    "stations": (
        "pos bigint, station_id string, name string, latitude string, longitude string, "
        "curr_temp string"
    ),
    "station_payloads": "payload_id bigint, fetched_at timestamp_ntz, body string",
    "observations": (
        "obs_id bigint, station_id string, obs_ts timestamp_ntz, ref_temp double, humidity double"
    ),
    "bias_log": (
        "entry_id bigint, device_id string, obs_minute timestamp_ntz, error double, "
        "local_temp double, ref_temp double"
    ),
    "bias_files": "device_id string, body string",
    "forecast_archive": (
        "device_id string, issued_at timestamp_ntz, target_ts timestamp_ntz, lead_hours int, "
        "knn_temp double, corrected_temp double"
    ),
}


@dataclass(frozen=True)
class Inputs:
    """Input tables by name. A table whose path is unset or does not exist yet reads as empty.

    Attributes:
        limits: Inclusive cutoff per timestamp column; see `until`.
    """

    spark: SparkSession
    locations: Mapping[str, str]
    limits: Mapping[str, datetime] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := set(self.locations) - set(SCHEMAS):
            raise ValueError(f"Unknown input tables: {sorted(unknown)}")

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str, **overrides: str) -> Inputs:
        """Locate tables at `<folder>/<name>.parquet`; keyword arguments override table paths."""
        if not storage.exists(spark, folder):
            raise FileNotFoundError(f"No such folder of input tables: {folder}")
        locations = {
            name: f"{str(folder).rstrip('/')}/{name}.parquet" for name in SCHEMAS
        }
        return cls(spark, locations | overrides)

    def without(self, *names: str) -> Inputs:
        """Return a copy that treats the named tables as missing."""
        remaining = {
            name: path for name, path in self.locations.items() if name not in names
        }
        return replace(self, locations=remaining)

    def until(self, **limits: datetime) -> Inputs:
        """Return a point-in-time view of the inputs.

        For example, `until(fetched_at=t)` excludes rows whose `fetched_at` is after `t` or null.
        """
        return replace(self, limits=limits)

    def __contains__(self, name: str) -> bool:
        return name in self.locations and storage.exists(
            self.spark, self.locations[name]
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            return storage.create_empty_df(self.spark, SCHEMAS[name])
        return self._visible(
            self.spark.read.schema(SCHEMAS[name]).parquet(self.locations[name])
        )

    def stream(self, name: str, max_bytes: int | None = None) -> DataFrame:
        """Stream the table's files, oldest first, limiting each micro-batch to `max_bytes`."""
        parent, separator, basename = self.locations[name].rstrip("/").rpartition("/")
        # The file source requires a directory or a glob; a glob also matches a single-file table.
        pattern = (
            parent
            + separator
            + "{"
            + re.sub(r"([\\,{}\[\]*?])", r"\\\1", basename)
            + "}"
        )
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_bytes:
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        return self._visible(reader.parquet(pattern))

    def _visible(self, df: DataFrame) -> DataFrame:
        for time_col, cutoff in self.limits.items():
            if time_col in df.columns:
                df = df.where(F.col(time_col) <= moment(cutoff))
        return df
