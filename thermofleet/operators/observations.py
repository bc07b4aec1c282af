"""Validate and deduplicate official observations, and match them to sites at a point in time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.numbers import finite_or_null
from thermofleet.functions.times import floor_minute, moment
from thermofleet.operators.fan_out import fan_out
from thermofleet.operators.ordering import top_n_per_key, with_preceding_max

IS_USABLE = "obs_ts IS NOT NULL AND ref_temp IS NOT NULL"


def usable(observations: DataFrame) -> DataFrame:
    """Keep the observations that have both a timestamp and a finite temperature."""
    return observations.withColumn("ref_temp", finite_or_null("ref_temp")).where(
        IS_USABLE
    )


def first_per_minute(observations: DataFrame) -> DataFrame:
    """Return the first usable observation received for each station and `obs_minute`."""
    return (
        usable(observations)
        .groupBy("station_id", floor_minute("obs_ts").alias("obs_minute"))
        .agg(*(F.min_by(name, "obs_id").alias(name) for name in ("obs_ts", "ref_temp")))
    )


def join_to_sites(observations: DataFrame, sites: DataFrame) -> DataFrame:
    """Join each observation to every site that is paired with its station."""
    return fan_out(
        observations, sites.select("device_id", "station_id"), "station_id", "device_id"
    )


def latest(observations: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return each station's latest observation as first received, even if it has no temperature."""
    time_filter = (
        F.col("obs_ts") <= moment(as_of) if as_of else F.col("obs_ts").isNotNull()
    )
    latest_obs = top_n_per_key(
        observations.where(time_filter), ["station_id"], [F.desc("obs_ts"), "obs_id"]
    )
    return latest_obs.select(
        "station_id", "obs_ts", finite_or_null("ref_temp").alias("ref_temp")
    )


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return each station's report from the latest payload that includes the station."""
    return top_n_per_key(reports, ["station_id"], [F.desc("payload_id")]).drop(
        "fetched_at"
    )


def current_per_site(sites: DataFrame, current_obs: DataFrame) -> DataFrame:
    """Left join each site to its station's single current observation and add a `usable` flag."""
    value_cols = [name for name in current_obs.columns if name != "station_id"]
    return sites.join(current_obs, "station_id", "left").selectExpr(
        "device_id", "station_id", *value_cols, f"{IS_USABLE} AS usable"
    )


def join_reports_as_of(probes: DataFrame, reports: DataFrame, time: str) -> DataFrame:
    """Add the `obs_ts` and `ref_temp` that `get_latest_reports` would return as of each `time`.

    Probes with a null `station_id` are dropped.
    """
    probe_events = probes.where("station_id IS NOT NULL").selectExpr(
        "station_id", f"{time} AS at", "TRUE AS asks", "struct(*) AS moment"
    )
    report_events = reports.selectExpr(
        "station_id",
        "fetched_at AS at",
        "FALSE AS asks",
        "struct(payload_id, obs_ts, ref_temp) AS report",
    )
    events = report_events.unionByName(probe_events, allowMissingColumns=True)
    sliced = events.withColumn("slice", floor_minute("at"))
    return (
        with_preceding_max(sliced, "station_id", ["at", "asks"], "report", "known")
        .where("asks")
        .select("moment.*", "known.obs_ts", "known.ref_temp")
    )


def find_new_reports(reports: DataFrame, existing: DataFrame) -> DataFrame:
    """Return usable reports whose station and timestamp have no usable observation in `existing`.

    Duplicates are resolved by keeping the report from the earliest payload.
    """
    join_keys = ["station_id", "obs_ts"]
    return (
        usable(reports)
        .groupBy(*join_keys)
        .agg(
            *(
                F.min_by(name, "payload_id").alias(name)
                for name in ("ref_temp", "humidity")
            ),
            F.min("payload_id").alias("payload_id"),
        )
        .join(usable(existing), join_keys, "left_anti")
    )
