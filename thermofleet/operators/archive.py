"""Forecast archive operations. A *snapshot* is the forecast for one sensor and issue time."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.functions.numbers import finite_or_null
from thermofleet.functions.times import (
    SNAPSHOT_LABEL_FORMAT,
    add_hours,
    floor_hour,
    format_time,
    moment,
)
from thermofleet.operators.ordering import top_n_per_key, with_preceding_max
from thermofleet.session import materialize_lookup
from thermofleet.settings import DEFAULTS, Settings

SNAPSHOT_KEY = ["device_id", "issued_at"]
VALUE_COLUMNS = ("lead_hours", "knn_temp", "corrected_temp")


def deduplicate_snapshots(archive: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate archived rows and replace non-finite temperatures with null.

    Rows are duplicates if they share a snapshot key, target time and all `extra_keys` columns.
    """
    return archive.groupBy(*SNAPSHOT_KEY, "target_ts", *extra_keys).agg(
        F.first("lead_hours").alias("lead_hours"),
        *(finite_or_null(F.first(name)).alias(name) for name in VALUE_COLUMNS[1:]),
    )


def current(archive: DataFrame) -> DataFrame:
    """Return the deduplicated rows of each sensor's latest snapshot."""
    latest_keys = archive.groupBy("device_id").agg(
        F.max("issued_at").alias("issued_at")
    )
    return deduplicate_snapshots(
        archive.join(materialize_lookup(latest_keys), SNAPSHOT_KEY, "left_semi")
    )


def head(forecasts: DataFrame, as_of: datetime, hours: int = 3) -> DataFrame:
    """Return the first `hours` rows per sensor, flagging those that have expired by `as_of`.

    Expects a single forecast per sensor.
    """
    return top_n_per_key(forecasts, ["device_id"], ["target_ts"], hours, "step").select(
        "device_id",
        "step",
        "issued_at",
        "target_ts",
        "corrected_temp",
        (F.col("target_ts") <= moment(as_of)).alias("expired"),
    )


def filter_newer_forecasts(forecasts: DataFrame, published: DataFrame) -> DataFrame:
    """Keep forecasts that are newer than their sensor's latest published forecast, if any."""
    latest_published = published.groupBy("device_id").agg(
        F.max("issued_at").alias("standing")
    )
    return (
        forecasts.join(latest_published, "device_id", "left")
        .where("standing IS NULL OR issued_at > standing")
        .drop("standing")
    )


def create_snapshots(
    forecasts: DataFrame, archive: DataFrame, as_of: datetime
) -> DataFrame:
    """Snapshot the forecasts at `as_of`, skipping sensors already archived at that time."""
    existing = archive.where(F.col("issued_at") == moment(as_of))
    return forecasts.join(existing, "device_id", "left_anti").withColumn(
        "issued_at", moment(as_of)
    )


def list_snapshots(archive: DataFrame, as_of: datetime) -> DataFrame:
    """List each snapshot's label, size and target range, flagging those issued at `as_of` as new."""
    return (
        deduplicate_snapshots(archive)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            format_time("issued_at", SNAPSHOT_LABEL_FORMAT).alias("label"),
            (F.col("issued_at") == moment(as_of)).alias("is_new"),
            F.count("*").alias("n_rows"),
            F.count("corrected_temp").alias("n_values"),
            F.min("target_ts").alias("first_target"),
            F.max("target_ts").alias("last_target"),
            F.max("corrected_temp").alias("max_temp"),
        )
    )


def audit_snapshots(archive: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Check each snapshot for completeness and duplicates, and add the previous issue time."""
    horizon = settings.horizon_hours
    issue_hour = floor_hour("issued_at")
    target = F.col("target_ts")
    is_expected_target = (
        (target == floor_hour(target))
        & (target > issue_hour)
        & (target <= add_hours(issue_hour, F.lit(horizon)))
    )
    snapshots = (
        archive.groupBy(*SNAPSHOT_KEY, "target_ts")
        .agg(
            F.count("*").alias("copies"),
            finite_or_null(F.first("corrected_temp")).alias("temp"),
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count("*").alias("n_targets"),
            F.sum(F.col("copies") - 1).alias("n_repeats"),
            (horizon - F.count_if(is_expected_target)).alias("n_missing"),
            F.count_if(F.isnull("temp")).alias("n_blank"),
        )
        .withColumn(
            "complete", F.expr(f"n_targets = {horizon} AND n_missing + n_blank = 0")
        )
        .withColumn("slice", F.to_date("issued_at"))
    )
    return with_preceding_max(
        snapshots,
        "device_id",
        order=["issued_at"],
        value="issued_at",
        name="previous_issued_at",
    )


def latest_predictions_as_of(archive: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest prediction issued at or before `as_of` for each sensor and target hour."""
    return (
        deduplicate_snapshots(archive.where(F.col("issued_at") <= moment(as_of)))
        .groupBy("device_id", "target_ts")
        .agg(
            F.max("issued_at").alias("issued_at"),
            *(F.max_by(name, "issued_at").alias(name) for name in VALUE_COLUMNS),
            F.count("*").alias("n_snapshots"),
        )
    )


def snapshot_hash_fraction() -> Column:
    """Hash the snapshot key to a deterministic pseudorandom value in [0, 1)."""
    return F.pmod(F.xxhash64(*SNAPSHOT_KEY), F.lit(2**53)) / 2**53


def sample(archive: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Return a deterministic, hash-based sample of whole snapshots."""
    return deduplicate_snapshots(archive.where(snapshot_hash_fraction() < fraction))


def summarise_revisions(archive: DataFrame) -> DataFrame:
    """Summarise how the prediction for each sensor and target hour changed across snapshots."""
    revision_window = Window.partitionBy("device_id", "target_ts").orderBy("issued_at")
    temp = F.col("corrected_temp")
    return (
        deduplicate_snapshots(archive)
        .where(temp.isNotNull())
        .withColumn("jump", F.abs(temp - F.lag(temp).over(revision_window)))
        .groupBy("device_id", "target_ts")
        .agg(
            F.count("*").alias("n_snapshots"),
            F.min("issued_at").alias("first_issued_at"),
            F.max("issued_at").alias("last_issued_at"),
            F.min_by(temp, "issued_at").alias("first_temp"),
            F.max_by(temp, "issued_at").alias("last_temp"),
            (F.max(temp) - F.min(temp)).alias("spread"),
            F.max("jump").alias("largest_jump"),
        )
        .where("n_snapshots > 1")
    )
