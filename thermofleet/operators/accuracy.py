"""Evaluate archived forecasts against actual measurements."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.numbers import TOLERANCE
from thermofleet.functions.times import floor_hour, tumbling_hour
from thermofleet.operators import observations as official
from thermofleet.operators.archive import (
    SNAPSHOT_KEY,
    deduplicate_snapshots,
    snapshot_hash_fraction,
)
from thermofleet.operators.nearest_time import (
    with_adjacent_readings,
    with_nearest_reading,
)
from thermofleet.operators.quality import QUANTILE_ACCURACY
from thermofleet.session import materialize_lookup, materialize
from thermofleet.settings import DEFAULTS, Settings

_PREDICTION_COLUMNS = (*SNAPSHOT_KEY, "target_ts", "lead_hours", "corrected_temp")


def filter_to_target_times(readings: DataFrame, archive: DataFrame) -> DataFrame:
    """Filter out readings that cannot match a target time, before any shuffle.

    Targets normally fall on the hour, while few readings do. If the archive has off-hour targets,
    readings at exactly those times are also kept.
    """
    bucketed = readings.withColumn("hour_start", tumbling_hour("ts"))
    filtered = bucketed.where("ts = hour_start")
    off_hour = archive.where(F.col("target_ts") != floor_hour("target_ts"))
    if off_hour.count():
        target_keys = materialize_lookup(
            off_hour.selectExpr("device_id", "target_ts AS ts").distinct()
        )
        filtered = filtered.unionByName(
            bucketed.join(target_keys, ["device_id", "ts"], "left_semi")
        )
    return filtered.drop("hour_start")


def pairs(archive: DataFrame, readings: DataFrame, *extra_keys: str) -> DataFrame:
    """Join each archived prediction to the clean reading at its exact target time."""
    actuals = readings.selectExpr("device_id", "ts AS target_ts", "temp AS actual_temp")
    return (
        deduplicate_snapshots(archive, *extra_keys)
        .join(actuals, ["device_id", "target_ts"])
        .where("corrected_temp IS NOT NULL AND actual_temp IS NOT NULL")
        .selectExpr(
            *_PREDICTION_COLUMNS,
            *extra_keys,
            "actual_temp",
            "corrected_temp - actual_temp AS error",
        )
    )


def join_nearest_readings(
    archive: DataFrame, readings: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Left join each archived prediction to the reading nearest its target, within `tolerance`."""
    predictions = deduplicate_snapshots(archive).select(*_PREDICTION_COLUMNS)
    actuals = readings.where("temp IS NOT NULL")
    return with_nearest_reading(
        predictions, actuals, "target_ts", tolerance
    ).selectExpr(
        *_PREDICTION_COLUMNS,
        "reading_ts AS actual_ts",
        "local_temp AS actual_temp",
        "corrected_temp - local_temp AS error",
    )


def monthly_error_metrics(
    scored: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly MAE per sensor, overall and at the longest lead, with a `passed` flag."""
    horizon = settings.horizon_hours
    return scored.groupBy("device_id", _month()).agg(
        F.count("*").alias("n_pairs"),
        _mae().alias("mae"),
        (_mae() < settings.mae_target).alias("passed"),
        F.expr(
            f"avg(abs(error)) FILTER (WHERE lead_hours = {horizon}) AS mae_lead_{horizon}"
        ),
    )


def review(
    archive: DataFrame, readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly MAE per sensor, for all snapshots and for payload-triggered snapshots."""
    new_error = F.when(F.col("payload_id").isNotNull(), F.abs("error"))
    return (
        pairs(archive, readings, "payload_id")
        .groupBy("device_id", _month())
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_distinct(F.struct("issued_at", "payload_id")).alias("n_snapshots"),
            _mae().alias("mae"),
            (_mae() < settings.mae_target).alias("passed"),
            F.count(new_error).alias("n_new_pairs"),
            F.avg(new_error).alias("mae_new"),
        )
    )


def error_metrics_by_lead(
    scored: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute fleet-wide error metrics by lead time."""
    return scored.groupBy("lead_hours").agg(
        F.count("*").alias("n_pairs"),
        F.count_distinct("device_id").alias("n_devices"),
        F.avg("error").alias("mean_error"),
        _mae().alias("mae"),
        F.expr("sqrt(avg(error * error)) AS rmse"),
        (_mae() < settings.mae_target).alias("passed"),
    )


def error_quantiles_by_lead(scored: DataFrame) -> DataFrame:
    """Compute the maximum and approximate p50, p90 and p99 absolute error by lead time."""
    quantiles = F.percentile_approx(F.abs("error"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        scored.groupBy("lead_hours")
        .agg(
            F.count("*").alias("n_pairs"),
            F.max(F.abs("error")).alias("max_error"),
            quantiles.alias("levels"),
        )
        .selectExpr(
            "* EXCEPT (levels)",
            "levels[0] AS p50",
            "levels[1] AS p90",
            "levels[2] AS p99",
        )
    )


def estimate_monthly_error(
    archive: DataFrame,
    readings: DataFrame,
    chance: float = 0.2,
    precision: float = 0.02,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate fleet-wide monthly MAE by sampling whole snapshots with probability `chance`.

    A month falls back to full evaluation if its sample has too few scored snapshots or a standard
    error above `precision` times the estimate. Only month labels are collected to the driver.
    """
    estimates = _estimate_monthly_mae(
        archive.where(snapshot_hash_fraction() < chance), readings
    )
    estimates = materialize(
        estimates.where(F.col("standard_error") <= F.col("mae") * precision)
    )
    fallback_months = (
        archive.select(_month())
        .distinct()
        .join(estimates, "month", "left_anti")
        .collect()
    )
    fallback_snapshots = archive.where(
        _month().isin([row.month for row in fallback_months])
    )
    estimates = estimates.unionByName(
        _estimate_monthly_mae(fallback_snapshots, readings)
    )
    return estimates.drop("standard_error").withColumn(
        "passed", F.col("mae") < settings.mae_target
    )


def skill(archive: DataFrame, scored: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute skill by lead time against a persistence baseline (last reading as of issue time)."""
    snapshot_keys = archive.select(*SNAPSHOT_KEY).distinct()
    baselines = with_adjacent_readings(
        snapshot_keys, readings.where("temp IS NOT NULL"), "issued_at"
    )
    return (
        scored.join(baselines.where("before IS NOT NULL"), SNAPSHOT_KEY)
        .groupBy("lead_hours")
        .agg(
            F.count("*").alias("n_pairs"),
            _mae().alias("mae_forecast"),
            F.expr("avg(abs(before.temp - actual_temp)) AS mae_persistence"),
        )
        .withColumn("skill", 1 - F.try_divide("mae_forecast", "mae_persistence"))
    )


def correction_gain(
    archive: DataFrame, sites: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compare corrected and raw forecast MAE against each site's station observations."""
    ground_truth = (
        official.usable(observations)
        .groupBy("station_id", F.col("obs_ts").alias("target_ts"))
        .agg(F.min_by("ref_temp", "obs_id").alias("ref_temp"))
    )
    return (
        deduplicate_snapshots(archive)
        .where("knn_temp IS NOT NULL AND corrected_temp IS NOT NULL")
        .join(sites, "device_id")
        .join(ground_truth, ["station_id", "target_ts"])
        .groupBy("device_id", "station_id")
        .agg(
            F.count("*").alias("n_pairs"),
            F.expr("avg(abs(knn_temp - ref_temp)) AS mae_knn"),
            F.expr("avg(abs(corrected_temp - ref_temp)) AS mae_corrected"),
        )
        .withColumn("improved", F.col("mae_corrected") < F.col("mae_knn") - TOLERANCE)
    )


def _month() -> Column:
    return F.date_format(F.to_date("target_ts"), "yyyy-MM").alias("month")


def _mae() -> Column:
    return F.avg(F.abs("error"))


def _estimate_monthly_mae(archive: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute monthly MAE and its standard error using a ratio estimator clustered by snapshot."""
    mae = "(sum(total) / sum(n))"
    sum_sq_residuals = (
        f"sum(total * total) - 2 * {mae} * sum(total * n) + {mae} * {mae} * sum(n * n)"
    )
    standard_error = f"sqrt(greatest({sum_sq_residuals}, 0)) / sum(n)"
    return (
        pairs(archive, readings)
        .groupBy(_month(), *SNAPSHOT_KEY)
        .agg(F.count("*").alias("n"), F.sum(F.abs("error")).alias("total"))
        .groupBy("month")
        .agg(
            F.count("*").alias("n_snapshots"),
            F.sum("n").alias("n_pairs"),
            F.expr(f"{mae} AS mae"),
            # The variance estimate is unreliable with too few snapshots.
            F.expr(f"IF(count(*) < 30, NULL, {standard_error}) AS standard_error"),
        )
    )
