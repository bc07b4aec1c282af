"""Compare each sensor with its official station over their full overlapping history."""

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.functions.numbers import finite_or_null
from thermofleet.functions.times import floor_minute, moment, tumbling_hour
from thermofleet.operators import observations as official
from thermofleet.operators import shards
from thermofleet.operators.calibration import ENTRY_FIELDS, sensor_error
from thermofleet.operators.nearest_time import with_nearest_reading
from thermofleet.operators.readings import hourly_means, until
from thermofleet.settings import DEFAULTS, Settings

# Maximum time difference at which a reading and an observation are considered comparable.
MATCH_TOLERANCE = timedelta(minutes=5)


def join_nearest_readings(
    sites: DataFrame, observations: DataFrame, readings: DataFrame
) -> DataFrame:
    """Join each timestamped observation, including duplicates, to the nearest reading per site.

    Observation values are carried through the match to avoid another shuffle to join them back.
    """
    timestamped = observations.where("obs_ts IS NOT NULL").select(
        "station_id", "obs_id", "obs_ts", finite_or_null("ref_temp").alias("ref_temp")
    )
    site_observations = official.join_to_sites(timestamped, sites).drop("station_id")
    return (
        with_nearest_reading(site_observations, readings, "obs_ts")
        .where("reading_ts IS NOT NULL")
        .select("device_id", "obs_id", "obs_ts", "ref_temp", "reading_ts", "local_temp")
        .withColumn("error", sensor_error())
    )


def match_observations(
    sites: DataFrame,
    minute_observations: DataFrame,
    readings: DataFrame,
    within: timedelta | None = None,
) -> DataFrame:
    """Return observations whose nearest reading has a temperature, with the unrounded `error`.

    `minute_observations` is the output of `observations.first_per_minute`.
    """
    site_observations = official.join_to_sites(minute_observations, sites).select(
        "device_id", "obs_ts", "ref_temp"
    )
    return (
        with_nearest_reading(site_observations, readings, "obs_ts", within)
        .where("local_temp IS NOT NULL")
        .withColumn("error", F.col("local_temp") - F.col("ref_temp"))
    )


def find_unlogged_entries(matched: DataFrame, entries: DataFrame) -> DataFrame:
    """Build log entries for matches that have no logged error for the same sensor and minute."""
    logged = entries.where(finite_or_null("error").isNotNull())
    logged = logged.selectExpr("device_id", "obs_minute", "TRUE AS logged")
    # An anti-join would spread a sensor's minutes across partitions. Partitioning by sensor and day
    # lets downstream steps reduce the data much further.
    partition_cols = ["device_id", "day"]
    minute_window = (
        Window.partitionBy(*partition_cols).orderBy("obs_minute").rangeBetween(0, 0)
    )
    return (
        matched.withColumn("obs_minute", floor_minute("obs_ts"))
        .select("device_id", "obs_minute", "local_temp", "ref_temp")
        .unionByName(logged, allowMissingColumns=True)
        .withColumn("day", F.to_date("obs_minute"))
        .withColumn("logged", F.max("logged").over(minute_window))
        .where("logged IS NULL")
        .withColumn("error", sensor_error())
        .select("device_id", *ENTRY_FIELDS)
    )


def same_minute_errors(
    sites: DataFrame, minute_observations: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute mean errors and counts per site, joining readings to observations on the minute."""
    first_readings = (
        readings.where("temp IS NOT NULL")
        .groupBy("device_id", floor_minute("ts").alias("obs_minute"))
        .agg(F.min_by("temp", "ts").alias("temp"))
    )
    error = F.col("temp") - F.col("ref_temp")
    error_stats = (
        official.join_to_sites(minute_observations, sites)
        .join(first_readings, ["device_id", "obs_minute"], "left")
        .groupBy("device_id")
        .agg(
            F.count("*").alias("n_observations"),
            F.count("temp").alias("n_matched"),
            F.avg(error).alias("mean_error"),
            F.avg(F.abs(error)).alias("mean_abs_error"),
        )
    )
    return (
        sites.select("device_id")
        .join(error_stats, "device_id", "left")
        .fillna(0, ["n_observations", "n_matched"])
    )


def daily_drift(matched: DataFrame) -> DataFrame:
    """Compute daily error statistics per site and the day-over-day change in mean error."""
    date_window = Window.partitionBy("device_id").orderBy("obs_date")
    is_consecutive_day = (
        F.datediff("obs_date", F.lag("obs_date").over(date_window)) == 1
    )
    error_change = F.col("mean_error") - F.lag("mean_error").over(date_window)
    return (
        matched.groupBy("device_id", F.to_date("obs_ts").alias("obs_date"))
        .agg(
            F.count("*").alias("n_errors"),
            F.avg("error").alias("mean_error"),
            F.min("error").alias("min_error"),
            F.max("error").alias("max_error"),
        )
        .withColumn("drift", F.when(is_consecutive_day, error_change))
    )


def fit_linear_calibration(matched: DataFrame) -> DataFrame:
    """Fit a least-squares line per sensor and report its RMSE alongside that of a constant bias."""
    return (
        matched.groupBy("device_id")
        .agg(
            F.count("*").alias("n_pairs"),
            F.expr("min(local_temp) < max(local_temp) AS varies"),
            F.regr_slope("ref_temp", "local_temp").alias("slope"),
            F.regr_intercept("ref_temp", "local_temp").alias("intercept"),
            F.var_pop("ref_temp").alias("variance"),
            F.covar_pop("ref_temp", "local_temp").alias("covariance"),
            F.avg("error").alias("mean_error"),
            F.stddev_pop("error").alias("rmse_constant"),
        )
        .where("varies")
        .selectExpr(
            "device_id",
            "n_pairs",
            "slope",
            "intercept",
            "least(sqrt(greatest(variance - slope * covariance, 0)), rmse_constant) AS rmse_linear",
            "mean_error",
            "rmse_constant",
        )
    )


def bias_over_days(
    sites: DataFrame,
    minute_observations: DataFrame,
    readings: DataFrame,
    as_of: datetime,
    days: int = 15,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the smoothed bias series over all errors in the last `days` days, ignoring log length.

    A site has at most one error per minute, so `days` bounds the length of its series.
    """
    start_ts = moment(as_of - timedelta(days=days))
    recent = minute_observations.where(
        (F.col("obs_ts") > start_ts) & (F.col("obs_ts") <= moment(as_of))
    )
    errors = match_observations(sites, recent, until(readings, as_of)).select(
        "device_id", "obs_ts", "error"
    )
    # The windows sort all errors, so scale the partition count with the fleet to avoid spilling.
    errors = errors.repartition(shards.get_shard_count(readings), "device_id")
    return _with_running_bias(errors, settings.alpha)


def hourly_agreement(
    nearby_stations: DataFrame, minute_observations: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compare each sensor's hourly means with those of its ranked `nearby_stations`."""
    pairs = nearby_stations.select("device_id", "station_rank", "station_id")
    station_means = minute_observations.groupBy(
        "station_id", tumbling_hour("obs_ts").alias("hour_start")
    ).agg(F.avg("ref_temp").alias("ref_temp"))
    difference = F.col("temp") - F.col("ref_temp")
    agreement = (
        hourly_means(readings)
        .join(pairs, "device_id")
        .join(station_means, ["station_id", "hour_start"])
        .groupBy("device_id", "station_rank")
        .agg(
            F.count("*").alias("n_hours"),
            F.avg(difference).alias("mean_difference"),
            F.stddev_pop(difference).alias("sd_difference"),
        )
    )
    return pairs.join(agreement, ["device_id", "station_rank"], "left").fillna(
        0, ["n_hours"]
    )


def _with_running_bias(errors: DataFrame, alpha: float) -> DataFrame:
    """Add the exponential moving average `bias = alpha * error + decay * previous bias`.

    Dividing the i-th term by `decay ** i` turns the recurrence into a cumulative sum. To avoid
    overflow on long series, it is computed in blocks, carrying each block's final value forward.
    """
    if alpha == 1:
        return errors.withColumn("bias", F.col("error"))
    decay = 1 - alpha
    block_size = max(1, int(-100 / math.log10(decay)))
    sensor_window = "OVER (PARTITION BY device_id ORDER BY obs_ts)"
    block_window = "OVER (PARTITION BY device_id, block ORDER BY place)"
    preceding_window = """OVER (PARTITION BY device_id ORDER BY block, place
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    carried_bias = (
        f"aggregate(block_ends, 0D, (bias, own) -> bias * {decay**block_size}D + own)"
    )
    return (
        errors.selectExpr("*", f"row_number() {sensor_window} - 1 AS turn")
        .selectExpr(
            "*",
            f"turn div {block_size} AS block",
            f"turn % {block_size} AS place",
            f"pow({decay}D, turn % {block_size}) AS faded",
            f"IF(turn = 0, 1, {alpha}D) * error AS term",
        )
        .selectExpr("*", f"faded * sum(term / faded) {block_window} AS own")
        .selectExpr(
            "*",
            f"collect_list(IF(place = {block_size - 1}, own, NULL)) {preceding_window} AS block_ends",
        )
        .selectExpr(*errors.columns, f"own + {decay}D * faded * {carried_bias} AS bias")
    )
