"""Evaluate the model on held-out data: backtesting, tuning and cross-validation."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.functions.features import DAYS_PER_YEAR, FEATURES
from thermofleet.functions.smoothing import compute_bias
from thermofleet.functions.times import floor_hour, moment
from thermofleet.operators import (
    forecast,
    hours,
    neighbours,
    observations,
    shards,
    training,
)
from thermofleet.operators.calibration import sensor_error
from thermofleet.operators.nearest_time import (
    pick_nearest_reading,
    with_adjacent_readings,
)
from thermofleet.operators.ordering import top_n_per_key, flag_best_candidate
from thermofleet.operators.readings import hourly_means, until
from thermofleet.session import materialize, task_count, run_concurrently
from thermofleet.settings import DEFAULTS, Settings

_ORIGIN_KEY = ("device_id", "cutoff")

FOLDS_PER_TASK = 5000


def backtest(
    sites: DataFrame,
    minute_observations: DataFrame,
    readings: DataFrame,
    origins: Sequence[datetime],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast from past origins using point-in-time data, and score against later readings.

    The observation-to-reading join and the hourly summary are computed once for all origins.
    """
    readings = materialize(readings.select("device_id", "ts", "temp"))
    hourly_summary = materialize(hours.summarise(readings))
    biases, predictions = run_concurrently(
        readings.sparkSession,
        lambda: materialize(
            _biases_at(
                origins, sites, minute_observations, readings, hourly_summary, settings
            )
        ),
        lambda: materialize(
            _predictions_at(origins, readings, hourly_summary, settings)
        ),
    )
    # A reading taken exactly on the hour is always the first reading of that hour.
    actuals = hourly_summary.selectExpr(
        "device_id", "first_ts AS target_ts", "first_temp AS temp"
    )
    return (
        forecast.apply_correction(predictions, biases, settings, _ORIGIN_KEY)
        .join(actuals, ["device_id", "target_ts"])
        .where("temp IS NOT NULL")
        .groupBy("device_id", F.col("cutoff").alias("origin"), "bias")
        .agg(
            F.count("*").alias("n_pairs"),
            F.expr("avg(abs(knn_temp - temp)) AS mae_knn"),
            F.expr("avg(abs(corrected_temp - temp)) AS mae_corrected"),
        )
    )


def tune_neighbours(
    readings: DataFrame,
    as_of: datetime,
    k_values: Sequence[int] = (1, 3, 5, 7, 10),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score each candidate k on the horizon after `as_of`, reusing a single neighbour search."""
    max_k_settings = Settings(
        neighbours=max(k_values), horizon_hours=settings.horizon_hours
    )
    days = training.build_training_days(hours.summarise(until(readings, as_of)))
    horizon_neighbours = forecast.find_horizon_neighbours(days, as_of, max_k_settings)
    held_out = hourly_means(readings.where(F.col("ts") > moment(as_of))).selectExpr(
        "device_id", "hour_start AS target_ts", "temp"
    )
    error = neighbours.predict("slice(neighbours, 1, k)") - F.col("temp")
    scores = (
        horizon_neighbours.join(held_out, ["device_id", "target_ts"])
        .withColumn("k", F.explode(F.lit(list(k_values))))
        .groupBy("device_id", "k")
        .agg(F.count("*").alias("n_hours"), F.avg(F.abs(error)).alias("mae"))
    )
    return flag_best_candidate(scores, "k")


def cross_validate(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Run leave-one-day-out cross-validation per sensor, returning error metrics for each day."""
    k = settings.neighbours
    days = materialize(
        training.build_training_days(hours.summarise(readings)).where("day_hours > 0")
    )
    # Partition by sensor and year so those folds share one task and one copy of the training days.
    partition_keys = ["device_id", "year"]
    fold_keys = ("target_day", *partition_keys)
    # Among hours with equal features, only the latest k besides the held-out one can be neighbours.
    recency_window = "OVER (PARTITION BY device_id, season ORDER BY day DESC)"
    training_days = (
        days.selectExpr(
            "device_id", f"dayofyear(day) % {DAYS_PER_YEAR} AS season", "day", "temps"
        )
        .selectExpr(
            "*", "collect_set(year(day)) OVER (PARTITION BY device_id) AS years"
        )
        .selectExpr("*", f"{neighbours.best_rank(recency_window)} AS recency")
        .where(f"recency <= {k + 1}")
        .selectExpr("device_id", "explode(years) AS year", "season", "day", "temps")
    )
    n_partitions = max(
        task_count(days.sparkSession), math.ceil(days.count() / FOLDS_PER_TASK)
    )
    candidates = (
        _build_folds(days, k)
        .withColumns(
            {"year": F.year("target_day"), "target_season": F.dayofyear("target_day")}
        )
        .repartition(n_partitions, *partition_keys)
        .join(training_days.repartition(n_partitions, *partition_keys), partition_keys)
        .where(f"pmod(season - target_season + reach, {DAYS_PER_YEAR}) <= 2 * reach")
        .where("day != target_day")
    )
    error = neighbours.predict("neighbours") - F.expr("actuals[hour(target_ts)]")
    return (
        neighbours.find_nearest_hours(candidates, fold_keys, k, carry=["actuals"])
        .withColumn("error", error)
        .groupBy(*partition_keys, F.col("target_day").alias("held_out_date"))
        .agg(
            F.count("*").alias("n_hours"),
            F.avg(F.abs("error")).alias("mae"),
            F.avg("error").alias("mean_error"),
        )
        .drop("year")
    )


def _build_folds(days: DataFrame, k: int) -> DataFrame:
    """Build one fold per held-out day, with its feature scales and search radius in days (`reach`).

    If each of the day's hours recurs k times within some span of days, those recurrences bound the
    distance to its neighbours. Scaling distorts the cyclical day-of-year encoding by at most the
    ratio of its sine and cosine scales, so any day whose chord exceeds the span's chord by more
    than that ratio can be pruned.
    """
    half_year = DAYS_PER_YEAR // 2
    same_hour_window = Window.partitionBy("device_id", "hour").orderBy("day")
    span = F.least(
        F.datediff("day", F.lag("day", k).over(same_hour_window)),
        F.datediff(F.lead("day", k).over(same_hour_window), "day"),
        F.lit(half_year),
    )
    spans = (
        days.select("device_id", "day", F.posexplode("temps").alias("hour", "temp"))
        .where("temp IS NOT NULL")
        .withColumn("span", span)
        .groupBy("device_id", "day")
        .agg(F.max("span").alias("span"))
    )
    half_angle = math.pi / DAYS_PER_YEAR
    scale_ratio = F.expr(
        "greatest(scale_doy_sin / scale_doy_cos, scale_doy_cos / scale_doy_sin)"
    )
    half_chord = F.least(F.sin(F.col("span") * half_angle) * scale_ratio, F.lit(1.0))
    radius_days = F.least(
        F.floor(F.asin(half_chord) / half_angle) + 1, F.lit(half_year)
    )
    return (
        training.with_leave_one_out_scaling(days)
        .where(f"n_hours >= {k}")
        .join(spans, ["device_id", "day"])
        .select(
            "device_id",
            F.col("day").alias("target_day"),
            F.expr(
                "filter(sequence(0, 23), hour -> temps[hour] IS NOT NULL) AS target_hours"
            ),
            F.col("temps").alias("actuals"),
            radius_days.cast("int").alias("reach"),
            *(f"scale_{name}" for name in FEATURES),
        )
    )


def _explode_origins(origins: Sequence[datetime]) -> Column:
    return F.explode(F.array(*map(moment, origins)))


def _predictions_at(
    origins: Sequence[datetime],
    readings: DataFrame,
    hourly_summary: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compute each sensor's uncorrected forecast as of each origin."""
    fits = (
        hourly_summary.select("device_id")
        .distinct()
        .withColumn("cutoff", _explode_origins(origins))
    )
    fits = materialize(fits.withColumn("issued_at", F.col("cutoff")))
    cutoff_hours = [
        moment(origin.replace(minute=0, second=0, microsecond=0)) for origin in origins
    ]
    cutoff_hour_readings = readings.where(floor_hour("ts").isin(cutoff_hours))
    return forecast.predict_fits(
        fits, _ORIGIN_KEY, hourly_summary, cutoff_hour_readings, settings
    )


def _biases_at(
    origins: Sequence[datetime],
    sites: DataFrame,
    minute_observations: DataFrame,
    readings: DataFrame,
    hourly_summary: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compute each site's bias as of each origin, assuming every observation was logged."""
    past_observations = minute_observations.where(
        F.col("obs_ts") <= moment(max(origins))
    )
    site_observations = observations.join_to_sites(past_observations, sites).select(
        "device_id", "obs_ts", "ref_temp"
    )
    errors = (
        with_adjacent_readings(
            site_observations,
            until(readings, max(origins)),
            "obs_ts",
            edges=hours.edges(hourly_summary),
        )
        .withColumn("nearest", pick_nearest_reading("obs_ts"))
        # Until a later reading is taken, the one before the observation is the nearest.
        .selectExpr(
            *site_observations.columns,
            "nearest.temp AS final_temp",
            "IF(nearest.ts > obs_ts, nearest.ts, NULL) AS final_from",
            "IF(nearest.ts > obs_ts, before.temp, NULL) AS interim_temp",
        )
        # Partition by site and month so each task can drop all but the latest errors locally.
        .repartition(
            shards.get_shard_count(readings),
            "device_id",
            F.trunc(F.to_date("obs_ts"), "month"),
        )
        .withColumn("cutoff", _explode_origins(origins))
        .where("obs_ts <= cutoff")
        .withColumn(
            "local_temp", F.expr("IF(cutoff < final_from, interim_temp, final_temp)")
        )
        .select("device_id", "cutoff", "obs_ts", sensor_error().alias("error"))
        .where("error IS NOT NULL")
    )
    error_log = F.sort_array(F.collect_list(F.struct("obs_ts", "error")))
    return (
        top_n_per_key(errors, _ORIGIN_KEY, [F.desc("obs_ts")], settings.log_length)
        .groupBy(*_ORIGIN_KEY)
        .agg(compute_bias(error_log.error, settings.alpha).alias("bias"))
    )
