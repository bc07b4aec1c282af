"""Forecasting: predict from training days, correct the bias and blend with the latest reading."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.functions.features import DAY_FEATURES, FEATURES
from thermofleet.functions.numbers import round_to_hundredths
from thermofleet.functions.times import (
    add_hours,
    clock_hours_between,
    floor_hour,
    moment,
)
from thermofleet.operators import neighbours, training
from thermofleet.operators.fan_out import fan_out
from thermofleet.operators.training import SENSOR_KEY
from thermofleet.session import materialize, task_count
from thermofleet.settings import DEFAULTS, Settings


def build_timeline(
    training_days: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build each sensor's target hours, scaling features using only its training hours."""
    targets = (
        training.sensor_scaling(training_days)
        .withColumn(
            "lead_hours", F.expr(f"explode(sequence(1, {settings.horizon_hours}))")
        )
        .withColumn("target_ts", add_hours(floor_hour(moment(as_of)), "lead_hours"))
    )
    return training.select_features(
        targets, "target_ts", ["device_id", "lead_hours", "target_ts"]
    )


def find_horizon_neighbours(
    training_days: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the neighbours of each target hour after `as_of`, for sensors with enough history."""
    fits = _expand_by_target_day(
        training_days.withColumn("issued_at", moment(as_of)), SENSOR_KEY, settings
    )
    return _search_neighbours(fits.where("day_hours > 0"), SENSOR_KEY, settings)


def predict_sensors(
    training_days: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each sensor's uncorrected forecast, issued at `as_of`.

    Each row has `knn_temp` and the other inputs to `apply_correction`: `live_temp` and `opening`
    (the first prediction). Sensors with fewer training hours than neighbours produce no rows.
    """
    return _predict(find_horizon_neighbours(training_days, as_of, settings), SENSOR_KEY)


def predict_fits(
    fits: DataFrame,
    fit_keys: Sequence[str],
    hourly_summaries: DataFrame,
    readings: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict like `predict_sensors`, but for multiple `fits` per sensor.

    Each fit is identified by the `fit_keys` columns and has its own `cutoff` and `issued_at`.
    `readings` only needs to cover the hours that contain a cutoff.
    """
    candidates = find_candidate_days(
        fits, fit_keys, hourly_summaries, readings, settings
    )
    candidates = candidates.repartition(task_count(fits.sparkSession), *fit_keys)
    return _predict(_search_neighbours(candidates, fit_keys, settings), fit_keys)


def find_candidate_days(
    fits: DataFrame,
    fit_keys: Sequence[str],
    hourly_summaries: DataFrame,
    readings: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find the training days that may contain nearest neighbours for each fit and target day.

    Each fit's scaling is derived from running moments. Fits for the same sensor and day share one
    pruned set of earlier days, valid for any scale between their minimum and maximum.
    """
    training_days = materialize(training.build_training_days(hourly_summaries))
    scaled = _expand_by_target_day(
        training.training_days_at_cutoffs(
            fits, training_days, hourly_summaries, readings
        ),
        fit_keys,
        settings,
    )
    scaled = materialize(scaled.withColumn("last_day", F.to_date("cutoff")))
    pooled_history = scaled.where("temps IS NULL AND day_hours > 0").drop(
        "day", "temps"
    )
    search_keys = ["device_id", "last_day", "target_day"]
    scale_bounds = (
        F.expr(f"{agg_func}(scale_{name}) AS {agg_func}_{name}")
        for agg_func in ("min", "max")
        for name in DAY_FEATURES
    )
    prior_days = fan_out(
        training_days.where("day_hours > 0").select("device_id", "day", "temps"),
        pooled_history.groupBy(*search_keys).agg(*scale_bounds),
        "device_id",
        "last_day",
    ).where("day < last_day")
    pruned_days = neighbours.prune_candidate_days(
        prior_days, search_keys, settings.neighbours, "min", "max"
    )
    prior_candidates = pooled_history.join(
        pruned_days.select(*search_keys, "day", "temps"), search_keys
    )
    return prior_candidates.unionByName(
        scaled.where("temps IS NOT NULL AND day_hours > 0")
    )


def apply_correction(
    predictions: DataFrame,
    biases: DataFrame,
    settings: Settings = DEFAULTS,
    fit_keys: Sequence[str] = SENSOR_KEY,
    step: str = "lead_hours",
) -> DataFrame:
    """Add `bias`, `gap` and `corrected_temp`. Fits missing from `biases` default to zero bias.

    `gap` is the latest reading minus the first bias-corrected prediction. Its weight decays linearly
    over the first steps to avoid a discontinuity between the latest reading and the forecast.
    """
    blend_weight = (
        f"(greatest(0, {settings.blend_hours} - {step}) / {settings.blend_hours})"
    )
    return (
        predictions.join(biases.select(*fit_keys, "bias"), list(fit_keys), "left")
        .fillna(0.0, ["bias"])
        .withColumn("gap", F.expr("coalesce(live_temp - (opening - bias), 0)"))
        .withColumn(
            "corrected_temp",
            round_to_hundredths(F.expr(f"knn_temp - bias + gap * {blend_weight}")),
        )
        .drop("live_temp", "opening")
    )


def reapply_correction(
    forecasts: DataFrame,
    biases: DataFrame,
    latest_readings: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply an updated bias and reading to each sensor's single forecast, without refitting."""
    predictions = forecasts.select(
        "device_id",
        "target_ts",
        F.row_number().over(_target_window(SENSOR_KEY)).alias("step"),
        "knn_temp",
        F.first("knn_temp").over(_target_window(SENSOR_KEY)).alias("opening"),
    ).join(
        latest_readings.selectExpr("device_id", "temp AS live_temp"),
        "device_id",
        "left",
    )
    return apply_correction(predictions, biases, settings, step="step")


def _target_window(fit_keys: Sequence[str]):
    return Window.partitionBy(*fit_keys).orderBy("target_ts")


def _expand_by_target_day(
    training_days: DataFrame, fit_keys: Sequence[str], settings: Settings
) -> DataFrame:
    """Add scaling to training days and replicate them per target day, for fits with enough history."""
    # Shuffle once so that scaling, search and blending can reuse the same partitioning.
    training_days = training_days.repartition(
        task_count(training_days.sparkSession), *fit_keys
    )
    live_temp = F.max_by("latest_temp", "latest_ts").over(Window.partitionBy(*fit_keys))
    # Target hours are offsets from midnight at the start of the issue date.
    first_hour = "(hour(issued_at) + 1)"
    last_hour = f"(hour(issued_at) + {settings.horizon_hours})"
    return (
        training.with_scaling(training_days, fit_keys)
        .withColumn("live_temp", live_temp)
        .where(f"n_hours >= {settings.neighbours}")
        .selectExpr(
            "*",
            f"explode(sequence(int({first_hour} / 24), int({last_hour} / 24))) AS ahead",
        )
        .selectExpr(
            *(name for name in training_days.columns if not name.endswith(FEATURES)),
            *(f"scale_{name}" for name in FEATURES),
            "live_temp",
            "date_add(to_date(issued_at), ahead) AS target_day",
            f"""sequence(greatest({first_hour} - 24 * ahead, 0), least({last_hour} - 24 * ahead, 23))
                AS target_hours""",
        )
    )


def _search_neighbours(
    candidates: DataFrame, fit_keys: Sequence[str], settings: Settings
) -> DataFrame:
    return neighbours.find_nearest_hours(
        candidates, fit_keys, settings.neighbours, carry=["issued_at", "live_temp"]
    ).withColumn("lead_hours", clock_hours_between("issued_at", "target_ts"))


def _predict(target_neighbours: DataFrame, fit_keys: Sequence[str]) -> DataFrame:
    return (
        target_neighbours.withColumn("knn_temp", neighbours.predict("neighbours"))
        .drop("neighbours")
        .withColumn("opening", F.first("knn_temp").over(_target_window(fit_keys)))
    )
