"""Analyse how each sensor's bias evolved, using the full history of logged errors."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.functions.expressions import last_items
from thermofleet.functions.smoothing import compute_bias, ewma
from thermofleet.functions.times import moment
from thermofleet.operators.calibration import ENTRY_FIELDS, clean_entries
from thermofleet.operators.ordering import (
    top_n_per_key,
    flag_best_candidate,
    slice_by_quantile,
    with_previous_values,
)
from thermofleet.settings import DEFAULTS, Settings


def rolling_bias(entries: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the bias in effect after each log entry."""
    recent_errors = last_items(
        F.array_append("earlier", F.col("error")), settings.log_length
    )
    return (
        _with_previous_errors(entries, settings)
        .withColumn("log", recent_errors)
        .select(
            "entry_id",
            "device_id",
            "obs_minute",
            "error",
            F.array_size("log").alias("n_entries"),
            compute_bias("log", settings.alpha).alias("bias"),
        )
    )


def contributions(
    entries: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the entries in each sensor's bias at `as_of`, with their weights and contributions."""
    history = _filter_valid_errors(entries).where(F.col("obs_minute") <= moment(as_of))
    is_oldest = F.col("age") == F.max("age").over(Window.partitionBy("device_id"))
    weight = F.when(is_oldest, 1.0).otherwise(settings.alpha) * F.pow(
        1 - settings.alpha, "age"
    )
    return (
        top_n_per_key(
            history, ["device_id"], [F.desc("entry_id")], settings.log_length, "recency"
        )
        .selectExpr("entry_id", "device_id", *ENTRY_FIELDS, "recency - 1 AS age")
        .withColumn("weight", weight)
        .withColumn("contribution", F.col("weight") * F.col("error"))
    )


def tune_alpha(
    entries: DataFrame,
    alpha_percents: Sequence[int] = (5, 10, 20, 30, 50, 80),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score smoothing factors, given in percent, by how well the bias predicts the next error."""
    prediction = ewma("earlier", F.col("alpha_percent") / 100)
    scores = (
        _with_previous_errors(entries, settings)
        .where("size(earlier) > 0")
        .withColumn("alpha_percent", F.explode(F.lit(list(alpha_percents))))
        .groupBy("device_id", "alpha_percent")
        .agg(
            F.count("*").alias("n_predictions"),
            F.avg(F.abs(prediction - F.col("error"))).alias("mae"),
        )
    )
    return flag_best_candidate(scores, "alpha_percent")


def _filter_valid_errors(entries: DataFrame) -> DataFrame:
    return clean_entries(entries).where("error IS NOT NULL")


def _with_previous_errors(entries: DataFrame, settings: Settings) -> DataFrame:
    sliced = slice_by_quantile(_filter_valid_errors(entries), "entry_id")
    return with_previous_values(
        sliced, "device_id", "entry_id", "error", settings.log_length, "earlier"
    )
