"""Training data and feature scaling.

A *fit* is one model, trained on a sensor's history up to a point in time. Its training hours are
aggregated into one row per calendar day, with hourly `temps` and each feature's mean and variance.
This limits a fit to one small row per day regardless of the sampling rate, and the statistics of
any set of days can be computed by pooling the daily statistics.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.functions.features import (
    DAY_FEATURES,
    FEATURES,
    HOUR_FEATURES,
    HOURS_PER_DAY,
    time_features,
)
from thermofleet.functions.times import (
    add_hours,
    in_date_ranges,
    floor_hour,
    tumbling_hour,
)
from thermofleet.operators.hours import SENSOR_HOUR, count_and_latest_aggs
from thermofleet.operators.pruning import covering_date_ranges

# Features with a standard deviation below this are treated as constant and left unscaled.
CONSTANT_FEATURE_THRESHOLD = 1e-12

SENSOR_KEY = ("device_id",)


def build_training_days(hours: DataFrame) -> DataFrame:
    """Aggregate hourly summaries into daily training rows, with one fit per sensor."""
    return _aggregate_days(hours, SENSOR_KEY)


def training_days_at_cutoffs(
    fits: DataFrame, days: DataFrame, hours: DataFrame, readings: DataFrame
) -> DataFrame:
    """Build point-in-time training rows for multiple fits per sensor, each up to its `cutoff`.

    Each fit gets at most two rows, with the columns of `fits`: the partial cutoff day, and a row
    without `temps` that pools all earlier `days`. `readings` only needs to cover the cutoff hours.
    """
    dated_fits = fits.withColumn("day", F.to_date("cutoff"))
    cutoff_day_hours = (
        hours.where(
            in_date_ranges("hour_start", covering_date_ranges(fits.select("cutoff")))
        )
        .withColumn("day", F.to_date("hour_start"))
        .join(dated_fits, ["device_id", "day"])
        .where(F.col("hour_start") < floor_hour("cutoff"))
        .unionByName(_summarise_partial_hour(fits, readings), allowMissingColumns=True)
    )
    all_days = days.join(
        dated_fits.select("device_id", "day").distinct(), ["device_id", "day"], "full"
    )
    preceding_frame = "ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prior_stats = _pool_moments(
        all_days, SENSOR_KEY, preceding_frame, prefix=""
    ).selectExpr(
        "device_id",
        "day",
        "n_hours AS day_hours",
        *(f"mean_{name} AS day_mean_{name}" for name in FEATURES),
        *(f"variance_{name} AS day_variance_{name}" for name in FEATURES),
        f"max(latest_ts) OVER (PARTITION BY device_id {preceding_frame}) AS latest_ts",
        f"max_by(latest_temp, latest_ts) OVER (PARTITION BY device_id {preceding_frame}) AS latest_temp",
    )
    pooled_history = dated_fits.join(prior_stats, ["device_id", "day"]).withColumn(
        "day", F.date_sub("day", 1)
    )
    return _aggregate_days(cutoff_day_hours, fits.columns).unionByName(
        pooled_history, allowMissingColumns=True
    )


def with_scaling(days: DataFrame, fit_keys: Sequence[str] = SENSOR_KEY) -> DataFrame:
    """Add each fit's `n_hours`, and the `mean_`, `deviation_` and `scale_` of every feature."""
    full_frame = "ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return _with_scales(_pool_moments(days, fit_keys, full_frame, prefix=""))


def with_leave_one_out_scaling(days: DataFrame) -> DataFrame:
    """Add `n_hours` and feature scales to each day, computed from all of the sensor's other days.

    Preceding and following days are pooled separately and then merged. Subtracting a day from the
    total instead would leave floating-point error when the remaining values are constant.
    """
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    pooled = _pool_moments(
        days, SENSOR_KEY, f"ORDER BY day {preceding_frame}", prefix="early_"
    )
    pooled = _pool_moments(
        pooled, SENSOR_KEY, f"ORDER BY day DESC {preceding_frame}", prefix="late_"
    )
    merged_variances = {f"variance_{name}": F.expr(f"""coalesce(
                early_share * early_variance_{name} + (1 - early_share) * late_variance_{name}
                    + early_share * (1 - early_share)
                      * pow(early_mean_{name} - late_mean_{name}, 2),
                early_variance_{name},
                late_variance_{name})""") for name in FEATURES}
    return _with_scales(
        pooled.withColumn("n_hours", F.expr("early_n_hours + late_n_hours"))
        .withColumn("early_share", F.try_divide("early_n_hours", "n_hours"))
        .withColumns(merged_variances)
    )


def sensor_scaling(days: DataFrame) -> DataFrame:
    """Return one row of feature statistics per sensor with at least one training hour."""
    return (
        with_scaling(days)
        .withColumn(
            "turn", F.row_number().over(Window.partitionBy(*SENSOR_KEY).orderBy("day"))
        )
        .where("turn = 1 AND n_hours > 0")
    )


def feature_stats(days: DataFrame) -> DataFrame:
    """Return the fitted scaling parameters, one row per sensor and feature."""
    structs_sql = ", ".join(
        f"""struct('{name}' AS feature, n_hours, mean_{name} AS mean, scale_{name} AS scale,
                   deviation_{name} < {CONSTANT_FEATURE_THRESHOLD} AS is_constant)"""
        for name in FEATURES
    )
    return sensor_scaling(days).selectExpr("device_id", f"inline(array({structs_sql}))")


def build_training_table(days: DataFrame) -> DataFrame:
    """Return one row per training hour, with its temperature and raw and standardised features."""
    hours = (
        with_scaling(days)
        .select("*", F.posexplode("temps").alias("hour", "temp"))
        .where("temp IS NOT NULL")
        .withColumn("hour_start", add_hours("day", "hour"))
    )
    return select_features(hours, "hour_start", ["device_id", "hour_start", "temp"])


def select_features(df: DataFrame, time: str, keep_cols: Sequence[str]) -> DataFrame:
    """Select `keep_cols` and the features of `time`, both raw and standardised by the row's fit."""
    features = time_features(time)
    return df.withColumns(features).selectExpr(
        *keep_cols,
        *features,
        *(f"({name} - mean_{name}) / scale_{name} AS z_{name}" for name in FEATURES),
    )


def summarise_coverage(days: DataFrame) -> DataFrame:
    """Return each sensor's training hour count, reading count and latest reading."""
    training_hours = F.sum("day_hours").alias("training_hours")
    return days.groupBy(*SENSOR_KEY).agg(training_hours, *count_and_latest_aggs())


def _aggregate_days(hours: DataFrame, keys: Sequence[str]) -> DataFrame:
    temps_sql = ", ".join(
        f"max(IF(hour = {hour}, temp, NULL))" for hour in range(HOURS_PER_DAY)
    )
    training_filter = "FILTER (WHERE temp IS NOT NULL)"
    return (
        hours.withColumn("day", F.to_date("hour_start"))
        # Shuffling a day's few narrow rows is cheaper than shuffling a wide partial aggregate each.
        .repartition(*keys, "day")
        .withColumns(time_features("hour_start"))
        .groupBy(*keys, "day")
        .agg(
            F.expr(f"array({temps_sql}) AS temps"),
            F.count("temp").alias("day_hours"),
            *(
                F.expr(f"avg({name}) {training_filter} AS day_mean_{name}")
                for name in FEATURES
            ),
            *(
                F.expr(f"var_pop({name}) {training_filter} AS day_variance_{name}")
                for name in HOUR_FEATURES
            ),
            *(F.expr(f"0D AS day_variance_{name}") for name in DAY_FEATURES),
            *count_and_latest_aggs(),
        )
    )


def _summarise_partial_hour(fits: DataFrame, readings: DataFrame) -> DataFrame:
    """Aggregate the readings in each fit's cutoff hour, up to and including the cutoff."""
    cutoff_events = fits.withColumns(
        {"hour_start": floor_hour("cutoff"), "at": F.col("cutoff")}
    )
    reading_events = readings.select(
        "device_id",
        tumbling_hour("ts").alias("hour_start"),
        F.col("ts").alias("at"),
        "ts",
        "temp",
    )
    running_window = (
        Window.partitionBy(*SENSOR_HOUR)
        .orderBy("at", F.isnull("ts"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        reading_events.unionByName(cutoff_events, allowMissingColumns=True)
        .select(
            *fits.columns,
            "hour_start",
            F.count("ts").over(running_window).alias("n_readings"),
            F.avg("temp").over(running_window).alias("temp"),
            F.max("ts").over(running_window).alias("latest_ts"),
            F.max_by("temp", "ts").over(running_window).alias("latest_temp"),
        )
        .where("cutoff IS NOT NULL AND n_readings > 0")
    )


def _pool_moments(
    days: DataFrame, fit_keys: Sequence[str], frame: str, prefix: str
) -> DataFrame:
    """Pool daily means and variances over a window frame starting at the fit's first or last day.

    Values are centred on that day's mean before summing, so a constant feature has zero variance.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(fit_keys)} {frame})"

    def weighted_mean_sql(value: str) -> str:
        return f"try_divide(sum(day_hours * ({value})) {over_clause}, sum(day_hours) {over_clause})"

    centre_exprs = []
    pooled_exprs = [f"coalesce(sum(day_hours) {over_clause}, 0) AS {prefix}n_hours"]
    for name in FEATURES:
        mean = f"day_mean_{name}"
        offset = f"day_mean_{name} - pivot_{name}"
        second_moment = weighted_mean_sql(f"day_variance_{name} + pow({offset}, 2)")
        centre_exprs.append(
            f"coalesce(first({mean}) IGNORE NULLS {over_clause}, {mean}) AS pivot_{name}"
        )
        pooled_exprs.append(
            f"pivot_{name} + {weighted_mean_sql(offset)} AS {prefix}mean_{name}"
        )
        pooled_exprs.append(
            f"{second_moment} - pow({weighted_mean_sql(offset)}, 2) AS {prefix}variance_{name}"
        )
    return days.selectExpr("*", *centre_exprs).selectExpr(*days.columns, *pooled_exprs)


def _with_scales(pooled: DataFrame) -> DataFrame:
    stddev_exprs = [
        f"sqrt(greatest(variance_{name}, 0)) AS deviation_{name}" for name in FEATURES
    ]
    scale_exprs = [
        f"IF(deviation_{name} < {CONSTANT_FEATURE_THRESHOLD}, 1, deviation_{name}) AS scale_{name}"
        for name in FEATURES
    ]
    return pooled.selectExpr("*", *stddev_exprs).selectExpr("*", *scale_exprs)
