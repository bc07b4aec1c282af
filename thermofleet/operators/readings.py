"""Deduplicate the raw sensor history to one reading per sensor and timestamp, and summarise it."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.functions import series
from thermofleet.functions.numbers import finite_or_null
from thermofleet.functions.times import moment, tumbling_hour
from thermofleet.operators import shards, stretches
from thermofleet.operators.ordering import top_n_per_key, with_position

MEASURES = ("temp", "humidity", "pressure")


def keep_last(history: DataFrame, by_hour: bool = True) -> DataFrame:
    """Deduplicate by sensor and timestamp, keeping the entire row that arrived last.

    Each time bucket is produced by one task, so it can be aggregated before the next shuffle.
    Filter rows and select measures first, as Spark cannot push a later filter down to the scan.
    With `by_hour=False` this is a plain aggregation, which suits small inputs or a join on sensor
    and timestamp.
    """
    return (
        _deduplicate_by_hour(history, "descending")
        if by_hour
        else _deduplicate_by_timestamp(history, "max")
    )


def keep_first(history: DataFrame, by_hour: bool = True) -> DataFrame:
    """Deduplicate like `keep_last`, but keep the row that arrived first.

    Intended for consumers that process a reading immediately and ignore corrections.
    """
    return (
        _deduplicate_by_hour(history, "ascending")
        if by_hour
        else _deduplicate_by_timestamp(history, "min")
    )


def select_temperatures(history: DataFrame) -> DataFrame:
    """Select raw rows with temperature as the only measure."""
    return history.select("seq", "device_id", "ts", "temp")


def until(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Keep the readings taken at or before `as_of`."""
    return readings.where(F.col("ts") <= moment(as_of))


def latest(history: DataFrame) -> DataFrame:
    """Return each sensor's latest reading, even if it has no temperature.

    Accepts raw or deduplicated rows.
    """
    timestamped = history.where("ts IS NOT NULL")
    latest_rows = top_n_per_key(
        timestamped, ["device_id"], [F.desc("ts"), F.desc("seq")]
    )
    return latest_rows.select(
        "device_id",
        "seq",
        "ts",
        *(finite_or_null(name).alias(name) for name in MEASURES),
    )


def marks(history: DataFrame) -> DataFrame:
    """Return each sensor's high-water `mark` (latest timestamp) from raw or deduplicated rows."""
    return history.groupBy("device_id").agg(F.max("ts").alias("mark"))


def summarise_history(readings: DataFrame) -> DataFrame:
    """Compute each sensor's counts, time range and latest temperature from deduplicated rows."""
    return readings.groupBy("device_id").agg(
        F.count("*").alias("n_readings"),
        F.count("temp").alias("n_temps"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("latest_ts"),
        F.max_by("temp", "ts").alias("latest_temp"),
    )


def hourly_means(readings: DataFrame) -> DataFrame:
    """Average every measure for each sensor-hour that has a temperature. Gaps are not filled."""
    measures = [name for name in MEASURES if name in readings.columns]
    return (
        readings.groupBy("device_id", tumbling_hour("ts").alias("hour_start"))
        .agg(
            F.count("*").alias("n_readings"),
            *(F.avg(name).alias(name) for name in measures),
        )
        .where("temp IS NOT NULL")
    )


def with_row_number(readings: DataFrame) -> DataFrame:
    """Add `row_no`, the 0-based position of a reading in its sensor's history."""
    sliced = readings.withColumn("slice", tumbling_hour("ts"))
    return with_position(
        sliced, "device_id", "ts", "row_no", shards.get_shard_count(readings)
    )


def _deduplicate_by_hour(history: DataFrame, arrival: str) -> DataFrame:
    measures = [name for name in MEASURES if name in history.columns]
    rows = history.where("ts IS NOT NULL").select("device_id", "ts", "seq", *measures)
    plan = stretches.plan_sharding(rows)
    deduplicate = partial(series.one_per_time, arrival=arrival)
    sharded = plan.deal(rows, "ts")
    deduplicated = shards.map_shards(
        [sharded],
        plan.n_shards,
        lambda table, _: [deduplicate(table)],
        rows.schema,
        deduplicate,
    )
    return deduplicated.select(
        "device_id",
        plan.noted_on("ts"),
        "seq",
        *(
            F.when(F.isnotnull("seq"), finite_or_null(name)).alias(name)
            for name in measures
        ),
    )


def _deduplicate_by_timestamp(history: DataFrame, agg_name: str) -> DataFrame:
    # Rows with the same `seq` are exact duplicates, so aggregating per column still selects one
    # whole row. It also keeps this a hash aggregation that removes duplicates before the shuffle.
    measures = [name for name in MEASURES if name in history.columns]
    return (
        history.where("ts IS NOT NULL")
        .groupBy("device_id", "ts")
        .agg(
            F.expr(f"{agg_name}(seq) AS seq"),
            *(
                finite_or_null(F.expr(f"{agg_name}_by({name}, seq)")).alias(name)
                for name in measures
            ),
        )
    )
