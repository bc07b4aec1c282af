"""Live tables built from the raw readings stream, handling late data, duplicates and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.deployment import Deployment
from thermofleet.functions.numbers import finite_or_null
from thermofleet.functions.times import tumbling_hour
from thermofleet.operators import accuracy, hours, readings
from thermofleet.operators.hours import SENSOR_HOUR
from thermofleet.operators.pruning import covering_date_ranges
from thermofleet.operators.readings import MEASURES
from thermofleet.streaming.runner import UNTIL_DONE, Pace, recall, run


def read_temperature_stream(
    deployment: Deployment, max_bytes: int | None = None
) -> DataFrame:
    """Stream temperature readings, pruning other measures here because a batch handler cannot."""
    return readings.select_temperatures(deployment.inputs.stream("readings", max_bytes))


def follow_latest_readings(
    deployment: Deployment, pace: Pace = UNTIL_DONE
) -> DataFrame:
    """Maintain each sensor's latest reading, with one row per sensor in Spark's state store."""
    output_table = deployment.table("live_readings")
    latest = (
        deployment.inputs.stream("readings", pace.max_bytes)
        .where("ts IS NOT NULL")
        .groupBy("device_id")
        .agg(F.max(F.struct("ts", "seq", *MEASURES)).alias("newest"))
        .select("device_id", "newest.*")
        .withColumns({name: finite_or_null(name) for name in MEASURES})
    )
    run(
        deployment,
        "latest_readings",
        latest,
        output_table.add,
        pace,
        output_mode="update",
    )
    return output_table.read()


def follow_hourly_means(deployment: Deployment, pace: Pace = UNTIL_DONE) -> DataFrame:
    """Maintain hourly mean temperatures, recomputing only the hours affected by each micro-batch.

    If a correction leaves an hour without a temperature, a null is written as a tombstone.
    """
    output_table = deployment.table("live_hours")
    state_table = deployment.table("streams/hourly_means/readings")

    def process_batch(batch: DataFrame, label: str) -> None:
        new_df = state_table.add(batch, label).withColumn(
            "hour_start", tumbling_hour("ts")
        )
        prior_df = (
            recall(state_table, label, new_df.select("ts"))
            .withColumn("hour_start", tumbling_hour("ts"))
            .join(new_df.select(*SENSOR_HOUR).distinct(), SENSOR_HOUR, "left_semi")
        )
        output_table.add(
            hours.summarise(readings.keep_last(new_df.unionByName(prior_df))), label
        )

    run(
        deployment,
        "hourly_means",
        read_temperature_stream(deployment, pace.max_bytes),
        process_batch,
        pace,
    )
    return output_table.read().where("temp IS NOT NULL")


def follow_scores(deployment: Deployment, pace: Pace = UNTIL_DONE) -> DataFrame:
    """Maintain daily forecast error per sensor, scoring each target once, on its first reading."""
    output_table = deployment.table("live_scores")
    state_table = deployment.table("streams/scores/actuals")
    group_keys = ["device_id", "target_date"]

    def process_batch(batch: DataFrame, label: str) -> None:
        dates = covering_date_ranges(batch.select("ts"))
        archive = deployment.current("archive", dates=dates)
        prior_actuals = state_table.read(label, dates)
        deduped = readings.keep_first(
            accuracy.filter_to_target_times(batch, archive), by_hour=False
        )
        actuals = state_table.add(
            deduped.join(prior_actuals, ["device_id", "ts"], "left_anti"), label
        )
        scores = accuracy.pairs(archive, actuals).selectExpr(
            "device_id",
            "to_date(target_ts) AS target_date",
            "1L AS n_pairs",
            "abs(error) AS mae",
            "abs(error) AS worst_error",
        )
        affected_days = actuals.selectExpr(
            "device_id", "to_date(ts) AS target_date"
        ).distinct()
        prior_totals = output_table.read(before=label).join(
            affected_days, group_keys, "left_semi"
        )
        totals = (
            scores.unionByName(prior_totals)
            .groupBy(*group_keys)
            .agg(
                F.sum("n_pairs").alias("n_pairs"),
                F.expr("sum(mae * n_pairs) / sum(n_pairs) AS mae"),
                F.max("worst_error").alias("worst_error"),
            )
        )
        output_table.add(totals, label)

    run(
        deployment,
        "scores",
        read_temperature_stream(deployment),
        process_batch,
        pace,
        ["seq"],
    )
    return output_table.read()
