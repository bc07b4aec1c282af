"""As-of joins: match probe timestamps to the adjacent readings of the same sensor.

Probes and readings are co-partitioned by sensor and time bucket (`stretch`), so the cost is linear
and a high-frequency sensor is spread over as many tasks as it has hours. Readings outside a bucket
are replicated into it if its probes could need them.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofleet.functions import series
from thermofleet.functions.times import in_date_ranges, floor_hour
from thermofleet.operators import shards, stretches
from thermofleet.operators.pruning import covering_date_ranges

_BUCKET_KEY = ["device_id", "stretch"]


def with_adjacent_readings(
    probes: DataFrame,
    readings: DataFrame,
    time: str,
    tolerance: timedelta | None = None,
    edges: DataFrame | None = None,
) -> DataFrame:
    """Add `before` and `after`: the last reading at or before each probe and the first after it.

    Both are structs of `ts` and `temp`, and null if no such reading exists or none is within
    `tolerance`. `readings` must be deduplicated. If `edges` provides the boundary readings of all
    hours, `readings` only needs to cover the probed hours.
    """
    readings = _drop_null_timestamps(readings)
    probes = probes.where(F.isnotnull(time))
    if edges is None:
        plan = stretches.plan_sharding(readings)
        n_shards, to_bucket = plan.n_shards, plan.stretch
    else:
        # Only the probed hours are known to be complete, so a bucket cannot exceed one hour.
        n_shards, to_bucket = shards.get_shard_count(readings), stretches.hour_number
    if tolerance is None:
        bucketed = readings.withColumn("stretch", to_bucket("ts"))
        boundary_source = (
            bucketed
            if edges is None
            else _drop_null_timestamps(edges).withColumn("stretch", to_bucket("ts"))
        )
        probed_buckets = probes.select("device_id", to_bucket(time).alias("stretch"))
        bucketed = bucketed.unionByName(
            _adjacent_bucket_readings(boundary_source, probed_buckets)
        )
    else:
        bucket_bounds = (
            to_bucket(F.col("ts") + F.lit(offset)) for offset in (-tolerance, tolerance)
        )
        bucketed = readings.withColumn("stretch", F.explode(F.sequence(*bucket_bounds)))
    null_reading = F.lit(None).cast(readings.drop("device_id").schema.simpleString())
    matched = shards.map_shards(
        [
            shards.deal(bucketed, n_shards, *_BUCKET_KEY).drop("stretch"),
            shards.deal(probes, n_shards, "device_id", to_bucket(time)),
        ],
        n_shards,
        partial(series.with_adjacent, time=time),
        probes.withColumns({"before": null_reading, "after": null_reading}).schema,
        series.by_sensor,
    )
    if tolerance is None:
        return matched
    return matched.withColumns(
        {
            side: F.when(
                F.abs(F.col(f"{side}.ts") - F.col(time)) <= F.lit(tolerance),
                F.col(side),
            )
            for side in ("before", "after")
        }
    )


def pick_nearest_reading(time: str, known_until: str | None = None) -> Column:
    """Return whichever of `before` and `after` is nearer to `time`, preferring `before` on ties.

    Readings later than `known_until` are excluded, as they have not been taken yet.
    """
    is_available = f"after.ts <= {known_until}" if known_until else "TRUE"
    is_closer = f"before IS NULL OR after.ts - {time} < {time} - before.ts"
    return F.expr(f"IF({is_available} AND ({is_closer}), after, before)")


def with_nearest_reading(
    probes: DataFrame,
    readings: DataFrame,
    time: str,
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Add `reading_ts` and `local_temp` from each probe's nearest reading in either direction."""
    nearest = pick_nearest_reading(time)
    return (
        with_adjacent_readings(probes, readings, time, tolerance)
        .withColumns({"reading_ts": nearest.ts, "local_temp": nearest.temp})
        .drop("before", "after")
    )


def hours_within_tolerance(time: str, tolerance: timedelta) -> Column:
    """Return the start of every clock hour that overlaps `time` plus or minus `tolerance`."""
    time, margin = F.col(time), F.lit(tolerance)
    return F.sequence(
        floor_hour(time - margin), time + margin, F.lit(timedelta(hours=1))
    )


def prune_boundary_readings(edges: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Prune `edges` to the readings that could be adjacent to the single-column `timestamps`.

    In each date range without such a timestamp, only a sensor's first and last readings qualify.
    """
    date_ranges = covering_date_ranges(timestamps)
    after_range_flags = (F.unix_date(F.to_date("ts")) > end for _, end in date_ranges)
    gap_index = sum((flag.cast("int") for flag in after_range_flags), F.lit(0))
    edges = edges.select("device_id", "ts", "temp")
    in_range = in_date_ranges("ts", date_ranges)
    endpoints_sql = "array(struct(min(ts), min_by(temp, ts)), struct(max(ts), max_by(temp, ts))) AS ends"
    return edges.where(in_range).union(
        edges.where(~in_range)
        .groupBy("device_id", gap_index.alias("stretch"))
        .agg(F.expr(endpoints_sql))
        .select("device_id", F.inline("ends"))
    )


def _drop_null_timestamps(readings: DataFrame) -> DataFrame:
    return readings.where("ts IS NOT NULL").select("device_id", "ts", "temp")


def _adjacent_bucket_readings(readings: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the nearest reading before and after each probed bucket, at any distance."""
    window_sql = "OVER (PARTITION BY device_id ORDER BY stretch)"
    boundary_sql = "IF({0}(ts) IS NULL, NULL, struct({0}(ts) AS ts, {0}_by(temp, ts) AS temp))".format
    return (
        readings.unionByName(probes, allowMissingColumns=True)
        .groupBy(*_BUCKET_KEY)
        .agg(
            F.expr("bool_or(ts IS NULL) AS probed"),
            F.expr(f"{boundary_sql('min')} AS opening"),
            F.expr(f"{boundary_sql('max')} AS closing"),
        )
        .selectExpr(
            *_BUCKET_KEY,
            "probed",
            f"lag(closing) IGNORE NULLS {window_sql} AS before",
            f"lead(opening) IGNORE NULLS {window_sql} AS after",
        )
        .where("probed")
        .selectExpr(*_BUCKET_KEY, "inline(array(before, after))")
        .where("ts IS NOT NULL")
    )
