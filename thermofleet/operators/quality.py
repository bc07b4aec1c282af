"""Data quality metrics for sensor history: outages, late rows, inactive sensors and fault codes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.functions import series
from thermofleet.functions.numbers import finite_or_null
from thermofleet.functions.times import floor_hour
from thermofleet.operators import hours, shards
from thermofleet.operators import readings as store
from thermofleet.operators.ordering import slice_by_quantile, with_preceding_max
from thermofleet.session import materialize_with_partitions

# Quantile sketches have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# HyperLogLog sketches have 2^14 registers, for a standard error below 1%.
SKETCH_BITS = 14


def store_summary(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Summarise every sensor that is configured or has sent data. Expects raw rows."""
    reporting_sensors = readings.select("device_id").distinct()
    return (
        sites.select("device_id", F.lit(True).alias("has_site"))
        .join(reporting_sensors, "device_id", "full")
        .join(store.summarise_history(store.keep_last(readings)), "device_id", "left")
        .fillna({"has_site": False, "n_readings": 0, "n_temps": 0})
    )


def export_control_totals(readings: DataFrame) -> DataFrame:
    """Compute per-sensor control totals so that consumers can verify an export is complete."""
    # Each timestamp belongs to one hour, so hourly distinct counts can be summed. This shuffles
    # the timestamps as arrays instead of individual rows.
    hourly_totals = readings.groupBy(
        "device_id", floor_hour("ts").alias("hour_start")
    ).agg(
        F.count("*").alias("n_rows"),
        F.size(F.collect_set("ts")).alias("n_times"),
        F.array_min(F.collect_set("ts")).alias("first_ts"),
        F.array_max(F.collect_set("ts")).alias("last_ts"),
        *(F.count(name).alias(f"n_{name}") for name in store.MEASURES),
        F.sum("temp").alias("total"),
    )
    return hourly_totals.groupBy("device_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_times").alias("n_times"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *(F.sum(f"n_{name}").alias(f"n_{name}") for name in store.MEASURES),
        F.try_divide(F.sum("total"), F.sum("n_temp")).alias("mean_temp"),
    )


def find_gaps(readings: DataFrame) -> DataFrame:
    """Find runs of hours without a temperature and count the null-temperature readings in each."""
    sensor_window = Window.partitionBy("device_id").orderBy("hour_start")
    return (
        hours.summarise(readings)
        .withColumn(
            "blanks",
            F.sum(F.expr("IF(n_temps = 0, n_readings, 0)")).over(sensor_window),
        )
        .where("n_temps > 0")
        .select(
            "device_id",
            (F.lag("hour_start").over(sensor_window) + F.expr("INTERVAL 1 HOUR")).alias(
                "gap_start"
            ),
            F.col("hour_start").alias("gap_end"),
            (F.col("blanks") - F.lag("blanks").over(sensor_window)).alias("n_blank"),
        )
        .where("gap_start < gap_end")
        .withColumn(
            "n_hours", F.expr("bigint(CAST(gap_end - gap_start AS INTERVAL HOUR))")
        )
        .select("device_id", "gap_start", "gap_end", "n_hours", "n_blank")
    )


def count_by_arrival_status(history: DataFrame) -> DataFrame:
    """Count each sensor's rows by status under a high-water mark filter applied in arrival order.

    Only the first row for a timestamp can be accepted or late; the rest are resends or corrections.
    Those are classified within each sensor-hour, so only timestamps and sequence numbers have to
    be sorted.
    """
    rows = history.select(
        "device_id", "ts", "seq", finite_or_null("temp").alias("temp")
    )
    n_shards = shards.get_shard_count(rows)
    sliced = slice_by_quantile(rows, "seq")
    null_ts_salt = F.when(F.isnull("ts"), F.col("seq"))
    flagged = shards.map_shards(
        [shards.deal(sliced, n_shards, "device_id", floor_hour("ts"), null_ts_salt)],
        n_shards,
        lambda table, _: [series.flag_duplicates(table)],
        sliced.drop("temp").withColumn("repeats", F.lit(None).cast("boolean")).schema,
        series.without_copies,
    )
    status_sql = """CASE WHEN ts IS NULL THEN 'undated'
                   WHEN repeats THEN 'resent'
                   WHEN NOT repeats THEN 'corrected'
                   WHEN ts < mark THEN 'late'
                   ELSE 'accepted' END"""
    statuses = ("undated", "accepted", "late", "resent", "corrected")
    return (
        with_preceding_max(flagged, "device_id", ["seq"], "ts", "mark", n_shards)
        .withColumn("class", F.expr(status_sql))
        .withColumn("lateness", F.expr("IF(class = 'late', mark - ts, NULL)"))
        .groupBy("device_id")
        .agg(
            *(
                F.expr(f"count_if(class = '{status}') AS n_{status}")
                for status in statuses
            ),
            F.expr(
                "double(CAST(max(lateness) AS decimal(20, 6))) AS max_lateness_seconds"
            ),
        )
    )


def estimate_active_sensors(history: DataFrame, window_days: int = 15) -> DataFrame:
    """Estimate how many sensors sent a temperature on each date and in its trailing window.

    Each date is reduced to one mergeable HyperLogLog sketch, so every row is read only once.
    """
    return (
        history.where(F.col("ts").isNotNull() & finite_or_null("temp").isNotNull())
        .groupBy(F.to_date("ts").alias("day"))
        .agg(F.hll_sketch_agg(F.xxhash64("device_id"), SKETCH_BITS).alias("sensors"))
        .withColumn("age", F.expr(f"explode(sequence(0, {window_days - 1}))"))
        .groupBy(F.date_add("day", "age").alias("reading_date"))
        .agg(
            F.expr(
                "max(IF(age = 0, hll_sketch_estimate(sensors), NULL)) AS active_devices"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sensors")).alias(
                f"active_{window_days}_days"
            ),
        )
        .where("active_devices IS NOT NULL")
    )


def daily_quantiles(readings: DataFrame) -> DataFrame:
    """Compute each sensor's daily min, max and approximate quantiles (robust to one fault code).

    A task sorts all the sketches it merges, and a typical day's sketch retains every reading. The
    result is therefore materialized eagerly, with one partition per shard of `readings`.
    """
    daily_stats = (
        readings.where("temp IS NOT NULL")
        .groupBy("device_id", F.to_date("ts").alias("reading_date"))
        .agg(
            F.count("*").alias("n_temps"),
            F.min("temp").alias("min_temp"),
            F.max("temp").alias("max_temp"),
            F.percentile_approx("temp", [0.05, 0.5, 0.95], QUANTILE_ACCURACY).alias(
                "levels"
            ),
        )
        .selectExpr(
            "* EXCEPT (levels)",
            "levels[0] AS p05",
            "levels[1] AS p50",
            "levels[2] AS p95",
        )
    )
    return materialize_with_partitions(shards.get_shard_count(readings), daily_stats)
