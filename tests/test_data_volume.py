"""Test that shared operators keep shuffle and storage volume low, even for low-frequency sensors.

All readings, observations and files are synthetic.
"""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import timedelta
from random import Random

import pytest

from tests.helpers import at, frame, get_physical_plan, collect_sorted
from tests.test_shuffle_volume import get_shuffle_file_sizes
from thermofleet.operators import (
    archive,
    comparison,
    hours,
    nearest_time,
    quality,
    readings,
    shards,
    training,
)
from thermofleet.sources.device_files import DeviceFileStore
from thermofleet.sources.storage import Table

START = at("2025-01-01 00:00")
HOUR = timedelta(hours=1)


@pytest.fixture(autouse=True)
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def generate_hourly_readings(num_sensors: int, num_hours: int) -> list[tuple]:
    """Return one `readings` row per sensor and hour, in arrival order."""
    return [
        (
            seq,
            f"sensor-{seq % num_sensors}",
            START + seq // num_sensors * HOUR,
            float(seq % num_sensors),
        )
        for seq in range(num_sensors * num_hours)
    ]


def test_only_high_frequency_sensor_days_are_split_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(shards, "ROWS_PER_SHARD", 800)
    hourly_rows = generate_hourly_readings(40, 72)
    high_frequency_rows = [
        (len(hourly_rows) + n, "fast", START + n * HOUR / 100, 1.0) for n in range(2400)
    ]
    deduplicated_df = readings.keep_last(
        frame(spark, "readings", hourly_rows + high_frequency_rows)
    )
    actual = deduplicated_df.selectExpr(
        "seq", "device_id", "date(ts)", "spark_partition_id()"
    ).collect()
    assert sorted(row.seq for row in actual) == list(
        range(len(hourly_rows + high_frequency_rows))
    )
    partition_counts = Counter(
        assignment[:2] for assignment in {row[1:] for row in actual}
    )
    assert partition_counts.pop(("fast", START.date())) > 4
    assert set(partition_counts.values()) == {1}


def test_increasing_ids_and_timestamps_compress_below_one_byte_per_row(spark, tmp_path):
    rows = generate_hourly_readings(1, 20_000)
    table = Table(
        spark, str(tmp_path), "seq bigint, device_id string, ts timestamp_ntz"
    )
    table.add(frame(spark, "readings", rows).coalesce(1))
    assert collect_sorted(table.read()) == [row[:3] for row in rows]
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < len(rows)


def test_features_are_computed_after_shuffling_hourly_summaries(spark, tmp_path):
    hourly_df = hours.summarise(
        frame(spark, "readings", generate_hourly_readings(2, 30))
    )
    training_df = training.build_training_days(
        Table(spark, str(tmp_path), hours.SCHEMA).add(hourly_df)
    )
    assert "hour_sin" not in get_physical_plan(training_df).split("Exchange", 1)[1]
    assert collect_sorted(training_df, "day_hours") == [(6,), (6,), (24,), (24,)]


def measure_shuffle_bytes(spark, action) -> tuple[object, int]:
    """Run `action` and return its result and the number of shuffle bytes it wrote."""
    existing_files, file_sizes = get_shuffle_file_sizes(spark), {}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while wait([future], timeout=0.2).not_done:
            file_sizes |= get_shuffle_file_sizes(spark)
    file_sizes |= get_shuffle_file_sizes(spark)
    return future.result(), sum(
        size for file, size in file_sizes.items() if file not in existing_files
    )


def test_map_shards_has_low_per_shard_overhead_and_preserves_types(spark):
    df = spark.range(0, 200, 1, 1).selectExpr(
        "id", "timestamp_seconds(id) AS at", "make_dt_interval(int(id)) AS age"
    )
    sharded_df = df.withColumn("shard", df.id.cast("int") % 10)
    mapped_df = shards.map_shards(
        [sharded_df], 10, lambda shard_rows, _: [shard_rows], df.schema
    )
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_sorted(mapped_df)
    )
    assert actual == collect_sorted(df)
    assert shuffle_bytes / 10 < 700


def test_current_snapshot_lookup_does_not_shuffle_old_snapshots(spark):
    rows = [
        (sensor, issued_at, issued_at + lead * HOUR, lead, seq / 7 + lead, temp)
        for seq, sensor, issued_at, temp in generate_hourly_readings(2, 500)
        for lead in range(1, 49)
    ]
    snapshots_df = frame(spark, "forecast_archive", rows)
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_sorted(archive.current(snapshots_df))
    )
    assert actual == rows[-96:]
    assert shuffle_bytes / len(rows) < 1


def test_file_bodies_are_shuffled_once(spark, tmp_path):
    rng = Random(0)
    store = DeviceFileStore(spark, str(tmp_path), "json")
    bodies = [(f"{n:02d}", rng.randbytes(10_000).hex()) for n in range(20)]
    store.write(frame(spark, "bias_files", [bodies[0], ("01", "old")]))
    _, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: store.write(frame(spark, "bias_files", bodies))
    )
    assert collect_sorted(store.read()) == [
        (sensor, f"{body}\n") for sensor, body in bodies
    ]
    assert store.index.read_writes(store.index.writes()[-1:]).count() == 19
    assert shuffle_bytes / sum(len(body) for _, body in bodies) < 1.2


def test_join_output_is_not_shuffled_and_keeps_duplicate_observations(spark):
    sites_df = frame(
        spark, "sites", [(f"sensor-{n}", None, None, "s") for n in range(20)]
    )
    observations = [
        (n, "s", START + n // 2 * HOUR / 500, float(n % 2)) for n in range(1000)
    ]
    tables = frame(spark, "observations", observations), frame(
        spark, "readings", generate_hourly_readings(20, 1)
    )
    matched_df = comparison.join_nearest_readings(sites_df, *tables)
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_sorted(matched_df, "obs_id", "local_temp", "error")
    )
    assert actual == [
        (n, temp, temp - n % 2) for n in range(1000) for temp in range(20)
    ]
    assert shuffle_bytes / len(actual) < 6


def test_low_frequency_sensors_match_across_long_gaps_without_hourly_summaries(spark):
    rows = generate_hourly_readings(8, 5000)
    readings_df = frame(
        spark, "readings", [row for row in rows if not 1000 < row[0] // 8 < 4000]
    )
    queries_df = frame(spark, "readings", rows).selectExpr(
        "seq", "device_id", "ts AS asked"
    )
    matched_df = nearest_time.with_nearest_reading(queries_df, readings_df, "asked")
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_sorted(matched_df, "seq", "reading_ts", "local_temp")
    )
    nearest_hours = [
        min(hour, 1000) if hour <= 2500 else max(hour, 4000) for hour in range(5000)
    ]
    assert actual == [
        (seq, START + nearest_hours[seq // 8] * HOUR, temp) for seq, _, _, temp in rows
    ]
    assert shuffle_bytes / len(rows) < 10


def test_interleaved_readings_are_grouped_by_sensor_for_shuffle(spark):
    rng = Random(0)
    rows = generate_hourly_readings(400, 250)
    rows.sort(key=lambda row: (row[2], rng.random()))
    queries_df = frame(
        spark,
        "device_id string, asked timestamp_ntz",
        [("sensor-7", START + HOUR / 20)],
    )
    readings_df = frame(spark, "readings", rows).coalesce(1)
    matched_df = nearest_time.with_nearest_reading(
        queries_df, readings_df, "asked", comparison.MATCH_TOLERANCE
    )
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_sorted(matched_df, "reading_ts", "local_temp")
    )
    assert actual == [(START, 7.0)]
    assert shuffle_bytes / len(rows) < 1.5


def test_error_sort_partition_count_scales_with_fleet_size(spark, monkeypatch):
    monkeypatch.setattr(shards, "ROWS_PER_SHARD", 200)
    num_partitions = spark.sparkContext.defaultParallelism + 9
    rows = generate_hourly_readings(200, num_partitions)
    bias_df = comparison.bias_over_days(
        frame(spark, "sites", [(row[1], None, None, "s") for row in rows[:200]]),
        frame(spark, "observations", [(1, "s", START, 0.0)]),
        frame(spark, "readings", rows),
        rows[-1][2],
    )
    actual = collect_sorted(bias_df.selectExpr("bias", "spark_partition_id()"))
    assert [bias for bias, _ in actual] == list(range(200))
    assert len({partition_id for _, partition_id in actual}) == num_partitions


def test_low_frequency_sensor_shuffles_one_sketch_per_day(spark):
    rows = generate_hourly_readings(40, 720)
    quantiles_df = quality.daily_quantiles(
        readings.keep_last(frame(spark, "readings", rows).coalesce(1))
    )
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_sorted(quantiles_df, "p50", "n_temps")
    )
    assert actual == [(temp, 24) for temp in range(40) for _ in range(30)]
    assert shuffle_bytes / len(rows) < 4
