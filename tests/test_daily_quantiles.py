"""Test that the tasks merging daily quantiles stay bounded in size as the fleet grows.

All readings are synthetic.
"""

from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

from tests.helpers import frame, collect_sorted
from tests.test_data_volume import generate_hourly_readings, measure_shuffle_bytes
from thermofleet import session
from thermofleet.operators import quality, readings, shards


@pytest.mark.parametrize("by_hour", [True, False])
@pytest.mark.parametrize("shards_per_core", [1, 3])
def test_days_per_partition_stay_bounded_as_fleet_grows(
    spark, monkeypatch, shards_per_core, by_hour
):
    days_per_shard = 50
    num_partitions = shards_per_core * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(shards, "ROWS_PER_SHARD", 24 * days_per_shard)
    readings_df = frame(
        spark, "readings", generate_hourly_readings(num_partitions * days_per_shard, 24)
    )
    quantiles_df = quality.daily_quantiles(readings.keep_last(readings_df, by_hour))
    actual = collect_sorted(
        quantiles_df.selectExpr("p50", "n_temps", "spark_partition_id()")
    )
    assert [day[:2] for day in actual] == [
        (temp, 24) for temp in range(num_partitions * days_per_shard)
    ]
    days_per_partition = Counter(day[2] for day in actual)
    assert len(days_per_partition) == num_partitions
    assert max(days_per_partition.values()) < 2 * days_per_shard


def test_readings_are_aggregated_into_daily_sketches_before_shuffle(spark):
    rows = generate_hourly_readings(40, 720)
    deduplicated_df = readings.keep_last(frame(spark, "readings", rows).coalesce(1))
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_sorted(quality.daily_quantiles(deduplicated_df), "p50")
    )
    assert actual == [(temp,) for temp in range(40) for _ in range(30)]
    assert 0 < shuffle_bytes / len(rows) < 4


def test_materialize_restores_session_config_even_on_failure(spark):
    original_conf = spark.conf.getAll
    assert collect_sorted(
        session.materialize_with_partitions(3, spark.range(2).distinct())
    ) == [(0,), (1,)]
    assert spark.conf.getAll == original_conf
    with pytest.raises(SparkRuntimeException, match="unreadable"):
        session.materialize_with_partitions(
            3, spark.range(2).selectExpr("raise_error('unreadable')")
        )
    assert spark.conf.getAll == original_conf
