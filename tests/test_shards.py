"""Test that sharding gives exact results and keeps task size bounded as the history grows."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_tables_equal, at, frame, run_sql
from tests.test_queries_match_sql import STATEMENTS
from thermofleet.operators import readings, shards
from thermofleet.plans import catalogue

MINUTE = timedelta(minutes=1)


@pytest.fixture(autouse=True, params=["packed", "singly"])
def small_shards(request, monkeypatch):
    monkeypatch.setattr(shards, "ROWS_PER_SHARD", 400)
    if request.param == "singly":
        monkeypatch.setattr(shards, "MAX_PACKED_SHARDS", 0)


def test_partition_count_scales_with_input_without_splitting_sensor_hours(spark):
    rng = Random(0)
    row_count = 400 * (spark.sparkContext.defaultParallelism + 3)
    rows = [
        (
            n,
            rng.choice(["a", "", None]),
            at("00:00") + rng.randrange(3000) * MINUTE,
            temp,
        )
        for n, temp in enumerate(rng.choices([1.5, 2.5, None], k=row_count - 50))
    ]
    deduplicated_df = readings.keep_last(frame(spark, "readings", rows + rows[:50]))
    actual = deduplicated_df.select(
        "seq", "device_id", "ts", "temp", F.spark_partition_id()
    ).collect()
    assert sorted(row[:4] for row in actual) == sorted(
        {row[1:3]: row for row in rows}.values()
    )
    hour_partitions = {
        (sensor, ts.replace(minute=0), partition_id)
        for _, sensor, ts, _, partition_id in actual
    }
    assert len(hour_partitions) == len({entry[:2] for entry in hour_partitions})
    assert (
        len({entry[2] for entry in hour_partitions})
        == shards.get_shard_count(deduplicated_df)
        == row_count / 400
    )


@pytest.mark.parametrize(
    "name",
    [
        "store_summary",
        "nearest_time_join",
        "late_readings",
    ],
)
def test_query_matches_sql_with_many_small_shards(spark, awkward, name):
    assert_tables_equal(
        catalogue()[name](spark, awkward), run_sql(STATEMENTS[name], awkward)
    )
