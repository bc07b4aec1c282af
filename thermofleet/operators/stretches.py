"""Split each sensor's history into hour-aligned time buckets (*stretches*), each within one shard.

Co-located readings compress well and can be aggregated by hour and day before the next shuffle, so
a bucket spans about a month. *Hot* sensors, whose monthly volume would skew a shard, use hourly
buckets instead. Bucket boundaries do not affect results.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.expressions import ColumnOrName
from thermofleet.operators import shards

DAYS_PER_BUCKET = 32
# A sensor is hot if fewer than this many of its multi-day buckets would fill a shard.
BUCKETS_PER_SHARD = 8

# Target number of rows to sample from a bucket at the hot-sensor threshold.
_SAMPLE_SIZE = 256
# Hot sensors are listed by hash to bound the list size. Colliding sensors also get hourly buckets.
_SENSOR_HASH = "pmod(xxhash64(device_id), 65536)"
# Column metadata key that stores the hot sensors' hashes.
_HOT_SENSORS_KEY = "thermofleet.fast"


class ShardingPlan(NamedTuple):
    """The shard count and hot-sensor hashes (`fast`) for a set of readings."""

    n_shards: int
    fast: list[int]

    def stretch(self, time: ColumnOrName) -> Column:
        """Return the bucket index of `time`, which is non-decreasing over time for each sensor."""
        if not self.fast:
            return _multi_day_bucket(time)
        is_hot = F.expr(
            f"{_SENSOR_HASH} IN ({', '.join(f'{sensor_hash}L' for sensor_hash in self.fast)})"
        )
        return F.when(is_hot, hour_number(time)).otherwise(_multi_day_bucket(time))

    def deal(self, df: DataFrame, time: ColumnOrName) -> DataFrame:
        """Assign each row a `shard` based on its sensor and time bucket."""
        return shards.deal(df, self.n_shards, "device_id", self.stretch(time))

    def noted_on(self, col_name: str) -> Column:
        """Return the column with this plan in its metadata, for results the plan still applies to."""
        return shards.with_shard_metadata(
            self.n_shards, col_name, {_HOT_SENSORS_KEY: self.fast}
        )


def plan_sharding(readings: DataFrame) -> ShardingPlan:
    """Build a sharding plan in one scan, or reuse the plan in the readings' column metadata."""
    if (
        stored_hashes := readings.schema["ts"].metadata.get(_HOT_SENSORS_KEY)
    ) is not None:
        return ShardingPlan(shards.get_shard_count(readings), stored_hashes)
    max_bucket_rows = shards.ROWS_PER_SHARD // BUCKETS_PER_SHARD
    sample_interval = max(1, max_bucket_rows // _SAMPLE_SIZE)
    is_sampled = F.xxhash64("device_id", "ts") % sample_interval == 0
    keys = {
        "sensor": F.xxhash64("device_id"),
        "tag": F.expr(_SENSOR_HASH),
        "stretch": _multi_day_bucket("ts"),
    }
    total_rows, hot_hashes = (
        readings.groupBy(
            *(F.when(is_sampled, key).alias(name) for name, key in keys.items())
        )
        .agg(F.count("*").alias("size"))
        .agg(
            F.sum("size"),
            F.collect_set(
                F.when(F.col("size") * sample_interval > max_bucket_rows, F.col("tag"))
            ),
        )
        .first()
    )
    return ShardingPlan(
        shards.shard_count_for_size(readings.sparkSession, total_rows or 0),
        sorted(hot_hashes),
    )


def hour_number(time: ColumnOrName) -> Column:
    """Return the hourly bucket index of `time`, in clock hours since the epoch."""
    return 24 * _epoch_day(time) + F.hour(time)


def _multi_day_bucket(time: ColumnOrName) -> Column:
    return F.floor(_epoch_day(time) / DAYS_PER_BUCKET)


def _epoch_day(time: ColumnOrName) -> Column:
    return F.unix_date(F.to_date(time)).cast("bigint")
