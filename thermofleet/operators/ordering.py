"""Order-dependent operations on skewed data, where one key may hold a large share of all rows.

A window partitioned by sensor processes a hot sensor in a single task. These operators work on
*slices* instead: contiguous ranges of the sort order that are processed in parallel. Only one
summary row per slice goes through a window over the whole key, to propagate state to later slices.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.functions.expressions import ColumnOrName, last_items
from thermofleet.functions.numbers import TOLERANCE
from thermofleet.session import task_count

SAMPLES_PER_SLICE = 32


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in `rank_col` if given.

    Spark also applies this limit before the shuffle, so a hot key shuffles few rows.
    """
    name = rank_col or "_rank"
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, row_number).where(f"{name} <= {n}").drop("_rank")


def slice_by_quantile(df: DataFrame, order: str) -> DataFrame:
    """Add a `slice` column that buckets the numeric `order` column by approximate quantile.

    Sequence numbers have arbitrary gaps, so fixed-width slices would be unbalanced. The split
    points come from a fixed-size sample: one value from each of a few hash buckets.
    """
    hash_bucket = F.pmod(
        F.hash(order), F.lit(SAMPLES_PER_SLICE * task_count(df.sparkSession))
    )
    sample = df.groupBy(hash_bucket).agg(F.min_by(order, F.xxhash64(order))).collect()
    boundaries = sorted({float(value) for _, value in sample})[::SAMPLES_PER_SLICE]
    splits = [-math.inf, *(boundaries or [0.0]), math.inf]
    sliced = Bucketizer(splits=splits, inputCol=order, outputCol="slice").transform(df)
    return sliced.withColumn("slice", F.col("slice").cast("int"))


def with_preceding_max(
    sliced: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    name: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Add the maximum `value` over the preceding rows of the same key, and drop `slice`.

    Rows are sorted in `n_partitions` partitions, defaulting to the session's partition count.
    """
    frame = (Window.unboundedPreceding, -1)
    across_slices = Window.partitionBy(key).orderBy("slice").rowsBetween(*frame)
    within_slice = Window.partitionBy(key, "slice").orderBy(
        F.isnull("_carried"), *order
    )
    slice_state = (
        sliced.groupBy(key, "slice")
        .agg(F.max(value).alias("_peak"))
        .select(key, "slice", F.max("_peak").over(across_slices).alias("_carried"))
        .where("_carried IS NOT NULL")
    )
    combined = sliced.unionByName(slice_state, allowMissingColumns=True)
    return (
        (combined.repartition(n_partitions, key, "slice") if n_partitions else combined)
        .withColumn(
            name,
            F.max(F.coalesce("_carried", value)).over(within_slice.rowsBetween(*frame)),
        )
        .where("_carried IS NULL")
        .drop("slice", "_carried")
    )


def with_previous_values(
    sliced: DataFrame, key: str, order: str, value: str, n: int, name: str
) -> DataFrame:
    """Add an array of up to `n` preceding values per key, oldest first, and drop `slice`."""
    across_slices = Window.partitionBy(key).orderBy("slice").rowsBetween(-n, -1)
    within_slice = Window.partitionBy(key, "slice").orderBy(order).rowsBetween(-n, -1)
    sorted_values = F.sort_array(
        F.collect_list(F.struct(order, F.col(value).alias("_value")))
    )
    # No slice is empty, so the previous `n` slices always cover the previous `n` values.
    lookback = last_items(F.flatten(F.collect_list("_tail").over(across_slices)), n)
    slice_state = (
        top_n_per_key(sliced, [key, "slice"], [F.desc(order)], n)
        .groupBy(key, "slice")
        .agg(sorted_values["_value"].alias("_tail"))
        .select(key, "slice", lookback.alias("_carried"))
    )
    return (
        sliced.repartition(task_count(sliced.sparkSession), key, "slice")
        .withColumn("_within", F.collect_list(value).over(within_slice))
        .join(slice_state, [key, "slice"], "left")
        .withColumn(name, last_items(F.concat("_carried", "_within"), n))
        .drop("slice", "_within", "_carried")
    )


def with_position(
    sliced: DataFrame, key: str, order: str, name: str, n_partitions: int | None = None
) -> DataFrame:
    """Add a 0-based row number per key, and drop `slice`. The result is globally sorted."""
    across_slices = Window.partitionBy(key).orderBy("slice")
    within_slice = Window.partitionBy(key, "slice").orderBy(F.asc_nulls_first(order))
    slice_offsets = (
        sliced.groupBy(key, "slice")
        .count()
        .select(
            key,
            "slice",
            (F.sum("count").over(across_slices) - F.col("count")).alias("_offset"),
        )
    )
    return (
        sliced.unionByName(slice_offsets, allowMissingColumns=True)
        .repartitionByRange(
            n_partitions or task_count(sliced.sparkSession), key, "slice"
        )
        .withColumn(
            name,
            F.max("_offset").over(within_slice) + F.count(order).over(within_slice) - 1,
        )
        .where("_offset IS NULL")
        .drop("slice", "_offset")
    )


def assign_sequence_numbers(
    df: DataFrame, order: Sequence[str], existing: DataFrame, name: str
) -> DataFrame:
    """Assign sequence numbers that increase in `order`, with gaps, above those in `existing`."""
    max_seq = existing.agg(F.coalesce(F.max(name), F.lit(0))).scalar()
    return df.orderBy(*order).withColumn(
        name, max_seq + 1 + F.monotonically_increasing_id()
    )


def flag_best_candidate(scores: DataFrame, candidate_col: str) -> DataFrame:
    """Flag each sensor's candidate with the lowest `mae`, choosing the smallest one on ties.

    Assumes few candidates per sensor.
    """
    by_sensor = Window.partitionBy("device_id")
    tied_candidate = F.when(
        F.col("mae") <= F.min("mae").over(by_sensor) + TOLERANCE, F.col(candidate_col)
    )
    return (
        scores.withColumn("contender", tied_candidate)
        .withColumn(
            "is_best", F.col(candidate_col) == F.min("contender").over(by_sensor)
        )
        .drop("contender")
    )
