"""Process full histories in *shards*: sets of sensor-hours that fit into one task's memory.

The shard count scales with the row count, so task size does not grow with the fleet. A reading
takes a few bytes in a file but several times that as a shuffled row. To reduce shuffle size, the
rows that one task sends to a shard are serialized together as a small Parquet blob.
"""

import itertools
import math
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thermofleet.functions import series
from thermofleet.functions.expressions import ColumnOrName

ROWS_PER_SHARD = 600_000
# With more shards, blobs are too small to amortize their header, so rows are shuffled individually.
MAX_PACKED_SHARDS = 4096

# Column metadata key that records how many shards produced a result.
_SHARDS = "thermofleet.shards"

# Pickle by value so that executors do not need the library installed.
for module in (sys.modules[__name__], series):
    cloudpickle.register_pickle_by_value(module)


def get_shard_count(rows: DataFrame) -> int:
    """Return the shard count from column metadata, or derive it by counting the rows."""
    recorded_counts = [
        field.metadata[_SHARDS] for field in rows.schema if _SHARDS in field.metadata
    ]
    return (
        max(recorded_counts)
        if recorded_counts
        else shard_count_for_size(rows.sparkSession, rows.count())
    )


def shard_count_for_size(spark: SparkSession, n_rows: int) -> int:
    """Return the number of shards needed for `n_rows`, with at least one per core."""
    return max(
        math.ceil(n_rows / ROWS_PER_SHARD), spark.sparkContext.defaultParallelism
    )


def with_shard_metadata(
    count: int, name: str, extra_metadata: dict | None = None
) -> Column:
    """Return column `name` with the shard count recorded in its metadata.

    Only valid for a result with no more rows than the input to those `count` shards.
    """
    return F.col(name).alias(name, metadata={_SHARDS: count, **(extra_metadata or {})})


def deal(rows: DataFrame, count: int, *keys: ColumnOrName) -> DataFrame:
    """Add a `shard` column by hashing `keys`, so rows with equal keys share a shard."""
    return rows.withColumn("shard", F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int"))


def map_shards(
    inputs: list[DataFrame],
    count: int,
    func: Callable[[pa.Table, Iterator[pa.Table]], Iterable[pa.Table]],
    schema: StructType,
    fold: Callable[[pa.Table], pa.Table] = lambda rows: rows,
) -> DataFrame:
    """Apply `func` to every shard of one or two DataFrames that have a `shard` column.

    `func` receives the shard's rows from the first input as one buffered table. Rows from the
    second input, which may be arbitrarily large, are streamed in chunks. `fold` is a map-side
    combiner that may reorder rows or drop redundant ones before the shuffle.
    """
    encode = _serialize_batches if count <= MAX_PACKED_SHARDS else _rows_as_structs
    encoded = encode(inputs[0], fold, "held")
    for df in inputs[1:]:
        encoded = encoded.unionByName(
            encode(df, fold, "passing"), allowMissingColumns=True
        )
    encoded = encoded.repartitionById(count, "shard").drop("shard")
    if inputs[1:]:
        encoded = encoded.sortWithinPartitions(F.isnull("held"))
    buffered_schema, streamed_schema = (
        to_arrow_schema(inputs[i].drop("shard").schema) for i in (0, -1)
    )

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, remaining = [], []
        for batch in batches:
            buffered += _deserialize_batches(batch["held"], buffered_schema)
            if batch["held"].null_count:
                remaining = itertools.chain([batch], batches)
                break
        buffered = (
            pa.Table.from_batches(buffered).combine_chunks()
            if buffered
            else buffered_schema.empty_table()
        )
        streamed = _coalesce_batches(
            rows
            for batch in remaining
            for rows in _deserialize_batches(batch["passing"], streamed_schema)
        )
        for result in func(buffered, streamed):
            yield from result.to_batches(max_chunksize=20_000)

    return encoded.mapInArrow(process_shard, schema)


def _serialize_batches(rows: DataFrame, fold: Callable, name: str) -> DataFrame:
    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches):
            chunk = fold(chunk).sort_by("shard")
            shard_ranges = np.unique(
                chunk["shard"].to_numpy(), return_index=True, return_counts=True
            )
            chunk = chunk.drop_columns("shard")
            blobs = [
                _to_parquet_bytes(chunk.slice(start, size))
                for _, start, size in zip(*shard_ranges)
            ]
            yield pa.record_batch(
                {"shard": shard_ranges[0], name: pa.array(blobs, pa.binary())}
            )

    return rows.mapInArrow(serialize_partition, f"shard int, {name} binary")


def _rows_as_structs(rows: DataFrame, fold: Callable, name: str) -> DataFrame:
    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches):
            yield from fold(chunk).to_batches()

    row_struct = F.struct(*rows.drop("shard").columns)
    return rows.mapInArrow(combine_partition, rows.schema).select(
        "shard", row_struct.alias(name)
    )


def _to_parquet_bytes(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    delta_encoded_cols = (
        f.name for f in rows.schema if f.type in (pa.int64(), pa.timestamp("us"))
    )
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        column_encoding=dict.fromkeys(delta_encoded_cols, "DELTA_BINARY_PACKED"),
        use_dictionary=False,
        write_statistics=False,
        # The reader already knows the schema, which would be larger than the data in a small blob.
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_batches(
    encoded: pa.Array, arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    if pa.types.is_struct(encoded.type):
        yield pa.RecordBatch.from_struct_array(encoded.drop_null())
        return
    for blob in encoded.drop_null():
        parquet_file = pq.ParquetFile(
            pa.BufferReader(blob.as_buffer()), pre_buffer=False
        )
        yield from parquet_file.read(use_threads=False).cast(arrow_schema).to_batches()


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Concatenate batches into tables of about `ROWS_PER_SHARD` rows."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= ROWS_PER_SHARD:
            chunk = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            n_rows = 0
            yield chunk
    if n_rows:
        yield pa.Table.from_batches(buffer).combine_chunks()
