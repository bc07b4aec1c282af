"""Join corpus-wide counts back to documents without shuffling one row per token.

Documents are hash-partitioned into chunks of a few megabytes. Each chunk sends every distinct key
once to that key's bucket and receives one value per key. Keys are serialised into one row per chunk
and bucket, without document ids. This limits skew: even a hot key reaches its bucket at most once
per chunk.

A chunk's rows and their order are deterministic, so a recomputed task looks up the same keys in
the same order. Within one plan, Spark shuffles the texts once and reuses that for every `visit`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermofleet.llm import arrays, frames, texts
from thermofleet.session import task_count

# Session config key and default for the chunk size. A worker needs about 25 times that in memory.
CHUNK_SETTING = "spark.thermofleet.chunkBytes"
CHUNK_BYTES = 8 * 1024 * 1024
CHUNKS_PER_TASK = 16

_COUNTS_SCHEMA = "chunk int, bucket int, keys binary, counts binary"
_LOOKUP_RESULT_SCHEMA = "chunk int, bucket int, answers binary"

# Maps a text column to its distinct uint64 keys (uniformly distributed, ascending) and counts.
KeyCounter = Callable[[pa.ChunkedArray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Chunks:
    """Chunked documents with columns `chunk`, `place`, `text` and `row` (a struct of the rest).

    There are `count` chunks of at most about `size` bytes, and the same number of key buckets.
    """

    rows: DataFrame
    count: int
    size: int

    @classmethod
    def of(cls, documents: DataFrame) -> Chunks:
        frames.add_package_to_worker_path(documents.sparkSession)
        other_columns = [frames.column(name) for name in documents.drop("text").columns]
        df = documents.select(
            frames.place().alias("place"),
            F.col("text").cast("string").alias("text"),
            F.struct(*other_columns).alias("row"),
        )
        row_size = F.coalesce(F.octet_length("text"), F.lit(0)) + texts.ROW_BYTES
        total_bytes = df.agg(F.sum(row_size)).first()[0] or 0
        chunk_bytes = int(
            documents.sparkSession.conf.get(CHUNK_SETTING, str(CHUNK_BYTES))
        )
        n_chunks = max(
            math.ceil(total_bytes / chunk_bytes), task_count(documents.sparkSession)
        )
        return cls(df.withColumn("chunk", _chunk_id(n_chunks)), n_chunks, chunk_bytes)

    @property
    def tasks(self) -> int:
        return max(task_count(self.rows.sparkSession), self.count // CHUNKS_PER_TASK)

    def addressed(self, df: DataFrame) -> DataFrame:
        """Replace each row's `place` with the `chunk` that contains that document."""
        return df.withColumn("chunk", _chunk_id(self.count)).drop("place")

    def tally(self, counter: KeyCounter, dtype=np.uint64) -> DataFrame:
        """Count keys per chunk and serialise them by bucket, casting the keys to `dtype`."""
        serialize = _make_count_serializer(counter, self.count, dtype)
        return self._by(self.rows, "chunk").applyInArrow(
            lambda chunk: serialize(
                chunk["chunk"][0].as_py(), _sort_chunk(chunk)["text"]
            ),
            _COUNTS_SCHEMA,
        )

    def frequencies(self, counter: KeyCounter) -> DataFrame:
        """Return the corpus frequency of each chunk's keys as uint32 lookup results.

        Only 32 bits of a key are compared within a bucket, so rare collisions can overcount.
        A key's frequency is the same in every chunk and is never undercounted.
        """
        build_table = frames.make_table_builder(_LOOKUP_RESULT_SCHEMA)

        def compute_frequencies(bucket: pa.Table) -> pa.Table:
            offsets, _, inverse, totals = _aggregate_counts(bucket, np.uint32)
            totals = np.minimum(totals, np.iinfo(np.uint32).max).astype(np.uint32)
            return build_table(
                bucket["chunk"],
                bucket["bucket"],
                arrays.to_binary_array(offsets, totals[inverse]),
            )

        return self._by(self.tally(counter, np.uint32), "bucket").applyInArrow(
            compute_frequencies, _LOOKUP_RESULT_SCHEMA
        )

    def totals(
        self, partial_counts: DataFrame, decode: Callable = np.asarray
    ) -> DataFrame:
        """Sum partial counts into a corpus-wide `count` per `key`, applying `decode` to keys."""
        schema = "key bigint, count bigint"
        build_table = frames.make_table_builder(schema)

        def sum_counts(bucket: pa.Table) -> pa.Table:
            _, keys, _, totals = _aggregate_counts(bucket, np.uint64)
            return build_table(decode(keys).view(np.int64), totals)

        return self._by(partial_counts, "bucket").applyInArrow(sum_counts, schema)

    def count_keys(
        self, counter: KeyCounter, decode: Callable = np.asarray
    ) -> DataFrame:
        """Compute `totals` without shuffling the texts, for when no lookup results are needed."""
        serialize = _make_count_serializer(counter, self.count, np.uint64)
        chunk_bytes = self.size

        def count_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in texts.iter_slices(batch["text"], chunk_bytes):
                    yield from serialize(0, batch["text"][row_slice]).to_batches()

        return self.totals(
            self.rows.select("text").mapInArrow(count_batches, _COUNTS_SCHEMA), decode
        )

    def look_up(self, partial_counts: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Return float64 lookup results from a `key`/`value` table. Missing keys map to zero."""
        build_table = frames.make_table_builder(_LOOKUP_RESULT_SCHEMA)

        def look_up_bucket(bucket: pa.Table, entries: pa.Table) -> pa.Table:
            offsets, keys = arrays.from_binary_array(bucket["keys"], np.int64)
            entries = entries.sort_by("key")
            values = arrays.look_up(
                keys, entries["key"].to_numpy(), entries["value"].to_numpy()
            )
            return build_table(
                bucket["chunk"],
                bucket["bucket"],
                arrays.to_binary_array(offsets, values),
            )

        bucket = F.shiftrightunsigned(
            F.shiftrightunsigned("key", 32) * self.count, 32
        ).cast("int")
        lookup_df = lookup_df.select(
            "key", F.col("value").cast("double"), bucket.alias("bucket")
        )
        cogrouped = self._by(partial_counts, "bucket").cogroup(
            self._by(lookup_df, "bucket")
        )
        return cogrouped.applyInArrow(look_up_bucket, _LOOKUP_RESULT_SCHEMA)

    def visit(
        self,
        side_input: DataFrame,
        compute: Callable[[pa.Table, pa.Table], Sequence],
        schema: str | StructType,
    ) -> DataFrame:
        """Apply `compute` to each chunk, sorted by `place`, and its cogrouped `side_input` rows."""
        build_table = frames.make_table_builder(schema)
        cogrouped = self._by(self.rows, "chunk").cogroup(self._by(side_input, "chunk"))
        return cogrouped.applyInArrow(
            lambda chunk, side_rows: build_table(
                *compute(_sort_chunk(chunk), side_rows)
            ),
            schema,
        )

    def annotate(
        self,
        side_input: DataFrame,
        compute: Callable[[pa.Table, pa.Table], Sequence],
        schema: str,
    ) -> DataFrame:
        """Like `visit`, but append each document's result to its columns, excluding `text`."""
        added_schema = StructType.fromDDL(schema)
        row_field = self.rows.schema["row"]
        result_df = self.visit(
            side_input,
            lambda chunk, side_rows: (chunk["row"], *compute(chunk, side_rows)),
            StructType([row_field, *added_schema]),
        )
        passthrough = [
            name
            for name in row_field.dataType.names
            if name.lower() not in added_schema.names
        ]
        return result_df.select(
            *(F.col("row")[name].alias(name) for name in passthrough),
            *added_schema.names,
        )

    def _by(self, df: DataFrame, id_col: str) -> GroupedData:
        return df.repartitionById(self.tasks, F.col(id_col)).groupBy(F.col(id_col))


def read_lookup_results(results: pa.Table, dtype) -> np.ndarray:
    """Deserialise a chunk's lookup results, in the key order produced by its `KeyCounter`."""
    return arrays.from_binary_array(results.sort_by("bucket")["answers"], dtype)[1]


def _chunk_id(n_chunks: int) -> Column:
    return F.pmod(F.xxhash64("place"), F.lit(n_chunks)).cast("int")


def _sort_chunk(chunk: pa.Table) -> pa.Table:
    return chunk.sort_by([("place", "ascending"), ("text", "ascending")])


def _make_count_serializer(
    counter: KeyCounter, n_buckets: int, dtype
) -> Callable[[int, pa.ChunkedArray], pa.Table]:
    build_table = frames.make_table_builder(_COUNTS_SCHEMA)

    def serialize(chunk_id: int, column: pa.ChunkedArray) -> pa.Table:
        keys, counts = counter(column)
        bucket_ids = (keys >> 32) * n_buckets >> 32
        bucket_starts = np.flatnonzero(arrays.changes(bucket_ids))
        offsets = np.append(bucket_starts, len(keys))
        return build_table(
            np.full(len(bucket_starts), chunk_id),
            bucket_ids[bucket_starts],
            arrays.to_binary_array(offsets, keys.astype(dtype)),
            arrays.to_binary_array(offsets, counts.astype(np.uint32)),
        )

    return serialize


def _aggregate_counts(bucket: pa.Table, dtype) -> tuple[np.ndarray, ...]:
    """Return a bucket's row offsets, distinct keys, inverse indices and total count per key."""
    offsets, keys = arrays.from_binary_array(bucket["keys"], dtype)
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    totals = np.bincount(
        inverse, arrays.from_binary_array(bucket["counts"], np.uint32)[1]
    )
    return offsets, distinct_keys, inverse, totals.astype(np.int64)
