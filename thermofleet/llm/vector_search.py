"""Approximate nearest neighbour search using shifted space-filling curves.

Vectors are sorted along several Hilbert curves using range partitioning. Each query is compared
with a window of its neighbours on each curve, and the candidates are merged and reranked by exact
distance. The window size is calibrated against brute-force results to meet a target recall.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.llm import arrays, frames
from thermofleet.llm.hilbert import HilbertCurves
from thermofleet.session import task_count

_FOUND = "query_id bigint, vec_id bigint, distance double"
_DISTANCES_AT_ONCE = 1 << 19
_MIN_BLOCK, _MAX_BLOCK = 64, 8192


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for a nearest neighbour search.

    Attributes:
        k: Neighbours per query.
        recall: Fraction of the trial queries' true neighbours that the windows must cover.
            For vectors without any structure, the window size is proportional to the table size.
        curves, dimensions: Number of Hilbert curves, and number of dimensions per curve.
        sample_rows: Maximum number of vectors used to fit the projections.
        trial_queries: Maximum number of queries also run by brute force to calibrate the window.
    """

    k: int = 10
    recall: float = 0.96
    curves: int = 6
    dimensions: int = 12
    sample_rows: int = 10_000
    trial_queries: int = 200
    seed: int = 0


def nearest(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find each query's approximate nearest neighbours by double-precision Euclidean distance.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches its
    own ID. Rows are dropped if their ID is null, or their vector is null, zero, has a null or
    non-finite component, or differs from the most common length. Duplicate IDs are resolved by
    keeping the lexicographically smallest vector.

    Returns:
        `query_id`, `rank` (1-based, ties broken by lowest ID), `vec_id` and the exact `distance`.
    """
    frames.add_package_to_worker_path(vectors.sparkSession)
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    embedding_dim = vectors.agg(
        F.mode(F.size("embedding"), deterministic=True)
    ).first()[0]
    if embedding_dim is None:
        return _merge_top_k(vectors.sparkSession.createDataFrame([], _FOUND), config.k)
    vectors, queries = (
        _deduplicate_vectors(df, embedding_dim) for df in (vectors, queries)
    )
    sample = _embedding_matrix(
        frames.sample(vectors, "vec_id", config.sample_rows).toArrow()
    )
    curves = HilbertCurves.fit(sample, config.curves, config.dimensions, config.seed)

    combined = vectors.withColumn("is_vector", F.lit(True)).union(
        queries.select("*", F.lit(False))
    )
    positions = _curve_positions(combined, curves)
    trial_queries = frames.sample(queries, "vec_id", config.trial_queries).toArrow()
    radius = _estimate_search_radius(
        positions, _brute_force(vectors, trial_queries, config.k), config
    )
    return _merge_top_k(
        _search_windows(combined, positions, vectors.count(), radius, config.k),
        config.k,
    )


def _brute_force(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Find exact neighbours by comparing each batch of valid vectors with a small query set."""
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(queries)
    build_table = frames.make_table_builder(_FOUND)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for neighbours in _find_nearest_in_block(
                broadcast_queries.value, pa.table(batch), k
            ):
                yield from build_table(*neighbours).to_batches()

    return _merge_top_k(
        vectors.select("vec_id", "embedding").mapInArrow(search_partition, _FOUND), k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return df.where(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _deduplicate_vectors(df: DataFrame, embedding_dim: int) -> DataFrame:
    df = df.where(F.size("embedding") == embedding_dim)
    return frames.checkpoint_and_cleanup(
        df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )


def _embedding_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        arrays.from_lists(table["embedding"])[1]
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _curve_positions(both: DataFrame, curves: HilbertCurves) -> DataFrame:
    """Compute each vector's and query's `position` per `curve`: the number of preceding vectors.

    A query sorts before vectors with the same key, which are ordered by ID. Identical vectors can
    therefore span any number of blocks, and a matching query is placed next to the lowest IDs,
    which win the tie-break.
    """
    schema = "vec_id bigint, is_vector boolean, keys array<bigint>"
    build_table = frames.make_table_builder(schema)

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = curves.keys(_embedding_matrix(batch))
            key_lists = arrays.to_lists(
                keys.shape[1] * np.arange(len(keys) + 1), keys.ravel()
            )
            yield from build_table(
                batch["vec_id"], batch["is_vector"], key_lists
            ).to_batches()

    keyed = frames.checkpoint_and_cleanup(both.mapInArrow(add_keys, schema))
    keyed = keyed.select(
        "vec_id", "is_vector", F.posexplode("keys").alias("curve", "key")
    )
    sort_columns = ("curve", "key", "is_vector", "vec_id")
    return frames.with_position(keyed, *sort_columns, counted=F.col("is_vector")).drop(
        "key"
    )


def _estimate_search_radius(
    positions: DataFrame, ground_truth: DataFrame, config: SearchConfig
) -> int:
    """Estimate the radius for the target recall from each neighbour's smallest gap on any curve."""
    query_positions = positions.where("NOT is_vector").selectExpr(
        "vec_id AS query_id", "curve", "position AS origin"
    )
    pairs = F.broadcast(query_positions.join(F.broadcast(ground_truth), "query_id"))
    gaps = (
        positions.where("is_vector")
        .join(pairs, ["vec_id", "curve"])
        .groupBy("query_id", "vec_id")
        .agg(F.min(F.abs(F.col("position") - F.col("origin"))).alias("gap"))
    )
    return (
        max(int(gaps.agg(F.percentile("gap", config.recall)).first()[0] or 0), config.k)
        + 1
    )


def _search_windows(
    both: DataFrame, positions: DataFrame, count: int, reach: int, k: int
) -> DataFrame:
    """Find the `k` nearest vectors in each block within `reach` positions of a query.

    `both` is the union of vectors and queries, and `count` is the number of vectors per curve.
    """
    block_size = min(max(reach // 2, _MIN_BLOCK), _MAX_BLOCK)
    curve_position = F.col("position") - F.col("curve").cast("long") * count
    window_start = F.greatest(curve_position - reach, F.lit(0))
    window_end = F.least(curve_position + reach, F.lit(count - 1))
    block_ids = F.when(
        F.col("is_vector"), F.array(F.floor(curve_position / block_size))
    ).otherwise(
        F.sequence(F.floor(window_start / block_size), F.floor(window_end / block_size))
    )
    df = both.join(positions, ["vec_id", "is_vector"]).withColumn(
        "block", F.explode(block_ids)
    )
    # Sort each block's vectors first, so only they are buffered and the queries can be streamed.
    df = df.repartition(task_count(df.sparkSession), "curve", "block")
    df = df.sortWithinPartitions("curve", "block", F.desc("is_vector")).drop("position")
    build_table = frames.make_table_builder(_FOUND)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, buffer = None, []
        for batch in batches:
            keys = [np.array(batch[name]) for name in ("curve", "block", "is_vector")]
            group_starts = np.flatnonzero(arrays.changes(*keys))
            for start, stop in zip(group_starts, [*group_starts[1:], len(batch)]):
                *block_key, is_vector = (column[start] for column in keys)
                if is_vector:
                    current_key, buffer = block_key, [
                        *(buffer if block_key == current_key else []),
                        batch[start:stop],
                    ]
                    continue
                for neighbours in _find_nearest_in_block(
                    batch[start:stop], pa.Table.from_batches(buffer), k
                ):
                    yield from build_table(*neighbours).to_batches()

    return df.mapInArrow(search_partition, _FOUND)


def _find_nearest_in_block(
    queries: pa.Table, block: pa.Table, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Shortlist by matrix product, allowing for rounding error, then rerank by exact distance."""
    block = block.sort_by("vec_id")
    ids = block["vec_id"].to_numpy()
    vectors = _embedding_matrix(block)
    sq_norms = np.square(vectors).sum(axis=1)
    chunk_size = _DISTANCES_AT_ONCE // len(block) + 1
    for start in range(0, len(queries), chunk_size):
        chunk = queries[start : start + chunk_size]
        query_ids = chunk["vec_id"].to_numpy()
        query_vectors = _embedding_matrix(chunk)
        approx_scores = sq_norms - 2 * query_vectors @ vectors.T
        not_self = query_ids[:, None] != ids
        # Keep k + 1 candidates, since the query itself may be one of them.
        cutoff = np.partition(approx_scores, min(k, len(ids) - 1), axis=1)[
            :, min(k, len(ids) - 1)
        ]
        cutoff += 1e-9 * (sq_norms.max() + np.square(query_vectors).sum(axis=1))
        neighbours = []
        for query, in_shortlist in zip(
            query_vectors, ~(approx_scores > cutoff[:, None]) & not_self
        ):
            distances = np.sqrt(np.square(vectors[in_shortlist] - query).sum(axis=1))
            top_k = np.argsort(distances, kind="stable")[:k]
            neighbours.append((ids[in_shortlist][top_k], distances[top_k]))
        counts = [len(neighbour_ids) for neighbour_ids, _ in neighbours]
        yield np.repeat(query_ids, counts), *map(np.concatenate, zip(*neighbours))


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top `k` per query. Duplicates across curves share a rank and are deduplicated."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "distance")
    return ranked.where(F.col("rank") <= k).distinct()
