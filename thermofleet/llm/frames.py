"""DataFrame helpers shared across operators."""

import os
import uuid
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thermofleet.llm.texts import iter_slices
from thermofleet.session import materialize_lookup, materialize, task_count

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def place() -> Column:
    """Return a document's sort key: its id, or a text hash of at least 2^62 if the id is null."""
    fallback_id = F.shiftrightunsigned(F.xxhash64(F.col("text").cast("string")), 2) + (
        1 << 62
    )
    return F.coalesce(F.col("doc_id").cast("long"), fallback_id)


def deterministic_uniform(seed: int, key: Column) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on the seed and the key."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(1 << 53)


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location on the driver to the Python workers' `PYTHONPATH`.

    Executors without access to that directory need the package installed or passed by `--py-files`.
    """
    environment = spark.sparkContext.environment
    root = str(Path(__file__).parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def make_table_builder(schema: str | StructType) -> Callable[..., pa.Table]:
    """Return a task-side function that builds an Arrow table of `schema` from column arrays."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return lambda *columns: pa.Table.from_arrays(list(columns), schema=arrow_schema)


def annotate(
    documents: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    *extra_cols: Column,
) -> DataFrame:
    """Apply `compute` to batches of `text` and any `extra_cols`, and add the resulting columns."""
    add_package_to_worker_path(documents.sparkSession)
    return_type = StructType.fromDDL(schema)
    build_table = make_table_builder(schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        tables = [
            build_table(*compute(*(array[row_slice] for array in columns)))
            for row_slice in iter_slices(columns[0])
        ]
        return pa.concat_tables(tables).to_struct_array().combine_chunks()

    # Mark the UDF nondeterministic so that filtering on its output does not evaluate it twice.
    compute_udf = F.arrow_udf(compute_batch, return_type).asNondeterministic()
    result_col = temp_column_name()
    text = F.make_valid_utf8(F.col("text").cast("string"))
    return (
        documents.withColumn(result_col, compute_udf(text, *extra_cols))
        .withColumns({name: F.col(result_col)[name] for name in return_type.names})
        .drop(result_col)
    )


def filter_by_annotation(
    documents: DataFrame,
    annotator: Callable[[DataFrame], DataFrame],
    condition: Column | str,
) -> DataFrame:
    """Filter on columns that `annotator` derives from `text`, leaving input columns unchanged."""
    row_col = temp_column_name()
    annotated_df = annotator(documents.select("text", F.struct("*").alias(row_col)))
    return annotated_df.where(condition).select(f"{row_col}.*")


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage and immediately delete its upstream shuffle files."""
    conf = df.sparkSession.conf
    prev_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP, prev_value)


def with_position(
    df: DataFrame, *sort_cols: Column | str, counted: Column | bool = True
) -> DataFrame:
    """Add a `position` column: the number of preceding `counted` rows in the given sort order.

    Range partitions are numbered in parallel; only their totals pass through a single task.
    """
    partitioned_df = df.repartitionByRange(*sort_cols).withColumn(
        "step", F.lit(counted).cast("long")
    )
    partitioned_df = checkpoint_and_cleanup(
        partitioned_df.withColumn("part", F.spark_partition_id())
    )

    def count_preceding(window: WindowSpec) -> Column:
        return F.sum("step").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("step")

    totals_df = partitioned_df.groupBy("part").agg(F.sum("step").alias("step"))
    offsets_df = materialize_lookup(
        totals_df.select("part", count_preceding(Window.orderBy("part")).alias("shift"))
    )
    local_positions = partitioned_df.withColumn(
        "position", count_preceding(Window.partitionBy("part").orderBy(*sort_cols))
    )
    global_positions = local_positions.join(offsets_df, "part").withColumn(
        "position", F.expr("position + shift")
    )
    return checkpoint_and_cleanup(global_positions.drop("part", "step", "shift"))


def sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample the `limit` rows with the smallest `key` hashes, sorting only about twice as many."""
    random_value = deterministic_uniform(0, F.col(key))
    candidates_df = df.where(random_value * df.count() < 2 * limit + 100)
    return candidates_df.orderBy(random_value, key).limit(limit)


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return `text` and `label` for a hash-based sample of up to `limit` documents labelled 0 or 1.

    Rows are deduplicated by id, keeping the maximum label and the minimum text.
    """
    valid_labels = labels.where(column(label_col).cast("int").isin(0, 1)).groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(F.max(column(label_col).cast("int")).alias("label"))
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = sample(checkpoint_and_cleanup(matched_labels), "doc_id", limit)
    texts_df = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    texts_df = texts_df.join(materialize_lookup(sampled_labels), "doc_id")
    texts_df = texts_df.repartition(task_count(documents.sparkSession), "doc_id")
    return texts_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
