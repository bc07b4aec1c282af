"""Spark session utilities: checkpointing to shared storage and execution defaults."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Maximum number of rows to broadcast, assuming narrow rows (an id and a few numeric columns).
BROADCAST_ROWS = 1_000_000

# Guards temporary config overrides, so one thread never saves another's as the original values.
_REPLACING_SETTINGS = threading.Lock()


def tune(spark: SparkSession) -> None:
    """Apply execution defaults for any unset Spark configs. None of them affects results."""
    cores = spark.sparkContext.defaultParallelism
    defaults = {
        # Split skewed join partitions even when an aggregation by sensor follows.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Readings compress to a few bytes each, so even a small file warrants several tasks,
        # and is far larger in memory than Spark estimates when planning a broadcast join.
        "spark.sql.files.openCostInBytes": 128 * 1024,
        "spark.sql.sources.fileCompressionFactor": 10,
        # A default-sized split holds about 20 million readings, too many to sort in memory.
        "spark.sql.files.maxPartitionBytes": 16 * 1024 * 1024,
        # (sensor, time) keys overflow the small first-level hash map, so it only adds overhead.
        "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
        # The JVM does not JIT-compile larger methods, and the station search can generate one.
        "spark.sql.codegen.hugeMethodLimit": 8000,
        # Exports have one directory per sensor; avoid launching a listing task for each.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        "spark.sql.shuffle.partitions": (
            cores if _is_local(spark) else max(200, 4 * cores)
        ),
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, str(value))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder, reachable from every executor, that `spark.checkpoint.dir` names.

    Only a single-machine session may go without one. It gets a new temporary folder, which is
    removed when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="thermofleet-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    checkpoint_dir = checkpoint_dir.rstrip("/")
    current_dir = sc.getCheckpointDir()
    if current_dir is None or urlparse(checkpoint_dir).path not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique path for this run under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/thermofleet-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_partitions(tasks: int, df: DataFrame) -> DataFrame:
    """Materialize `df` with the number of shuffle partitions temporarily set to `tasks`.

    This sizes the final aggregation stage, whereas `repartition` would shuffle the rows before
    partial aggregation. AQE coalescing is disabled because compressed size is a poor estimate
    of memory use. The original session config is restored afterwards.
    """
    conf = df.sparkSession.conf
    overrides = {
        "spark.sql.shuffle.partitions": str(tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with _REPLACING_SETTINGS:
        original_conf = {key: conf.get(key, None) for key in overrides}
        try:
            for key, value in overrides.items():
                conf.set(key, value)
            return materialize(df)
        finally:
            for key, value in original_conf.items():
                if value is None:
                    conf.unset(key)
                else:
                    conf.set(key, value)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and add a broadcast hint if it is small enough.

    This triggers a count. Above `BROADCAST_ROWS` the join falls back to a shuffle, and AQE
    splits any skewed partitions.
    """
    df = materialize(df)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def task_count(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy stages that must not be coalesced by size."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition `df` by `partition_col` only if it has fewer partitions than there are cores.

    Raw text compresses so well that a single file split can be expensive to parse.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, partition_col)
        if df.rdd.getNumPartitions() < cores
        else df
    )


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
