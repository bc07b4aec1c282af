"""Setup helpers for the predefined queries. Each applies the library's Spark session defaults."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from thermofleet.deployment import Deployment
from thermofleet.session import new_run_dir, tune
from thermofleet.sources.inputs import Inputs


def open_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Apply the session defaults and return the input tables in `data_dir`."""
    tune(spark)
    return Inputs.in_folder(spark, data_dir)


def create_deployment(
    spark: SparkSession, data_dir: str, without: Sequence[str] = ()
) -> Deployment:
    """Create a deployment that reads `data_dir` and writes to a new directory in shared storage."""
    return Deployment(
        open_inputs(spark, data_dir).without(*without), new_run_dir(spark)
    )
