"""Read-only jobs that audit a deployment using its own output tables."""

from datetime import datetime

from pyspark.sql import DataFrame

from thermofleet.deployment import Deployment, job
from thermofleet.operators import accuracy, archive, bias_history
from thermofleet.operators.pruning import covering_date_ranges


@job
def review_accuracy(deployment: Deployment) -> DataFrame:
    """Score archived forecasts against the stored readings, by sensor and month."""
    empty_archive = deployment.table("archive").read_writes([])
    snapshots = empty_archive.unionByName(
        deployment.current("archive"), allowMissingColumns=True
    )
    stored = deployment.current(
        "reading_store", dates=covering_date_ranges(snapshots.select("target_ts"))
    )
    actuals = accuracy.filter_to_target_times(stored, snapshots)
    return accuracy.review(snapshots, actuals, deployment.settings)


def past_predictions(deployment: Deployment, as_of: datetime) -> DataFrame:
    """Return the latest prediction available at `as_of` for each target hour."""
    return archive.latest_predictions_as_of(deployment.current("archive"), as_of)


def explain_bias(deployment: Deployment, as_of: datetime) -> DataFrame:
    """Return the logged errors contributing to each sensor's bias at `as_of`, with weights."""
    entries = deployment.current("error_history")
    return bias_history.contributions(entries, as_of, deployment.settings)
