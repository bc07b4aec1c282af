"""Table maintenance. Run only when no other job is writing."""

from pyspark.sql import DataFrame

from thermofleet.deployment import FILE_FORMATS, TABLES, Deployment, job
from thermofleet.jobs.history import History
from thermofleet.sources.storage import Table

_EXPORTS = ("reading_exports", "snapshot_exports")


@job
def compact_tables(deployment: Deployment) -> DataFrame:
    """Compact each table's changes into one commit and list the folders that can be expired."""
    History(deployment).roll_up()
    tables = {name: deployment.table(name) for name in TABLES}
    tables |= {name: deployment.files(name).index for name in FILE_FORMATS}
    # Exports are always fully overwritten, so they have nothing to compact and need no schema.
    tables |= {
        name: Table(deployment.spark, deployment.location(name), "")
        for name in _EXPORTS
    }
    superseded = [
        (name, folder) for name, table in tables.items() for folder in table.compact()
    ]
    return deployment.spark.createDataFrame(
        superseded, "table string, superseded_folder string"
    )
