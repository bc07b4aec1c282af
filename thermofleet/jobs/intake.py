"""Ingest each landed payload once, regardless of arrival time or ID order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.session import BROADCAST_ROWS, materialize
from thermofleet.sources.storage import Table


def find_unseen_ids(payloads: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Return the payload IDs that are not in `seen_ids`, without reading payload bodies."""
    return materialize(
        payloads.select("payload_id").join(seen_ids, "payload_id", "left_anti")
    )


def filter_by_ids(payloads: DataFrame, ids: DataFrame) -> DataFrame | None:
    """Return the payloads in `ids`, or None if `ids` is empty. A range filter skips older files."""
    count, min_id, max_id = ids.agg(
        F.count("*"), F.min("payload_id"), F.max("payload_id")
    ).first()
    if not count:
        return None
    in_range = payloads.where(F.col("payload_id").between(min_id, max_id))
    return in_range.join(
        F.broadcast(ids) if count <= BROADCAST_ROWS else ids, "payload_id", "semi"
    )


def record_rejects(table: Table, rejects: DataFrame) -> None:
    """Append rejected records, skipping payloads that already have rejects in the table."""
    table.add_if_any(rejects.join(table.read(), "payload_id", "left_anti"))
