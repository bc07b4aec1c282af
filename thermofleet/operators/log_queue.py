"""Append candidate entries to each error log sequentially, with stateful deduplication.

An entry is skipped if its minute is still in the log, which depends on every earlier decision.
Window functions cannot express this, so Spark range-partitions and sorts the entries into balanced
slices, and a Python function streams through each slice with a single log as its state.

A sensor may span many slices. All slices run in parallel, initially from an empty log. The driver
then derives each slice's actual initial log from one summary row per slice. A slice with many
distinct minutes reaches the same final state regardless of its initial state. For a slice with few
(e.g. from a stale or offline station), the first candidate for each minute is replayed. Only sensors
whose initial state changed are reprocessed, until every initial state matches the previous slice's
final state. This almost always converges in two passes.
"""

from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from thermofleet.operators.calibration import ENTRY_SCHEMA, build_logs_by_arrival
from thermofleet.session import materialize
from thermofleet.settings import DEFAULTS, Settings

_ORDER = ("device_id", "offered", "entry_id")
_LOG = "array<struct<minute: bigint, error: double>>"
_DECISIONS = (
    f"device_id string, offered boolean, entry_id bigint, {ENTRY_SCHEMA}, slice int, turn bigint, "
    "appended boolean, errors array<double>, opens_slice boolean, "
    f"slice_end struct<first_sensor: string, log: {_LOG}, first_offers: {_LOG}>"
)

Log = list[tuple[int, float]]


def append_sequentially(
    logs: DataFrame, candidates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply candidate entries to the logs in `entry_id` order and record each outcome.

    Returns:
        For each sensor with candidates, its existing entries from `logs` (`offered` is false)
        followed by its candidates. Each row has its processing order (`turn`), an `appended` flag
        and the `errors` in the log after that row was processed.
    """
    existing_entries = (
        logs.join(candidates.select("device_id").distinct(), "device_id", "left_semi")
        .selectExpr("device_id", "posexplode(entries)")
        .selectExpr("device_id", "FALSE AS offered", "bigint(pos) AS entry_id", "col.*")
    )
    queue = materialize(
        existing_entries.unionByName(
            candidates.withColumn("offered", F.lit(True)).select(
                existing_entries.columns
            )
        )
        .repartitionByRange(*_ORDER)
        .sortWithinPartitions(*_ORDER)
        .withColumns(
            {"slice": F.spark_partition_id(), "turn": F.monotonically_increasing_id()}
        )
    )
    length, starts = settings.log_length, {}
    decisions, end_states = _one_pass(queue, starts, length)
    while revised_starts := _reconcile_initial_logs(starts, end_states, length):
        starts |= revised_starts
        is_stale = F.expr(
            f"opens_slice AND slice IN ({', '.join(map(str, revised_starts))})"
        )
        recomputed, new_end_states = _one_pass(
            decisions.where(is_stale).select(queue.columns), revised_starts, length
        )
        decisions = decisions.where(~is_stale).unionByName(recomputed)
        end_states |= {
            slice_id: state
            for slice_id, state in new_end_states.items()
            if state.device_id == end_states[slice_id].device_id
        }
    return decisions.drop("slice", "opens_slice", "slice_end")


def build_logs_from_decisions(
    decisions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the final logs from the output of `append_sequentially`."""
    return build_logs_by_arrival(
        decisions.where("appended").withColumn("entry_id", F.col("turn")), settings
    )


def _one_pass(
    queue: DataFrame, starts: dict[int, Log], length: int
) -> tuple[DataFrame, dict[int, Row]]:
    decisions = materialize(
        queue.mapInArrow(_make_slice_processor(starts, length), _DECISIONS)
    )
    end_states = decisions.where("slice_end IS NOT NULL").select(
        "slice", "device_id", "slice_end.*"
    )
    return decisions, {state.slice: state for state in end_states.collect()}


def _reconcile_initial_logs(
    starts: dict[int, Log], end_states: dict[int, Row], length: int
) -> dict[int, Log]:
    """Propagate log state across slices and return the initial logs that changed, by slice ID."""
    revised_starts = {}
    previous_sensor = None
    log = []
    for slice_id, state in sorted(end_states.items()):
        log = log if state.first_sensor == previous_sensor else []
        if log != starts.get(slice_id, []):
            revised_starts[slice_id] = log
        if (
            slice_id in revised_starts
            and state.device_id == previous_sensor
            and len(state.first_offers) <= length
        ):
            for minute, error in state.first_offers:
                log = log if minute in dict(log) else [*log, (minute, error)][-length:]
        else:
            log = list(map(tuple, state.log))
        previous_sensor = state.device_id
    return revised_starts


def _make_slice_processor(starts: dict[int, Log], length: int) -> Callable:
    """Build a self-contained `mapInArrow` function, so executors do not need this package."""

    def process_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_type = pa.list_(pa.struct({"minute": pa.int64(), "error": pa.float64()}))
        end_state_type = pa.struct(
            dict(first_sensor=pa.string(), log=log_type, first_offers=log_type)
        )
        batch = next(batches, None)
        if batch is None:
            return
        current_sensor = first_sensor = batch["device_id"][0].as_py()
        initial_log = starts.get(batch["slice"][0].as_py(), [])
        first_error_by_minute = {}
        minutes, errors = (
            deque((entry[field_index] for entry in initial_log), length)
            for field_index in (0, 1)
        )
        while batch is not None:
            appended = []
            error_snapshots = []
            is_first_sensor = []
            end_states = [None] * len(batch)
            columns = (
                batch["device_id"],
                batch["offered"],
                batch["obs_minute"].cast(pa.int64()).fill_null(0),
                batch["error"].is_valid(),
                batch["error"],
            )
            rows = zip(
                *(column.to_numpy(zero_copy_only=False).tolist() for column in columns)
            )
            for device_id, is_candidate, minute, has_error, error in rows:
                if device_id != current_sensor:
                    current_sensor = device_id
                    minutes.clear()
                    errors.clear()
                if has_error and len(first_error_by_minute) <= length:
                    first_error_by_minute.setdefault(minute, error)
                appended.append(has_error and not (is_candidate and minute in minutes))
                if appended[-1]:
                    minutes.append(minute)
                    errors.append(error)
                error_snapshots.append(list(errors))
                is_first_sensor.append(current_sensor == first_sensor)
            next_batch = next(batches, None)
            if next_batch is None:
                end_states[-1] = (
                    first_sensor,
                    list(zip(minutes, errors)),
                    list(first_error_by_minute.items()),
                )
            yield (
                batch.append_column("appended", pa.array(appended, pa.bool_()))
                .append_column(
                    "errors", pa.array(error_snapshots, pa.list_(pa.float64()))
                )
                .append_column("opens_slice", pa.array(is_first_sensor, pa.bool_()))
                .append_column("slice_end", pa.array(end_states, end_state_type))
            )
            batch = next_batch

    return process_slice
